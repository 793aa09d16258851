"""Tests for the Spark Kafka connector integration, using a Python data source as a fake connector.

The broker hostname is a placeholder; no connection is made.
"""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from eventlake.layers import bronze
from eventlake.layers.publish import publish
from eventlake.schemas import ORDER_UPDATED, RECORD
from eventlake.settings import Config, Subscription, destination_from
from eventlake.sources import kafka
from eventlake.sources.datasets import SCHEMAS
from tests.compare import assert_same_rows
from tests.rows import BASE_TIME, make_dataframe

CONFIG = Config(
    {"kafka.bootstrap.servers": "broker.invalid:9092", "kafka.topic": "a,b"}
)


@pytest.fixture(autouse=True)
def connector(spark, tmp_path, monkeypatch):
    """Register a fake connector that emits one record per subscribed topic and writes to a file."""

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.topics = options["subscribe"].split(",")
            self.servers = options["kafka.bootstrap.servers"].encode()

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            records = [
                (None, self.servers, topic, 0, 0, BASE_TIME) for topic in self.topics
            ]
            return iter([] if start["next"] else records), {"next": 1}

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.servers = options["kafka.bootstrap.servers"]

        def write(self, rows):
            if records := [row.asDict() for row in rows]:
                Path(tmp_path, "sent.json").write_text(
                    json.dumps({self.servers: records})
                )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return RECORD

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(kafka, "CONNECTOR", FakeKafkaDataSource.name())


def test_ingests_subscribed_topics_into_raw_table(warehouse):
    flow = bronze.ingest_flow(warehouse, Subscription.from_config(CONFIG))
    assert_same_rows(
        flow.run().read().drop("ingested_at"),
        [(None, "broker.invalid:9092", topic, 0, 0, BASE_TIME) for topic in "ab"],
    )


def test_publishes_events_as_topic_key_and_value(spark, tmp_path):
    outbox_df = make_dataframe(spark, SCHEMAS["outbox_updates"], [("o1", None, "sent")])
    assert publish({ORDER_UPDATED: outbox_df}, destination_from(CONFIG)) == 1
    value = '{"event_type":"order.updated","order_id":"o1","new_status":"sent"}'
    assert json.loads((tmp_path / "sent.json").read_text()) == {
        "broker.invalid:9092": [
            {"topic": "orders.updated", "key": "o1", "value": value}
        ]
    }
