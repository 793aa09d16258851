"""Kafka source and sink using Spark's connector (``spark-sql-kafka-0-10``)."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.records import BacklogGauge, decode_records

CONNECTOR = "kafka"
_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class SaslCredentials:
    """An API key and secret for SASL_SSL with PLAIN. Both are excluded from ``repr``."""

    key: str = field(repr=False)
    secret: str = field(repr=False)

    def options(self) -> dict[str, str]:
        """Return SASL options. Spark redacts the JAAS config in plans as it contains a password."""
        key, secret = (
            value.replace("\\", "\\\\").replace('"', '\\"')
            for value in (self.key, self.secret)
        )
        return {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": (
                f'{_PLAIN_LOGIN_MODULE} required username="{key}" password="{secret}";'
            ),
        }


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. ``options`` are passed to the stream reader and override its defaults."""

    servers: str
    login: SaslCredentials | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connection_options(self) -> dict[str, str]:
        """Return the connection options shared by the reader and writer."""
        auth_options = self.login.options() if self.login else {}
        return {"kafka.bootstrap.servers": self.servers, **auth_options}

    def reader_options(self, topics: Sequence[str]) -> dict[str, str]:
        """Return options that start at the earliest offsets and tolerate expired, unread data."""
        return {
            **self.connection_options(),
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # A hot key skews one Kafka partition; split its offset range across multiple tasks.
            "maxRecordsPerPartition": "1000000",
            **self.options,
        }

    def read_stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream decoded messages from ``topics``."""
        reader = spark.readStream.format(CONNECTOR).options(
            **self.reader_options(topics)
        )
        return decode_records(reader.load())

    def backlog_gauge(self, spark: SparkSession, topics: Sequence[str]) -> BacklogGauge:
        """Return a gauge of the offset lag reported for a query's last completed micro-batch."""

        def get_backlog(query_id: str, _: int) -> int | None:
            progress = spark.streams.get(query_id).lastProgress
            return (
                total_offset_lag(json.loads(progress.json)["sources"][0])
                if progress
                else None
            )

        return get_backlog

    def send(self, df: DataFrame) -> None:
        """Write ``topic``, ``key`` and ``value`` rows to Kafka."""
        df.write.format(CONNECTOR).options(**self.connection_options()).mode(
            "append"
        ).save()


def total_offset_lag(source_progress: Mapping) -> int:
    """Sum the lag between the consumed and latest offsets across all topics and partitions."""
    end_offsets = source_progress.get("endOffset") or {}
    return sum(
        latest_offset - end_offsets.get(topic, {}).get(partition, latest_offset)
        for topic, partition_offsets in (
            source_progress.get("latestOffset") or {}
        ).items()
        for partition, latest_offset in partition_offsets.items()
    )
