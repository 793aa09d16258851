"""Tests for ingestion into the raw table. Malformed keys and values are synthetic."""

from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col

from eventlake.layers import bronze, queries
from eventlake.schemas import MESSAGE, RAW_MESSAGE, RECORD, TOPICS
from eventlake.settings import Subscription
from eventlake.sources.folders import FolderSource, export_messages
from tests.compare import query_duckdb, assert_same_rows, rows_of
from tests.rows import (
    BASE_TIME,
    ParquetFeed,
    make_dataframe,
    message,
    record,
    run_with_replay,
)


def test_ingest_stores_all_subscribed_records_as_strings(spark, data_root):
    def decode(data):
        return None if data is None else data.decode(errors="replace")

    data_dir = str(data_root / "sf0.01")
    start_time = datetime.now(UTC)
    raw_df = queries.bronze_ingest(spark, data_dir)
    expected = [
        (decode(key), decode(value), topic, *rest)
        for key, value, topic, *rest in rows_of(
            query_duckdb(data_dir, "FROM broker_records")
        )
        if topic in TOPICS
    ]
    assert_same_rows(raw_df.drop("ingested_at"), expected)
    assert all(
        ts >= start_time for (ts,) in rows_of(raw_df.select("ingested_at").distinct())
    )


def test_reruns_and_replays_append_only_new_records(spark, warehouse, tmp_path):
    feed = ParquetFeed(tmp_path, RECORD)
    subscription = Subscription(FolderSource(str(feed.folder)), TOPICS)
    feed.deliver(
        record(" a "),
        record(None),
        record(b"\xff"),
        record("x", topic="Orders.Created"),
    )
    run_with_replay(bronze.ingest_flow(warehouse, subscription))
    bronze.ingest_flow(warehouse, subscription).run()
    feed.deliver(record(" a "), record("", offset=1))
    raw_df = bronze.ingest_flow(warehouse, subscription, rebalance=True).run().read()
    assert_same_rows(raw_df.select("message_value"), zip([" a ", None, "�", " a ", ""]))


def test_source_ignores_files_deleted_after_listing(spark, tmp_path):
    feed = ParquetFeed(tmp_path, RECORD)
    feed.deliver(record("expires"))
    feed.deliver(record("stays"))
    source_df = FolderSource(str(feed.folder)).read(spark, TOPICS)
    (feed.folder / "0.parquet").unlink()
    assert rows_of(source_df.select("message_value")) == [("stays",)]


def test_partitions_resume_after_stored_offsets_without_checkpoint(
    spark, warehouse, tmp_path
):
    stored = [
        message("old", partition=p, offset=o)
        for p, o in [(0, 5), (0, 5), (1, 9), (2, 3)]
    ]
    warehouse.table(bronze.RAW_TABLE).append(make_dataframe(spark, RAW_MESSAGE, stored))
    feed = ParquetFeed(tmp_path, RECORD)
    source = FolderSource(str(feed.folder))
    # Partition 0 gets its higher offsets first; the lower ones must not be skipped as already ingested.
    for positions in ([(0, 20), (1, 9), (3, 7)], [(0, 4), (0, 10)]):
        feed.deliver(*(record("new", partition=p, offset=o) for p, o in positions))
        bronze.ingest_flow(warehouse, Subscription(source, TOPICS)).run()
    assert_same_rows(
        bronze.build_resume_report(warehouse, source.read(spark, TOPICS)).drop("topic"),
        [
            (0, 5, 2, 1, 10, 20, 4, 4),
            (1, 9, 0, 1, None, None, 0, 1),
            (2, 3, 0, 0, None, None, 0, 1),
            (3, None, 1, 0, 7, 7, 0, 1),
        ],
    )


def test_exported_messages_round_trip_unchanged(spark, warehouse, tmp_path):
    values = [None, "", " ", '"q"\\', "a\r\nb ", "é😀\x00", "null"]
    timestamp = BASE_TIME + timedelta(microseconds=1)
    rows = [
        message(v, message_key=v, offset=2**62 + 1, kafka_timestamp=timestamp)
        for v in values
    ]
    messages_df = make_dataframe(
        spark, RAW_MESSAGE, [*rows, *rows, message("x", topic="orders.updated")]
    )
    export_messages(messages_df, f"{tmp_path}/export")
    subscription = Subscription(
        FolderSource(f"{tmp_path}/export", "json"), ("orders.created",)
    )
    raw_df = bronze.ingest_flow(warehouse, subscription).run().read()
    expected_df = messages_df.filter(col("topic") == "orders.created")
    assert_same_rows(raw_df.select(*MESSAGE.names), expected_df.select(*MESSAGE.names))
