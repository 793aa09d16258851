"""Jobs that run each layer on a dataset folder. Each call writes to its own scratch warehouse."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count,
    lit,
    try_element_at,
)
from pyspark.sql.types import StructType

from eventlake.functions.money import money_sum
from eventlake.layers import bronze, gold, history, silver
from eventlake.layers.history import (
    PAYMENT_HISTORY,
    STATUS_HISTORY,
    flatten_bounds,
    nest_bounds,
)
from eventlake.layers.publish import publish
from eventlake.operators.quality import QualityRules
from eventlake.runtime import scratch_folder
from eventlake.schemas import (
    EVENT,
    ORDER_CREATED,
    PAYLOAD,
    PAYMENT_AUTHORIZED,
    POSITION_COLUMNS,
    TOPICS,
)
from eventlake.settings import Config, Subscription, destination_from
from eventlake.sources.datasets import (
    read_outbox,
    read_table,
    stream_path,
    stream_table,
)
from eventlake.sources.folders import FolderSource
from eventlake.streaming.flow import Flow
from eventlake.tables import TableSpec, Warehouse
from eventlake.tables.changes import CHANGE_TYPE, COMMIT
from eventlake.tables.files import HadoopFiles

_log = logging.getLogger(__name__)

# Fields added by producers, and the ingestion time from which the schema includes them.
ADDED_FIELDS = "channel string, carrier string, shipping_fee double"
FIELDS_ADDED_AT = datetime(2025, 4, 16, tzinfo=UTC)

# Ingestion time boundaries for splitting the typed events into monthly commits.
FEBRUARY_START = datetime(2025, 2, 1, tzinfo=UTC)
MARCH_START = datetime(2025, 3, 1, tzinfo=UTC)

# The last batch of updates overlaps the stored history by one day.
LAST_BATCH_START = datetime(2025, 3, 23, tzinfo=UTC)
STORED_HISTORY_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)

ACCOUNTING_RULES = {
    "has_order_id": "order_id IS NOT NULL",
    "valid_total": (
        f"event_type != '{ORDER_CREATED}' "
        "OR (total_amount >= 0 AND total_amount < double('infinity'))"
    ),
    "valid_payment": (
        f"event_type != '{PAYMENT_AUTHORIZED}' "
        "OR (payment_amount >= 0 AND payment_amount < double('infinity'))"
    ),
}
ACCOUNTABLE_EVENTS = TableSpec(
    "silver_accountable_events",
    "Typed events with an order id and a usable amount.",
    EVENT,
)


def folder_subscription(path: str) -> Subscription:
    """Subscribe to the three order and payment topics in a folder of broker records."""
    settings = {
        "eventlake.source": "parquet",
        "eventlake.source.path": path,
        "kafka.topic": ",".join(TOPICS),
    }
    return Subscription.from_config(Config(settings))


def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the subscribed topics' records to the raw table and return its contents."""
    subscription = folder_subscription(stream_path(sf_dir, "broker_records"))
    return bronze.ingest_flow(Warehouse.scratch(spark), subscription).run().read()


def bronze_resume_lost_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume ingestion on an existing raw table; report new, skipped and expired records."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(bronze.RAW_TABLE).append(read_table(spark, sf_dir, "raw_messages"))
    bronze.ingest_flow(
        warehouse, folder_subscription(stream_path(sf_dir, "broker_records"))
    ).run()
    report = bronze.build_resume_report(
        warehouse, read_table(spark, sf_dir, "broker_records")
    )
    return report.filter(col("topic").isin(*TOPICS))


def silver_order_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw messages into the silver table; return it with item counts instead of arrays."""
    raw = stream_table(spark, sf_dir, "raw_messages")
    events = silver.parse_flow(Warehouse.scratch(spark), raw).run().read()
    with_item_counts = events.withColumn("items", array_size("items"))
    return with_item_counts.withColumnRenamed("items", "item_count")


def silver_rule_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the silver table and sum the data quality rule counts recorded for its batches."""
    raw = stream_table(spark, sf_dir, "raw_messages")
    return silver.get_rule_counts(
        silver.parse_flow(Warehouse.scratch(spark), raw).run()
    )


def silver_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the silver table and return the quarantined messages with the rules they failed."""
    warehouse = Warehouse.scratch(spark)
    silver.parse_flow(
        warehouse, stream_table(spark, sf_dir, "raw_messages"), quarantine=True
    ).run()
    quarantined = warehouse.table(silver.QUARANTINE_TABLE).read()
    return quarantined.select(
        *POSITION_COLUMNS,
        "kafka_timestamp",
        "message_key",
        "message_value",
        array_contains("failed_rules", "valid_event_type").alias("failed_event_type"),
        array_contains("failed_rules", "valid_event_time").alias("failed_event_time"),
    )


def silver_custom_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write events that pass the accounting rules and count failures per rule and event type."""
    events = read_table(spark, sf_dir, "order_events")
    rules = QualityRules(ACCOUNTING_RULES)
    silver.append_valid_rows(
        Warehouse.scratch(spark).table(ACCOUNTABLE_EVENTS), events, rules
    )
    return events.groupBy("event_type").agg(*rules.counts())


def silver_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the line items of all created orders directly from the raw messages."""
    raw = read_table(spark, sf_dir, "raw_messages")
    return silver.order_lines(silver.parse_valid_events(raw, "order_id", "items"))


def silver_schema_evolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add three fields to the silver schema between two runs and summarize them over all rows."""
    warehouse = Warehouse.scratch(spark)
    messages = read_table(spark, sf_dir, "raw_messages")
    raw_table = warehouse.table(bronze.RAW_TABLE)
    is_before_cutoff = col("ingested_at") < FIELDS_ADDED_AT
    raw_table.append(messages.filter(is_before_cutoff))
    silver.parse_flow(warehouse, raw_table.read_stream("silver")).run()
    raw_table.append(messages.filter(~is_before_cutoff))
    evolved_flow = silver.parse_flow(
        warehouse, raw_table.read_stream("silver"), extra_fields=ADDED_FIELDS
    )
    events = evolved_flow.run().read()
    return events.groupBy("event_type", "channel", "carrier").agg(
        count("*").alias("event_count"),
        count("shipping_fee").alias("fee_count"),
        money_sum("shipping_fee").alias("total_shipping_fee"),
    )


def silver_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the events in monthly commits and return the change feed after the first commit."""
    table = Warehouse.scratch(spark).table(silver.EVENTS_TABLE)
    for monthly_events in _split_by_ingestion_month(
        read_table(spark, sf_dir, "order_events")
    ):
        table.append(monthly_events)
    return table.changes(after=1).select(
        col(COMMIT).alias("commit_number"),
        col(CHANGE_TYPE).alias("change_type"),
        "event_type",
        "event_time",
        "order_id",
        *POSITION_COLUMNS,
    )


def gold_orders_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh and return the table of order counts and revenue by region."""
    return _refresh_rollup(spark, sf_dir, gold.ORDERS_BY_REGION)


def gold_payments_by_method(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh and return the table of payment counts and amounts by method."""
    return _refresh_rollup(spark, sf_dir, gold.PAYMENTS_BY_METHOD)


def gold_event_counts_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh and return the table of event counts by type."""
    return _refresh_rollup(spark, sf_dir, gold.EVENT_COUNTS_BY_TYPE)


def gold_order_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream status updates into the history table and return its versions."""
    events = stream_table(spark, sf_dir, "order_events")
    return flatten_bounds(
        STATUS_HISTORY.flow(Warehouse.scratch(spark), events).run().read()
    )


def payment_history_composite_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream authorizations into a history table keyed by order and payment, and return it."""
    events = stream_table(spark, sf_dir, "order_events")
    versions = flatten_bounds(
        PAYMENT_HISTORY.flow(Warehouse.scratch(spark), events).run().read()
    )
    return versions.select(
        "order_id",
        "payment_id",
        "event_time",
        "offset",
        "payment_amount",
        "payment_method",
        "end_time",
        "end_offset",
    )


def history_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the full status history from the raw messages in a single batch."""
    raw = read_table(spark, sf_dir, "raw_messages")
    return flatten_bounds(
        STATUS_HISTORY.backfill_from_raw(Warehouse.scratch(spark), raw).read()
    )


def history_merge_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a partially replayed batch into the history; return all versions of its orders."""
    warehouse = Warehouse.scratch(spark)
    events = read_table(spark, sf_dir, "order_events")
    backfill_events = events.filter(col("ingested_at") < STORED_HISTORY_CUTOFF)
    batch_events = events.filter(col("ingested_at") >= LAST_BATCH_START)
    STATUS_HISTORY.backfill(warehouse, backfill_events)
    STATUS_HISTORY.merge(warehouse, batch_events)
    return flatten_bounds(STATUS_HISTORY.versions_for(warehouse, batch_events))


def history_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge updates ingested from March onward in one commit and return its change feed rows."""
    warehouse = Warehouse.scratch(spark)
    events = read_table(spark, sf_dir, "order_events")
    is_before_cutoff = col("ingested_at") < MARCH_START
    table = STATUS_HISTORY.backfill(warehouse, events.filter(is_before_cutoff))
    commit = STATUS_HISTORY.merge(warehouse, events.filter(~is_before_cutoff))
    changes = table.changes(after=commit.number - 1)
    with_change_type = changes.select(
        col(CHANGE_TYPE).alias("change_type"), *table.schema.names
    )
    return flatten_bounds(with_change_type)


def history_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a legacy deployment's corrupted history, repair it and return the corrections."""
    warehouse = Warehouse.scratch(spark)
    corrupted_history = nest_bounds(
        read_table(spark, sf_dir, "archived_status_history")
    )
    warehouse.table(STATUS_HISTORY.spec).replace(corrupted_history)
    return STATUS_HISTORY.repair(
        warehouse, read_table(spark, sf_dir, "archived_events")
    )


def status_updates_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the status update stream as a temp view and return all rows consumed from it."""
    events = stream_table(spark, sf_dir, "order_events")
    STATUS_HISTORY.create_view(history.STATUS_UPDATES_VIEW, events)
    updates = spark.readStream.table(history.STATUS_UPDATES_VIEW)
    spec = TableSpec("received_updates", "What the view has delivered.", updates.schema)
    sink = Warehouse.scratch(spark).table(spec)
    sequence_columns = {
        "seq_time": col("_seq.event_time"),
        "seq_offset": col("_seq.offset"),
    }
    Flow("receive", updates, sink, sink.append).run()
    return sink.read().withColumns(sequence_columns).drop("_seq")


def current_status_from_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge updates in monthly commits, upserting current order statuses from the change feed."""
    warehouse = Warehouse.scratch(spark)
    status_table = warehouse.table(history.CURRENT_STATUS)
    for monthly_events in _split_by_ingestion_month(
        read_table(spark, sf_dir, "order_events")
    ):
        STATUS_HISTORY.merge(warehouse, monthly_events)
        history.upsert_status_changes(
            warehouse.table(STATUS_HISTORY.spec), status_table
        )
    return status_table.read()


def publish_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the outbox to a folder and read back the published messages."""
    published = FolderSource(_publish_outbox(spark, sf_dir)).read(spark, TOPICS)
    header_schema = StructType([PAYLOAD["event_type"], PAYLOAD["event_time"]])
    return silver.parse_messages(
        published.select("topic", "message_key", "message_value"), header_schema
    )


def publish_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish, ingest and parse the outbox to show that producer and consumer are compatible."""
    warehouse = Warehouse.scratch(spark)
    raw_table = bronze.ingest_flow(
        warehouse, folder_subscription(_publish_outbox(spark, sf_dir))
    ).run()
    events = silver.parse_flow(warehouse, raw_table.read_stream("silver")).run().read()
    return events.select(
        "topic",
        "event_type",
        "event_time",
        "order_id",
        "customer_id",
        "region",
        array_size("items").alias("item_count"),
        try_element_at("items.product_id", lit(-1)).alias("last_product_id"),
        "total_amount",
        "new_status",
        "payment_id",
        "payment_amount",
        "payment_method",
    )


def _refresh_rollup(spark: SparkSession, sf_dir: str, rollup: gold.Rollup) -> DataFrame:
    events = read_table(spark, sf_dir, "order_events")
    return rollup.refresh(Warehouse.scratch(spark), events).read()


def _split_by_ingestion_month(events: DataFrame) -> list[DataFrame]:
    ingested_at = col("ingested_at")
    month_filters = (
        ingested_at < FEBRUARY_START,
        (ingested_at >= FEBRUARY_START) & (ingested_at < MARCH_START),
        ingested_at >= MARCH_START,
    )
    return [events.filter(month_filter) for month_filter in month_filters]


def _publish_outbox(spark: SparkSession, sf_dir: str) -> str:
    """Publish the dataset's outbox to a new folder and return its path."""
    output_dir = scratch_folder(spark)
    HadoopFiles(spark, output_dir).make_folder(output_dir)
    destination = destination_from(Config({"eventlake.destination.path": output_dir}))
    _log.info("sent %d messages", publish(read_outbox(spark, sf_dir), destination))
    return output_dir
