"""Bronze layer: stores every message unmodified so that all other tables can be rebuilt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    current_timestamp,
    expr,
    when,
)

from eventlake.functions.instants import utc_date
from eventlake.schemas import RAW_MESSAGE
from eventlake.settings import Subscription
from eventlake.streaming.flow import Flow
from eventlake.tables import Batch, TableSpec, Warehouse

RAW_TABLE = TableSpec(
    "raw_kafka_orders",
    "Every message of the subscribed topics, unparsed. The broker can't supply them again.",
    RAW_MESSAGE,
    protected=True,
    properties={"eventlake.layer": "bronze"},
)
RESUME_POINTS = TableSpec(
    "raw_resume_points",
    "The highest offsets that the raw table held when ingestion started without saved progress.",
    "topic string, partition int, stored_offset bigint",
    protected=True,
)

_FLOW_NAME = "bronze"
_PARTITION_KEYS = ["topic", "partition"]
_MAX_BROADCAST_PARTITIONS = 1_000_000


def ingest_flow(
    warehouse: Warehouse, subscription: Subscription, rebalance: bool = True
) -> Flow:
    """Build a flow that appends new messages to the raw table with their batch timestamp.

    If the table has rows but the stream has no progress (the table was loaded externally, or the
    checkpoint was lost), each partition resumes after its highest stored offset. These offsets are
    persisted once, so the result doesn't depend on batch order.

    With ``rebalance``, each batch is shuffled into evenly sized files instead of writing one file
    per broker partition.
    """
    raw_table = warehouse.table(RAW_TABLE)
    messages = subscription.source.read_stream(warehouse.spark, subscription.topics)
    if raw_table.head().table_rows and not raw_table.has_progress(_FLOW_NAME):
        max_offsets = (
            raw_table.read()
            .groupBy(_PARTITION_KEYS)
            .agg(F.max("offset").alias("stored_offset"))
        )
        warehouse.table(RESUME_POINTS).replace(max_offsets)
    if warehouse.has(RESUME_POINTS):
        messages = (
            _with_stored_offset(warehouse, messages)
            .filter(_is_new_offset())
            .drop("stored_offset")
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        raw_table.append(batch_df.hint("rebalance") if rebalance else batch_df, batch)

    timestamped = messages.withColumn("ingested_at", current_timestamp())
    return Flow(_FLOW_NAME, timestamped, raw_table, write_batch, idempotent=True)


def build_resume_report(warehouse: Warehouse, source_messages: DataFrame) -> DataFrame:
    """Report, per partition, how many ``source_messages`` were appended or skipped on resume.

    ``lost_offsets`` is the gap between the stored offset and the first new offset: records that
    expired from the broker before they were consumed.
    """
    new_offset = when(_is_new_offset(), col("offset"))
    bronze_stats = (
        _with_stored_offset(warehouse, warehouse.table(RAW_TABLE).read())
        .groupBy(*_PARTITION_KEYS, "stored_offset")
        .agg(
            count(new_offset).alias("appended_records"),
            F.min(new_offset).alias("first_new_offset"),
            F.max(new_offset).alias("last_new_offset"),
            count("*").alias("bronze_rows"),
        )
    )
    source_counts = source_messages.groupBy(_PARTITION_KEYS).agg(
        count("*").alias("offered_records")
    )
    return bronze_stats.join(source_counts, _PARTITION_KEYS, "left").select(
        *_PARTITION_KEYS,
        "stored_offset",
        "appended_records",
        expr("coalesce(offered_records - appended_records, 0) AS skipped_records"),
        "first_new_offset",
        "last_new_offset",
        expr("coalesce(first_new_offset - stored_offset - 1, 0) AS lost_offsets"),
        "bronze_rows",
    )


def daily_inventory(raw: DataFrame) -> DataFrame:
    """Summarize row counts, offsets and payload bytes per partition and UTC ingestion date.

    Table maintenance such as compaction must not change these metrics.
    """
    return raw.groupBy(
        *_PARTITION_KEYS, utc_date("ingested_at").alias("ingest_day")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        expr("sum(coalesce(octet_length(message_value), 0)) AS payload_bytes"),
    )


def _with_stored_offset(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    table = warehouse.table(RESUME_POINTS)
    resume_offsets = table.read()
    if table.head().table_rows <= _MAX_BROADCAST_PARTITIONS:
        resume_offsets = broadcast(resume_offsets)
    return messages.join(resume_offsets, _PARTITION_KEYS, "left")


def _is_new_offset() -> Column:
    return col("stored_offset").isNull() | (col("offset") > col("stored_offset"))
