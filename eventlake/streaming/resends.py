"""Deduplicate resent messages, with no limit on how late a duplicate can arrive.

Spark's streaming ``dropDuplicates`` would shuffle every copy of a message to one task and keep all
messages in its state store. Instead, duplicates are aggregated before the shuffle, and the output
table serves as the state: each batch reads only the digests in the buckets it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, min_by, sha2, unhex
from pyspark.sql.types import BinaryType

from eventlake.operators.upsert import insert_new
from eventlake.schemas import MESSAGE, extend_schema
from eventlake.streaming.flow import Flow
from eventlake.tables import Batch, TableSpec, Warehouse

UNIQUE_MESSAGES = TableSpec(
    "raw_unique_messages",
    "One copy of each distinct topic, key and value, with the SHA-256 digest of the three.",
    extend_schema(MESSAGE, digest=BinaryType()),
    bucket_by=("digest",),
)

_CONTENT_COLUMNS = ("topic", "message_key", "message_value")
_DELIVERY_COLUMNS = ("partition", "offset", "kafka_timestamp")


def unique_messages_flow(warehouse: Warehouse, messages: DataFrame) -> Flow:
    """Append previously unseen messages, keeping the earliest of any duplicates within a batch."""
    table = warehouse.table(UNIQUE_MESSAGES)
    # Length-prefix each field to mark field boundaries and distinguish null from an empty string.
    hash_inputs = (
        part
        for name in _CONTENT_COLUMNS
        for part in (expr(f"nvl(length({name}), -1)"), name)
    )
    digest = unhex(sha2(concat_ws(":", *hash_inputs), 256))

    def deduplicate_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Fixed-width aggregates let Spark use hash aggregation instead of sort aggregation. They
        # all pick the same row on a tie, because they process rows in the same order.
        earliest_delivery = (
            min_by(name, "kafka_timestamp").alias(name) for name in _DELIVERY_COLUMNS
        )
        deduplicated = batch_df.groupBy(*_CONTENT_COLUMNS).agg(*earliest_delivery)
        insert_new(table, deduplicated.withColumn("digest", digest), ["digest"], batch)

    return Flow(
        "unique_messages",
        messages.select(*MESSAGE.names),
        table,
        deduplicate_batch,
        idempotent=True,
    )
