"""Hot key detection for orders, customers and products, using fixed-size top-k sketches."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, inline, lit, stack

from eventlake.operators.skew import merge_group
from eventlake.streaming.flow import Flow
from eventlake.tables import Batch, Table, TableSpec, Warehouse

# With this many counters, a frequent-items sketch's error is below 0.1% of all occurrences,
# regardless of insertion and merge order.
TRACKED_KEYS = 2000

# Halfway between 1%, which must be reported, and 0.5%, which must not.
REPORTED_SHARE = 0.0075

# The flow adds the ``sketch`` column, whose type is determined by Spark.
KEY_SKETCHES = TableSpec(
    "live_key_sketches",
    "Per kind of key, its number of occurrences and a sketch of the most frequent.",
    "key_kind string, total_count bigint",
)


def hot_keys_flow(warehouse: Warehouse, events: DataFrame) -> Flow:
    """Merge each batch into one sketch per key kind. Only sketches are shuffled and stored."""
    keys = stack(
        lit(3),
        *(lit("order"), array("order_id")),
        *(lit("customer"), array("customer_id")),
        *(lit("product"), col("items.product_id")),
    )
    occurrences = (
        events.select(keys.alias("key_kind", "values"))
        .select("key_kind", explode("values").alias("key_value"))
        .filter("key_value IS NOT NULL")
    )
    table = warehouse.table(
        replace(KEY_SKETCHES, columns=_build_top_k_sketches(occurrences).schema)
    )

    def merge_sketches(batch_df: DataFrame, batch: Batch) -> None:
        merged = (
            _build_top_k_sketches(batch_df)
            .unionByName(table.read())
            .groupBy("key_kind")
            .agg(
                F.sum("total_count").alias("total_count"),
                expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS}) AS sketch"),
            )
        )
        table.replace(merged, batch)

    return Flow("hot_keys", occurrences, table, merge_sketches)


def hot_keys(sketches: Table, share: float = REPORTED_SHARE) -> DataFrame:
    """Return the most frequent order, customer and product keys in the stream.

    A key is included if its estimated count is at least ``share`` of the total for its key kind.
    """
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {TRACKED_KEYS})"))
    return (
        sketches.read()
        .select("key_kind", estimates.alias("key_value", "approx_count"), "total_count")
        .filter(col("approx_count") >= share * col("total_count"))
    )


def _build_top_k_sketches(occurrences: DataFrame) -> DataFrame:
    return (
        occurrences.groupBy("key_kind", merge_group(occurrences))
        .agg(
            count("*").alias("total_count"),
            expr(f"approx_top_k_accumulate(key_value, {TRACKED_KEYS}) AS sketch"),
        )
        .select("key_kind", "total_count", "sketch")
    )
