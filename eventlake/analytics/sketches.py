"""Approximate distinct order counts and latency percentiles using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    stack,
    xxhash64,
)

from eventlake.functions.instants import time_between, week_start, utc_date
from eventlake.operators.skew import merge_group
from eventlake.operators.upsert import upsert
from eventlake.streaming.flow import Flow
from eventlake.tables import Batch, Table, TableSpec, Warehouse

DAILY_ORDER_SKETCHES = TableSpec(
    "gold_daily_order_sketches",
    "Per event type and UTC day, the number of events and a HyperLogLog sketch of their orders.",
    "event_type string, event_day date, event_count bigint, orders binary",
    key=("event_type", "event_day"),
    properties={"eventlake.layer": "gold"},
)

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of about 500 KB, with a rank error below 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 20_000


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Count events with an order id and sketch their distinct orders per event type and UTC day."""
    # Hash the order id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("order_id"), _HLL_LG_CONFIG_K)
    return (
        events.filter("order_id IS NOT NULL")
        .groupBy("event_type", utc_date("event_time").alias("event_day"))
        .agg(count("*").alias("event_count"), sketch.alias("orders"))
    )


def refresh_order_sketches(warehouse: Warehouse, events: DataFrame) -> Table:
    """Overwrite the daily sketch table with sketches built from ``events``."""
    table = warehouse.table(DAILY_ORDER_SKETCHES)
    table.replace(build_daily_sketches(events))
    return table


def order_sketches_flow(warehouse: Warehouse, events: DataFrame) -> Flow:
    """Build a streaming flow that merges each micro-batch into the daily sketch table."""
    table = warehouse.table(DAILY_ORDER_SKETCHES)

    def merge_sketches(stored: Column, incoming: Column) -> Column:
        updated = stored.withField(
            "event_count", stored["event_count"] + incoming["event_count"]
        )
        return updated.withField(
            "orders", hll_union(stored["orders"], incoming["orders"])
        )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert(table, build_daily_sketches(batch_df), batch, combine=merge_sketches)

    return Flow(
        "order_sketches",
        events.select("event_type", "event_time", "order_id"),
        table,
        upsert_batch,
    )


def active_orders(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into daily, weekly and overall event and approximate order counts."""
    periods = stack(
        lit(3),
        *(lit("day"), col("event_day")),
        *(lit("week"), week_start("event_day")),
        *(lit("all"), lit(None)),
    )
    return (
        sketches.select("*", periods.alias("grain", "period_start"))
        .groupBy("event_type", "grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
    )


def delay_percentiles(
    events: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate percentiles of event-to-broker latency per topic, in seconds."""
    delay = time_between("event_time", "kafka_timestamp")
    merged_sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([p / 1000 for p in permilles])
    )
    return (
        events.groupBy("topic", merge_group(events))
        .agg(kll_sketch_agg_double(delay, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("topic")
        .agg(merged_sketch.alias("sketch"))
        .withColumn("event_count", kll_sketch_get_n_double("sketch"))
        .withColumn("delay_seconds", quantiles)
        .withColumn("permille", lit(list(permilles)))
        .select("topic", "event_count", inline(arrays_zip("permille", "delay_seconds")))
        .select("topic", "permille", "event_count", "delay_seconds")
    )
