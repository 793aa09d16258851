"""Windowed aggregations for live dashboards, with no limit on event lateness.

There is no watermark, so Spark retains every window. State grows with the time range covered, not
with the number of events. Each batch emits only the windows it changed, which are then upserted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window

from eventlake.events import is_event_type
from eventlake.functions.instants import HOUR, add_duration, utc_hour
from eventlake.functions.money import money_sum
from eventlake.operators.upsert import upsert
from eventlake.schemas import ORDER_CREATED
from eventlake.streaming.flow import Flow
from eventlake.tables import Batch, Table, TableSpec, Warehouse

HOURLY_EVENT_COUNTS = TableSpec(
    "live_hourly_event_counts",
    "Events per type and UTC hour, and how many took more than an hour to reach the broker.",
    "event_type string, hour_start timestamp, event_count bigint, late_count bigint",
    key=("event_type", "hour_start"),
)
SLIDING_REVENUE = TableSpec(
    "live_sliding_revenue",
    "Orders and revenue per region in windows of an hour that start every fifteen minutes.",
    "region string, window_start timestamp, order_count bigint, revenue double",
    key=("region", "window_start"),
)


def hourly_counts_flow(warehouse: Warehouse, events: DataFrame) -> Flow:
    """Maintain event counts per event type and event-time hour."""
    is_late = col("kafka_timestamp") > add_duration("event_time", HOUR)
    counts = events.groupBy(
        "event_type", utc_hour("event_time").alias("hour_start")
    ).agg(count("*").alias("event_count"), count_if(is_late).alias("late_count"))
    return _build_upsert_flow(
        "hourly_counts", counts, warehouse.table(HOURLY_EVENT_COUNTS)
    )


def sliding_revenue_flow(warehouse: Warehouse, events: DataFrame) -> Flow:
    """Maintain order counts and revenue per region in one-hour windows sliding every 15 minutes."""
    windows = (
        events.filter(is_event_type(ORDER_CREATED))
        .groupBy("region", window("event_time", "60 minutes", "15 minutes"))
        .agg(
            count("*").alias("order_count"), money_sum("total_amount").alias("revenue")
        )
        .selectExpr("region", "window.start AS window_start", "order_count", "revenue")
    )
    return _build_upsert_flow(
        "sliding_revenue", windows, warehouse.table(SLIDING_REVENUE)
    )


def _build_upsert_flow(name: str, aggregates: DataFrame, table: Table) -> Flow:
    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.head().includes(batch):
            # The table already has this batch, but Spark only saves state if the rows are computed.
            batch_df.write.save(format="noop", mode="overwrite")
        else:
            upsert(table, batch_df, batch)

    return Flow(name, aggregates, table, upsert_batch, "update", idempotent=True)
