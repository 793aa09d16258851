"""Hourly event counts that are finalized after an allowed lateness.

A Spark watermark would silently drop late events, and a single producer with a fast clock would
advance it for all producers. Instead, windows close on broker time, and every event is either
counted or routed to the late events table.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from eventlake.functions.instants import HOUR, add_duration, utc_hour
from eventlake.runtime import cached, run_together
from eventlake.streaming.clock import ClockTick
from eventlake.streaming.flow import Flow
from eventlake.tables import Batch, TableSpec, Warehouse

ALLOWED_LATENESS = timedelta(hours=2)

_HOUR_KEYS = ["event_type", "hour_start"]
_COUNTS_SCHEMA = "event_type string, hour_start timestamp, event_count bigint"

OPEN_HOURS = TableSpec(
    "live_open_hours",
    "Counts of the hours that still accept events: all the job's state.",
    _COUNTS_SCHEMA,
)
CLOSED_HOURS = TableSpec(
    "final_hourly_event_counts",
    "Events per type and UTC hour. A row never changes.",
    _COUNTS_SCHEMA,
)
LATE_EVENTS = TableSpec(
    "late_events",
    "The events that came after their hour was closed, with their place in the raw table.",
    "event_type string, hour_start timestamp, event_time timestamp, order_id string, "
    "kafka_timestamp timestamp, topic string, partition int, offset bigint",
)


def cutoff_flow(
    warehouse: Warehouse, events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> Flow:
    """Count events by hour, closing each window once broker time is ``lateness`` past its end.

    An event is late if it reached the broker after that cutoff, or is read after its window closed.
    """
    open_hours, closed_hours, late_events = map(
        warehouse.table, (OPEN_HOURS, CLOSED_HOURS, LATE_EVENTS)
    )
    closes_at = add_duration("hour_start", HOUR + lateness)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        tick = ClockTick.of(open_hours, batch_df, batch)
        is_late = closes_at <= greatest("kafka_timestamp", tick.previous())
        is_closed = closes_at <= tick.now()
        counts = (
            batch_df.filter(~is_late)
            .select(*_HOUR_KEYS, lit(1).alias("event_count"))
            .unionByName(open_hours.read())
            .groupBy(_HOUR_KEYS)
            .agg(F.sum("event_count").alias("event_count"))
        )
        with cached(counts):
            outputs = {
                late_events: batch_df.filter(is_late),
                closed_hours: counts.filter(is_closed),
            }
            writes = (partial(table.append, df, batch) for table, df in outputs.items())
            run_together(warehouse.spark, writes)
            # Update the state last: a replay recomputes both outputs from the pre-batch state.
            open_hours.replace(counts.filter(~is_closed), batch, tick.metrics())

    hourly_events = events.withColumn("hour_start", utc_hour("event_time"))
    return Flow(
        "late_cutoff",
        hourly_events.select(*late_events.schema.names),
        closed_hours,
        process_batch,
    )


def cutoff_report(
    warehouse: Warehouse, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return on-time and late counts per event type and hour, and whether the window is closed."""
    open_hours, closed_hours, late_events = map(
        warehouse.table, (OPEN_HOURS, CLOSED_HOURS, LATE_EVENTS)
    )
    on_time_counts = (
        open_hours.read().union(closed_hours.read()).withColumn("late_count", lit(0))
    )
    late_counts = late_events.read().select(*_HOUR_KEYS, lit(0), lit(1))
    is_closed = (
        add_duration("hour_start", HOUR + lateness) <= ClockTick.last(open_hours).now()
    )
    return (
        on_time_counts.union(late_counts)
        .groupBy(_HOUR_KEYS)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("late_count").alias("late_count"),
        )
        .withColumn("is_closed", is_closed)
    )
