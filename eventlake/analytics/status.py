"""Order status analytics: intervals, transitions and point-in-time lookups."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    greatest,
    lead,
    lit,
    struct,
    when,
)

from eventlake.events import (
    event_order_struct,
    is_event_type,
    filter_order_events,
    get_status_versions,
)
from eventlake.functions.instants import (
    HOUR,
    SECOND,
    time_between,
    to_micros,
    micros_between,
    utc_date,
)
from eventlake.operators import ranks
from eventlake.operators.ordered import OrderedRows
from eventlake.operators.skew import null_safe_join
from eventlake.runtime import materialize
from eventlake.schemas import ORDER_UPDATED, PAYMENT_AUTHORIZED, POSITION_COLUMNS

OPEN_STATUSES = ("pending", "confirmed", "shipped")


def spans(events: DataFrame) -> DataFrame:
    """Merge each order's consecutive versions with the same status into spans, numbered from 1."""
    is_span_end = col("next").isNull() | _is_status_change()
    versions = (
        get_status_versions(events)
        .running_sum("spans_ended", is_span_end.cast("long"))
        .rows()
    )
    span_number = col("spans_ended") + (~is_span_end).cast("long")
    return versions.groupBy(
        "order_id", span_number.alias("span_number"), "new_status"
    ).agg(
        F.min("event_time").alias("start_time"),
        F.max(when(is_span_end, col("next.event_time"))).alias("end_time"),
        count("*").alias("version_count"),
    )


def stuck(
    events: DataFrame,
    now: datetime,
    patience: timedelta = timedelta(weeks=1),
    statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Return orders that have remained in an open status for too long.

    An order is stuck if, as of ``now``, it has been in one of ``statuses`` for longer than
    ``patience``. Repeated updates with the same status do not reset the elapsed time.
    """
    versions = get_status_versions(events.filter(col("event_time") <= now)).rows()
    last_change_time = F.max(when(_is_status_change(), col("next.event_time")))
    return (
        versions.groupBy("order_id")
        .agg(
            F.max(when(col("next").isNull(), col("new_status"))).alias("new_status"),
            coalesce(last_change_time, F.min("event_time")).alias("status_since"),
        )
        .filter(
            col("new_status").isin(*statuses) & (col("status_since") < now - patience)
        )
        .withColumn("hours_in_status", time_between("status_since", lit(now), HOUR))
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute the count, distinct orders and mean and median duration of each status transition."""
    group_cols = ["from_status", "to_status"]
    status_transitions = materialize(
        get_status_versions(events)
        .rows()
        .filter(col("next").isNotNull())
        .select(
            col("new_status").alias("from_status"),
            col("next.new_status").alias("to_status"),
            "order_id",
            micros_between("event_time", "next.event_time").alias("duration"),
        )
    )
    counts = status_transitions.groupBy(group_cols).agg(
        count("*").alias("transitions"), count_distinct("order_id").alias("orders")
    )
    durations = (
        ranks.ranked_values(status_transitions, group_cols, col("duration"))
        .groupBy(group_cols)
        .agg(
            (ranks.mean() / to_micros(SECOND)).alias("mean_seconds"),
            (ranks.median() / to_micros(SECOND)).alias("median_seconds"),
        )
    )
    return null_safe_join(counts, durations, group_cols, "inner")


def as_of(events: DataFrame, instant: datetime) -> DataFrame:
    """Return each order's actual status as of ``instant`` and the status ingested by that time."""
    update = event_order_struct("new_status")
    return (
        filter_order_events(events, ORDER_UPDATED)
        .filter(col("event_time") <= instant)
        .groupBy("order_id")
        .agg(
            F.max(update).alias("actual"),
            F.max(when(col("ingested_at") <= instant, update)).alias("known"),
        )
        .selectExpr(
            "order_id",
            "actual.new_status",
            "actual.event_time AS status_effective_time",
            "known.new_status AS known_status",
            "actual.new_status IS DISTINCT FROM known.new_status AS was_corrected",
        )
    )


def daily_snapshot(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count orders by status at the end of each UTC day in the date range.

    To avoid exploding orders into one row per day, each order contributes +1 on the day it enters
    a status and -1 on the day it leaves. The counts are running sums of these deltas. Both windows
    have at most one row per day in each partition.
    """
    end_of_day_statuses = (
        filter_order_events(events, ORDER_UPDATED)
        .withColumn("day", greatest(utc_date("event_time"), lit(first_day)))
        .filter(col("day") <= last_day)
        .groupBy("order_id", "day")
        .agg(F.max(event_order_struct("new_status"))["new_status"].alias("new_status"))
        .withColumn(
            "left_on", lead("day").over(Window.partitionBy("order_id").orderBy("day"))
        )
    )
    daily_deltas = (
        end_of_day_statuses.selectExpr(
            "new_status", "stack(2, day, 1, left_on, -1) AS (day, change)"
        )
        .filter("day IS NOT NULL")
        .groupBy("new_status", "day")
        .agg(F.sum("change").alias("change"))
    )
    status_window = Window.partitionBy("new_status").orderBy("day")
    valid_until = coalesce(date_sub(lead("day").over(status_window), 1), lit(last_day))
    return (
        daily_deltas.withColumns(
            {"orders": F.sum("change").over(status_window), "until": valid_until}
        )
        .filter("orders > 0")
        .selectExpr(
            "explode(sequence(day, until)) AS snapshot_day", "new_status", "orders"
        )
    )


def at_payment(events: DataFrame) -> DataFrame:
    """Return each payment record with its order's status at the time of payment.

    Implements an as-of join without a physical join: payments and updates are sorted together per
    order and the latest update is forward-filled. Updates sort before payments on timestamp ties.
    """
    is_payment = is_event_type(PAYMENT_AUTHORIZED)
    timeline = events.filter(
        is_payment | (is_event_type(ORDER_UPDATED) & col("order_id").isNotNull())
    )
    timeline = timeline.withColumn(
        "payment", when(is_payment, struct(*POSITION_COLUMNS, "payment_id"))
    )
    update = F.max(when(~is_payment, event_order_struct("new_status"))).alias("update")
    return (
        OrderedRows.of(timeline, ["order_id"], ["event_time", "payment"], update)
        .running_max("latest", col("update"))
        .rows()
        .filter("payment IS NOT NULL")
        .selectExpr(
            *(f"payment.{name}" for name in POSITION_COLUMNS),
            "order_id",
            "payment.payment_id",
            "event_time AS paid_at",
            "latest.new_status",
            "latest.event_time AS status_effective_time",
        )
    )


def _is_status_change() -> Column:
    return expr("next.new_status IS DISTINCT FROM new_status")
