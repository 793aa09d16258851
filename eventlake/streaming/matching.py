"""Match order creation events to payments made within an hour.

Either side may arrive first, with unbounded delay, so state can never be evicted. Events are
therefore buffered in a table rather than in the state store of a stream-stream join.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from eventlake.events import is_event_type, filter_order_events
from eventlake.functions.instants import (
    DAY,
    HOUR,
    time_between,
    to_micros,
    add_duration,
)
from eventlake.operators.narrowing import should_prefilter
from eventlake.operators.skew import LookupTable, salted_join
from eventlake.operators.upsert import insert_new
from eventlake.runtime import materialize
from eventlake.schemas import ORDER_CREATED, PAYMENT_AUTHORIZED
from eventlake.streaming.flow import Flow
from eventlake.tables import Batch, Commit, Table, TableSpec, Warehouse
from eventlake.tables.partitions import PERIOD, build_partition_filter

WAITING_EVENTS = TableSpec(
    "live_match_waiting",
    "Every distinct creation and payment so far, for partners that are still to come.",
    "order_id string, is_payment boolean, payment_id string, event_time timestamp, arrival int",
    bucket_by=("order_id",),
    period=f"int(unix_micros(event_time) DIV {to_micros(DAY)})",
)
MATCHES = TableSpec(
    "live_order_payment_matches",
    "Each creation of an order with each payment that followed it in time.",
    "order_id string, created_at timestamp, payment_id string, paid_at timestamp, "
    "wait_seconds double",
)


def match_flow(
    warehouse: Warehouse, events: DataFrame, within: timedelta = HOUR
) -> Flow:
    """Append each match exactly once, in the first batch where both of its events are available."""
    state_table = warehouse.table(WAITING_EVENTS)
    matches = warehouse.table(MATCHES)
    is_payment = is_event_type(PAYMENT_AUTHORIZED)
    source = filter_order_events(events, ORDER_CREATED, PAYMENT_AUTHORIZED).select(
        "order_id",
        is_payment.alias("is_payment"),
        when(is_payment, col("payment_id")).alias("payment_id"),
        "event_time",
    )

    def append_matches(batch_df: DataFrame, batch: Batch) -> None:
        incoming = batch_df.distinct().withColumn(
            "arrival", lit(state_table.head().number + 1)
        )
        commit = insert_new(state_table, incoming, source.columns, batch)
        matches.append(
            _find_new_matches(
                _read_match_candidates(state_table, commit, within), within
            ),
            batch,
        )

    return Flow("order_payment_match", source, matches, append_matches)


def _bucket(width: timedelta, start: int = 0, end: int = 0) -> Column:
    """Return the event's time bucket, or explode into the buckets at offsets ``start`` to ``end``."""
    event_bucket = expr(f"unix_micros(event_time) DIV {to_micros(width)}")
    return (
        explode(sequence(event_bucket + start, event_bucket + end))
        if start < end
        else event_bucket
    )


def _read_match_candidates(
    state_table: Table, commit: Commit, within: timedelta
) -> DataFrame:
    """Read the events in ``commit`` and a superset of the stored events that can match them."""
    match_columns = {
        "bucket": _bucket(within),
        "is_new": col("arrival") == commit.number,
    }
    if not should_prefilter(commit.table_rows - commit.rows, commit.rows):
        return state_table.read().withColumns(match_columns)
    new_events = state_table.changes_of(commit.number)
    first_day, last_day = (
        expr(
            f"(unix_micros(event_time) {sign} {to_micros(within)}) DIV {to_micros(DAY)}"
        )
        for sign in "-+"
    )
    # Safe to collect: there is at most one row per calendar day, regardless of batch size.
    affected_days = new_events.select(explode(sequence(first_day, last_day))).distinct()
    days = [day for (day,) in affected_days.collect()]
    partition_filter = col(PERIOD).isin(days) & build_partition_filter(
        new_events, state_table.spec.bucket_key
    )
    join_keys = new_events.select(
        "order_id", _bucket(within, -1, 1).alias("bucket")
    ).distinct()
    events = state_table.read(lambda df: df.filter(partition_filter)).withColumns(
        match_columns
    )
    return materialize(
        LookupTable(join_keys, join_keys.columns).join(events, "left_semi")
    )


def _find_new_matches(candidates: DataFrame, within: timedelta) -> DataFrame:
    """Find new matches by range-joining creations to payments in the same or next time bucket."""
    creations = candidates.filter("NOT is_payment").select(
        "order_id",
        _bucket(within, 0, 1).alias("bucket"),
        col("event_time").alias("created_at"),
        col("is_new").alias("new_creation"),
    )
    payments = candidates.filter("is_payment").selectExpr(
        "order_id",
        "bucket",
        "payment_id",
        "event_time AS paid_at",
        "is_new AS new_payment",
    )
    return (
        salted_join(creations, payments, ["order_id", "bucket"])
        .filter("new_creation OR new_payment")
        .filter(
            col("paid_at").between(
                col("created_at"), add_duration("created_at", within)
            )
        )
        .select("order_id", "created_at", "payment_id", "paid_at")
        .withColumn("wait_seconds", time_between("created_at", "paid_at"))
    )
