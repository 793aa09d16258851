"""Alerts for orders that have no payment by their deadline."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct, when

from eventlake.events import event_order_struct, is_event_type, filter_order_events
from eventlake.functions.instants import DAY, add_duration
from eventlake.operators.upsert import upsert
from eventlake.schemas import ORDER_CREATED, PAYMENT_AUTHORIZED
from eventlake.streaming.clock import ClockTick
from eventlake.streaming.flow import Flow
from eventlake.tables import Batch, Commit, Table, TableSpec, Warehouse
from eventlake.tables.changes import ADDS_ROW

PAYMENT_WATCH = TableSpec(
    "live_payment_watch",
    "The first creation and the earliest payment seen so far for each order.",
    "order_id string, creation struct<event_time: timestamp, offset: bigint, topic: string, "
    "partition: int, customer_id: string, total_amount: double>, first_paid_at timestamp",
    key=("order_id",),
    sort_by=("creation.event_time",),
)
UNPAID_ALERTS = TableSpec(
    "live_unpaid_orders",
    "The orders whose deadline has passed without a payment, as far as is known now.",
    "order_id string, customer_id string, total_amount double, created_at timestamp, "
    "deadline timestamp",
    key=("order_id",),
)


def unpaid_alerts_flow(
    warehouse: Warehouse, events: DataFrame, grace: timedelta = DAY
) -> Flow:
    """Maintain the table of active unpaid order alerts.

    Deadlines are checked against broker time (the maximum record timestamp read), not wall-clock
    time. Each batch re-evaluates the orders it changed, which may retract or update an alert, and
    the orders whose deadline has passed since the previous batch.
    """
    state_table = warehouse.table(PAYMENT_WATCH)
    alerts = warehouse.table(UNPAID_ALERTS)
    creation = event_order_struct("customer_id", "total_amount")
    source = events.select(
        "event_type",
        "order_id",
        "kafka_timestamp",
        when(is_event_type(ORDER_CREATED), creation).alias("creation"),
        when(is_event_type(PAYMENT_AUTHORIZED), col("event_time")).alias("paid_at"),
    )

    def update_alerts(batch_df: DataFrame, batch: Batch) -> None:
        earliest_events = (
            filter_order_events(batch_df, ORDER_CREATED, PAYMENT_AUTHORIZED)
            .groupBy("order_id")
            .agg(
                F.min("creation").alias("creation"),
                F.min("paid_at").alias("first_paid_at"),
            )
        )
        tick = ClockTick.of(state_table, batch_df, batch)
        commit = upsert(
            state_table,
            earliest_events,
            batch,
            combine=_earliest,
            metrics=tick.metrics(),
        )
        paid_on_time = col("first_paid_at") <= col("deadline")
        no_alert = (col("deadline") > tick.now()) | paid_on_time
        upsert(
            alerts,
            _get_orders_to_evaluate(state_table, commit, tick, grace),
            batch,
            delete_when=no_alert,
        )

    return Flow("unpaid_alerts", source, alerts, update_alerts)


def _earliest(stored: Column, incoming: Column) -> Column:
    fields = ("order_id", "creation", "first_paid_at")
    return struct(*(least(stored[name], incoming[name]).alias(name) for name in fields))


def _get_orders_to_evaluate(
    state_table: Table, commit: Commit, tick: ClockTick, grace: timedelta
) -> DataFrame:
    created_at = col("creation.event_time")
    orders = (
        state_table.changes_of(commit.number)
        .filter(ADDS_ROW)
        .select(*state_table.schema.names)
    )
    if tick.previous_micros is not None:
        # Filter on a creation time range so that Parquet statistics can skip other days' orders.
        since = add_duration(tick.previous(), -grace)
        until = add_duration(tick.now(), -grace)
        newly_due = state_table.read().filter(
            (created_at > since) & (created_at <= until)
        )
        orders = orders.union(newly_due).distinct()
    return orders.filter(created_at.isNotNull()).select(
        "order_id",
        "creation.customer_id",
        "creation.total_amount",
        created_at.alias("created_at"),
        add_duration(created_at, grace).alias("deadline"),
        "first_paid_at",
    )
