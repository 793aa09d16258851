"""Order reports that combine creation, payment and status update events."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)
from pyspark.sql.types import LongType

from eventlake.events import (
    event_order_struct,
    is_event_type,
    filter_order_events,
    orders,
    payments,
)
from eventlake.functions.instants import DAY, HOUR, time_between, add_duration
from eventlake.functions.money import HALF_CENT, finite_or_null, money_sum
from eventlake.operators.components import connected_components
from eventlake.operators.ordered import OrderedRows
from eventlake.operators.skew import skew_join, with_group_values
from eventlake.runtime import materialize, materialize_job
from eventlake.schemas import (
    DOUBLE,
    INSTANT,
    ORDER_CREATED,
    ORDER_UPDATED,
    PAYMENT_AUTHORIZED,
    TEXT,
    struct_of,
)
from eventlake.tables import Table, TableSpec, Warehouse

LIFECYCLE_TABLE = TableSpec(
    "gold_order_lifecycle",
    "One row per order, from its creation through payment to its current status.",
    struct_of(
        order_id=TEXT,
        created_at=INSTANT,
        customer_id=TEXT,
        region=TEXT,
        total_amount=DOUBLE,
        first_paid_at=INSTANT,
        payment_count=LongType(),
        shipped_at=INSTANT,
        delivered_at=INSTANT,
        current_status=TEXT,
    ),
    properties={"eventlake.layer": "gold"},
)

FUNNEL_STAGES = ("created", "paid", "shipped", "delivered")


def lifecycle(events: DataFrame) -> DataFrame:
    """Return one row per order id, summarizing its creation, payments and current status.

    Payments are counted separately: combining a distinct count with the other aggregates would
    send the wide rows of all orders through a second shuffle.
    """
    payment_counts = (
        filter_order_events(events, PAYMENT_AUTHORIZED)
        .groupBy("order_id")
        .agg(count_distinct("payment_id").alias("payment_count"))
    )
    creation_struct = event_order_struct("customer_id", "region", "total_amount")
    first_creation = F.min(when(is_event_type(ORDER_CREATED), creation_struct))
    last_update = F.max(
        when(is_event_type(ORDER_UPDATED), event_order_struct("new_status"))
    )
    return (
        events.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            first_creation["event_time"].alias("created_at"),
            first_creation["customer_id"].alias("customer_id"),
            first_creation["region"].alias("region"),
            first_creation["total_amount"].alias("total_amount"),
            _first_event_time(is_event_type(PAYMENT_AUTHORIZED)).alias("first_paid_at"),
            _first_event_time(_is_status_update("shipped")).alias("shipped_at"),
            _first_event_time(_is_status_update("delivered")).alias("delivered_at"),
            last_update["new_status"].alias("current_status"),
        )
        .join(payment_counts, "order_id", "left")
        .fillna(0, ["payment_count"])
        .select(*LIFECYCLE_TABLE.columns.names)
    )


def refresh_lifecycle_table(warehouse: Warehouse, events: DataFrame) -> Table:
    """Atomically overwrite the lifecycle table."""
    table = warehouse.table(LIFECYCLE_TABLE)
    table.replace(lifecycle(events))
    return table


def reconcile_payments(events: DataFrame) -> DataFrame:
    """Compare each order's total with its authorized payments and classify the result.

    NaN and infinite amounts are treated as unknown.
    """
    order_totals = orders(events, finite_or_null("total_amount").alias("order_amount"))
    payment_totals = (
        payments(events, finite_or_null("payment_amount").alias("amount"))
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"),
            count("amount").alias("known_amounts"),
            money_sum("amount").alias("paid_amount"),
        )
    )
    verdict_expr = f"""
        CASE WHEN created_at IS NULL THEN 'no_order'
             WHEN payment_count = 0 THEN 'unpaid'
             WHEN order_amount IS NULL OR known_amounts < payment_count THEN 'unknown'
             WHEN abs(paid_amount - order_amount) < {HALF_CENT} THEN 'matched'
             WHEN paid_amount < order_amount THEN 'underpaid'
             ELSE 'overpaid'
        END AS verdict"""
    return (
        order_totals.join(payment_totals, "order_id", "full")
        .fillna(0, ["payment_count", "paid_amount"])
        .selectExpr(
            "order_id", "order_amount", "payment_count", "paid_amount", verdict_expr
        )
    )


def double_charges(events: DataFrame, within: timedelta = DAY) -> DataFrame:
    """Find payments that charge an order the same amount again under a different payment id.

    Uses the latest authorization of each payment, and only if its amount is positive and finite.
    A payment is flagged if the order's previous payment of the same amount, rounded to cents, is
    at most ``within`` earlier.
    """
    amount = F.round(finite_or_null("payment_amount"), 2).alias("amount")
    paid_at = col("event_time").alias("paid_at")
    charges = materialize(payments(events, amount, paid_at).filter("amount > 0"))
    return (
        OrderedRows.of(
            charges, ["order_id", "amount"], ["paid_at", "payment_id"], count("*")
        )
        .lead("next", struct("payment_id", "paid_at"))
        .rows()
        .filter(col("next.paid_at") <= add_duration("paid_at", within))
        .select(
            "order_id",
            "next.payment_id",
            "next.paid_at",
            "amount",
            col("payment_id").alias("earlier_payment_id"),
            time_between("paid_at", "next.paid_at").alias("seconds_apart"),
        )
    )


def funnel_by_region(events: DataFrame) -> DataFrame:
    """Compute order counts at each funnel stage and the mean delivery time per region.

    An order reaches a stage at the first matching event at or after its previous stage. Events are
    scanned once into a narrow, deduplicated table, and each stage's events are then joined to the
    orders that reached the previous stage.
    """
    stage_conditions = (
        is_event_type(ORDER_CREATED),
        is_event_type(PAYMENT_AUTHORIZED),
        _is_status_update("shipped"),
        _is_status_update("delivered"),
    )
    stage = coalesce(
        *(when(condition, i) for i, condition in enumerate(stage_conditions))
    )
    creation = F.min(
        when(is_event_type(ORDER_CREATED), event_order_struct("region"))
    ).alias("creation")

    def build_funnel() -> DataFrame:
        funnel_events = events.withColumn("stage", stage).dropna(
            subset=["order_id", "stage"]
        )
        steps = materialize(
            funnel_events.groupBy("stage", "order_id", "event_time").agg(creation)
        )
        creations_by_order = steps.filter("stage = 0").groupBy("order_id")
        created = creations_by_order.agg(F.min("creation").alias("creation"))
        stage_dfs = [
            created.selectExpr("*", "0 AS stage", "creation.event_time AS reached_at")
        ]
        for stage_index in range(1, len(FUNNEL_STAGES)):
            candidates = steps.filter(col("stage") == stage_index).drop("creation")
            converted_orders = (
                skew_join(
                    candidates, stage_dfs[-1].drop("stage"), ["order_id"], "inner"
                )
                .filter("event_time >= reached_at")
                .groupBy("order_id", "creation", "stage")
                .agg(F.min("event_time").alias("reached_at"))
            )
            stage_dfs.append(materialize(converted_orders))
        is_stage = {name: col("stage") == i for i, name in enumerate(FUNNEL_STAGES)}
        delivery_hours = when(
            is_stage["delivered"],
            time_between("creation.event_time", "reached_at", HOUR),
        )
        counts = (
            count_if(is_stage[name]).alias(f"{name}_orders") for name in FUNNEL_STAGES
        )
        by_region = reduce(DataFrame.union, stage_dfs).groupBy("creation.region")
        return by_region.agg(*counts, avg(delivery_hours).alias("mean_delivery_hours"))

    return materialize_job(events.sparkSession, build_funnel)


def settlement_groups(events: DataFrame) -> DataFrame:
    """Group paid orders into connected components linked by shared payments.

    A payment's orders are linked only to the one with the lowest id, rather than pairwise. The
    payment is also attributed to that order, so it is counted once per group.
    """
    pairs = (
        filter_order_events(events, PAYMENT_AUTHORIZED)
        .select("order_id", "payment_id")
        .dropna()
    )
    with_owner = with_group_values(
        pairs.distinct(), ["payment_id"], F.min("order_id").alias("owner")
    )
    edges = materialize(with_owner.select("order_id", "owner"))
    members = (
        edges.groupBy("order_id")
        .agg(expr("count_if(order_id = owner) AS payments"))
        .join(connected_components(edges), expr("order_id = node"), "left")
        .selectExpr("order_id", "coalesce(root, order_id) AS group_id", "payments")
    )
    group_aggs = count("*").alias("group_orders"), F.sum("payments").alias(
        "group_payments"
    )
    return with_group_values(members, ["group_id"], *group_aggs).select(
        "order_id", "group_id", "group_orders", "group_payments"
    )


def _is_status_update(status: str) -> Column:
    return is_event_type(ORDER_UPDATED) & (col("new_status") == status)


def _first_event_time(condition: Column) -> Column:
    return F.min(when(condition, col("event_time")))
