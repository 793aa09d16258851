"""Refunds and net revenue after cancellations and returns.

The gold tables count an order's revenue and payments regardless of its status. Here, an order is
*reversed* if its latest status is in ``REVERSAL_STATUSES``; a later status can reinstate it. Both
sides of each join are first reduced to one row per order, so hot keys do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when, zeroifnull

from eventlake.events import get_current_statuses, orders, payments
from eventlake.functions.money import finite_or_null, money_sum

REVERSAL_STATUSES = ("cancelled", "returned")


def refunds_due(events: DataFrame) -> DataFrame:
    """Find cancelled and returned orders that still have a positive authorized balance.

    Uses the latest authorization of each payment. Negative amounts reduce the balance, and NaN and
    infinite amounts are ignored. ``charged_afterwards`` flags a charge dated after ``status_time``.
    """
    amount = finite_or_null("payment_amount").alias("amount")
    paid_at = col("event_time").alias("paid_at")
    balances = (
        payments(events, amount, paid_at)
        .groupBy("order_id")
        .agg(
            money_sum("amount").alias("refund_amount"),
            expr("max(paid_at) FILTER (WHERE amount > 0) AS last_charged_at"),
        )
        .filter("refund_amount > 0")
    )
    return (
        _reversed_orders(events)
        .join(balances, "order_id")
        .withColumn("charged_afterwards", expr("last_charged_at > status_time"))
    )


def net_revenue(events: DataFrame) -> DataFrame:
    """Compute gross, cancelled, returned and net order counts and revenue per region.

    Each order is counted once. NaN and infinite amounts are ignored.
    """
    status = col("new_status")
    segments = {
        "gross": lit(True),
        **{s: status == s for s in REVERSAL_STATUSES},
        "net": status.isNull(),
    }

    def build_aggs(name: str, condition: Column) -> tuple[Column, Column]:
        revenue = zeroifnull(money_sum(when(condition, col("amount"))))
        return count_if(condition).alias(f"{name}_orders"), revenue.alias(
            f"{name}_revenue"
        )

    return (
        orders(events, "region", finite_or_null("total_amount").alias("amount"))
        .join(_reversed_orders(events), "order_id", "left")
        .groupBy("region")
        .agg(*(agg for segment in segments.items() for agg in build_aggs(*segment)))
    )


def _reversed_orders(events: DataFrame) -> DataFrame:
    return get_current_statuses(events).filter(
        col("new_status").isin(*REVERSAL_STATUSES)
    )
