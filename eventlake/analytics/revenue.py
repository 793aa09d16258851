"""Regional revenue and payment reports, in more detail than the gold tables provide."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    unix_date,
    when,
    zeroifnull,
)

from eventlake.events import is_event_type, orders, payments
from eventlake.functions.instants import add_duration, utc_date
from eventlake.functions.money import (
    sum_subtotals,
    finite_or_null,
    money_sum,
    rounded,
    to_subtotal,
)
from eventlake.operators.skew import null_safe_join
from eventlake.schemas import ORDER_CREATED

# Delay after midnight before the previous day's figures are reported.
CLOSING_DELAY = timedelta(hours=1)


def daily_by_region(events: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by region and UTC day, with seven-day and running totals.

    The windows run over daily subtotals, so each region's partition has only one row per day.
    """
    daily_totals = (
        events.filter(is_event_type(ORDER_CREATED))
        .groupBy("region", utc_date("event_time").alias("order_day"))
        .agg(
            count("*").alias("order_count"),
            sum_subtotals(to_subtotal("total_amount")).alias("revenue"),
        )
    )
    revenue = col("revenue")
    region_window = Window.partitionBy("region").orderBy(unix_date("order_day"))
    return daily_totals.withColumns(
        {
            "revenue": rounded(revenue),
            "revenue_7d": rounded(
                sum_subtotals(revenue, region_window.rangeBetween(-6, 0))
            ),
            "revenue_to_date": rounded(sum_subtotals(revenue, region_window)),
        }
    )


def restatements(events: DataFrame, closing: timedelta = CLOSING_DELAY) -> DataFrame:
    """Split each UTC day's orders and revenue into initially reported and late-arriving totals.

    The initial report covers events ingested before the cutoff, ``closing`` after the day ends.
    ``settled_at`` is when the day's last order was ingested. NaN and infinite amounts are ignored.
    """
    is_late = utc_date(add_duration("ingested_at", -closing)) > utc_date("event_time")
    amount = finite_or_null("total_amount")
    return (
        events.filter(is_event_type(ORDER_CREATED))
        .groupBy(utc_date("event_time").alias("order_day"))
        .agg(
            count_if(~is_late).alias("reported_orders"),
            zeroifnull(money_sum(when(~is_late, amount))).alias("reported_revenue"),
            count_if(is_late).alias("late_orders"),
            zeroifnull(money_sum(when(is_late, amount))).alias("late_revenue"),
            F.max("ingested_at").alias("settled_at"),
        )
    )


def without_resends(events: DataFrame) -> DataFrame:
    """Compare each region's revenue before and after deduplicating creation events by order id."""
    reported_totals = (
        events.filter(is_event_type(ORDER_CREATED))
        .groupBy("region")
        .agg(
            count("*").alias("reported_orders"),
            money_sum("total_amount").alias("reported_revenue"),
            expr("count_if(order_id IS NULL) AS unidentified_rows"),
        )
    )
    deduplicated_totals = (
        orders(events, "region", "total_amount")
        .groupBy("region")
        .agg(
            count("*").alias("orders"),
            money_sum("total_amount").alias("unique_revenue"),
        )
    )
    return null_safe_join(
        reported_totals, deduplicated_totals, ["region"], "left"
    ).selectExpr(
        "region",
        "reported_orders",
        "reported_revenue",
        "coalesce(orders, 0) AS unique_orders",
        "unique_revenue",
        "unidentified_rows",
    )


def payment_mix(events: DataFrame) -> DataFrame:
    """Aggregate payments by order region and method, with each method's share by payment count."""
    method_totals = (
        payments(events, "payment_method", "payment_amount")
        # Pre-aggregate per order so that orders with many payments do not skew the join.
        .groupBy("order_id", "payment_method")
        .agg(
            count("*").alias("count"),
            sum_subtotals(to_subtotal("payment_amount")).alias("amount"),
        )
        .join(orders(events, "region"), "order_id", "left")
        .groupBy("region", "payment_method")
        .agg(
            F.sum("count").alias("payment_count"),
            rounded(sum_subtotals(col("amount"))).alias("total_amount"),
        )
    )
    region_total = F.sum("payment_count").over(Window.partitionBy("region"))
    return method_totals.withColumn(
        "share_of_region", col("payment_count") / region_total
    )
