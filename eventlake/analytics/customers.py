"""Customer retention analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from eventlake.events import orders
from eventlake.functions.instants import week_start, utc_date


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts, defined by the UTC week of the first order.

    Orders are pre-aggregated by customer and week, so each partition of both windows has only one
    row per week.
    """
    weekly_orders = (
        orders(events, "customer_id")
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", week_start(utc_date("created_at")).alias("week"))
        .agg(count("*").alias("orders"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_activity = weekly_orders.groupBy(
        "cohort_week", weeks_since.alias("weeks_since")
    ).agg(count("*").alias("active_customers"), F.sum("orders").alias("order_count"))
    # The whole cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn(
        "retention", col("active_customers") / cohort_size
    )
