"""Product reports: best sellers, catalog price checks and frequent itemsets."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    when,
)

from eventlake.events import orders
from eventlake.functions.money import HALF_CENT, finite_or_null
from eventlake.operators.itemsets import frequent_itemsets
from eventlake.runtime import materialize


def top_by_region(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products in each region by order count.

    Spark applies the ``limit`` on the map side too, so no task sorts all products of a region.
    """
    rank_window = Window.partitionBy("region").orderBy(
        desc("order_count"), "product_id"
    )
    return (
        orders(events, "region", "customer_id", _distinct_product_ids().alias("basket"))
        .select("region", "customer_id", explode("basket").alias("product_id"))
        .groupBy("region", "product_id")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= limit)
        .select("region", "product_rank", "product_id", "order_count", "customer_count")
    )


def price_check(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare selling prices with the list price for each sold or listed product.

    Order lines are pre-aggregated by product and price, then left-joined to the catalog. Spark
    broadcasts the catalog if it is small, and otherwise splits partitions skewed by hot products.
    """
    list_prices = catalog.select(
        "product_id",
        lit(True).alias("is_listed"),
        finite_or_null("price").alias("list_price"),
    )
    is_price_mismatch = F.abs(col("price") - col("list_price")) >= HALF_CENT
    sales_stats = (
        orders(events, "items")
        .select(inline("items"))
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", finite_or_null("price").alias("price"))
        .agg(count("*").alias("lines"))
        .join(list_prices, "product_id", "left")
        .groupBy("product_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum(when(is_price_mismatch, col("lines"))).alias("off_list_lines"),
        )
    )
    defaults = {"is_listed": False, "line_count": 0, "off_list_lines": 0}
    return list_prices.join(sales_stats, "product_id", "full").fillna(defaults)


def frequent_sets(
    events: DataFrame, min_support: Fraction = Fraction(1, 500), min_orders: int = 5
) -> DataFrame:
    """Find frequent itemsets of any size among the products ordered together.

    An itemset must appear in at least ``min_orders`` baskets and in at least a ``min_support``
    fraction of the non-empty baskets.
    """
    baskets = materialize(
        orders(events, sort_array(_distinct_product_ids()).alias("items"))
        .filter("size(items) > 0")
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
    basket_count = baskets.agg(F.sum("weight")).first()[0] or 0
    return frequent_itemsets(
        baskets, max(min_orders, ceil(min_support * basket_count))
    ).select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("weight").alias("order_count"),
        (col("weight") / basket_count).alias("support"),
    )


def _distinct_product_ids() -> Column:
    return array_distinct(array_compact("items.product_id"))
