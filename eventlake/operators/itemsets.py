"""Level-wise frequent itemset mining, extending itemsets by one item per iteration.

FP-growth keeps a tree of all baskets containing an item in a single task's memory. Long baskets
share no prefixes, so that tree grows with the data. This implementation stores the projected
baskets as rows instead: a frequent ``prefix`` and the basket suffix (``rest``) that may extend it.
Only frequent itemsets are extended, which avoids enumerating every subset of a long basket.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    expr,
    struct,
)

from eventlake.operators.skew import fits_one_task
from eventlake.runtime import materialize


def frequent_itemsets(baskets_df: DataFrame, threshold: int) -> DataFrame:
    """Return all itemsets whose support (total basket weight) is at least ``threshold``.

    Both input and output have the columns ``items`` (a sorted, deduplicated array) and ``weight``.
    """
    projected_df = baskets_df.selectExpr(
        "slice(items, 1, 0) AS prefix", "items AS rest", "weight"
    )
    level_dfs = []
    while True:
        extensions_df, itemset_count = _frequent_extensions(projected_df, threshold)
        level_dfs.append(extensions_df)
        if itemset_count < 2:
            break
        if fits_one_task(itemset_count):
            extensions_df = broadcast(extensions_df)
        projected_df = _extend(projected_df, extensions_df)
    return (
        reduce(DataFrame.union, level_dfs)
        .selectExpr("prefix", "inline(extensions)")
        .selectExpr("array_append(prefix, item) AS items", "weight")
    )


def _frequent_extensions(
    projected_df: DataFrame, threshold: int
) -> tuple[DataFrame, int]:
    """Return the frequent single-item extensions per prefix and their count across all prefixes."""
    observation = Observation()
    extensions_df = materialize(
        projected_df.selectExpr("prefix", "explode(rest) AS item", "weight")
        .groupBy("prefix", "item")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") >= threshold)
        .groupBy("prefix")
        .agg(collect_list(struct("item", "weight")).alias("extensions"))
        .observe(observation, expr("coalesce(sum(size(extensions)), 0) AS sets"))
    )
    return extensions_df, observation.get["sets"]


def _extend(projected_df: DataFrame, extensions_df: DataFrame) -> DataFrame:
    """Extend the prefix with each frequent item in ``rest``; later items form the new ``rest``."""
    pruned_df = materialize(
        projected_df.join(extensions_df, "prefix")
        .withColumn("rest", array_intersect("rest", "extensions.item"))
        .filter("size(rest) > 1")
        .groupBy("prefix", "rest")
        .agg(F.sum("weight").alias("weight"))
    )
    return pruned_df.selectExpr("*", "posexplode(rest) AS (index, item)").selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(rest, index + 2, size(rest)) AS rest",
        "weight",
    )
