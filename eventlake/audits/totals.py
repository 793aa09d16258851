"""Reconciliation of the incrementally maintained gold aggregates with the silver table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from eventlake.functions.money import money_sum
from eventlake.layers.gold import recompute_totals


def compare_totals(totals: DataFrame, events: DataFrame) -> DataFrame:
    """Compare the stored gold aggregates with totals recomputed from all events, per group.

    ``totals`` may have several rows per group, such as one per batch, which are summed. A group
    missing from one side gets a count of 0 on that side. Sums are exact, so any mismatch while the
    pipeline is idle indicates an error, which a full refresh fixes.
    """
    recomputed = recompute_totals(events)
    totals_by_side = {
        "stored": totals.select(*recomputed.columns),
        "recounted": recomputed,
    }
    stored, recomputed = (
        df.withColumn("side", lit(side)) for side, df in totals_by_side.items()
    )
    agg_exprs = []
    for side in totals_by_side:
        count, amount = (
            when(col("side") == side, col(name)) for name in ("row_count", "amount")
        )
        agg_exprs.append(zeroifnull(F.sum(count)).alias(f"{side}_count"))
        agg_exprs.append(money_sum(amount).alias(f"{side}_amount"))
    is_consistent = expr(
        "stored_count = recounted_count AND stored_amount <=> recounted_amount"
    )
    grouped = stored.union(recomputed).groupBy("table_name", "group_value")
    return grouped.agg(*agg_exprs).withColumn("is_consistent", is_consistent)
