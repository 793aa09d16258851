"""Exact order statistics per group, without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from eventlake.operators.ordered import OrderedRows


def ranked_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return one row per group and distinct integer ``value``, to be aggregated by ``keys``.

    ``copies`` is the value's frequency, ``last_rank`` is its cumulative frequency in ascending
    order, and ``group_size`` is the group's row count.
    """
    values_df = df.select(*keys, value.alias("value"))
    value_counts = OrderedRows.of(
        values_df, keys, ["value"], count("*").alias("copies")
    )
    return value_counts.running_sum(
        "last_rank", col("copies"), total="group_size"
    ).rows()


def _value_at_rank(rank_expr: str) -> Column:
    return expr(f"min(if(last_rank >= {rank_expr}, value, NULL))")


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over ``ranked_values``."""
    return _value_at_rank(f"({percent} * group_size + 99) DIV 100")


def median() -> Column:
    """Return the median of ``ranked_values``: the middle value, or the mean of the middle two."""
    return (
        _value_at_rank("(group_size + 1) DIV 2")
        + _value_at_rank("group_size DIV 2 + 1")
    ) / 2


def mean() -> Column:
    """Return the mean as an aggregate over ``ranked_values``, using an exact decimal sum."""
    total = F.sum(col("value").cast("decimal(19,0)") * col("copies"))
    return total.cast("double") / F.sum("copies")
