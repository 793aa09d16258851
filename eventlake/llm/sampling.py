"""Holdout splits and bounded stratified samples for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    crc32,
    create_map,
    lit,
    row_number,
    xxhash64,
)

MAX_LABELS = 1000


def is_held_out(id_col: str, num_folds: int) -> Column:
    """Return whether a row is in the test fold. Rows with a null ID are never held out."""
    return (crc32(col(id_col).cast("string")) % num_folds).eqNullSafe(0)


def sample_per_label(df: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` distinct rows per non-null ``label``.

    Rows are counted and downsampled by hash before they are shuffled. Duplicates count once.
    """
    df = df.filter("label IS NOT NULL")
    row_hash = xxhash64(*df.columns)
    counts = (
        df.groupBy("label")
        .agg(count_distinct(row_hash))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    if not counts:
        return df
    fractions = create_map(
        *(lit(x) for label, n in counts for x in (label, 1.5 * sample_size / n))
    )
    normalized_hash = row_hash / 2.0**64 + 0.5
    row_num = row_number().over(Window.partitionBy("label").orderBy(normalized_hash))
    sampled = df.filter(normalized_hash <= fractions[col("label")]).distinct()
    return (
        sampled.withColumn("place", row_num)
        .filter(col("place") <= sample_size)
        .drop("place")
    )
