"""Partition columns and filters that let a merge prune partitions its batch can't affect.

Compaction splits a directory into 2**k buckets by key hash, with k growing with directory size.
Bucket IDs start at 2**k, so one filter works for all sizes. An uncompacted commit is bucket 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

BUCKET = "_bucket"
PERIOD = "_period"

MAX_BUCKETS = 1024


def bucket_of(keys: Sequence[str], num_buckets: int) -> Column:
    """Return a row's hash bucket ID. ``num_buckets`` must be a power of two."""
    return (pmod(xxhash64(*keys), lit(num_buckets)) + num_buckets).cast("int")


def build_partition_filter(
    df: DataFrame, keys: Sequence[str], since: Column | None = None
) -> Column:
    """Build a partition filter that selects the buckets containing the keys in ``df``.

    If ``since`` gives a start period per row, also prune periods before each bucket's earliest one.
    """
    min_period = F.min(lit(0) if since is None else since)
    min_period_by_bucket: dict[int, int] = {}
    for finest_bucket, period in (
        df.groupBy(bucket_of(keys, MAX_BUCKETS)).agg(min_period).collect()
    ):
        for power in range(MAX_BUCKETS.bit_length()):
            bucket = 2**power + finest_bucket % 2**power
            min_period_by_bucket[bucket] = min(
                period, min_period_by_bucket.get(bucket, period)
            )
    if not min_period_by_bucket:
        return lit(False)
    if since is None:
        return expr(f"{BUCKET} IN ({', '.join(map(str, min_period_by_bucket))})")
    map_entries = ", ".join(
        f"{bucket}, {period}" for bucket, period in min_period_by_bucket.items()
    )
    return expr(f"{PERIOD} >= map({map_entries})[{BUCKET}]")
