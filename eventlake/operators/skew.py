"""Skew-aware joins and group aggregates that spread a hot key over many tasks."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from eventlake.runtime import materialize, shuffle_partitions

# One task processes this many rows in about a second, so smaller inputs need no skew handling.
TASK_ROWS = 200_000

# A share is the unit into which hot keys are split: a fraction of one task's target input size.
SHARES_PER_TASK = 16
MAX_SHARES = 30_000
SAMPLES_PER_SHARE = 8

# Roughly the square root of a scan's maximum task count, which balances the two merge stages.
MAX_MERGE_GROUPS = 1000

# Broadcast threshold, measured as the size of the rows serialized to JSON.
BROADCAST_BYTES = 32 * 2**20


def fits_one_task(row_count: int) -> bool:
    """Return whether one task can handle this many rows, so that skew can be ignored."""
    return row_count <= TASK_ROWS


def materialize_and_check_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and check in the same pass whether they fit the broadcast threshold."""
    observation = Observation()
    size_bytes = zeroifnull(F.sum(octet_length(to_json(struct(*rows.columns)))))
    materialized_df = materialize(rows.observe(observation, size_bytes.alias("bytes")))
    return materialized_df, observation.get["bytes"] <= BROADCAST_BYTES


def sample_for_skew(rows: DataFrame, row_count: int) -> DataFrame:
    """Sample about ``SAMPLES_PER_SHARE`` rows per share, a bounded total for any ``row_count``.

    The sample only determines how work is partitioned; results don't depend on the sampled rows.
    """
    num_tasks = min(shuffle_partitions(rows), row_count / TASK_ROWS)
    num_shares = min(SHARES_PER_TASK * num_tasks, MAX_SHARES)
    return rows.sample(min(SAMPLES_PER_SHARE * num_shares / row_count, 1.0), seed=0)


def merge_group(rows: DataFrame) -> Column:
    """Return an extra grouping column for merging sketches in two stages.

    With only low-cardinality keys, one task would receive a large sketch from every scan task.
    """
    num_groups = min(shuffle_partitions(rows), MAX_MERGE_GROUPS)
    return (spark_partition_id() % num_groups).alias("_merge_group")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_values(rows: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Add per-group aggregates to every row, for groups with non-null ``keys``.

    Unlike a window, this never shuffles a whole group to one task: the aggregates are combined
    map-side and replicated only to the salts present in the group. Rows should be distinct.
    """
    salted_df = _with_salt(rows)
    agg_df = (
        salted_df.groupBy(*keys)
        .agg(collect_set("_salt").alias("_salt"), *aggs)
        .withColumn("_salt", explode("_salt"))
    )
    return salted_df.join(agg_df, [*keys, "_salt"]).drop("_salt")


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join distinct rows, salting keys that are hot on either or both sides.

    A key with ``a`` shares on the left and ``b`` on the right is spread over ``a * b`` salt pairs.
    Other keys have one pair, and their rows aren't replicated. Both sides are counted and sampled
    first, so they should be cheap to read.
    """
    is_left = col("_is_left")
    keys_df = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    row_count = keys_df.count()
    if fits_one_task(row_count):
        return left.join(right, list(keys))

    def count_shares(side_filter: Column) -> Column:
        return floor(count_if(side_filter) / SAMPLES_PER_SHARE) + 1

    # A key is hot only if it fills a share, so there are at most about MAX_SHARES rows.
    # Materialize them so that both sides, and any retried task, see the same hot keys.
    hot_keys_df = materialize(
        sample_for_skew(keys_df, row_count)
        .groupBy(*keys)
        .agg(
            count_shares(is_left).alias("_left"), count_shares(~is_left).alias("_right")
        )
        .filter("_left > 1 OR _right > 1")
    )

    def add_salts(rows: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        return (
            rows.join(broadcast(hot_keys_df), list(keys), "left")
            .fillna(1, [hash_col, explode_col])
            .withColumn(hash_col, pmod(xxhash64(*rows.columns), hash_col))
            .withColumn(explode_col, explode(sequence(lit(0), col(explode_col) - 1)))
        )

    join_keys = [*keys, "_left", "_right"]
    joined = add_salts(left, "_left", "_right").join(
        add_salts(right, "_right", "_left"), join_keys
    )
    return joined.drop("_left", "_right")


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting keys that are hot in ``rows``.

    A hot key gets one salt per ``TASK_ROWS`` rows, and only its rows in ``lookup_df`` are
    replicated. The keys of ``rows`` are sampled first, so they should be cheap to read.
    """
    keys = list(keys)
    hot_keys_df = materialize(
        rows.select(keys)
        .sample(min(SAMPLES_PER_SHARE / TASK_ROWS, 1.0), seed=0)
        .groupBy(xxhash64(*keys).alias("_hot"))
        .agg(ceil(count("*") / SAMPLES_PER_SHARE).alias("_cells"))
        .filter("_cells > 1")
        .orderBy(desc("_cells"))
        .limit(MAX_SHARES)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = df.join(
            broadcast(hot_keys_df), xxhash64(*keys) == col("_hot"), "left"
        )
        return flagged_df.withColumn("_cell", salt).drop("_hot", "_cells")

    num_salts = coalesce("_cells", lit(1))
    left = add_salt(rows, spark_partition_id() % num_salts)
    right = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return left.join(right, [*keys, "_cell"], how).drop("_cell")


class LookupTable:
    """A lookup table that is materialized once and then joined to large inputs on ``keys``.

    Uses a broadcast join if its measured size allows, and a salted shuffle join otherwise.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self.table, self.is_small = materialize_and_check_broadcast(lookup_df)
        self.keys = list(keys)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows``, as the left side, to the lookup table."""
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        return skew_join(rows, self.table, self.keys, how)


def _with_salt(rows: DataFrame) -> DataFrame:
    salt = pmod(xxhash64(*rows.columns), lit(shuffle_partitions(rows)))
    return rows.withColumn("_salt", salt)
