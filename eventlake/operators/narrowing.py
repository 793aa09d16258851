"""Prefilter a large table to the keys in a batch using partition pruning, then a semi join."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from eventlake.operators.skew import LookupTable, fits_one_task
from eventlake.runtime import cached, scratch_scope
from eventlake.tables import Table
from eventlake.tables.partitions import build_partition_filter


def should_prefilter(table_rows: int, batch_rows: int = 0) -> bool:
    """Return whether prefiltering is worthwhile: the table is large and exceeds the batch size."""
    return not fits_one_task(table_rows) and table_rows > batch_rows


def read_matching_rows(
    table: Table, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read table rows with a null-safe match in ``batch`` on ``keys``, which need not be unique."""
    join_key = struct(
        *(col(name).cast(table.schema[name].dataType).alias(name) for name in keys)
    )
    keys_df = batch.select(join_key.alias("_key")).distinct()
    if not should_prefilter(table.head().table_rows):
        return (
            table.read()
            .withColumn("_key", join_key)
            .join(keys_df, "_key", "left_semi")
            .drop("_key")
        )

    lookup, partition_filter = LookupTable(keys_df, ["_key"]), lit(True)
    if (bucket_key := table.spec.bucket_key) and set(bucket_key) <= set(keys):
        partition_filter = build_partition_filter(
            lookup.table.select("_key.*"), bucket_key
        )
    return table.read(
        lambda df: lookup.join(
            df.filter(partition_filter).withColumn("_key", join_key), "left_semi"
        )
    ).drop("_key")


@contextmanager
def stored_near(
    table: Table, batch: DataFrame, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the table rows that match ``batch`` on ``keys``, or the whole table if it is small.

    Prefiltering requires an extra scan of ``batch``, so the batch is cached within the context.
    """
    if not should_prefilter(table.head().table_rows):
        yield table.read()
        return
    with cached(batch), scratch_scope(table.spark):
        yield read_matching_rows(table, batch, keys)
