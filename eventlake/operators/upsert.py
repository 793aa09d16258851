"""Upserts that merge a batch into a table by key, writing only the changed rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from eventlake.operators.narrowing import stored_near
from eventlake.operators.skew import null_safe_join
from eventlake.tables import Batch, Commit, Table
from eventlake.tables.changes import change_rows
from eventlake.tables.table import Metrics


def upsert(
    table: Table,
    df: DataFrame,
    batch: Batch | None = None,
    *,
    combine: Callable[[Column, Column], Column] | None = None,
    delete_when: Column | None = None,
    metrics: Metrics = None,
) -> Commit:
    """Upsert ``df``, which must be unique on the table's key, in one commit.

    ``combine(stored, incoming)`` returns the struct to store for an existing key; by default the
    incoming row overwrites it. Rows that match ``delete_when`` delete their key instead.
    """
    keys, columns = table.spec.key, table.schema.names
    is_delete = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
    if not table.head().table_rows:
        return table.append(df.filter(~is_delete).select(*columns), batch, metrics)

    before = col("before")
    after = struct(*columns)
    if combine:
        after = when(before.isNull(), after).otherwise(combine(before, after))
    with stored_near(table, df, keys) as stored_df:
        before_df = stored_df.select(*keys, struct(*columns).alias("before"))
        before_after_df = null_safe_join(df, before_df, keys, "left").select(
            before, when(~is_delete, after).alias("after")
        )
        return table.apply_changes(change_rows(before_after_df), batch, metrics)


def insert_new(
    table: Table, df: DataFrame, keys: Sequence[str], batch: Batch | None = None
) -> Commit:
    """Append the rows whose key isn't in ``table`` yet. ``df`` must be unique on ``keys``."""
    if not table.head().table_rows:
        return table.append(df, batch)
    with stored_near(table, df, keys) as stored_df:
        return table.append(
            null_safe_join(df, stored_df.select(*keys), keys, "left_anti"), batch
        )
