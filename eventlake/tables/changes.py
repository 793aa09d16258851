"""The change data feed format in which commits are stored and exposed to consumers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct, when
from pyspark.sql.types import IntegerType, StringType, StructType

from eventlake.schemas import extend_schema

COMMIT = "_commit"
CHANGE_TYPE = "_change_type"

INSERT = "insert"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"
DELETE = "delete"

# SQL predicates for the change types that add a row to the table and that remove one.
ADDS_ROW = f"{CHANGE_TYPE} IN ('{INSERT}', '{UPDATE_POSTIMAGE}')"
REMOVES_ROW = f"{CHANGE_TYPE} IN ('{DELETE}', '{UPDATE_PREIMAGE}')"


def with_change_columns(schema: StructType) -> StructType:
    """Return ``schema`` extended with the change feed metadata columns."""
    return extend_schema(schema, **{CHANGE_TYPE: StringType(), COMMIT: IntegerType()})


def change_rows(pairs: DataFrame) -> DataFrame:
    """Convert the ``before`` and ``after`` struct columns into change rows.

    A null struct means that the row doesn't exist on that side. Unchanged rows are omitted.
    """
    before, after = col("before"), col("after")
    before_type = when(after.isNull(), DELETE).otherwise(UPDATE_PREIMAGE)
    after_type = when(before.isNull(), INSERT).otherwise(UPDATE_POSTIMAGE)
    row_images = array(
        struct(before.alias("row"), before_type.alias(CHANGE_TYPE)),
        struct(after.alias("row"), after_type.alias(CHANGE_TYPE)),
    )
    return (
        pairs.filter(~before.eqNullSafe(after))
        .select(inline(row_images))
        .filter(col("row").isNotNull())
        .select("row.*", CHANGE_TYPE)
    )


def surviving_rows(
    changes: DataFrame, later_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows added by ``changes`` that no later commit in ``later_changes`` removes."""
    added = changes.filter(ADDS_ROW).alias("added")
    removed = later_changes.filter(REMOVES_ROW).alias("removed")
    keys_match = reduce(
        and_, (expr(f"added.`{name}` <=> removed.`{name}`") for name in keys)
    )
    is_later_commit = col(f"removed.{COMMIT}") > col(f"added.{COMMIT}")
    return added.join(removed, keys_match & is_later_commit, "left_anti")
