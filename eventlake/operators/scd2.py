"""Type 2 slowly changing dimensions: each change to a key is a version with a validity interval."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when
from pyspark.sql.types import StructType, TimestampType

from eventlake.operators.narrowing import should_prefilter
from eventlake.operators.ordered import NEXT_POSITION, OrderedRows
from eventlake.operators.skew import LookupTable
from eventlake.runtime import materialize, materialize_job, scratch_scope
from eventlake.schemas import extend_schema
from eventlake.tables import Batch, Commit, Table, TableSpec
from eventlake.tables.changes import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    UPDATE_POSTIMAGE,
    UPDATE_PREIMAGE,
    change_rows,
)
from eventlake.tables.partitions import PERIOD, build_partition_filter

START_AT = "__START_AT"
END_AT = "__END_AT"

# Closed versions are partitioned by end time into periods of this length.
# Open versions have a period of their own.
PERIOD_SECONDS = 30 * 24 * 3600
OPEN_PERIOD = 2**31 - 1


@dataclass(frozen=True)
class Scd2History:
    """Builds and maintains an SCD Type 2 history from source rows.

    The versions of each ``keys`` value are ordered by the ``sequence_by`` columns. A version is
    valid from its own sequence (``__START_AT``) to the next version's (``__END_AT``, null for the
    latest). Rows with the same key and sequence are deduplicated by keeping the maximum, ordered by
    ``tie_breakers`` and then the other columns, so the history is independent of arrival order.

    Rows with a null in the key or sequence are rejected and counted in the commit metric
    ``rejected_rows``. The ``except_columns`` aren't stored.
    """

    keys: Sequence[str]
    sequence_by: Sequence[str]
    tie_breakers: Sequence[str] = ()
    except_columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.keys or not self.sequence_by:
            raise ValueError("a history needs key columns and sequence columns")
        if required := {*self.keys, *self.tie_breakers} & {*self.except_columns}:
            raise ValueError(
                f"later merges need {sorted(required)}, so they can't be left out"
            )

    def table_spec(self, name: str, comment: str, source: StructType) -> TableSpec:
        """Build the history table spec for rows with the schema ``source``."""
        bound_type = StructType([source[column] for column in self.sequence_by])
        base_schema = StructType(
            [field for field in source if field.name not in self.except_columns]
        )
        schema = extend_schema(
            base_schema, **{START_AT: bound_type, END_AT: bound_type}
        )
        period = (
            f"if({END_AT} IS NULL, {OPEN_PERIOD}, {_period_of(END_AT, bound_type)})"
        )
        key = (*self.keys, START_AT)
        return TableSpec(
            name, comment, schema, key, bucket_by=tuple(self.keys), period=period
        )

    def rebuild(
        self, table: Table, rows: DataFrame, batch: Batch | None = None
    ) -> Commit:
        """Overwrite ``table`` with the history of ``rows`` in one commit."""
        metrics = self._counts(rows)
        with scratch_scope(table.spark):
            versions_df = self._versions(
                self._incoming(table, rows), metrics["input_rows"]
            )
            return table.replace(
                versions_df.select(*table.schema.names), batch, metrics
            )

    def merge(
        self, table: Table, rows: DataFrame, batch: Batch | None = None
    ) -> Commit:
        """Merge new, late-arriving and replayed ``rows`` into the stored history in one commit.

        For a large history, only the partitions that the batch can affect are read, and only the
        batch's keys are shuffled. Only changed versions are written.
        """
        head = table.head()
        if head.includes(batch):
            return head
        if head.number == head.last_reset:
            return self.rebuild(table, rows, batch)
        metrics = self._counts(rows)
        incoming_df = self._incoming(table, rows)
        with scratch_scope(table.spark):
            if should_prefilter(head.table_rows, metrics["input_rows"]):
                stored = self.touched(table, incoming_df)
                num_stored = stored.count()
            else:
                stored, num_stored = table.read(), head.table_rows
            changes = self._changes(
                table, incoming_df, stored, metrics["input_rows"] + num_stored
            )
            return table.apply_changes(changes, batch, metrics)

    def touched(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return each key's stored versions, from the earliest that ``rows`` can close or split.

        For a key without late rows, this is just its open version. Closed versions are read only
        for keys with late rows, pruned to their buckets and to periods from their earliest row on.
        """
        earliest = col("_earliest")
        earliest_df = rows.groupBy(*self.keys).agg(
            F.min(self._start()).alias("_earliest")
        )
        lookup = LookupTable(earliest_df, self.keys)
        is_open = (col(PERIOD) == OPEN_PERIOD) & build_partition_filter(
            lookup.table, self.keys
        )
        open_df = materialize(
            table.read(lambda stored: lookup.join(stored.filter(is_open)))
        )

        late_df = open_df.filter(earliest < col(START_AT)).select(*self.keys, earliest)
        if late_df.isEmpty():
            return open_df.drop(earliest)
        since = expr(_period_of("_earliest", table.schema[START_AT].dataType))
        in_range = (col(PERIOD) < OPEN_PERIOD) & build_partition_filter(
            late_df, self.keys, since
        )
        late_lookup = LookupTable(late_df, self.keys)
        closed_df = table.read(
            lambda stored: late_lookup.join(stored.filter(in_range)).filter(
                col(END_AT) > earliest
            )
        )
        return open_df.unionByName(materialize(closed_df)).drop(earliest)

    def repair(self, table: Table, rows: DataFrame) -> DataFrame:
        """Reconcile ``table`` with the history of ``rows``, writing only corrections in one commit.

        Returns the corrections by key and ``__START_AT``: the ``action`` (insert, delete or
        replace), the previous row count (``stored_rows``), and the expected version as a struct
        (``right``, null for a delete).
        """
        version = struct(*table.spec.key).alias("version")
        row = struct(*table.schema.names)

        def find_mismatches() -> DataFrame:
            expected_df = self._versions(self._incoming(table, rows), rows.count())
            stored_aggs = count("*").alias("stored_rows"), F.max(row).alias("stored")
            return (
                expected_df.select(version, row.alias("right"))
                .join(
                    table.read().groupBy(version).agg(*stored_aggs), "version", "full"
                )
                .fillna(0, ["stored_rows"])
                .filter("stored_rows != 1 OR NOT stored <=> `right`")
                .drop("stored")
            )

        diff_df = materialize_job(table.spark, find_mismatches)
        is_extra = col("right").isNull()
        is_missing = col("stored_rows") == 0
        with scratch_scope(table.spark):
            removal = (
                when(is_extra, DELETE).otherwise(UPDATE_PREIMAGE).alias(CHANGE_TYPE)
            )
            addition = (
                when(is_missing, INSERT).otherwise(UPDATE_POSTIMAGE).alias(CHANGE_TYPE)
            )
            lookup = LookupTable(
                diff_df.filter(~is_missing).select("version", removal), ["version"]
            )
            removed_df = lookup.join(table.read().select("*", version)).drop("version")
            added_df = diff_df.filter(~is_extra).select("right.*", addition)
            table.apply_changes(removed_df.unionByName(added_df))
        action = (
            when(is_missing, "insert").when(is_extra, "delete").otherwise("replace")
        )
        return diff_df.select(
            "version.*", action.alias("action"), "stored_rows", "right"
        )

    def _start(self) -> Column:
        return struct(*self.sequence_by)

    def _value_names(self, table: Table) -> list[str]:
        """Return the stored columns other than key and sequence, in tie-breaking order."""
        excluded = {*self.keys, *self.sequence_by, *self.tie_breakers, START_AT, END_AT}
        return [
            *self.tie_breakers,
            *(name for name in table.schema.names if name not in excluded),
        ]

    def _values(self, table: Table) -> Column:
        return struct(*self._value_names(table)).alias("_values")

    def _is_valid(self) -> Column:
        return reduce(
            and_, (col(name).isNotNull() for name in (*self.keys, *self.sequence_by))
        )

    def _counts(self, rows: DataFrame) -> dict[str, int]:
        rejected_count = count_if(~self._is_valid()).alias("rejected_rows")
        return rows.agg(count("*").alias("input_rows"), rejected_count).first().asDict()

    def _incoming(self, table: Table, rows: DataFrame) -> DataFrame:
        valid_df = rows.filter(self._is_valid())
        return valid_df.select(*self.keys, *self.sequence_by, self._values(table))

    def _versions(
        self, candidates_df: DataFrame, row_count: int, marker: str | None = None
    ) -> DataFrame:
        """Keep the maximum row per key and sequence, closing each version at the next's start."""
        deduplicated = OrderedRows.of_greatest(
            candidates_df, self.keys, self.sequence_by, "_values", marker, row_count
        )
        versions_df = deduplicated.rows().withColumnRenamed(NEXT_POSITION, END_AT)
        return versions_df.select("*", "_values.*", self._start().alias(START_AT))

    def _changes(
        self, table: Table, incoming_df: DataFrame, stored: DataFrame, row_count: int
    ) -> DataFrame:
        """Compute change rows, given each key's ``stored`` versions from the first affected one."""
        # Only a stored version's values and end can change, so only those columns are duplicated.
        mutable_cols = [*self._value_names(table), END_AT]
        existing_df = stored.select(
            *self.keys,
            f"{START_AT}.*",
            self._values(table),
            struct(*mutable_cols).alias("_stored"),
        )
        candidates_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
        versions_df = self._versions(candidates_df, row_count, marker="_stored")

        names = table.schema.names
        old_row = struct(
            *(f"_stored.{name}" if name in mutable_cols else name for name in names)
        )
        before = when(col("_stored").isNotNull(), old_row)
        after = struct(*names)
        return change_rows(
            versions_df.select(before.alias("before"), after.alias("after"))
        )


def _period_of(bound_col: str, bound_type: StructType) -> str:
    """Return SQL for the period of a start or end bound; 0 unless it begins with a timestamp."""
    first_field = bound_type[0]
    if isinstance(first_field.dataType, TimestampType):
        return (
            f"int(unix_seconds({bound_col}.`{first_field.name}`) DIV {PERIOD_SECONDS})"
        )
    return "0"
