"""Gold SCD Type 2 history tables, and a consumer of the status history's change feed."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from eventlake.events import is_event_type
from eventlake.layers.silver import parse_valid_events
from eventlake.operators.narrowing import read_matching_rows
from eventlake.operators.scd2 import END_AT, START_AT, Scd2History
from eventlake.operators.upsert import upsert
from eventlake.runtime import materialize, scratch_scope
from eventlake.schemas import EVENT, ORDER_UPDATED, PAYMENT_AUTHORIZED, POSITION_COLUMNS
from eventlake.streaming.flow import Flow
from eventlake.tables import Batch, Commit, Table, TableSpec, Warehouse
from eventlake.tables.changes import ADDS_ROW


class EventHistory:
    """An SCD Type 2 table for one event type, tracking ``values`` by ``keys``.

    Versions are ordered by event time, then offset. Offsets can also tie across partitions, in
    which case the row with the greatest topic and partition is kept.
    """

    def __init__(
        self,
        name: str,
        comment: str,
        event_type: str,
        keys: Sequence[str],
        values: Sequence[str],
    ) -> None:
        self.event_type = event_type
        self.history = Scd2History(
            keys,
            sequence_by=("event_time", "offset"),
            tie_breakers=("topic", "partition"),
            except_columns=("event_type",),
        )
        self._values = values
        self._payload_columns = [*keys, *values]
        self.source_columns = [
            "event_type",
            *keys,
            *values,
            "event_time",
            *POSITION_COLUMNS,
        ]
        source_schema = StructType([EVENT[column] for column in self.source_columns])
        spec = self.history.table_spec(name, comment, source_schema)
        self.spec = replace(spec, properties={"eventlake.layer": "gold"})

    def source_view(self, events: DataFrame) -> DataFrame:
        """Select this history's source rows and columns from batch or streaming events."""
        return events.filter(is_event_type(self.event_type)).select(
            *self.source_columns
        )

    def backfill(self, warehouse: Warehouse, events: DataFrame) -> Table:
        """Rebuild the history table from ``events`` as the baseline for later merges."""
        table = warehouse.table(self.spec)
        self.history.rebuild(table, self.source_view(events))
        return table

    def backfill_from_raw(self, warehouse: Warehouse, raw: DataFrame) -> Table:
        """Backfill from raw messages, parsing only the required fields in a single pass."""
        events = self.source_view(parse_valid_events(raw, *self._payload_columns))
        with scratch_scope(warehouse.spark):
            return self.backfill(warehouse, materialize(events))

    def merge(
        self, warehouse: Warehouse, events: DataFrame, batch: Batch | None = None
    ) -> Commit:
        """Merge ``events`` into the history table in a single commit."""
        return self.history.merge(
            warehouse.table(self.spec), self.source_view(events), batch
        )

    def versions_for(self, warehouse: Warehouse, events: DataFrame) -> DataFrame:
        """Return all stored versions, current and historical, for the keys in ``events``."""
        return read_matching_rows(
            warehouse.table(self.spec), self.source_view(events), self.history.keys
        )

    def flow(self, warehouse: Warehouse, events: DataFrame) -> Flow:
        """Build a flow, named after the table, that merges each micro-batch of typed events."""
        table = warehouse.table(self.spec)
        source = events.select(*self.source_columns)
        return Flow(
            self.spec.name,
            source,
            table,
            partial(self.merge, warehouse),
            idempotent=True,
        )

    def create_view(self, name: str, events: DataFrame) -> None:
        """Create a temp view of this history's batch or streaming events with a ``_seq`` column."""
        source = self.source_view(events).drop("event_type")
        source.withColumn(
            "_seq", struct(*self.history.sequence_by)
        ).createOrReplaceTempView(name)

    def flow_from_view(self, warehouse: Warehouse, name: str) -> Flow:
        """Like ``flow``, but read from a streaming view registered by ``create_view``."""
        table = warehouse.table(self.spec)
        source = warehouse.spark.readStream.table(name)
        merge_batch = partial(self.history.merge, table)
        return Flow(self.spec.name, source, table, merge_batch, idempotent=True)

    def repair(self, warehouse: Warehouse, events: DataFrame) -> DataFrame:
        """Repair the history table from all ``events`` and return one flat row per correction."""
        corrections = self.history.repair(
            warehouse.table(self.spec), self.source_view(events)
        )
        return corrections.select(
            *self.history.keys,
            f"{START_AT}.*",
            "action",
            "stored_rows",
            *(f"right.{name}" for name in (*self._values, *self.history.tie_breakers)),
            col(f"right.{END_AT}.event_time").alias("end_time"),
            col(f"right.{END_AT}.offset").alias("end_offset"),
        )


STATUS_HISTORY = EventHistory(
    "gold_order_status_history",
    "Every status that each order has had, valid from __START_AT until __END_AT.",
    ORDER_UPDATED,
    keys=("order_id",),
    values=("new_status",),
)
PAYMENT_HISTORY = EventHistory(
    "gold_payment_history",
    "Every authorization of each payment of each order, valid from __START_AT until __END_AT.",
    PAYMENT_AUTHORIZED,
    keys=("order_id", "payment_id"),
    values=("payment_amount", "payment_method"),
)

STATUS_UPDATES_VIEW = "v_order_status_updates"

CURRENT_STATUS = TableSpec(
    "order_current_status",
    "The latest status of each order, and the commit of the history that brought it.",
    "order_id string, new_status string, status_effective_time timestamp, commit_number int",
    key=("order_id",),
)


def is_open() -> Column:
    """Return whether a version is open, meaning it is the current version for its key."""
    return col(END_AT).isNull()


def flatten_bounds(versions: DataFrame) -> DataFrame:
    """Replace the start and end bound structs with ``end_time`` and ``end_offset`` columns."""
    end = col(END_AT)
    end_columns = {"end_time": end["event_time"], "end_offset": end["offset"]}
    return versions.withColumns(end_columns).drop(START_AT, END_AT)


def nest_bounds(versions: DataFrame) -> DataFrame:
    """Restore the bound structs of an externally stored history; inverse of ``flatten_bounds``."""
    end = struct(col("end_time").alias("event_time"), col("end_offset").alias("offset"))
    is_closed = expr("end_time IS NOT NULL OR end_offset IS NOT NULL")
    bounds = {START_AT: struct("event_time", "offset"), END_AT: when(is_closed, end)}
    return versions.withColumns(bounds).drop("end_time", "end_offset")


def summarize_status_history(versions: DataFrame) -> DataFrame:
    """Return the current status and version count for each order in the status history."""
    return versions.groupBy("order_id").agg(
        F.max(when(is_open(), col("new_status"))).alias("new_status"),
        F.max("event_time").alias("status_effective_time"),
        count("*").alias("status_versions"),
    )


def upsert_status_changes(history: Table, target: Table) -> None:
    """Upsert unapplied history commits into ``target``, one commit at a time.

    A commit changes an order's current status if and only if it changes an open version; a
    late-arriving update only writes closed versions. A commit that overwrote the history, such as
    a backfill, also overwrites ``target``. Only the change feed is read, unless a repair removed an
    open version without a replacement. That order then falls back to its remaining open version,
    or is deleted if it has none.
    """
    head = history.head()
    last_applied = target.head().last_batches.get(history.feed_id, 0)
    for commit_number in range(
        max(last_applied + 1, head.last_replace), head.number + 1
    ):
        batch = Batch(history.feed_id, commit_number)
        with scratch_scope(history.spark):
            updates = _get_changed_open_versions(history, commit_number).select(
                "order_id",
                "version.new_status",
                col("version.event_time").alias("status_effective_time"),
                lit(commit_number).alias("commit_number"),
            )
            if commit_number == head.last_replace:
                target.replace(updates, batch)
            else:
                upsert(
                    target, updates, batch, delete_when=isnull("status_effective_time")
                )


def _get_changed_open_versions(history: Table, commit_number: int) -> DataFrame:
    """Return the latest open ``version``, or null, per order whose open versions a commit changed."""
    version = struct("event_time", "offset", "topic", "partition", "new_status")
    open_changes = history.changes_of(commit_number).filter(
        is_open() & isnotnull("order_id")
    )
    latest_added = F.max(when(expr(ADDS_ROW), version)).alias("version")
    latest_versions = materialize(open_changes.groupBy("order_id").agg(latest_added))
    removals = latest_versions.filter("version IS NULL")
    if removals.isEmpty():
        return latest_versions
    fallback_versions = read_matching_rows(history, removals, ["order_id"]).filter(
        is_open()
    )
    candidates = latest_versions.union(fallback_versions.select("order_id", version))
    return candidates.groupBy("order_id").agg(F.max("version").alias("version"))
