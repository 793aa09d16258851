"""A per-batch progress log of each layer, for monitoring the pipeline."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from eventlake.layers.bronze import RAW_TABLE
from eventlake.runtime import cached
from eventlake.sources.records import BacklogGauge
from eventlake.streaming.flow import AppliedBatch
from eventlake.tables import TableSpec, Warehouse

_COLUMNS = (
    "layer string, batch_id bigint, started_at timestamp, duration_seconds double, "
    "input_rows bigint, written_rows bigint, backlog_rows bigint, offsets array<struct<"
    "topic: string, partition: int, first_offset: bigint, last_offset: bigint, records: bigint>>"
)


def progress_spec(layer: str) -> TableSpec:
    """Return a layer's progress table spec. Layers run concurrently, so each has its own table."""
    return TableSpec(
        f"progress_{layer}", f"One row per batch of the layer {layer}.", _COLUMNS
    )


class ProgressLog:
    """A batch listener for the layers named in ``backlogs``. A replayed batch is logged once."""

    def __init__(
        self, warehouse: Warehouse, backlogs: Mapping[str, BacklogGauge]
    ) -> None:
        self._backlogs = backlogs
        self._tables = {
            layer: warehouse.table(progress_spec(layer)) for layer in backlogs
        }

    def __call__(self, applied: AppliedBatch) -> None:
        """Log the batch's metrics and the broker offset ranges of its rows."""
        layer, batch = applied.flow.name, applied.batch
        if layer not in self._tables:
            return
        table = self._tables[layer]
        offset_ranges_df = (
            _read_batch_positions(applied)
            .groupBy("topic", "partition")
            .agg(
                F.min("offset").alias("first_offset"),
                F.max("offset").alias("last_offset"),
                count("*").alias("records"),
            )
        )
        # The collected list has one element per broker partition, regardless of batch size.
        summary_df = offset_ranges_df.agg(
            zeroifnull(F.sum("records")).alias("input_rows"),
            sort_array(collect_list(struct("*"))).alias("offsets"),
        )
        with cached(summary_df):
            consumed = (
                table.head().metrics.get("consumed_rows", 0)
                + summary_df.first().input_rows
            )
            fields = {
                "layer": layer,
                "batch_id": batch.number,
                "started_at": applied.started_at,
                "duration_seconds": (
                    applied.finished_at - applied.started_at
                ).total_seconds(),
                "written_rows": applied.flow.target.head().rows,
                "backlog_rows": self._backlogs[layer](applied.query_id, consumed),
            }
            log_df = summary_df.withColumns(
                {name: lit(value) for name, value in fields.items()}
            )
            table.append(log_df, batch, {"consumed_rows": consumed})

    def read(self) -> DataFrame:
        """Return the log entries of all layers."""
        return reduce(
            DataFrame.union, (table.read() for table in self._tables.values())
        )


def _read_batch_positions(applied: AppliedBatch) -> DataFrame:
    """Return the batch's rows. Ingested rows come from the raw table to avoid a broker re-read."""
    target = applied.flow.target
    return (
        target.changes_of(target.head().number)
        if target.spec == RAW_TABLE
        else applied.rows
    )
