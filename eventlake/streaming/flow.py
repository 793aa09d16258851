"""Streaming flows that apply each micro-batch to their output tables exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlake.runtime import scratch_scope
from eventlake.tables import Batch, Table


class LostProgressError(RuntimeError):
    """Raised when a flow has no checkpoint but has already written to its target table."""


@dataclass(frozen=True)
class AppliedBatch:
    """A micro-batch that has been written but not yet committed to Spark's checkpoint."""

    flow: "Flow"
    query_id: str
    batch: Batch
    rows: DataFrame
    started_at: datetime
    finished_at: datetime


BatchListener = Callable[[AppliedBatch], None]


@dataclass(frozen=True)
class Flow:
    """Passes each batch of ``source`` to ``apply``, which writes ``target`` and any other tables.

    After a failure, Spark replays the uncommitted batch. ``apply`` passes the ``Batch`` to every
    write, so tables that already committed it skip it. The checkpoint is stored with ``target``, so
    resetting that table also resets the flow. If the checkpoint is missing, the flow fails to
    start unless it is ``idempotent``, meaning that reprocessing the whole source changes nothing.
    """

    name: str
    source: DataFrame
    target: Table
    apply: Callable[[DataFrame, Batch], object]
    output_mode: str = "append"
    idempotent: bool = False

    def start(
        self, interval: str | None = None, listeners: Sequence[BatchListener] = ()
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        committed_flows = (
            name.rpartition(":")[0] for name in self.target.head().last_batches
        )
        checkpoint_missing = (
            self.name in committed_flows and not self.target.has_progress(self.name)
        )
        if checkpoint_missing and not self.idempotent:
            raise LostProgressError(
                f"the checkpoint of {self.name} is gone, and starting over would count rows of "
                f"{self.target.spec.name} twice; restore it, or do a full refresh"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs are only unique within a checkpoint, which the query ID identifies.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch = Batch(f"{self.name}:{query_id}", batch_id)
            started_at = datetime.now(UTC)
            with scratch_scope(self.target.spark):
                self.apply(batch_df, batch)
            applied = AppliedBatch(
                self, query_id, batch, batch_df, started_at, datetime.now(UTC)
            )
            for listener in listeners:
                listener(applied)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.target.progress_folder(self.name))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def run(self, listeners: Sequence[BatchListener] = ()) -> Table:
        """Process all new data since the last run and return the target table."""
        self.start(listeners=listeners).awaitTermination()
        return self.target
