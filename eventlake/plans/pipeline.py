"""The end-to-end pipeline: broker, raw table, typed table, gold aggregates and history."""

import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.layers import bronze, gold, silver
from eventlake.layers.history import CURRENT_STATUS, STATUS_HISTORY, STATUS_UPDATES_VIEW
from eventlake.layers.replay import replay_quarantine
from eventlake.plans.progress import ProgressLog, progress_spec
from eventlake.settings import PipelineSettings, SettingsError
from eventlake.sources.records import BacklogGauge
from eventlake.streaming.flow import BatchListener, Flow
from eventlake.streaming.jobs import LIVE_JOBS
from eventlake.tables import ProtectedTableError, Table, TableSpec, Warehouse

# The tables that consumers read, from upstream to downstream.
TABLES = (
    bronze.RAW_TABLE,
    silver.EVENTS_TABLE,
    *(rollup.spec for rollup in gold.ROLLUPS),
    STATUS_HISTORY.spec,
)

# The table that each derived layer streams from.
_UPSTREAM_OF = {
    "silver": bronze.RAW_TABLE,
    "gold_totals": silver.EVENTS_TABLE,
    STATUS_HISTORY.spec.name: silver.EVENTS_TABLE,
}

# Derived tables that hold a flow's state or are only created under certain settings.
_SIDE_TABLES = (
    silver.QUARANTINE_TABLE,
    gold.RUNNING_TOTALS,
    *map(progress_spec, _UPSTREAM_OF),
    *(spec for job in LIVE_JOBS.values() for spec in job.tables),
)

_POLL_SECONDS = 2


class LayerFailure(RuntimeError):
    """Raised when a layer fails. Its progress is checkpointed, so a new run resumes from there."""

    def __init__(self, layer: str, cause: Exception) -> None:
        super().__init__(f"layer {layer} failed: {cause}")
        self.layer = layer


class PipelineRun:
    """The streaming queries of a run. If one fails, all are stopped and the failure is raised."""

    def __init__(self, warehouse: Warehouse, progress: ProgressLog | None) -> None:
        self.warehouse = warehouse
        self.progress = progress
        self.queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until all available data has reached the gold tables."""
        for layer, query in self.queries.items():
            with self._watching(layer):
                query.processAllAvailable()

    def finish(self) -> None:
        """Block until all triggered queries started so far have terminated."""
        for layer, query in self.queries.items():
            with self._watching(layer):
                query.awaitTermination()

    def wait(self) -> None:
        """Block until a continuous run is stopped or a layer fails, compacting tables meanwhile."""
        while all(query.isActive for query in self.queries.values()):
            self.compact_due()
            time.sleep(_POLL_SECONDS)
        self.stop()
        self.finish()

    def compact_due(self) -> None:
        """Compact tables that have accumulated enough commits, without blocking the streams."""
        for table in self.warehouse.opened():
            if table.is_compaction_due():
                table.compact()

    def stop(self) -> None:
        """Stop all layers. An interrupted batch is reprocessed by the next run."""
        for query in self.queries.values():
            query.stop()

    @contextmanager
    def _watching(self, layer: str) -> Iterator[None]:
        try:
            yield
        except StreamingQueryException as error:
            self.stop()
            raise LayerFailure(layer, error) from error


def run_pipeline(
    spark: SparkSession,
    settings: PipelineSettings,
    listeners: Sequence[BatchListener] = (),
) -> PipelineRun:
    """Ingest the data that arrived since the last run and update all tables.

    A triggered run processes the layers in order and returns when it is done. A continuous run
    returns immediately, leaving all layers running until it is stopped.
    """
    if unknown_jobs := set(settings.live_jobs) - LIVE_JOBS.keys():
        raise SettingsError(
            f"the live jobs {sorted(unknown_jobs)} are not among {list(LIVE_JOBS)}"
        )
    warehouse = settings.warehouse(spark)
    progress = None
    if settings.progress_log:
        progress = ProgressLog(warehouse, _backlogs(warehouse, settings))
        listeners = [progress, *listeners]
    interval = settings.trigger_interval if settings.continuous else None
    run = PipelineRun(warehouse, progress)
    try:
        for flows in _iter_layer_flows(warehouse, settings):
            for flow in flows:
                run.queries[flow.name] = flow.start(interval, listeners)
            if not settings.continuous:
                run.finish()
                run.compact_due()
    except BaseException:
        run.stop()
        raise
    return run


def full_refresh(spark: SparkSession, settings: PipelineSettings) -> dict[str, bool]:
    """Reset the derived tables and rebuild them from the raw table, without reading the broker.

    Returns whether each of ``TABLES`` was reset. The raw table is protected and keeps its progress.
    """
    warehouse = settings.warehouse(spark)
    for spec in filter(warehouse.has, _SIDE_TABLES):
        warehouse.reset(spec)
    # Reset downstream first, so an interruption leaves no checkpoint pointing at a reset source.
    was_reset = {spec.name: _try_reset(warehouse, spec) for spec in reversed(TABLES)}
    run_pipeline(spark, replace(settings, subscription=None, continuous=False))
    return was_reset


def replay(
    spark: SparkSession, settings: PipelineSettings, repair: Mapping[str, str]
) -> DataFrame:
    """Replay quarantined rows with ``repair``, update the gold tables and return the new events."""
    warehouse = settings.warehouse(spark)
    commit = replay_quarantine(warehouse, repair, settings.extra_rules)
    run_pipeline(spark, replace(settings, subscription=None, continuous=False))
    events_table = warehouse.table(silver.EVENTS_TABLE)
    return events_table.changes_of(commit.number).select(*events_table.schema.names)


def existing_tables(warehouse: Warehouse) -> list[Table]:
    """Open all tables that the pipeline and its change feed consumer have created."""
    ingestion_specs = (bronze.RESUME_POINTS, progress_spec("bronze"))
    specs = (*TABLES, *ingestion_specs, *_SIDE_TABLES, CURRENT_STATUS)
    return [warehouse.table(spec) for spec in specs if warehouse.has(spec)]


def _try_reset(warehouse: Warehouse, spec: TableSpec) -> bool:
    try:
        warehouse.reset(spec)
    except ProtectedTableError:
        return False
    return True


def _iter_layer_flows(
    warehouse: Warehouse, settings: PipelineSettings
) -> Iterator[list[Flow]]:
    """Yield each layer's flows in order. Derived layers stream from their upstream table."""

    def read_stream(source: Table, target: TableSpec) -> DataFrame:
        return source.read_stream(
            warehouse.table(target).feed_id, **settings.stream_options()
        )

    if settings.subscription:
        yield [bronze.ingest_flow(warehouse, settings.subscription, settings.rebalance)]
    raw_table = warehouse.table(bronze.RAW_TABLE)
    silver_flow = silver.parse_flow(
        warehouse,
        read_stream(raw_table, silver.EVENTS_TABLE),
        extra_fields=settings.extra_fields,
        extra_rules=settings.extra_rules,
        quarantine=settings.quarantine,
        rebalance=settings.rebalance,
    )
    yield [silver_flow]
    events_table = silver_flow.target
    history_stream = read_stream(events_table, STATUS_HISTORY.spec)
    STATUS_HISTORY.create_view(STATUS_UPDATES_VIEW, history_stream)
    live_flows = [
        job.flow(
            warehouse,
            read_stream(raw_table if job.reads_raw else events_table, job.tables[-1]),
        )
        for job in map(LIVE_JOBS.get, settings.live_jobs)
    ]
    yield [
        STATUS_HISTORY.flow(warehouse, history_stream),
        gold.totals_flow(warehouse, read_stream(events_table, gold.RUNNING_TOTALS)),
        *live_flows,
    ]


def _backlogs(
    warehouse: Warehouse, settings: PipelineSettings
) -> dict[str, BacklogGauge]:
    def build_table_gauge(spec: TableSpec) -> BacklogGauge:
        upstream = warehouse.table(spec)
        return lambda _, consumed_rows: upstream.head().table_rows - consumed_rows

    gauges = {layer: build_table_gauge(spec) for layer, spec in _UPSTREAM_OF.items()}
    if subscription := settings.subscription:
        gauges["bronze"] = subscription.source.backlog_gauge(
            warehouse.spark, subscription.topics
        )
    return gauges
