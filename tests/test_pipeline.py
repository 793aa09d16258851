"""End-to-end pipeline tests. All malformed payloads and failures are synthetic."""

from dataclasses import replace

import pytest

from eventlake.layers.bronze import RAW_TABLE
from eventlake.layers.replay import BROKER_TIME_REPAIR
from eventlake.layers.silver import EVENTS_TABLE, QUARANTINE_TABLE
from eventlake.plans import queries
from eventlake.plans.pipeline import (
    LayerFailure,
    existing_tables,
    full_refresh,
    replay,
    run_pipeline,
)
from eventlake.plans.summaries import layer_totals
from eventlake.schemas import ORDER_CREATED, ORDER_UPDATED, PAYMENT_AUTHORIZED, RECORD
from eventlake.settings import SettingsError
from eventlake.sources.folders import FolderSource
from eventlake.streaming.jobs import LIVE_JOBS
from eventlake.tables import Table
from tests.compare import assert_same_rows, rows_of
from tests.rows import ParquetFeed, crash, make_payload, record

FIRST_BATCH = [
    record(make_payload(ORDER_CREATED, "a", 0, region="east", total_amount=10)),
    record(make_payload(ORDER_UPDATED, "a", 5, new_status="shipped")),
    record("junk"),
]
SECOND_BATCH = [
    record(make_payload(ORDER_UPDATED, "a", 2, new_status="pending")),
    record(
        make_payload(
            PAYMENT_AUTHORIZED, "a", 1, payment_id="p", method="card", amount=9.999
        )
    ),
    record(make_payload(ORDER_CREATED, "b", 0), topic="unsubscribed"),
]
EXPECTED_TOTALS = [
    ("bronze", "orders.created", 5, None),
    ("silver", "orders.created", 4, None),
    ("orders", "east", 1, 10.0),
    ("payments", "card", 1, 10.0),
    ("event_counts", ORDER_CREATED, 1, None),
    ("event_counts", ORDER_UPDATED, 2, None),
    ("event_counts", PAYMENT_AUTHORIZED, 1, None),
    ("history", None, 2, None),
    ("current_status", "shipped", 1, None),
]


@pytest.fixture
def broker(tmp_path):
    return ParquetFeed(tmp_path, RECORD)


@pytest.fixture
def settings(spark, broker):
    return queries.scratch_settings(spark, FolderSource(str(broker.folder)))


def make_crash_hooks(layer):
    return [lambda batch: crash(batch) if batch.flow.name == layer else None]


def get_table_heads(warehouse):
    return {table.spec.name: table.head() for table in existing_tables(warehouse)}


def test_processing_is_exactly_once_after_crash_in_each_layer(spark, broker, settings):
    broker.deliver(*FIRST_BATCH)
    run_pipeline(spark, settings)
    broker.deliver(*SECOND_BATCH)
    for layer in ("bronze", "silver", "gold_order_status_history"):
        with pytest.raises(LayerFailure) as exc_info:
            run_pipeline(spark, settings, make_crash_hooks(layer))
        assert exc_info.value.layer == layer
    warehouse = run_pipeline(spark, settings).warehouse
    assert_same_rows(layer_totals(warehouse), EXPECTED_TOTALS)

    heads_before = get_table_heads(warehouse)
    assert get_table_heads(run_pipeline(spark, settings).warehouse) == heads_before


def test_continuous_run_ingests_records_arriving_after_start(spark, broker, settings):
    continuous_settings = replace(
        settings, continuous=True, trigger_interval="100 milliseconds"
    )
    with run_pipeline(spark, continuous_settings) as run:
        for records in (SECOND_BATCH, FIRST_BATCH):
            broker.deliver(*records)
            run.catch_up()
        assert_same_rows(layer_totals(run.warehouse), EXPECTED_TOTALS)
        assert len(spark.streams.active) == 4
    assert not spark.streams.active


def test_layer_failure_stops_continuous_run_and_reports_layer(spark, broker, settings):
    continuous_settings = replace(
        settings, continuous=True, trigger_interval="100 milliseconds"
    )
    run = run_pipeline(spark, continuous_settings, make_crash_hooks("silver"))
    broker.deliver(*FIRST_BATCH)
    with pytest.raises(LayerFailure, match="layer silver failed"):
        run.wait()
    assert not spark.streams.active


def test_full_refresh_applies_new_rules_without_reading_broker(spark, broker, settings):
    broker.deliver(*FIRST_BATCH, *SECOND_BATCH)
    strict_settings = replace(
        settings, quarantine=True, extra_rules={"in_west": "region = 'west'"}
    )
    run_pipeline(spark, strict_settings)
    broker.deliver(record("not read by the refresh"))
    was_reset = full_refresh(spark, replace(settings, quarantine=True))

    warehouse = settings.warehouse(spark)
    assert [name for name, reset in was_reset.items() if not reset] == [RAW_TABLE.name]
    assert_same_rows(layer_totals(warehouse), EXPECTED_TOTALS)
    assert rows_of(
        warehouse.table(QUARANTINE_TABLE).read().select("message_value")
    ) == [("junk",)]
    assert run_pipeline(spark, settings).warehouse.table(RAW_TABLE).read().count() == 6


def test_full_refresh_changes_column_type_and_leaves_no_stale_rows(
    spark, broker, settings
):
    broker.deliver(record(make_payload(ORDER_UPDATED, "a", 0, shipping_fee=2.5)))
    run_pipeline(
        spark, replace(settings, extra_fields="shipping_fee string, channel string")
    )
    full_refresh(spark, replace(settings, extra_fields="shipping_fee double"))
    events_df = spark.table(f"{settings.database}.{EVENTS_TABLE.name}")
    assert (
        rows_of(events_df.select("shipping_fee")) == [(2.5,)]
        and "channel" not in events_df.columns
    )
    for table in spark.catalog.listTables(settings.database):
        assert (
            table.isTemporary
            or spark.table(f"{settings.database}.{table.name}").count() <= 1
        )


def test_small_input_files_are_coalesced_in_bronze_and_silver(spark, broker, settings):
    for _ in range(6):
        broker.deliver(*FIRST_BATCH)
    warehouse = run_pipeline(spark, settings).warehouse
    for spec in (RAW_TABLE, EVENTS_TABLE):
        assert len(warehouse.table(spec).read().inputFiles()) == 1


def test_interrupted_replay_recovers_messages_exactly_once(
    spark, broker, settings, monkeypatch
):
    settings = replace(
        settings, quarantine=True, extra_rules={"has_id": "order_id IS NOT NULL"}
    )
    bad_time_payloads = [
        make_payload(ORDER_CREATED, order_id, 0, event_time="soon")
        for order_id in ("a", None, "b")
    ]
    broker.deliver(*map(record, [*bad_time_payloads[:2], "junk"]))
    run_pipeline(spark, settings)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="crash made up"
    ):
        patch.setattr(Table, "replace", lambda *_: crash(None))
        replay(spark, settings, BROKER_TIME_REPAIR)
    broker.deliver(record(bad_time_payloads[2]))
    run_pipeline(spark, settings)

    assert rows_of(replay(spark, settings, BROKER_TIME_REPAIR).select("order_id")) == [
        ("b",)
    ]
    assert replay(spark, settings, BROKER_TIME_REPAIR).isEmpty()
    warehouse = settings.warehouse(spark)
    quarantined_df = warehouse.table(QUARANTINE_TABLE).read().select("message_value")
    assert_same_rows(quarantined_df, [("junk",), (bad_time_payloads[1],)])
    assert ("orders", None, 2, None) in rows_of(layer_totals(warehouse))


def test_live_jobs_run_with_pipeline_and_are_rebuilt_on_full_refresh(
    spark, broker, settings
):
    def get_row_counts():
        return {
            name: head.table_rows
            for name, head in get_table_heads(settings.warehouse(spark)).items()
        }

    with pytest.raises(SettingsError, match="forecast"):
        run_pipeline(spark, replace(settings, live_jobs=("forecast",)))
    settings = replace(settings, live_jobs=tuple(LIVE_JOBS), progress_log=True)
    broker.deliver(*FIRST_BATCH, *SECOND_BATCH)
    run_pipeline(spark, settings)
    counts_before = get_row_counts()
    assert (
        counts_before["live_order_payment_matches"]
        == counts_before["gold_payment_history"]
        == 1
    )
    full_refresh(spark, settings)
    assert get_row_counts() == counts_before


def test_progress_log_row_counts_reconcile_across_layers(spark, broker):
    for records in (FIRST_BATCH, SECOND_BATCH, FIRST_BATCH):
        broker.deliver(*records)
    source = FolderSource(str(broker.folder), options={"maxFilesPerTrigger": "1"})
    logging_settings = replace(
        queries.scratch_settings(spark, source), progress_log=True
    )
    entries = (
        run_pipeline(spark, logging_settings)
        .progress.read()
        .orderBy("batch_id")
        .collect()
    )
    bronze, silver, totals, history = (
        [entry for entry in entries if entry.layer == layer]
        for layer in ("bronze", "silver", "gold_totals", "gold_order_status_history")
    )
    expected_backlog = 8
    assert [entry.batch_id for entry in bronze] == [0, 1, 2]
    assert sum(entry.input_rows for entry in silver) == expected_backlog
    for entry in bronze:
        expected_backlog -= entry.input_rows
        assert (entry.written_rows, entry.backlog_rows) == (
            entry.input_rows,
            expected_backlog,
        )
    for layer in (totals, history):
        assert sum(e.input_rows for e in layer) == sum(e.written_rows for e in silver)
    assert all(
        layer[-1].backlog_rows == 0 for layer in (bronze, silver, totals, history)
    )
    assert all(entry.duration_seconds > 0 and entry.offsets for entry in entries)
