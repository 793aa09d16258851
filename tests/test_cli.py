"""End-to-end CLI tests, from publishing an outbox to querying the tables."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
import yaml

from eventlake.cli import main
from eventlake.plans.reports import REPORTS, Inputs
from eventlake.schemas import TOPICS
from eventlake.settings import Config, PipelineSettings, SettingsError
from eventlake.sources.datasets import table_path
from eventlake.streaming.jobs import LIVE_JOBS


def load_settings(path: Path) -> PipelineSettings:
    return PipelineSettings.from_config(
        Config(yaml.load(path.read_text(), yaml.BaseLoader))
    )


@pytest.fixture(scope="module")
def config_file(spark, odd_shop, tmp_path_factory):
    """Publish the outbox, run the pipeline and return the path of the config file used."""
    base_dir = tmp_path_factory.mktemp("cli")
    settings = {
        "eventlake.location": f"{base_dir}/warehouse",
        "eventlake.database": "cli_shop",
        "eventlake.destination.path": f"{base_dir}/broker",
        "eventlake.source": "parquet",
        "eventlake.source.path": f"{base_dir}/broker",
        "eventlake.live.jobs": "hot_keys,order_sketches",
        "kafka.topic": ",".join(TOPICS),
    }
    path = base_dir / "settings.yaml"
    path.write_text(yaml.dump(settings))
    assert main(["--config", str(path), "publish", odd_shop]) == 0
    assert main(["--config", str(path), "run"]) == 0
    return path


@pytest.fixture
def output_of(config_file, capsys):
    def run_command(command: str) -> str:
        assert main(["--config", str(config_file), *command.split()]) == 0
        return capsys.readouterr().out

    return run_command


def test_maintenance_commands_preserve_row_counts(output_of):
    count_command = (
        "metric mv_gold_order_status_history --by is_current --measures status_versions"
    )
    counts_before = sorted(output_of(count_command).splitlines())
    assert "raw_kafka_orders: protected, kept" in output_of("refresh")
    assert "versions" in output_of("backfill")
    assert "silver_order_events/commits/000000001" in output_of("compact")
    assert "insert" not in output_of("repair")
    assert output_of("replay event_time=kafka_timestamp") == "recovered 0 messages\n"
    assert len(output_of("deploy").split()) == 5
    assert "raw_kafka_orders: 135 rows, commit 1" in output_of("status")
    assert sorted(output_of(count_command).splitlines()) == counts_before


def test_report_can_be_saved_as_table(spark, output_of):
    output = output_of("report order_funnel --save-as funnel")
    assert (
        output
        == f"report_funnel: {spark.table('cli_shop.report_funnel').count()} rows\n"
    )


def test_score_uses_saved_model(output_of, tmp_path):
    model_args = f"delivery_time {tmp_path}/model"
    output_of(f"train {model_args} --cutoff 2025-03-03")
    assert "predicted_hours" in output_of(f"score {model_args} --since 2025-03-03")


def test_all_reports_resolve_against_stored_tables(spark, config_file, odd_shop):
    warehouse = load_settings(config_file).warehouse(spark)
    inputs = Inputs(
        warehouse, datetime.now(UTC), table_path(odd_shop, "product_catalog")
    )
    assert all(report.run(inputs).columns for report in REPORTS.values())
    assert {
        row.is_consistent for row in REPORTS["gold_consistency"].run(inputs).collect()
    } == {True}


def test_help_describes_each_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    output = capsys.readouterr().out
    assert all(
        r.purpose.endswith(".") and r.purpose in output for r in REPORTS.values()
    )


@pytest.mark.parametrize(
    ("name", "setting"), [("price_check", "products.path"), ("hot_keys", "live.jobs")]
)
def test_report_error_names_missing_setting(warehouse, name, setting):
    with pytest.raises(SettingsError, match=setting):
        REPORTS[name].run(Inputs(warehouse, datetime.now(UTC)))


def test_follow_syncs_current_status_from_history(spark, output_of):
    open_versions_df = spark.table("cli_shop.gold_order_status_history").filter(
        "__END_AT IS NULL"
    )
    assert (
        output_of("follow")
        == f"order_current_status: {open_versions_df.count()} orders\n"
    )
    assert f"order_current_status: {open_versions_df.count()} rows" in output_of(
        "status"
    )


def test_missing_setting_prints_error_and_exits_nonzero(spark, capsys):
    assert main(["--set", "eventlake.location=/nowhere", "run"]) == 1
    assert "kafka.topic is missing" in capsys.readouterr().err


def test_example_settings_are_valid():
    settings = load_settings(Path(__file__).parents[1] / "examples" / "pipeline.yaml")
    assert settings.subscription.topics == TOPICS
    assert set(settings.live_jobs) <= LIVE_JOBS.keys()
