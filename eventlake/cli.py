"""Run, maintain and query an eventlake warehouse."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import yaml
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake.layers import silver
from eventlake.layers.history import (
    CURRENT_STATUS,
    STATUS_HISTORY,
    upsert_status_changes,
)
from eventlake.layers.publish import publish
from eventlake.metrics.definition import MetricViewError
from eventlake.metrics.registry import STANDARD_VIEWS, MetricViews
from eventlake.models import delivery, unpaid
from eventlake.models.features import order_facts
from eventlake.plans.pipeline import (
    LayerFailure,
    existing_tables,
    full_refresh,
    replay,
    run_pipeline,
)
from eventlake.plans.reports import REPORTS, Inputs
from eventlake.session import start_session
from eventlake.settings import Config, PipelineSettings, SettingsError, destination_from
from eventlake.sources.datasets import read_outbox
from eventlake.streaming.flow import LostProgressError
from eventlake.tables import TableSpec, Warehouse

MODELS = {"delivery_time": delivery, "unpaid_order": unpaid}

_USER_ERRORS = (
    SettingsError,
    MetricViewError,
    LayerFailure,
    LostProgressError,
    AnalysisException,
)


class Commands:
    """One method per command; its docstring is the command's help text."""

    def __init__(
        self, spark: SparkSession, config: Config, options: argparse.Namespace
    ) -> None:
        self.spark = spark
        self.config = config
        self.options = options

    def run(self) -> None:
        """Take in new messages and update all tables, once or continuously."""
        settings = PipelineSettings.from_config(self.config)
        with run_pipeline(self.spark, settings) as run:
            run.wait()
        _print_tables(run.warehouse)

    def refresh(self) -> None:
        """Reset the derived tables and rebuild them from the raw table."""
        settings = PipelineSettings.from_config(self.config, ingest=False)
        for name, was_reset in full_refresh(self.spark, settings).items():
            print(f"{name}: {'rebuilt' if was_reset else 'protected, kept'}")

    def backfill(self) -> None:
        """Replace the status history with one built from the whole typed table."""
        warehouse = self._warehouse()
        table = STATUS_HISTORY.backfill(
            warehouse, warehouse.table(silver.EVENTS_TABLE).read()
        )
        print(f"{table.spec.name}: {table.head().table_rows} versions")

    def repair(self) -> None:
        """Correct the wrong versions of the status history from the typed table, and list them."""
        self._deliver(STATUS_HISTORY.repair(self._warehouse(), self._events()))

    def replay(self) -> None:
        """Repair quarantined messages, and move those that then pass into all derived tables."""
        settings = PipelineSettings.from_config(self.config, ingest=False)
        recovered = replay(self.spark, settings, dict(self.options.repairs))
        print(f"recovered {recovered.count()} messages")

    def follow(self) -> None:
        """Bring the table of current statuses up to date from the history's change feed."""
        warehouse = self._warehouse()
        current = warehouse.table(CURRENT_STATUS)
        upsert_status_changes(warehouse.table(STATUS_HISTORY.spec), current)
        print(f"{current.spec.name}: {current.head().table_rows} orders")

    def publish(self) -> None:
        """Send the pending events of an outbox folder to their topics."""
        sent = publish(
            read_outbox(self.spark, self.options.folder), destination_from(self.config)
        )
        print(f"sent {sent} messages")

    def status(self) -> None:
        """Show each table's size and latest commit, and the failures of the quality rules."""
        warehouse = self._warehouse()
        _print_tables(warehouse)
        rules = (*silver.EVENT_RULES, *self.config.section("eventlake.rule."))
        silver.get_rule_counts(warehouse.table(silver.EVENTS_TABLE), rules).show(
            truncate=False
        )

    def compact(self) -> None:
        """Rewrite small files, and list the folders that new readers no longer open."""
        for table in existing_tables(self._warehouse()):
            table.compact()
            for folder in table.superseded_folders():
                print(folder)

    def deploy(self) -> None:
        """Create or replace the standard metric views, and those of the given YAML files."""
        views = self._views()
        for view in (*views.deploy(), *map(views.register_file, self.options.files)):
            print(view.name)

    def metric(self) -> None:
        """Ask a metric view for dimensions and measures."""
        views, options = self._views(), self.options
        if options.view.endswith((".yaml", ".yml")):
            view = views.register_file(Path(options.view))
        elif options.view in STANDARD_VIEWS and options.view not in views:
            (view,) = views.deploy([options.view])
        else:
            view = views[options.view]
        self._deliver(view.query(options.by, options.measures, options.where))

    def report(self) -> None:
        """Run an audit or an analysis on the stored tables."""
        products_path = self.config.get("eventlake.products.path")
        given = Inputs(self._warehouse(), self.options.at, products_path)
        self._deliver(REPORTS[self.options.name].run(given))

    def train(self) -> None:
        """Learn a model from the events before a cutoff, and save it in a new folder."""
        MODELS[self.options.model].train(
            self._events(), self.options.cutoff, self.options.folder
        )

    def score(self) -> None:
        """Apply a saved model to the orders created since a given time."""
        orders = order_facts(self._events()).filter(
            col("created_at") >= self.options.since
        )
        self._deliver(MODELS[self.options.model].predict(orders, self.options.folder))

    def _warehouse(self) -> Warehouse:
        return PipelineSettings.from_config(self.config, ingest=False).warehouse(
            self.spark
        )

    def _events(self) -> DataFrame:
        return self._warehouse().table(silver.EVENTS_TABLE).read()

    def _views(self) -> MetricViews:
        warehouse = self._warehouse()
        # Opening the tables enters them in the catalog, which may be new to this session.
        existing_tables(warehouse)
        return MetricViews(self.spark, warehouse.database)

    def _deliver(self, result: DataFrame) -> None:
        if not self.options.save_as:
            result.show(self.options.show, truncate=False)
            return
        name = f"report_{self.options.save_as}"
        table = self._warehouse().table(
            TableSpec(name, "A saved result.", result.schema)
        )
        print(f"{name}: {table.replace(result).table_rows} rows")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    spark = start_session()
    config = Config.of_session(spark, options.config | dict(options.set))
    try:
        options.command(Commands(spark, config, options))
    except _USER_ERRORS as error:
        print(f"eventlake: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventlake", description=__doc__)
    parser.add_argument(
        "--config", type=_settings_file, default={}, help="YAML file of settings"
    )
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(method: Callable, has_result: bool = False) -> argparse.ArgumentParser:
        command = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        command.set_defaults(command=method)
        if has_result:
            command.add_argument("--show", type=int, default=50, help="rows to print")
            command.add_argument(
                "--save-as", metavar="NAME", help="store all rows as report_NAME"
            )
        return command

    now = datetime.now(UTC)
    for method in (Commands.run, Commands.refresh, Commands.backfill, Commands.follow):
        add(method)
    add(Commands.repair, has_result=True)
    add(Commands.replay).add_argument(
        "repairs", type=_setting, nargs="*", metavar="COLUMN=SQL"
    )
    add(Commands.publish).add_argument("folder")
    add(Commands.status)
    add(Commands.compact)
    add(Commands.deploy).add_argument("files", type=Path, nargs="*")

    metric = add(Commands.metric, has_result=True)
    metric.add_argument("view", help="a view's name, or a YAML file that defines one")
    metric.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metric.add_argument("--measures", nargs="+", default=[], metavar="MEASURE")
    metric.add_argument("--where", help="a SQL condition on dimensions")

    report = add(Commands.report, has_result=True)
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "\n".join(
        f"{name}\n    {entry.purpose}" for name, entry in REPORTS.items()
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the reports below"
    )
    report.add_argument(
        "--at", type=_instant, default=now, help="report time; now by default"
    )

    train = add(Commands.train)
    score = add(Commands.score, has_result=True)
    for command in (train, score):
        command.add_argument("model", choices=MODELS)
        command.add_argument("folder")
    train.add_argument("--cutoff", type=_instant, default=now)
    score.add_argument("--since", type=_instant, required=True)
    return parser


def _settings_file(path: str) -> dict[str, str]:
    try:
        settings = yaml.load(Path(path).read_text("utf-8"), Loader=yaml.BaseLoader)
    except (OSError, yaml.YAMLError) as error:
        raise argparse.ArgumentTypeError(f"can't read {path} as YAML") from error
    if not isinstance(settings, dict) or not all(
        isinstance(v, str) for v in settings.values()
    ):
        raise argparse.ArgumentTypeError(f"{path} must map each key to one value")
    return settings


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("write a setting as KEY=VALUE")
    return key, value


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _print_tables(warehouse: Warehouse) -> None:
    for table in existing_tables(warehouse):
        head = table.head()
        latest = (
            f"commit {head.number} at {head.committed_at}"
            if head.number
            else "no commit"
        )
        print(f"{table.spec.name}: {head.table_rows} rows, {latest}")
