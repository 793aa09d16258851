"""Registry of metric views, stored in the Spark catalog alongside their source tables.

Each metric view is a catalog view over its filtered source, with the YAML definition stored as a
property. It is visible to all sessions sharing the catalog and always reads the latest commits.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from eventlake.metrics.definition import Definition, MetricViewError
from eventlake.metrics.view import MetricView
from eventlake.tables.catalog import invalidate_file_listings, quoted, replace_view

ORDERS_VIEW = "mv_gold_orders_by_region"
PAYMENTS_VIEW = "mv_gold_payments_by_method"
EVENT_COUNTS_VIEW = "mv_gold_event_counts_by_type"
CURRENT_STATUS_VIEW = "mv_gold_order_status_current"
STATUS_HISTORY_VIEW = "mv_gold_order_status_history"
STANDARD_VIEWS = (
    ORDERS_VIEW,
    PAYMENTS_VIEW,
    EVENT_COUNTS_VIEW,
    CURRENT_STATUS_VIEW,
    STATUS_HISTORY_VIEW,
)

_DEFINITION_PROPERTY = "eventlake.metric.definition"


class MetricViews:
    """Registry of the metric views in one database."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self._spark = spark
        self._database = database

    def register(self, name: str, yaml_text: str) -> MetricView:
        """Create or replace a view. The catalog is unchanged if the definition fails validation.

        Unqualified table names resolve against this registry's database.
        """
        definition = Definition.from_yaml(yaml_text)
        with self._as_current_database():
            try:
                candidate = MetricView(
                    name, definition, self._spark.sql(definition.rows_sql())
                )
                if definition.dimensions:
                    candidate.query(
                        list(definition.dimensions), list(definition.measures)
                    )
                if definition.measures:
                    candidate.query(measures=list(definition.measures))
            except AnalysisException as error:
                raise MetricViewError(
                    f"{name} can't be defined: {error.getMessage()}"
                ) from error
            # Hex-encode the YAML: Spark redacts property values containing words such as "token".
            properties = {_DEFINITION_PROPERTY: yaml_text.encode().hex()}
            full_name = quoted(self._database, name)
            replace_view(
                self._spark,
                full_name,
                definition.comment,
                properties,
                definition.rows_sql(),
            )
        return MetricView(name, definition, self._spark.table(full_name))

    def register_file(self, path: Traversable) -> MetricView:
        """Create or replace a view from a YAML file, using the file stem as the view name."""
        return self.register(path.name.rpartition(".")[0], path.read_text("utf-8"))

    def deploy(self, names: Iterable[str] = STANDARD_VIEWS) -> list[MetricView]:
        """Create or replace the standard views on the gold tables."""
        return [
            self.register_file(files(__package__) / "views" / f"{n}.yaml")
            for n in names
        ]

    def __contains__(self, name: str) -> bool:
        return self._stored_yaml(name) is not None

    def __getitem__(self, name: str) -> MetricView:
        """Load a registered view over the latest source data."""
        yaml_text = self._stored_yaml(name)
        if yaml_text is None:
            raise MetricViewError(f"{self._database} has no metric view {name!r}")
        invalidate_file_listings(self._spark)
        source_df = self._spark.table(quoted(self._database, name))
        return MetricView(name, Definition.from_yaml(yaml_text), source_df)

    def _stored_yaml(self, name: str) -> str | None:
        full_name = quoted(self._database, name)
        if not self._spark.catalog.tableExists(full_name):
            return None
        encoded = dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect()
        ).get(_DEFINITION_PROPERTY)
        return bytes.fromhex(encoded).decode() if encoded else None

    @contextmanager
    def _as_current_database(self) -> Iterator[None]:
        catalog = self._spark.catalog
        previous_database = (
            f"{quoted(catalog.currentCatalog())}.{catalog.currentDatabase()}"
        )
        self._spark.sql(f"USE {quoted(self._database)}")
        try:
            yield
        finally:
            self._spark.sql(f"USE {previous_database}")
