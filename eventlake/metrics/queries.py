"""Metric view queries. Each builds its source tables from a dataset directory."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventlake.layers import gold
from eventlake.layers.history import STATUS_HISTORY
from eventlake.metrics.registry import (
    CURRENT_STATUS_VIEW,
    EVENT_COUNTS_VIEW,
    ORDERS_VIEW,
    PAYMENTS_VIEW,
    STANDARD_VIEWS,
    STATUS_HISTORY_VIEW,
    MetricViews,
)
from eventlake.metrics.view import MetricView
from eventlake.runtime import run_together
from eventlake.schemas import EVENT
from eventlake.sources.datasets import read_table, table_path
from eventlake.tables import Warehouse
from eventlake.tables.catalog import quoted
from eventlake.tables.files import HadoopFiles

# Range of the dashboard's date filter (start inclusive, end exclusive).
SLICE_FROM = datetime(2025, 2, 1, tzinfo=UTC)
SLICE_UNTIL = datetime(2025, 3, 1, tzinfo=UTC)

# The dimension that populates each view's dashboard dropdown.
PICK_LIST_DIMENSIONS = {
    ORDERS_VIEW: "region",
    PAYMENTS_VIEW: "payment_method",
    EVENT_COUNTS_VIEW: "event_type",
    CURRENT_STATUS_VIEW: "new_status",
    STATUS_HISTORY_VIEW: "new_status",
}

WEEKLY_ORDERS_DEFINITION = """
version: 1.1
comment: Orders, buyers and order value by region and UTC week.
source: order_events
filter: event_type = 'order.created'
dimensions:
  - name: region
    expr: region
  - name: order_week
    expr: next_day(date_from_unix_date(floor(unix_seconds(event_time) / 86400) - 7), 'Monday')
measures:
  - {name: order_count, expr: count(*)}
  - {name: customers, expr: count(DISTINCT customer_id)}
  - {name: average_order_value, expr: avg(total_amount)}
"""

# The job that builds each view's source table from typed events.
_SOURCE_JOB = {
    ORDERS_VIEW: gold.ORDERS_BY_REGION.refresh,
    PAYMENTS_VIEW: gold.PAYMENTS_BY_METHOD.refresh,
    EVENT_COUNTS_VIEW: gold.EVENT_COUNTS_BY_TYPE.refresh,
    CURRENT_STATUS_VIEW: STATUS_HISTORY.backfill,
    STATUS_HISTORY_VIEW: STATUS_HISTORY.backfill,
}


def metric_views_deploy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deploy the five standard views and return the grand total of every measure."""

    def query_grand_totals(view: MetricView) -> DataFrame:
        measures = list(view.definition.measures)
        totals_df = view.query(measures=measures).select(
            lit(view.name).alias("view_name"),
            *(col(name).cast("double") for name in measures)
        )
        return totals_df.unpivot("view_name", measures, "measure_name", "measure_value")

    return reduce(
        DataFrame.union,
        map(query_grand_totals, _deploy_views(spark, sf_dir, *STANDARD_VIEWS)),
    )


def mv_orders_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order count and revenue by region, with a grand total row."""
    (view,) = _deploy_views(spark, sf_dir, ORDERS_VIEW)
    return _query_with_total(view, "region", ["order_count", "total_revenue"])


def mv_payments_by_method(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return payment count and amount by payment method, with a grand total row."""
    (view,) = _deploy_views(spark, sf_dir, PAYMENTS_VIEW)
    return _query_with_total(view, "payment_method", ["payment_count", "total_amount"])


def mv_event_counts_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return event counts by event type, with a grand total row."""
    (view,) = _deploy_views(spark, sf_dir, EVENT_COUNTS_VIEW)
    return _query_with_total(view, "event_type", ["event_count"])


def mv_order_status_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order's current status and its effective time."""
    (view,) = _deploy_views(spark, sf_dir, CURRENT_STATUS_VIEW)
    return view.query(["order_id", "new_status", "status_effective_time"], ["orders"])


def mv_current_orders_by_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orders by current status."""
    (view,) = _deploy_views(spark, sf_dir, CURRENT_STATUS_VIEW)
    return view.query(["new_status"], ["orders"])


def mv_order_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all status versions, flagging the current version of each order."""
    (view,) = _deploy_views(spark, sf_dir, STATUS_HISTORY_VIEW)
    return view.query(
        ["order_id", "new_status", "event_time", "is_current"], ["status_versions"]
    )


def mv_history_filtered_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count versions by status and current flag, filtering on an unselected time dimension."""
    (view,) = _deploy_views(spark, sf_dir, STATUS_HISTORY_VIEW)
    date_filter = (col("event_time") >= SLICE_FROM) & (col("event_time") < SLICE_UNTIL)
    return view.query(
        ["new_status", "is_current"], ["status_versions"], where=date_filter
    )


def mv_dimension_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct values of one dimension per view, for dashboard dropdowns."""

    def query_distinct_values(view: MetricView) -> DataFrame:
        dimension = PICK_LIST_DIMENSIONS[view.name]
        return view.query([dimension]).select(lit(view.name), lit(dimension), dimension)

    values_df = reduce(
        DataFrame.union,
        map(query_distinct_values, _deploy_views(spark, sf_dir, *PICK_LIST_DIMENSIONS)),
    )
    return values_df.toDF("view_name", "dimension_name", "dimension_value")


def mv_custom_view_all_grains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register a view with non-additive measures on typed events and query it at four grains."""
    database = Warehouse.scratch(spark).database
    location = HadoopFiles(spark, table_path(sf_dir, "order_events")).root
    spark.catalog.createTable(
        quoted(database, "order_events"), location, "parquet", EVENT
    )
    view = MetricViews(spark, database).register(
        "mv_weekly_orders", WEEKLY_ORDERS_DEFINITION
    )
    grains = {
        "region_week": ["region", "order_week"],
        "region": ["region"],
        "week": ["order_week"],
        "total": [],
    }
    return view.query_grains(
        grains, ["order_count", "customers", "average_order_value"]
    )


def _deploy_views(
    spark: SparkSession, sf_dir: str, *view_names: str
) -> list[MetricView]:
    """Build the required gold tables in a scratch warehouse and deploy the views."""
    warehouse = Warehouse.scratch(spark)
    events = read_table(spark, sf_dir, "order_events")
    jobs = {_SOURCE_JOB[name] for name in view_names}
    run_together(spark, (partial(job, warehouse, events) for job in jobs))
    return MetricViews(spark, warehouse.database).deploy(view_names)


def _query_with_total(
    view: MetricView, dimension: str, measures: list[str]
) -> DataFrame:
    return view.query_grains({False: [dimension], True: []}, measures, label="is_total")
