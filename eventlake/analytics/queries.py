"""Report queries over the typed events in a dataset folder."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from eventlake.analytics import (
    customers,
    orders,
    products,
    revenue,
    reversals,
    sketches,
    status,
)
from eventlake.sources.datasets import read_table
from eventlake.tables import Warehouse

# The reporting quarter, the report timestamp, and the timestamp for point-in-time lookups.
SNAPSHOT_START_DATE = date(2025, 1, 6)
SNAPSHOT_END_DATE = date(2025, 3, 30)
REPORT_TIME = datetime(2025, 3, 31, tzinfo=UTC)
AS_OF_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def status_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per order status change, collapsing consecutive duplicate statuses."""
    return status.spans(_events(spark, sf_dir))


def status_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order's status as of ``AS_OF_TIME`` and whether late updates corrected it."""
    return status.as_of(_events(spark, sf_dir), AS_OF_TIME)


def status_daily_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orders by status at the end of each day of the quarter, for backlog charts."""
    return status.daily_snapshot(
        _events(spark, sf_dir), SNAPSHOT_START_DATE, SNAPSHOT_END_DATE
    )


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count status transitions and measure the time spent in the preceding status."""
    return status.transitions(_events(spark, sf_dir))


def status_at_payment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the order status as of each payment, to find charges on cancelled orders."""
    return status.at_payment(_events(spark, sf_dir))


def stuck_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders that have been in the same non-terminal status for more than a week."""
    return status.stuck(_events(spark, sf_dir), REPORT_TIME)


def order_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh and return the gold table with one row per order."""
    return orders.refresh_lifecycle_table(
        Warehouse.scratch(spark), _events(spark, sf_dir)
    ).read()


def payment_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile payments to find unpaid, underpaid and overpaid orders, and orphan payments."""
    return orders.reconcile_payments(_events(spark, sf_dir))


def double_charges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find repeat charges for the same order and amount within a day, for refund review."""
    return orders.double_charges(_events(spark, sf_dir))


def order_funnel_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the orders in each region that were paid, shipped and delivered, in that sequence."""
    return orders.funnel_by_region(_events(spark, sf_dir))


def settlement_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group orders that share payments and must be reconciled together."""
    return orders.settlement_groups(_events(spark, sf_dir))


def daily_revenue_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily revenue per region, with rolling seven-day and running totals."""
    return revenue.daily_by_region(_events(spark, sf_dir))


def revenue_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how late-arriving orders changed each day's revenue after it was first reported."""
    return revenue.restatements(_events(spark, sf_dir))


def revenue_without_resends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much duplicate creation events inflate each region's revenue."""
    return revenue.without_resends(_events(spark, sf_dir))


def net_revenue_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute revenue per region, net of cancellations and returns."""
    return reversals.net_revenue(_events(spark, sf_dir))


def refunds_due(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find paid orders that were cancelled or returned, with the amount to refund."""
    return reversals.refunds_due(_events(spark, sf_dir))


def payment_mix_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each region's payments by payment method."""
    return revenue.payment_mix(_events(spark, sf_dir))


def top_products_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products in each region by order count."""
    return products.top_by_region(_events(spark, sf_dir))


def catalog_price_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare selling prices with the catalog, including unlisted and unsold products."""
    catalog = read_table(spark, sf_dir, "product_catalog")
    return products.price_check(_events(spark, sf_dir), catalog)


def frequent_product_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all sets of products that are frequently ordered together."""
    return products.frequent_sets(_events(spark, sf_dir))


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of each week's new customers who order again in later weeks."""
    return customers.cohort_retention(_events(spark, sf_dir))


def approx_active_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct orders per day, week and overall."""
    sketch_table = sketches.refresh_order_sketches(
        Warehouse.scratch(spark), _events(spark, sf_dir)
    )
    return sketches.active_orders(sketch_table.read())


def approx_lag_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of event-to-broker latency per topic."""
    return sketches.delay_percentiles(_events(spark, sf_dir))


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "order_events")
