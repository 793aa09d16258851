"""Registry of named audit and analytics reports that run on the pipeline's stored tables."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from eventlake.analytics import (
    customers,
    orders,
    products,
    revenue,
    reversals,
    sketches,
    status,
)
from eventlake.audits import delivery, ordering, payloads, totals, volume
from eventlake.layers import bronze, gold, silver
from eventlake.layers.history import STATUS_HISTORY
from eventlake.models.segments import segment_customers
from eventlake.settings import SettingsError
from eventlake.sources.datasets import SCHEMAS
from eventlake.streaming import hot_keys
from eventlake.streaming.jobs import LIVE_JOBS
from eventlake.tables import Table, Warehouse

SNAPSHOT_PERIOD = timedelta(days=90)


class Inputs:
    """Inputs available to reports: the stored tables and the as-of time."""

    def __init__(
        self, warehouse: Warehouse, now: datetime, products_path: str = ""
    ) -> None:
        self._warehouse = warehouse
        self._products_path = products_path
        self.now = now
        self.today = now.astimezone(UTC).date()
        self.first_day = self.today - SNAPSHOT_PERIOD
        # Read downstream tables first so none is ahead of its source while the pipeline runs.
        self.totals = gold.read_stored_totals(warehouse)
        self.versions = warehouse.table(STATUS_HISTORY.spec).read()
        self.events = warehouse.table(silver.EVENTS_TABLE).read()
        self.raw = warehouse.table(bronze.RAW_TABLE).read()

    @property
    def records(self) -> DataFrame:
        """The raw messages with Kafka's ``key`` and ``value`` column names."""
        return self.raw.withColumnsRenamed(
            {"message_key": "key", "message_value": "value"}
        )

    @property
    def products(self) -> DataFrame:
        """The product catalog."""
        if not self._products_path:
            raise SettingsError("the setting eventlake.products.path is missing")
        reader = self._warehouse.spark.read.schema(SCHEMAS["product_catalog"])
        return reader.parquet(self._products_path)

    @property
    def order_sketches(self) -> DataFrame:
        """The daily sketches of order IDs."""
        return self._kept_by("order_sketches").read()

    @property
    def key_sketches(self) -> Table:
        """The sketches of the most frequent keys."""
        return self._kept_by("hot_keys")

    def _kept_by(self, job_name: str) -> Table:
        (spec,) = LIVE_JOBS[job_name].tables
        if (
            not self._warehouse.has(spec)
            or not self._warehouse.table(spec).head().number
        ):
            raise SettingsError(
                f"this report needs a run with {job_name} in eventlake.live.jobs"
            )
        return self._warehouse.table(spec)


class Report:
    """A report function and the names of the ``Inputs`` attributes passed to it."""

    def __init__(self, compute: Callable[..., DataFrame], *input_names: str) -> None:
        self._compute = compute
        self._inputs = input_names

    @property
    def purpose(self) -> str:
        """A one-line description, taken from the report function's docstring."""
        return (self._compute.__doc__ or "").partition("\n")[0]

    def run(self, inputs: Inputs) -> DataFrame:
        """Compute the report from ``inputs``."""
        return self._compute(*(getattr(inputs, name) for name in self._inputs))


REPORTS = {
    "active_orders": Report(sketches.active_orders, "order_sketches"),
    "cohort_retention": Report(customers.cohort_retention, "events"),
    "customer_segments": Report(segment_customers, "events", "today"),
    "daily_revenue": Report(revenue.daily_by_region, "events"),
    "delay_percentiles": Report(sketches.delay_percentiles, "events"),
    "double_charges": Report(orders.double_charges, "events"),
    "field_drift": Report(payloads.field_drift, "raw"),
    "frequent_product_sets": Report(products.frequent_sets, "events"),
    "gold_consistency": Report(totals.compare_totals, "totals", "events"),
    "history_integrity": Report(ordering.history_faults, "versions"),
    "hot_keys": Report(hot_keys.hot_keys, "key_sketches"),
    "ingest_lag": Report(delivery.ingest_lag, "raw"),
    "label_variants": Report(payloads.label_variants, "events"),
    "late_updates": Report(ordering.late_updates, "events"),
    "layer_reconciliation": Report(
        volume.reconcile_layers, "raw", "events", "versions"
    ),
    "lost_values": Report(payloads.lost_values, "raw"),
    "masked_statuses": Report(ordering.masked_statuses, "events"),
    "net_revenue": Report(reversals.net_revenue, "events"),
    "offset_gaps": Report(delivery.offset_gaps, "raw"),
    "order_funnel": Report(orders.funnel_by_region, "events"),
    "order_lifecycle": Report(orders.lifecycle, "events"),
    "order_lines": Report(silver.order_lines, "events"),
    "partition_skew": Report(delivery.partition_skew, "records"),
    "payment_mix": Report(revenue.payment_mix, "events"),
    "payment_reconciliation": Report(orders.reconcile_payments, "events"),
    "price_check": Report(products.price_check, "events", "products"),
    "raw_inventory": Report(bronze.daily_inventory, "raw"),
    "refunds_due": Report(reversals.refunds_due, "events"),
    "resent_messages": Report(delivery.resent_messages, "raw"),
    "revenue_restatements": Report(revenue.restatements, "events"),
    "revenue_without_resends": Report(revenue.without_resends, "events"),
    "settlement_groups": Report(orders.settlement_groups, "events"),
    "split_keys": Report(ordering.split_keys, "events"),
    "status_as_of": Report(status.as_of, "events", "now"),
    "status_at_payment": Report(status.at_payment, "events"),
    "status_snapshot": Report(status.daily_snapshot, "events", "first_day", "today"),
    "status_spans": Report(status.spans, "events"),
    "status_transitions": Report(status.transitions, "events"),
    "stuck_orders": Report(status.stuck, "events", "now"),
    "top_products": Report(products.top_by_region, "events"),
    "topic_routing": Report(payloads.topic_routing, "raw"),
    "volume_alerts": Report(volume.volume_alerts, "events"),
}
