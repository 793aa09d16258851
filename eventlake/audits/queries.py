"""Entry points that run the audits against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.audits import delivery, ordering, payloads, totals, volume
from eventlake.layers.history import STATUS_HISTORY, nest_bounds
from eventlake.layers.silver import parse_flow
from eventlake.sources.datasets import read_table, stream_table
from eventlake.tables import Warehouse


def offset_gap_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offsets missing from the bronze table, since ingestion skips lost messages."""
    return delivery.offset_gaps(read_table(spark, sf_dir, "raw_messages"))


def partition_skew_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report record and byte counts and the most frequent key for each Kafka partition."""
    return delivery.partition_skew(read_table(spark, sf_dir, "broker_records"))


def resent_message_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate messages from producers, which the gold aggregates double-count."""
    return delivery.resent_messages(read_table(spark, sf_dir, "raw_messages"))


def ingest_lag_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report hourly ingestion lag between the broker and the bronze table."""
    return delivery.ingest_lag(read_table(spark, sf_dir, "raw_messages"))


def topic_routing_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each event type is routed to its expected topic and keyed by order ID."""
    return payloads.topic_routing(read_table(spark, sf_dir, "raw_messages"))


def payload_field_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List payload fields and when they first appeared, to detect schema drift."""
    return payloads.field_drift(read_table(spark, sf_dir, "raw_messages"))


def payload_value_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count malformed timestamps, amounts and item lists that are parsed as null."""
    return payloads.lost_values(read_table(spark, sf_dir, "raw_messages"))


def label_variant_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find spelling variants of types, regions, statuses and methods that split gold groups."""
    return payloads.label_variants(read_table(spark, sf_dir, "order_events"))


def fast_clock_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders whose actual status is masked by a future-dated update."""
    return ordering.masked_statuses(read_table(spark, sf_dir, "order_events"))


def key_partition_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders whose updates span multiple partitions, where offsets can't break ties."""
    return ordering.split_keys(read_table(spark, sf_dir, "order_events"))


def out_of_order_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the daily count and maximum lateness of out-of-order status updates."""
    return ordering.late_updates(read_table(spark, sf_dir, "order_events"))


def history_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily SCD Type 2 violations in the status history archived by an older deployment."""
    versions = nest_bounds(read_table(spark, sf_dir, "archived_status_history"))
    return ordering.history_faults(versions)


def gold_consistency_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile an older deployment's gold aggregates with totals recomputed from its events."""
    stored_totals = read_table(spark, sf_dir, "archived_gold_totals")
    return totals.compare_totals(
        stored_totals, read_table(spark, sf_dir, "archived_events")
    )


def event_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report hourly volume per event type, flagging outages, drops and spikes."""
    return volume.volume_alerts(read_table(spark, sf_dir, "order_events"))


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the silver and history tables and reconcile their row counts with the bronze table."""
    warehouse = Warehouse.scratch(spark)
    events = (
        parse_flow(warehouse, stream_table(spark, sf_dir, "raw_messages")).run().read()
    )
    versions = STATUS_HISTORY.backfill(warehouse, events).read()
    return volume.reconcile_layers(
        read_table(spark, sf_dir, "raw_messages"), events, versions
    )
