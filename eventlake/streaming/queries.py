"""Queries that run each streaming job to completion over a dataset, in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.layers.silver import parse_valid_events
from eventlake.schemas import TOPICS
from eventlake.sources.datasets import stream_path, stream_table
from eventlake.sources.folders import FolderSource
from eventlake.streaming.cutoff import cutoff_flow, cutoff_report
from eventlake.streaming.hot_keys import hot_keys, hot_keys_flow
from eventlake.streaming.matching import match_flow
from eventlake.streaming.resends import unique_messages_flow
from eventlake.streaming.unpaid import unpaid_alerts_flow
from eventlake.streaming.windows import hourly_counts_flow, sliding_revenue_flow
from eventlake.tables import Warehouse


def stream_hourly_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events per type and hour from broker records; late events update past hours."""
    messages = FolderSource(stream_path(sf_dir, "broker_records")).read_stream(
        spark, TOPICS
    )
    return (
        hourly_counts_flow(Warehouse.scratch(spark), parse_valid_events(messages))
        .run()
        .read()
    )


def stream_sliding_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate orders and revenue per region over one-hour windows sliding every 15 minutes."""
    return (
        sliding_revenue_flow(Warehouse.scratch(spark), _events(spark, sf_dir))
        .run()
        .read()
    )


def stream_drop_resends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate raw messages that a producer sent more than once."""
    raw = stream_table(spark, sf_dir, "raw_messages")
    deduplicated = unique_messages_flow(Warehouse.scratch(spark), raw).run().read()
    return deduplicated.select(
        "topic",
        "message_key",
        "message_value",
        "partition",
        "offset",
        "kafka_timestamp",
    )


def stream_order_payment_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match order creation events to payments made within an hour."""
    return match_flow(Warehouse.scratch(spark), _events(spark, sf_dir)).run().read()


def stream_unpaid_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the alerts still active at end of input for orders not paid within a day."""
    return (
        unpaid_alerts_flow(Warehouse.scratch(spark), _events(spark, sf_dir))
        .run()
        .read()
    )


def stream_late_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count on-time and late events per hour, with an allowed lateness of two hours."""
    warehouse = Warehouse.scratch(spark)
    cutoff_flow(warehouse, _events(spark, sf_dir)).run()
    return cutoff_report(warehouse)


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order, customer and product keys with about 1% or more of their kind's occurrences."""
    return hot_keys(
        hot_keys_flow(Warehouse.scratch(spark), _events(spark, sf_dir)).run()
    )


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_table(spark, sf_dir, "order_events")
