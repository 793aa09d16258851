"""Shared definitions of orders, payments and status versions, derived from typed events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from eventlake.operators.ordered import OrderedRows
from eventlake.schemas import ORDER_CREATED, ORDER_UPDATED, PAYMENT_AUTHORIZED

# Sort key for an order's events. Rows that match on all four columns are duplicates.
EVENT_ORDER = ("event_time", "offset", "topic", "partition")


def is_event_type(*event_types: str) -> Column:
    """Return whether ``event_type`` exactly matches one of ``event_types``."""
    return col("event_type").isin(*event_types)


def event_order_struct(*columns: Column | str) -> Column:
    """Build a struct of the event sort key followed by ``columns``, for ``min`` and ``max``.

    Unlike window ranking, selecting the first or last event this way allows map-side aggregation.
    """
    return struct(*EVENT_ORDER, *columns)


def filter_order_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types that have a non-null ``order_id``."""
    return events.filter(is_event_type(*event_types) & col("order_id").isNotNull())


def orders(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``order_id``, ``created_at`` and ``columns`` of each order's first creation event."""
    return (
        filter_order_events(events, ORDER_CREATED)
        .groupBy("order_id")
        .agg(F.min(event_order_struct(*columns)).alias("creation"))
        .select(
            "order_id", col("creation.event_time").alias("created_at"), "creation.*"
        )
        .drop(*EVENT_ORDER)
    )


def payments(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` of the latest authorization per ``order_id`` and ``payment_id``."""
    return (
        filter_order_events(events, PAYMENT_AUTHORIZED)
        .filter(col("payment_id").isNotNull())
        .groupBy("order_id", "payment_id")
        .agg(F.max(event_order_struct(*columns)).alias("authorization"))
        .select("order_id", "payment_id", "authorization.*")
        .drop(*EVENT_ORDER)
    )


def get_current_statuses(events: DataFrame) -> DataFrame:
    """Return the latest ``new_status`` and ``status_time`` for each updated ``order_id``."""
    return (
        filter_order_events(events, ORDER_UPDATED)
        .groupBy("order_id")
        .agg(F.max(event_order_struct("new_status")).alias("update"))
        .selectExpr("order_id", "update.new_status", "update.event_time AS status_time")
    )


def get_status_versions(events: DataFrame) -> OrderedRows:
    """Return each order's status versions, as in the stored history, with their successors.

    The columns are ``order_id``, ``event_time``, ``offset``, ``new_status`` and ``next``: a struct
    of the next version's time and status, or null for an order's latest version.
    """
    update = struct("topic", "partition", "new_status")
    updates = filter_order_events(events, ORDER_UPDATED).withColumn("_update", update)
    return (
        OrderedRows.of_greatest(
            updates, ["order_id"], ["event_time", "offset"], "_update"
        )
        .with_column("new_status", col("_update.new_status"))
        .lead("next", struct("event_time", "new_status"))
    )
