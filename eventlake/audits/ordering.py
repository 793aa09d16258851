"""Audits of status update ordering and SCD Type 2 history integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    least,
    posexplode,
    size,
    struct,
    when,
)

from eventlake.events import EVENT_ORDER, event_order_struct, filter_order_events
from eventlake.functions.instants import time_between, utc_date
from eventlake.operators.ordered import OrderedRows
from eventlake.operators.scd2 import END_AT, START_AT
from eventlake.operators.skew import LookupTable
from eventlake.schemas import ORDER_UPDATED, POSITION_COLUMNS

ARRIVAL_ORDER = ("kafka_timestamp", "offset", "topic", "partition")


def split_keys(events: DataFrame) -> DataFrame:
    """Return orders whose updates span multiple Kafka partitions.

    ``unsafe_times`` counts the event times shared by updates from different partitions, where the
    history has to break ties by comparing offsets across partitions.
    """
    updates = filter_order_events(events, ORDER_UPDATED).select(
        "order_id", "event_time", *POSITION_COLUMNS
    )
    order_partitions = updates.select("order_id", "topic", "partition").distinct()
    # Few orders span partitions, so find them first to avoid shuffling other orders' updates.
    multi_partition_orders = (
        order_partitions.groupBy("order_id").count().filter("count > 1")
    )
    # The size of each collected set is bounded by the number of Kafka partitions.
    updates_by_time = (
        LookupTable(multi_partition_orders.select("order_id"), ["order_id"])
        .join(updates, "left_semi")
        .distinct()
        .groupBy("order_id", "event_time")
        .agg(
            count("*").alias("updates"),
            collect_set(struct("topic", "partition")).alias("sources"),
        )
    )
    # Index 0 occurs once per event time; index 1 occurs only when there is a cross-partition tie.
    return (
        updates_by_time.select(
            "order_id", "updates", posexplode("sources").alias("index", "source")
        )
        .groupBy("order_id")
        .agg(
            size(collect_set("source")).cast("long").alias("source_count"),
            expr("sum(if(index = 0, updates, 0)) AS update_count"),
            expr("count_if(index = 1) AS unsafe_times"),
        )
        .filter("source_count > 1")
    )


def late_updates(events: DataFrame) -> DataFrame:
    """Summarize updates that arrived after a newer one for the same order, per UTC arrival day."""
    updates = filter_order_events(events, ORDER_UPDATED)
    lateness = when(col("newest") > col("time"), time_between("time", "newest"))
    return (
        OrderedRows.of(
            updates, ["order_id"], ARRIVAL_ORDER, F.max("event_time").alias("time")
        )
        .running_max("newest", col("time"))
        .rows()
        .withColumn("lateness", lateness)
        .groupBy(utc_date("kafka_timestamp").alias("arrival_day"))
        .agg(
            count("*").alias("update_count"),
            count("lateness").alias("late_count"),
            expr("count(DISTINCT if(lateness IS NULL, NULL, order_id)) AS late_orders"),
            F.max("lateness").alias("max_lateness_seconds"),
        )
    )


def masked_statuses(events: DataFrame) -> DataFrame:
    """Return orders whose current status is an artifact of producer clock skew.

    An update cannot occur after the broker receives it. ``likely_status`` is the latest status
    once event times are capped at the Kafka timestamp; only orders where it differs are returned.
    """
    capped_time = least("event_time", "kafka_timestamp").alias("capped_time")
    return (
        filter_order_events(events, ORDER_UPDATED)
        .groupBy("order_id")
        .agg(
            F.max(event_order_struct("new_status", "kafka_timestamp")).alias("stated"),
            F.max(struct(capped_time, *EVENT_ORDER, "new_status")).alias("likely"),
        )
        .filter("stated.new_status IS DISTINCT FROM likely.new_status")
        .select(
            "order_id",
            col("stated.new_status").alias("current_status"),
            time_between("stated.kafka_timestamp", "stated.event_time").alias(
                "seconds_ahead"
            ),
            col("likely.new_status").alias("likely_status"),
        )
    )


def history_faults(
    versions: DataFrame, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Count SCD Type 2 integrity violations by the UTC day on which each version starts.

    Each version must end exactly where the next version of its key starts, and only the last may
    be open. ``overlaps`` counts versions that end too late or are wrongly left open, ``gaps``
    counts those that end too early or are closed without a successor, and ``repeats`` counts extra
    rows with the same key and start. All three are 0 in a valid table.
    """
    end_bound = struct(col(END_AT).isNull().alias("is_open"), col(END_AT).alias("at"))
    next_start = struct(col("next").isNull().alias("is_open"), col("next").alias("at"))
    agg_exprs = count("*").alias("copies"), F.max(end_bound).alias("end")
    return (
        OrderedRows.of(versions, keys, [START_AT], *agg_exprs)
        .lead("next", col(START_AT))
        .rows()
        .groupBy(utc_date(col(START_AT)["event_time"]).alias("start_day"))
        .agg(
            F.sum("copies").alias("versions"),
            count_if("end.is_open").alias("open_versions"),
            count_if(col("end") > next_start).alias("overlaps"),
            count_if(col("end") < next_start).alias("gaps"),
            F.sum(col("copies") - 1).alias("repeats"),
        )
    )
