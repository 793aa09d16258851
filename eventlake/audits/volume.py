"""Event volume anomaly detection and row count reconciliation across layers."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from eventlake.events import is_event_type, filter_order_events
from eventlake.functions.instants import DAY, to_micros, utc_date, utc_hour
from eventlake.schemas import ORDER_UPDATED, POSITION_COLUMNS

BASELINE_DAYS = 7


def volume_alerts(
    events: DataFrame, factor: int = 3, min_baseline: int = 3
) -> DataFrame:
    """Compare hourly volume per event type with that hour's median over the previous seven days.

    An hour is a ``drop`` or ``spike`` if it differs from the baseline by more than ``factor``
    times. Each hourly count is exploded to the same hour of the next seven days, which also
    produces rows for hours with no events.
    """
    hourly_counts = events.groupBy(
        "event_type", utc_hour("kafka_timestamp").alias("hour")
    ).count()
    day_offset = explode(sequence(lit(0), lit(BASELINE_DAYS)))
    shifted_hour = timestamp_micros(
        unix_micros("hour") + col("days_later") * to_micros(DAY)
    )
    # Hours with no events are absent, but their zeros would sort last, so the median index holds.
    prior_counts = expr(
        "sort_array(collect_list(if(days_later > 0, count, NULL)), false)"
    )
    alert_sql = f"""
        CASE WHEN baseline < {min_baseline} THEN 'none'
             WHEN {factor} * event_count < baseline THEN 'drop'
             WHEN event_count > {factor} * baseline THEN 'spike'
             ELSE 'none'
        END"""
    return (
        hourly_counts.withColumn("days_later", day_offset)
        .withColumn("hour_start", shifted_hour)
        .filter(col("hour_start") <= events.agg(F.max("kafka_timestamp")).scalar())
        .groupBy("event_type", "hour_start")
        .agg(
            expr("sum(if(days_later = 0, count, 0)) AS event_count"),
            zeroifnull(get(prior_counts, BASELINE_DAYS // 2)).alias("baseline"),
        )
        .filter("event_count > 0 OR baseline > 0")
        .withColumn("alert", expr(alert_sql))
    )


def reconcile_layers(
    raw: DataFrame, events: DataFrame, versions: DataFrame
) -> DataFrame:
    """Reconcile bronze, silver and history row counts per topic and UTC ingestion day."""

    def group_by_topic_day(df: DataFrame) -> GroupedData:
        return df.groupBy("topic", utc_date("ingested_at").alias("ingest_day"))

    is_update = is_event_type(ORDER_UPDATED)
    bronze = group_by_topic_day(raw).agg(count("*").alias("bronze_rows"))
    silver = group_by_topic_day(events).agg(
        count("*").alias("silver_rows"),
        count_if(is_update).alias("update_rows"),
        count_if(is_update & col("order_id").isNull()).alias("null_key_updates"),
    )
    ingest_times = (
        filter_order_events(events, ORDER_UPDATED)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min("ingested_at").alias("ingested_at"))
    )
    history = group_by_topic_day(
        versions.join(ingest_times, list(POSITION_COLUMNS))
    ).agg(count("*").alias("history_rows"))
    join_keys = ["topic", "ingest_day"]
    return (
        bronze.join(silver, join_keys, "full")
        .join(history, join_keys, "full")
        .fillna(0)
        .selectExpr(
            *join_keys,
            "bronze_rows",
            "bronze_rows - silver_rows AS dropped_rows",
            "silver_rows",
            "update_rows",
            "null_key_updates",
            "update_rows - null_key_updates - history_rows AS collapsed_updates",
            "history_rows",
        )
    )
