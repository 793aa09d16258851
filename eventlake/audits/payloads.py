"""Audits that check producer payloads against what the silver table expects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collate,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    first,
    inline,
    json_object_keys,
    lit,
    struct,
    trim,
    try_element_at,
)
from pyspark.sql.types import StructType

from eventlake.layers.silver import FIELD_TO_COLUMN, parse_messages, parse_valid_events
from eventlake.operators.json_objects import with_json_object
from eventlake.schemas import PAYLOAD, TEXT, TOPIC_BY_EVENT_TYPE, struct_of

# Silver columns used as grouping keys by gold tables and metric views.
LABEL_COLUMNS = ("event_type", "region", "new_status", "payment_method")


def topic_routing(raw: DataFrame) -> DataFrame:
    """Count events by topic and type, checking the routing and that message keys are order IDs."""
    topic_map = create_map(
        *(lit(name) for route in TOPIC_BY_EVENT_TYPE.items() for name in route)
    )
    is_expected = col("topic").eqNullSafe(try_element_at(topic_map, "event_type"))
    return (
        parse_valid_events(raw, "order_id")
        .groupBy("topic", "event_type")
        .agg(
            is_expected.alias("is_expected"),
            count("*").alias("event_count"),
            expr("count_if(message_key IS NULL) AS null_keys"),
            expr("count_if(order_id IS NULL) AS null_order_ids"),
            expr("count_if(message_key != order_id) AS wrong_keys"),
        )
    )


def field_drift(raw: DataFrame, declared: StructType = PAYLOAD) -> DataFrame:
    """Profile each topic's top-level payload fields and flag whether the schema declares them."""
    field_names = array_distinct(json_object_keys("message_value"))
    return (
        raw.select("topic", "kafka_timestamp", explode(field_names).alias("field_name"))
        .groupBy("topic", "field_name")
        .agg(
            col("field_name").isin(declared.names).alias("is_declared"),
            count("*").alias("message_count"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )


def lost_values(raw: DataFrame, declared: StructType = PAYLOAD) -> DataFrame:
    """Count non-null payload values that are parsed as null, per topic and field.

    An amount sent as a string violates no quality rule, so it would otherwise be silently excluded
    from revenue. String fields other than ``event_time`` accept any value and are not checked.
    """
    checked_schema = StructType(
        [f for f in declared if f.dataType != TEXT or f.name == "event_time"]
    )
    string_schema = struct_of(**dict.fromkeys(checked_schema.names, TEXT))
    messages = parse_messages(
        with_json_object(raw, "sent", "message_value", string_schema), checked_schema
    )
    field_checks = (
        struct(
            lit(name).alias("field_name"),
            col("sent")[name].alias("value"),
            col(FIELD_TO_COLUMN.get(name, name)).isNull().alias("is_lost"),
        )
        for name in checked_schema.names
    )
    return (
        messages.select("topic", "kafka_timestamp", inline(array(*field_checks)))
        .filter("value IS NOT NULL")
        .groupBy("topic", "field_name")
        .agg(
            count("*").alias("sent_count"),
            count_if("is_lost").alias("lost_count"),
            expr("min(kafka_timestamp) FILTER (WHERE is_lost) AS first_lost"),
            expr("max(kafka_timestamp) FILTER (WHERE is_lost) AS last_lost"),
        )
    )


def label_variants(
    events: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return label variants that split gold table groups, each with its canonical spelling.

    Variants differ only in case, leading or trailing spaces, or Unicode normalization form. The
    canonical spelling is the most frequent one, with ties broken by ascending sort order.
    """
    # The window processes one row per distinct spelling, regardless of event volume.
    variant_window = Window.partitionBy(
        "column_name", collate(trim("spelling"), "UNICODE_CI")
    )
    frequency_window = variant_window.orderBy(desc("event_count"), "spelling")
    return (
        events.unpivot([], list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("event_count"))
        .withColumn("usual_spelling", first("spelling").over(frequency_window))
        .withColumn("usual_count", first("event_count").over(frequency_window))
        .filter("spelling != usual_spelling")
    )
