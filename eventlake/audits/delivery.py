"""Kafka message delivery audits. These do not parse payloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    octet_length,
    sha2,
    struct,
    when,
    zeroifnull,
)

from eventlake.functions.instants import SECOND, to_micros, micros_between, utc_hour
from eventlake.functions.text import decode_utf8
from eventlake.operators import ranks
from eventlake.operators.ordered import OrderedRows


def offset_gaps(raw: DataFrame) -> DataFrame:
    """Return the missing offset ranges between stored messages in each partition."""
    return (
        OrderedRows.of(
            raw,
            ["topic", "partition"],
            ["offset"],
            F.min("kafka_timestamp").alias("at"),
        )
        .lead("next", struct("offset", "at"))
        .rows()
        .filter("next.offset - 1 > offset")
        .selectExpr(
            "topic",
            "partition",
            "offset + 1 AS first_missing",
            "next.offset - 1 AS last_missing",
            "next.offset - 1 - offset AS missing_count",
            "at AS before_time",
            "next.at AS after_time",
        )
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Return record, byte and key counts and the most frequent key for each Kafka partition."""
    has_key = col("key").isNotNull()
    # Negate the count so that min() picks the most frequent key, breaking ties by smallest key.
    top_key = F.min(when(has_key, struct((-col("records")).alias("negated"), "key")))
    partition_stats = (
        records.groupBy("topic", "partition", "key")
        .agg(count("*").alias("records"), F.sum(octet_length("value")).alias("bytes"))
        .groupBy("topic", "partition")
        .agg(
            F.sum("records").alias("record_count"),
            zeroifnull(F.sum("bytes")).alias("value_bytes"),
            F.sum(when(has_key, 0).otherwise(col("records"))).alias("null_keys"),
            count("key").alias("distinct_keys"),
            decode_utf8(top_key["key"]).alias("top_key"),
            zeroifnull(-top_key["negated"]).alias("top_key_records"),
        )
    )
    topic_mean = avg("record_count").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("load_ratio", col("record_count") / topic_mean)


def resent_messages(raw: DataFrame) -> DataFrame:
    """Find messages duplicated across offsets or partitions, hashing payloads before the shuffle."""
    return (
        raw.filter("message_value IS NOT NULL")
        .groupBy(
            "topic", "message_key", sha2("message_value", 256).alias("value_sha256")
        )
        .agg(
            count_distinct("partition", "offset").alias("copies"),
            F.min("kafka_timestamp").alias("first_sent"),
            F.max("kafka_timestamp").alias("last_sent"),
        )
        .filter("copies > 1")
    )


def ingest_lag(raw: DataFrame) -> DataFrame:
    """Compute the mean, exact 95th percentile and maximum ingestion lag per topic and UTC hour."""
    group_cols = ["topic", "hour_start"]
    messages = raw.withColumn("hour_start", utc_hour("kafka_timestamp"))
    return (
        ranks.ranked_values(
            messages, group_cols, micros_between("kafka_timestamp", "ingested_at")
        )
        .groupBy(group_cols)
        .agg(
            F.sum("copies").alias("message_count"),
            (ranks.mean() / to_micros(SECOND)).alias("mean_lag_seconds"),
            (ranks.percentile(95) / to_micros(SECOND)).alias("p95_lag_seconds"),
            (F.max("value") / to_micros(SECOND)).alias("max_lag_seconds"),
        )
    )
