"""Common interface and record decoding for message sources."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake.functions.text import decode_utf8
from eventlake.schemas import POSITION_COLUMNS

# Takes an active query's ID and consumed row count; returns the backlog in rows, if known.
BacklogGauge = Callable[[str, int], int | None]


class MessageSource(Protocol):
    """Interface for reading messages from a broker or a substitute for one."""

    def read_stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream ``topics`` from the earliest message, using the ``MESSAGE`` schema."""

    def backlog_gauge(self, spark: SparkSession, topics: Sequence[str]) -> BacklogGauge:
        """Return a gauge that measures the backlog of a stream consuming ``topics``."""


def decode_records(records_df: DataFrame) -> DataFrame:
    """Decode the key and value of Kafka records as UTF-8, without trimming or parsing."""
    return records_df.select(
        decode_utf8(col("key")).alias("message_key"),
        decode_utf8(col("value")).alias("message_value"),
        *POSITION_COLUMNS,
        col("timestamp").alias("kafka_timestamp"),
    )
