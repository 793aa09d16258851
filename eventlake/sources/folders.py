"""File-based substitutes for Kafka: directories of Parquet records or exported JSON Lines."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from eventlake.runtime import write_parquet
from eventlake.schemas import MESSAGE, RECORD
from eventlake.sources.records import BacklogGauge, decode_records
from eventlake.tables.files import HadoopFiles

# Raise maxFileAge: by default Spark skips files a week older than the newest one, and copied
# files keep their original modification times.
_FOLDER_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# As with Kafka retention, records may expire before they are read.
_BROKER_FOLDER_OPTIONS = {**_FOLDER_OPTIONS, "ignoreMissingFiles": "true"}

# ISO-8601 in UTC with microseconds, for Spark's JSON writer.
JSON_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

FOLDER_FORMATS = ("parquet", "json")


@dataclass(frozen=True)
class FolderSource:
    """File source for Kafka records (``parquet``) or exported messages (``json``) in ``path``."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream messages from ``topics`` as new files arrive."""
        return self._messages(spark.readStream, topics)

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Batch-read the currently available messages from ``topics``."""
        return self._messages(spark.read, topics)

    def backlog_gauge(self, spark: SparkSession, topics: Sequence[str]) -> BacklogGauge:
        """Return a gauge that counts the unconsumed messages in the directory.

        Counting is incremental by file modification time. A late-arriving file with an older
        timestamp triggers a full recount.
        """
        mtime = unix_micros("_metadata.file_modification_time")
        high_watermark, previous_file_count, total_messages = -1, 0, 0

        def get_backlog(_: str, consumed_count: int) -> int:
            nonlocal high_watermark, previous_file_count, total_messages
            files_df = spark.read.options(**_FOLDER_OPTIONS).load(
                self.path, "binaryFile"
            )
            old_file_count, file_count, max_mtime = files_df.agg(
                count_if(mtime <= high_watermark), count("*"), F.max(mtime)
            ).first()
            if old_file_count > previous_file_count:
                high_watermark, total_messages = -1, 0
            if file_count and max_mtime > high_watermark:
                is_new = mtime.between(high_watermark + 1, max_mtime)
                total_messages += (
                    self._messages(spark.read, topics).filter(is_new).count()
                )
                high_watermark = max_mtime
            previous_file_count = file_count
            return total_messages - consumed_count

        return get_backlog

    def _messages(
        self, reader: DataFrameReader | DataStreamReader, topics: Sequence[str]
    ) -> DataFrame:
        defaults = _FOLDER_OPTIONS if self.format == "json" else _BROKER_FOLDER_OPTIONS
        reader = reader.options(**{**defaults, **self.options})
        if self.format == "json":
            # Fail on malformed lines rather than silently losing messages.
            messages_df = reader.schema(MESSAGE).json(self.path, mode="FAILFAST")
        else:
            messages_df = decode_records(
                reader.schema(RECORD).load(self.path, "parquet")
            )
        return messages_df.filter(col("topic").isin(*topics))


@dataclass(frozen=True)
class FolderDestination:
    """File sink that emulates a Kafka broker, writing records that ``FolderSource`` can read."""

    path: str
    partitions: int = 12

    def send(self, messages_df: DataFrame) -> None:
        """Write ``topic``, ``key`` and ``value`` rows as a single batch of records.

        Partitions are assigned by key hash. Offsets are unique and greater than all existing
        offsets, but not contiguous.
        """
        spark = messages_df.sparkSession
        fs = HadoopFiles(spark, self.path)
        first_offset = 0
        if fs.exists(self.path):
            existing_df = (
                spark.read.schema(RECORD).options(**_FOLDER_OPTIONS).parquet(self.path)
            )
            first_offset = existing_df.agg(F.max("offset") + 1).first()[0] or 0
        records_df = messages_df.withColumns(
            {
                "key": col("key").cast("binary"),
                "value": col("value").cast("binary"),
                "partition": pmod(F.hash("key"), lit(self.partitions)),
                "offset": monotonically_increasing_id() + first_offset,
                "timestamp": current_timestamp(),
            }
        )
        staging_dir = f"{self.path}/_staged-{uuid.uuid4().hex}"
        write_parquet(records_df.select(*RECORD.names), staging_dir)
        fs.publish(staging_dir, f"{self.path}/from-offset-{first_offset}")


def export_messages(raw_df: DataFrame, output_dir: str) -> None:
    """Export raw messages to a new directory as lossless JSON Lines for ``FolderSource``."""
    raw_df.select(*MESSAGE.names).write.options(**JSON_TIME_OPTIONS).json(output_dir)
