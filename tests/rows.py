"""Test helpers for building rows, DataFrames and file-based input streams."""

import itertools
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlake.schemas import (
    ORDER_CREATED,
    ORDER_UPDATED,
    PAYMENT_AUTHORIZED,
    TOPIC_BY_EVENT_TYPE,
)
from eventlake.streaming.flow import AppliedBatch, Flow

BASE_TIME = datetime(2025, 2, 3, tzinfo=UTC)

Rows = Iterable[Mapping | Sequence]

_offsets = itertools.count(1000)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after ``BASE_TIME``."""
    return BASE_TIME + timedelta(hours=hours)


def make_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from mappings or positional rows; missing columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Rows
) -> DataFrame:
    """Build a DataFrame from ``rows`` with a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def event(
    event_type: str, order_id: str | None, hours: float, **columns: object
) -> dict:
    """Build a typed event row with a unique offset and no ingestion delay."""
    return {
        "event_type": event_type,
        "order_id": order_id,
        "event_time": at(hours),
        "kafka_timestamp": at(hours),
        "ingested_at": at(hours),
        "topic": TOPIC_BY_EVENT_TYPE.get(event_type, "other"),
        "partition": 0,
        "offset": next(_offsets),
        **columns,
    }


def created(order_id: str | None, hours: float, **columns: object) -> dict:
    """Build an ``order.created`` event."""
    return event(ORDER_CREATED, order_id, hours, **columns)


def updated(
    order_id: str | None, hours: float, status: str | None, **columns: object
) -> dict:
    """Build an ``order.updated`` event with the given status."""
    return event(ORDER_UPDATED, order_id, hours, new_status=status, **columns)


def paid(
    order_id: str | None, hours: float, payment_id: str | None, **columns: object
) -> dict:
    """Build a ``payment.authorized`` event."""
    return event(PAYMENT_AUTHORIZED, order_id, hours, payment_id=payment_id, **columns)


def make_payload(
    event_type: str, order_id: str | None, hours: float, **fields: object
) -> str:
    """Build the JSON payload for an event."""
    header = {
        "event_type": event_type,
        "event_time": at(hours).isoformat(),
        "order_id": order_id,
    }
    return json.dumps(header | fields)


def message(value: str | None, **columns: object) -> dict:
    """Build a raw table row with a unique offset."""
    position = {
        "topic": TOPIC_BY_EVENT_TYPE[ORDER_CREATED],
        "partition": 0,
        "offset": next(_offsets),
    }
    timestamps = {"kafka_timestamp": BASE_TIME, "ingested_at": BASE_TIME}
    return {"message_value": value, **position, **timestamps, **columns}


def record(value: str | bytes | None, **columns: object) -> dict:
    """Build a Kafka record with a unique offset."""
    position = {
        "topic": TOPIC_BY_EVENT_TYPE[ORDER_CREATED],
        "partition": 0,
        "offset": next(_offsets),
    }
    value_bytes = value.encode() if isinstance(value, str) else value
    return {"value": value_bytes, **position, "timestamp": BASE_TIME, **columns}


class ParquetFeed:
    """A streaming test source that writes one Parquet file per ``deliver`` call."""

    def __init__(self, folder: Path, schema: StructType) -> None:
        self.folder = folder / "feed"
        self.folder.mkdir()
        self._schema = schema
        self._numbers = itertools.count()

    def deliver(self, *rows: Mapping) -> None:
        """Write ``rows`` to a hidden file, then rename it so Spark never reads a partial file."""
        staging_path = self.folder / f"_{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(rows, self._schema), staging_path)
        staging_path.rename(staging_path.with_name(staging_path.name.lstrip("_")))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        return spark.readStream.schema(self._schema).parquet(str(self.folder))


def crash(_: AppliedBatch) -> None:
    """Batch listener that fails the stream after a batch is written but before it is checkpointed."""
    raise RuntimeError("crash made up for the test")


def run_with_replay(flow: Flow) -> None:
    """Fail ``flow`` after it writes its next batch, then restart it to replay that batch."""
    with pytest.raises(StreamingQueryException, match="crash made up"):
        flow.run([crash])
    flow.run()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame, table_name: str) -> int:
    """Count the rows in the files of ``table_name`` that ``df`` scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    total = 0
    for scan in map(leaves.apply, range(leaves.size())):
        if scan.nodeName().startswith("Scan parquet"):
            files = scan.selectedPartitions().toPartitionArray()
            paths = [file.toPath().toUri().getPath() for file in files]
            total += sum(
                pq.read_metadata(path).num_rows
                for path in paths
                if f"/{table_name}/" in path
            )
    return total
