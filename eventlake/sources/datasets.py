"""Dataset readers. Each input table is a ``<name>.parquet`` file or directory in the dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType

from eventlake.schemas import (
    DOUBLE,
    EVENT,
    INSTANT,
    ORDER_CREATED,
    ORDER_UPDATED,
    PAYMENT_AUTHORIZED,
    RAW_MESSAGE,
    RECORD,
    TEXT,
    struct_of,
)

SCHEMAS = {
    "broker_records": RECORD,
    "raw_messages": RAW_MESSAGE,
    "order_events": EVENT,
    "outbox_orders": struct_of(
        order_id=TEXT,
        event_time=INSTANT,
        customer_id=TEXT,
        region=TEXT,
        items=EVENT["items"].dataType,
        total_amount=DOUBLE,
    ),
    "outbox_updates": struct_of(order_id=TEXT, event_time=INSTANT, new_status=TEXT),
    "outbox_payments": struct_of(
        payment_id=TEXT, event_time=INSTANT, order_id=TEXT, amount=DOUBLE, method=TEXT
    ),
    "product_catalog": struct_of(product_id=TEXT, name=TEXT, price=DOUBLE),
    "archived_events": EVENT,
    "archived_status_history": struct_of(
        order_id=TEXT,
        new_status=TEXT,
        event_time=INSTANT,
        topic=TEXT,
        partition=IntegerType(),
        offset=LongType(),
        end_time=INSTANT,
        end_offset=LongType(),
    ),
    "archived_gold_totals": struct_of(
        batch_id=LongType(),
        table_name=TEXT,
        group_value=TEXT,
        row_count=LongType(),
        amount=DOUBLE,
    ),
}

_OUTBOX_BY_EVENT_TYPE = {
    ORDER_CREATED: "outbox_orders",
    ORDER_UPDATED: "outbox_updates",
    PAYMENT_AUTHORIZED: "outbox_payments",
}


def table_path(dataset_dir: str, name: str) -> str:
    """Return the path of a dataset table."""
    return f"{dataset_dir}/{name}.parquet"


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(dataset_dir, name))


def stream_path(dataset_dir: str, name: str) -> str:
    """Return a table's path as a glob, since file streams accept globs but not single files."""
    return f"{dataset_dir}/{{{name}.parquet}}"


def stream_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a stream, without copying its files."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        stream_path(dataset_dir, name)
    )


def read_outbox(spark: SparkSession, dataset_dir: str) -> dict[str, DataFrame]:
    """Read the outbox tables of unpublished events, keyed by event type."""
    return {
        event_type: read_table(spark, dataset_dir, name)
        for event_type, name in _OUTBOX_BY_EVENT_TYPE.items()
    }
