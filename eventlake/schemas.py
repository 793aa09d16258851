"""Schemas for records, messages and events, plus event type and topic names."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ORDER_CREATED = "order.created"
ORDER_UPDATED = "order.updated"
PAYMENT_AUTHORIZED = "payment.authorized"

# The topic that producers publish each event type to.
TOPIC_BY_EVENT_TYPE = {
    ORDER_CREATED: "orders.created",
    ORDER_UPDATED: "orders.updated",
    PAYMENT_AUTHORIZED: "payments.authorized",
}
TOPICS = tuple(TOPIC_BY_EVENT_TYPE.values())

# The columns that uniquely identify a Kafka record.
POSITION_COLUMNS = ("topic", "partition", "offset")

TEXT = StringType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def struct_of(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def extend_schema(schema: StructType, **field_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given fields appended."""
    return StructType([*schema, *struct_of(**field_types)])


_POSITION_TYPES = {"topic": TEXT, "partition": IntegerType(), "offset": LongType()}

# A Kafka record as read from the broker.
RECORD = struct_of(
    key=BinaryType(), value=BinaryType(), **_POSITION_TYPES, timestamp=INSTANT
)

# A record with its key and value decoded to strings. Also the schema of exported message files.
MESSAGE = struct_of(
    message_key=TEXT, message_value=TEXT, **_POSITION_TYPES, kafka_timestamp=INSTANT
)

# Schema of the raw (bronze) table.
RAW_MESSAGE = extend_schema(MESSAGE, ingested_at=INSTANT)

# Combined JSON payload schema for all three event types; events omit fields that don't apply.
PAYLOAD = struct_of(
    event_type=TEXT,
    event_time=TEXT,
    order_id=TEXT,
    customer_id=TEXT,
    region=TEXT,
    items=ArrayType(struct_of(product_id=TEXT, name=TEXT, price=DOUBLE)),
    total_amount=DOUBLE,
    new_status=TEXT,
    payment_id=TEXT,
    amount=DOUBLE,
    method=TEXT,
)

# Schema of the typed events (silver) table.
EVENT = struct_of(
    event_type=TEXT,
    event_time=INSTANT,
    order_id=TEXT,
    customer_id=TEXT,
    region=TEXT,
    items=PAYLOAD["items"].dataType,
    total_amount=DOUBLE,
    new_status=TEXT,
    payment_id=TEXT,
    payment_amount=DOUBLE,
    payment_method=TEXT,
    kafka_timestamp=INSTANT,
    **_POSITION_TYPES,
    ingested_at=INSTANT,
)
