"""Shared SQL fragments for each package's ``sql`` module.

Those modules define the expected query results in DuckDB SQL over a dataset's tables. They use
simple, unoptimized windows and joins to give the tests an independent reference implementation.
"""

FIRST_EVENT = 'ORDER BY event_time, "offset", topic, "partition"'
LAST_EVENT = 'ORDER BY event_time DESC, "offset" DESC, topic DESC, "partition" DESC'

IS_SUBSCRIBED = "topic IN ('orders.created', 'orders.updated', 'payments.authorized')"

BROKER_MESSAGES = f"""(
    SELECT try(decode(key)) AS message_key, try(decode(value)) AS message_value,
           topic, "partition", "offset", "timestamp" AS kafka_timestamp
    FROM broker_records WHERE {IS_SUBSCRIBED})"""

CREATIONS = "(FROM order_events WHERE event_type = 'order.created')"
AUTHORIZATIONS = "(FROM order_events WHERE event_type = 'payment.authorized')"
UPDATES = (
    "(FROM order_events WHERE event_type = 'order.updated' AND order_id IS NOT NULL)"
)

ORDERS = f"""(
    FROM {CREATIONS} WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id {FIRST_EVENT}) = 1)"""

PAYMENTS = f"""(
    FROM {AUTHORIZATIONS} WHERE order_id IS NOT NULL AND payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_id {LAST_EVENT}) = 1)"""


def utc(unit: str, timestamp: str) -> str:
    """Truncate a timestamp to its UTC ``day`` or ``week`` (a date) or ``hour`` (a timestamp)."""
    truncated = f"date_trunc('{unit}', {timestamp} AT TIME ZONE 'UTC')"
    return (
        f"({truncated} AT TIME ZONE 'UTC')" if unit == "hour" else f"{truncated}::DATE"
    )


def seconds(start: str, end: str) -> str:
    """Return SQL for the difference between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def json_number(value: str) -> str:
    """Return SQL that casts a numeric JSON value to a double."""
    return f"""CASE WHEN json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR ({value} ->> '$') IN ('NaN', 'Infinity', '-Infinity')
        THEN try_cast({value} ->> '$' AS DOUBLE) END"""


def with_document(messages: str) -> str:
    """Return SQL that adds a ``document`` column: the payload if it is a JSON object, else NULL."""
    return f"""(
        SELECT *, if(json_type(try_cast(message_value AS JSON)) = 'OBJECT', message_value, NULL)
                  AS document
        FROM {messages})"""


def parsed_messages(messages: str) -> str:
    """Return SQL that parses payloads into typed columns, including fields introduced later."""

    def get_field(name: str) -> str:
        return f"members[list_position(names, '{name}')]"

    string_fields = "event_type order_id customer_id region new_status payment_id channel carrier".split()
    return rf"""(
        SELECT * EXCLUDE (document, names, members),
            {", ".join(f"{get_field(name)} ->> '$' AS {name}" for name in string_fields)},
            {get_field("method")} ->> '$' AS payment_method,
            {json_number(get_field("total_amount"))} AS total_amount,
            {json_number(get_field("amount"))} AS payment_amount,
            {json_number(get_field("shipping_fee"))} AS shipping_fee,
            if(json_type({get_field("items")}) = 'ARRAY',
               json_extract({get_field("items")}, '$[*]'), NULL) AS items,
            {get_field("event_time")} ->> '$' AS time_text,
            try_cast(CASE
                WHEN time_text SIMILAR TO '\d{{4}}-\d\d-\d\d' THEN time_text || 'T00:00:00Z'
                WHEN time_text SIMILAR TO '[\d-]{{10}}T[\d:.]+' THEN time_text || 'Z'
                WHEN time_text SIMILAR TO '[\d-]{{10}}T[\d:.]+(Z|[+-]\d\d:\d\d)' THEN time_text
            END AS TIMESTAMPTZ) AS event_time
        FROM (SELECT *, list_reverse(json_keys(document)) AS names,
                     list_reverse(json_extract(document, '$.*')) AS members
              FROM {with_document(messages)}))"""


def events_of(messages: str) -> str:
    """Return SQL for the parsed messages that pass the standard data quality rules."""
    return f"(FROM {parsed_messages(messages)} WHERE event_type IS NOT NULL AND event_time IS NOT NULL)"


def versions_of(
    events: str,
    event_type: str = "order.updated",
    keys: tuple[str, ...] = ("order_id",),
) -> str:
    """Return SQL for the events' SCD Type 2 versions, with ``end_time`` and ``end_offset``."""
    key_sql = ", ".join(keys)
    return f"""(
        SELECT *, lead(event_time) OVER later AS end_time, lead("offset") OVER later AS end_offset
        FROM (FROM {events}
              WHERE event_type = '{event_type}' AND {" AND ".join(f"{k} NOTNULL" for k in keys)}
              QUALIFY row_number() OVER (PARTITION BY {key_sql}, event_time, "offset" {LAST_EVENT}) = 1)
        WINDOW later AS (PARTITION BY {key_sql} ORDER BY event_time, "offset"))"""


def totals_of(events: str) -> str:
    """Return SQL for the union of the three gold aggregates.

    The columns are ``table_name``, ``result``, ``label``, ``row_count`` and ``amount``.
    """
    return f"""(
        SELECT 'gold_orders_by_region' AS table_name, 'orders' AS result, region AS label,
               count(*) AS row_count, round(sum(total_amount), 2) AS amount
        FROM {events} WHERE event_type = 'order.created' GROUP BY region
        UNION ALL
        SELECT 'gold_payments_by_method', 'payments', payment_method,
               count(*), round(sum(payment_amount), 2)
        FROM {events} WHERE event_type = 'payment.authorized' GROUP BY payment_method
        UNION ALL
        SELECT 'gold_event_counts_by_type', 'event_counts', event_type, count(*), NULL
        FROM {events} GROUP BY event_type)"""


VERSIONS = versions_of("order_events")
