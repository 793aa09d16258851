"""DuckDB SQL reference queries that define the expected results of the layer queries."""

from eventlake.sql import (
    AUTHORIZATIONS,
    BROKER_MESSAGES,
    CREATIONS,
    IS_SUBSCRIBED,
    UPDATES,
    VERSIONS,
    events_of,
    json_number,
    parsed_messages,
    versions_of,
)

_VERSION_COLUMNS = 'order_id, new_status, event_time, topic, "partition", "offset", end_time, end_offset'
_COMMIT_NUMBER = """CASE WHEN ingested_at < '2025-02-01 00:00:00Z' THEN 1
                         WHEN ingested_at < '2025-03-01 00:00:00Z' THEN 2 ELSE 3 END"""

BRONZE_RESUME_LOST_OFFSETS = f"""
WITH stored AS (
    SELECT topic, "partition", max("offset") AS stored_offset, count(*) AS stored_rows
    FROM raw_messages WHERE {IS_SUBSCRIBED} GROUP BY ALL),
offered AS (
    SELECT *, if(stored_offset IS NULL OR "offset" > stored_offset, "offset", NULL) AS new_offset
    FROM stored FULL JOIN {BROKER_MESSAGES} USING (topic, "partition"))
SELECT topic, "partition", stored_offset, count(new_offset) AS appended_records,
       count("offset") - appended_records AS skipped_records,
       min(new_offset) AS first_new_offset, max(new_offset) AS last_new_offset,
       coalesce(first_new_offset - stored_offset - 1, 0) AS lost_offsets,
       coalesce(max(stored_rows), 0) + appended_records AS bronze_rows
FROM offered GROUP BY topic, "partition", stored_offset
"""

SILVER_ORDER_EVENTS = f"""
SELECT event_type, event_time, order_id, customer_id, region, len(items)::INT AS item_count,
       total_amount, new_status, payment_id, payment_amount, payment_method,
       kafka_timestamp, topic, "partition", "offset", ingested_at
FROM {events_of("raw_messages")}
"""

SILVER_RULE_COUNTS = f"""
WITH messages AS {parsed_messages("raw_messages")}
SELECT 'valid_event_type' AS rule_name, count(event_type) AS passed_records,
       count(*) - count(event_type) AS failed_records
FROM messages
UNION ALL
SELECT 'valid_event_time', count(event_time), count(*) - count(event_time) FROM messages
"""

SILVER_QUARANTINE = f"""
SELECT topic, "partition", "offset", kafka_timestamp, message_key, message_value,
       event_type IS NULL AS failed_event_type, event_time IS NULL AS failed_event_time
FROM {parsed_messages("raw_messages")} WHERE failed_event_type OR failed_event_time
"""

SILVER_CUSTOM_RULES = """
SELECT event_type, count(*) AS input_rows,
       count(*) FILTER (has_id AND total_ok AND payment_ok) AS kept_rows,
       count(*) FILTER (has_id IS NOT TRUE) AS failed_has_order_id,
       count(*) FILTER (total_ok IS NOT TRUE) AS failed_valid_total,
       count(*) FILTER (payment_ok IS NOT TRUE) AS failed_valid_payment
FROM (
    SELECT event_type, order_id IS NOT NULL AS has_id,
           event_type != 'order.created' OR isfinite(total_amount) AND total_amount >= 0
               AS total_ok,
           event_type != 'payment.authorized' OR isfinite(payment_amount) AND payment_amount >= 0
               AS payment_ok
    FROM order_events)
GROUP BY event_type
"""

SILVER_ORDER_ITEMS = f"""
SELECT topic, "partition", "offset", order_id, event_time, item_position::INT AS item_position,
       item ->> 'product_id' AS product_id, item ->> 'name' AS name,
       {json_number("json_extract(item, 'price')")} AS price
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_position
      FROM {events_of("raw_messages")} WHERE event_type = 'order.created')
"""

SILVER_SCHEMA_EVOLUTION = f"""
SELECT event_type, if(extended, channel, NULL) AS channel, if(extended, carrier, NULL) AS carrier,
       count(*) AS event_count, count(shipping_fee) FILTER (extended) AS fee_count,
       round(sum(shipping_fee) FILTER (extended), 2) AS total_shipping_fee
FROM (SELECT *, ingested_at >= '2025-04-16 00:00:00Z' AS extended FROM {events_of("raw_messages")})
GROUP BY 1, 2, 3
"""

SILVER_CHANGE_FEED = f"""
SELECT {_COMMIT_NUMBER} AS commit_number, 'insert' AS change_type,
       event_type, event_time, order_id, topic, "partition", "offset"
FROM order_events WHERE commit_number > 1
"""

GOLD_ORDERS_BY_REGION = f"""
SELECT region, count(*) AS order_count, round(sum(total_amount), 2) AS total_revenue
FROM {CREATIONS} GROUP BY region
"""

GOLD_PAYMENTS_BY_METHOD = f"""
SELECT payment_method, count(*) AS payment_count, round(sum(payment_amount), 2) AS total_amount
FROM {AUTHORIZATIONS} GROUP BY payment_method
"""

GOLD_EVENT_COUNTS_BY_TYPE = """
SELECT event_type, count(*) AS event_count FROM order_events GROUP BY event_type
"""

GOLD_ORDER_STATUS_HISTORY = f"SELECT {_VERSION_COLUMNS} FROM {VERSIONS}"

PAYMENT_HISTORY_COMPOSITE_KEY = f"""
SELECT order_id, payment_id, event_time, "offset", payment_amount, payment_method,
       end_time, end_offset
FROM {versions_of("order_events", "payment.authorized", ("order_id", "payment_id"))}
"""

HISTORY_BACKFILL = (
    f"SELECT {_VERSION_COLUMNS} FROM {versions_of(events_of('raw_messages'))}"
)

HISTORY_MERGE_BATCH = f"""
{GOLD_ORDER_STATUS_HISTORY}
WHERE order_id IN (SELECT order_id FROM {UPDATES} WHERE ingested_at >= '2025-03-23 00:00:00Z')
"""

HISTORY_CHANGE_FEED = f"""
WITH earlier AS (FROM order_events WHERE ingested_at < '2025-03-01 00:00:00Z'),
before AS (SELECT {_VERSION_COLUMNS} FROM {versions_of("earlier")}),
after AS ({GOLD_ORDER_STATUS_HISTORY}),
added AS (FROM after EXCEPT FROM before)
SELECT 'update_preimage' AS change_type, * FROM (FROM before EXCEPT FROM after)
UNION ALL
SELECT 'update_postimage', * FROM added SEMI JOIN before USING (order_id, event_time, "offset")
UNION ALL
SELECT 'insert', * FROM added ANTI JOIN before USING (order_id, event_time, "offset")
"""

CURRENT_STATUS_FROM_CHANGE_FEED = f"""
SELECT order_id, new_status, event_time AS status_effective_time, {_COMMIT_NUMBER} AS commit_number
FROM {VERSIONS} WHERE end_time IS NULL
"""

PUBLISH_ROUNDTRIP = """
FROM (
    SELECT 'orders.created' AS topic, 'order.created' AS event_type, event_time, order_id,
           customer_id, region, len(items)::INT AS item_count,
           items[-1].product_id AS last_product_id, total_amount
    FROM outbox_orders
    UNION ALL BY NAME
    SELECT 'orders.updated' AS topic, 'order.updated' AS event_type, * FROM outbox_updates
    UNION ALL BY NAME
    SELECT 'payments.authorized' AS topic, 'payment.authorized' AS event_type, event_time, order_id,
           payment_id, amount AS payment_amount, method AS payment_method
    FROM outbox_payments)
WHERE event_time IS NOT NULL
"""

STATUS_UPDATES_VIEW = """
SELECT order_id, new_status, event_time, topic, "partition", "offset",
       event_time AS seq_time, "offset" AS seq_offset
FROM order_events WHERE event_type = 'order.updated'
"""

HISTORY_REPAIR = f"""
WITH sides AS (
    SELECT {_VERSION_COLUMNS}, true AS is_right FROM {versions_of("archived_events")}
    UNION ALL
    SELECT {_VERSION_COLUMNS}, false FROM archived_status_history)
SELECT order_id, event_time, "offset",
       CASE WHEN bool_and(is_right) THEN 'insert' WHEN bool_or(is_right) THEN 'replace'
            ELSE 'delete' END AS action,
       count(*) FILTER (NOT is_right) AS stored_rows,
       max(COLUMNS(['new_status', 'topic', 'partition', 'end_time', 'end_offset']))
       FILTER (is_right)
FROM sides GROUP BY order_id, event_time, "offset"
HAVING count(*) != 2 OR stored_rows != 1
    OR count(DISTINCT (sides.new_status, sides.topic, sides."partition", sides.end_time,
                       sides.end_offset)) > 1
"""
