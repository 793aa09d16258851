"""DuckDB reference queries for the final output of the streaming jobs."""

from eventlake.sql import (
    AUTHORIZATIONS,
    BROKER_MESSAGES,
    CREATIONS,
    ORDERS,
    events_of,
    seconds,
    utc,
)

STREAM_HOURLY_EVENT_COUNTS = f"""
SELECT event_type, {utc("hour", "event_time")} AS hour_start, count(*) AS event_count,
       count(*) FILTER ({seconds("event_time", "kafka_timestamp")} > 3600) AS late_count
FROM {events_of(BROKER_MESSAGES)} GROUP BY 1, 2
"""

STREAM_SLIDING_REVENUE = f"""
SELECT region, to_timestamp((epoch_us(event_time) // 900000000 - back) * 900) AS window_start,
       count(*) AS order_count, round(sum(total_amount), 2) AS revenue
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {CREATIONS}) GROUP BY 1, 2
"""

STREAM_ORDER_PAYMENT_MATCH = f"""
SELECT DISTINCT order_id, c.event_time AS created_at, p.payment_id, p.event_time AS paid_at,
       {seconds("c.event_time", "p.event_time")} AS wait_seconds
FROM {CREATIONS} c JOIN {AUTHORIZATIONS} p USING (order_id)
WHERE wait_seconds BETWEEN 0 AND 3600
"""

STREAM_UNPAID_ORDERS = f"""
SELECT o.*
FROM (SELECT order_id, customer_id, total_amount, event_time AS created_at,
             event_time + INTERVAL 24 HOURS AS deadline FROM {ORDERS}) o
ANTI JOIN {AUTHORIZATIONS} p ON p.order_id = o.order_id AND p.event_time <= deadline
WHERE deadline <= (SELECT max(kafka_timestamp) FROM order_events)
"""

# Assumes that events are read in a single batch or in arrival order.
STREAM_LATE_CUTOFF = f"""
SELECT event_type, hour_start,
       count(*) FILTER (kafka_timestamp < closes_at) AS event_count,
       count(*) FILTER (kafka_timestamp >= closes_at) AS late_count,
       closes_at <= (SELECT max(kafka_timestamp) FROM order_events) AS is_closed
FROM (SELECT *, {utc("hour", "event_time")} AS hour_start,
             hour_start + INTERVAL 3 HOURS AS closes_at FROM order_events)
GROUP BY event_type, hour_start, closes_at
"""
