"""DuckDB reference SQL for the ground truth used to evaluate the models."""

from eventlake.sql import AUTHORIZATIONS, ORDERS, UPDATES, seconds, utc

ORDER_OUTCOMES = f"""
SELECT order_id, event_time AS created_at, delivered_at,
       {seconds("event_time", "delivered_at")} / 3600 AS elapsed,
       if(elapsed BETWEEN 0 AND 720, elapsed, NULL) AS "hours",
       coalesce(paid_at > event_time + INTERVAL 24 HOURS, true) AS unpaid
FROM {ORDERS}
LEFT JOIN (SELECT order_id, min(event_time) AS delivered_at FROM {UPDATES}
           WHERE new_status = 'delivered' GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT order_id, min(event_time) AS paid_at FROM {AUTHORIZATIONS}
           GROUP BY order_id) USING (order_id)
"""

CUSTOMER_PROFILES = f"""
SELECT customer_id, (DATE '2025-03-31' - {utc("day", "max(event_time)")})::INT AS recency_days,
       count(*) AS order_count,
       round(coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0), 2) AS spend
FROM {ORDERS} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
