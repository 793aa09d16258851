"""DuckDB reference SQL for the expected results of the metric view queries."""

from eventlake.layers.sql import (
    GOLD_EVENT_COUNTS_BY_TYPE,
    GOLD_ORDERS_BY_REGION,
    GOLD_PAYMENTS_BY_METHOD,
)
from eventlake.sql import CREATIONS, VERSIONS, utc

_GOLD_CTES = f"""
WITH by_region AS ({GOLD_ORDERS_BY_REGION}), by_method AS ({GOLD_PAYMENTS_BY_METHOD}),
     by_type AS ({GOLD_EVENT_COUNTS_BY_TYPE}), history AS {VERSIONS}"""

METRIC_VIEWS_DEPLOY = f"""{_GOLD_CTES}
SELECT 'mv_gold_orders_by_region' AS view_name, 'total_revenue' AS measure_name,
       sum(total_revenue) AS measure_value FROM by_region
UNION ALL SELECT 'mv_gold_orders_by_region', 'order_count', sum(order_count) FROM by_region
UNION ALL SELECT 'mv_gold_payments_by_method', 'payment_count', sum(payment_count) FROM by_method
UNION ALL SELECT 'mv_gold_payments_by_method', 'total_amount', sum(total_amount) FROM by_method
UNION ALL SELECT 'mv_gold_event_counts_by_type', 'event_count', sum(event_count) FROM by_type
UNION ALL SELECT 'mv_gold_order_status_current', 'orders', count(DISTINCT order_id) FROM history
UNION ALL SELECT 'mv_gold_order_status_history', 'status_versions', count(*) FROM history
"""

MV_ORDERS_BY_REGION = f"""{_GOLD_CTES}
SELECT false AS is_total, * FROM by_region
UNION ALL SELECT true, NULL, sum(order_count)::BIGINT, sum(total_revenue) FROM by_region
"""

MV_PAYMENTS_BY_METHOD = f"""{_GOLD_CTES}
SELECT false AS is_total, * FROM by_method
UNION ALL SELECT true, NULL, sum(payment_count)::BIGINT, sum(total_amount) FROM by_method
"""

MV_EVENT_COUNTS_BY_TYPE = f"""{_GOLD_CTES}
SELECT false AS is_total, * FROM by_type
UNION ALL SELECT true, NULL, sum(event_count)::BIGINT FROM by_type
"""

MV_ORDER_STATUS_CURRENT = f"""
SELECT order_id, new_status, event_time AS status_effective_time, 1::BIGINT AS orders
FROM {VERSIONS} WHERE end_time IS NULL
"""

MV_CURRENT_ORDERS_BY_STATUS = f"""
SELECT new_status, count(*) AS orders FROM {VERSIONS} WHERE end_time IS NULL GROUP BY new_status
"""

MV_ORDER_STATUS_HISTORY = f"""
SELECT order_id, new_status, event_time, end_time IS NULL AS is_current, count(*) AS status_versions
FROM {VERSIONS} GROUP BY ALL
"""

MV_HISTORY_FILTERED_SLICE = f"""
SELECT new_status, end_time IS NULL AS is_current, count(*) AS status_versions
FROM {VERSIONS}
WHERE event_time >= '2025-02-01 00:00:00Z' AND event_time < '2025-03-01 00:00:00Z' GROUP BY ALL
"""

MV_DIMENSION_VALUES = f"""{_GOLD_CTES}
SELECT 'mv_gold_orders_by_region' AS view_name, 'region' AS dimension_name,
       region AS dimension_value FROM by_region
UNION SELECT 'mv_gold_payments_by_method', 'payment_method', payment_method FROM by_method
UNION SELECT 'mv_gold_event_counts_by_type', 'event_type', event_type FROM by_type
UNION SELECT 'mv_gold_order_status_history', 'new_status', new_status FROM history
UNION SELECT 'mv_gold_order_status_current', 'new_status', new_status FROM history
      WHERE end_time IS NULL
"""

MV_CUSTOM_VIEW_ALL_GRAINS = f"""
SELECT ['region_week', 'region', 'week', 'total'][grouping(region, order_week) + 1] AS grain,
       region, order_week, count(*) AS order_count, count(DISTINCT customer_id) AS customers,
       avg(total_amount) AS average_order_value
FROM (SELECT *, {utc("week", "event_time")} AS order_week FROM {CREATIONS})
GROUP BY CUBE (region, order_week)
"""
