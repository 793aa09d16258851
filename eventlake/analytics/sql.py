"""DuckDB reference queries that define the expected output of the reports."""

from eventlake.sql import (
    AUTHORIZATIONS,
    CREATIONS,
    LAST_EVENT,
    ORDERS,
    PAYMENTS,
    UPDATES,
    VERSIONS,
    seconds,
    utc,
    versions_of,
)

_ORDER_TIMELINE_WINDOW = (
    'WINDOW timeline AS (PARTITION BY order_id ORDER BY event_time, "offset")'
)
_REPORT_TIME = "TIMESTAMPTZ '2025-03-31 00:00:00Z'"


def _status_spans_sql(versions: str) -> str:
    return f"""(
        WITH marked AS (
            SELECT *, row_number() OVER timeline = 1
                      OR new_status IS DISTINCT FROM lag(new_status) OVER timeline AS starts
            FROM {versions} {_ORDER_TIMELINE_WINDOW}),
        numbered AS (
            SELECT *, count(*) FILTER (starts) OVER timeline AS span_number FROM marked {_ORDER_TIMELINE_WINDOW})
        SELECT order_id, span_number, new_status, min(event_time) AS start_time,
               lead(min(event_time)) OVER (PARTITION BY order_id ORDER BY span_number) AS end_time,
               count(*) AS version_count
        FROM numbered GROUP BY order_id, span_number, new_status)"""


STATUS_SPANS = f"SELECT * FROM {_status_spans_sql(VERSIONS)}"

STUCK_ORDERS = f"""
WITH so_far AS (FROM order_events WHERE event_time <= {_REPORT_TIME})
SELECT order_id, new_status, start_time AS status_since,
       {seconds("start_time", _REPORT_TIME)} / 3600 AS hours_in_status
FROM {_status_spans_sql(versions_of("so_far"))}
WHERE end_time IS NULL AND new_status IN ('pending', 'confirmed', 'shipped')
  AND hours_in_status > 168
"""

STATUS_TRANSITIONS = f"""
SELECT new_status AS from_status, to_status, count(*) AS transitions,
       count(DISTINCT order_id) AS orders, avg(stay) AS mean_seconds, median(stay) AS median_seconds
FROM (SELECT *, lead(new_status) OVER timeline AS to_status,
             {seconds("event_time", "end_time")} AS stay
      FROM {VERSIONS} {_ORDER_TIMELINE_WINDOW})
WHERE end_time IS NOT NULL GROUP BY ALL
"""

STATUS_AS_OF = f"""
SELECT *, new_status IS DISTINCT FROM known_status AS was_corrected
FROM (
    SELECT order_id, first(u.new_status {LAST_EVENT}) AS new_status,
           max(event_time) AS status_effective_time,
           first(u.new_status {LAST_EVENT}) FILTER (ingested_at <= '2025-03-01 00:00:00Z')
               AS known_status
    FROM {UPDATES} u WHERE event_time <= '2025-03-01 00:00:00Z' GROUP BY order_id)
"""

STATUS_DAILY_SNAPSHOT = f"""
SELECT snapshot_day, new_status, count(*) AS orders
FROM (SELECT DATE '2025-01-06' + day::INT AS snapshot_day FROM range(84) AS days (day))
JOIN (SELECT new_status, {utc("day", "event_time")} AS since,
             coalesce({utc("day", "end_time")}, DATE '9999-01-01') AS until FROM {VERSIONS})
  ON since <= snapshot_day AND snapshot_day < until
GROUP BY ALL
"""

STATUS_AT_PAYMENT = f"""
WITH charges AS (
    SELECT DISTINCT topic, "partition", "offset", order_id, payment_id, event_time AS paid_at
    FROM {AUTHORIZATIONS}),
statuses AS (FROM {VERSIONS} WHERE end_time IS DISTINCT FROM event_time)
SELECT charges.*, new_status, event_time AS status_effective_time
FROM charges ASOF LEFT JOIN statuses
  ON charges.order_id = statuses.order_id AND paid_at >= event_time
"""

ORDER_LIFECYCLE = f"""
WITH paid AS (
    SELECT order_id, min(event_time) AS first_paid_at, count(DISTINCT payment_id) AS payments
    FROM {AUTHORIZATIONS} GROUP BY order_id),
moved AS (
    SELECT order_id, min(event_time) FILTER (new_status = 'shipped') AS shipped_at,
           min(event_time) FILTER (new_status = 'delivered') AS delivered_at,
           first(new_status {LAST_EVENT}) AS current_status
    FROM {UPDATES} GROUP BY order_id)
SELECT order_id, event_time AS created_at, customer_id, region, total_amount, first_paid_at,
       coalesce(payments, 0) AS payment_count, shipped_at, delivered_at, current_status
FROM (SELECT DISTINCT order_id FROM order_events WHERE order_id IS NOT NULL)
LEFT JOIN {ORDERS} USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN moved USING (order_id)
"""

PAYMENT_RECONCILIATION = f"""
WITH due AS (
    SELECT order_id, true AS ordered, if(isfinite(total_amount), total_amount, NULL) AS order_amount
    FROM {ORDERS}),
paid AS (
    SELECT order_id, count(*) AS payments,
           sum(payment_amount) FILTER (isfinite(payment_amount)) AS total,
           bool_or(isfinite(payment_amount) IS NOT TRUE) AS unclear
    FROM {PAYMENTS} GROUP BY order_id)
SELECT order_id, order_amount, coalesce(payments, 0) AS payment_count,
       round(coalesce(total, 0), 2) AS paid_amount,
       CASE WHEN ordered IS NULL THEN 'no_order' WHEN payments IS NULL THEN 'unpaid'
            WHEN order_amount IS NULL OR unclear THEN 'unknown'
            WHEN abs(paid_amount - order_amount) < 0.005 THEN 'matched'
            WHEN paid_amount < order_amount THEN 'underpaid' ELSE 'overpaid' END AS verdict
FROM due FULL JOIN paid USING (order_id)
"""

ORDER_FUNNEL_BY_REGION = f"""
WITH paid AS (
    SELECT o.order_id, o.region, o.event_time AS created_at, min(e.event_time) AS paid_at
    FROM {ORDERS} o
    LEFT JOIN {AUTHORIZATIONS} e ON e.order_id = o.order_id AND e.event_time >= o.event_time
    GROUP BY ALL),
shipped AS (
    SELECT o.*, min(event_time) AS shipped_at FROM paid o LEFT JOIN {UPDATES} e
    ON e.order_id = o.order_id AND new_status = 'shipped' AND event_time >= paid_at GROUP BY ALL),
delivered AS (
    SELECT o.*, min(event_time) AS delivered_at FROM shipped o LEFT JOIN {UPDATES} e
    ON e.order_id = o.order_id AND new_status = 'delivered' AND event_time >= shipped_at
    GROUP BY ALL)
SELECT region, count(*) AS created_orders, count(paid_at) AS paid_orders,
       count(shipped_at) AS shipped_orders, count(delivered_at) AS delivered_orders,
       avg({seconds("created_at", "delivered_at")} / 3600) AS mean_delivery_hours
FROM delivered GROUP BY region
"""

SETTLEMENT_GROUPS = f"""
WITH RECURSIVE pairs AS (SELECT order_id, payment_id FROM {PAYMENTS}),
reachable (order_id, other) AS (
    SELECT order_id, order_id FROM pairs
    UNION
    SELECT r.order_id, b.order_id
    FROM reachable r JOIN pairs a ON a.order_id = r.other JOIN pairs b USING (payment_id)),
members AS (SELECT order_id, min(other) AS group_id FROM reachable GROUP BY order_id),
sizes AS (
    SELECT group_id, count(DISTINCT order_id) AS group_orders,
           count(DISTINCT payment_id) AS group_payments
    FROM members JOIN pairs USING (order_id) GROUP BY group_id)
SELECT * FROM members JOIN sizes USING (group_id)
"""

DAILY_REVENUE_BY_REGION = f"""
SELECT region, order_day, order_count, round(total, 2) AS revenue,
       round(sum(total) OVER (days RANGE INTERVAL 6 DAYS PRECEDING), 2) AS revenue_7d,
       round(sum(total) OVER days, 2) AS revenue_to_date
FROM (SELECT region, {utc("day", "event_time")} AS order_day, count(*) AS order_count,
             sum(total_amount) AS total
      FROM {CREATIONS} GROUP BY ALL)
WINDOW days AS (PARTITION BY region ORDER BY order_day)
"""

REVENUE_WITHOUT_RESENDS = f"""
SELECT region, count(*) FILTER (NOT once) AS reported_orders,
       round(sum(total_amount) FILTER (NOT once), 2) AS reported_revenue,
       count(*) FILTER (once) AS unique_orders,
       round(sum(total_amount) FILTER (once), 2) AS unique_revenue,
       count(*) FILTER (order_id IS NULL) AS unidentified_rows
FROM (SELECT *, false AS once FROM {CREATIONS} UNION ALL SELECT *, true FROM {ORDERS})
GROUP BY region
"""

PAYMENT_MIX_BY_REGION = f"""
SELECT o.region, p.payment_method, count(*) AS payment_count,
       round(sum(p.payment_amount), 2) AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY o.region) AS share_of_region
FROM {PAYMENTS} p LEFT JOIN {ORDERS} o USING (order_id) GROUP BY o.region, p.payment_method
"""

_ORDER_LINES = f"""(
    FROM (SELECT order_id, region, customer_id, unnest(items, recursive := true) FROM {ORDERS})
    WHERE product_id IS NOT NULL)"""

TOP_PRODUCTS_BY_REGION = f"""
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY order_count DESC, product_id)::INT
           AS product_rank,
       product_id, order_count, customer_count
FROM (SELECT region, product_id, count(DISTINCT order_id) AS order_count,
             count(DISTINCT customer_id) AS customer_count
      FROM {_ORDER_LINES} GROUP BY ALL)
QUALIFY product_rank <= 10
"""

CATALOG_PRICE_CHECK = f"""
SELECT product_id, listed IS NOT NULL AS is_listed, list_price, count(order_id) AS line_count,
       min(paid) AS min_price, max(paid) AS max_price,
       count(*) FILTER (abs(paid - list_price) >= 0.005) AS off_list_lines
FROM (SELECT product_id, order_id, if(isfinite(price), price, NULL) AS paid FROM {_ORDER_LINES})
FULL JOIN (SELECT product_id, true AS listed, if(isfinite(price), price, NULL) AS list_price
           FROM product_catalog) USING (product_id)
GROUP BY 1, 2, 3
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE held AS (SELECT DISTINCT order_id, product_id FROM {_ORDER_LINES}),
baskets AS (SELECT count(DISTINCT order_id) AS total FROM held),
occurrences (order_id, products) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM held
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM occurrences JOIN held USING (order_id)
    WHERE len(products) = 0 OR product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
            >= (SELECT greatest(5, total / 500) FROM baskets))
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       count(*) AS order_count, count(*) / (SELECT total FROM baskets) AS support
FROM occurrences WHERE len(products) > 0 GROUP BY products
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH placed AS (
    SELECT customer_id, {utc("week", "event_time")} AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM {ORDERS} WHERE customer_id IS NOT NULL),
cohorts AS (SELECT cohort_week, count(DISTINCT customer_id) AS size FROM placed GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
       active_customers / max(size) AS retention
FROM placed JOIN cohorts USING (cohort_week) GROUP BY 1, 2
"""

REVENUE_RESTATEMENTS = f"""
SELECT order_day,
       count(*) FILTER (NOT is_late) AS reported_orders,
       coalesce(round(sum(amount) FILTER (NOT is_late), 2), 0) AS reported_revenue,
       count(*) FILTER (is_late) AS late_orders,
       coalesce(round(sum(amount) FILTER (is_late), 2), 0) AS late_revenue,
       max(ingested_at) AS settled_at
FROM (SELECT ingested_at, if(isfinite(total_amount), total_amount, NULL) AS amount,
             {utc("day", "event_time")} AS order_day,
             (ingested_at AT TIME ZONE 'UTC') >= order_day + INTERVAL 25 HOUR AS is_late
      FROM {CREATIONS})
GROUP BY order_day
"""

DOUBLE_CHARGES = f"""
SELECT order_id, payment_id, event_time AS paid_at, amount,
       lag(payment_id) OVER same AS earlier_payment_id,
       {seconds("lag(event_time) OVER same", "event_time")} AS seconds_apart
FROM (SELECT *, round(try_cast(payment_amount::TEXT AS DECIMAL(38, 20)), 2)::DOUBLE AS amount
      FROM {PAYMENTS})
WHERE amount > 0
WINDOW same AS (PARTITION BY order_id, amount ORDER BY event_time, payment_id)
QUALIFY seconds_apart <= 86400
"""

_REVERSED_ORDERS = f"""(
    SELECT order_id, new_status, event_time AS status_time FROM {VERSIONS}
    WHERE end_time IS NULL AND new_status IN ('cancelled', 'returned'))"""

REFUNDS_DUE = f"""
SELECT order_id, reversed.new_status, status_time, round(sum(payment_amount), 2) AS refund_amount,
       max(event_time) FILTER (payment_amount > 0) AS last_charged_at,
       last_charged_at > status_time AS charged_afterwards
FROM {PAYMENTS} JOIN {_REVERSED_ORDERS} reversed USING (order_id)
WHERE isfinite(payment_amount) GROUP BY 1, 2, 3 HAVING refund_amount > 0
"""

NET_REVENUE_BY_REGION = f"""
SELECT region, count(*) AS gross_orders, round(sum(amount), 2) AS gross_revenue,
       count(*) FILTER (outcome = 'cancelled') AS cancelled_orders,
       round(sum(if(outcome = 'cancelled', amount, 0)), 2) AS cancelled_revenue,
       count(*) FILTER (outcome = 'returned') AS returned_orders,
       round(sum(if(outcome = 'returned', amount, 0)), 2) AS returned_revenue,
       count(*) FILTER (outcome IS NULL) AS net_orders,
       round(sum(if(outcome IS NULL, amount, 0)), 2) AS net_revenue
FROM (SELECT region, reversed.new_status AS outcome,
             if(isfinite(total_amount), total_amount, 0) AS amount
      FROM {ORDERS} LEFT JOIN {_REVERSED_ORDERS} reversed USING (order_id))
GROUP BY region
"""
