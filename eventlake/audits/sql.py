"""DuckDB reference queries that define the expected audit results."""

from eventlake.sql import (
    LAST_EVENT,
    UPDATES,
    events_of,
    parsed_messages,
    seconds,
    totals_of,
    utc,
    versions_of,
    with_document,
)

OFFSET_GAP_AUDIT = """
SELECT topic, "partition", "offset" + 1 AS first_missing,
       lead("offset") OVER log - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count,
       kafka_timestamp AS before_time, lead(kafka_timestamp) OVER log AS after_time
FROM raw_messages WINDOW log AS (PARTITION BY topic, "partition" ORDER BY "offset")
QUALIFY missing_count > 0
"""

PARTITION_SKEW_REPORT = """
SELECT topic, "partition", count(*) AS record_count,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) - count(key) AS null_keys, count(DISTINCT key) AS distinct_keys,
       decode(first(key ORDER BY key_records DESC, key)) AS top_key,
       max(key_records) AS top_key_records,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
FROM (SELECT *, count(key) OVER (PARTITION BY topic, "partition", key) AS key_records
      FROM broker_records)
GROUP BY topic, "partition"
"""

RESENT_MESSAGE_AUDIT = """
SELECT topic, message_key, sha256(message_value) AS value_sha256,
       count(DISTINCT ("partition", "offset")) AS copies,
       min(kafka_timestamp) AS first_sent, max(kafka_timestamp) AS last_sent
FROM raw_messages WHERE message_value IS NOT NULL
GROUP BY topic, message_key, message_value HAVING copies > 1
"""

INGEST_LAG_BY_HOUR = f"""
SELECT topic, {utc("hour", "kafka_timestamp")} AS hour_start, count(*) AS message_count,
       avg(wait) AS mean_lag_seconds,
       list(wait ORDER BY wait)[(95 * count(*) + 99) // 100] AS p95_lag_seconds,
       max(wait) AS max_lag_seconds
FROM (SELECT *, {seconds("kafka_timestamp", "ingested_at")} AS wait FROM raw_messages)
GROUP BY 1, 2
"""

TOPIC_ROUTING_AUDIT = f"""
SELECT topic, event_type,
       (topic, event_type) IN (('orders.created', 'order.created'),
                               ('orders.updated', 'order.updated'),
                               ('payments.authorized', 'payment.authorized')) AS is_expected,
       count(*) AS event_count, count(*) - count(message_key) AS null_keys,
       count(*) - count(order_id) AS null_order_ids,
       count(*) FILTER (message_key != order_id) AS wrong_keys
FROM {events_of("raw_messages")} GROUP BY topic, event_type
"""

PAYLOAD_FIELD_DRIFT = f"""
SELECT topic, field_name,
       field_name IN ('event_type', 'event_time', 'order_id', 'customer_id', 'region', 'items',
                      'total_amount', 'new_status', 'payment_id', 'amount', 'method')
           AS is_declared,
       count(*) AS message_count,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM (SELECT *, unnest(list_distinct(json_keys(document))) AS field_name
      FROM {with_document("raw_messages")})
GROUP BY topic, field_name
"""

KEY_PARTITION_AUDIT = f"""
SELECT order_id, count(DISTINCT (topic, "partition")) AS source_count,
       count(DISTINCT (topic, "partition", "offset")) AS update_count,
       count(DISTINCT event_time) FILTER (sources > 1) AS unsafe_times
FROM (SELECT *, count(DISTINCT (topic, "partition")) OVER (PARTITION BY order_id, event_time)
                AS sources
      FROM {UPDATES})
GROUP BY order_id HAVING source_count > 1
"""

OUT_OF_ORDER_UPDATES = f"""
WITH arrivals AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY order_id ORDER BY kafka_timestamp, "offset", topic, "partition"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM (SELECT DISTINCT * FROM {UPDATES}))
SELECT {utc("day", "kafka_timestamp")} AS arrival_day, count(*) AS update_count,
       count(*) FILTER (newest > event_time) AS late_count,
       count(DISTINCT order_id) FILTER (newest > event_time) AS late_orders,
       max({seconds("event_time", "newest")}) FILTER (newest > event_time) AS max_lateness_seconds
FROM arrivals GROUP BY 1
"""

EVENT_VOLUME_ALERTS = """
WITH counts AS (
    SELECT event_type, epoch_us(kafka_timestamp) // 3600000000 AS hour, count(*) AS events
    FROM order_events GROUP BY ALL),
hours AS (SELECT range(min(hour) - 168, max(hour) + 1) FROM counts),
grid AS (
    SELECT event_type, hour, coalesce(events, 0) AS event_count
    FROM (SELECT event_type, unnest((FROM hours)) AS hour FROM counts GROUP BY event_type)
    LEFT JOIN counts USING (event_type, hour))
SELECT event_type, to_timestamp(hour * 3600) AS hour_start, event_count,
       (median(event_count) OVER (PARTITION BY event_type, hour % 24 ORDER BY hour
                                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::BIGINT AS baseline,
       CASE WHEN baseline < 3 THEN 'none' WHEN 3 * event_count < baseline THEN 'drop'
            WHEN event_count > 3 * baseline THEN 'spike' ELSE 'none' END AS alert
FROM grid QUALIFY event_count > 0 OR baseline > 0
"""

LAYER_RECONCILIATION = f"""
WITH bronze AS (
    SELECT *, {utc("day", "ingested_at")} AS ingest_day,
           event_type IS NOT NULL AND event_time IS NOT NULL AS kept,
           kept AND event_type = 'order.updated' AS is_update
    FROM {parsed_messages("raw_messages")}),
history AS (
    SELECT topic, ingest_day, count(*) AS versions
    FROM {versions_of("(FROM bronze WHERE kept)")} GROUP BY ALL)
SELECT topic, ingest_day, count(*) AS bronze_rows, count(*) FILTER (NOT kept) AS dropped_rows,
       count(*) FILTER (kept) AS silver_rows, count(*) FILTER (is_update) AS update_rows,
       count(*) FILTER (is_update AND order_id IS NULL) AS null_key_updates,
       count(order_id) FILTER (is_update) - coalesce(max(versions), 0) AS collapsed_updates,
       coalesce(max(versions), 0) AS history_rows
FROM bronze LEFT JOIN history USING (topic, ingest_day) GROUP BY topic, ingest_day
"""

_OPEN_END_SENTINEL = "(TIMESTAMPTZ 'infinity', 0)"

HISTORY_INTEGRITY_AUDIT = f"""
WITH starts AS (
    SELECT order_id, event_time, "offset", count(*) AS copies,
           bool_or(end_time IS NULL AND end_offset IS NULL) AS is_open,
           max((coalesce(end_time, '-infinity'), coalesce(end_offset, -1))) AS last_end
    FROM archived_status_history GROUP BY ALL),
bounds AS (
    SELECT *, if(is_open, {_OPEN_END_SENTINEL}, last_end) AS ends,
           coalesce(lead((event_time, "offset")) OVER later, {_OPEN_END_SENTINEL}) AS next_starts
    FROM starts WINDOW later AS (PARTITION BY order_id ORDER BY event_time, "offset"))
SELECT {utc("day", "event_time")} AS start_day, sum(copies)::BIGINT AS versions,
       count(*) FILTER (is_open) AS open_versions,
       count(*) FILTER (ends > next_starts) AS "overlaps",
       count(*) FILTER (ends < next_starts) AS gaps, sum(copies - 1)::BIGINT AS repeats
FROM bounds GROUP BY 1
"""

GOLD_CONSISTENCY_AUDIT = f"""
WITH stored AS (
    SELECT table_name, group_value AS label, sum(row_count)::BIGINT AS row_count,
           round(sum(amount), 2) AS amount
    FROM archived_gold_totals GROUP BY ALL)
SELECT coalesce(stored.table_name, recount.table_name) AS table_name,
       coalesce(stored.label, recount.label) AS group_value,
       coalesce(stored.row_count, 0) AS stored_count, stored.amount AS stored_amount,
       coalesce(recount.row_count, 0) AS recounted_count, recount.amount AS recounted_amount,
       stored_count = recounted_count AND stored_amount IS NOT DISTINCT FROM recounted_amount
       AS is_consistent
FROM stored FULL JOIN {totals_of("archived_events")} AS recount
ON stored.table_name = recount.table_name AND stored.label IS NOT DISTINCT FROM recount.label
"""

PAYLOAD_VALUE_LOSS = f"""
SELECT topic, field_name, count(*) AS sent_count, count(*) FILTER (is_lost) AS lost_count,
       min(kafka_timestamp) FILTER (is_lost) AS first_lost,
       max(kafka_timestamp) FILTER (is_lost) AS last_lost
FROM (SELECT topic, kafka_timestamp, document,
             unnest(['event_time', 'items', 'total_amount', 'amount']) AS field_name,
             unnest([event_time IS NULL, items IS NULL, total_amount IS NULL,
                     payment_amount IS NULL]) AS is_lost
      FROM {with_document(parsed_messages("raw_messages"))})
WHERE json_type(list_reverse(json_extract(document, '$.*'))
                [list_position(list_reverse(json_keys(document)), field_name)]) != 'NULL'
GROUP BY topic, field_name
"""

LABEL_VARIANT_AUDIT = """
SELECT *, first(spelling) OVER alike AS usual_spelling, first(event_count) OVER alike AS usual_count
FROM (SELECT column_name, spelling, count(*) AS event_count
      FROM order_events
      UNPIVOT (spelling FOR column_name IN (event_type, region, new_status, payment_method))
      GROUP BY ALL)
WINDOW alike AS (PARTITION BY column_name, lower(nfc_normalize(trim(spelling, ' ')))
                 ORDER BY event_count DESC, spelling)
QUALIFY spelling != usual_spelling
"""

FAST_CLOCK_AUDIT = f"""
SELECT order_id, new_status AS current_status,
       {seconds("kafka_timestamp", "event_time")} AS seconds_ahead,
       first(new_status) OVER capped AS likely_status
FROM {UPDATES}
WINDOW capped AS (PARTITION BY order_id
                  ORDER BY least(event_time, kafka_timestamp) DESC, event_time DESC,
                           "offset" DESC, topic DESC, "partition" DESC)
QUALIFY row_number() OVER (PARTITION BY order_id {LAST_EVENT}) = 1
    AND current_status IS DISTINCT FROM likely_status
"""
