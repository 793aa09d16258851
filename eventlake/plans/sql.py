"""DuckDB reference SQL for the expected results of the pipeline queries."""

from eventlake.sql import (
    BROKER_MESSAGES,
    events_of,
    parsed_messages,
    totals_of,
    versions_of,
)

MEDALLION_TRIGGERED_RUN = f"""
WITH bronze AS {BROKER_MESSAGES}, silver AS {events_of("bronze")}
SELECT result, label, row_count, amount FROM {totals_of("silver")}
UNION ALL SELECT 'bronze', topic, count(*), NULL FROM bronze GROUP BY topic
UNION ALL SELECT 'silver', topic, count(*), NULL FROM silver GROUP BY topic
UNION ALL SELECT 'history', NULL, count(*), NULL FROM {versions_of("silver")}
"""


def _counts_after_run(run_number: int, bronze: str) -> str:
    return f"""(
        WITH silver AS {events_of(bronze)}
        SELECT {run_number} AS run_number, result, label, row_count FROM {totals_of("silver")}
        UNION ALL
        SELECT {run_number}, 'bronze', topic, count(*) FROM {bronze} GROUP BY topic
        UNION ALL
        SELECT {run_number}, 'current_status', new_status, count(*)
        FROM {versions_of("silver")} WHERE end_time IS NULL GROUP BY new_status)"""


MEDALLION_INCREMENTAL_RUN = f"""
WITH stored AS (SELECT topic, "partition", max("offset") AS highest FROM raw_messages GROUP BY ALL),
grown AS (
    SELECT * EXCLUDE (ingested_at) FROM raw_messages
    UNION ALL BY NAME
    SELECT * EXCLUDE (highest) FROM {BROKER_MESSAGES} LEFT JOIN stored USING (topic, "partition")
    WHERE highest IS NULL OR "offset" > highest)
{_counts_after_run(1, "raw_messages")} UNION ALL {_counts_after_run(2, "grown")}
"""


def _table_sizes(bronze: str) -> str:
    return f"""(
        WITH silver AS {events_of(bronze)}
        SELECT 'raw_kafka_orders' AS table_name, count(*) AS row_count FROM {bronze}
        UNION ALL SELECT 'silver_order_events', count(*) FROM silver
        UNION ALL SELECT 'gold_order_status_history', count(*) FROM {versions_of("silver")}
        UNION ALL
        SELECT table_name, count(row_count)
        FROM (VALUES ('gold_orders_by_region'), ('gold_payments_by_method'),
                     ('gold_event_counts_by_type')) AS gold (table_name)
        LEFT JOIN {totals_of("silver")} USING (table_name) GROUP BY table_name)"""


MEDALLION_FULL_REFRESH = f"""
SELECT table_name, table_name != 'raw_kafka_orders' AS was_reset, row_count
FROM {_table_sizes("raw_messages")}
"""

MEDALLION_NAMED_TARGETS = f"""
SELECT 'prod' AS target, * FROM {_table_sizes(BROKER_MESSAGES)}
UNION ALL
SELECT 'dev', * FROM {_table_sizes(f"(FROM {BROKER_MESSAGES} WHERE topic = 'orders.created')")}
"""

QUARANTINE_REPLAY = f"""
SELECT topic, "partition", "offset", event_type, kafka_timestamp AS event_time, order_id,
       customer_id, region, total_amount, new_status, payment_id, payment_amount, payment_method
FROM {parsed_messages("raw_messages")} AS message
WHERE event_type IS NOT NULL AND message.event_time IS NULL
"""
