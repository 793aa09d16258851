"""Tests for parsing messages into the typed silver table. Malformed payloads are synthetic."""

import pytest

from eventlake.layers import silver
from eventlake.schemas import ORDER_CREATED, PAYMENT_AUTHORIZED, RAW_MESSAGE
from eventlake.sources.datasets import read_table
from tests.compare import assert_same_rows, rows_of
from tests.rows import (
    ParquetFeed,
    at,
    message,
    make_payload,
    get_physical_plan,
    run_with_replay,
)


@pytest.fixture
def feed(tmp_path):
    return ParquetFeed(tmp_path, RAW_MESSAGE)


def test_all_event_types_share_one_table_with_nested_items(spark, warehouse, feed):
    items = [{"product_id": "p", "name": "Pen", "price": 1.5}, None]
    feed.deliver(
        message(make_payload(ORDER_CREATED, "a", 1, items=items, total_amount=3)),
        message(make_payload(PAYMENT_AUTHORIZED, None, 2, amount=2.999, method="card")),
    )
    events_df = silver.parse_flow(warehouse, feed.stream(spark)).run().read()
    assert_same_rows(
        events_df.select(
            "event_time", "items", "total_amount", "payment_amount", "payment_method"
        ),
        [(at(1), items, 3.0, None, None), (at(2), None, None, 2.999, "card")],
    )


def test_each_message_is_accepted_or_quarantined_and_counted_once(
    spark, warehouse, feed
):
    rules = {"has_id": "order_id != ''"}
    flow = silver.parse_flow(
        warehouse, feed.stream(spark), extra_rules=rules, quarantine=True
    )
    missing_time = '{"event_type": "", "order_id": "a"}'
    missing_id = make_payload("unknown", None, 0)
    feed.deliver(
        message(make_payload("", "a", 0)), message(missing_time), message(missing_id)
    )
    run_with_replay(flow)
    for invalid_or_empty_batch in ([message("junk")], []):
        feed.deliver(*invalid_or_empty_batch)
        flow.run()

    assert rows_of(flow.target.read().select("event_type", "order_id")) == [("", "a")]
    assert_same_rows(
        warehouse.table(silver.QUARANTINE_TABLE)
        .read()
        .select("message_value", "failed_rules"),
        [
            (missing_time, ["valid_event_time"]),
            (missing_id, ["has_id"]),
            ("junk", ["valid_event_type", "valid_event_time", "has_id"]),
        ],
    )
    assert_same_rows(
        silver.get_rule_counts(flow.target, (*silver.EVENT_RULES, *rules)),
        [("valid_event_type", 3, 1), ("valid_event_time", 2, 2), ("has_id", 2, 2)],
    )


def test_extra_fields_are_populated_for_new_rows_only(spark, warehouse, feed):
    for order_id, fields in [("before", ""), ("after", "channel string, fee double")]:
        feed.deliver(
            message(make_payload(ORDER_CREATED, order_id, 0, channel="web", fee=2))
        )
        events_table = silver.parse_flow(
            warehouse, feed.stream(spark), extra_fields=fields
        ).run()
    assert_same_rows(
        events_table.read().select("order_id", "channel", "fee"),
        [("before", None, None), ("after", "web", 2.0)],
    )
    with pytest.raises(ValueError, match="declared already"):
        silver.parse_flow(warehouse, feed.stream(spark), extra_fields="Region string")


def test_rule_filters_do_not_reparse_json(spark, odd_shop):
    parsed_df = silver.parse_messages(read_table(spark, odd_shop, "raw_messages"))
    valid_df = parsed_df.filter(
        "event_type IS NOT NULL AND event_time IS NOT NULL AND total_amount > 0"
    )
    assert get_physical_plan(valid_df).count("from_json") == get_physical_plan(
        parsed_df
    ).count("from_json")
    assert "Exchange" not in get_physical_plan(valid_df)
