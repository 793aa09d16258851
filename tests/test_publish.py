"""Tests for publishing. Every pending outbox row must round-trip through Python's JSON parser."""

import json
from datetime import datetime

from eventlake.layers import queries
from eventlake.layers.publish import publish
from eventlake.schemas import ORDER_UPDATED, TOPIC_BY_EVENT_TYPE, TOPICS
from eventlake.sources.datasets import SCHEMAS, read_outbox
from eventlake.sources.folders import FolderDestination, FolderSource
from tests.compare import rows_of
from tests.rows import at, make_dataframe


def canonicalize(value, field_name=""):
    """Normalize a message or row for comparison, dropping null fields."""
    if isinstance(value, dict):
        return sorted(
            (key, canonicalize(v, key)) for key, v in value.items() if v is not None
        )
    if isinstance(value, list):
        return [canonicalize(element) for element in value]
    if field_name == "event_time":
        return (
            datetime.fromisoformat(value) if isinstance(value, str) else value
        ).isoformat()
    return float(value) if field_name in ("price", "amount", "total_amount") else value


def test_published_messages_match_outbox_rows(spark, odd_shop):
    expected = [
        repr(
            (
                TOPIC_BY_EVENT_TYPE[event_type],
                row["order_id"],
                canonicalize(row | {"event_type": event_type}),
            )
        )
        for event_type, pending_df in read_outbox(spark, odd_shop).items()
        for row in pending_df.toArrow().to_pylist()
    ]
    published = []
    for topic, key, value, event_type, time in rows_of(
        queries.publish_events(spark, odd_shop)
    ):
        payload = json.loads(value)
        assert payload["event_type"] == event_type
        assert payload.get("event_time") == (
            time and time.isoformat(timespec="microseconds")
        )
        published.append(repr((topic, key, canonicalize(payload))))
    assert sorted(published) == sorted(expected)


def test_messages_for_one_order_share_partition_with_increasing_offsets(
    spark, tmp_path
):
    for status in ("first", "second"):
        pending_df = make_dataframe(
            spark, SCHEMAS["outbox_updates"], [("a", at(0), status)] * 2
        )
        assert (
            publish(
                {ORDER_UPDATED: pending_df}, FolderDestination(f"{tmp_path}/broker")
            )
            == 2
        )
    consumed = (
        FolderSource(f"{tmp_path}/broker")
        .read(spark, TOPICS)
        .orderBy("offset")
        .collect()
    )
    statuses = [json.loads(row.message_value)["new_status"] for row in consumed]
    assert statuses == ["first", "first", "second", "second"]
    assert len({row.partition for row in consumed}) == 1
    assert len({row.offset for row in consumed}) == 4


def test_empty_outbox_writes_nothing(spark, tmp_path):
    outbox = {ORDER_UPDATED: make_dataframe(spark, SCHEMAS["outbox_updates"], [])}
    assert publish(outbox, FolderDestination(f"{tmp_path}/broker")) == 0
    assert not (tmp_path / "broker").exists()
