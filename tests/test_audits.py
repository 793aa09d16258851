"""Tests for the audits, using rows with known data quality issues. Malformed payloads are synthetic."""

from math import nan

from eventlake.audits.ordering import masked_statuses
from eventlake.audits.payloads import label_variants, lost_values
from eventlake.audits.totals import compare_totals
from eventlake.layers import gold
from eventlake.schemas import EVENT, RAW_MESSAGE
from tests.compare import assert_same_rows, rows_of
from tests.rows import at, created, make_dataframe, message, paid, updated


def test_lost_values_flags_only_present_but_unparseable_values(spark):
    payloads = [
        '{"amount": 1.5, "event_time": "2025-02-03"}',
        '{"amount": "1.50", "event_time": "soon", "items": {}}',
        '{"amount": "NaN", "event_time": null, "items": []}',
        '{"amount": "cut off", "ite',
    ]
    messages = [
        message(payload, kafka_timestamp=at(hours))
        for hours, payload in enumerate(payloads)
    ]
    assert_same_rows(
        lost_values(make_dataframe(spark, RAW_MESSAGE, messages)).drop(
            "topic", "last_lost"
        ),
        [("amount", 3, 1, at(1)), ("event_time", 2, 1, at(1)), ("items", 2, 1, at(1))],
    )


def test_label_variants_normalizes_case_whitespace_and_unicode_but_not_accents(spark):
    canonical, decomposed = "c\u00f4te", "co\u0302te"
    regions = [
        canonical,
        canonical,
        canonical.upper(),
        f" {canonical}",
        decomposed,
        "cote",
        "",
        None,
    ]
    events_df = make_dataframe(
        spark, EVENT, [created("a", 0, region=region) for region in regions]
    )
    assert_same_rows(
        label_variants(events_df),
        [("region", variant, 1, canonical, 2) for variant in regions[2:5]],
    )


def test_masked_statuses_flags_future_dated_updates_but_not_late_updates(spark):
    events = [
        updated("fast", 3, "pending", kafka_timestamp=at(1)),
        updated("fast", 2, "shipped"),
        updated("late", 1, "pending", kafka_timestamp=at(3)),
        updated("late", 2, "shipped"),
    ]
    masked_df = masked_statuses(make_dataframe(spark, EVENT, events))
    assert rows_of(masked_df) == [("fast", "pending", 7200.0, "shipped")]


def test_compare_totals_detects_missing_and_stale_gold_groups(spark):
    unchanged = [created("a", 0, region=None, total_amount=nan), paid("a", 0, "p")]
    stale = [
        created("b", 0, region="gone"),
        created("c", 0, region="off", total_amount=1.0),
    ]
    current = [
        created("b", 0, region="new"),
        created("c", 0, region="off", total_amount=1.01),
    ]
    stored_df = gold.recompute_totals(make_dataframe(spark, EVENT, unchanged + stale))
    comparison_df = compare_totals(
        stored_df, make_dataframe(spark, EVENT, unchanged + current)
    )
    assert_same_rows(
        comparison_df.filter("NOT is_consistent").drop("table_name", "is_consistent"),
        [
            ("gone", 1, None, 0, None),
            ("new", 0, None, 1, None),
            ("off", 1, 1.0, 1, 1.01),
        ],
    )
