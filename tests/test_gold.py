"""Tests for the gold aggregate tables."""

from math import nan

from eventlake.layers import gold
from eventlake.schemas import EVENT
from eventlake.sources.datasets import read_table
from tests.compare import assert_same_rows
from tests.rows import (
    ParquetFeed,
    created,
    event,
    make_dataframe,
    paid,
    get_physical_plan,
    run_with_replay,
)

DUPLICATE_EVENT = created("a", 0, region="east", total_amount=0.004)
BATCHES = [
    [
        DUPLICATE_EVENT,
        created(None, 0, region="East"),
        paid("a", 1, "p", payment_amount=1.0),
    ],
    [
        DUPLICATE_EVENT,
        created("b", 0, total_amount=nan),
        event("", None, 0, total_amount=9.0),
    ],
    [created("c", 0, total_amount=1.0), paid("a", 1, "p", payment_amount=-3.005)],
]
EXPECTED_TOTALS = [
    ("gold_orders_by_region", "east", 2, 0.01),
    ("gold_orders_by_region", "East", 1, None),
    ("gold_orders_by_region", None, 2, nan),
    ("gold_payments_by_method", None, 2, -2.01),
    ("gold_event_counts_by_type", "order.created", 5, None),
    ("gold_event_counts_by_type", "payment.authorized", 2, None),
    ("gold_event_counts_by_type", "", 1, None),
]


def test_refresh_overwrites_existing_rows(spark, warehouse):
    stale_df = make_dataframe(spark, EVENT, [created("z", 0, region="gone")])
    gold.ORDERS_BY_REGION.refresh(warehouse, stale_df)
    events_df = make_dataframe(
        spark, EVENT, [row for batch in BATCHES for row in batch]
    )
    for rollup in gold.ROLLUPS:
        rollup.refresh(warehouse, events_df)
    assert_same_rows(gold.read_stored_totals(warehouse), EXPECTED_TOTALS)


def test_incremental_totals_match_full_refresh_after_batch_replay(
    spark, warehouse, tmp_path
):
    feed = ParquetFeed(tmp_path, EVENT)
    for batch in BATCHES:
        feed.deliver(*batch)
        run_with_replay(gold.totals_flow(warehouse, feed.stream(spark)))
    assert_same_rows(gold.read_stored_totals(warehouse), EXPECTED_TOTALS)


def test_refresh_uses_column_pruning_and_predicate_pushdown(spark, odd_shop):
    plan = get_physical_plan(
        gold.ORDERS_BY_REGION.compute(read_table(spark, odd_shop, "order_events"))
    )
    assert "EqualTo(event_type,order.created)" in plan
    assert (
        "ReadSchema: struct<event_type:string,region:string,total_amount:double>"
        in plan
    )
