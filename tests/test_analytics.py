"""Tests for the analytics reports, using small inputs that can be verified by hand."""

from math import nan

from eventlake import runtime
from eventlake.analytics.orders import double_charges, funnel_by_region
from eventlake.analytics.revenue import restatements
from eventlake.analytics.reversals import net_revenue, refunds_due
from eventlake.schemas import EVENT
from eventlake.sources.datasets import read_table
from tests.compare import assert_same_rows, rows_of
from tests.rows import (
    BASE_TIME,
    at,
    created,
    make_dataframe,
    paid,
    get_physical_plan,
    updated,
)


def test_double_charges_flags_same_amount_with_new_payment_id_within_a_day(
    spark, either_size
):
    charges = [
        ("a", 0, "first", 9.999),
        ("a", 1, "other amount", 5.0),
        ("a", 24, "second", 10.0),
        ("a", 48.01, "too long after", 10.0),
        ("b", 0, "authorized twice", 10.0),
        ("b", 1, "authorized twice", 10.0),
        *(
            ("c", 0, f"{amount}-{n}", amount)
            for amount in (0.0, nan, None)
            for n in range(2)
        ),
    ]
    events = [paid(*charge, payment_amount=amount) for *charge, amount in charges]
    result_df = double_charges(make_dataframe(spark, EVENT, events))
    assert rows_of(result_df) == [("a", "second", at(24), 10.0, "first", 86400.0)]


def test_restatements_count_orders_ingested_at_or_after_daily_close(spark):
    arrivals = [(24.99, 1.0), (25, 2.0), (90, nan)]
    events = [
        created("a", 23, ingested_at=at(h), total_amount=amount)
        for h, amount in arrivals
    ]
    events.append(created("b", 24))
    assert_same_rows(
        restatements(make_dataframe(spark, EVENT, events)),
        [
            (BASE_TIME.date(), 1, 1.0, 2, 2.0, at(90)),
            (at(24).date(), 1, 0.0, 0, 0.0, at(24)),
        ],
    )


def test_refunds_due_returns_reversed_orders_with_positive_balance(spark):
    events = [
        *(
            updated(order, 5, "cancelled")
            for order in ("due", "reinstated", "repaid", "unpaid")
        ),
        updated("reinstated", 6, "confirmed"),
        updated("late", 5, "returned"),
        *(
            paid(order, 1, "p", payment_amount=8.0)
            for order in ("due", "reinstated", "repaid")
        ),
        paid("due", 2, "p", payment_amount=10.0),
        paid("due", 7, "part back", payment_amount=-3.0),
        paid("due", 8, "test", payment_amount=nan),
        paid("repaid", 7, "all back", payment_amount=-8.0),
        paid("late", 6, "p", payment_amount=1.0),
    ]
    assert_same_rows(
        refunds_due(make_dataframe(spark, EVENT, events)),
        [
            ("due", "cancelled", at(5), 7.0, at(2), False),
            ("late", "returned", at(5), 1.0, at(6), True),
        ],
    )


def test_net_revenue_deduplicates_orders_and_uses_latest_status(spark):
    amounts = {
        "kept": 1.0,
        "reinstated": 2.0,
        "cancelled": 4.0,
        "returned": 8.0,
        "test": nan,
    }
    events = [
        created(order, 0, total_amount=amount) for order, amount in amounts.items()
    ] * 2
    events += [
        updated(order, 1, "cancelled")
        for order in ("reinstated", "cancelled", "unknown")
    ]
    events += [updated("reinstated", 2, None), updated("returned", 2, "returned")]
    totals_df = net_revenue(make_dataframe(spark, EVENT, events))
    assert rows_of(totals_df) == [(None, 5, 15.0, 1, 4.0, 1, 8.0, 3, 3.0)]


def test_funnel_scans_events_once_with_skewed_key(
    spark, odd_shop, as_if_large, monkeypatch
):
    original_write, plans = runtime.write_parquet, []

    def capture_plan_and_write(df, path):
        plans.append(get_physical_plan(df))
        original_write(df, path)

    monkeypatch.setattr(runtime, "write_parquet", capture_plan_and_write)
    plans.append(
        get_physical_plan(funnel_by_region(read_table(spark, odd_shop, "order_events")))
    )
    assert "".join(plans).count("FileScan parquet [event_type") == 1
