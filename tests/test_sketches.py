"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from eventlake.analytics import queries, sketches
from eventlake.schemas import EVENT
from tests.compare import query_duckdb, assert_same_rows, rows_of
from tests.rows import ParquetFeed, created, run_with_replay


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_shop, data_root):
    return odd_shop if request.param == "odd" else str(data_root / "sf0.1")


def columns(folder, select_list):
    return rows_of(query_duckdb(folder, f"SELECT {select_list} FROM order_events"))


def test_distinct_order_estimates_are_within_five_percent_at_every_grain(spark, folder):
    order_ids_by_group = defaultdict(list)
    for event_type, time, order_id in columns(
        folder, "event_type, event_time, order_id"
    ):
        periods = {
            "day": time.date(),
            "week": time.date() - timedelta(time.weekday()),
            "all": None,
        }
        for grain, period_start in periods.items():
            if order_id is not None:
                order_ids_by_group[event_type, grain, period_start].append(order_id)
    for *group_key, event_count, estimate in rows_of(
        queries.approx_active_orders(spark, folder)
    ):
        order_ids = order_ids_by_group.pop(tuple(group_key))
        assert event_count == len(order_ids)
        assert (
            estimate == pytest.approx(len(set(order_ids)), rel=0.05, abs=2)
            and estimate >= 1
        )
    assert not order_ids_by_group


def test_percentile_rank_error_is_within_half_a_permille(spark, folder):
    lags_by_topic = defaultdict(list)
    for topic, event_time, kafka_timestamp in columns(
        folder, "topic, event_time, kafka_timestamp"
    ):
        lags_by_topic[topic].append((kafka_timestamp - event_time).total_seconds())
    estimates = rows_of(queries.approx_lag_percentiles(spark, folder))
    assert len(estimates) == 4 * len(lags_by_topic)
    for topic, permille, count, estimate in estimates:
        sorted_lags = sorted(lags_by_topic[topic])
        assert count == len(sorted_lags)
        assert bisect_left(sorted_lags, estimate) <= (permille + 0.5) / 1000 * count + 1
        assert (
            bisect_right(sorted_lags, estimate) >= (permille - 0.5) / 1000 * count - 1
        )


def test_percentiles_stay_accurate_after_merging_many_full_sketches(spark):
    num_events = 1_000_003
    events_df = spark.range(num_events, numPartitions=20).selectExpr(
        "'t' AS topic",
        "timestamp_seconds(0) AS event_time",
        f"timestamp_seconds(id * 7919 % {num_events}) AS kafka_timestamp",
    )
    for _, permille, total, estimate in rows_of(sketches.delay_percentiles(events_df)):
        assert total == num_events
        assert abs(estimate / num_events - permille / 1000) <= 0.0005


def test_streaming_daily_sketches_count_each_order_once(spark, warehouse, tmp_path):
    feed = ParquetFeed(tmp_path, EVENT)
    for batch in ([("a", 0), ("", 1), (None, 1)], [("a", 2), ("b", 2), ("a", 30)]):
        feed.deliver(*(created(order_id, hours) for order_id, hours in batch))
        flow = sketches.order_sketches_flow(warehouse, feed.stream(spark))
        run_with_replay(flow)
    assert_same_rows(
        sketches.active_orders(flow.target.read()).select(
            "grain", "event_count", "approx_orders"
        ),
        [("day", 4, 3), ("day", 1, 1), ("week", 5, 3), ("all", 5, 3)],
    )
