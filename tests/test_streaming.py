"""Tests for streaming jobs across multiple batches, restarts and replays."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from eventlake.schemas import EVENT, RAW_MESSAGE
from eventlake.streaming import cutoff, queries, sql
from eventlake.streaming.hot_keys import hot_keys, hot_keys_flow
from eventlake.streaming.matching import match_flow
from eventlake.streaming.resends import unique_messages_flow
from eventlake.streaming.unpaid import unpaid_alerts_flow
from eventlake.streaming.windows import hourly_counts_flow, sliding_revenue_flow
from tests.compare import query_duckdb, assert_matches_sql, assert_same_rows, rows_of
from tests.rows import ParquetFeed, at, created, event, message, paid, run_with_replay


@pytest.fixture
def feed(tmp_path):
    return ParquetFeed(tmp_path, EVENT)


@pytest.fixture
def step(spark, warehouse, feed):
    """Provide a helper that delivers events, runs a flow with a replay and reads its target."""

    def run_batch(build_flow, *events):
        feed.deliver(*events)
        flow = build_flow(warehouse, feed.stream(spark))
        run_with_replay(flow)
        return flow.target.read()

    return run_batch


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            sliding_revenue_flow, sql.STREAM_SLIDING_REVENUE, id="sliding_revenue"
        ),
        pytest.param(match_flow, sql.STREAM_ORDER_PAYMENT_MATCH, id="matches"),
        pytest.param(unpaid_alerts_flow, sql.STREAM_UNPAID_ORDERS, id="unpaid_alerts"),
    ],
)
def test_out_of_order_batches_match_batch_sql(
    odd_shop, as_if_large, step, job, statement
):
    events = pq.read_table(f"{odd_shop}/order_events.parquet").to_pylist()
    Random(3).shuffle(events)
    results = [step(job, *events[start::3]) for start in range(3)]
    assert not results[-1].isEmpty()
    assert_matches_sql(results[-1], odd_shop, statement)


def test_late_event_updates_hourly_count(step):
    step(hourly_counts_flow, created("a", 0.5), created("b", 9))
    counts_df = step(hourly_counts_flow, created("c", 0, kafka_timestamp=at(500)))
    assert_same_rows(counts_df.drop("event_type"), [(at(0), 2, 1), (at(9), 1, 0)])


def test_match_ignores_arrival_order_and_has_inclusive_bounds(step):
    payment = paid("a", 1.5, None)
    assert step(
        match_flow, payment, created("b", 0), paid("b", 1.001, "too late")
    ).isEmpty()
    early_payment = paid("b", -1, "too early")
    matches_df = step(
        match_flow, payment, created("a", 0.5), paid("b", 0, "p"), early_payment
    )
    assert_same_rows(
        matches_df.select("order_id", "payment_id", "wait_seconds"),
        [("a", None, 3600.0), ("b", "p", 0.0)],
    )


def test_small_batch_matches_against_large_join_state(as_if_large, step):
    other_orders = (created(f"other-{i}", 0) for i in range(20))
    step(
        match_flow,
        created("a", 0.9),
        paid("b", 2.1, "p"),
        paid("b", 9, "far"),
        *other_orders,
    )
    matches_df = step(match_flow, paid("a", 1.1, "q"), created("b", 1.9))
    assert_same_rows(
        matches_df.select("order_id", "payment_id"), [("a", "q"), ("b", "p")]
    )


def test_alerts_fire_at_deadline_and_late_events_retract_or_update_them(step):
    def run_alerts(*events):
        return step(unpaid_alerts_flow, *events).select("order_id", "deadline")

    assert run_alerts(created("a", 0), created("b", 0), created("c", 0.001)).isEmpty()
    assert_same_rows(
        run_alerts(event("tick", None, 24)), [("a", at(24)), ("b", at(24))]
    )
    assert rows_of(run_alerts(paid("a", 24, None), created("b", -5))) == [("b", at(19))]


def test_closed_window_is_immutable_and_late_events_are_retained(warehouse, step):
    assert step(cutoff.cutoff_flow, created("a", 0), created("b", 2.9)).isEmpty()
    on_time_event = created("c", 0.5, kafka_timestamp=at(2.99))
    clock_skewed_event = created("d", 1000, kafka_timestamp=at(3))
    closed_windows = rows_of(
        step(cutoff.cutoff_flow, on_time_event, clock_skewed_event)
    )
    assert closed_windows == [("order.created", at(0), 2)]

    late_events = created("e", 0.5, kafka_timestamp=at(3)), created("read late", 0.5)
    assert rows_of(step(cutoff.cutoff_flow, *late_events)) == closed_windows
    assert_same_rows(
        cutoff.cutoff_report(warehouse).drop("event_type"),
        [(at(0), 2, 2, True), (at(2), 1, 0, False), (at(1000), 1, 0, False)],
    )
    assert warehouse.table(cutoff.OPEN_HOURS).head().table_rows == 2


def test_resends_are_deduplicated_across_runs(spark, warehouse, tmp_path, either_size):
    distinct = [
        (None, None),
        ("", None),
        (None, ""),
        ("a", "b:c"),
        ("a:b", "c"),
        ("a", "b:c "),
    ]
    feed = ParquetFeed(tmp_path, RAW_MESSAGE)
    for batch in (distinct[:5] * 2, distinct):
        feed.deliver(*(message(value, message_key=key) for key, value in batch))
        flow = unique_messages_flow(warehouse, feed.stream(spark))
        run_with_replay(flow)
    assert_same_rows(
        flow.target.read().select("message_key", "message_value"), distinct
    )


def test_deduplication_preserves_partition_offset_pair_on_timestamp_tie(
    spark, warehouse, tmp_path
):
    positions = Random(5).sample([(i, 100 + i) for i in range(40)], 40)
    feed = ParquetFeed(tmp_path, RAW_MESSAGE)
    for start in range(4):
        feed.deliver(
            *(
                message(str(p % 7), partition=p, offset=o)
                for p, o in positions[start::4]
            )
        )
    deduplicated_df = unique_messages_flow(warehouse, feed.stream(spark)).run().read()
    actual_positions = rows_of(deduplicated_df.select("partition", "offset"))
    assert len(actual_positions) == 7 and set(actual_positions) <= set(positions)


def test_deduplication_emits_one_source_row_per_message(spark, odd_shop):
    deduplicated_df = queries.stream_drop_resends(spark, odd_shop)
    raw_rows = rows_of(
        query_duckdb(odd_shop, "FROM raw_messages").select(deduplicated_df.columns)
    )
    actual_rows = rows_of(deduplicated_df)
    assert set(actual_rows) <= set(raw_rows)
    assert Counter(row[:3] for row in actual_rows) == Counter(
        {row[:3] for row in raw_rows}
    )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, warehouse, feed
):
    rare_keys = [f"rare-{i}" for i in range(39_000)]
    counts = {"early": 600, "late": 20_101, "warm": 299}
    early_keys, late_keys, warm_keys = ([key] * count for key, count in counts.items())
    for batch in (
        early_keys + rare_keys[:20_000],
        rare_keys[20_000:] + warm_keys + late_keys,
    ):
        feed.deliver(*(event("any", order_id, 0) for order_id in batch))
        sketches = hot_keys_flow(warehouse, feed.stream(spark)).run()
    hot_key_rows = hot_keys(sketches).collect()
    assert sorted(row.key_value for row in hot_key_rows) == ["early", "late"]
    assert all(row.total_count == 60_000 for row in hot_key_rows)
    assert all(
        abs(row.approx_count - counts[row.key_value]) <= 300 for row in hot_key_rows
    )


def test_hot_key_estimates_are_within_error_bounds_for_all_key_types(spark, odd_shop):
    events = pq.read_table(f"{odd_shop}/order_events.parquet").to_pylist()
    values_by_key_type = {
        "order": [row["order_id"] for row in events],
        "customer": [row["customer_id"] for row in events],
        "product": [
            item["product_id"] for row in events for item in row["items"] or [] if item
        ],
    }
    estimates = {
        row[:2]: row[2:] for row in rows_of(queries.approx_hot_keys(spark, odd_shop))
    }
    for key_type, values in values_by_key_type.items():
        counts = Counter(value for value in values if value is not None)
        for value, count in counts.items():
            share = count / counts.total()
            if (key_type, value) not in estimates:
                assert share < 0.01
                continue
            estimate, total = estimates.pop((key_type, value))
            assert total == counts.total() and share >= 0.005
            assert abs(estimate - count) <= 0.005 * total
    assert not estimates
