"""Tests for SCD Type 2 histories, whose versions must not depend on arrival order or batching."""

from datetime import UTC, datetime
from itertools import groupby, zip_longest
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventlake.audits.ordering import history_faults
from eventlake.layers.history import (
    CURRENT_STATUS,
    PAYMENT_HISTORY,
    STATUS_HISTORY,
    STATUS_UPDATES_VIEW,
    upsert_status_changes,
    flatten_bounds,
    nest_bounds,
)
from eventlake.operators import scd2
from eventlake.operators.scd2 import END_AT, START_AT, Scd2History
from eventlake.runtime import materialize
from eventlake.schemas import EVENT
from eventlake.sources.datasets import read_table
from eventlake.tables import Warehouse
from tests.compare import assert_same_rows, rows_of
from tests.rows import (
    ParquetFeed,
    at,
    created,
    make_dataframe,
    paid,
    get_physical_plan,
    count_scanned_rows,
    run_with_replay,
    updated,
)

VERSION_COLUMNS = (
    "order_id",
    "new_status",
    "event_time",
    "topic",
    "partition",
    "offset",
)


def build_expected_history(updates: list[dict]) -> list[tuple]:
    """Compute the expected SCD2 versions in plain Python.

    Ties are broken by the highest (topic, partition). Each version ends where the next starts.
    """
    sorted_updates = sorted(updates, key=lambda row: (row["topic"], row["partition"]))
    deduplicated = {
        (row["order_id"], row["event_time"], row["offset"]): row
        for row in sorted_updates
    }
    versions = []
    for _, group in groupby(
        sorted(key for key in deduplicated if key[0]), key=lambda key: key[0]
    ):
        start_keys = list(group)
        for start, end in zip_longest(
            start_keys, start_keys[1:], fillvalue=(None, None, None)
        ):
            versions.append(
                (*(deduplicated[start][name] for name in VERSION_COLUMNS), *end[1:])
            )
    return versions


def merge(warehouse, *events):
    return STATUS_HISTORY.merge(
        warehouse, make_dataframe(warehouse.spark, EVENT, events)
    )


@given(random=st.randoms(use_true_random=True))
def test_history_is_independent_of_arrival_order_batching_and_duplicates(
    spark, either_size, random
):
    updates = [
        updated(
            random.choice(["hot", "hot", "hot", "a", "A", None]),
            random.randrange(3),
            random.choice(["new", "sent", None]),
            partition=partition,
            offset=offset,
        )
        for partition in range(4)
        for offset in range(12)
    ]
    arrivals = random.sample(updates, 96, counts=[2] * len(updates))
    warehouse = Warehouse.scratch(spark)
    for batch in (arrivals[:20], arrivals[20:26], arrivals[26:]):
        merge(warehouse, *batch)
    history_df = warehouse.table(STATUS_HISTORY.spec).read()
    assert_same_rows(flatten_bounds(history_df), build_expected_history(updates))


def test_small_batches_merge_into_larger_history_with_hot_key(warehouse, as_if_large):
    random = Random(8)
    orders = ["hot"] * 6 + list("abcdef")
    updates = [
        updated(random.choice(orders), random.randrange(40), "s") for _ in range(260)
    ]
    for batch in (updates[:200], updates[190:230], updates[220:]):
        merge(warehouse, *batch)
    history_df = warehouse.table(STATUS_HISTORY.spec).read()
    assert_same_rows(flatten_bounds(history_df), build_expected_history(updates))


def test_late_update_splits_only_the_affected_interval(warehouse, either_size):
    merge(
        warehouse, *(updated(order, hour, "s") for order in "ab" for hour in (1, 3, 5))
    )
    late_update = updated("a", 4, "late")
    merge(warehouse, late_update)
    changes_df = flatten_bounds(warehouse.table(STATUS_HISTORY.spec).changes(after=1))
    assert_same_rows(
        changes_df.select("_change_type", "order_id", "event_time", "end_time"),
        [
            ("update_preimage", "a", at(3), at(5)),
            ("update_postimage", "a", at(3), at(4)),
            ("insert", "a", at(4), at(5)),
        ],
    )
    assert merge(warehouse, late_update).rows == 0


@pytest.mark.parametrize("versions", [10, 100])
def test_merge_scan_size_does_not_grow_with_closed_history(
    warehouse, as_if_large, monkeypatch, versions
):
    scans = []
    monkeypatch.setattr(
        scd2, "materialize", lambda df: scans.append(df) or materialize(df)
    )
    old = [updated(order, hour, "old") for order in "abcd" for hour in range(versions)]
    recent = [
        updated(order, hour, "recent") for order in "abcd" for hour in (5000, 5002)
    ]
    merge(warehouse, *old, *recent)

    def get_scanned_row_counts(*batch):
        scans.clear()
        table = warehouse.table(STATUS_HISTORY.spec)
        STATUS_HISTORY.history.touched(
            table, make_dataframe(warehouse.spark, EVENT, batch)
        )
        assert all(
            "PartitionFilters: [isnotnull(_period" in get_physical_plan(df)
            for df in scans
        )
        return [count_scanned_rows(df, STATUS_HISTORY.spec.name) for df in scans]

    on_time = updated("a", 5003, "on time")
    late = updated("b", 5001, "late")
    backdated = updated("c", 0, "clock fell back") | {
        "event_time": datetime(2024, 1, 1, tzinfo=UTC)
    }
    assert get_scanned_row_counts(on_time) == [4]
    assert get_scanned_row_counts(on_time, late) == [4, 8]
    merge(warehouse, on_time, late, backdated)
    history_df = flatten_bounds(warehouse.table(STATUS_HISTORY.spec).read())
    assert_same_rows(
        history_df, build_expected_history([*old, *recent, on_time, late, backdated])
    )


def test_repair_writes_only_corrections_and_matches_backfill(
    spark, warehouse, odd_shop
):
    table = warehouse.table(STATUS_HISTORY.spec)
    events_df = read_table(spark, odd_shop, "archived_events")
    table.replace(nest_bounds(read_table(spark, odd_shop, "archived_status_history")))
    corrections = STATUS_HISTORY.repair(warehouse, events_df).collect()
    assert {row.action for row in corrections} == {"insert", "delete", "replace"}
    assert table.head().rows == sum(
        row.stored_rows + (row.action != "delete") for row in corrections
    )

    expected_table = STATUS_HISTORY.backfill(Warehouse.scratch(spark), events_df)
    assert_same_rows(table.read(), expected_table.read())
    assert_same_rows(
        spark.table(f"{warehouse.database}.{table.spec.name}"), expected_table.read()
    )
    assert table.head().table_rows == expected_table.head().table_rows
    assert STATUS_HISTORY.repair(warehouse, events_df).isEmpty()


def test_flow_from_view_merges_updates_incrementally(spark, warehouse, tmp_path):
    feed = ParquetFeed(tmp_path, EVENT)
    updates = [updated("a", 2, "second"), updated("a", 1, "first")]
    STATUS_HISTORY.create_view(STATUS_UPDATES_VIEW, feed.stream(spark))
    for update in updates:
        feed.deliver(update, created("a", 0))
        table = STATUS_HISTORY.flow_from_view(warehouse, STATUS_UPDATES_VIEW).run()
    assert_same_rows(flatten_bounds(table.read()), build_expected_history(updates))


def test_stream_stores_struct_bounds_and_counts_rejected_null_keys_once(
    spark, warehouse, tmp_path
):
    feed = ParquetFeed(tmp_path, EVENT)
    feed.deliver(
        updated("a", 2, "s", offset=7), updated(None, 0, "s"), created(None, 0)
    )
    run_with_replay(STATUS_HISTORY.flow(warehouse, feed.stream(spark)))
    feed.deliver(updated("a", 2, "s", offset=3))
    table = STATUS_HISTORY.flow(warehouse, feed.stream(spark)).run()

    first, second = ({"event_time": at(2), "offset": offset} for offset in (3, 7))
    assert table.read().columns == [*VERSION_COLUMNS, START_AT, END_AT]
    assert_same_rows(
        table.read().select(START_AT, END_AT), [(first, second), (second, None)]
    )
    assert_same_rows(table.commits().select("metrics.rejected_rows"), [(1,), (0,)])


def test_payment_history_is_keyed_by_order_and_payment_id(spark, warehouse):
    events = [
        paid("a", 1, "p"),
        paid("b", 2, "p"),
        paid("a", 3, "p"),
        paid("a", 4, None),
    ]
    commit = PAYMENT_HISTORY.merge(warehouse, make_dataframe(spark, EVENT, events))
    history_df = flatten_bounds(warehouse.table(PAYMENT_HISTORY.spec).read())
    assert_same_rows(
        history_df.select("order_id", "event_time", "end_time"),
        [("a", at(1), at(3)), ("a", at(3), None), ("b", at(2), None)],
    )
    assert commit.metrics["rejected_rows"] == 1


def test_generic_scd2_history_can_exclude_sequence_column_but_not_key(spark, warehouse):
    schema = "product string, price double, revision int"
    history = Scd2History(["product"], ["revision"], except_columns=["revision"])
    initial_df = make_dataframe(
        spark, schema, [("pen", 1.0, 1), ("pen", 3.0, 3), ("pen", 9.0, None)]
    )
    table = warehouse.table(
        history.table_spec("prices", "List prices.", initial_df.schema)
    )
    history.merge(table, initial_df)
    history.merge(table, make_dataframe(spark, schema, [("pen", 2.0, 2)]))
    assert table.read().columns == ["product", "price", START_AT, END_AT]
    assert_same_rows(
        table.read().select("price", f"{START_AT}.revision", f"{END_AT}.revision"),
        [(1.0, 1, 2), (2.0, 2, 3), (3.0, 3, None)],
    )
    with pytest.raises(ValueError, match="can't be left out"):
        Scd2History(["product"], ["revision"], except_columns=["product"])


def test_status_upsert_resumes_skips_late_updates_and_handles_backfill(
    spark, warehouse
):
    history = warehouse.table(STATUS_HISTORY.spec)
    current = warehouse.table(CURRENT_STATUS)

    def upsert_and_read():
        upsert_status_changes(history, current)
        return current.read().drop("status_effective_time")

    merge(warehouse, updated("a", 2, "new"), updated("b", 2, "new"))
    assert_same_rows(upsert_and_read(), [("a", "new", 1), ("b", "new", 1)])
    merge(warehouse, updated("a", 1, "late"))
    merge(warehouse, updated("b", 3, None))
    for _ in range(2):
        assert_same_rows(upsert_and_read(), [("a", "new", 1), ("b", None, 3)])
    STATUS_HISTORY.backfill(
        warehouse, make_dataframe(spark, EVENT, [updated("c", 0, "repaired")])
    )
    assert rows_of(upsert_and_read()) == [("c", "repaired", 4)]


def test_status_upsert_applies_repair_that_only_deletes_open_versions(
    spark, warehouse, either_size
):
    history = warehouse.table(STATUS_HISTORY.spec)
    current = warehouse.table(CURRENT_STATUS)
    valid = [updated("sound", 1, "new"), updated("shadowed", 1, "new")]
    orphaned = [
        updated("shadowed", 2, "stray"),
        updated("ghost", 1, "stray"),
        updated(None, 1, "?"),
    ]
    open_versions_df = make_dataframe(spark, EVENT, valid + orphaned).selectExpr(
        *VERSION_COLUMNS, "timestamp(NULL) AS end_time", "bigint(NULL) AS end_offset"
    )

    def upsert_and_read():
        upsert_status_changes(history, current)
        return current.read().drop("status_effective_time")

    history.replace(nest_bounds(open_versions_df))
    unchanged = ("sound", "new", 1)
    assert_same_rows(
        upsert_and_read(), [unchanged, ("shadowed", "stray", 1), ("ghost", "stray", 1)]
    )
    STATUS_HISTORY.repair(warehouse, make_dataframe(spark, EVENT, valid))
    assert_same_rows(upsert_and_read(), [unchanged, ("shadowed", "new", 2)])


def test_integrity_audit_detects_each_violation_type(spark, either_size):
    def make_bound(hours):
        return None if hours is None else {"event_time": at(hours), "offset": 0}

    intervals = {
        "sound": [(0, 1), (1, None)],
        "two open": [(24, None), (25, None)],
        "too long": [(24, 27), (25, None)],
        "too short, and closed at the end": [(48, 49), (50, 51)],
        "doubled": [(72, None), (72, None)],
    }
    rows = [
        {"order_id": order_id, START_AT: make_bound(start), END_AT: make_bound(end)}
        for order_id, bounds in intervals.items()
        for start, end in bounds
    ]
    violations_df = history_faults(
        make_dataframe(spark, STATUS_HISTORY.spec.columns, rows), ["order_id"]
    )
    assert rows_of(violations_df.orderBy("start_day").drop("start_day")) == [
        (2, 1, 0, 0, 0),
        (4, 3, 2, 0, 0),
        (2, 0, 0, 2, 0),
        (2, 1, 0, 0, 1),
    ]
