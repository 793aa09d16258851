"""Tests that skew-aware operators match reference results and distribute hot keys."""

import statistics
from collections import defaultdict
from math import ceil
from random import Random

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, sort_array, struct, when

from eventlake.operators import ranks
from eventlake.operators.components import connected_components
from eventlake.operators.itemsets import frequent_itemsets
from eventlake.operators.narrowing import read_matching_rows
from eventlake.operators.ordered import OrderedRows
from eventlake.operators.quality import QualityRules
from eventlake.operators.skew import salted_join, skew_join, with_group_values
from eventlake.tables import TableSpec
from tests.compare import assert_same_rows, rows_of
from tests.rows import make_dataframe, get_physical_plan

POINTS_SCHEMA = "key string, time int, tie int, value bigint"


def make_skewed_points(copies: int = 0) -> list[tuple]:
    """Generate rows with two hot keys (one null), many rare keys and ``copies`` identical rows."""
    rng = Random(1)
    keys = (
        ["hot"] * 1500 + [None] * 900 + [f"k{rng.randrange(200)}" for _ in range(1600)]
    )
    times = [None, *range(2000)]
    points = [(k, rng.choice(times), rng.randrange(9), rng.randrange(99)) for k in keys]
    return points + [("hot", 700, 1, 5)] * copies


def make_ordered(points_df) -> OrderedRows:
    return OrderedRows.of(
        points_df, ["key"], ["time", "tie"], F.sum("value").alias("value")
    )


@pytest.mark.parametrize("copies", [0, 2000])
def test_ordered_functions_match_native_window_functions(spark, either_size, copies):
    points_df = make_dataframe(spark, POINTS_SCHEMA, make_skewed_points(copies))
    value = col("value")
    sparse_time = when(value == 7, col("time"))
    actual = (
        make_ordered(points_df).lead("next", value).running_max("peak", sparse_time)
    )
    actual = actual.running_sum("so_far", value, total="total").rows()

    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("time", "tie")
    aggregated_df = points_df.groupBy("key", "time", "tie").agg(
        F.sum("value").alias("value")
    )
    window_cols = [
        expr.over(ordered_window)
        for expr in (lead(value), F.max(sparse_time), F.sum(value))
    ]
    assert_same_rows(
        actual, aggregated_df.select("*", *window_cols, F.sum(value).over(key_window))
    )


@pytest.mark.parametrize("copies", [0, 2000])
def test_sort_based_tie_breaking_matches_aggregation(spark, either_size, copies):
    rng = Random(3)
    points = [
        (key, time and time % 90, value, None)
        for key, time, _, value in make_skewed_points()
    ]
    positions = list(dict.fromkeys(point[:2] for point in points))
    points += [(*position, rng.randrange(99), "marked") for position in positions[::2]]
    points += [(*positions[0], 50, None)] * copies
    points_df = make_dataframe(
        spark, "key string, time int, value int, marker string", points
    )

    aggregated_df = points_df.groupBy("key", "time").agg(
        F.max("marker"), F.max("value")
    )
    next_position = lead(struct("time")).over(Window.partitionBy("key").orderBy("time"))
    actual_df = OrderedRows.of_greatest(
        points_df, ["key"], ["time"], "value", "marker"
    ).rows()
    assert_same_rows(actual_df, aggregated_df.select("*", next_position))


def test_tie_breaking_and_lead_share_one_shuffle_and_one_sort(spark, as_if_large):
    points_df = make_dataframe(spark, POINTS_SCHEMA, make_skewed_points())
    deduplicated = OrderedRows.of_greatest(points_df, ["key"], ["time", "tie"], "value")
    plan = get_physical_plan(deduplicated.lead("next", col("value")).rows())
    operators = ("Exchange hashpartitioning", "Sort [", "Aggregate")
    assert [plan.count(operator) for operator in operators] == [1, 1, 0]


def test_hot_key_is_split_into_small_slices(spark, as_if_large):
    points = make_skewed_points()
    slice_sizes_df = (
        make_ordered(make_dataframe(spark, POINTS_SCHEMA, points))
        .sliced.groupBy("key", "_slice")
        .count()
    )
    assert max(size for *_, size in rows_of(slice_sizes_df)) < len(points) / 12


def test_rows_are_shuffled_once_unless_duplicates_need_pre_aggregation(
    spark, as_if_large
):
    def count_shuffles(copies: int) -> int:
        points_df = make_dataframe(spark, POINTS_SCHEMA, make_skewed_points(copies))
        plan = get_physical_plan(
            make_ordered(points_df).lead("next", col("value")).rows()
        )
        return plan.count("Exchange hashpartitioning")

    assert (count_shuffles(copies=0), count_shuffles(copies=2000)) == (1, 2)


def test_rank_statistics_are_exact(spark, either_size):
    points = make_skewed_points(copies=300)
    values_by_key = defaultdict(list)
    for key, *_, value in points:
        values_by_key[key].append(value)
    ranked_df = ranks.ranked_values(
        make_dataframe(spark, POINTS_SCHEMA, points), ["key"], col("value")
    )
    assert_same_rows(
        ranked_df.groupBy("key").agg(
            ranks.percentile(95), ranks.median(), ranks.mean()
        ),
        [
            (
                key,
                sorted(v)[ceil(95 * len(v) / 100) - 1],
                statistics.median(v) / 1,
                sum(v) / len(v),
            )
            for key, v in values_by_key.items()
        ],
    )


def test_with_group_values_matches_window_aggregate(spark):
    points_df = make_dataframe(spark, POINTS_SCHEMA, set(make_skewed_points())).filter(
        "key IS NOT NULL"
    )
    assert_same_rows(
        with_group_values(points_df, ["key"], F.sum("value").alias("total")),
        points_df.withColumn("total", F.sum("value").over(Window.partitionBy("key"))),
    )


def test_salted_join_matches_native_join(spark, either_size):
    def make_join_input(value_col: str, key_counts: dict):
        rows = [(key, i) for key, count in key_counts.items() for i in range(count)]
        return make_dataframe(spark, f"key string, {value_col} int", rows)

    left_df = make_join_input(
        "a", {"both": 90, "left": 120, "right": 1, "lonely": 50, "small": 2, None: 30}
    )
    right_df = make_join_input(
        "b", {"both": 70, "left": 2, "right": 110, "small": 3, None: 30}
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_native_join_and_salts_hot_key(spark, as_if_large, how):
    skewed_df = spark.range(600, numPartitions=12).selectExpr(
        "if(id % 3 = 0, -1, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(-1, 300).selectExpr(
        "id AS key", "explode(array(1, 2)) AS copy"
    )
    joined_df = skew_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert "_cell" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("padding", "is_salted"), [("", False), ("x" * 200, True)])
def test_lookup_keys_are_broadcast_only_below_byte_threshold(
    spark, warehouse, as_if_large, padding, is_salted
):
    points = set(make_skewed_points())
    table = warehouse.table(TableSpec("points", "Skewed points.", POINTS_SCHEMA))
    table.append(make_dataframe(spark, POINTS_SCHEMA, points))
    batch_df = make_dataframe(
        spark, "key string", zip(["hot", "hot", "k7", None, padding or "hot"])
    )
    matched_df = read_matching_rows(table, batch_df, ["key"])
    assert ("_cell" in get_physical_plan(matched_df)) == is_salted
    assert_same_rows(
        matched_df, [point for point in points if point[0] in ("hot", "k7", None)]
    )


def test_connected_components_match_naive_union_find(spark):
    rng = Random(2)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, leaf) for leaf in range(2000, 2100)),
        (7, 7),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(make_dataframe(spark, "a int, b int", edges)), expected
    )


def test_frequent_itemsets_match_fp_growth_including_large_baskets(spark, either_size):
    rng = Random(4)
    baskets = [rng.sample(range(12), rng.randrange(7)) for _ in range(150)]
    baskets += [rng.sample(range(500), 300) for _ in range(3)] + [
        list(range(20, 25))
    ] * 6
    baskets_df = make_dataframe(spark, "items array<int>", zip(map(sorted, baskets)))
    expected_df = FPGrowth(minSupport=5.5 / len(baskets)).fit(baskets_df).freqItemsets
    assert_same_rows(
        frequent_itemsets(
            baskets_df.groupBy("items").agg(F.count("*").alias("weight")), threshold=6
        ),
        expected_df.select(sort_array("items"), "freq"),
    )


def test_quality_rule_fails_on_false_or_null(spark):
    rules = QualityRules({"positive": "n > 0", "even": "n % 2 = 0"})
    numbers_df = make_dataframe(spark, "n int", zip([2, 1, -1, None]))
    assert numbers_df.agg(*rules.counts()).first().asDict() == dict(
        input_rows=4, kept_rows=1, failed_positive=2, failed_even=3
    )
    both_rules = ["positive", "even"]
    failures_df = numbers_df.select("n", rules.failed_names())
    assert_same_rows(
        failures_df, [(2, []), (1, ["even"]), (-1, both_rules), (None, both_rules)]
    )


def test_duplicate_rule_names_are_rejected():
    with pytest.raises(ValueError, match="must differ"):
        QualityRules([("a", "true"), ("a", "false")])
