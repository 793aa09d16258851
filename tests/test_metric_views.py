"""Tests for registering and querying metric views."""

import pytest

from eventlake.metrics.definition import MetricViewError
from eventlake.metrics.registry import MetricViews
from eventlake.tables import TableSpec
from tests.compare import assert_same_rows, rows_of
from tests.rows import make_dataframe, get_physical_plan

SALES = TableSpec("sales", "Sales.", "region string, buyer string, amount double")
METRIC_VIEW_YAML = """
version: 1.1
comment: "Sales that aren't refunds or tokens"
source: >
  SELECT * FROM sales
filter: "`amount` >= 0"
dimensions:
  - name: region
    expr: upper(region)
  - name: Is Large
    expr: amount > 2
measures:
  - name: buyers
    expr: COUNT(DISTINCT buyer)
  - name: amount
    expr: SUM(amount)
"""


@pytest.fixture
def views(spark, warehouse):
    rows = [("e", "ann", 1.0), ("E", "ann", 3.0), ("w", "ann", 5.0), (None, "bo", 1.0)]
    warehouse.table(SALES).append(
        make_dataframe(spark, SALES.columns, [*rows, ("w", "cy", -9.0)])
    )
    views = MetricViews(spark, warehouse.database)
    views.register("mv_sales", METRIC_VIEW_YAML)
    return views


def test_measures_are_aggregated_at_requested_grain(views):
    view = views["mv_sales"]
    expected_by_region = [("E", 1, 4.0), ("W", 1, 5.0), (None, 1, 1.0)]
    assert_same_rows(view.query(["region"], ["buyers", "amount"]), expected_by_region)
    assert rows_of(view.query(measures=["buyers"])) == [(2,)]
    assert_same_rows(view.query(["Is Large"]), [(False,), (True,)])


def test_multi_grain_query_uses_one_pass_and_matches_single_grain_queries(views):
    grains = {"both": ["Is Large", "region"], "region": ["region"], "total": []}
    view = views["mv_sales"]
    measures = ["buyers", "amount"]
    result_df = view.query_grains(grains, measures)
    assert result_df.columns == ["grain", "Is Large", "region", *measures]
    assert "Expand" in get_physical_plan(result_df)
    for label, dimensions in grains.items():
        expected_df = view.query(dimensions, measures)
        assert_same_rows(
            result_df.filter(result_df.grain == label).select(*expected_df.columns),
            expected_df,
        )


@pytest.mark.parametrize("grains", [{"total": []}, {"region": ["region"], "total": []}])
def test_grand_total_has_one_row_with_and_without_source_rows(views, grains):
    view = views["mv_sales"]
    for predicate, total in {
        "region = 'nowhere'": (0, None),
        "region = 'E'": (1, 4.0),
    }.items():
        result_df = view.query_grains(grains, ["buyers", "amount"], where=predicate)
        assert rows_of(
            result_df.filter("grain = 'total'").select("buyers", "amount")
        ) == [total]


def test_query_filters_on_dimensions_not_source_columns(views):
    view = views["mv_sales"]
    assert rows_of(view.query(measures=["amount"], where="region = 'E'")) == [(4.0,)]
    assert rows_of(view.query(measures=["buyers", "amount"], where="region = 'e'")) == [
        (0, None)
    ]
    with pytest.raises(MetricViewError, match="buyer"):
        view.query(measures=["amount"], where="buyer = 'ann'")


def test_error_names_unknown_dimension_measure_or_view(views):
    with pytest.raises(MetricViewError, match="no dimension 'buyers'"):
        views["mv_sales"].query(["buyers"])
    with pytest.raises(MetricViewError, match="no measure 'profit'"):
        views["mv_sales"].query(["region"], ["profit"])
    with pytest.raises(MetricViewError, match="no metric view 'sales'"):
        views["sales"].query(["region"])


def test_view_reflects_latest_data_and_definition(spark, warehouse, views):
    warehouse.table(SALES).replace(
        make_dataframe(spark, SALES.columns, [("n", "di", 2.0)] * 2)
    )
    assert rows_of(views["mv_sales"].query(measures=["amount"])) == [(4.0,)]
    views.register("mv_sales", METRIC_VIEW_YAML.replace("SUM", "MAX"))
    new_session_views = MetricViews(spark.newSession(), warehouse.database)
    assert rows_of(new_session_views["mv_sales"].query(measures=["amount"])) == [(2.0,)]


def test_invalid_definition_is_rejected_and_existing_view_is_preserved(views):
    invalid_cases = [
        ("FROM sales", "FROM nowhere", "nowhere"),
        ("upper(region)", "upper(colour)", "colour"),
        ("`amount` >=", "`price` >=", "price"),
        ("SUM(amount)", "amount", "can't be defined"),
        ("name: amount", "name: Region", "defined twice"),
        ("version: 1.1", "version: 9", "version 9"),
        ("version: 1.1", "", "lacks"),
        ("filter:", "filters:", "unknown keys"),
        ("    expr: amount > 2", "", "needs a name and an expr"),
        ("dimensions:", "dimensions: [", "not YAML"),
    ]
    for valid_text, invalid_text, expected_error in invalid_cases:
        with pytest.raises(MetricViewError, match=expected_error):
            views.register(
                "mv_sales", METRIC_VIEW_YAML.replace(valid_text, invalid_text)
            )
    assert rows_of(views["mv_sales"].query(measures=["amount"])) == [(10.0,)]
