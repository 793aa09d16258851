"""Tests for the ML models, evaluated on held-out orders."""

import numpy as np
import pytest

from eventlake.models import delivery, queries, unpaid
from eventlake.models.features import order_facts
from eventlake.models.segments import MEASURES, segment_customers
from eventlake.models.sql import CUSTOMER_PROFILES, ORDER_OUTCOMES
from eventlake.schemas import EVENT
from tests.compare import query_duckdb, assert_matches_sql, rows_of
from tests.rows import at, created, make_dataframe, paid, updated


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


def join_outcomes(predictions, folder):
    """Return the predictions joined to their actual outcomes, and the outcomes of all orders.

    Asserts that the predictions cover exactly the held-out orders.
    """
    outcomes = query_duckdb(folder, ORDER_OUTCOMES).to_pandas()
    holdout = outcomes[outcomes.created_at >= queries.CUTOFF]
    predictions = predictions.toArrow().to_pandas()
    assert sorted(predictions.order_id) == sorted(holdout.order_id)
    return predictions.merge(holdout, on="order_id"), outcomes


def test_delivery_model_outperforms_historical_median_baseline(spark, folder):
    holdout, outcomes = join_outcomes(
        queries.delivery_time_model(spark, folder), folder
    )
    median = outcomes.hours[outcomes.delivered_at < queries.CUTOFF].median()
    mae = (holdout.hours - holdout.predicted_hours).abs().mean()
    assert mae <= 0.75 * (holdout.hours - median).abs().mean()


def test_unpaid_model_meets_auc_and_calibration_thresholds(spark, folder):
    holdout, _ = join_outcomes(queries.unpaid_order_model(spark, folder), folder)
    ranks = holdout.unpaid_probability.rank()
    positives = holdout.unpaid.sum()
    auc = (ranks[holdout.unpaid].mean() - (positives + 1) / 2) / (
        len(holdout) - positives
    )
    assert auc >= 0.62
    assert abs(holdout.unpaid_probability.mean() - holdout.unpaid.mean()) <= 0.07


def test_edge_case_orders_get_predictions_in_valid_range(spark, odd_shop):
    delivery_scores, _ = join_outcomes(
        queries.delivery_time_model(spark, odd_shop), odd_shop
    )
    unpaid_scores, _ = join_outcomes(
        queries.unpaid_order_model(spark, odd_shop), odd_shop
    )
    assert delivery_scores.predicted_hours.between(
        0, float("inf"), inclusive="left"
    ).all()
    assert unpaid_scores.unpaid_probability.between(0, 1).all()


@pytest.mark.parametrize("model", [delivery, unpaid])
def test_training_ignores_future_outcomes_and_duplicates(spark, tmp_path, model):
    history = [
        created(f"o{n}", n, region="ab"[n % 2], total_amount=n / 1) for n in range(12)
    ]
    history += [updated(f"o{n}", 5 * n + 9, "delivered") for n in range(8)]
    history += [paid(f"o{n}", n + 1, "p") for n in range(0, 12, 3)]
    leakage = [
        updated("o9", 101, "delivered"),
        created("undecided", 90),
        paid("undecided", 91, "p"),
    ]
    holdout_df = order_facts(
        make_dataframe(spark, EVENT, [created("new", 200, region="unseen")])
    )
    scores = []
    for name, events in {
        "plain": history,
        "noisy": history + history[:15] + leakage,
    }.items():
        model.train(make_dataframe(spark, EVENT, events), at(100), f"{tmp_path}/{name}")
        scores.append(rows_of(model.predict(holdout_df, f"{tmp_path}/{name}"))[0][-1])
    assert scores[0] == pytest.approx(scores[1])


@pytest.mark.parametrize(
    ("model", "prior"), [(delivery, delivery.DEFAULT_HOURS), (unpaid, 0.5)]
)
def test_predicts_prior_without_training_data(spark, tmp_path, model, prior):
    events_df = make_dataframe(spark, EVENT, [created("new", 5)])
    model.train(events_df, at(0), f"{tmp_path}/model")
    ((*_, score),) = rows_of(model.predict(order_facts(events_df), f"{tmp_path}/model"))
    assert score == pytest.approx(prior)


def test_segments_have_lower_inertia_than_spend_quintiles(spark, folder):
    segmented_df = queries.customer_segments(spark, folder)
    assert_matches_sql(segmented_df.drop("segment"), folder, CUSTOMER_PROFILES)
    customers = segmented_df.toArrow().to_pandas().sort_values(["spend", "customer_id"])
    log_features = np.log1p(customers[list(MEASURES)].clip(lower=0).to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_distances(labels):
        """Return each point's squared distances to all five centroids and to its assigned one."""
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances, squared_distances[np.arange(len(points)), labels]

    assert set(customers.segment) == set(range(5))
    all_distances, assigned_distances = compute_distances(customers.segment.to_numpy())
    _, quintile_distances = compute_distances(np.arange(len(points)) * 5 // len(points))
    assert (assigned_distances == all_distances.min(axis=1)).mean() >= 0.9
    assert assigned_distances.sum() <= 0.9 * quintile_distances.sum()


def test_segmentation_handles_edge_cases_single_customer_and_empty_input(
    spark, odd_shop
):
    profiles_df = queries.customer_segments(spark, odd_shop).drop("segment")
    assert_matches_sql(profiles_df, odd_shop, CUSTOMER_PROFILES)
    for events in ([], [created("a", 0, customer_id="only")]):
        segmented_df = segment_customers(
            make_dataframe(spark, EVENT, events), queries.REPORT_DAY
        )
        assert rows_of(segmented_df.select("segment")) == [(0,)] * len(events)
