"""Tests for the cost and mortality models on held-out encounters."""

import math
import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.builders import make_bronze_df, make_discharge, make_df, collect_sorted_rows
from wardflow.functions.clinical import severity_to_rank
from wardflow.models import mortality
from wardflow.models.costs import CostModel
from wardflow.plans.cleansing import cleanse
from wardflow.queries.extract import LATEST_RUN, Extract, filter_by_load_time
from wardflow.queries.models import mortality_risk_model
from wardflow.sources.scratch import pin


def area_under_curve(labeled_scores: list[tuple[bool, float]]) -> float:
    """Return ROC AUC: the fraction of (death, survivor) pairs where the death scores higher. Ties count as half."""
    negative_scores = sorted(score for died, score in labeled_scores if not died)
    doubled_ranks = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for died, score in labeled_scores
        if died
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negative_scores))


def test_cost_model_beats_mean_baseline_without_target_leakage(spark, data_dir):
    silver_df = pin(Extract(spark, str(data_dir / "sf0.001")).silver())
    model = CostModel.fit(filter_by_load_time(silver_df, None, LATEST_RUN))
    holdout_df = filter_by_load_time(silver_df, LATEST_RUN, None)
    predictions = collect_sorted_rows(model.predict(holdout_df))
    squared_log_errors = [
        math.log(predicted / actual) ** 2
        for _, actual, predicted in predictions
        if actual and actual > 0
    ]
    report = {row.input: row for row in model.report(holdout_df).collect()}
    assert report["all"].error == pytest.approx(
        math.sqrt(sum(squared_log_errors) / len(squared_log_errors))
    )
    assert report["all"].error <= 0.8 * report["all"].baseline_error
    assert report["stay"].influence > report["admission"].influence

    masked_df = holdout_df.withColumns(
        {"total_costs": F.lit(1.0), "total_charges": F.lit(1.0)}
    )
    assert [row[2] for row in collect_sorted_rows(model.predict(masked_df))] == [
        row[2] for row in predictions
    ]


def test_mortality_model_auc_is_comparable_to_apr_risk_baseline(spark, data_dir):
    extract_path = str(data_dir / "sf0.01")
    scores_df = mortality_risk_model(spark, extract_path).join(
        Extract(spark, extract_path).silver(), "record_id"
    )
    rows = scores_df.select(
        "expired",
        "risk",
        F.greatest(severity_to_rank("apr_risk_of_mortality"), F.lit(1)),
    ).collect()
    model_scores, baseline_scores = (
        [(row.expired, row[column]) for row in rows] for column in (1, 2)
    )
    assert area_under_curve(model_scores) >= area_under_curve(baseline_scores) - 0.05
    assert sum(row.risk for row in rows) == pytest.approx(
        sum(row.expired for row in rows), rel=0.3
    )


def test_reported_auc_counts_ties_as_half(spark):
    rng = random.Random(5)
    labeled_scores = [
        (rng.random() < risk, risk)
        for risk in rng.choices([0.1, 0.25, 0.5, 0.9], k=500)
    ]
    report = mortality.report(
        make_df(spark, "expired boolean, risk double", labeled_scores)
    ).first()
    assert report.area_under_curve == pytest.approx(area_under_curve(labeled_scores))
    assert report.death_rate == sum(died for died, _ in labeled_scores) / 500


@pytest.mark.parametrize(
    ("history", "costs", "risk"), [([], None, 1 / 2), ([make_discharge(1)], 60, 1 / 3)]
)
def test_models_handle_empty_or_single_row_training_data(spark, history, costs, risk):
    train_df = cleanse(make_bronze_df(spark, history))
    holdout_df = cleanse(
        make_bronze_df(
            spark,
            [make_discharge(2, apr_drg_code="777", length_of_stay=None, gender=None)],
        )
    )
    assert CostModel.fit(train_df).predict(
        holdout_df
    ).first().predicted_costs == pytest.approx(costs)
    assert mortality.MortalityModel.fit(train_df).score(holdout_df).first().risk == risk
