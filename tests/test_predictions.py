"""Test the prediction models and their evaluation on the holdout set."""

import numpy as np
import pytest

from patronlens.operators import prediction
from patronlens.plans import predictions
from patronlens.sources.store import read_table
from patronlens.sources.tables import load, create_local_df
from tests.support import assert_same_rows, collect_column, customers, run_sql


def compute_roc_auc(labels, scores):
    positive_scores = scores[labels].to_numpy()[:, None]
    negative_scores = scores[~labels].to_numpy()
    return (
        np.mean(positive_scores > negative_scores)
        + np.mean(positive_scores == negative_scores) / 2
    )


def test_future_spend_model(spark, data_dir, tmp_path):
    result_df = predictions.future_spend_model(spark, data_dir, str(tmp_path))
    expected_sql = """SELECT id, id % 5 = 0 AS is_holdout,
        coalesce(sum(amount_cents), 0) / 100 AS actual_spend
        FROM customer_profiles LEFT JOIN (SELECT DISTINCT * FROM purchase_lines) ON id = customer_id
        GROUP BY id"""
    assert_same_rows(result_df.drop("predicted_spend"), run_sql(expected_sql, data_dir))
    result_pdf = result_df.toPandas()
    holdout_pdf = result_pdf[result_pdf.is_holdout]
    mae = (holdout_pdf.actual_spend - holdout_pdf.predicted_spend).abs().mean()
    baseline_mae = (
        (
            holdout_pdf.actual_spend
            - result_pdf.actual_spend[~result_pdf.is_holdout].median()
        )
        .abs()
        .mean()
    )
    assert np.isfinite(result_pdf.predicted_spend).all() and mae < 0.7 * baseline_mae
    assert read_table(spark, f"{tmp_path}/quality").first() == pytest.approx(
        (len(holdout_pdf), mae, baseline_mae)
    )
    model = prediction.load_model(spark, f"{tmp_path}/model")
    rescored_df = prediction.predict_spend(
        model, load(spark, data_dir, "customer_profiles"), "predicted_spend"
    )
    assert_same_rows(
        rescored_df.select("id", "predicted_spend"),
        result_df.select("id", "predicted_spend"),
    )


CHURN_LABELS_SQL = """SELECT id, id % 5 = 0 AS is_holdout,
    NOT EXISTS (FROM purchase_lines WHERE customer_id = id) AS churned FROM customer_profiles"""
ACCEPTANCE_LABELS_SQL = """SELECT campaign_id, id, id % 5 = 0 AS is_holdout, count(accepted_at) > 0 AS accepted
    FROM customer_profiles JOIN campaign_offers ON id = customer_id GROUP BY campaign_id, id"""


@pytest.mark.parametrize(
    ("job", "truth", "least_area"),
    [
        (predictions.churn_model, CHURN_LABELS_SQL, 0.85),
        (predictions.campaign_response_model, ACCEPTANCE_LABELS_SQL, 0.73),
    ],
    ids=["churn", "campaign response"],
)
def test_propensity_models(spark, data_dir, tmp_path, job, truth, least_area):
    result_df = job(spark, data_dir, str(tmp_path))
    *_, label_col, probability_col = result_df.columns
    assert_same_rows(result_df.drop(probability_col), run_sql(truth, data_dir))
    holdout_pdf = result_df.where("is_holdout").toPandas()
    auc = compute_roc_auc(holdout_pdf[label_col], holdout_pdf[probability_col])
    assert (
        auc >= least_area
        and abs(holdout_pdf[probability_col].mean() - holdout_pdf[label_col].mean())
        < 0.03
    )
    expected = (
        len(holdout_pdf),
        auc,
        holdout_pdf[probability_col].mean(),
        holdout_pdf[label_col].mean(),
        True,
    )
    assert read_table(spark, f"{tmp_path}/quality").first() == pytest.approx(expected)


def test_predictions_ignore_holdout_labels_and_stay_finite_on_extreme_values(spark):
    feature_values = [*range(1, 38), None, -(2**63), 2**63 - 1]
    profiles_df = prediction.with_holdout(
        customers(spark, mntwines=feature_values, recency=feature_values[::-1])
    )

    def fit_and_predict(holdout_spend):
        labeled_df = profiles_df.selectExpr(
            "*", f"double(IF(is_holdout, {holdout_spend}, id)) AS spend"
        )
        return collect_column(
            prediction.predict_spend(
                prediction.fit_spend_model(labeled_df, "spend"), labeled_df, "p"
            ),
            "p",
        )

    baseline = fit_and_predict(0)
    assert np.isfinite(baseline).all() and fit_and_predict(10**6) == pytest.approx(
        baseline
    )


@pytest.mark.parametrize("outcome", ["false", "mntwines > 4"])
def test_probabilities_stay_in_range_for_constant_or_separable_labels(spark, outcome):
    profiles_df = prediction.with_holdout(customers(spark, mntwines=range(9)))
    labeled_df = profiles_df.selectExpr("*", f"{outcome} AS left")
    scored_df = prediction.predict_propensity(
        prediction.fit_propensity_model(labeled_df, "left"), labeled_df, "risk"
    )
    assert all(
        abs(row.risk - row.left) < 0.5
        for row in scored_df.where("NOT is_holdout").collect()
    )


def test_fit_logs_non_convergence_at_max_iterations(spark, caplog):
    profiles_df = prediction.with_holdout(customers(spark, mntwines=range(30)))
    model = prediction.fit_propensity_model(
        profiles_df, "mntwines % 4 = 0 OR mntwines > 20", maxIter=1
    )
    assert not prediction.has_converged(model) and "did not converge" in caplog.text


def test_high_cardinality_feature_learns_per_category_effects(spark):
    profiles_df = prediction.with_holdout(customers(spark, recency=[1] * 1500))
    labeled_df = profiles_df.selectExpr(
        "*", "id DIV 10 AS offer", "id DIV 10 % 2 = 0 AS taken"
    )
    model = prediction.fit_propensity_model(
        labeled_df.where("offer < 140"), "taken", ["offer"]
    )
    for row in prediction.predict_propensity(model, labeled_df, "chance").collect():
        assert row.chance == pytest.approx(
            float(row.taken) if row.offer < 140 else 0.5, abs=0.1
        )


def test_fit_raises_on_empty_training_set(spark):
    with pytest.raises(ValueError, match="outside the holdout"):
        prediction.fit_spend_model(
            prediction.with_holdout(customers(spark, id=[5, 10])), "mntwines"
        )


def test_roc_auc_counts_ties_as_half(spark, many_partitions):
    rows = [
        (True, True, 0.9),
        (True, True, 0.5),
        (True, False, 0.5),
        (True, False, 0.1),
        (False, True, 0),
    ]
    scored_df = create_local_df(
        spark, rows, "is_holdout boolean, left boolean, risk double"
    )
    assert prediction.evaluate_propensity_predictions(
        scored_df, "left", "risk"
    ).first() == (4, 0.875, 0.5, 0.5)
