"""Predictive modelling jobs. Each writes its ``model``, ``predictions`` and holdout ``quality``."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from patronlens.operators import activity, prediction
from patronlens.operators.profiling import numeric_columns
from patronlens.session import run_concurrently
from patronlens.sources.store import write_table
from patronlens.sources.tables import load
from patronlens.sources.workspace import materialize, resolve_output_dir


def future_spend_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's actual and predicted spend for the year after the profile snapshot."""
    revenue = activity.revenue_per_customer(load(spark, data_dir, "purchase_lines"))
    examples = materialize(
        _load_profiles_with_holdout(spark, data_dir)
        .join(revenue, "id", "left")
        .selectExpr("*", "coalesce(revenue_cents, 0) / 100 AS actual_spend")
    )
    model = prediction.fit_spend_model(examples, "actual_spend")
    scored = prediction.predict_spend(model, examples, "predicted_spend")
    return _save_model_outputs(
        model,
        scored.select("id", "is_holdout", "actual_spend", "predicted_spend"),
        lambda df: prediction.evaluate_spend_predictions(
            df, "actual_spend", "predicted_spend"
        ),
        resolve_output_dir(spark, output_dir, "spend-model"),
    )


def churn_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's churn label (no purchases in the following year) and probability."""
    lines = load(spark, data_dir, "purchase_lines")
    buyers = lines.selectExpr("customer_id AS id", "false AS churned").distinct()
    examples = materialize(
        _load_profiles_with_holdout(spark, data_dir)
        .join(buyers, "id", "left")
        .fillna({"churned": True})
    )
    model = prediction.fit_propensity_model(examples, "churned")
    scored = prediction.predict_propensity(model, examples, "churn_probability")
    return _save_model_outputs(
        model,
        scored.select("id", "is_holdout", "churned", "churn_probability"),
        lambda df: _evaluate_propensity_model(
            model, df, "churned", "churn_probability"
        ),
        resolve_output_dir(spark, output_dir, "churn-model"),
    )


def campaign_response_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the acceptance label and probability for each customer and campaign offered."""
    responses = activity.campaign_responses(load(spark, data_dir, "campaign_offers"))
    examples = materialize(
        responses.join(_load_profiles_with_holdout(spark, data_dir), "id")
    )
    model = prediction.fit_propensity_model(
        examples, "accepted", categories=["campaign_id"]
    )
    scored = prediction.predict_propensity(model, examples, "accept_probability")
    return _save_model_outputs(
        model,
        scored.select(
            "campaign_id", "id", "is_holdout", "accepted", "accept_probability"
        ),
        lambda df: _evaluate_propensity_model(
            model, df, "accepted", "accept_probability"
        ),
        resolve_output_dir(spark, output_dir, "response-model"),
    )


def _load_profiles_with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = load(spark, data_dir, "customer_profiles")
    return prediction.with_holdout(customers.select(*numeric_columns(customers)))


def _evaluate_propensity_model(
    model: PipelineModel, scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    metrics = prediction.evaluate_propensity_predictions(
        scored, label_col, probability_col
    )
    return metrics.withColumn("has_converged", lit(prediction.has_converged(model)))


def _save_model_outputs(
    model: PipelineModel,
    scored: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output_path: str,
) -> DataFrame:
    spark = scored.sparkSession

    def write_results() -> DataFrame:
        predictions = write_table(scored, f"{output_path}/predictions")
        write_table(evaluate(predictions), f"{output_path}/quality")
        return predictions

    predictions, _ = run_concurrently(
        spark,
        write_results,
        lambda: prediction.save_model(spark, model, f"{output_path}/model"),
    )
    return predictions
