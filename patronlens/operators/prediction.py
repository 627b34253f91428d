"""MLlib spend and propensity models, trained on customer profiles to complement rule-based scores.

Ids divisible by five form the holdout set, and metrics are reported on that set only. Saved models
include their preprocessing stages, so they can score raw customer records.
"""

import logging
import sys
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from patronlens.functions.expressions import double, aliased_exprs
from patronlens.operators.cleaning import MEDIAN
from patronlens.operators.quantiles import quantiles
from patronlens.operators.ranking import with_running_totals
from patronlens.schema import CAMPAIGN_COLUMNS, CHANNEL_COLUMNS, SPEND_COLUMNS
from patronlens.sources import store
from patronlens.sources.workspace import materialize

HOLDOUT_MODULUS = 5
REGULARISATION = 1e-3

_LOGGER = logging.getLogger(__name__)


def _log1p_sum_sql(*columns: str) -> str:
    return f"log1p(greatest({' + '.join(f'coalesce(double({c}), 0)' for c in columns)}, 0))"


# Log transforms compress long-tailed amounts and counts, and keep every feature finite.
_FEATURE_EXPRESSIONS = (
    "double(recency IS NULL)",
    f"pow({_log1p_sum_sql('recency')}, 2)",
    f"{_log1p_sum_sql('recency')} * {_log1p_sum_sql(*SPEND_COLUMNS)}",
    "tanh(greatest(recency, 0) / 730)",
    _log1p_sum_sql(*SPEND_COLUMNS),
    _log1p_sum_sql(*CHANNEL_COLUMNS),
    _log1p_sum_sql(*CAMPAIGN_COLUMNS),
    _log1p_sum_sql("kidhome", "teenhome"),
    *map(
        _log1p_sum_sql,
        ("recency", "numwebvisitsmonth", *SPEND_COLUMNS, *CHANNEL_COLUMNS),
    ),
)


def with_holdout(df: DataFrame) -> DataFrame:
    """Add a deterministic ``is_holdout`` flag based only on the id."""
    return df.withColumn("is_holdout", F.expr(f"id % {HOLDOUT_MODULUS} = 0"))


def fit_spend_model(labelled_df: DataFrame, spend_col: str) -> PipelineModel:
    """Fit a linear regression on log-transformed spend, which limits the influence of outliers."""
    estimator = LinearRegression(regParam=REGULARISATION, solver="normal")
    return _fit_pipeline(labelled_df, _log1p_sum_sql(spend_col), estimator, ())


def predict_spend(
    model: PipelineModel, customers: DataFrame, output_col: str
) -> DataFrame:
    """Add the predicted typical spend, converted from the log scale back to the original units."""
    predicted_spend = least(
        F.expr("expm1(greatest(prediction, 0))"), lit(sys.float_info.max)
    )
    return model.transform(customers).select(
        *customers.columns, predicted_spend.alias(output_col)
    )


def fit_propensity_model(
    labelled_df: DataFrame,
    label_col: str,
    categories: Sequence[str] = (),
    **params: float,
) -> PipelineModel:
    """Fit a logistic regression of a boolean label on the profile features and any ``categories``.

    ``params`` override MLlib's defaults, such as ``maxIter``. See :func:`has_converged`.
    """
    # Newton's method (IRLS) needs only a few passes over the data; gradient methods need dozens.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARISATION, **params
    )
    model = _fit_pipeline(labelled_df, f"double({label_col})", estimator, categories)
    if not has_converged(model):
        _LOGGER.warning(
            "The model of %s did not converge in %d steps.",
            label_col,
            estimator.getMaxIter(),
        )
    return model


def has_converged(model: PipelineModel) -> bool:
    """Check whether a model just fitted by :func:`fit_propensity_model` converged before ``maxIter``."""
    regression = model.stages[-1]
    return regression.summary.numIterations < regression.getMaxIter()


def predict_propensity(
    model: PipelineModel, customers: DataFrame, output_col: str
) -> DataFrame:
    """Add the predicted probability of the outcome."""
    return model.transform(customers).select(
        *customers.columns, col("prediction").alias(output_col)
    )


def evaluate_spend_predictions(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the holdout mean absolute error of the model and of a training-median baseline."""
    (median,) = quantiles(scored_df.filter("NOT is_holdout"), [label_col], [MEDIAN])[
        label_col
    ]
    return scored_df.filter("is_holdout").agg(
        *aliased_exprs(
            holdout_rows="count(*)",
            mean_absolute_error=f"avg(abs({label_col} - {prediction_col}))",
            median_guess_error=f"avg(abs({label_col} - {double(median)}))",
        )
    )


def evaluate_propensity_predictions(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute the exact ROC AUC and the predicted and observed positive rates on the holdout set."""
    counts_by_score = (
        scored_df.filter("is_holdout")
        .groupBy(*aliased_exprs(chance=probability_col))
        .agg(
            *aliased_exprs(
                hits=f"count_if({label_col})", misses=f"count_if(NOT {label_col})"
            )
        )
    )
    return with_running_totals(
        counts_by_score, ["chance"], {"misses_so_far": col("misses")}
    ).agg(
        *aliased_exprs(
            holdout_rows="coalesce(sum(hits + misses), 0)",
            area_under_roc="try_divide(sum(hits * (misses_so_far - misses / 2)),"
            " double(sum(hits)) * sum(misses))",
            predicted_rate="sum(chance * (hits + misses)) / sum(hits + misses)",
            observed_rate="sum(hits) / sum(hits + misses)",
        )
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save and commit a model as the next version at ``path``."""
    version_path = store.get_version_path(path, store.get_next_version(spark, path))
    model.save(version_path)
    store.commit_version(spark, version_path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest committed model version."""
    return PipelineModel.load(store.get_latest_version_path(spark, path))


def _fit_pipeline(
    labelled_df: DataFrame,
    label_expr: str,
    estimator: Estimator,
    categories: Sequence[str],
) -> PipelineModel:
    input_cols = [f"_input_{i}" for i in range(len(_FEATURE_EXPRESSIONS))]
    select_list = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(_FEATURE_EXPRESSIONS, input_cols)
    )
    stages = [SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")]
    for i, name in enumerate(categories):
        index_col = f"_index_{i}"
        one_hot_col = f"_flags_{i}"
        # Categories unseen in training get the last index, which is encoded as all zeros.
        indexer = StringIndexer(
            inputCol=name, outputCol=index_col, handleInvalid="keep"
        )
        stages += [indexer, OneHotEncoder(inputCol=index_col, outputCol=one_hot_col)]
        input_cols.append(one_hot_col)
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    train_df = labelled_df.filter("NOT is_holdout")
    if train_df.isEmpty():
        raise ValueError("There are no customers outside the holdout to learn from.")
    preprocessor = Pipeline(stages=stages).fit(train_df)
    features_df = materialize(
        preprocessor.transform(train_df).selectExpr(
            "features", f"{label_expr} AS label"
        )
    )
    return PipelineModel([*preprocessor.stages, estimator.fit(features_df)])
