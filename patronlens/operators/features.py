"""Behavioural feature engineering and z-score standardization for cleaned customers."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from patronlens.functions import measures
from patronlens.functions.expressions import double, aliased_exprs, quote_identifier
from patronlens.functions.parsing import to_day
from patronlens.operators.cleaning import Cleaning, clean
from patronlens.operators.profiling import STATISTICS, describe
from patronlens.operators.quantiles import unpivot_to_series
from patronlens.schema import (
    CAMPAIGN_COLUMNS,
    CHANNEL_COLUMNS,
    FEATURES,
    OTHER_FEATURES,
    SPEND_COLUMNS,
)
from patronlens.sources.tables import create_local_df

_ENGAGEMENT_COLUMNS = ("total_purchases", "numwebvisitsmonth")
_FEATURE_INPUT_COLUMNS = (
    "income",
    "recency",
    "kidhome",
    "teenhome",
    "numwebvisitsmonth",
    *SPEND_COLUMNS,
    *CHANNEL_COLUMNS,
    *CAMPAIGN_COLUMNS,
)


def engagement_divisor(cleaned_df: DataFrame) -> float | None:
    """Return the maximum purchase count plus the maximum web visit count."""
    divisor = F.max(measures.row_total(CHANNEL_COLUMNS)) + F.max("numwebvisitsmonth")
    return cleaned_df.agg(divisor.cast("double")).first()[0]


def with_features(cleaned_df: DataFrame, divisor: float | None) -> DataFrame:
    """Add totals, child count, engagement scaled by ``divisor``, channel diversity and spend shares."""
    return cleaned_df.withColumns(measures.customer_totals()).withColumns(
        {
            "total_children": measures.total_children(),
            "engagement_score": measures.engagement_score(divisor),
            "purchase_diversity": measures.purchase_diversity(),
            **measures.spend_shares(),
        }
    )


def with_age_from_date_string(cleaned_df: DataFrame) -> DataFrame:
    """Add ``age`` as of the year of the lexicographically greatest valid enrolment date string.

    The format is day-first, so this may not be the latest date. This age is not a model input;
    ``cleaning.with_tenure`` computes age as of the latest date.
    """
    return cleaned_df.withColumn("age", measures.age(_get_reference_year(cleaned_df)))


def derive_features(customers: DataFrame) -> DataFrame:
    """Clean raw customer records and add their features."""
    cleaned_df = clean(customers)
    return with_features(cleaned_df, engagement_divisor(cleaned_df))


def feature_matrix(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Select the id and the features cast to double, dropping rows with missing values."""
    cast_exprs = (
        f"double({quote_identifier(name)}) AS {quote_identifier(name)}"
        for name in features
    )
    return df.selectExpr("id", *cast_exprs).dropna()


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each feature's mean and population standard deviation."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        """Fit the scaler on a DataFrame whose feature columns contain no nulls."""
        moments = _compute_moments(unpivot_to_series(df, features))
        means, deviations, _ = zip(*(moments[name] for name in features))
        return cls(features, means, deviations)

    def z_scores(self, condition: str = "true") -> dict[str, Column]:
        """Return a ``z_`` column per feature; all are null for rows that fail ``condition``."""
        scores = {}
        for name, mean, std in zip(self.features, self.means, self.deviations):
            score = (
                f"({quote_identifier(name)} - {double(mean)}) / {double(std)}"
                if std
                else "0D"
            )
            scores[f"z_{name}"] = expr(f"IF({condition}, {score}, NULL)")
        return scores

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` with its ``mean`` and ``std``."""
        rows = zip(self.features, self.means, self.deviations)
        return create_local_df(spark, rows, "feature string, mean double, std double")

    def describe(self, df: DataFrame) -> DataFrame:
        """Compute summary statistics for each feature at the ``raw`` and ``scaled`` stages.

        Scaling is linear, so the scaled statistics are derived from the raw ones without another
        pass. Absolute values below 1e-9 are reported as 0.
        """
        scaler_df = self.to_table(df.sparkSession).toDF("column_name", "origin", "unit")
        stat_exprs = {}
        for name in STATISTICS:
            centred = name if name == "std" else f"{name} - origin"
            value = f"IF(stage = 'raw', {name}, ({centred}) / IF(unit = 0, double('inf'), unit))"
            stat_exprs[name] = f"IF(abs({value}) < 1e-9, 0D, {value})"
        return (
            describe(feature_matrix(df, self.features), self.features)
            .join(scaler_df, "column_name")
            .selectExpr("*", "explode(array('raw', 'scaled')) AS stage")
            .select(
                "stage",
                *aliased_exprs(feature="column_name"),
                "value_count",
                *aliased_exprs(**stat_exprs),
            )
        )


def standardize(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the id and z-scores of rows with no missing features. Constant features scale to 0."""
    features_df = feature_matrix(df, features)
    return features_df.withColumns(Scaler.fit(features_df, features).z_scores()).drop(
        *features
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted parameters that transform a raw customer record into a standardized feature vector."""

    cleaning: Cleaning
    engagement_divisor: float
    scaler: Scaler
    base_year: int | None = None

    @classmethod
    def fit(
        cls, customers: DataFrame, features: Sequence[str] = FEATURES
    ) -> "FeatureSpace":
        """Fit the cleaning step, then fit the engagement divisor and the scaler in a single pass.

        One pass is enough because the engagement moments can be computed first and rescaled later.
        ``features`` are sorted into canonical order, so their input order does not affect results.
        """
        supported = (*FEATURES, *OTHER_FEATURES)
        if not features or set(features) - set(supported):
            raise ValueError(
                f"Choose features among {', '.join(supported)}; got {features!r}."
            )
        features = tuple(name for name in supported if name in features)
        cleaning = Cleaning.fit(customers)
        cleaned_df = clean(customers, cleaning)
        base_year = _get_reference_year(cleaned_df) if "age" in features else None
        unscaled_space = cls(cleaning, 1, Scaler(features, (), ()), base_year)
        flagged_df = unscaled_space.derive(cleaned_df).withColumn(
            "_has_point", unscaled_space._is_defined()
        )
        columns = list(dict.fromkeys([*features, *_ENGAGEMENT_COLUMNS]))
        moments = _compute_moments(
            unpivot_to_series(flagged_df, columns, keep=["_has_point"]), "_has_point"
        )
        divisor = sum(moments[name].greatest for name in _ENGAGEMENT_COLUMNS)
        if divisor:
            mean, std, _ = moments["engagement_score"]
            moments["engagement_score"] = _Moments(mean / divisor, std / abs(divisor))
        means, deviations, _ = zip(*(moments[name] for name in features))
        return cls(cleaning, divisor, Scaler(features, means, deviations), base_year)

    @property
    def columns(self) -> list[str]:
        """The names of the z-score columns that make up the feature vector."""
        return [f"z_{name}" for name in self.scaler.features]

    def derive(self, cleaned_df: DataFrame) -> DataFrame:
        """Add the unstandardized features to cleaned records."""
        features_df = with_features(cleaned_df, self.engagement_divisor)
        if "age" in self.scaler.features:
            return features_df.withColumn("age", measures.age(self.base_year))
        return features_df

    def members(self, customers: DataFrame) -> DataFrame:
        """Add features and z-scores, keeping only complete records with all features defined."""
        features_df = self.derive(clean(customers, self.cleaning))
        return features_df.filter(self._is_defined()).withColumns(
            self.scaler.z_scores()
        )

    def without_point(self, features_df: DataFrame) -> DataFrame:
        """Return the cleaned customers that :meth:`members` excludes for an undefined feature."""
        return features_df.filter(~self._is_defined())

    def place(self, df: DataFrame) -> DataFrame:
        """Add features and z-scores to a batch or streaming DataFrame without dropping rows.

        The z-scores are null where an amount or a count is missing, or a feature is undefined.
        """
        not_null_sql = " AND ".join(
            f"{name} IS NOT NULL" for name in _FEATURE_INPUT_COLUMNS
        )
        has_features = expr(not_null_sql) & self._is_defined()
        flagged_df = self.derive(self.cleaning.apply(df)).withColumn(
            "_has_point", has_features
        )
        return flagged_df.withColumns(self.scaler.z_scores("_has_point")).drop(
            "_has_point"
        )

    def _is_defined(self) -> Column:
        """Check that a complete record has all features defined, e.g. shares need non-zero spend."""
        selected = set(self.scaler.features)
        lacks_divisor = "engagement_score" in selected and not self.engagement_divisor
        if lacks_divisor or ("age" in selected and self.base_year is None):
            return lit(False)
        return expr(
            "total_spending != 0"
            if selected & set(measures.SPEND_SHARE_COLUMNS)
            else "true"
        )


class _Moments(NamedTuple):
    mean: float = 0.0
    std: float = 0.0
    greatest: float = 0.0


def _compute_moments(
    series_df: DataFrame, condition: str = "true"
) -> defaultdict[str, _Moments]:
    """Compute each series' mean and std over rows matching ``condition``, and its max over all rows."""
    value = f"IF({condition}, value, NULL)"
    # Floating-point error from merging partial aggregates can give a constant series a non-zero std.
    std = f"IF(min({value}) < max({value}), stddev_pop({value}), 0D)"
    agg_exprs = aliased_exprs(
        mean=f"coalesce(avg({value}), 0D)", std=std, greatest="max(value)"
    )
    rows = series_df.groupBy("series").agg(*agg_exprs).collect()
    return defaultdict(_Moments, {name: _Moments(*moments) for name, *moments in rows})


def _get_reference_year(cleaned_df: DataFrame) -> int | None:
    valid_dates_df = cleaned_df.filter(to_day("dt_customer").isNotNull())
    return valid_dates_df.agg(expr("int(right(max(dt_customer), 4))")).first()[0]
