"""Data profiling and validation jobs for checking the customer table before downstream use."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import cleaning, clv, features, profiling
from patronlens.schema import FEATURES
from patronlens.sources.tables import load

DERIVED_MEASURES = ("age", "tenure_days", "total_spending", "total_purchases", "clv")


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unparseable and negative values, and flags other than 0 or 1."""
    return cleaning.find_validation_errors(load(spark, data_dir, "customer_profiles"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the customer table."""
    return profiling.table_shape(load(spark, data_dir, "customer_profiles"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's data type, non-null count and null count."""
    return profiling.schema_profile(load(spark, data_dir, "customer_profiles"))


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of the five customers with the lowest ids."""
    return profiling.preview(load(spark, data_dir, "customer_profiles"))


def describe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for every numeric column, including parseable income values."""
    return profiling.describe(
        cleaning.coerce_numeric(load(spark, data_dir, "customer_profiles"))
    )


def describe_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for age, tenure, spend, purchases and lifetime value."""
    stats = profiling.describe(
        _load_derived_measures(spark, data_dir), DERIVED_MEASURES
    )
    return stats.withColumnRenamed("column_name", "measure")


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each derived measure as a quick sanity check."""
    return profiling.column_ranges(
        _load_derived_measures(spark, data_dir), DERIVED_MEASURES
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the nine features before and after scaling."""
    customers = load(spark, data_dir, "customer_profiles")
    feature_space = features.FeatureSpace.fit(customers)
    return feature_space.scaler.describe(feature_space.members(customers))


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in 20 income bins, after imputation but before capping to expose outliers."""
    coerced = cleaning.coerce_numeric(load(spark, data_dir, "customer_profiles"))
    return profiling.histogram(cleaning.impute_median(coerced))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the clustering features to identify redundant ones."""
    derived = features.derive_features(load(spark, data_dir, "customer_profiles"))
    return profiling.correlation_matrix(derived, FEATURES)


def _load_derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.with_clv(
        cleaning.with_tenure(load(spark, data_dir, "customer_profiles"))
    )
