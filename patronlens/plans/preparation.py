"""Cleaning and feature engineering jobs that prepare customer data for scoring and clustering."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import cleaning, features
from patronlens.schema import Z_COLUMNS
from patronlens.sources.store import write_table, write_tables
from patronlens.sources.tables import load
from patronlens.sources.workspace import resolve_output_dir

TOTALS = ("total_spending", "total_purchases", "campaign_acceptances")


def impute_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text income as a number and return it before and after median imputation."""
    coerced = cleaning.coerce_numeric(load(spark, data_dir, "customer_profiles"))
    return cleaning.impute_median(
        coerced.selectExpr(
            "id", "income AS income_value", "income", "income IS NULL AS is_imputed"
        )
    )


def prepare_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return each customer's enrolment date, age, tenure, totals and imputed income.

    Unparseable dates are written to ``malformed_dates``. If ``strict``, they also fail the job.
    """
    customers = load(spark, data_dir, "customer_profiles")
    output_path = resolve_output_dir(spark, output_dir, "preparation")
    write_table(
        cleaning.find_malformed_dates(customers), f"{output_path}/malformed_dates"
    )
    prepared = cleaning.prepare(customers, strict)
    return prepared.select("id", "enrolled_on", "age", "tenure_days", *TOTALS, "income")


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed income and birth year before and after capping, to show the affected rows."""
    coerced = cleaning.coerce_numeric(load(spark, data_dir, "customer_profiles"))
    uncapped = cleaning.select_and_rename(
        cleaning.impute_median(coerced),
        {
            "id": "id",
            "income": "income",
            "income_capped": "income",
            "year_birth": "year_birth",
            "year_birth_capped": "year_birth",
        },
    )
    return cleaning.cap_upper_tail(uncapped, ["income_capped", "year_birth_capped"])


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute income, cap the upper tails of income and birth year, and drop incomplete rows."""
    return cleaning.clean(load(spark, data_dir, "customer_profiles"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows cleaning imputed, capped and dropped, and the thresholds used."""
    return cleaning.audit_cleaning(load(spark, data_dir, "customer_profiles"))


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled behavioural features of the cleaned customers."""
    derived = features.derive_features(load(spark, data_dir, "customer_profiles"))
    return features.with_age_from_date_string(derived).select(
        "id",
        "income",
        "recency",
        *TOTALS,
        "total_children",
        "engagement_score",
        "purchase_diversity",
        "meat_share",
        "wine_share",
        "fruit_share",
        "age",
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nine features as z-scores to ``points`` and the fitted scaler to ``scaler``."""
    customers = load(spark, data_dir, "customer_profiles")
    feature_space = features.FeatureSpace.fit(customers)
    tables = {
        "points": lambda: feature_space.members(customers).select("id", *Z_COLUMNS),
        "scaler": lambda: feature_space.scaler.to_table(spark),
    }
    return write_tables(spark, resolve_output_dir(spark, output_dir, "points"), tables)[
        "points"
    ]
