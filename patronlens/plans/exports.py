"""Data quality checks for a customer export stored as a table of raw CSV lines."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.functions.measures import customer_totals
from patronlens.operators import ingest
from patronlens.operators.cleaning import coerce_numeric
from patronlens.operators.profiling import distribution_drift
from patronlens.sources.store import write_table
from patronlens.sources.tables import load
from patronlens.sources.workspace import resolve_output_dir

DRIFT_MEASURES = (
    "recency",
    "income",
    "total_spending",
    "total_purchases",
    "campaign_acceptances",
)


def csv_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rejected CSV lines and their rejection reasons to ``quarantine``."""
    validated = ingest.mark_superseded(
        ingest.check_lines(load(spark, data_dir, "export_lines"))
    )
    output_path = resolve_output_dir(spark, output_dir, "rejects")
    return write_table(ingest.rejected_lines(validated), f"{output_path}/quarantine")


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type and count its empty, integer, decimal and text values."""
    return ingest.infer_column_types(load(spark, data_dir, "export_lines"))


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export's drift from the customer table, to help decide whether to refit."""
    baseline = load(spark, data_dir, "customer_profiles")
    export = ingest.parse_customers(load(spark, data_dir, "export_lines"))
    with_totals = (
        coerce_numeric(df).withColumns(customer_totals()) for df in (baseline, export)
    )
    return distribution_drift(*with_totals, DRIFT_MEASURES)
