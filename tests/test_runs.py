"""Test the jobs and CLI end to end, from CSV input to persisted reports."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.csv
import pytest
from pyspark.sql import DataFrameWriter

from patronlens.__main__ import main
from patronlens.plans import (
    purchases,
    purchases_sql,
)
from patronlens.sources.store import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def files(small_dir, tmp_path):
    """Write the customer table to CSV and return the CSV path and an output directory path."""
    csv_path = tmp_path / "customers.csv"
    options = pyarrow.csv.WriteOptions(include_header=False)
    table = run_sql("SELECT * FROM customer_profiles", small_dir)
    pyarrow.csv.write_csv(table, csv_path, options)
    return str(csv_path), str(tmp_path / "output")


def run_sql_with_csv_nulls(sql, small_dir):
    """Run SQL on the customer table with empty strings treated as null, as in a CSV load."""
    profiles_sql = """SELECT * REPLACE (nullif(education, '') AS education, nullif(income, '') AS income,
        nullif(dt_customer, '') AS dt_customer) FROM main.customer_profiles"""
    return run_sql(
        f"WITH customer_profiles AS ({profiles_sql}) FROM ({sql})", small_dir
    )


@contextmanager
def stopped_while_writing(table):
    """Simulate a job failure while writing `table`, leaving a corrupt Parquet file behind."""
    original_parquet = DataFrameWriter.parquet

    def failing_parquet(writer, path, **options):
        if Path(path).parent.name == table:
            Path(path).mkdir(parents=True)
            Path(path, "part-0.parquet").write_text("cut short")
            raise InterruptedError
        original_parquet(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", failing_parquet)
        yield


def test_rebuild_customer_table_recovers_from_interrupted_write(
    spark, small_dir, tmp_path
):
    with stopped_while_writing("customers"):
        purchases.rebuild_customer_table(spark, small_dir, str(tmp_path))
    for _ in range(2):
        purchases.rebuild_customer_table(spark, small_dir, str(tmp_path))
    expected = run_sql(purchases_sql.REBUILD_CUSTOMER_TABLE, small_dir)
    assert_same_rows(read_table(spark, f"{tmp_path}/customers"), expected)
