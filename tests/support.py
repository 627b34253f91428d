"""Test helpers for building small DataFrames and comparing results."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from patronlens.clustering.points import Points
from patronlens.schema import CUSTOMER_SCHEMA, TABLE_SCHEMAS, to_ddl
from patronlens.sources.tables import create_local_df

DEFAULT_CUSTOMER = {
    **{
        name: 1 if dtype == "bigint" else "text"
        for name, dtype in CUSTOMER_SCHEMA.items()
    },
    **{f"acceptedcmp{number}": 0 for number in range(1, 6)},
    "year_birth": 1980,
    "income": "50000",
    "dt_customer": "01-01-2020",
}


def customers(spark, **overrides):
    """Create default customers with ids from 1, overriding the columns passed as lists."""
    num_rows = len(next(iter(overrides.values())))
    values = {name: [value] * num_rows for name, value in DEFAULT_CUSTOMER.items()}
    values |= {"id": range(1, num_rows + 1), **overrides}
    return create_local_df(spark, zip(*values.values()), to_ddl(CUSTOMER_SCHEMA))


def profile_updates(spark, changes):
    """Create profile updates from (update_id, changed_at, is_deleted, id, recency) tuples.

    All other customer columns take their default values.
    """
    rows = (
        (
            update_id,
            changed_at,
            changed_at,
            is_deleted,
            *(DEFAULT_CUSTOMER | {"id": customer_id, "recency": recency}).values(),
        )
        for update_id, changed_at, is_deleted, customer_id, recency in changes
    )
    return create_local_df(spark, rows, to_ddl(TABLE_SCHEMAS["profile_updates"]))


def collect_column(df, column, by="id"):
    """Collect the values of `column`, sorted by the `by` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[by])]


def create_points_df(spark, coordinates, ids=None):
    """Create a `Points` dataset from a matrix or a list of one-dimensional points."""
    matrix = np.array(coordinates, dtype=float)
    rows = (matrix[:, None] if matrix.ndim == 1 else matrix).tolist()
    ids = range(1, len(rows) + 1) if ids is None else map(int, ids)
    df = create_local_df(spark, zip(ids, rows), "id bigint, point array<double>")
    return Points.stored(df.repartition(3))


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if name in sql:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that two Spark or Arrow tables have the same schema and rows, ignoring row order."""
    tables = [
        side if isinstance(side, pa.Table) else side.toArrow()
        for side in (actual, expected)
    ]
    left, right = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert left == right
    fields_floats_last = sorted(left, key=lambda field: pa.types.is_floating(field[1]))
    sort_keys = [(name, "ascending") for name, _ in fields_floats_last]
    pandas_dfs = (
        table.sort_by(sort_keys).to_pandas(integer_object_nulls=True)
        for table in tables
    )
    left, right = pandas_dfs
    float_cols = [
        name for name, dtype in fields_floats_last if pa.types.is_floating(dtype)
    ]
    pd.testing.assert_frame_equal(
        left.drop(columns=float_cols), right.drop(columns=float_cols), check_exact=True
    )
    pd.testing.assert_frame_equal(
        left[float_cols], right[float_cols], rtol=1e-9, atol=1e-9
    )
