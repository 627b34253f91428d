"""Data profiling: shape, null counts, summary statistics, histograms, correlations and drift."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, inline, lit
from pyspark.sql.types import NumericType

from patronlens.functions.expressions import (
    typed_literal,
    double,
    aliased_exprs,
    quote_identifier,
    round_two_decimals_sql,
)
from patronlens.operators.quantiles import (
    QUARTILES,
    unpivot_to_series,
    even_fractions,
    quantiles,
)
from patronlens.operators.ranking import with_running_totals
from patronlens.sources.tables import create_local_df
from patronlens.sources.workspace import materialize

STATISTICS = ("mean", "std", "minimum", "p25", "p50", "p75", "maximum")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        *aliased_exprs(row_count="count(*)", column_count=str(len(df.columns)))
    )


def preview(
    df: DataFrame,
    num_rows: int = 5,
    columns: Sequence[str] | None = None,
    key: str = "id",
) -> DataFrame:
    """Return the first rows ordered by ``key``, so the result is independent of storage layout."""
    return df.orderBy(key).limit(num_rows).select(*(columns or ["*"]))


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type, non-null count and null count, plus the table shape."""
    non_null_counts_sql = ", ".join(
        f"count({quote_identifier(name)})" for name in df.columns
    )
    column_metadata = typed_literal(
        [
            {"column_name": name, "column_no": position, "data_type": data_type}
            for position, (name, data_type) in enumerate(df.dtypes, 1)
        ],
        "array<struct<column_name: string, column_no: int, data_type: string>>",
    )
    return (
        df.agg(
            *aliased_exprs(row_count="count(*)", filled=f"array({non_null_counts_sql})")
        )
        .select(inline(column_metadata), "row_count", "filled")
        .selectExpr(
            "column_name",
            "column_no",
            "data_type",
            "element_at(filled, column_no) AS filled_count",
            "row_count - element_at(filled, column_no) AS null_count",
            "row_count",
            "size(filled) AS column_count",
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    return schema_profile(df).select("column_name", "null_count")


def column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the minimum and maximum of each column in a single pass."""
    return _compute_column_stats(df, {name: () for name in columns}, []).select(
        "column_name", "minimum", "maximum"
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of numeric columns."""
    quartiles = quantiles(df, columns or numeric_columns(df), QUARTILES)
    return _compute_column_stats(df, quartiles, ["p25", "p50", "p75"]).selectExpr(
        "column_name", "coalesce(value_count, 0) AS value_count", *STATISTICS
    )


def histogram(df: DataFrame, column: str = "income", num_bins: int = 20) -> DataFrame:
    """Count rows in equal-width bins, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge.
    A constant column produces a single bin.
    """
    values_df = unpivot_to_series(df, [column]).filter("value IS NOT NULL")
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    edges = []
    if low is not None:
        fractions = even_fractions(num_bins if low < high else 1)
        edges = [
            float(Fraction(low) + (Fraction(high) - Fraction(low)) * f)
            for f in fractions
        ]
    bin_no_sql = " + ".join(
        ["1", *(f"int(value >= {double(edge)})" for edge in edges[1:-1])]
    )
    counts_df = values_df.groupBy(*aliased_exprs(bin_no=bin_no_sql)).agg(
        *aliased_exprs(customers="count(*)")
    )
    bins_df = create_local_df(
        df.sparkSession,
        ((bin_no, *bounds) for bin_no, bounds in enumerate(pairwise(edges), 1)),
        "bin_no int, lower_edge double, upper_edge double",
    )
    return bins_df.join(counts_df, "bin_no", "left").fillna(0, "customers")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns, rounded to two decimals.

    Each pair uses the rows where both columns are non-null. The correlation is null if either
    column is constant over those rows.
    """
    value_exprs = [f"double({quote_identifier(name)})" for name in columns]
    pairs_sql = ", ".join(
        f"struct({i} AS i, {j} AS j, {value_exprs[i]} AS x, {value_exprs[j]} AS y)"
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    )
    pearson_sql = round_two_decimals_sql(
        "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    )
    correlations_df = (
        df.selectExpr(f"inline(array({pairs_sql}))")
        .dropna()
        .groupBy("i", "j")
        .agg(
            *aliased_exprs(
                pair_count="count(*)",
                correlation=f"IF(min(x) < max(x) AND min(y) < max(y), {pearson_sql}, NULL)",
            )
        )
    )
    all_pairs_df = create_local_df(
        df.sparkSession,
        (
            (x, y, min(i, j), max(i, j))
            for i, x in enumerate(columns)
            for j, y in enumerate(columns)
        ),
        "feature_x string, feature_y string, i int, j int",
    )
    return (
        all_pairs_df.join(correlations_df, ["i", "j"], "left")
        .drop("i", "j")
        .fillna(0, "pair_count")
    )


def distribution_drift(
    base_df: DataFrame, export_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare two tables by each column's counts, means and exact Kolmogorov-Smirnov distance."""
    combined_df = (
        unpivot_to_series(base_df, columns)
        .withColumn("is_base", lit(True))
        .unionByName(
            unpivot_to_series(export_df, columns).withColumn("is_base", lit(False))
        )
    )
    value_counts_df = materialize(
        combined_df.filter("value IS NOT NULL")
        .groupBy(*aliased_exprs(measure="series"), "value")
        .agg(
            *aliased_exprs(
                base_rows="count_if(is_base)", export_rows="count_if(NOT is_base)"
            )
        )
    )
    summary_df = value_counts_df.groupBy("measure").agg(
        *aliased_exprs(
            base_count="sum(base_rows)",
            export_count="sum(export_rows)",
            base_mean="try_divide(sum(value * base_rows), sum(base_rows))",
            export_mean="try_divide(sum(value * export_rows), sum(export_rows))",
        )
    )
    running_totals = {
        "base_so_far": col("base_rows"),
        "export_so_far": col("export_rows"),
    }
    cdf_diff_sql = "abs(try_divide(base_so_far, base_count) - try_divide(export_so_far, export_count))"
    distances_df = (
        with_running_totals(value_counts_df, ["value"], running_totals, by=["measure"])
        .join(broadcast(summary_df), "measure")
        .groupBy(*summary_df.columns)
        .agg(*aliased_exprs(ks_distance=f"max({cdf_diff_sql})"))
    )
    measures_df = create_local_df(base_df.sparkSession, zip(columns), "measure string")
    return measures_df.join(distances_df, "measure", "left").fillna(
        0, ["base_count", "export_count"]
    )


def _compute_column_stats(
    df: DataFrame, precomputed: dict[str, Sequence], precomputed_names: list[str]
) -> DataFrame:
    """Compute summary statistics and join them to the ``precomputed`` ones.

    Returns one row per column in ``precomputed``, even if ``df`` is empty.
    """
    stats_df = (
        unpivot_to_series(df, list(precomputed))
        .groupBy(*aliased_exprs(column_name="series"))
        .agg(
            *aliased_exprs(
                value_count="count(value)",
                mean="avg(value)",
                std="stddev_samp(value)",
                minimum="min(value)",
                maximum="max(value)",
            )
        )
    )
    precomputed_df = create_local_df(
        df.sparkSession,
        ((name, *values) for name, values in precomputed.items()),
        ", ".join(
            ["column_name string", *(f"{name} double" for name in precomputed_names)]
        ),
    )
    return precomputed_df.join(stats_df, "column_name", "left")
