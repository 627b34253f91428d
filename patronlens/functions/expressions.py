"""Helpers for building Spark SQL expression strings."""

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, from_json, inline, lit, struct


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the ``dfs`` (case-insensitive)."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def double(value: float | None) -> str:
    """Format a value as a SQL double literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, such as an array of structs, of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for ``select`` and ``agg``."""
    return [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so predicate pushdown cannot duplicate them.

    Besides doubling the work, duplicated expressions can make the generated Java method too large
    for the JIT compiler, and the whole stage then runs many times slower.
    """
    struct_col = struct(*(value.alias(name) for name, value in columns.items()))
    replaced = ", ".join(
        quote_identifier(name) for name in df.columns if name in columns
    )
    return df.select(
        expr(f"* EXCEPT ({replaced})" if replaced else "*"), inline(array(struct_col))
    )


def round_two_decimals_sql(expression: str) -> str:
    """Return SQL that rounds to two decimals by scaling by 100 and rounding half to even.

    ``bround`` works on the decimal digits instead, so it turns the double just below 1.015 into
    1.02 where this gives 1.01, as NumPy and pandas do.
    """
    return f"(rint(({expression}) * 100) / 100 + 0D)"
