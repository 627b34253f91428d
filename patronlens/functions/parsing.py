"""Strict parsing of manually entered numbers and dates. Malformed input returns null.

Spark's built-in casts are too lenient: they accept ``12d``, ``NaN`` and ``inf`` as numbers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from patronlens.functions.expressions import quote_identifier


def _build_digits_below_pattern(limit: int) -> str:
    """Build a regex matching numbers below ``limit`` written with the same number of digits."""
    digits = str(limit)
    return "|".join(
        f"{digits[:position]}[0-{int(digit) - 1}][0-9]{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    )


INTEGER_PATTERN = f"(?:[+-]?+(?:[0-9]{{1,18}}+|0*(?:{_build_digits_below_pattern(2**63)}))|-0*{2**63})"
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
DAY_MONTH_YEAR_PATTERN = r"\A([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})\z"


def to_integer(name: str) -> Column:
    """Parse a 64-bit integer from optionally signed ASCII digits, with no spaces allowed."""
    col_sql = quote_identifier(name)
    return expr(
        rf"CASE WHEN {col_sql} RLIKE r'\A{INTEGER_PATTERN}\z' THEN bigint({col_sql}) END"
    )


def to_number(name: str) -> Column:
    """Parse a finite number, with optional surrounding spaces, sign, decimal point and exponent."""
    string_sql = f"string({quote_identifier(name)})"
    double_sql = f"try_cast({quote_identifier(name)} AS DOUBLE)"
    return expr(
        f"CASE WHEN {string_sql} RLIKE r'{NUMBER_PATTERN}' AND abs({double_sql}) < double('inf') THEN {double_sql} END"
    )


def to_day(name: str) -> Column:
    """Parse a valid day-month-year date; ``4-9-2022`` and ``04-09-2022`` are equivalent."""
    col_sql = quote_identifier(name)
    ymd_sql = f"regexp_replace({col_sql}, r'{DAY_MONTH_YEAR_PATTERN}', '$3-$2-$1')"
    return expr(
        f"CASE WHEN {col_sql} RLIKE r'{DAY_MONTH_YEAR_PATTERN}' THEN try_cast({ymd_sql} AS DATE) END"
    )
