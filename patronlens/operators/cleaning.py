"""Customer data cleaning: string parsing, missing value imputation and outlier capping.

There are two entry points. Rule-based scoring keeps every customer (:func:`prepare`); clustering
also caps outliers and drops incomplete records (:func:`clean`).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nanvl

from patronlens.functions import measures
from patronlens.functions.expressions import double, aliased_exprs, quote_identifier
from patronlens.functions.parsing import to_day, to_number
from patronlens.operators.quantiles import (
    SeriesStats,
    unpivot_to_series,
    interpolate,
    order_statistics,
    quantile_positions,
    quantiles,
)
from patronlens.schema import CAMPAIGN_COLUMNS, CUSTOMER_SCHEMA, SPEND_COLUMNS
from patronlens.session import run_concurrently

MEDIAN = Fraction(1, 2)
CAP_FROM = Fraction(98, 100)
CAP_TO = Fraction(99, 100)


def select_and_rename(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a mapping of new names to existing names."""
    return df.select(
        *aliased_exprs(**{new: quote_identifier(old) for new, old in columns.items()})
    )


def coerce_numeric(df: DataFrame, column: str = "income") -> DataFrame:
    """Cast a string column to double; non-numeric values become null."""
    return df.withColumn(column, to_number(column))


def find_malformed_dates(df: DataFrame, column: str = "dt_customer") -> DataFrame:
    """Return the id and raw value of each row whose date is non-null but cannot be parsed."""
    return df.filter(col(column).isNotNull() & to_day(column).isNull()).select(
        "id", column
    )


def parse_date(
    df: DataFrame,
    column: str = "dt_customer",
    output_col: str = "enrolled_on",
    strict: bool = False,
) -> DataFrame:
    """Parse day-month-year strings. Malformed dates become null, or raise if ``strict``."""
    if strict and (bad_row := find_malformed_dates(df, column).first()):
        raise ValueError(
            f"Customer {bad_row.id} has the malformed {column} {bad_row[column]!r}."
        )
    return df.withColumn(output_col, to_day(column))


def impute_median(df: DataFrame, column: str = "income") -> DataFrame:
    """Impute missing values in a numeric column with its exact median."""
    (median,) = quantiles(df, [column], [MEDIAN])[column]
    return df.withColumn(column, _fill_missing(col(column), median))


def cap_upper_tail(
    df: DataFrame,
    columns: Sequence[str],
    threshold: Fraction = CAP_FROM,
    cap: Fraction = CAP_TO,
) -> DataFrame:
    """Replace values at or above the ``threshold`` quantile with the ``cap`` quantile.

    Unlike clipping, this increases values between the two quantiles and also replaces nulls.
    """
    bounds = quantiles(df, columns, [threshold, cap])
    return df.withColumns({name: _cap_column(name, *bounds[name]) for name in columns})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column."""
    return df.dropna(how="any")


def with_tenure(customers: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``enrolled_on``, plus ``age`` and ``tenure_days`` as of the latest enrolment date."""
    parsed_df = parse_date(customers, strict=strict)
    (as_of,) = parsed_df.agg(F.max("enrolled_on")).first()
    return parsed_df.withColumns(
        {
            "age": measures.age(as_of and as_of.year),
            "tenure_days": measures.tenure_days(as_of),
        }
    )


def prepare(customers: DataFrame, strict: bool = False) -> DataFrame:
    """Add dates, age, tenure and totals, and impute income, without dropping or capping rows."""
    tenure_df, medians = run_concurrently(
        customers.sparkSession,
        lambda: with_tenure(customers, strict),
        lambda: quantiles(coerce_numeric(customers), ["income"], [MEDIAN]),
    )
    income = _fill_missing(to_number("income"), *medians["income"])
    return tenure_df.withColumns({**measures.customer_totals(), "income": income})


@dataclass(frozen=True)
class Cleaning:
    """Imputation value and outlier caps fitted on a customer table, reusable on new records."""

    income_median: float | None
    income_p98: float | None
    income_p99: float | None
    birth_p98: float | None
    birth_p99: float | None

    @classmethod
    def fit(cls, customers: DataFrame) -> "Cleaning":
        """Fit all five values in one quantile search, although income caps depend on the median."""

        def get_required_positions(name: str, stats: SeriesStats) -> set[int]:
            if name == "year_birth":
                return quantile_positions(stats.count, [CAP_FROM, CAP_TO])
            cap_positions = quantile_positions(
                stats.count + stats.missing, [CAP_FROM, CAP_TO]
            )
            source_positions = {
                _position_before_imputation(stats, pos) for pos in cap_positions
            } - {None}
            return source_positions | quantile_positions(stats.count, [MEDIAN])

        series_df = unpivot_to_series(
            coerce_numeric(customers), ["income", "year_birth"]
        )
        stats_by_column = order_statistics(series_df, get_required_positions)
        income = stats_by_column["income"]
        birth = stats_by_column["year_birth"]
        median = income.quantile(MEDIAN)

        def get_imputed_income(position: int) -> float:
            source_position = _position_before_imputation(income, position)
            return (
                median if source_position is None else income.value_at(source_position)
            )

        total_count = income.count and income.count + income.missing
        income_caps = (
            interpolate(get_imputed_income, total_count, q) for q in (CAP_FROM, CAP_TO)
        )
        return cls(
            median, *income_caps, birth.quantile(CAP_FROM), birth.quantile(CAP_TO)
        )

    def fill(self, customers: DataFrame) -> DataFrame:
        """Parse income as a number and impute missing values with the fitted median."""
        return customers.withColumn(
            "income", _fill_missing(to_number("income"), self.income_median)
        )

    def apply(self, customers: DataFrame) -> DataFrame:
        """Impute income, then cap income and birth year. No rows are dropped."""
        return self.fill(customers).withColumns(
            {
                "income": _cap_column("income", self.income_p98, self.income_p99),
                "year_birth": _cap_column("year_birth", self.birth_p98, self.birth_p99),
            }
        )


def clean(customers: DataFrame, cleaning: Cleaning | None = None) -> DataFrame:
    """Impute income, cap income and birth year, and drop records that remain incomplete."""
    cleaning = cleaning or Cleaning.fit(customers)
    return cleaning.apply(
        customers.filter(_is_complete_after_capping(customers, cleaning))
    )


def audit_cleaning(customers: DataFrame) -> DataFrame:
    """Return a one-row summary of what :func:`clean` imputes, caps and drops."""
    cleaning = Cleaning.fit(customers)
    audit_df = customers.withColumns(
        {
            "_income": to_number("income"),
            "_spending": measures.row_total(SPEND_COLUMNS),
            "_kept": _is_complete_after_capping(customers, cleaning),
        }
    )
    imputed_income = f"coalesce(_income, {double(cleaning.income_median)})"
    return audit_df.agg(
        *aliased_exprs(
            input_rows="count(*)",
            incomes_missing="count_if(income IS NULL)",
            incomes_unreadable="count(income) - count(_income)",
            **{name: double(value) for name, value in vars(cleaning).items()},
            incomes_capped=f"count_if({imputed_income} >= {double(cleaning.income_p98)})",
            births_capped=f"count_if(year_birth >= {double(cleaning.birth_p98)})",
            rows_dropped="count_if(NOT _kept)",
            rows_kept="count_if(_kept)",
            zero_spenders="count_if(_kept AND _spending = 0)",
        )
    )


def find_validation_errors(customers: DataFrame) -> DataFrame:
    """Return one row per customer and column whose value is invalid for scoring and clustering."""
    column_rules = {
        "income": "WHEN _income IS NULL THEN 'not_a_number' WHEN _income < 0 THEN 'negative'",
        "dt_customer": "WHEN _day IS NULL THEN 'not_a_date'",
        **{
            flag: f"WHEN {flag} NOT IN (0, 1) THEN 'not_a_flag'"
            for flag in CAMPAIGN_COLUMNS
        },
    }
    error_exprs = {}
    for name, dtype in CUSTOMER_SCHEMA.items():
        rule = column_rules.get(
            name, f"WHEN {name} < 0 THEN 'negative'" if dtype == "bigint" else ""
        )
        error_exprs[name] = f"CASE WHEN {name} IS NULL THEN 'missing' {rule} END"
    del error_exprs["id"]
    checks = ", ".join(
        f"struct('{name}' AS column_name, {error_expr} AS problem, string({name}) AS raw_value)"
        for name, error_expr in error_exprs.items()
    )
    return (
        customers.withColumns(
            {"_income": to_number("income"), "_day": to_day("dt_customer")}
        )
        .filter(f"coalesce({', '.join(error_exprs.values())}) IS NOT NULL")
        .selectExpr("id", f"inline(array({checks}))")
        .filter("problem IS NOT NULL")
    )


def _fill_missing(column: Column, fill_value: float | None) -> Column:
    return coalesce(nanvl(column, lit(None)), expr(double(fill_value)))


def _cap_column(name: str, threshold: float | None, cap: float | None) -> Column:
    return expr(
        f"IF({quote_identifier(name)} < {double(threshold)}, double({quote_identifier(name)}), {double(cap)})"
    )


def _is_complete_after_capping(customers: DataFrame, cleaning: Cleaning) -> Column:
    """Return a predicate for raw records that are complete once null income and birth year are filled."""
    if cleaning.income_p99 is None or cleaning.birth_p99 is None:
        return lit(False)
    return expr(
        " AND ".join(
            f"{quote_identifier(name)} IS NOT NULL"
            + (
                f" AND NOT isnan({quote_identifier(name)})"
                if dtype in ("float", "double")
                else ""
            )
            for name, dtype in customers.dtypes
            if name not in ("income", "year_birth")
        )
    )


def _position_before_imputation(stats: SeriesStats, position: int) -> int | None:
    """Map a sorted position after median imputation to its original position, or None if imputed."""
    imputed_start = (stats.count + 1) // 2
    if position < imputed_start:
        return position
    return (
        position - stats.missing if position >= imputed_start + stats.missing else None
    )
