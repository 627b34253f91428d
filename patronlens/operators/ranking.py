"""Window functions for groups too large for one task: row numbers, running totals and top N.

Rows are range-partitioned by the sort order, so a large group is spread over many tasks. The
window is evaluated within each range, then adjusted by the group's carry-over from the preceding
ranges. Only the first group in a range can have earlier rows, so each range needs at most one
adjustment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lag,
    last,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
)

from patronlens.operators.joins import null_safe_join
from patronlens.sources.workspace import materialize

MAX_ROWS_PER_WINDOW = 100_000
TOP_N_SALT_BUCKETS = 32
_RANGE_ID_COLUMN = "_range"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_SQL = f"monotonically_increasing_id() & {2**33 - 1}"


def with_row_number(
    rows: DataFrame,
    order: Sequence[str | Column],
    name: str,
    by: Sequence[str] = (),
    at_most: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group. ``order`` must not produce ties.

    Pass a known upper bound on the row count as ``at_most``; small inputs skip range partitioning.
    """
    if at_most is not None and at_most <= MAX_ROWS_PER_WINDOW:
        window = Window.partitionBy(*by).orderBy(*order)
        return rows.withColumn(name, F.row_number().over(window).cast("bigint"))
    if by:
        return with_running_totals(rows, order, {name: lit(1)}, by)
    # Without groups, use the row index within each sorted partition to avoid the window's shuffle.
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {_RANGE_ID_COLUMN: spark_partition_id(), name: expr(_ROW_IN_PARTITION_SQL)}
        )
    )
    range_counts_df = partitioned_df.groupBy(_RANGE_ID_COLUMN).count()
    offsets_df = range_counts_df.select(
        _RANGE_ID_COLUMN,
        F.sum("count").over(_preceding_ranges_window(())).alias("_past"),
    )
    row_number = col(name) + expr("coalesce(_past, 0) + 1")
    return (
        _join_preceding_ranges(partitioned_df, offsets_df, ())
        .withColumn(name, row_number)
        .drop(_RANGE_ID_COLUMN, "_past")
    )


def with_running_totals(
    rows: DataFrame,
    order: Sequence[str | Column],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, of each non-null amount in ``totals``."""
    partitioned_df = _partition_by_range(rows, by, order)
    range_sums_df = partitioned_df.groupBy(_RANGE_ID_COLUMN, *by).agg(
        *(F.sum(amount).alias(name) for name, amount in totals.items())
    )
    offset_names = {name: f"_past_{name}" for name in totals}
    offset_exprs = {
        offset_names[name]: F.sum(name).over(_preceding_ranges_window(by))
        for name in totals
    }
    offsets_df = (
        range_sums_df.withColumns(offset_exprs)
        .drop(*totals)
        .dropna(subset=list(offset_exprs))
    )
    cumulative_window = _within_range_window(by, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(amount).over(cumulative_window)
        + coalesce(offset_names[name], lit(0))
        for name, amount in totals.items()
    }
    return (
        _join_preceding_ranges(partitioned_df, offsets_df, by)
        .withColumns(running_totals)
        .drop(_RANGE_ID_COLUMN, *offset_names.values())
    )


def with_lag(
    rows: DataFrame,
    order: Sequence[str],
    column: str,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the previous row's value of a non-null ``column``, or null for a group's first row."""
    partitioned_df = _partition_by_range(rows, by, order)
    last_values_df = partitioned_df.groupBy(_RANGE_ID_COLUMN, *by).agg(
        max_by(column, struct(*order)).alias("_end")
    )
    carryover_df = last_values_df.select(
        _RANGE_ID_COLUMN,
        *by,
        last("_end").over(_preceding_ranges_window(by)).alias("_past"),
    )
    previous_value = coalesce(
        lag(column).over(_within_range_window(by, order)), "_past"
    )
    joined_df = _join_preceding_ranges(
        partitioned_df, carryover_df.dropna(subset="_past"), by
    )
    return joined_df.withColumn(name, previous_value).drop(_RANGE_ID_COLUMN, "_past")


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    name: str,
    key: str = "id",
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank, breaking ties by ascending ``key``.

    Each group is first reduced within salted buckets, so no task has to process a whole group.
    """

    def select_top_n(
        candidates_df: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order, key)
        )
        return candidates_df.withColumn(name, rank).filter(col(name) <= n)

    return select_top_n(
        select_top_n(rows, *by, pmod(F.hash(key), TOP_N_SALT_BUCKETS)), *by
    )


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Each task deduplicates before the shuffle."""
    newest_first = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, order))
    return (
        rows.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def _partition_by_range(
    rows: DataFrame, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    # Materialize, because Spark would otherwise sample different range boundaries on each use.
    return materialize(
        rows.repartitionByRange(*by, *order).withColumn(
            _RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def _within_range_window(
    by: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    return Window.partitionBy(_RANGE_ID_COLUMN, *by).orderBy(*order)


def _preceding_ranges_window(by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(_RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_preceding_ranges(
    partitioned_df: DataFrame, carryover_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    return null_safe_join(
        partitioned_df, broadcast(carryover_df), [_RANGE_ID_COLUMN, *by], "left"
    )
