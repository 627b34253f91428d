"""Exact quantiles and rank cut points without sorting or shuffling the rows.

Spark's exact ``percentile`` collects every distinct value in one buffer. Here each pass over the
rows builds a small histogram instead, and the next pass refines only the buckets that contain a
target position. Each pass narrows a bucket about 4,000-fold, so a few hundred thousand rows take
two passes and hundreds of billions take four or five. Only histograms are collected to the driver.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline, try_element_at

from patronlens.functions.expressions import (
    typed_literal,
    aliased_exprs,
    quote_identifier,
)
from patronlens.sources.tables import create_local_df

CELLS_PER_SPLIT = 4096
MAX_BUCKETS_PER_PASS = 500_000
MAX_COLLECTED_CELLS = 4 * MAX_BUCKETS_PER_PASS
QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

# The first histogram uses log-scale buckets, so the value range need not be known in advance.
_INITIAL_BUCKET_SQL = "signum(value) * floor(log1p(abs(double(value))) * 64)"


class CutPoint(NamedTuple):
    """A boundary in (value, tie-breaker) order. Only strictly greater rows fall above it."""

    value: float
    tie: int


@dataclass
class SeriesStats:
    """The non-null and null counts of a series, and its cut points by zero-based position."""

    count: int = 0
    missing: int = 0
    cuts: dict[int, CutPoint] = field(default_factory=dict)

    def value_at(self, position: int) -> float:
        """Return the value at a previously requested position in ascending order."""
        return self.cuts[position].value

    def quantile(self, fraction: Fraction) -> float | None:
        """Return a quantile whose positions were requested, or None if the series has no values."""
        return interpolate(self.value_at, self.count, fraction)


class _TooManyBucketsError(Exception):
    """Raised when a histogram is too large to collect to the driver."""


class _Bucket(NamedTuple):
    low: float
    low_tie: int
    high: float
    high_tie: int
    size: int


class _RankSearch(NamedTuple):
    series: str
    start: int
    cells: list[_Bucket]
    positions: list[int]


def even_fractions(num_parts: int) -> list[Fraction]:
    """Return the boundaries that split [0, 1] into ``num_parts`` equal intervals."""
    return [Fraction(i, num_parts) for i in range(num_parts + 1)]


def quantile_positions(count: int, fractions: Iterable[Fraction]) -> set[int]:
    """Return the positions needed to interpolate the given quantiles of ``count`` values."""
    return {
        round_fn((count - 1) * fraction)
        for fraction in fractions
        for round_fn in (floor, ceil)
    }


def interpolate(
    value_at: Callable[[int], float], count: int, fraction: Fraction
) -> float | None:
    """Linearly interpolate the value at position ``(count - 1) * fraction``."""
    if count == 0:
        return None
    position = (count - 1) * fraction
    low = value_at(floor(position))
    high = value_at(ceil(position))
    if low == high:
        return float(low)
    return float(Fraction(low) + (Fraction(high) - Fraction(low)) * (position % 1))


def unpivot_to_series(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``series`` (the column name) and a double ``value``, converting NaN to null."""
    value_exprs = [
        f"nanvl(double({quote_identifier(name)}), NULL) AS {quote_identifier(name)}"
        for name in columns
    ]
    return df.selectExpr(*keep, *value_exprs).unpivot(
        list(keep), None, "series", "value"
    )


def quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[Fraction]
) -> dict[str, list[float | None]]:
    """Compute exact, linearly interpolated quantiles of each column, ignoring nulls."""
    quantiles_by_column = series_quantiles(unpivot_to_series(df, columns), fractions)
    return {
        name: quantiles_by_column.get(name, [None] * len(fractions)) for name in columns
    }


def series_quantiles(
    rows: DataFrame, fractions: Sequence[Fraction]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of ``value`` for each ``series`` in a long-format DataFrame."""
    stats_by_series = order_statistics(
        rows, lambda _, stats: quantile_positions(stats.count, fractions)
    )
    return {
        name: [stats.quantile(fraction) for fraction in fractions]
        for name, stats in stats_by_series.items()
    }


def sketch_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Compute approximate percentiles in a single pass.

    Returns one row per ``measure`` and ``percentile_no``, with the estimate and non-null count.
    """
    fractions_sql = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    # Use half the allowed error to leave room for the error added by merging per-task sketches.
    estimates_sql = (
        f"percentile_approx(value, array({fractions_sql}), {ceil(2 / rank_error)})"
    )
    sketches_df = (
        unpivot_to_series(df, columns)
        .groupBy(*aliased_exprs(measure="series"))
        .agg(*aliased_exprs(value_count="count(value)", estimates=estimates_sql))
    )
    requested_df = create_local_df(
        df.sparkSession,
        (
            (name, *indexed_percentile)
            for name in columns
            for indexed_percentile in enumerate(percentiles)
        ),
        "measure string, place int, percentile_no int",
    )
    return requested_df.join(sketches_df, "measure", "left").selectExpr(
        "measure",
        "percentile_no",
        "coalesce(value_count, 0) AS value_count",
        "estimates[place] AS estimate",
    )


def order_statistics(
    rows: DataFrame,
    get_positions: Callable[[str, SeriesStats], Iterable[int]],
    rank_error: float = 0.0,
) -> defaultdict[str, SeriesStats]:
    """Find the cut points at the requested sort positions of each series, without sorting it.

    Args:
        rows: A ``series`` name, a numeric ``value`` and
            optionally an integer ``tie`` that orders equal values. Scanned once per pass.
        get_positions: Returns the zero-based target positions, given a series' name and counts.
        rank_error: Allows stopping early at a cut point that overshoots its target position by
            at most this fraction of the series size.
    """
    if "tie" not in rows.columns:
        rows = rows.withColumn("tie", expr("0L"))
    stats_by_series = defaultdict(SeriesStats)
    pending_shards = [(0, 1)]
    while pending_shards:
        shard, num_shards = pending_shards.pop()
        try:
            shard_df = (
                rows
                if num_shards == 1
                else rows.filter(f"pmod(xxhash64(series), {num_shards}) = {shard}")
            )
            stats_by_series |= _search_order_statistics(
                shard_df, get_positions, rank_error
            )
        except _TooManyBucketsError:
            # Too many series for one histogram: split the shard in two and retry each half.
            pending_shards += [
                (shard, 2 * num_shards),
                (shard + num_shards, 2 * num_shards),
            ]
    return stats_by_series


def _search_order_statistics(
    rows: DataFrame,
    get_positions: Callable[[str, SeriesStats], Iterable[int]],
    rank_error: float,
) -> dict[str, SeriesStats]:
    stats_by_series, searches = {}, []
    for name, buckets in _collect_histograms(
        rows, "series", _INITIAL_BUCKET_SQL
    ).items():
        non_null_buckets = [bucket for bucket in buckets if bucket.low is not None]
        count = sum(bucket.size for bucket in non_null_buckets)
        stats_by_series[name] = SeriesStats(
            count, sum(bucket.size for bucket in buckets) - count
        )
        if count:
            searches.append(
                _RankSearch(
                    name,
                    0,
                    non_null_buckets,
                    list(get_positions(name, stats_by_series[name])),
                )
            )
    while True:
        unresolved = [
            subsearch
            for search in searches
            for subsearch in _resolve_positions(
                search, stats_by_series[search.series], rank_error
            )
        ]
        if not unresolved:
            return stats_by_series
        searches = _refine_buckets(rows, unresolved)


def cut_points_type(value_type: str) -> str:
    """Return the SQL type of an array of cut points."""
    return f"array<struct<value: {value_type}, tie: bigint>>"


def cut_points_literal(cuts: Iterable[CutPoint], value_type: str) -> Column:
    """Return the cut points as a literal column for use with :func:`bucket_index_sql`."""
    return typed_literal([cut._asdict() for cut in cuts], cut_points_type(value_type))


def bucket_index_sql(
    cuts_col: str, num_cuts: int, value_sql: str, tie_sql: str = "0"
) -> str:
    """Build SQL counting how many of the first ``num_cuts`` cuts in ``cuts_col`` a row exceeds."""
    cut_exprs = (f"get({cuts_col}, {index})" for index in range(num_cuts))
    comparisons = (
        f"int({value_sql} > {cut}.value OR ({value_sql} = {cut}.value AND {tie_sql} > {cut}.tie))"
        for cut in cut_exprs
    )
    return f"({' + '.join(comparisons)})"


def require_distinct_edges(edges: Sequence[float | None], measure: str) -> None:
    """Raise ValueError on duplicate bin edges. A measure with no values has no edges and passes."""
    if None not in edges and len(set(edges)) < len(edges):
        raise ValueError(
            f"Cannot split {measure} into {len(edges) - 1} bins: the bin edges {list(edges)}"
            " are not all different, because too many customers share a value."
        )


def _resolve_positions(
    search: _RankSearch, stats: SeriesStats, rank_error: float
) -> list[_RankSearch]:
    """Record resolved positions in ``stats`` and return one search per unresolved bucket."""
    buckets = sorted(search.cells)
    offsets = list(
        accumulate((bucket.size for bucket in buckets), initial=search.start)
    )
    unresolved = defaultdict(list)
    for position in search.positions:
        index = bisect_right(offsets, position) - 1
        bucket, rows_after = buckets[index], offsets[index + 1] - 1 - position
        has_constant_tie = bucket.low_tie == bucket.high_tie
        if has_constant_tie and (
            position == offsets[index] or bucket.low == bucket.high
        ):
            stats.cuts[position] = CutPoint(bucket.low, bucket.low_tie)
        elif rows_after <= rank_error * stats.count:
            stats.cuts[position] = CutPoint(bucket.high, bucket.high_tie)
        else:
            unresolved[index].append(position)
    return [
        _RankSearch(search.series, offsets[index], [buckets[index]], positions)
        for index, positions in unresolved.items()
    ]


def _refine_buckets(rows: DataFrame, searches: list[_RankSearch]) -> list[_RankSearch]:
    """Replace each search's unresolved bucket with a finer histogram, in a single pass."""
    num_splits = max(4, min(CELLS_PER_SPLIT, MAX_BUCKETS_PER_PASS // len(searches)))
    buckets_by_series = defaultdict(list)
    for search_id, (name, _, (bucket,), _) in enumerate(searches):
        tie_width = (bucket.high_tie - bucket.low_tie) // num_splits + 1
        buckets_by_series[name].append(
            {"search": search_id, "tie_width": tie_width, **bucket._asdict()}
        )
    value_type = dict(rows.dtypes)["value"]
    bucket_map = typed_literal(
        buckets_by_series,
        f"map<string, array<struct<search: int, tie_width: bigint, low: {value_type}, low_tie: bigint,"
        f" high: {value_type}, high_tie: bigint, size: bigint>>>",
    )
    candidates_df = rows.select(
        "value", "tie", inline(try_element_at(bucket_map, "series"))
    ).filter("value BETWEEN low AND high AND tie BETWEEN low_tie AND high_tie")
    histograms = _collect_histograms(
        candidates_df,
        "search",
        f"IF(low < high, floor((value - low) / (high - low) * {num_splits}), tie DIV tie_width)",
        f"IF(size <= {num_splits}, value, NULL)",
        f"IF(size <= {num_splits}, tie, NULL)",
    )
    return [
        search._replace(cells=histograms[search_id])
        for search_id, search in enumerate(searches)
    ]


def _collect_histograms(
    rows: DataFrame, group_col: str, *bucket_exprs: str
) -> dict[str | int, list[_Bucket]]:
    aggregates = aliased_exprs(
        low="min(value)",
        low_tie="min(tie)",
        high="max(value)",
        high_tie="max(tie)",
        size="count(*)",
    )
    buckets_df = rows.groupBy(group_col, *map(expr, bucket_exprs)).agg(*aggregates)
    arrow_table = (
        buckets_df.selectExpr(group_col, *_Bucket._fields)
        .limit(MAX_COLLECTED_CELLS + 1)
        .toArrow()
    )
    if len(arrow_table) > MAX_COLLECTED_CELLS:
        raise _TooManyBucketsError
    histograms = defaultdict(list)
    for group_key, *bucket_fields in zip(*arrow_table.to_pydict().values()):
        histograms[group_key].append(_Bucket(*bucket_fields))
    return histograms
