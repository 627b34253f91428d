"""Recency, frequency and monetary (RFM) scores from 1 to 5, and the segments derived from them.

Recency is scored by the quintile of its value, so equal values get the same score. Frequency and
spend are scored by the quintile of their rank, with ties broken by ascending id. In both cases a
score depends only on how many of four cut points a customer exceeds, so scoring needs no
per-customer rank: the cut points are computed first and scoring is then a plain projection.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    concat,
    explode,
    expr,
    posexplode,
)

from patronlens.functions import labels, measures
from patronlens.functions.expressions import (
    with_columns_evaluated_once,
    typed_literal,
    aliased_exprs,
)
from patronlens.operators.joins import null_safe_join, lookup_join
from patronlens.operators.quantiles import (
    CutPoint,
    SeriesStats,
    cut_points_literal,
    bucket_index_sql,
    cut_points_type,
    even_fractions,
    order_statistics,
    quantile_positions,
    require_distinct_edges,
)
from patronlens.operators.ranking import with_row_number
from patronlens.operators.reports import summarise_by_label
from patronlens.schema import CHANNEL_COLUMNS, SPEND_COLUMNS
from patronlens.sources.tables import create_local_df

METRICS = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")
RFM_COLUMNS = ("id", *METRICS, *SCORES, "rfm_score", "segment")
NUM_SCORE_BINS = 5
MAX_HISTOGRAM_GROUPS = 200

# Recency does not break ties by id, so equal values stay on the same side of a cut point.
_TIE_BREAKER_SQL = "IF(series = 'recency', 0L, id) AS tie"


def with_metrics(customers: DataFrame) -> DataFrame:
    """Add ``frequency`` (total purchases across channels) and ``monetary`` (total spend)."""
    return customers.withColumns(
        {
            "frequency": measures.row_total(CHANNEL_COLUMNS),
            "monetary": measures.row_total(SPEND_COLUMNS),
        }
    )


def score_rfm(
    customers: DataFrame,
    strict: bool = True,
    rank_error: float = 0.0,
    rules: Sequence[labels.SegmentRule] = labels.SEGMENT_RULES,
) -> DataFrame:
    """Add the metrics, their scores, ``rfm_score`` and ``segment`` (null if recency is null).

    Args:
        strict: Raise if recency has duplicate quintile edges, which would leave scores unused.
        rank_error: Allowed cut point error as a fraction of the customer count, to save passes.
    """
    edge_fractions = even_fractions(NUM_SCORE_BINS)

    def get_positions(metric: str, stats: SeriesStats) -> Sequence[int]:
        if strict and metric == "recency":
            return list(quantile_positions(stats.count, edge_fractions))
        return _cut_positions(stats.count)

    metrics_df = with_metrics(customers)
    series_df = _unpivot_metrics(metrics_df)
    stats_by_metric = order_statistics(series_df, get_positions, rank_error)
    if strict:
        require_distinct_edges(
            [
                stats_by_metric["recency"].quantile(fraction)
                for fraction in edge_fractions
            ],
            "recency",
        )
    value_type = dict(series_df.dtypes)["value"]
    cut_exprs = {
        f"_{metric}_cuts": cut_points_literal(
            _cuts(stats_by_metric[metric]), value_type
        )
        for metric in METRICS
    }
    return _with_scores(metrics_df.withColumns(cut_exprs), rules)


def score_rfm_by_group(
    customers: DataFrame,
    group_col: str,
    rules: Sequence[labels.SegmentRule] = labels.SEGMENT_RULES,
) -> DataFrame:
    """Score customers within each group. Nulls form one group, and duplicate edges are allowed."""
    metrics_df = with_metrics(customers)
    series_df = _unpivot_metrics(metrics_df, group_col)
    groups = (
        metrics_df.select(group_col)
        .distinct()
        .limit(MAX_HISTOGRAM_GROUPS + 1)
        .collect()
    )
    if len(groups) <= MAX_HISTOGRAM_GROUPS:
        cuts_df = _cut_points_by_histogram(
            series_df, group_col, [row[0] for row in groups]
        )
        max_rows = len(groups)
    else:
        cuts_df = _cut_points_by_sorting(series_df, group_col)
        max_rows = None
    return _with_scores(
        lookup_join(metrics_df, cuts_df, [group_col], at_most=max_rows), rules
    )


def segment_summary(scored_df: DataFrame) -> DataFrame:
    """Return each segment's size and the mean (two decimals), min and max of each metric."""
    return summarise_by_label(
        scored_df, "segment", dict.fromkeys(METRICS, ("mean", "min", "max"))
    )


def metric_matrix(scored_df: DataFrame) -> DataFrame:
    """Pivot metric means to one row per ``metric`` and one column per segment, for a heat map."""
    means_df = (
        scored_df.filter("segment IS NOT NULL")
        .groupBy("segment")
        .agg(array(*map(avg, METRICS)).alias("means"))
    )
    segment_exprs = {
        segment.lower().replace(
            " ", "_"
        ): f"get(try_element_at(by_segment, '{segment}'), pos)"
        for segment in labels.SEGMENTS
    }
    return (
        means_df.agg(
            *aliased_exprs(
                by_segment="map_from_entries(collect_list(struct(segment, means)))"
            )
        )
        .select("by_segment", posexplode(typed_literal(METRICS, "array<string>")))
        .select(*aliased_exprs(metric="col", **segment_exprs))
    )


def _unpivot_metrics(df: DataFrame, *keep: str) -> DataFrame:
    unpivoted_df = df.unpivot(["id", *keep], list(METRICS), "series", "value")
    return unpivoted_df.select(*keep, "series", "value", expr(_TIE_BREAKER_SQL))


def _cut_positions(count: int) -> list[int]:
    """Return the last zero-based position of each quintile except the highest."""
    return [
        (count - 1) * quintile // NUM_SCORE_BINS
        for quintile in range(1, NUM_SCORE_BINS)
    ]


def _cuts(stats: SeriesStats) -> list[CutPoint]:
    return (
        [stats.cuts[position] for position in _cut_positions(stats.count)]
        if stats.count
        else []
    )


def _cut_points_by_histogram(
    rows: DataFrame, group_col: str, groups: list
) -> DataFrame:
    """Compute cut points for a small number of groups of any size, without shuffling their rows."""
    spark = rows.sparkSession
    dtypes = dict(rows.dtypes)
    group_ddl = f"`{group_col}` {dtypes[group_col]}"
    group_ids_df = broadcast(
        create_local_df(spark, enumerate(groups), f"_number int, {group_ddl}")
    )
    indexed_df = null_safe_join(rows, group_ids_df, [group_col], "inner")
    stats_by_series = order_statistics(
        indexed_df.withColumn("series", concat("series", "_number")),
        lambda _, stats: _cut_positions(stats.count),
    )
    cut_rows = (
        (
            group,
            *(
                [cut._asdict() for cut in _cuts(stats_by_series[f"{m}{group_id}"])]
                for m in METRICS
            ),
        )
        for group_id, group in enumerate(groups)
    )
    cut_ddls = (
        f"_{metric}_cuts {cut_points_type(dtypes['value'])}" for metric in METRICS
    )
    return create_local_df(spark, cut_rows, ", ".join([group_ddl, *cut_ddls]))


def _cut_points_by_sorting(rows: DataFrame, group_col: str) -> DataFrame:
    """Compute cut points for any number of groups using a range-partitioned ranking."""
    values_df = rows.filter("value IS NOT NULL")
    positions_sql = f"transform(sequence(1, {NUM_SCORE_BINS - 1}), grade -> (count - 1) * grade DIV {NUM_SCORE_BINS} + 1)"
    positions_df = (
        values_df.groupBy(group_col, "series")
        .count()
        .withColumn("place", explode(expr(positions_sql)))
    )
    ranked_df = with_row_number(
        values_df, ["value", "tie"], "place", by=[group_col, "series"]
    )
    cut_exprs = {
        f"_{metric}_cuts": f"collect_list(struct(value, tie)) FILTER (WHERE series = '{metric}')"
        for metric in METRICS
    }
    cut_points_df = null_safe_join(
        ranked_df, positions_df, [group_col, "series", "place"], "inner"
    )
    return cut_points_df.groupBy(group_col).agg(*aliased_exprs(**cut_exprs))


def _with_scores(df: DataFrame, rules: Sequence[labels.SegmentRule]) -> DataFrame:
    num_cuts = NUM_SCORE_BINS - 1
    score_exprs = {
        "r_score": expr(
            f"{NUM_SCORE_BINS} - {bucket_index_sql('_recency_cuts', num_cuts, 'recency')}"
        ),
        "f_score": expr(
            f"1 + {bucket_index_sql('_frequency_cuts', num_cuts, 'frequency', 'id')}"
        ),
        "m_score": expr(
            f"1 + {bucket_index_sql('_monetary_cuts', num_cuts, 'monetary', 'id')}"
        ),
    }
    return (
        with_columns_evaluated_once(df, **score_exprs)
        .withColumns(
            {"rfm_score": labels.rfm_score(), "segment": labels.rfm_segment(rules)}
        )
        .drop(*(f"_{metric}_cuts" for metric in METRICS))
    )
