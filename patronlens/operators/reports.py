"""Reports on any labelling of customers: RFM segments, value tiers or clusters.

Customers without a label are left out. Windows without a partition appear only on top of an
aggregate, where they see one row per label.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, count_if

from patronlens.functions.expressions import (
    aliased_exprs,
    quote_identifier,
    round_two_decimals_sql,
)
from patronlens.functions.labels import NOISE_LABEL, cluster_name, scatter_hover_text
from patronlens.operators.quantiles import (
    QUARTILES,
    unpivot_to_series,
    series_quantiles,
)
from patronlens.schema import CHANNEL_COLUMNS, SPEND_COLUMNS, to_ddl
from patronlens.sources.tables import create_local_df

PROFILE_MEASURES = (
    "income",
    "total_spending",
    *SPEND_COLUMNS,
    "total_purchases",
    *CHANNEL_COLUMNS,
    "campaign_acceptances",
    "recency",
    "engagement_score",
    "total_children",
)
KEY_MEASURES = ("income", "total_spending", "recency", "campaign_acceptances")
SCATTER_MEASURES = ("income", "total_spending", "recency")


def filter_segment(table: DataFrame, label: str, value: str | int) -> DataFrame:
    """The members of one segment or cluster."""
    return table.filter(col(label) == value)


def distinct_labels(table: DataFrame, label: str) -> DataFrame:
    """The labels that occur."""
    return table.select(label).dropna().distinct()


def label_counts(table: DataFrame, label: str, ascending: bool = False) -> DataFrame:
    """Customers per label, sorted by size, with ``size_rank`` 1 for the largest."""
    rank = f"row_number() OVER (ORDER BY customers DESC, {quote_identifier(label)})"
    ranked = summarise_by_label(table, label, {}).select(
        "*", *aliased_exprs(size_rank=rank)
    )
    return ranked.orderBy("size_rank", ascending=not ascending)


def group_quantiles(
    table: DataFrame,
    label: str,
    columns: Sequence[str],
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """Exact quantiles, named by the keys of ``fractions``, per ``label`` and ``metric``.

    The result is held in the plan: it is meant for a labelling, not for a key of many values.
    """
    values = unpivot_to_series(table.dropna(subset=label), columns, [label])
    series = values.withColumn(
        "series", concat_ws("\0", "series", col(label).cast("string"))
    )
    found = series_quantiles(series, list(fractions.values()))
    rows = ((*name.split("\0", 1), *figures) for name, figures in found.items())
    schema = to_ddl(
        {"metric": "string", label: "string", **dict.fromkeys(fractions, "double")}
    )
    as_text = create_local_df(table.sparkSession, rows, schema)
    return as_text.withColumn(label, col(label).cast(table.schema[label].dataType))


def group_medians(table: DataFrame, label: str, column: str, name: str) -> DataFrame:
    """Each label with the exact median of ``column`` under ``name``."""
    return group_quantiles(table, label, [column], {name: Fraction(1, 2)}).drop(
        "metric"
    )


def group_means(table: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Per label, its ``customers`` and the unrounded ``<column>_mean`` of each column."""
    means = {f"{name}_mean": f"avg({quote_identifier(name)})" for name in columns}
    return (
        table.dropna(subset=label)
        .groupBy(label)
        .agg(*aliased_exprs(customers="count(*)", **means))
    )


def summarise_by_label(
    table: DataFrame, label: str, statistics: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Per label, its ``customers`` and a ``<column>_<statistic>`` for each one asked for.

    Statistics are ``mean``, ``median``, ``std``, ``min`` and ``max``. Doubles get two decimals.
    """
    asked = {
        f"{c}_{kind}": (c, kind) for c, kinds in statistics.items() for kind in kinds
    }
    direct = {
        name: f"{kind}({quote_identifier(c)})"
        for name, (c, kind) in asked.items()
        if kind != "median"
    }
    summary = (
        table.dropna(subset=label)
        .groupBy(label)
        .agg(*aliased_exprs(customers="count(*)", **direct))
    )
    for name, (column, kind) in asked.items():
        if kind == "median":
            summary = summary.join(group_medians(table, label, column, name), label)
    doubles = {name for name, kind in summary.dtypes if kind == "double"}
    shown = {
        name: (
            round_two_decimals_sql(quote_identifier(name))
            if name in doubles
            else quote_identifier(name)
        )
        for name in asked
    }
    return summary.select(label, "customers", *aliased_exprs(**shown))


def cluster_profile(
    table: DataFrame, label: str, columns: Sequence[str] = PROFILE_MEASURES
) -> DataFrame:
    """Each group's size, its ``percent`` of the labelled customers and its means."""
    percent = aliased_exprs(percent="100 * customers / sum(customers) OVER ()")
    means = (f"{name}_mean" for name in columns)
    return group_means(table, label, columns).select(
        label, "customers", *percent, *means
    )


def cluster_distribution(table: DataFrame, cluster: str) -> DataFrame:
    """Size and share of each cluster number, with the counts of clusters and of noise points."""
    is_noise = f"{quote_identifier(cluster)} = {NOISE_LABEL}"
    return cluster_profile(table, cluster, ()).select(
        cluster,
        cluster_name(cluster).alias("label"),
        "customers",
        "percent",
        *aliased_exprs(
            cluster_count=f"int(count_if(NOT {is_noise}) OVER ())",
            noise_count=f"sum(IF({is_noise}, customers, 0)) OVER ()",
        ),
    )


def box_stats(table: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Box plot figures per label and ``metric``: quartiles, whiskers and the outlier count.

    A whisker is the furthest value within 1.5 interquartile ranges of the box.
    """
    quartiles = group_quantiles(
        table, label, columns, dict(zip(("p25", "p50", "p75"), QUARTILES))
    )
    inside = "value BETWEEN p25 - 1.5D * (p75 - p25) AND p75 + 1.5D * (p75 - p25)"
    return (
        unpivot_to_series(table, columns, [label])
        .withColumnRenamed("series", "metric")
        .join(broadcast(quartiles), [label, "metric"])
        .groupBy(label, "metric")
        .agg(
            *aliased_exprs(
                customers="count(*)",
                p25="first(p25)",
                p50="first(p50)",
                p75="first(p75)",
                lower_whisker=f"min(value) FILTER (WHERE {inside})",
                upper_whisker=f"max(value) FILTER (WHERE {inside})",
                outliers=f"count_if(NOT ({inside}))",
            )
        )
    )


def join_segments(left: DataFrame, right: DataFrame, on: str = "id") -> DataFrame:
    """Put two separately stored labellings side by side, for the customers that are in both."""
    return left.join(right, on)


def segment_overlap(table: DataFrame, first: str, second: str) -> DataFrame:
    """Customers per pair of labels that occurs, and their share of either label."""
    counts = table.dropna(subset=[first, second]).groupBy(first, second)
    shares = {
        f"share_of_{name}": f"customers / sum(customers) OVER (PARTITION BY {quote_identifier(name)})"
        for name in (first, second)
    }
    return counts.agg(*aliased_exprs(customers="count(*)")).select(
        "*", *aliased_exprs(**shares)
    )


def segment_crosstab(
    table: DataFrame, rows: str, columns: str, values: Sequence[str]
) -> DataFrame:
    """Customers per label in ``rows``, with a snake-case column for each of the ``values``."""
    cells = (
        count_if(col(columns) == value).alias(value.lower().replace(" ", "_"))
        for value in values
    )
    return table.dropna(subset=[rows, columns]).groupBy(rows).agg(*cells)


def scatter_points(
    table: DataFrame, cluster: str, with_noise: bool = False
) -> DataFrame:
    """Income, spend, recency, cluster and hover ``caption`` of every customer."""
    caption = scatter_hover_text(cluster, with_noise).alias("caption")
    return table.select("id", *SCATTER_MEASURES, cluster, caption)
