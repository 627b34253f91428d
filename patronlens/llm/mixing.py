"""Mix data sources to target weights using Pareto order sampling (Rosén, 1997).

Each document is assigned an expected number of copies. The integer part is guaranteed. The
fractional part is the inclusion probability of one extra copy in a fixed-size sample: documents are
ranked by random odds divided by inclusion odds, then selected until their source reaches its target.

Only sizes and ranks are shuffled. Documents are compared with a per-source rank cutoff, which
avoids shuffling their text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from patronlens.functions.expressions import typed_literal, unique_column_name
from patronlens.llm.columns import bind_once, hash_uniform, with_lookup, word_count
from patronlens.operators.joins import lookup_join
from patronlens.operators.ranking import with_row_number, with_running_totals
from patronlens.sources.tables import create_local_df
from patronlens.sources.workspace import materialize


def prefer_substance(size: Column) -> Column:
    """Return a priority that grows with log2(size), so short documents are repeated least."""
    return length(F.bin(size))


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get 0; or a sequence
            of weights assigned round-robin to the sources in code point order, nulls last.
        share: The size of the mix as a multiple of the total input size.
        max_copies: The maximum number of copies per document. A source that would need more is
            capped, and its shortfall is redistributed to the other sources by weight.
        priority: A function that maps a document's size, or any of its columns, to a positive
            number. Within a source, expected copies are proportional to it, up to ``max_copies``.
            Results that are not positive and finite default to 1.
        seed: The random seed for sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    priority: Callable[[Column], Column] = prefer_substance
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "A recipe needs weights, nothing negative and room for one copy."
            )


def allocate_copies(
    documents: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    source_col: str = "source",
    key_col: str = "doc_id",
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the number of sampled ``copies``.

    ``size`` defaults to the word count of ``text``; pass a constant 1 to mix by document count.
    Each source deviates from its target by at most half a document. Null is treated as a regular
    source. Zero-size documents, such as those with null or empty text, get no copies. Duplicate
    rows are all counted and share one random draw, so they are selected or skipped together. The
    result is independent of row order and partitioning.
    """

    def build_output(unit: Column, plan: Column) -> Column:
        return struct(
            unit["size"].alias("size"),
            plan["source_size"].alias("source_size"),
            plan["target"].alias("target"),
            _compute_copy_count(unit, plan, config).alias("copies"),
        )

    return _with_sampling_plan(
        documents,
        config,
        _build_sampling_unit(config, size, source_col, key_col),
        build_output,
    )


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    source_col: str = "source",
    key_col: str = "doc_id",
) -> DataFrame:
    """Return each input row, unchanged, once per copy that ``allocate_copies`` assigns to it."""
    copies_col = unique_column_name("_copies", documents)

    def build_output(unit: Column, plan: Column) -> Column:
        return struct(_compute_copy_count(unit, plan, config).alias(copies_col))

    allocated = _with_sampling_plan(
        documents,
        config,
        _build_sampling_unit(config, size, source_col, key_col),
        build_output,
    )
    return allocated.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col)))
    ).drop(copies_col)


def _build_sampling_unit(
    config: MixConfig, size: Column | None, source_col: str, key_col: str
) -> Column:
    """Build a struct of a document's source, size, priority and random draw."""

    def build_struct(doc_size: Column) -> Column:
        priority = config.priority(doc_size).cast("double")
        is_valid = (priority > 0) & (priority < float("inf"))
        return struct(
            col(source_col).cast("string").alias("source"),
            doc_size.alias("size"),
            when(is_valid, priority).otherwise(1.0).alias("priority"),
            hash_uniform(lit(config.seed), col(key_col), doc_size).alias("draw"),
        )

    doc_size = word_count("text") if size is None else size.cast("bigint")
    return bind_once(greatest(doc_size, lit(0)), build_struct)


def _with_sampling_plan(
    documents: DataFrame,
    config: MixConfig,
    unit: Column,
    build_output: Callable[[Column, Column], Column],
) -> DataFrame:
    units = materialize(documents.select(unit.alias("unit")).select("unit.*"))
    source_sizes = materialize(
        units.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    num_sources = source_sizes.count()

    def join_on_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
        return lookup_join(df, lookup, ["source"], at_most=num_sources)

    targets = materialize(
        _compute_source_targets(
            _with_source_weights(source_sizes, config, num_sources), config
        )
    )
    units = units.filter("size > 0")
    priority_groups = units.groupBy("source", "priority").agg(
        F.sum("size").alias("size")
    )
    buckets = join_on_source(priority_groups, targets).select(
        "source",
        (col("size") * config.max_copies).alias("capacity"),
        (col("size") * col("priority")).alias("weight"),
        (col("source_size") * config.max_copies - col("target")).alias("spare"),
    )
    levels = materialize(
        join_on_source(targets, _compute_water_filling_level(buckets, ["source"]))
    )
    plans = join_on_source(
        levels,
        _compute_rank_cutoffs(join_on_source(units, levels), config, join_on_source),
    )

    unit_col = unique_column_name("_unit", documents)
    return with_lookup(
        documents.withColumn(unit_col, unit),
        col(unit_col)["source"],
        plans.select("source", struct("source_size", "target", "level", "cutoff")),
        lambda plan: build_output(col(unit_col), plan),
    ).drop(unit_col)


def _with_source_weights(
    source_sizes: DataFrame, config: MixConfig, num_sources: int
) -> DataFrame:
    if isinstance(config.weights, Mapping):
        rows = [(name, float(weight)) for name, weight in config.weights.items()]
        weights_df = create_local_df(
            source_sizes.sparkSession, rows, "source string, weight double"
        )
        return lookup_join(
            source_sizes, weights_df, ["source"], at_most=len(rows)
        ).fillna({"weight": 0.0})
    weight_index = (col("place") - 1) % len(config.weights)
    numbered = with_row_number(
        source_sizes, [asc_nulls_last("source")], "place", at_most=num_sources
    )
    return numbered.withColumn(
        "weight", typed_literal(list(config.weights), "array<double>")[weight_index]
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    capacity = when(
        col("weight") > 0, col("source_size") * config.max_copies
    ).otherwise(0)
    sources = materialize(sources.withColumn("capacity", capacity))
    spare_capacity = sources.agg(
        F.sum("capacity") - F.sum("source_size") * config.share
    ).first()[0]
    buckets = sources.filter("capacity > 0").withColumn(
        "spare", lit(spare_capacity or 0.0)
    )
    level = _compute_water_filling_level(buckets, []).first()["level"] or 0.0
    target = least(col("capacity").cast("double"), col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def _compute_water_filling_level(
    buckets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Find each group's ``level`` where min(capacity, weight x level) leaves ``spare`` unused.

    The unsaturated buckets are those with the highest capacity-to-weight ratio. Assuming the wrong
    number of them gives a lower level, so the maximum is the solution and no iteration is needed.
    """
    totals = {"open_capacity": col("capacity"), "open_weight": col("weight")}
    with_ratio = buckets.withColumn("depth", col("capacity") / col("weight"))
    cumulative = with_running_totals(with_ratio, [desc("depth")], totals, group_cols)
    return cumulative.groupBy(*group_cols).agg(
        expr("max((open_capacity - spare) / open_weight) AS level")
    )


def _compute_rank_cutoffs(
    units: DataFrame,
    config: MixConfig,
    join_on_source: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Find each source's rank cutoff whose sample best matches the target left after base copies."""
    base_copies, rank = _base_copies_and_rank(
        struct("priority", "draw"), col("level"), config
    )
    remaining_target = first("target") - F.sum(base_copies * col("size"))
    ranked = units.select("source", "size", rank.alias("rank")).dropna(subset="rank")
    cumulative = with_running_totals(
        ranked, ["rank"], {"so_far": col("size")}, ["source"]
    )
    candidates = join_on_source(
        cumulative, units.groupBy("source").agg(remaining_target.alias("wanted"))
    )
    selected = candidates.filter("so_far - size / 2 < wanted")
    return selected.groupBy("source").agg(F.max("rank").alias("cutoff"))


def _base_copies_and_rank(
    unit: Column, level: Column, config: MixConfig
) -> tuple[Column, Column]:
    """Return a document's guaranteed copies and its rank for an extra copy (null if ineligible)."""
    expected_copies = least(
        coalesce(level, lit(0.0)) * unit["priority"], lit(config.max_copies)
    )
    probability = expected_copies - floor(expected_copies)
    random_odds = unit["draw"] / (1 - unit["draw"])
    inclusion_odds = probability / (1 - probability)
    return floor(expected_copies), try_divide(random_odds, inclusion_odds)


def _compute_copy_count(unit: Column, plan: Column, config: MixConfig) -> Column:
    base_copies, rank = _base_copies_and_rank(unit, plan["level"], config)
    extra_copy = when(rank <= plan["cutoff"], 1).otherwise(0)
    return when(unit["size"] > 0, base_copies + extra_copy).otherwise(0).cast("int")
