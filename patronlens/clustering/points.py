"""The materialized point set used as input to every clustering job."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, posexplode, var_pop

from patronlens.clustering.blocks import Block, collect_block, concat_blocks, take
from patronlens.functions.expressions import double, aliased_exprs, quote_identifier
from patronlens.operators.joins import lookup_join
from patronlens.operators.sampling import bernoulli_filter, inverse_weight_filter
from patronlens.schema import Z_COLUMNS
from patronlens.sources.workspace import materialize


def to_labelled_points(
    df: DataFrame, label_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select ``id``, the coordinate ``columns`` as a ``point`` array, and the labels as strings."""
    point_expr = (
        f"array({', '.join(f'double({quote_identifier(name)})' for name in columns)})"
    )
    label_exprs = {name: f"string({quote_identifier(name)})" for name in label_columns}
    return df.select(*aliased_exprs(id="bigint(id)", point=point_expr, **label_exprs))


def explode_labels(points_df: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Unpivot the label columns into ``labelling`` and ``label``, dropping null labels."""
    unpivoted_df = points_df.select("point", *label_columns).unpivot(
        "point", None, "labelling", "label"
    )
    return unpivoted_df.filter("label IS NOT NULL")


@dataclass(frozen=True)
class Points:
    """Materialized ``rows`` with a unique ``id`` and a ``point``, and their ``count``."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str] = Z_COLUMNS) -> "Points":
        """Build points from coordinate columns, which must hold finite numbers."""
        return cls.stored(to_labelled_points(df, (), columns))

    @classmethod
    def stored(cls, df: DataFrame) -> "Points":
        """Materialize, validate and count rows that already have an ``id`` and a ``point``."""
        df = materialize(df)
        is_finite = "forall(point, x -> (abs(x) < double('inf')) IS TRUE)"
        count, invalid_count = df.selectExpr(
            "count(*)", f"count_if(NOT {is_finite})"
        ).first()
        if invalid_count:
            raise ValueError(
                f"{invalid_count} points have a coordinate that is missing or not finite."
            )
        return cls(df, count)

    @cached_property
    def spread(self) -> DataFrame:
        """The rows, repartitioned if needed to have at least one partition per core."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        if self.rows.rdd.getNumPartitions() >= parallelism:
            return self.rows
        return materialize(self.rows.repartition(parallelism, "id"))

    @cached_property
    def sites(self) -> "Points":
        """The deduplicated points, each with its lowest ``id`` and its row count as ``weight``.

        Spatial partitioning cannot separate duplicates, so geometric operations run on these sites.
        """
        grouped = self.rows.groupBy("point")
        return self.stored(
            grouped.agg(F.min("id").alias("id"), F.count("*").alias("weight"))
        )

    def sample(self, size: int, seed: int, column: str = "point") -> np.ndarray:
        """Collect a deterministic sample of about ``size`` points, independent of partitioning."""
        sampled_df = self.rows.filter(bernoulli_filter(size, self.count, seed))
        return _collect_sorted_by_id(sampled_df.select("id", column))[column]

    def coreset(self, size: int, seed: int) -> Block:
        """Collect a coreset of about ``size`` points, with inverse probabilities as ``weight``.

        Half of the sampling probability is proportional to the squared distance from the mean
        (Bachem et al., 2018), so rare outliers that account for much of the variance are not missed.
        """
        by_axis = self.rows.select(posexplode("point")).groupBy("pos")
        moments = by_axis.agg(avg("col"), var_pop("col")).collect()
        sq_deviations = (
            f"pow(point[{axis}] - {double(mean)}, 2)"
            for axis, mean, _ in sorted(moments)
        )
        variance = sum(row[2] for row in moments) or 1
        scaled_sq_distance = f"({' + '.join(sq_deviations) or 0}) / {double(variance)}"
        probability = f"least(1, {double(size / max(self.count, 1))} * (1 + {scaled_sq_distance}) / 2)"
        weighted_df = self.rows.select(
            "id", "point", expr(f"1 / {probability} AS weight")
        )
        return _collect_sorted_by_id(
            weighted_df.filter(inverse_weight_filter("weight", seed))
        )

    def top_up(self, sample: Block, min_distinct: int) -> Block:
        """Pad a duplicate-heavy sample to at least ``min_distinct`` distinct points, if possible."""
        if (
            len(np.unique(sample["point"], axis=0)) >= min_distinct
            or len(sample["id"]) == self.count
        ):
            return sample
        padding_df = (
            self.sites.rows.orderBy("id")
            .limit(min_distinct)
            .withColumn("weight", lit(1.0))
        )
        return concat_blocks(
            block
            for block in (sample, _collect_sorted_by_id(padding_df))
            if len(block["id"])
        )

    def copies(self, sites_df: DataFrame) -> DataFrame:
        """Return the ``id`` of every duplicated point, joined to the extra columns of its site."""
        duplicated_df = sites_df.filter("weight > 1").drop("id", "weight")
        duplicate_count = self.count - self.sites.count
        return lookup_join(
            self.rows, duplicated_df, ["point"], "inner", duplicate_count
        ).drop("point")

    def from_sites(self, sites_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Map ``columns`` computed on the deduplicated sites back to every original ``id``."""
        duplicates_df = self.copies(sites_df.select("id", "weight", "point", *columns))
        return (
            sites_df.filter("weight = 1")
            .select("id", *columns)
            .unionByName(duplicates_df)
        )


def _collect_sorted_by_id(df: DataFrame) -> Block:
    block = collect_block(df)
    return take(block, block["id"].argsort())
