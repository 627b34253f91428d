"""Spatial partitioning: multidimensional range partitioning with sampled boundaries.

Points are shuffled into regions of roughly equal row count, so dense areas get small regions and
skew is avoided. Each region is first processed locally, where the task splits it into ``tiles``.
Only the points that may affect other regions are then replicated to the regions whose bounding
boxes are nearby.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patronlens.clustering.blocks import (
    Block,
    collect_block,
    concat_blocks,
    map_blocks,
    group_sorted_blocks,
    take,
)
from patronlens.clustering.distances import (
    chunk_slices,
    squared_box_distance,
    squared_gap_to_box,
)
from patronlens.clustering.points import Points
from patronlens.clustering.tiles import find_best_split
from patronlens.schema import TableSchema
from patronlens.sources.workspace import materialize

# Use the largest regions that still give every core one: fewer boundaries mean less replication.
MIN_REGION_ROWS, REGION_ROWS = 4096, 131_072
# Bounds the sample, the boundaries and the boxes that are collected and sent to every task. Beyond
# REGION_ROWS * MAX_REGIONS points a region holds more tiles, and the work per point stays the same.
MAX_REGIONS = 65_536
# With few regions, the minimum sample size gives each more samples, which improves their balance.
SAMPLE_PER_REGION, LEAST_SAMPLE = 24, 4096

BOX_SCHEMA: TableSchema = {
    "region": "bigint",
    "low": "array<double>",
    "high": "array<double>",
}


@dataclass(frozen=True)
class Regions:
    """Rows with a ``region`` id below ``count``; a region's rows share one partition."""

    rows: DataFrame
    count: int

    @classmethod
    def grouped(
        cls, rows: DataFrame, num_regions: int, *sort_columns: str
    ) -> "Regions":
        """Repartition and sort rows by their ``region``, distributing the regions round-robin."""
        num_partitions = min(num_regions, MAX_REGIONS)
        partitioned_df = rows.repartitionById(
            num_partitions, expr(f"int(region % {num_partitions})")
        )
        return cls(
            partitioned_df.sortWithinPartitions("region", *sort_columns), num_regions
        )

    @classmethod
    def by_location(
        cls,
        points: Points,
        column: str = "point",
        seed: int = 0,
        rows_per_region: int | None = None,
    ) -> "Regions":
        """Partition points into regions by their coordinates in ``column``; assumes few duplicates."""
        num_regions = min(
            MAX_REGIONS,
            ceil(points.count / (rows_per_region or target_region_rows(points))),
        )
        if num_regions <= 1:
            return cls.grouped(points.rows.withColumn("region", expr("0L")), 1)
        sample = points.sample(
            max(num_regions * SAMPLE_PER_REGION, LEAST_SAMPLE), seed, column
        )
        tree = _build_partition_tree(sample, num_regions)
        assigned_df = map_blocks(
            points.rows,
            lambda blocks: (
                {**block, "region": _assign_regions(tree, block[column])}
                for block in blocks
            ),
            {**dict(points.rows.dtypes), "region": "bigint"},
        )
        return cls.grouped(assigned_df, int(tree["region"].max()) + 1)

    @property
    def layout(self) -> TableSchema:
        """The schema of the rows."""
        return dict(self.rows.dtypes)

    def stored(self) -> "Regions":
        """Return the same regions with their rows materialized."""
        return replace(self, rows=materialize(self.rows))

    def map(
        self, func: Callable[[Block], Iterable[Block]], layout: TableSchema
    ) -> DataFrame:
        """Apply ``func`` to each whole region, without a shuffle. ``layout`` is the output schema."""

        def process_partition(blocks: Iterator[Block]) -> Iterator[Block]:
            for _, region_blocks in group_sorted_blocks(blocks, "region"):
                yield from func(concat_blocks(region_blocks))

        return map_blocks(self.rows, process_partition, layout)

    def with_column(
        self, name: str, kind: str, func: Callable[[Block], np.ndarray]
    ) -> "Regions":
        """Add a column of SQL type ``kind``, computed by ``func`` per region, and materialize."""
        schema = {**self.layout, name: kind}
        df = self.map(lambda region: [{**region, name: func(region)}], schema)
        return replace(self, rows=df).stored()

    def boxes(
        self, func: Callable[[Block], Iterable[Block]], **extra_columns: str
    ) -> Block:
        """Collect the few rows ``func`` returns per region: ``BOX_SCHEMA`` plus ``extra_columns``."""
        return collect_block(self.map(func, {**BOX_SCHEMA, **extra_columns}))

    def host(
        self,
        replicas_df: DataFrame,
        func: Callable[[Block, Iterator[Block]], Iterable[Block]],
        layout: TableSchema,
    ) -> DataFrame:
        """Cogroup each region with the rows replicated to it, and apply ``func`` to both.

        ``replicas_df`` must have the same schema as the regions. Replicas are streamed, so a task's
        memory use does not depend on how many a region receives.
        """

        def process_partition(blocks: Iterator[Block]) -> Iterator[Block]:
            for _, region_blocks in group_sorted_blocks(blocks, "region"):
                groups = group_sorted_blocks(region_blocks, "_visiting")
                is_replica, local_blocks = next(groups)
                if not is_replica:
                    yield from func(
                        concat_blocks(local_blocks),
                        (block for _, replicas in groups for block in replicas),
                    )

        combined_df = self.rows.selectExpr("*", "false AS _visiting").unionByName(
            replicas_df.selectExpr("*", "true AS _visiting")
        )
        return map_blocks(
            self.grouped(combined_df, self.count, "_visiting").rows,
            process_partition,
            layout,
        )


def target_region_rows(points: Points) -> int:
    """Return the target number of rows per region."""
    parallelism = points.rows.sparkSession.sparkContext.defaultParallelism
    return min(REGION_ROWS, max(MIN_REGION_ROWS, ceil(points.count / parallelism)))


def compute_bounding_box(block: Block) -> dict[str, np.ndarray]:
    """Return the bounding box of rows from a single region, as ``BOX_SCHEMA`` values."""
    points = block["point"]
    return {
        "region": block["region"][0],
        "low": points.min(axis=0),
        "high": points.max(axis=0),
    }


def squared_distance_to_boxes(block: Block, boxes: Block) -> np.ndarray:
    """Return a lower bound on the squared distance from any row of the block to each box."""
    block_box = compute_bounding_box(block)
    return squared_box_distance(
        block_box["low"], block_box["high"], boxes["low"], boxes["high"]
    )


def visits(
    block: Block, boxes: Block, predicate: Callable[[np.ndarray, Block], np.ndarray]
) -> Iterator[Block]:
    """Replicate rows to the regions of selected boxes, setting ``region`` to the target region.

    ``predicate`` receives the squared distances from all rows to a chunk of boxes, and that chunk.
    It returns a boolean mask of the (row, box) pairs to emit.
    """
    coords = np.ascontiguousarray(block["point"].T)
    for chunk in chunk_slices(len(boxes["region"]), coords.size):
        targets = take(boxes, chunk)
        sq_distances = [
            squared_gap_to_box(coords, *box)
            for box in zip(targets["low"], targets["high"])
        ]
        row_indices, box_indices = np.nonzero(
            predicate(np.column_stack(sq_distances), targets)
        )
        yield {**take(block, row_indices), "region": targets["region"][box_indices]}


def _build_partition_tree(sample: np.ndarray, num_regions: int) -> Block:
    """Build a k-d tree by splitting the sample until each leaf represents one region.

    The largest regions get the lowest ids, so that the longest tasks start first.
    """
    subsets, nodes, leaf_sizes = [sample], [], {}
    target_size = len(sample) / num_regions
    for node, subset in enumerate(subsets):
        split = (
            find_best_split(subset, target_size / 2)
            if len(subset) > target_size * 4 / 3
            else None
        )
        if split is None:
            nodes.append((0, np.inf, node))
            leaf_sizes[node] = len(subset)
        else:
            axis, threshold = split
            nodes.append((axis, threshold, len(subsets)))
            above = subset[:, axis] > threshold
            subsets += [subset[~above], subset[above]]
        subsets[node] = None
    region_ids = np.full(len(nodes), -1)
    region_ids[sorted(leaf_sizes, key=leaf_sizes.get, reverse=True)] = np.arange(
        len(leaf_sizes)
    )
    return dict(
        zip(("axis", "threshold", "next"), map(np.array, zip(*nodes))),
        region=region_ids,
    )


def _assign_regions(tree: Block, points: np.ndarray) -> np.ndarray:
    node = np.zeros(len(points), dtype=np.int64)
    rows = np.arange(len(points))
    while (tree["region"][node] < 0).any():
        node = tree["next"][node] + (
            points[rows, tree["axis"][node]] > tree["threshold"][node]
        )
    return tree["region"][node]
