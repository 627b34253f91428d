"""Exact k-nearest-neighbour search.

The distance to the k-th neighbour within a point's own tile is an upper bound on its true
k-distance, so only the regions and tiles within that bound are searched. The denser the data, the
tighter the bound.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronlens.clustering.blocks import Block, coalesce_blocks, single_row_block, take
from patronlens.clustering.distances import nearest
from patronlens.clustering.points import Points
from patronlens.clustering.regions import (
    Regions,
    compute_bounding_box,
    squared_distance_to_boxes,
    visits,
)
from patronlens.clustering.tiles import Tiles
from patronlens.operators.ranking import with_row_number
from patronlens.sources.workspace import materialize

# Number of a tile's rows to scan first, before falling back to a full scan of the tile.
INITIAL_SCAN_ROWS = 256

_CANDIDATE_SCHEMA = {
    "id": "bigint",
    "neighbour": "bigint",
    "distance": "double",
    "copies": "bigint",
}


class NeighbourSearchResult(NamedTuple):
    """The result of a nearest-neighbour search.

    Attributes:
        sites: The distinct points, each with its ``region`` and ``k_distance``. The distance is
            null if too few neighbours were found.
        regions: The number of regions.
        nearest: ``id``, ``neighbour`` and ``distance``; at most k rows for each searched site.
    """

    sites: DataFrame
    regions: int
    nearest: DataFrame


def search_neighbours(
    sites: Points, k: int, enough: float = 0.0, limit: float = np.inf
) -> NeighbourSearchResult:
    """Find the radius around each site (distinct point) that holds ``k`` points.

    The count includes the site itself and its duplicates. The distance is exact between ``enough``
    and ``limit``. The search stops early for a site with k points within ``enough`` in its own
    tile, and prunes regions and tiles beyond ``limit``, so outside that range the distance is only
    an upper bound.
    """
    regions = Regions.by_location(sites).with_column(
        "bound", "double", partial(_k_distance_upper_bound, k=k, enough=enough)
    )
    boxes = regions.boxes(
        lambda region: [single_row_block(**compute_bounding_box(region))]
    )

    def replicate_queries(region: Block) -> Iterator[Block]:
        queries = take(region, region["bound"] > enough)
        if len(queries["id"]):
            sq_radius = np.minimum(queries["bound"], limit)[:, None] ** 2
            nearby_boxes = take(
                boxes, squared_distance_to_boxes(queries, boxes) <= sq_radius.max()
            )
            yield from visits(
                queries, nearby_boxes, lambda sq_distances, _: sq_distances <= sq_radius
            )

    def find_candidates(
        region: Block, query_blocks: Iterator[Block]
    ) -> Iterator[Block]:
        tiles = Tiles.of(region["point"])
        for block in coalesce_blocks(query_blocks, len(region["id"])):
            bound = block["bound"] * (1 + 1e-9)
            indices, distances = _find_k_nearest(
                block, region, tiles, k, np.minimum(bound, limit) ** 2
            )
            row, rank = np.nonzero(
                np.isfinite(distances) & (distances <= bound[:, None])
            )
            yield {
                "id": block["id"][row],
                "neighbour": region["id"][indices[row, rank]],
                "distance": distances[row, rank],
                "copies": region["weight"][indices[row, rank]],
            }

    running_count = (
        "sum(copies) OVER (PARTITION BY id ORDER BY distance, neighbour) AS reached"
    )
    candidates_df = regions.host(
        regions.map(replicate_queries, regions.layout),
        find_candidates,
        _CANDIDATE_SCHEMA,
    )
    top_k_df = materialize(
        candidates_df.selectExpr("*", running_count).filter(f"reached - copies < {k}")
    )
    k_distance_df = top_k_df.filter(f"reached >= {k}").selectExpr(
        "id", "distance AS k_distance"
    )
    early_stop_df = regions.rows.filter(col("bound") <= enough).withColumnRenamed(
        "bound", "k_distance"
    )
    searched_df = regions.rows.filter(col("bound") > enough).drop("bound")
    sites_df = early_stop_df.unionByName(searched_df.join(k_distance_df, "id", "left"))
    return NeighbourSearchResult(
        sites_df, regions.count, top_k_df.select("id", "neighbour", "distance")
    )


def k_distances(points: Points, k: int = 5) -> DataFrame:
    """Return each point's ``k_distance`` to its k-th nearest neighbour, counting itself."""
    return points.from_sites(search_neighbours(points.sites, k).sites, ["k_distance"])


def k_distance_curve(points: Points, k: int = 5) -> DataFrame:
    """Rank the k-distances by 1-based ``curve_position``; the curve's knee suggests a radius."""
    return with_row_number(
        materialize(k_distances(points, k)), ["k_distance", "id"], "curve_position"
    )


def _k_distance_upper_bound(region: Block, k: int, enough: float) -> np.ndarray:
    """Bound each site's k-distance using only its own tile; a partial scan often suffices."""
    points = region["point"]
    bound = np.full(len(region["id"]), np.inf)
    for rows, members in Tiles.of(points, region["id"].argsort()).homes(points):
        for candidates in (members[:INITIAL_SCAN_ROWS], members):
            rows = rows[bound[rows] > enough]
            indices, distances = nearest(points[rows], points[candidates], k)
            has_k_points = np.cumsum(region["weight"][candidates[indices]], axis=1) >= k
            bound[rows] = np.where(has_k_points, distances, np.inf).min(axis=1)
    return bound


def _find_k_nearest(
    queries: Block, region: Block, tiles: Tiles, k: int, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest neighbours in the region.

    Results are exact within the squared search radius ``reach``, which is tightened in place.
    """
    shape = len(queries["id"]), k
    best_indices = np.zeros(shape, np.int64)
    best_distances = np.full(shape, np.inf)
    for rows, members in tiles.meetings(queries["point"], reach):
        indices, distances = nearest(
            queries["point"][rows], region["point"][members], k
        )
        indices = np.hstack([best_indices[rows], members[indices]])
        distances = np.hstack([best_distances[rows], distances])
        order = distances.argsort(axis=1)[:, :k]
        best_indices[rows] = np.take_along_axis(indices, order, 1)
        best_distances[rows] = np.take_along_axis(distances, order, 1)
        reach[rows] = np.minimum(reach[rows], best_distances[rows, -1] ** 2)
    return best_indices, best_distances
