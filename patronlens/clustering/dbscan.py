"""Exact DBSCAN (Ester et al., 1996) that never materializes a point's full neighbourhood.

At a fixed radius, the number of neighbour pairs grows quadratically with the data. However, a few
neighbours are enough to prove that a point is core, a non-core point has only a few, and a single
edge connects two groups of core points. Core points are therefore connected within each region
first, and a point is then replicated only to regions with nearby core points of other components.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from patronlens.clustering.blocks import (
    Block,
    coalesce_blocks,
    single_row_block,
    group_sorted_blocks,
    take,
)
from patronlens.clustering.components import (
    connected_components,
    find_roots,
    union_pairs,
)
from patronlens.clustering.distances import within
from patronlens.clustering.neighbours import NeighbourSearchResult, search_neighbours
from patronlens.clustering.points import Points
from patronlens.clustering.regions import (
    Regions,
    compute_bounding_box,
    squared_distance_to_boxes,
    visits,
)
from patronlens.clustering.tiles import Tiles
from patronlens.functions.expressions import typed_literal, double, aliased_exprs
from patronlens.functions.labels import NOISE_LABEL
from patronlens.operators.joins import lookup_join
from patronlens.operators.ranking import with_row_number
from patronlens.session import run_concurrently
from patronlens.sources.tables import create_local_df
from patronlens.sources.workspace import materialize

EPS = 1.5
MIN_SAMPLES = 5
SWEEP_RADII = (0.75, 1.0, 1.25, 1.5, 1.75)

# Above this many regions, a few probe points per component do most merges before the full shuffle.
SCOUT_ABOVE_REGIONS = 32
SCOUTS = 16
BOXES_PER_REGION = 4
# Multiplying by an odd number hashes 64-bit ids without collisions. A component is labelled by its
# lowest hashed id and is only sent to lower labels, so large components are rarely shuffled.
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def dbscan(
    points: Points, eps: float = EPS, min_samples: int = MIN_SAMPLES, slack: float = 0.0
) -> DataFrame:
    """Label every point's ``id`` with its ``cluster_no`` (-1 for noise) and ``is_core``.

    A core point has at least ``min_samples`` points, including itself, within ``eps``. Clusters are
    numbered from 0 in order of their lowest core id, and a border point is assigned to the
    lowest-numbered cluster in range.

    With ``slack``, neighbours up to ``eps * (1 + slack)`` away also count if they are found without
    extra searching. More points are then resolved within their region, which reduces the shuffle.
    """
    reach = eps * (1 + slack)
    search_result = search_neighbours(
        points.sites, min_samples, enough=reach, limit=eps
    )
    core_df = _assign_cluster_numbers(
        materialize(_connect_core_sites(search_result, eps, reach))
    )
    non_core_df = search_result.sites.filter(
        f"(k_distance <= {double(reach)}) IS NOT TRUE"
    )
    border_df = (
        search_result.nearest.filter(col("distance") <= reach)
        .join(core_df.selectExpr("id AS neighbour", "cluster_no"), "neighbour")
        .groupBy("id")
        .agg(*aliased_exprs(cluster_no="min(cluster_no)"))
    )
    site_exprs = (
        "id",
        "point",
        "weight",
        f"coalesce(cluster_no, {NOISE_LABEL}) AS cluster_no",
    )
    border_and_noise_df = materialize(
        non_core_df.join(border_df, "id", "left").selectExpr(
            *site_exprs, "false AS is_core"
        )
    )
    sites_df = core_df.selectExpr(*site_exprs, "true AS is_core").union(
        border_and_noise_df
    )
    return points.from_sites(sites_df, ["cluster_no", "is_core"])


def sweep_radius(
    points: Points, radii: Sequence[float] = SWEEP_RADII, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Count the clusters and the core, border and noise points for each radius ``eps``.

    All radii share one neighbour search, which gives the smallest radius at which each site is
    core and the smallest at which it has a core neighbour.
    """
    spark = points.rows.sparkSession
    search_result = search_neighbours(
        points.sites, min_samples, enough=min(radii), limit=max(radii)
    )
    search_result = search_result._replace(sites=materialize(search_result.sites))

    def count_clusters(eps: float) -> tuple[float, int]:
        return (
            float(eps),
            _connect_core_sites(search_result, eps, eps)
            .select("component")
            .distinct()
            .count(),
        )

    cluster_counts = run_concurrently(
        spark, *(partial(count_clusters, eps) for eps in radii)
    )
    core_distance_df = search_result.sites.selectExpr(
        "id AS neighbour", "k_distance"
    ).dropna()
    reachability_df = (
        search_result.nearest.join(core_distance_df, "neighbour")
        .groupBy("id")
        .agg(*aliased_exprs(member_from="min(greatest(distance, k_distance))"))
    )
    point_type_sql = """CASE WHEN k_distance <= eps THEN 'core' WHEN member_from <= eps THEN 'border'
        ELSE 'noise' END"""
    count_exprs = {
        f"{point_type}_count": f"sum(IF({point_type_sql} = '{point_type}', weight, 0))"
        for point_type in ("core", "border", "noise")
    }
    point_counts_df = (
        search_result.sites.join(reachability_df, "id", "left")
        .withColumn("eps", explode(typed_literal(sorted(set(radii)), "array<double>")))
        .groupBy("eps")
        .agg(*aliased_exprs(**count_exprs))
    )
    cluster_counts_df = create_local_df(
        spark, cluster_counts, "eps double, cluster_count int"
    )
    return cluster_counts_df.join(point_counts_df, "eps", "left").fillna(0)


def _connect_core_sites(
    search_result: NeighbourSearchResult, eps: float, reach: float
) -> DataFrame:
    """Return the core sites, each labelled with its connected ``component``."""
    core_df = search_result.sites.filter(col("k_distance") <= reach).drop("k_distance")
    regions = Regions.grouped(core_df, search_result.regions).with_column(
        "component", "bigint", partial(_components_at_home, eps=eps, reach=reach)
    )
    while regions.count > SCOUT_ABOVE_REGIONS:
        merged = connected_components(
            _find_cross_region_edges(regions, eps, reach, SCOUTS)
        )
        if not merged.at_most:
            break
        regions = Regions.grouped(
            merged.rename(regions.rows, "component"), regions.count
        ).stored()
    return connected_components(
        _find_cross_region_edges(regions, eps, reach, None)
    ).rename(regions.rows, "component")


def _assign_cluster_numbers(core_df: DataFrame) -> DataFrame:
    """Add ``cluster_no``, numbering the components from 0 in order of their lowest id."""
    clusters_df = materialize(
        core_df.groupBy("component").agg(*aliased_exprs(first_id="min(id)"))
    )
    num_clusters = clusters_df.count()
    ranked_df = with_row_number(
        clusters_df, ["first_id"], "place", at_most=num_clusters
    )
    lookup_df = ranked_df.selectExpr("component", "int(place - 1) AS cluster_no")
    return lookup_join(core_df, lookup_df, ["component"], at_most=num_clusters)


def _components_at_home(region: Block, eps: float, reach: float) -> np.ndarray:
    """Label a region's core points by component, connecting within tiles and then across them."""
    hashed_ids = region["id"] * _HASH_MULTIPLIER
    order = hashed_ids.argsort()
    points = region["point"][order]
    nodes = np.arange(len(hashed_ids))
    tiles, parent = Tiles.of(points), nodes.copy()
    for _, member_idx in tiles.homes(points):
        _flood_fill_tile(points, member_idx, parent, reach)
    _union_within_radius(points, nodes, points, nodes, tiles, parent, eps, reach)
    return hashed_ids[order][find_roots(parent, nodes)][order.argsort()]


def _flood_fill_tile(
    points: np.ndarray, unvisited: np.ndarray, parent: np.ndarray, reach: float
) -> None:
    """Flood-fill one tile. Only distances to unvisited points are computed, which keeps it fast."""
    while len(unvisited):
        source = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            is_reached = np.zeros(len(unvisited), dtype=bool)
            for in_range in within(points[frontier], points[unvisited], reach):
                is_reached |= in_range.any(axis=0)
            frontier = unvisited[is_reached]
            unvisited = unvisited[~is_reached]
            parent[frontier] = source


def _union_within_radius(
    queries: np.ndarray,
    query_nodes: np.ndarray,
    members: np.ndarray,
    member_nodes: np.ndarray,
    tiles: Tiles,
    parent: np.ndarray,
    eps: float,
    reach: float,
) -> None:
    """Union the nodes of query points and tiled member points that are within range of each other.

    Most members of a tile belong to one dominant component, so queries already in that component
    skip them. A small sample of queries is processed first, because it often merges the remaining
    queries into that component. The tile search also prunes any part of the region that contains
    only the query's own component.
    """

    def prune_connected_queries(
        query_idx: np.ndarray, member_idx: np.ndarray
    ) -> np.ndarray:
        components = find_roots(parent, member_nodes[member_idx])
        if components.min() < components.max():
            return query_idx
        return query_idx[find_roots(parent, query_nodes[query_idx]) != components[0]]

    def union_neighbours(query_idx: np.ndarray, member_idx: np.ndarray) -> None:
        if not len(query_idx) or not len(member_idx):
            return
        for in_range in within(queries[query_idx], members[member_idx], reach):
            rows, cols = np.nonzero(in_range)
            union_pairs(
                parent,
                np.stack(
                    [query_nodes[query_idx[rows]], member_nodes[member_idx[cols]]]
                ),
            )
            query_idx = query_idx[len(in_range) :]

    for candidate_idx, member_idx in tiles.meetings(
        queries, np.full(len(queries), eps**2), prune_connected_queries
    ):
        for query_idx in (
            candidate_idx[:: max(len(candidate_idx) // SCOUTS, 1)],
            candidate_idx,
        ):
            components = find_roots(parent, member_nodes[member_idx])
            dominant = np.sort(components)[len(member_idx) // 2]
            in_dominant = find_roots(parent, query_nodes[query_idx]) == dominant
            union_neighbours(query_idx[in_dominant], member_idx[components != dominant])
            union_neighbours(query_idx[~in_dominant], member_idx)


def _component_boxes(region: Block) -> Iterator[Block]:
    """Yield bounding boxes for a region's lowest-labelled components; the last covers the rest."""
    labels, label_idx = np.unique(region["component"], return_inverse=True)
    for box_idx, label in enumerate(labels[:BOXES_PER_REGION]):
        in_box = np.minimum(label_idx, BOXES_PER_REGION - 1) == box_idx
        yield single_row_block(
            **compute_bounding_box(take(region, in_box)), component=label
        )


def _find_cross_region_edges(
    regions: Regions, eps: float, reach: float, max_probes: int | None
) -> DataFrame:
    """Return edges ``a``, ``b`` between components that are connected across regions.

    If ``max_probes`` is set, each component sends at most that many points to each of its
    ``max_probes`` nearest bounding boxes, so edges may be missed. Otherwise the search is complete.
    """
    boxes = regions.boxes(_component_boxes, component="bigint")

    def should_replicate(sq_dists: np.ndarray, _: Block) -> np.ndarray:
        in_range = sq_dists <= eps**2
        return (
            in_range & (sq_dists.argsort(axis=0).argsort(axis=0) < max_probes)
            if max_probes
            else in_range
        )

    def replicate_points(region: Block) -> Iterator[Block]:
        is_other_region = boxes["region"] != region["region"][0]
        nearby_boxes = take(
            boxes,
            is_other_region & (squared_distance_to_boxes(region, boxes) <= eps**2),
        )
        for label, (component_block,) in group_sorted_blocks(
            [take(region, region["component"].argsort())], "component"
        ):
            candidate_boxes = take(nearby_boxes, nearby_boxes["component"] < label)
            sq_dists = squared_distance_to_boxes(component_block, candidate_boxes)
            nearest_first = sq_dists.argsort()[: np.count_nonzero(sq_dists <= eps**2)]
            yield from visits(
                component_block,
                take(candidate_boxes, nearest_first[:max_probes]),
                should_replicate,
            )

    def find_edges(region: Block, replicas: Iterator[Block]) -> Iterator[Block]:
        region_size = len(region["id"])
        tiles = Tiles.of(region["point"])
        for block in coalesce_blocks(replicas, region_size):
            all_labels = np.concatenate([region["component"], block["component"]])
            labels, nodes = np.unique(all_labels, return_inverse=True)
            parent = np.arange(len(labels))
            query_args = (block["point"], nodes[region_size:])
            member_args = (region["point"], nodes[:region_size])
            _union_within_radius(*query_args, *member_args, tiles, parent, eps, reach)
            is_merged = parent != np.arange(len(labels))
            yield {"a": labels[is_merged], "b": labels[parent[is_merged]]}

    return regions.host(
        regions.map(replicate_points, regions.layout),
        find_edges,
        {"a": "bigint", "b": "bigint"},
    )
