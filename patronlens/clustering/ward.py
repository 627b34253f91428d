"""Distributed, exact Ward hierarchical clustering (Ward, 1963).

A cluster is represented by its size and centroid, and reciprocal nearest neighbors (by merge cost)
can be merged immediately without changing the dendrogram (Murtagh, 1983). Each step partitions the
clusters into regions. Every region finds the lowest-cost cross-region partner of its members, then
merges pairs locally, with no further shuffle, as long as no external cluster could be a lower-cost
partner. The remaining clusters are repartitioned until they fit in a single region.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, expr

from patronlens.clustering.blocks import (
    Block,
    coalesce_blocks,
    map_blocks,
    single_row_block,
    take,
)
from patronlens.clustering.components import (
    Components,
    connected_components,
    local_components,
)
from patronlens.clustering.distances import CHUNK_CELLS, screen, squared_distance
from patronlens.clustering.kmeans import CLUSTER_COUNTS, DEFAULT_NUM_CLUSTERS
from patronlens.clustering.lloyd import KMeansRun, Split, assign_clusters, refine_runs
from patronlens.clustering.points import Points
from patronlens.clustering.regions import (
    Regions,
    compute_bounding_box,
    squared_distance_to_boxes,
    target_region_rows,
    visits,
)
from patronlens.clustering.tiles import Tiles
from patronlens.operators.joins import even_join
from patronlens.operators.ranking import with_row_number
from patronlens.operators.sampling import SEED
from patronlens.sources.tables import create_local_df
from patronlens.sources.workspace import materialize

MERGE_COLUMNS = ("right_id", "left_id", "height", "merged_size")
MERGE_ORDER = ("height", "left_id", "right_id")
NUM_MICRO_CLUSTERS = 1024

# A region's cross-region search threshold, as a multiple of its median merge cost. Higher values
# replicate more clusters per step and lower values need more steps; the dendrogram is unaffected.
COST_THRESHOLD_FACTOR = 4.0
COST_THRESHOLD_SAMPLES = 128
# Clusters are tiled together only if their sizes are within this factor.
SIZE_TIER_RATIO = 4
_ROUNDING_TOLERANCE = 1e-12

# After a step, a row with left_id != id is a cluster that was merged away and records that merge.
_MERGE_RESULT_SCHEMA = {
    "id": "bigint",
    "left_id": "bigint",
    "weight": "bigint",
    "point": "array<double>",
    "height": "double",
    "anchor": "array<double>",
}
_CLUSTER_COLUMNS = ("id", "weight", "point")
_LOG = logging.getLogger(__name__)
_FIRST_ID = np.iinfo(np.int64).min
_LAST_ID = np.iinfo(np.int64).max


def ward_merges(points: Points) -> DataFrame:
    """Return all dendrogram merges as ``MERGE_COLUMNS``. A cluster's id is its lowest member id.

    Merging sizes a and b has height sqrt(2ab / (a + b)) times the centroid distance. Ties are
    broken by lowest id, so duplicate points merge into the first of them one by one, at height 0.
    """
    duplicates_df = points.copies(points.sites.rows.withColumn("left_id", col("id")))
    max_rows = 2 * (points.count - points.sites.count)
    duplicate_merges = (
        with_row_number(
            duplicates_df, ["id"], "merged_size", by=["left_id"], at_most=max_rows
        )
        .filter("id != left_id")
        .selectExpr("id AS right_id", "left_id", "0D AS height", "merged_size")
    )
    merges = reduce(DataFrame.union, [duplicate_merges, *_merge_sites(points.sites)])
    return materialize(merges.hint("rebalance", "right_id"))


def number_merges(merges: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a ``merge_no`` row number, starting at 1 for the lowest merge."""
    return with_row_number(merges, MERGE_ORDER, "merge_no", at_most=at_most)


def cut_tree(
    members: DataFrame, merges: DataFrame, k: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Cut the dendrogram into ``k`` clusters and add ``cluster_no``, ordered by lowest ``id``."""
    root_ids = [merge.right_id for merge in get_top_merges(merges, k - 1)]
    merges_below_cut = merges.filter(~col("right_id").isin(root_ids))
    subtrees = connected_components(
        merges_below_cut.selectExpr("left_id AS a", "right_id AS b")
    )
    return _label_subtrees(members, subtrees, root_ids)


def ward_clusters(points: Points, k: int = DEFAULT_NUM_CLUSTERS) -> DataFrame:
    """Return each point's ``id`` and ``cluster_no`` for a cut into ``k`` clusters."""
    sites = points.sites
    if sites.count < k:
        return cut_tree(points.rows.select("id"), ward_merges(points), k)
    # Merges of duplicate points are all below the cut, so they need not be computed.
    merges_by_step = _merge_sites(sites)
    root_ids = [
        merge.right_id
        for merge in get_top_merges(reduce(DataFrame.union, merges_by_step), k - 1)
    ]
    # A region's merges share a partition, and lead to clusters already resolved from later steps.
    subtrees = None
    for merges in reversed(merges_by_step):
        merges_below_cut = merges.filter(~col("right_id").isin(root_ids))
        components_df = local_components(
            merges_below_cut.selectExpr("left_id AS a", "right_id AS b")
        )
        assignments_df = components_df.filter("node != component")
        if subtrees:
            # Materialize first, because the skew-aware join reads its input several times.
            assignments_df = subtrees.rename(
                materialize(assignments_df), "component"
            ).select("node", "component")
            assignments_df = assignments_df.union(subtrees.rows)
        assignments_df = materialize(assignments_df)
        subtrees = Components(assignments_df, assignments_df.count())
    return points.from_sites(
        _label_subtrees(sites.rows, subtrees, root_ids), ["cluster_no"]
    )


def get_top_merges(merges: DataFrame, count: int) -> list[Row]:
    """Collect the ``count`` highest merges, in descending order."""
    return merges.orderBy(*map(desc, MERGE_ORDER)).limit(count).collect()


def cut_height(merges: DataFrame, k: int = DEFAULT_NUM_CLUSTERS) -> float | None:
    """Return the height of the merge from ``k`` to ``k - 1`` clusters, or None if there is none."""
    top_merges = get_top_merges(merges, k - 1)
    return top_merges[-1].height if 0 < len(top_merges) == k - 1 else None


def cut_heights(merges: DataFrame, ks: Sequence[int] = CLUSTER_COUNTS) -> DataFrame:
    """Return the ``cut_height`` and ``inertia`` for each ``k`` up to the number of points."""
    top_merges = get_top_merges(merges, max(ks) - 1)
    lower_merges = merges.filter(
        ~col("right_id").isin([merge.right_id for merge in top_merges])
    )
    (lower_sum_squares,) = lower_merges.agg(
        expr("coalesce(sum(height * height), 0D)")
    ).first()
    rows = (
        (
            k,
            top_merges[k - 2].height,
            (lower_sum_squares + sum(merge.height**2 for merge in top_merges[k - 1 :]))
            / 2,
        )
        for k in ks
        if 2 <= k <= len(top_merges) + 1
    )
    return create_local_df(
        merges.sparkSession, rows, "k int, cut_height double, inertia double"
    )


def build_micro_cluster_tree(
    points: Points, seed: int = SEED
) -> tuple[Split, DataFrame]:
    """Fit about ``NUM_MICRO_CLUSTERS`` K-Means clusters and return them with their Ward merges.

    As in BIRCH (Zhang et al., 1996), this approximates the top of the dendrogram in a fixed number
    of passes, without shuffling the points.
    """
    sample = points.top_up(
        points.coreset(NUM_MICRO_CLUSTERS, seed), NUM_MICRO_CLUSTERS // 2
    )
    initial_centroids = np.unique(sample["point"], axis=0)
    (fit,) = refine_runs(points, [KMeansRun(initial_centroids)], max_passes=3)
    micro_clusters = zip(
        fit.first_ids.tolist(), fit.sizes.tolist(), fit.centroids.tolist()
    )
    non_empty = [cluster for cluster in micro_clusters if cluster[1]]
    clusters_df = create_local_df(
        points.rows.sparkSession,
        non_empty,
        "id bigint, weight bigint, point array<double>",
    )
    return fit, reduce(
        DataFrame.union, _merge_sites(Points(clusters_df, len(non_empty)))
    )


def nested_clusters(points: Points, ks: Sequence[int] = CLUSTER_COUNTS) -> DataFrame:
    """Return each point's ``cluster_<k>`` for every ``k``, via :func:`build_micro_cluster_tree`."""
    fit, merges = build_micro_cluster_tree(points)
    merges_desc = get_top_merges(merges, len(fit.sizes))
    labels_by_column = {}
    for k in ks:
        # Traverse top-down: below the cut, the right child inherits the left child's label.
        root_ids = sorted(merge.right_id for merge in merges_desc[: k - 1])
        label_by_id = {root_id: label for label, root_id in enumerate(root_ids, 1)}
        for merge in merges_desc[k - 1 :]:
            label_by_id[merge.right_id] = label_by_id.get(merge.left_id, 0)
        labels_by_column[f"cluster_{k}"] = np.array(
            [label_by_id.get(i, 0) for i in fit.first_ids], dtype=np.int32
        )
    anchors = fit.anchors

    def assign_labels(blocks: Iterator[Block]) -> Iterator[Block]:
        for block in blocks:
            micro_idx = assign_clusters(block["point"], anchors)
            yield {
                "id": block["id"],
                **{
                    name: labels[micro_idx] for name, labels in labels_by_column.items()
                },
            }

    return map_blocks(
        points.spread,
        assign_labels,
        {"id": "bigint", **dict.fromkeys(labels_by_column, "int")},
    )


def _label_subtrees(
    members: DataFrame, subtrees: Components, root_ids: list[int]
) -> DataFrame:
    with_root_df = subtrees.rename(
        members.withColumn("_root", col("id")), "_root", even_join
    )
    cluster_no_sql = " + ".join(
        ["0", *(f"int(_root >= {root_id})" for root_id in root_ids)]
    )
    return with_root_df.withColumn("cluster_no", expr(cluster_no_sql)).drop("_root")


def _merge_sites(sites: Points) -> list[DataFrame]:
    """Merge distinct, weighted points into a single cluster and return the merges of each step."""
    clusters = Points(
        sites.rows.selectExpr("*", "0D AS height", "point AS anchor"), sites.count
    )
    rows_per_region = target_region_rows(sites)
    merges_by_step = []
    while not merges_by_step or clusters.count > 1:
        step_df = materialize(
            _merge_step(clusters, rows_per_region, seed=len(merges_by_step))
        )
        merges_by_step.append(step_df.filter("left_id != id"))
        active_df = step_df.filter("left_id = id").drop("left_id")
        clusters = Points(active_df, active_df.count())
        _LOG.info(
            "Ward step %d leaves %d clusters", len(merges_by_step), clusters.count
        )
    columns = ("id", "left_id", "height", "weight")
    return [step.select(*columns).toDF(*MERGE_COLUMNS) for step in merges_by_step]


def _merge_step(clusters: Points, rows_per_region: int, seed: int) -> DataFrame:
    regions = Regions.by_location(clusters, "anchor", seed, rows_per_region)
    regions = Regions(regions.rows.drop("anchor"), regions.count)
    if regions.count == 1:
        return regions.map(
            lambda region: _merge_region(region, (), np.inf), _MERGE_RESULT_SCHEMA
        )

    regions = regions.stored()
    boxes = regions.boxes(_outlook, lightest="bigint", horizon="double")
    # A single-cluster region has no median cost, so fall back to the smallest regional threshold.
    boxes["horizon"] = np.where(
        np.isfinite(boxes["horizon"]), boxes["horizon"], boxes["horizon"].min()
    )
    threshold_by_region = dict(zip(boxes["region"].tolist(), boxes["horizon"].tolist()))

    def replicate_to_neighbors(region: Block) -> Iterator[Block]:
        is_near = _is_within_cost_threshold(
            squared_distance_to_boxes(region, boxes), boxes, region["weight"].min()
        )
        neighbor_boxes = take(boxes, is_near & (boxes["region"] != region["region"][0]))
        return visits(
            region,
            neighbor_boxes,
            partial(_is_within_cost_threshold, weight=region["weight"][:, None]),
        )

    def merge_locally(region: Block, replicas: Iterator[Block]) -> Iterator[Block]:
        return _merge_region(region, replicas, threshold_by_region[region["region"][0]])

    return regions.host(
        regions.map(replicate_to_neighbors, regions.layout),
        merge_locally,
        _MERGE_RESULT_SCHEMA,
    )


def _outlook(region: Block) -> Iterator[Block]:
    """Yield a region's bounding box, minimum weight and merge cost threshold (``horizon``).

    External clusters within the threshold must be replicated to the region. No threshold is below
    the global minimum merge cost, so that merge is always found.
    """
    size = len(region["id"])
    sample_idx = np.arange(0, size, max(1, size // COST_THRESHOLD_SAMPLES))
    costs, _ = _find_min_cost_partners(
        take(region, sample_idx), region, _build_size_tiers(region)
    )
    cost_threshold = COST_THRESHOLD_FACTOR * np.median(costs)
    yield single_row_block(
        **compute_bounding_box(region),
        lightest=region["weight"].min(),
        horizon=cost_threshold,
    )


def _is_within_cost_threshold(
    gaps: np.ndarray, hosts: Block, weight: np.ndarray
) -> np.ndarray:
    return _ward_size_factor(weight, hosts["lightest"]) * gaps <= hosts["horizon"]


def _ward_size_factor(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the factor converting a squared centroid distance to a merge cost (squared height)."""
    return 2.0 * first * second / (first + second)


def _build_size_tiers(
    clusters: Block, members: np.ndarray | None = None
) -> list[Tiles]:
    """Group the clusters (or the ``members`` indexes) by size and tile each tier, most rows first.

    A small cluster has a low merge cost even at a large distance. Indexing small clusters
    separately keeps them from widening the search radius among the large ones.
    """
    members = np.arange(len(clusters["id"])) if members is None else members
    tier_ids = (np.log2(clusters["weight"][members]) / np.log2(SIZE_TIER_RATIO)).astype(
        np.int64
    )
    groups = sorted(
        (members[tier_ids == tier_id] for tier_id in np.unique(tier_ids)),
        key=len,
        reverse=True,
    )
    return [Tiles.of(clusters["point"], group) for group in groups]


def _find_min_cost_partners(
    clusters: Block,
    candidates: Block,
    tiers: list[Tiles],
    max_cost: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's minimum merge cost and partner index among the tiled ``candidates``.

    Ties are broken by lowest id. The cost is infinite if there is no partner within ``max_cost``.
    """
    size = len(clusters["id"])
    cost = np.full(size, np.inf)
    partner = np.full(size, tiers[0].members[0])
    bound = np.minimum(cost, max_cost)

    def update_best(rows: np.ndarray, candidate_idx: np.ndarray) -> None:
        query = _take_clusters(clusters, rows)
        candidate = _take_clusters(candidates, candidate_idx)
        costs = squared_distance(query["point"], candidate["point"])
        costs *= _ward_size_factor(query["weight"], candidate["weight"])
        has_lower_id = candidate["id"] < candidates["id"][partner[rows]]
        improved = np.flatnonzero(
            (costs <= bound[rows]) & ((costs < cost[rows]) | has_lower_id)
        )
        if not np.diff(rows[improved]).all():
            improved = improved[
                np.lexsort((candidate["id"][improved], costs[improved], rows[improved]))
            ]
            improved = improved[np.diff(rows[improved], prepend=-1) > 0]
        rows = rows[improved]
        cost[rows] = bound[rows] = costs[improved]
        partner[rows] = candidate_idx[improved]

    for tiles in tiers:
        min_factor = _ward_size_factor(
            clusters["weight"], candidates["weight"][tiles.members].min()
        )
        squared_radius = bound / min_factor
        for rows, members in tiles.meetings(clusters["point"], squared_radius):
            members = members[candidates["id"][members].argsort(kind="stable")]
            tile = _take_clusters(candidates, members)
            old_bound = bound[rows]
            matched, initial_partners, next_excess = _find_initial_partners(
                _take_clusters(clusters, rows), tile, old_bound
            )
            if not len(rows := rows[matched]):
                continue
            update_best(rows, members[initial_partners])
            min_increase = _min_excess_increase(
                clusters["weight"][rows], tile, old_bound[matched], bound[rows]
            )
            is_ambiguous = next_excess + min_increase <= 0
            if len(ambiguous := rows[is_ambiguous]):
                candidate_pairs = _iter_candidate_pairs(
                    _take_clusters(clusters, ambiguous),
                    tile,
                    bound[ambiguous],
                    initial_partners[is_ambiguous],
                )
                for pairs in coalesce_blocks(candidate_pairs, CHUNK_CELLS):
                    update_best(ambiguous[pairs["id"]], members[pairs["member"]])
            squared_radius[rows] = bound[rows] / min_factor[rows]
    return cost, partner


def _take_clusters(clusters: Block, rows: np.ndarray) -> Block:
    return {name: clusters[name].take(rows, axis=0) for name in _CLUSTER_COLUMNS}


def _iter_excess_costs(
    clusters: Block, tile: Block, bound: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's offset and a matrix that is positive only for merges above ``bound``.

    A cost is the squared distance divided by the sum of two inverse-weight terms, so comparing it
    with ``bound`` takes one matrix product and no division. This prefilter can be approximate,
    since the pairs that pass are then evaluated exactly. The tile must be sorted by id. Self-pairs
    are excluded.
    """
    self_idx = np.minimum(tile["id"].searchsorted(clusters["id"]), len(tile["id"]) - 1)
    is_member = tile["id"][self_idx] == clusters["id"]
    limit = bound * (1 + _ROUNDING_TOLERANCE)
    approximate = True
    threshold_terms = [
        (limit * 0.5 / clusters["weight"], 1),
        (limit, 0.5 / tile["weight"]),
    ]
    for rows, excess, _ in screen(
        clusters["point"], tile["point"], threshold_terms, approximate
    ):
        excess[is_member[rows], self_idx[rows][is_member[rows]]] = np.inf
        yield rows.start, excess


def _find_initial_partners(
    clusters: Block, tile: Block, bound: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the clusters that may have a partner in the tile within their bound.

    Return their indexes, an initial partner for each (the nearest member if the bound is infinite)
    and the minimum excess over all other members.
    """
    is_unbounded, results = np.isinf(bound), []
    max_excess = np.where(is_unbounded, np.finfo(float).max, 0)
    for start, excess in _iter_excess_costs(
        clusters, tile, np.where(is_unbounded, 0, bound)
    ):
        rows = np.arange(len(excess))
        best = excess.argmin(axis=1)
        matched = rows[excess[rows, best] <= max_excess[start : start + len(rows)]]
        excess[rows, best] = np.inf
        if 2 * len(matched) > len(rows):
            second_best = excess.argmin(axis=1)[matched]
        else:
            second_best = excess[matched].argmin(axis=1)
        results.append((start + matched, best[matched], excess[matched, second_best]))
    return tuple(map(np.concatenate, zip(*results)))


def _min_excess_increase(
    weight: np.ndarray, tile: Block, old_bound: np.ndarray, new_bound: np.ndarray
) -> np.ndarray:
    """Return the minimum increase in any member's excess from ``old_bound`` to ``new_bound``."""
    bound_decrease = np.where(np.isinf(old_bound), 0, old_bound) - new_bound * (
        1 + _ROUNDING_TOLERANCE
    )
    tile_term = 0.5 / np.where(
        bound_decrease > 0, tile["weight"].max(), tile["weight"].min()
    )
    return bound_decrease * (0.5 / weight + tile_term)


def _iter_candidate_pairs(
    clusters: Block, tile: Block, bound: np.ndarray, excluded: np.ndarray
) -> Iterator[Block]:
    """Yield (cluster, ``member``) index pairs that may be within the bound, except ``excluded``."""
    for start, excess in _iter_excess_costs(clusters, tile, bound):
        rows = np.arange(len(excess))
        excess[rows, excluded[start + rows]] = np.inf
        row, member = np.divmod(np.flatnonzero(excess <= 0), excess.shape[1])
        if len(row):
            yield {"id": start + row, "member": member}


def _sort_by_tile(clusters: Block) -> Block:
    """Sort the clusters by tile, then by id, so that searches read them sequentially."""
    tiles = Tiles.of(clusters["point"], clusters["id"].argsort())
    return take(clusters, np.concatenate(list(tiles.each())))


def _find_cross_region_partners(
    region: Block, replicas: Iterable[Block], horizon: float
) -> Block:
    """Return each member's lower bound on cross-region ``cost`` and the partner ``id`` at that cost.

    The ``anchor`` is the midpoint of the pair, so reciprocal partners share a region next step.
    """
    size = len(region["id"])
    cost = np.full(size, horizon)
    partner = np.full(size, _LAST_ID)
    anchor = region["point"].copy()
    for block in coalesce_blocks(replicas, size):
        costs, index = _find_min_cost_partners(
            region, block, _build_size_tiers(block), cost
        )
        improved = (costs < cost) | ((costs == cost) & (block["id"][index] < partner))
        cost[improved], partner[improved] = (
            costs[improved],
            block["id"][index[improved]],
        )
        anchor[improved] = (
            region["point"][improved] + block["point"][index[improved]]
        ) / 2
    return {"cost": cost, "id": partner, "anchor": anchor}


def _merge_region(
    region: Block, replicas: Iterable[Block], horizon: float
) -> Iterator[Block]:
    """Merge reciprocal nearest neighbors while no external cluster could have a lower cost."""
    region = _sort_by_tile(region)
    external = _find_cross_region_partners(region, replicas, horizon)
    ids, weight, point, height = (
        region[name] for name in ("id", "weight", "point", "height")
    )
    left_id, active = ids.copy(), np.arange(len(ids))
    tiers, num_tiled = _build_size_tiers(region), len(ids)
    # Cap the search at the cross-region cost: a costlier partner cannot be merged in this step.
    cost, partner = _find_min_cost_partners(region, region, tiers, external["cost"])
    while True:
        wins_tie = (cost == external["cost"]) & (ids[partner] < external["id"])
        is_safe = (cost < external["cost"]) | wins_tie
        active_partner = partner[active]
        is_reciprocal = (
            (partner[active_partner] == active)
            & is_safe[active]
            & is_safe[active_partner]
        )
        left = active[is_reciprocal & (ids[active] < ids[active_partner])]
        if not len(left):
            break
        right = partner[left]
        a, b = weight[left], weight[right]
        # The Lance-Williams update for an external cluster of size 1 is a lower bound for any size.
        bound = (
            (a + 1) * external["cost"][left]
            + (b + 1) * external["cost"][right]
            - cost[left]
        )
        external["cost"][left], external["id"][left] = (
            bound / (a + b + 1) * (1 - 1e-12),
            _FIRST_ID,
        )
        point[left] += (point[right] - point[left]) * (b / (a + b))[:, None]
        external["anchor"][left] = point[left]
        weight[left] = weight[right] = a + b
        # A merge must sort after the merges that formed its children, despite rounding errors.
        min_height = np.nextafter(np.maximum(height[left], height[right]), np.inf)
        height[left] = height[right] = np.maximum(np.sqrt(cost[left]), min_height)
        left_id[right] = ids[left]
        active = active[left_id[active] == ids[active]]
        # Merging never creates a lower-cost partner, so only recompute where the partner merged.
        stale = active[
            np.isin(partner[active], [left, right]) & np.isfinite(cost[active])
        ]
        if 2 * len(active) < num_tiled:
            tiers, num_tiled = _build_size_tiers(region, active), len(active)
        else:
            tiers = list(
                filter(None, (tiles.keeping(point, left_id == ids) for tiles in tiers))
            )
        stale_clusters = _take_clusters(region, stale)
        max_cost = external["cost"][stale]
        cost[stale], partner[stale] = _find_min_cost_partners(
            stale_clusters, region, tiers, max_cost
        )
    yield {**region, "anchor": external["anchor"], "left_id": left_id}
