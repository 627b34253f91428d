"""Test that Ward, DBSCAN and neighbour search match brute force regardless of partitioning."""

import numpy as np
import pytest

from patronlens.clustering import components, dbscan, regions, tiles, ward
from patronlens.clustering.neighbours import k_distance_curve
from patronlens.clustering.points import Points
from patronlens.operators import joins, ranking
from patronlens.sources.tables import create_local_df
from tests import brute_force
from tests.support import collect_column, create_points_df


def blobs_with_copies(random):
    centres = random.normal(scale=3, size=(6, 4))
    points = centres[random.integers(6, size=600)] + random.normal(
        scale=0.6, size=(600, 4)
    )
    points[random.choice(600, 200, replace=False)] = points[0]
    points[10:13] = 40
    return points


def counts_and_amounts(random):
    return np.column_stack(
        [random.poisson(0.7, (700, 2)) * 0.9, random.exponential(size=(700, 3))]
    )


def winding_chain(random):
    x = random.permutation(np.cumsum(random.exponential(0.25, 500)))
    return np.column_stack([x, np.sin(x)])


DATASET_GENERATORS = [blobs_with_copies, counts_and_amounts, winding_chain]


@pytest.fixture(params=DATASET_GENERATORS, ids=lambda generator: generator.__name__)
def cloud(request):
    """Return sorted ids drawn from the full signed 64-bit range and their points."""
    rng = np.random.default_rng(1)
    points = request.param(rng)
    return np.sort(rng.integers(-(2**63), 2**63 - 1, len(points))), points


@pytest.fixture
def small_tiles(monkeypatch):
    """Lower the size limits so the data spans many regions with several tiles each."""
    monkeypatch.setattr(regions, "REGION_ROWS", 50)
    monkeypatch.setattr(tiles, "TILE_ROWS", 8)


@pytest.fixture
def no_shortcuts(monkeypatch, many_partitions):
    """Force the code paths normally used only for very large inputs."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(ranking, "MAX_ROWS_PER_WINDOW", 0)
    monkeypatch.setattr(dbscan, "SCOUT_ABOVE_REGIONS", 1)
    monkeypatch.setattr(dbscan, "SCOUTS", 2)


def collect_merges(points):
    merges = ward.number_merges(ward.ward_merges(points)).collect()
    assert sorted(merge.merge_no for merge in merges) == list(range(1, len(merges) + 1))
    sorted_merges = sorted(merges, key=lambda merge: merge.merge_no)
    return [(m.left_id, m.right_id, m.height, m.merged_size) for m in sorted_merges]


def assert_same_dendrogram(actual, expected, ids):
    expected_heights = {
        (ids[left], ids[right], size): height for left, right, height, size in expected
    }
    actual_heights = {
        (left, right, size): height for left, right, height, size in actual
    }
    assert actual_heights == pytest.approx(expected_heights)
    sizes = dict.fromkeys(ids, 1)
    for left, right, _, size in actual:
        sizes[left] += sizes.pop(right)
        assert sizes[left] == size


def test_ward_dendrogram_matches_brute_force(spark, cloud, small_tiles):
    ids, points = cloud
    assert_same_dendrogram(
        collect_merges(create_points_df(spark, points, ids)),
        brute_force.ward(points),
        ids.tolist(),
    )


def test_ward_breaks_exact_ties_by_lowest_ids(spark, monkeypatch):
    monkeypatch.setattr(regions, "REGION_ROWS", 16)
    monkeypatch.setattr(tiles, "TILE_ROWS", 3)
    points = np.arange(64.0)[:, None]
    assert_same_dendrogram(
        collect_merges(create_points_df(spark, points)),
        brute_force.ward(points),
        range(1, 65),
    )


def test_ward_selects_min_cost_merge_among_near_ties(spark, small_tiles):
    points = np.random.default_rng(8).integers(6, size=(250, 3)) * 0.1
    clusters = {point_id: point[None] for point_id, point in enumerate(points, 1)}
    for left, right, height, _ in collect_merges(create_points_df(spark, points)):
        sizes = np.array([[len(members)] for members in clusters.values()])
        distances = brute_force.pairwise_distances(
            np.array([members.mean(axis=0) for members in clusters.values()])
        )
        heights = np.sqrt(2 * sizes * sizes.T / (sizes + sizes.T)) * distances
        np.fill_diagonal(heights, np.inf)
        selected_height = heights[
            list(clusters).index(left), list(clusters).index(right)
        ]
        assert (height, selected_height) == pytest.approx(
            (heights.min(), heights.min()), abs=1e-12
        )
        clusters[left] = np.vstack([clusters[left], clusters.pop(right)])
    assert list(clusters) == [1]


def test_label_subtrees_skips_hot_key_detection(spark, no_shortcuts, monkeypatch):
    monkeypatch.setattr(
        joins, "_frequent_keys", lambda *_: pytest.fail("Ids were counted.")
    )
    components_df = create_local_df(
        spark, [(1, 0), (3, 2), (4, 0)], "node bigint, component bigint"
    )
    labelled_df = ward._label_subtrees(
        spark.range(5), components.Components(components_df, 3), [2]
    )
    assert collect_column(labelled_df, "cluster_no") == [0, 0, 1, 1, 0]


def test_ward_cut_on_large_input_code_paths(spark, no_shortcuts, monkeypatch):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 150)
    points = blobs_with_copies(np.random.default_rng(2))
    stored_points = create_points_df(spark, points)
    expected = brute_force.ward(points)
    assert_same_dendrogram(collect_merges(stored_points), expected, range(1, 601))
    assert collect_column(
        ward.ward_clusters(stored_points, 7), "cluster_no"
    ) == brute_force.cut(expected, 7)


def test_ward_cut_processes_each_merge_edge_once(spark, small_tiles, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    edge_count = spark.sparkContext.accumulator(0)
    original_union_find = components._union_find

    def spy_union_find(blocks):
        block_list = list(blocks)
        edge_count.add(sum(len(block["a"]) for block in block_list))
        return original_union_find(block_list)

    monkeypatch.setattr(components, "_union_find", spy_union_find)
    points = np.random.default_rng(15).random((120, 2))
    labels = collect_column(
        ward.ward_clusters(create_points_df(spark, points), 3), "cluster_no"
    )
    assert labels == brute_force.cut(brute_force.ward(points), 3)
    assert edge_count.value == 120 - 3


@pytest.mark.parametrize("ceiling", [np.inf, 6.0])
def test_min_cost_partners_with_mixed_cluster_sizes_and_ties(small_tiles, ceiling):
    rng = np.random.default_rng(10)
    ids = np.arange(400)
    weights = rng.choice([1, 1, 2, 6, 40, 10**6], 400)
    points = rng.integers(12, size=(400, 3)).astype(float)
    clusters = {"id": ids, "weight": weights, "point": points}
    costs = 2.0 * weights * weights[:, None] / (weights + weights[:, None])
    costs *= np.square(points[:, None] - points).sum(axis=2)
    np.fill_diagonal(costs, np.inf)
    min_costs, partners = ward._find_min_cost_partners(
        clusters, clusters, ward._build_size_tiers(clusters), ceiling
    )
    within_ceiling = costs.min(axis=1) <= ceiling
    assert (
        min_costs.tolist()
        == np.where(within_ceiling, costs.min(axis=1), np.inf).tolist()
    )
    assert (
        partners[within_ceiling].tolist()
        == costs.argmin(axis=1)[within_ceiling].tolist()
    )


def test_few_small_clusters_do_not_widen_search_among_large_clusters(
    small_tiles, monkeypatch
):
    ids = np.arange(2000)
    pair_counts = []
    original_screen = ward.screen
    points = np.random.default_rng(11).random((2000, 2))
    clusters = {"id": ids, "weight": np.where(ids < 3, 1, 10**4), "point": points}
    points[:3] += 10

    def spy_screen(queries, members, *args):
        pair_counts.append(len(queries) * len(members))
        return original_screen(queries, members, *args)

    monkeypatch.setattr(ward, "screen", spy_screen)
    next(ward._outlook({**clusters, "region": np.zeros_like(ids)}))
    assert sum(pair_counts) < 50 * ward.COST_THRESHOLD_SAMPLES


@pytest.mark.parametrize("scale", [1e-30, 1e-9, 1, 1e11, 1e30])
def test_min_cost_partners_resolve_near_ties_at_any_scale(scale):
    rng = np.random.default_rng(12)
    ids = np.arange(1500)
    weights = rng.choice([1, 2, 3, 50], 1500)
    points = (
        rng.integers(14, size=(1500, 3)) + rng.normal(0, 1e-11, (1500, 3))
    ) * scale
    clusters = {"id": ids, "weight": weights, "point": points}
    costs = 2.0 * weights * weights[:, None] / (weights + weights[:, None])
    costs *= np.square(points[:, None] - points).sum(axis=2)
    np.fill_diagonal(costs, np.inf)
    min_costs, partners = ward._find_min_cost_partners(
        clusters, clusters, ward._build_size_tiers(clusters)
    )
    assert min_costs.tolist() == costs.min(axis=1).tolist()
    assert partners.tolist() == costs.argmin(axis=1).tolist()


def test_unambiguous_partner_requires_single_tile_scan(monkeypatch):
    points = np.random.default_rng(13).random((500, 5))
    pair_counts = []
    original_screen = ward.screen
    clusters = {"id": np.arange(500), "weight": np.ones(500, int), "point": points}

    def spy_screen(queries, members, *args):
        pair_counts.append(len(queries) * len(members))
        return original_screen(queries, members, *args)

    monkeypatch.setattr(ward, "screen", spy_screen)
    ward._find_min_cost_partners(clusters, clusters, ward._build_size_tiers(clusters))
    assert 500**2 <= sum(pair_counts) < 1.05 * 500**2


def test_ward_matches_hand_computed_values(spark):
    points = create_points_df(spark, [0, 2, 10, 14])
    merges = ward.ward_merges(points)
    assert collect_column(merges, "height", "height") == pytest.approx(
        [2, 4, 15.556349]
    )
    assert collect_column(ward.cut_tree(points.rows, merges, 2), "cluster_no") == [
        0,
        0,
        1,
        1,
    ]
    assert collect_column(ward.cut_tree(points.rows, merges, 1), "cluster_no") == [
        0,
        0,
        0,
        0,
    ]
    assert ward.cut_height(merges, 2) == pytest.approx(15.556349)
    assert ward.cut_height(merges, 5) is None
    assert collect_column(ward.cut_heights(merges), "inertia", "k") == [10, 2, 0]


@pytest.mark.parametrize(
    ("points", "labels"),
    [
        ([], []),
        ([3], [0]),
        ([1, 1, 1], [0, 1, 2]),
        ([1] * 7, [0, 0, 0, 1, 2, 3, 4]),
        ([1, 1, 1, 1, 2, 2, 2], [0, 0, 0, 1, 2, 3, 4]),
    ],
)
def test_ward_with_fewer_distinct_points_than_clusters(spark, points, labels):
    assert (
        collect_column(
            ward.ward_clusters(create_points_df(spark, points)), "cluster_no"
        )
        == labels
    )


def test_merge_region_processes_points_in_tile_order(small_tiles):
    points = np.random.default_rng(14).permutation(200)[:, None] * 1.0
    region = {
        "id": np.arange(200),
        "weight": np.ones(200, int),
        "height": np.zeros(200),
    }
    (unmerged,) = ward._merge_region({**region, "point": points}, (), horizon=0.5)
    assert unmerged["point"].tolist() == points[unmerged["id"]].tolist()
    assert np.abs(unmerged["point"][:, 0] - np.arange(200)).max() < tiles.TILE_ROWS


def test_nested_clusters_assign_duplicate_points_to_same_cluster(spark):
    nested_df = ward.nested_clusters(
        create_points_df(spark, [5, 5, 0, 0, 1, 5]), ks=[2, 3, 4]
    )
    assert collect_column(nested_df, "cluster_2") == [0, 0, 1, 1, 1, 0]
    assert (
        collect_column(nested_df, "cluster_3")
        == collect_column(nested_df, "cluster_4")
        == [0, 0, 1, 1, 2, 0]
    )


def assert_dbscan_matches_reference(spark, points, ids, eps, min_samples):
    labelled_df = dbscan.dbscan(create_points_df(spark, points, ids), eps, min_samples)
    actual = collect_column(labelled_df, "cluster_no"), collect_column(
        labelled_df, "is_core"
    )
    assert actual == brute_force.dbscan(points, eps, min_samples)


def test_dbscan(spark, cloud, small_tiles):
    ids, points = cloud
    assert_dbscan_matches_reference(spark, points, ids, 0.8, 5)


def test_dbscan_on_large_input_code_paths(spark, cloud, small_tiles, no_shortcuts):
    ids, points = cloud
    assert_dbscan_matches_reference(spark, points, ids, 0.95, 6)


def test_dbscan_radius_is_inclusive(spark, small_tiles):
    points = np.random.default_rng(3).integers(0, 25, (400, 2)) + 1000.0
    assert_dbscan_matches_reference(spark, points, None, 1.0, 4)


def test_component_search_skips_already_connected_points(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 64)
    region = {
        "id": np.arange(4000),
        "point": np.random.default_rng(18).random((4000, 3)),
    }
    region["point"][2000:] += 10
    query_counts = []
    original_meetings = tiles.Tiles.meetings

    def spy_meetings(*args):
        for rows, members in original_meetings(*args):
            query_counts.append(len(rows))
            yield rows, members

    monkeypatch.setattr(tiles.Tiles, "meetings", spy_meetings)
    component_ids = dbscan._components_at_home(region, 1.0, 1.0)
    assert (
        brute_force.relabel_by_first_occurrence(component_ids)
        == [0] * 2000 + [1] * 2000
    )
    assert sum(query_counts) < 3 * 4000


def test_border_point_gets_lowest_label_without_merging_clusters(spark):
    points = create_points_df(spark, [0, 0.25, 0.5, 1, 2, 3, 3.5, 3.75, 4, 10])
    labelled_df = dbscan.dbscan(points, eps=1, min_samples=4)
    assert collect_column(labelled_df, "cluster_no") == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]


@pytest.mark.parametrize(
    ("points", "labels"), [([], []), ([1, 1], [-1, -1]), ([1] * 5, [0] * 5)]
)
def test_dbscan_on_empty_and_tiny_inputs(spark, points, labels):
    assert (
        collect_column(dbscan.dbscan(create_points_df(spark, points)), "cluster_no")
        == labels
    )


def test_dbscan_with_slack_is_bounded_by_strict_and_relaxed_radii(spark, small_tiles):
    points = counts_and_amounts(np.random.default_rng(4))
    labelled_df = dbscan.dbscan(create_points_df(spark, points), 0.7, 5, slack=0.3)
    labels, is_core = (
        np.array(collect_column(labelled_df, name))
        for name in ("cluster_no", "is_core")
    )
    within_strict, within_relaxed = (
        brute_force.pairwise_distances(points) <= radius for radius in (0.7, 0.91)
    )
    same_cluster = labels[:, None] == labels
    assert (
        is_core[within_strict.sum(axis=1) >= 5].all()
        and not is_core[within_relaxed.sum(axis=1) < 5].any()
    )
    assert same_cluster[within_strict & is_core & is_core[:, None]].all()
    assert (labels[(within_strict & is_core).any(axis=1)] >= 0).all()
    assert (within_relaxed & is_core & same_cluster).any(axis=1)[labels >= 0].all()
    assert labels[is_core].tolist() == brute_force.relabel_by_first_occurrence(
        labels[is_core]
    )
    for core_points in brute_force.groups(points[is_core], labels[is_core]):
        assert set(brute_force.dbscan(core_points, 0.91, 1)[0]) == {0}


def test_radius_sweep(spark, small_tiles):
    points = blobs_with_copies(np.random.default_rng(5))
    for row in dbscan.sweep_radius(
        create_points_df(spark, points), [0.4, 0.7, 1.1]
    ).collect():
        labels, is_core = brute_force.dbscan(points, row.eps, 5)
        border_count = len(points) - sum(is_core) - labels.count(-1)
        assert row[1:] == (
            max(labels) + 1,
            sum(is_core),
            border_count,
            labels.count(-1),
        )


def test_k_distance_curve(spark, cloud, small_tiles):
    ids, points = cloud
    curve_df = k_distance_curve(create_points_df(spark, points, ids))
    expected = np.sort(brute_force.pairwise_distances(points))[:, 4]
    assert collect_column(curve_df, "k_distance") == pytest.approx(expected, abs=1e-12)
    assert collect_column(curve_df, "k_distance", "curve_position") == pytest.approx(
        np.sort(expected)
    )
    assert sorted(collect_column(curve_df, "curve_position")) == list(
        range(1, len(points) + 1)
    )


def test_k_distance_is_null_without_enough_points(spark):
    assert (
        collect_column(
            k_distance_curve(create_points_df(spark, [1, 2, 2, 3])), "k_distance"
        )
        == [None] * 4
    )


@pytest.mark.parametrize("coordinate", ["NULL", "'NaN'", "'-inf'"])
def test_points_must_be_finite(spark, coordinate):
    with pytest.raises(ValueError, match="3 points"):
        Points.of(spark.range(3).selectExpr("id", f"double({coordinate}) AS x"), ["x"])


def test_regions_are_balanced_on_skewed_data(spark, monkeypatch):
    monkeypatch.setattr(regions, "REGION_ROWS", 200)
    points = np.random.default_rng(6).normal(size=(6000, 5))
    points[:2000] *= 1e-6
    sizes_df = (
        regions.Regions.by_location(create_points_df(spark, points))
        .rows.groupBy("region")
        .count()
    )
    assert max(collect_column(sizes_df, "count", "region")) < 3 * 200


def test_regions_are_ordered_by_descending_size():
    sample = np.random.default_rng(16).exponential(size=(2000, 3))
    sizes = np.bincount(
        regions._assign_regions(regions._build_partition_tree(sample, 12), sample)
    ).tolist()
    assert sizes == sorted(sizes, reverse=True) and min(sizes) > 0


def test_tile_size_is_bounded_and_small_radius_query_visits_few_tiles():
    points = np.random.default_rng(9).random((100_000, 2))
    points[:5000] = 0.5
    tile_index = tiles.Tiles.of(points)
    all_tiles = [
        members for _, members in tile_index.meetings(points[:1], np.array([np.inf]))
    ]
    assert sorted(np.concatenate(all_tiles)) == list(range(len(points)))
    assert max(map(len, all_tiles)) <= tiles.TILE_ROWS
    assert len(list(tile_index.meetings(points[-1:], np.array([1e-6])))) <= 4


def test_tile_range_query_reads_few_coordinates(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 32)
    points = np.random.default_rng(17).random((4000, 9))
    read_counts = []
    original_gap = tiles.squared_gap_to_box
    tile_index = tiles.Tiles.of(points)
    squared_radii = np.full(len(points), 1e-3)

    def spy_gap(axes, low, high):
        read_counts.append(axes.size)
        return original_gap(axes, low, high)

    monkeypatch.setattr(tiles, "squared_gap_to_box", spy_gap)
    actual = [
        (row, tile[0])
        for rows, tile in tile_index.meetings(points, squared_radii)
        for row in rows
    ]
    expected = [
        (row, tile[0])
        for _, tile in tile_index.homes(points)
        for row in np.flatnonzero(
            original_gap(points.T, points[tile].min(0), points[tile].max(0))
            <= squared_radii
        )
    ]
    assert sorted(actual) == sorted(expected)
    assert sum(read_counts) < 5 * points.size


def test_results_match_brute_force_when_region_count_is_capped(
    spark, cloud, small_tiles, monkeypatch
):
    monkeypatch.setattr(regions, "MAX_REGIONS", 3)
    ids, points = cloud
    actual = collect_merges(create_points_df(spark, points, ids))
    assert_same_dendrogram(actual, brute_force.ward(points), ids.tolist())
    assert_dbscan_matches_reference(spark, points, ids, 0.8, 5)


def test_graph_contraction_handles_chains_and_hubs(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 30)
    chain = np.random.default_rng(7).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (-4, -5),
        (7, 7),
    ]
    actual = components.connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([999, *range(500, 600)], 500)
    expected |= {-4: -5, -5: -5}
    assert sorted(actual.rows.select("node", "component").collect()) == sorted(
        expected.items()
    )
