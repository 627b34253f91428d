"""Test the sharded HNSW index against brute-force nearest-neighbour search."""

from collections import defaultdict

import numpy as np
import pytest

from patronlens.llm.hnsw import NO_NEIGHBOUR, Graph
from patronlens.llm.neighbours import build_index, search_index
from patronlens.llm.queries import nearest_neighbours, read_table
from patronlens.sources.tables import create_local_df
from tests.llm.support import in_order, with_colliding_columns


def create_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def collect_neighbours(results_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(results_df.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def compute_recall(results_df, vectors, k=20):
    recalls = []
    for query_id, neighbours in collect_neighbours(results_df).items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        assert neighbours == sorted(
            {(vec_id, scores[vec_id]) for vec_id, _ in neighbours},
            key=lambda p: (-p[1], p[0]),
        )
        recalls.append(len({vec_id for vec_id, _ in neighbours} & set(top_k)) / k)
    assert len(recalls) == len(vectors[::20])
    return np.mean(recalls)


def test_recall_on_persisted_index_with_skewed_norms_and_duplicate_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 24)) * rng.lognormal(0, 0.5, (6000, 1))
    vectors[::3] = 3 * vectors[0]
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    build_index(df, shard_rows=1500, degree=12, beam=50).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert index_df.selectExpr("count(*)", "sum(size(ids))").first() == (4, 6000)
    results_df = search_index(
        index_df, df.filter("vec_id % 20 = 0"), beam=50, block_rows=100
    )
    assert compute_recall(results_df, vectors) >= 0.97


def test_hot_keys_and_duplicate_rows_do_not_skew_shards(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 4)).tolist()
    rows = [(max(key, 299), vector) for key, vector in enumerate(vectors)]
    index_df = build_index(
        create_embeddings_df(spark, rows + rows[-1:] * 450), shard_rows=150
    )
    num_indexed, max_shard_size = index_df.selectExpr(
        "sum(size(ids))", "max(size(ids))"
    ).first()
    assert num_indexed == 900 and max_shard_size <= 150


def test_layers_are_node_prefixes_in_flat_array_without_duplicate_links():
    rng = np.random.default_rng(1)
    levels = np.sort(rng.geometric(0.75, 600) - 1)[::-1]
    graph = Graph.build(
        rng.normal(size=(600, 8)).astype(np.float32), levels, degree=4, beam=20
    )
    layers = [graph.layer(level) for level in range(levels[0] + 1)]
    assert len(layers) > 2 and sum(layer.size for layer in layers) == len(graph.links)
    for layer in layers:
        for node, links in enumerate(layer):
            neighbours = links[links != NO_NEIGHBOUR].tolist()
            assert len({node, *neighbours}) == len(neighbours) + 1 and max(
                neighbours, default=0
            ) < len(layer)


def test_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (3, [1.0]),
        (-1, [1.0, 7.0]),
        (4, [-1e200, 0.0]),
    ]
    df = with_colliding_columns(
        create_embeddings_df(spark, [*rows, (None, [9.0]), *enumerate(invalid, 10)])
    )
    index_df = build_index(df, shard_rows=2)
    queries_df = df.filter("vec_id >= 5")
    assert collect_neighbours(search_index(index_df, queries_df)) == {
        5: [(-1, 1.0), (3, 1.0), (4, -1e200)]
    }
    with_self_df = search_index(index_df, queries_df, k=3, skip_own_key=False)
    assert collect_neighbours(with_self_df) == {5: [(-1, 1.0), (3, 1.0), (5, 1.0)]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    index_df = build_index(create_embeddings_df(spark, rows))
    assert (
        search_index(index_df, create_embeddings_df(spark, [(0, [1.0])])).collect()
        == []
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    rows = in_order(read_table(spark, data_dir, "embeddings"), "vec_id")
    vectors = np.array([row.embedding for row in rows])
    assert compute_recall(nearest_neighbours(spark, data_dir), vectors) >= 0.99
