"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

The index is a DataFrame with one row per shard and can be stored as Parquet. A search cogroups
query blocks with shard groups and merges the results. Both sides are bounded in size, which bounds
the work per task.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log,
    pmod,
    row_number,
    size,
    xxhash64,
)

from patronlens.clustering.blocks import (
    Block,
    concat_blocks,
    map_blocks,
    single_row_block,
    group_sorted_blocks,
)
from patronlens.llm.batches import concat_ranges, register_pickle_by_value
from patronlens.llm.columns import hash_uniform
from patronlens.llm.hnsw import NO_NEIGHBOUR, SEARCH_BATCH_SIZE, Graph
from patronlens.sources.workspace import materialize

# Node i of a shard holds the i-th vector and the ids in ids[id_offsets[i]:id_offsets[i + 1]].
INDEX_SCHEMA = {
    "shard": "bigint",
    "dimension": "bigint",
    "degree": "bigint",
    "ids": "array<bigint>",
    "id_offsets": "array<bigint>",
    "vectors": "array<double>",
    "layer_sizes": "array<bigint>",
    "links": "array<int>",
}


def build_index(
    df: DataFrame,
    shard_rows: int = 16_384,
    degree: int = 24,
    beam: int = 100,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Index all valid vectors, hash-partitioned into shards of about ``shard_rows`` rows.

    A row is skipped if its key is null or its vector is null, all zeros, or contains a null or
    non-finite value. Shorter vectors are zero-padded and duplicate rows are removed. Identical
    vectors share a node, so duplicates cannot degrade the graph. Distinct vectors with the same key
    are all indexed and are sharded independently.

    Each node gets ``degree`` links, chosen from the ``beam`` nearest candidates found on insertion.
    Increasing either improves recall but slows down the build.
    """
    valid_vectors = _filter_valid_vectors(df, key_col, vector_col)
    num_rows, dimension = valid_vectors.agg(count("*"), F.max(size("vector"))).first()
    sharded = valid_vectors.distinct().select(
        pmod(xxhash64("id", "vector"), lit(ceil(num_rows / shard_rows) or 1)).alias(
            "shard"
        ),
        "id",
        expr(_resize_vector_sql(dimension or 0)),
        floor(-log(float(degree), hash_uniform(col("vector")))).alias("level"),
    )

    def index_shards(batches: Iterator[Block]) -> Iterator[Block]:
        for shard, blocks in group_sorted_blocks(batches, "shard"):
            yield single_row_block(
                shard=shard, **_build_shard_index(concat_blocks(blocks), degree, beam)
            )

    partitioned = sharded.repartition("shard").sortWithinPartitions("shard")
    return materialize(map_blocks(partitioned, index_shards, INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 160,
    skip_own_key: bool = True,
    block_rows: int = 32_768,
    shards_per_task: int = 2,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each valid query.

    The output columns are ``query_id``, ``rank``, the neighbour's key and ``score``. The score is
    the inner product of the original vectors, summed left to right in double precision. Ranks start
    at 1 and ties go to the smaller key. A wider ``beam`` improves recall. With ``skip_own_key``,
    rows with the query's own key are excluded. Results for queries that share a key are merged into
    a single top-k list.
    """
    register_pickle_by_value()
    valid_queries = materialize(
        _filter_valid_vectors(queries, key_col, vector_col).distinct()
    )
    last_shard, dimension = index.agg(F.max("shard"), F.max("dimension")).first()
    last_block = valid_queries.count() // block_rows
    last_group = (last_shard or 0) // shards_per_task
    replicated_queries = valid_queries.selectExpr(
        f"pmod(xxhash64(id, vector), {last_block + 1}L) AS block",
        f"explode(sequence(0L, {last_group}L)) AS shard_group",
        "id",
        _resize_vector_sql(dimension or 0),
    )
    replicated_shards = index.selectExpr(
        f"explode(sequence(0L, {last_block}L)) AS block",
        f"shard div {shards_per_task} AS shard_group",
        "*",
    )

    def search_shard_group(query_block: pa.Table, shards: pa.Table) -> pa.Table:
        query_ids = query_block["id"].to_numpy()
        query_vectors = query_block["vector"].combine_chunks().flatten().to_numpy()
        results = [
            {"query_id": query_ids[:0], "id": query_ids[:0], "score": query_vectors[:0]}
        ]
        for row in range(shards.num_rows if len(query_ids) else 0):
            shard = {
                name: _from_arrow_scalar(shards[name][row]) for name in INDEX_SCHEMA
            }
            results += _search_shard(
                shard, query_ids, query_vectors, k, max(beam, k + 1), skip_own_key
            )
        return pa.table(_select_top_k(concat_blocks(results), k))

    group_cols = ("block", "shard_group")
    candidates = (
        replicated_queries.groupBy(*group_cols)
        .cogroup(replicated_shards.groupBy(*group_cols))
        .applyInArrow(search_shard_group, "query_id bigint, id bigint, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(key_col), "score"
    )
    return ranked.filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    typed = df.select(
        col(key_col).cast("bigint").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _resize_vector_sql(dimension: int) -> str:
    padded = f"concat(vector, array_repeat(0D, {dimension} - size(vector)))"
    return f"slice({padded}, 1, {dimension}) AS vector"


def _build_shard_index(rows: Block, degree: int, beam: int) -> Block:
    unique_vectors, first_indices, inverse_indices = np.unique(
        rows["vector"], axis=0, return_index=True, return_inverse=True
    )
    levels = rows["level"][first_indices]
    # Shuffle within each level: inserting sorted vectors region by region lowers graph quality.
    order = np.lexsort((np.random.default_rng(0).permutation(len(levels)), -levels))
    nodes, ids = np.unique(
        np.stack([np.argsort(order)[inverse_indices], rows["id"]]), axis=1
    )
    graph = Graph.build(
        _scale_to_float32(unique_vectors[order]), levels[order], degree, beam
    )
    return {
        "dimension": unique_vectors.shape[1],
        "degree": degree,
        "ids": ids,
        "id_offsets": np.searchsorted(nodes, np.arange(len(order) + 1)),
        "vectors": unique_vectors[order].ravel(),
        "layer_sizes": graph.layer_sizes,
        "links": graph.links,
    }


def _search_shard(
    shard: Block,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    beam: int,
    skip_own_key: bool,
) -> Iterator[Block]:
    vectors = shard["vectors"].reshape(-1, shard["dimension"])
    queries = queries.reshape(-1, shard["dimension"])
    graph = Graph(
        _scale_to_float32(vectors),
        shard["layer_sizes"],
        shard["links"],
        shard["degree"],
    )
    # A node's ids are sorted and share one score, so only the first k + 1 can reach the top k.
    id_counts = np.minimum(np.diff(shard["id_offsets"]), k + 1)
    for start in range(0, len(query_ids), SEARCH_BATCH_SIZE):
        batch = queries[start : start + SEARCH_BATCH_SIZE]
        neighbours = graph.search(_scale_to_float32(batch, axis=1), beam)
        query_idx = np.nonzero(neighbours != NO_NEIGHBOUR)[0]
        node_idx = neighbours[neighbours != NO_NEIGHBOUR]
        scores = np.cumsum(batch[query_idx] * vectors[node_idx], axis=1)[:, -1]
        candidates = {
            "query_id": np.repeat(query_ids[start + query_idx], id_counts[node_idx]),
            "id": shard["ids"][
                concat_ranges(shard["id_offsets"][node_idx], id_counts[node_idx])
            ],
            "score": np.repeat(scores, id_counts[node_idx]),
        }
        keep_mask = (candidates["query_id"] != candidates["id"]) | (not skip_own_key)
        yield _select_top_k(
            {name: column[keep_mask] for name, column in candidates.items()}, k
        )


def _select_top_k(candidates: Block, k: int) -> Block:
    order = np.lexsort((candidates["id"], -candidates["score"], candidates["query_id"]))
    query_ids = candidates["query_id"][order]
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k
    ]
    return {name: column[top_indices] for name, column in candidates.items()}


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to [-1, 1] to avoid float32 overflow. Scaling preserves the order of inner products."""
    max_abs = np.abs(vectors).max(axis=axis, keepdims=True)
    return (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)


def _from_arrow_scalar(scalar: pa.Scalar) -> np.ndarray | int:
    return scalar.values.to_numpy() if pa.types.is_list(scalar.type) else scalar.as_py()
