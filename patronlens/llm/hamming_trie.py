"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

Pairs of trie nodes are traversed top-down and pruned once the distance between their prefixes
exceeds a threshold. Split the 64 bits into distance + 1 blocks. By the cycle lemma, any two close
fingerprints have a cyclic rotation of the blocks in which, for every j, the first j blocks differ
in fewer than j bits. One trie is therefore built per rotation, with a threshold that starts at 0
and increases by one per block. This misses no pairs and avoids a cross join in the dense upper
levels of the tries.

Spark expands the node pairs that are too large for a single task. Tasks traverse the rest in NumPy
and return a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from patronlens.clustering.blocks import Block, concat_blocks, map_blocks, take
from patronlens.clustering.components import find_roots, union_pairs
from patronlens.operators.joins import lookup_join
from patronlens.sources.workspace import materialize

FINGERPRINT_BITS = 64
MAX_NODE_KEYS = 1 << 17
BITS_PER_STEP = 4
PAIRS_AT_ONCE = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_node_keys: int = MAX_NODE_KEYS
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct fingerprints within ``max_distance`` bits.

    The edges form the same connected components as the full set of close pairs. A task holds at
    most three times ``max_node_keys`` fingerprints at once, plus one batch.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    num_blocks = max_distance + 1
    rotations = [FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks)]
    rotated_key = "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) AS key"
    keys = fingerprints.withColumn("turn", explode(lit(rotations))).selectExpr(
        "turn", rotated_key
    )
    cells = _partition_into_cells(keys, num_blocks, max_node_keys).repartition(
        "turn", "cell"
    )
    return map_blocks(
        cells.sortWithinPartitions("turn", "cell"),
        lambda batches: _find_cell_edges(batches, num_blocks),
        {"a": "bigint", "b": "bigint"},
    )


def _max_prefix_distance(depth: int | np.ndarray, num_blocks: int) -> int | np.ndarray:
    """Return the maximum Hamming distance allowed between two keys' first ``depth`` bits."""
    return (depth * num_blocks - (depth > 0)) // FINGERPRINT_BITS


def _partition_into_cells(
    keys: DataFrame, num_blocks: int, max_node_keys: int
) -> DataFrame:
    """Assign keys to size-bounded cells so that every pair within the threshold shares a cell."""

    def key_prefix(depth: int) -> Column:
        return shiftrightunsigned("key", FINGERPRINT_BITS - depth)

    def filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
        join_keys = ["turn", "node"]
        return lookup_join(df, nodes.select(join_keys).distinct(), join_keys, "inner")

    depth = FINGERPRINT_BITS // num_blocks
    keys = keys.withColumn("node", key_prefix(depth))
    oversized_nodes = materialize(
        keys.groupBy("turn", "node").count().filter(f"count > {max_node_keys}")
    )
    num_pending_pairs = oversized_nodes.count()
    flagged_keys = lookup_join(
        keys, oversized_nodes, ["turn", "node"], at_most=num_pending_pairs
    )
    assignments = [
        flagged_keys.filter("count IS NULL").selectExpr("turn", "node AS cell", "key")
    ]
    pairs = oversized_nodes.selectExpr("turn", "node AS a", "node AS b")
    while num_pending_pairs:
        depth = min(depth + BITS_PER_STEP, FINGERPRINT_BITS)
        active_keys = filter_by_nodes(
            keys, pairs.selectExpr("turn", "explode(array(a, b)) AS node")
        )
        keys = materialize(
            active_keys.withColumns({"parent": col("node"), "node": key_prefix(depth)})
        )
        pairs = materialize(
            _expand_child_pairs(pairs, keys, _max_prefix_distance(depth, num_blocks))
        )
        fits_in_task = greatest("size_a", "size_b") <= max_node_keys
        node_cells = materialize(
            _assign_node_cells(pairs.filter(fits_in_task), depth, max_node_keys)
        )
        assigned_keys = filter_by_nodes(keys, node_cells).join(
            node_cells, ["turn", "node"]
        )
        assignments.append(assigned_keys.select("turn", "cell", "key"))
        pairs = pairs.filter(~fits_in_task)
        num_pending_pairs = pairs.count()
    return reduce(DataFrame.unionByName, assignments)


def _expand_child_pairs(
    pairs: DataFrame, keys: DataFrame, max_distance: int
) -> DataFrame:
    """Expand node pairs into their child pairs within ``max_distance``, with each child's size."""
    children = materialize(keys.groupBy("turn", "parent", "node").count())
    return (
        pairs.selectExpr("turn", "a AS above_a", "b AS above_b")
        .join(children.toDF("turn", "above_a", "a", "size_a"), ["turn", "above_a"])
        .join(children.toDF("turn", "above_b", "b", "size_b"), ["turn", "above_b"])
        .filter(
            f"bit_count(a ^ b) <= {max_distance} AND (above_a != above_b OR a <= b)"
        )
        .select("turn", "a", "b", "size_a", "size_b")
    )


def _assign_node_cells(pairs: DataFrame, depth: int, max_node_keys: int) -> DataFrame:
    """Assign nodes to cells, packing a node's smaller partners together to limit its replication."""
    oriented_pairs = pairs.selectExpr(
        "turn",
        "if(size_a >= size_b, a, b) AS host",
        "if(size_a >= size_b, b, a) AS guest",
        "least(size_a, size_b) AS size",
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("turn", "host").orderBy("guest")
    )
    cell = xxhash64(
        lit(depth), "host", floor((cumulative_size - col("size")) / max_node_keys)
    )
    node = explode(array("host", "guest"))
    return (
        oriented_pairs.withColumn("cell", cell)
        .select("turn", "cell", node.alias("node"))
        .distinct()
    )


def _find_cell_edges(batches: Iterator[Block], num_blocks: int) -> Iterator[Block]:
    for rows in _rebatch_by_cell(batches):
        for rotation in np.unique(rows["turn"]).tolist():
            keys = np.unique(rows["key"][rows["turn"] == rotation].view(np.uint64))
            parents = np.arange(len(keys))
            for pairs in _iter_close_pairs(_Trie.of(keys), num_blocks):
                union_pairs(parents, pairs)
            non_roots = np.flatnonzero(parents != np.arange(len(keys)))
            fingerprints = (
                keys >> rotation
                | keys << (FINGERPRINT_BITS - rotation) % FINGERPRINT_BITS
            ).view(np.int64)
            yield {
                "a": fingerprints[non_roots],
                "b": fingerprints[find_roots(parents, non_roots)],
            }


def _rebatch_by_cell(batches: Iterator[Block]) -> Iterator[Block]:
    """Regroup sorted batches so that no cell is split across batches."""
    carryover = []
    for batch in batches:
        rows = concat_blocks([*carryover, batch])
        in_last_cell = (rows["cell"] == rows["cell"][-1]) & (
            rows["turn"] == rows["turn"][-1]
        )
        carryover = [take(rows, in_last_cell)]
        yield take(rows, ~in_last_cell)
    yield from carryover


class _Trie(NamedTuple):
    """A path-compressed binary trie. The leaves are stored first, in key order."""

    key: np.ndarray
    depth: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "_Trie":
        """Build a trie from sorted distinct keys, with one branch node per pair of adjacent keys."""
        num_leaves = len(keys)
        diff_bits = keys[1:] ^ keys[:-1]
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> shift
        branch_depths = FINGERPRINT_BITS - np.bitwise_count(diff_bits).astype(np.int64)
        children = np.zeros((2, 2 * num_leaves - 1), np.int64)
        # Merge subtrees bottom-up. A subtree's first and last leaves track its root and each other.
        subtree_root = np.arange(num_leaves)
        other_end = np.arange(num_leaves)
        for depth in np.unique(branch_depths)[::-1]:
            splits = np.flatnonzero(branch_depths == depth)
            children[:, num_leaves + splits] = (
                subtree_root[splits],
                subtree_root[splits + 1],
            )
            first = other_end[splits]
            last = other_end[splits + 1]
            other_end[first], other_end[last] = last, first
            subtree_root[first] = subtree_root[last] = num_leaves + splits
        depths = np.concatenate([np.full(num_leaves, FINGERPRINT_BITS), branch_depths])
        return cls(np.concatenate([keys, keys[:-1]]), depths, children)


def _iter_close_pairs(trie: _Trie, num_blocks: int) -> Iterator[np.ndarray]:
    """Yield leaf pairs within the distance threshold, traversing depth-first to limit memory use."""
    prefix_masks = np.array(
        [
            2**FINGERPRINT_BITS - 2 ** (FINGERPRINT_BITS - depth)
            for depth in range(FINGERPRINT_BITS + 1)
        ],
        np.uint64,
    )
    max_distances = _max_prefix_distance(np.arange(FINGERPRINT_BITS + 1), num_blocks)
    stack = [trie.children[:, trie.depth < FINGERPRINT_BITS]]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        shallower, deeper = np.where(
            trie.depth[pairs[0]] <= trie.depth[pairs[1]], pairs, pairs[::-1]
        )
        depth = trie.depth[shallower]
        distances = np.bitwise_count(
            (trie.key[shallower] ^ trie.key[deeper]) & prefix_masks[depth]
        )
        is_close = distances <= max_distances[depth]
        is_match = is_close & (depth == FINGERPRINT_BITS)
        should_expand = is_close & (depth < FINGERPRINT_BITS)
        yield np.stack([shallower[is_match], deeper[is_match]])
        if should_expand.any():
            children = trie.children[:, shallower[should_expand]].ravel()
            stack.append(np.stack([children, np.tile(deeper[should_expand], 2)]))
