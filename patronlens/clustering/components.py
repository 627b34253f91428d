"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from patronlens.clustering.blocks import Block, concat_blocks, map_blocks
from patronlens.functions.expressions import aliased_exprs
from patronlens.operators.joins import lookup_join
from patronlens.sources.workspace import materialize

MAX_EDGES_PER_TASK = 250_000


class Components(NamedTuple):
    """Maps each non-isolated ``node`` to its ``component``; ``at_most`` bounds the row count."""

    rows: DataFrame
    at_most: int

    def rename(
        self,
        df: DataFrame,
        column: str,
        join_func: Callable[..., DataFrame] = lookup_join,
    ) -> DataFrame:
        """Replace the node ids in ``column`` with component ids. Isolated nodes keep their own id.

        If the column has no hot keys, ``even_join`` is a cheaper ``join_func``.
        """
        lookup_df = self.rows.selectExpr(f"node AS {column}", "component AS _component")
        joined_df = join_func(df, lookup_df, [column], at_most=self.at_most)
        return joined_df.withColumn(column, coalesce("_component", column)).drop(
            "_component"
        )


def connected_components(edges_df: DataFrame, depth: int = 0) -> Components:
    """Label each connected component of an edge list (columns ``a``, ``b``) by its lowest node id.

    While the graph is too large for one task, every node is contracted into the neighbour with the
    lowest hash. Each round removes a constant fraction of the nodes regardless of topology, so even
    a long chain needs only a logarithmic number of rounds.
    """
    edges_df = materialize(edges_df.filter("a != b"))
    num_edges = edges_df.count()
    if num_edges <= MAX_EDGES_PER_TASK:
        return Components(local_components(edges_df.coalesce(1)), 2 * num_edges)

    adjacency_df = edges_df.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
    )
    leader_exprs = aliased_exprs(
        component=f"min_by(neighbour, xxhash64({depth}, neighbour))"
    )
    leaders = Components(
        materialize(adjacency_df.groupBy("node").agg(*leader_exprs)), 2 * num_edges
    )
    contracted_df = leaders.rename(materialize(leaders.rename(edges_df, "a")), "b")
    deduped_df = contracted_df.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    leader_components = connected_components(deduped_df, depth + 1)
    labelled_df = materialize(leader_components.rename(leaders.rows, "component"))
    min_node_df = (
        labelled_df.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return Components(
        Components(min_node_df, num_edges).rename(labelled_df, "component"),
        2 * num_edges,
    )


def local_components(edges_df: DataFrame) -> DataFrame:
    """Compute each ``node``'s ``component`` per partition. Partitions must be of bounded size."""
    return map_blocks(edges_df, _union_find, {"node": "bigint", "component": "bigint"})


def union_pairs(parent: np.ndarray, pairs: np.ndarray) -> None:
    """Union the two nodes in each column of ``pairs``, updating the ``parent`` array in place."""
    while pairs.size:
        pairs = find_roots(parent, pairs)
        pairs = pairs[:, pairs[0] != pairs[1]]
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))


def find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return each node's root (the lowest node in its tree), compressing paths in place."""
    while ((ancestors := parent[parent[nodes]]) != parent[nodes]).any():
        parent[nodes] = ancestors
    return ancestors


def _union_find(blocks: Iterator[Block]) -> Iterator[Block]:
    parts = list(blocks)
    if not parts:
        return
    edges = concat_blocks(parts)
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    union_pairs(parent, endpoints.reshape(2, -1))
    yield {"node": nodes, "component": nodes[find_roots(parent, np.arange(len(nodes)))]}
