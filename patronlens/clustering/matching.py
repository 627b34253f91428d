"""Cluster label alignment, which keeps labels stable from one fit to the next."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get

from patronlens.functions.expressions import typed_literal
from patronlens.sources.workspace import materialize


def align_cluster_labels(
    old_df: DataFrame, new_df: DataFrame, k: int
) -> tuple[np.ndarray, DataFrame]:
    """Relabel the clusters in ``new_df`` so that as many customers as possible keep their label.

    Both inputs have ``id`` and a ``cluster_no`` below ``k``. Returns the aligned label for each new
    cluster, and each customer's ``status``, ``old_cluster``, ``new_cluster`` and ``has_moved``.
    Only the k x k contingency table is collected to the driver.
    """
    joined_df = materialize(
        old_df.selectExpr("id", "cluster_no AS old_cluster").join(
            new_df.selectExpr("id", "cluster_no AS new_cluster"), "id", "full"
        )
    )
    contingency = np.zeros((k, k), np.int64)
    for row in (
        joined_df.dropna().groupBy("new_cluster", "old_cluster").count().collect()
    ):
        contingency[row.new_cluster, row.old_cluster] = row["count"]
    label_map = solve_linear_assignment(contingency)
    aligned_label = get(
        typed_literal(label_map.tolist(), "array<int>"), F.col("new_cluster")
    )
    return label_map, joined_df.withColumn("new_cluster", aligned_label).selectExpr(
        "id",
        """CASE WHEN old_cluster IS NULL THEN 'added' WHEN new_cluster IS NULL THEN 'removed'
            ELSE 'kept' END AS status""",
        "old_cluster",
        "new_cluster",
        "coalesce(old_cluster != new_cluster, false) AS has_moved",
    )


def solve_linear_assignment(weights: np.ndarray) -> np.ndarray:
    """Assign a distinct column to each row of a square integer matrix, maximising total weight.

    Uses the Hungarian method (Kuhn, 1955): each row in turn is matched along the shortest
    augmenting path, and column potentials keep the reduced costs non-negative.
    """
    size = len(weights)
    row_to_col = np.full(size, -1)
    col_to_row = np.full(size, -1)
    potential = np.zeros(size, np.int64)
    for free_row in range(size):
        cost = potential - weights[free_row]
        predecessor = np.full(size, free_row)
        visited = np.zeros(size, bool)
        while (
            row := col_to_row[col := np.flatnonzero(~visited)[cost[~visited].argmin()]]
        ) >= 0:
            visited[col] = True
            new_cost = (
                cost[col]
                + (potential - weights[row])
                - (potential[col] - weights[row, col])
            )
            improved = ~visited & (new_cost < cost)
            cost[improved], predecessor[improved] = new_cost[improved], row
        potential[visited] += cost[col] - cost[visited]
        while col >= 0:
            row = col_to_row[col] = predecessor[col]
            col, row_to_col[row] = row_to_col[row], col
    return row_to_col
