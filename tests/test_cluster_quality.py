"""Test cluster quality metrics: silhouette, Calinski-Harabasz, Davies-Bouldin and adjusted Rand index."""

import numpy as np
import pytest

from patronlens.clustering import distances
from patronlens.sources.tables import create_local_df


def create_labelled_1d_points(spark, positions, **label_columns):
    rows = zip(range(len(positions)), map(float, positions), *label_columns.values())
    schema = ", ".join(
        ["id bigint, x double", *(f"{name} int" for name in label_columns)]
    )
    return create_local_df(spark, rows, schema)


def test_pairwise_distances_are_tiled_and_preserve_precision_for_close_pairs():
    rng = np.random.default_rng(6)
    members = rng.normal(scale=50, size=(700, 3))
    queries = np.vstack(
        [members[:300] + rng.normal(scale=1e-6, size=(300, 3)), members[-9:]]
    )
    actual = np.full((len(queries), len(members)), np.nan)
    for rows, columns, tile in distances.iter_pairwise_distances(queries, members):
        assert max(tile.shape) <= distances.TILE_ROWS
        actual[rows, columns] = tile
    expected = np.linalg.norm(queries[:, None] - members, axis=2)
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=0)
