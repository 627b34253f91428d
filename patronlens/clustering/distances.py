"""Euclidean distances between two blocks of points.

Matrix multiplication approximates all pairwise distances quickly but introduces rounding error.
Results sensitive to that error, such as thresholds and ties, are recomputed exactly from the
coordinate differences.
"""

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_CELLS = 131_072
# A square distance tile of this size fits in the CPU cache together with both factor matrices.
TILE_ROWS = 256
_PRODUCT_ERROR = 1e-14
_ERROR_TOLERANCE = {np.float64: _PRODUCT_ERROR, np.float32: 1e-5}
# The float32 tolerance holds for dot products up to this length, with values in this range.
_COARSE_WIDTH, _COARSE_RANGE = 64, (1e-25, 1e25)

# A rank-one term: the outer product of per-query values and per-member values.
Term = tuple[np.ndarray, np.ndarray | float]


def squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the exact squared distances between corresponding rows."""
    return np.square(a - b).sum(axis=-1)


def chunk_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices sized so that each chunk with ``num_cols`` columns fits in the CPU cache."""
    return _iter_slices(num_rows, max(1, CHUNK_CELLS // max(num_cols, 1)))


def screen(
    queries: np.ndarray,
    members: np.ndarray,
    less: Sequence[Term] = (),
    coarse: bool = False,
) -> Iterator[tuple[slice, np.ndarray, float]]:
    """Yield each query chunk's slice, approximate squared distances to all members and error bound.

    Each value is a lower bound, so identical points give 0 or less, and it underestimates by at
    most the error bound. The non-negative terms in ``less`` are subtracted in the same pass; they
    are rounded up, which the error bound does not cover. The output buffer is reused, so each chunk
    overwrites the previous one.

    With ``coarse``, single precision is used if the values fit its range. This is twice as fast but
    has a larger error.
    """
    left, right = _build_distance_factors(queries, members, less, coarse)
    query_norms = left[:, -2]
    max_member_norm = right[-1].max()
    tolerance = _ERROR_TOLERANCE[right.dtype.type]
    buffer = _allocate_aligned_buffer(max(CHUNK_CELLS // 2, len(members))).view(
        right.dtype
    )
    for rows in chunk_slices(len(queries), right.itemsize // 4 * len(members)):
        error_bound = 4 * tolerance * (query_norms[rows].max() + max_member_norm)
        yield rows, _matmul_into_buffer(left[rows], right, buffer), error_bound


def iter_pairwise_distances(
    queries: np.ndarray, members: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each tile's query slice, member slice and distances, accurate to ten digits.

    The output buffer is reused, so each tile overwrites the previous one. Sorted input is faster,
    because a tile is scanned for close pairs only if its query and member bounding boxes are close.
    """
    left, right = _build_distance_factors(queries, members)
    # Only close pairs lose precision, and their two norms sum to under three times the member's.
    member_thresholds = 4e9 * _PRODUCT_ERROR * 3 * right[-1]
    tile_thresholds = np.maximum.reduceat(
        member_thresholds, np.arange(0, len(members), TILE_ROWS)
    )
    low, high = _tile_bounding_boxes(right[:-2] / -2)
    box_sq_dists = squared_box_distance(
        low[:, None], high[:, None], *_tile_bounding_boxes(left.T[:-2])
    )
    left = np.ascontiguousarray(left)
    buffer = _allocate_aligned_buffer(TILE_ROWS**2)
    for cols, threshold, query_box_sq_dists in zip(
        _iter_slices(len(members), TILE_ROWS), tile_thresholds, box_sq_dists
    ):
        right_tile = np.ascontiguousarray(right[:, cols])
        for rows, box_sq_dist in zip(
            _iter_slices(len(queries), TILE_ROWS), query_box_sq_dists
        ):
            sq_dists = _matmul_into_buffer(left[rows], right_tile, buffer)
            if box_sq_dist <= threshold and sq_dists.min() <= threshold:
                query_idx, member_idx = np.divmod(
                    np.flatnonzero(sq_dists <= threshold), right_tile.shape[1]
                )
                pairs = queries[rows][query_idx], members[cols][member_idx]
                sq_dists[query_idx, member_idx] = squared_distance(*pairs)
            yield rows, cols, np.sqrt(sq_dists, out=sq_dists)


def within(
    queries: np.ndarray, members: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Yield, per query chunk, a boolean mask of the members within ``radius`` of each query."""
    for rows, sq_dists, error_bound in screen(queries, members):
        margin = error_bound + _PRODUCT_ERROR * radius**2
        in_range = sq_dists <= radius**2 + margin
        is_borderline = in_range & (sq_dists >= radius**2 - margin)
        if is_borderline.any():
            query_idx, member_idx = np.nonzero(is_borderline)
            exact_dists = np.sqrt(
                squared_distance(queries[rows][query_idx], members[member_idx])
            )
            in_range[query_idx, member_idx] = exact_dists <= radius
        yield in_range


def nearest(
    queries: np.ndarray, members: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest members, nearest first."""
    indices = np.empty((len(queries), min(k, len(members))), dtype=np.int64)
    for rows, sq_dists, _ in screen(queries, members):
        for rank in range(indices.shape[1]):
            indices[rows, rank] = sq_dists.argmin(axis=1)
            sq_dists[np.arange(len(sq_dists)), indices[rows, rank]] = np.inf
    distances = np.sqrt(squared_distance(queries[:, None], members[indices]))
    order = distances.argsort(axis=1)
    return np.take_along_axis(indices, order, 1), np.take_along_axis(
        distances, order, 1
    )


def squared_box_distance(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the squared distance between boxes. A point is a zero-size box."""
    axis_gaps = np.maximum(np.maximum(other_low - high, low - other_high), 0)
    return np.einsum("...i,...i", axis_gaps, axis_gaps) * (1 - _PRODUCT_ERROR)


def squared_gap_to_box(
    axes: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the squared distance from each point to one bounding box.

    ``axes`` has one row per dimension, so each vectorised operation runs over long rows.
    """
    axis_gaps = np.maximum(axes, low[:, None])
    np.minimum(axis_gaps, high[:, None], out=axis_gaps)
    axis_gaps -= axes
    return np.einsum("ij,ij->j", axis_gaps, axis_gaps) * (1 - _PRODUCT_ERROR)


def _iter_slices(count: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, count, step))


def _tile_bounding_boxes(axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max corners of every ``TILE_ROWS`` points, given one row per dimension."""
    starts = np.arange(0, axes.shape[1], TILE_ROWS)
    return (
        np.minimum.reduceat(axes, starts, 1).T,
        np.maximum.reduceat(axes, starts, 1).T,
    )


def _allocate_aligned_buffer(size: int) -> np.ndarray:
    """Allocate a cache-line-aligned buffer, so that SIMD instructions do not straddle two lines."""
    buffer = np.empty(size + 8)
    return buffer[-buffer.ctypes.data % 64 // 8 :]


def _matmul_into_buffer(
    left: np.ndarray, right: np.ndarray, buffer: np.ndarray
) -> np.ndarray:
    return np.matmul(
        left, right, out=buffer[: len(left) * right.shape[1]].reshape(len(left), -1)
    )


def _build_distance_factors(
    queries: np.ndarray,
    members: np.ndarray,
    less: Sequence[Term] = (),
    coarse: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Build two matrices whose product approximates the squared distances minus the ``less`` terms.

    Left rows are (query, terms, norm, 1) and right columns are (-2 * member, -terms, 1, norm),
    where norm is the squared L2 norm. Coordinates are centred on the mean of the members.
    """
    num_dims = members.shape[1]
    width = num_dims + len(less) + 2
    left = np.empty((width, len(queries)))
    right = np.empty((width, len(members)))
    query_coords = left[:num_dims]
    member_coords = right[:num_dims]
    query_coords[:], member_coords[:] = queries.T, members.T
    centre = member_coords.mean(axis=1, keepdims=True)
    query_coords -= centre
    member_coords -= centre
    left[-2], left[-1] = np.einsum("ij,ij->j", query_coords, query_coords), 1
    right[-2], right[-1] = 1, np.einsum("ij,ij->j", member_coords, member_coords)
    member_coords *= -2
    for row, (query_values, member_values) in enumerate(less, num_dims):
        left[row], right[row] = query_values, -member_values
    dtype = np.float32 if coarse and _fits_single_precision(left, right) else np.float64
    left[-2] *= 1 - _ERROR_TOLERANCE[dtype]
    right[-1] *= 1 - _ERROR_TOLERANCE[dtype]
    right[num_dims:-2] *= 1 + _ERROR_TOLERANCE[dtype]
    return left.astype(dtype, copy=False).T, right.astype(dtype, copy=False)


def _fits_single_precision(left: np.ndarray, right: np.ndarray) -> bool:
    min_value, max_value = _COARSE_RANGE
    in_range = (
        min_value < right[-1].min() and left.max(initial=right[-1].max()) < max_value
    )
    return in_range and len(right) <= _COARSE_WIDTH
