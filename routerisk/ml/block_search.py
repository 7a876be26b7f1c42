"""Executor-side k-nearest-neighbour search within a single bounded-size block."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOUR_COLUMNS_DDL = "neighbours array<bigint>, distances array<double>"

# Sized so that a batch's pairwise distances fit in the CPU cache.
_PAIRS_PER_BATCH = 32_768

# Search windows of these sizes around each query first. Scan the full block only if nearer points may lie outside.
_WINDOW_SIZES = (48, 192)


def search_block(queries: pa.Table, block: pa.Table, k: int, axis: int) -> pa.Table:
    """Append the ids of each query's nearest `neighbours` in the block, and their `distances`.

    Queries from other blocks must include `id` and `vector`; queries from this block are looked up by `place`.
    The search is exact for any `axis`, and fastest on a dimension along which the block's points are widely spread.
    """
    block = block.sort_by("place")
    ids = block["id"].to_numpy()
    points = _to_matrix(block["vector"])
    from_this_block = "vector" not in queries.column_names
    if from_this_block:
        query_rows = block.take(queries["place"].to_numpy() - block["place"][0].as_py())
        queries = queries.append_column("id", query_rows["id"]).append_column(
            "vector", query_rows["vector"]
        )

    query_vectors = _to_matrix(queries["vector"]) if len(queries) else points[:0]
    n_neighbours = min(k, len(points) - 1 if from_this_block else len(points))
    neighbours, distances = _find_nearest(
        query_vectors, queries["id"].to_numpy(), points, ids, n_neighbours, axis
    )
    return queries.append_column(
        "neighbours", _to_list_array(neighbours)
    ).append_column("distances", _to_list_array(distances))


def _find_nearest(
    queries: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    k: int,
    axis: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and distances of each query's `k` nearest points, excluding itself. Break ties by `axis` order."""
    # Most dimensions are constant within a block, so compute their contribution to the distance once per query.
    is_varying = (points != points[0]).any(axis=0)
    base_sq_dists = np.square(queries[:, ~is_varying] - points[0, ~is_varying]).sum(
        axis=1, keepdims=True
    )

    order = points[:, axis].argsort(kind="stable")
    ids = ids[order]
    coords_by_dim = {dim: points[order, dim] for dim in np.flatnonzero(is_varying)}
    axis_coords = np.concatenate([[-np.inf], points[order, axis], [np.inf]])
    centres = np.searchsorted(axis_coords[1:-1], queries[:, axis])

    neighbours = np.empty((len(queries), k), np.int64)
    best_sq_dists = np.empty((len(queries), k))
    pending = np.arange(len(queries) if k else 0)
    for width in (
        *(width for width in _WINDOW_SIZES if k < width < len(points)),
        len(points),
    ):
        if not len(pending):
            break
        starts = np.clip(centres - width // 2, 0, len(points) - width)
        for batch in np.array_split(
            pending, math.ceil(len(pending) * width / _PAIRS_PER_BATCH)
        ):
            sq_dists = np.where(
                _extract_windows(ids, starts[batch], width) == query_ids[batch, None],
                np.inf,
                base_sq_dists[batch],
            )
            for dim, values in coords_by_dim.items():
                diffs = _extract_windows(values, starts[batch], width)
                diffs -= queries[batch, dim, None]
                sq_dists += np.square(diffs, out=diffs)
            columns, best_sq_dists[batch] = _pop_smallest(sq_dists, k)
            neighbours[batch] = ids[starts[batch, None] + columns]
        query_coords = queries[pending, axis]
        pending_starts = starts[pending]
        outside_bound = np.minimum(
            query_coords - axis_coords[pending_starts],
            axis_coords[pending_starts + width + 1] - query_coords,
        )
        kth_sq_dist = best_sq_dists[pending, -1]
        # Duplicates of a query outside its window sort after those inside, so a zero distance is final.
        pending = pending[
            ~((kth_sq_dist < np.square(outside_bound)) | (kth_sq_dist == 0))
        ]
    return neighbours, np.sqrt(best_sq_dists)


def _extract_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a new matrix with one row of `width` consecutive values per index in `starts`."""
    return np.ndarray(
        (len(values) - width + 1, width),
        values.dtype,
        values,
        strides=values.strides * 2,
    )[starts]


def _pop_smallest(sq_dists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's `k` smallest entries, setting them to infinity in place."""
    rows = np.arange(len(sq_dists))
    columns = np.empty((len(rows), k), np.intp)
    smallest = np.empty((len(rows), k))
    for rank in range(k):
        columns[:, rank] = closest = sq_dists.argmin(axis=1)
        smallest[:, rank] = sq_dists[rows, closest]
        sq_dists[rows, closest] = np.inf
    return columns, smallest


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
