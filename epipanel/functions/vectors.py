"""Distance and nearest-neighbour helpers for a batch of points stored as matrix rows."""

from collections.abc import Iterator

import numpy as np

# Points that are equal to this many decimal places are treated as duplicates.
COPY_DECIMALS = 6

# Number of points per chunk, which bounds the memory used by the distance matrix.
_STEP = 512


def relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return a (points, centroids) score matrix whose rows rank the same as Euclidean distance."""
    return (centroids**2).sum(axis=1) / 2 - points @ centroids.T


def nearest_centre(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    return np.concatenate(
        [
            relative_distances(chunk, centroids).argmin(axis=1)
            for chunk in _iter_chunks(points)
        ]
    )


def find_cells_within_radius(
    points: np.ndarray,
    assigned_cells: np.ndarray,
    radii: np.ndarray,
    centroids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (point, other cell) indices where the boundary with the assigned cell is within the radius."""
    for rows in _iter_chunks(np.arange(len(points))):
        assigned_idx = np.arange(len(rows)), assigned_cells[rows]
        point_scores = relative_distances(points[rows], centroids)
        centroid_scores = relative_distances(centroids[assigned_idx[1]], centroids)
        centroid_distances = np.sqrt(
            2 * (centroid_scores - centroid_scores[assigned_idx][:, None]).clip(min=0)
        )
        within_radius = (
            point_scores - point_scores[assigned_idx][:, None]
            <= radii[rows, None] * centroid_distances
        )
        within_radius[assigned_idx] = False
        row_offsets, cells = np.nonzero(within_radius)
        yield rows[row_offsets], cells


def top_k_similar(
    queries: np.ndarray, candidates: np.ndarray, candidate_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` candidates with the highest dot product for each query.

    Candidates are sorted by ID first, so tie-breaking does not depend on input order.
    """
    k, id_order = min(k, len(candidates)), candidate_ids.argsort()
    partitioned = (
        (chunk @ candidates[id_order].T).argpartition(-k)
        for chunk in _iter_chunks(queries)
    )
    return np.vstack([id_order[indices[:, -k:]] for indices in partitioned])


def _iter_chunks(points: np.ndarray) -> Iterator[np.ndarray]:
    return (points[start : start + _STEP] for start in range(0, len(points), _STEP))
