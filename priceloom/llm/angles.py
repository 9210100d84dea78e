"""Inner product bounds from the angular triangle inequality.

If two vectors lie at angles ``s`` and ``t`` from a reference direction, the angle between them is at least
``|s - t|`` and at most ``min(s + t, 2 * pi - s - t)``. Each direction gives one such interval, and the true angle
lies in their intersection. The inner product is the cosine of that angle times the two norms.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Widen the bounds well beyond the rounding error of a cosine or an angle. Angle error is largest near 0 and pi.
_ANGLE_TOLERANCE = 1e-4
_COSINE_TOLERANCE = 1e-5
_KMEANS_ITERATIONS = 8


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix with one row each, right-padding shorter vectors with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    value_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, values.dtype)
    matrix[value_mask] = values
    return matrix


def inner(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products along the last axes, treating the shorter axis as zero-padded."""
    width = min(left.shape[-1], right.shape[-1])
    return left[..., :width] @ right[..., :width].T


def select_exact_dtype(max_norm_product: float) -> type[np.number]:
    """Return the fastest dtype that gives exact inner products of integer vectors within ``max_norm_product``.

    No partial sum of an inner product exceeds the product of the norms, and floats represent small integers exactly.
    """
    return next(
        (
            dtype
            for dtype in (np.float32, np.float64)
            if max_norm_product <= 2 ** np.finfo(dtype).nmant
        ),
        np.int64,
    )


def fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit unit-length centroids to the sample using spherical k-means with farthest-first initialisation.

    Bounds are tightest for vectors near a centroid, but are correct for any choice of directions.
    """
    points = _normalize(sample[sample.any(axis=1)])
    if not len(points):
        return np.ones((1, 1))
    centroids = points[:1]
    while len(centroids) < count:
        centroids = np.vstack(
            [centroids, points[inner(points, centroids).max(axis=1).argmin()]]
        )
    for _ in range(_KMEANS_ITERATIONS):
        membership = (
            inner(points, centroids).argmax(axis=1) == np.arange(count)[:, None]
        )
        new_centroids = _normalize(membership @ points)
        centroids = np.where(
            new_centroids.any(axis=1, keepdims=True), new_centroids, centroids
        )
    return centroids


def compute_norms_and_angles(
    vectors: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and its angle to each direction. Zero vectors are orthogonal to all directions."""
    cosines = inner(_normalize(vectors), directions).clip(-1, 1)
    return np.linalg.norm(vectors, axis=1), np.arccos(cosines).astype(np.float32)


def score_bounds(
    norm: float,
    angles: np.ndarray,
    candidate_norms: np.ndarray,
    candidate_angles: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return integer lower and upper bounds on a query vector's inner product with each candidate.

    ``candidate_angles`` has one column per candidate.
    """
    query_angles = angles[:, None]
    min_angle = np.abs(candidate_angles - query_angles).max(axis=0) - _ANGLE_TOLERANCE
    max_angle = (
        np.pi
        - np.abs(candidate_angles - (np.pi - query_angles)).max(axis=0)
        + _ANGLE_TOLERANCE
    )
    min_cosine = np.cos(np.minimum(max_angle, np.pi)) - _COSINE_TOLERANCE
    max_cosine = np.cos(np.maximum(min_angle, 0)) + _COSINE_TOLERANCE
    return np.floor(norm * candidate_norms * min_cosine), np.ceil(
        norm * candidate_norms * max_cosine
    )


def block_stats_aggregates(directions: int) -> dict[str, str]:
    """Return SQL aggregates for the min and max of ``norm`` and ``angles`` in a block of rows."""
    range_exprs = (
        f"struct(min(angles[{i}]) AS least, max(angles[{i}]) AS most)"
        for i in range(directions)
    )
    return {
        "least_norm": "min(norm)",
        "most_norm": "max(norm)",
        "ranges": f"array({', '.join(range_exprs)})",
    }


def block_score_upper_bound() -> str:
    """Return SQL for an upper bound on a query vector's score against any row in a block.

    The expression reads the query's ``norm`` and ``angles`` and the columns from :func:`block_stats_aggregates`.
    """
    min_angle_sql = "array_max(zip_with(angles, ranges, (own, theirs) -> greatest(theirs.least - own, own - theirs.most)))"
    max_cosine_sql = f"cos(greatest(0D, {min_angle_sql} - {_ANGLE_TOLERANCE}D)) + {_COSINE_TOLERANCE}D"
    return f"transform(array({max_cosine_sql}), cosine -> norm * greatest(cosine * least_norm, cosine * most_norm))[0]"


def _normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
