"""Improved consistent weighted sampling (Ioffe, 2010) for estimating weighted Jaccard similarity."""

import numpy as np

_FEATURE_BATCH_SIZE = 128
# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def weighted_minhash(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a signature of ``n_samples`` 64-bit hashes for a set of 64-bit features with positive weights.

    Two sets collide on a sample with probability equal to their weighted Jaccard similarity. Random variates
    are derived by hashing the feature and the sample index, so no lookup table over all features is needed.
    """
    features = features.view(np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    min_ranks = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    columns = np.arange(n_samples)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        step, scale, shift = _draw_random_variates(features[batch], n_samples)
        level = np.floor(log_weights[batch, None] / step + shift)
        rank = np.log(scale) - step * (level - shift + 1)
        min_indices = rank.argmin(axis=0)
        selected_levels = level[min_indices, columns].astype(np.int64).view(np.uint64)
        is_new_min = rank[min_indices, columns] < min_ranks
        min_ranks[is_new_min] = rank[min_indices, columns][is_new_min]
        signature[is_new_min] = _mix_hashes(
            features[batch][min_indices] + selected_levels * _STEP
        )[is_new_min]
    return signature


def lsh_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Split the signature into ``n_bands`` equal bands and return one LSH key per band."""
    positional_hashes = _mix_hashes(
        signature + np.arange(len(signature), dtype=np.uint64) * _STEP
    )
    return positional_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)


def weighted_intersection(
    features: np.ndarray,
    weights: np.ndarray,
    other_features: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the sum of the minimum weights over the features common to both sets."""
    _, indices, other_indices = np.intersect1d(
        features, other_features, assume_unique=True, return_indices=True
    )
    return float(np.minimum(weights[indices], other_weights[other_indices]).sum())


def _draw_random_variates(
    features: np.ndarray, n_samples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return two Gamma(2, 1) variates and one uniform variate per feature and sample."""
    stream_offsets = np.arange(1, (5 * n_samples + 3) // 4 + 1, dtype=np.uint64) * _STEP
    bits = _mix_hashes(_mix_hashes(features.copy())[:, None] + stream_offsets).view(
        np.uint16
    )[:, : 5 * n_samples]
    uniform = ((bits + np.float32(0.5)) / np.float32(1 << 16)).reshape(
        len(features), 5, n_samples
    )
    return (
        -np.log(uniform[:, 0] * uniform[:, 1]),
        -np.log(uniform[:, 2] * uniform[:, 3]),
        uniform[:, 4],
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to ``values`` in place."""
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values
