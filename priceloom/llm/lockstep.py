"""Align the token boundaries of two tokenizers with a two-pointer merge, vectorized over a batch of documents.

Each document has one pointer into its A tokens and one into its B tokens. The two current tokens overlap and form
a *link*. The pointer whose token ends first advances; if both end at the same offset, both advance and the alignment
group ends. Each link is encoded as a one-byte bitmask, its *move*, that records which tokens end there.
"""

import numpy as np

A_ENDS, B_ENDS = 1, 2
GROUP_END = A_ENDS | B_ENDS
# Maximum A tokens per lane (pointer pair). Long documents are split into lanes so they do not become stragglers.
_LANE_TOKENS = 256


def merge(a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray) -> np.ndarray:
    """Return the concatenated moves of all documents.

    ``a_ends`` and ``b_ends`` are token end offsets, in bytes, into the concatenated texts. ``a_bounds`` holds the
    document boundaries within the A tokens.
    """
    lane_bounds = np.union1d(a_bounds, np.arange(0, len(a_ends), _LANE_TOKENS))
    start_offsets = np.append(0, a_ends)[lane_bounds[:-1]]
    state = np.stack(
        [
            lane_bounds[:-1],
            np.searchsorted(b_ends, start_offsets, side="right"),
            lane_bounds[1:],
        ]
    )
    # The sum of the two pointers increases with every link, so it gives each link a unique index in text order.
    moves = np.zeros(len(a_ends) + len(b_ends), np.uint8)
    while state.size:
        a_index, b_index, a_stop = state
        end_diff = a_ends.take(a_index) - b_ends.take(b_index)
        advance_a = end_diff <= 0
        advance_b = end_diff >= 0
        moves[a_index + b_index] = A_ENDS * advance_a + B_ENDS * advance_b
        a_index += advance_a
        b_index += advance_b
        state = state.compress(a_index < a_stop, axis=1)
    return moves[moves > 0]


def link_indices(moves: np.ndarray, end_flag: int) -> np.ndarray:
    """Return the index of each link's A token, B token or group, as selected by ``end_flag``."""
    is_end = moves & end_flag == end_flag
    return np.cumsum(is_end) - is_end


def document_link_bounds(moves: np.ndarray, a_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit each document's links."""
    return np.append(0, np.flatnonzero(moves & A_ENDS) + 1)[a_bounds]
