"""Apply the ranked merges of a BPE vocabulary to a batch of independent fragments."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

from priceloom.llm.support.ragged import lengths_to_bounds

_MERGED_SENTINEL = -1
# A cell packs a token id (low 32 bits) with the rank of the rule that merges it with the next token (high 32 bits).
_TOKEN_MASK = (1 << 32) - 1
_NO_RULE = (1 << 31) - 1
# Vectorized merging takes up to one step per symbol. Above this length, a heap produces the same tokens faster.
_MAX_VECTORIZED_LENGTH = 128


class MergeRules:
    """BPE rules ``(left, right, merged)`` over token ids. Earlier rules take priority; ties go to the leftmost pair."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T.copy()
        self._pairs = pd.Index(left << 32 | right)
        if not self._pairs.is_unique:
            raise ValueError("every merge must be listed once")

    def apply(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each fragment of ``symbols`` and return the resulting tokens and their fragment bounds."""
        tokens = np.full(len(symbols), _MERGED_SENTINEL)
        lengths = np.diff(bounds)
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        for start, stop in zip(bounds[:-1][is_long], bounds[1:][is_long], strict=True):
            tokens[start:stop] = self._merge_by_heap(symbols[start:stop].tolist())

        cells = symbols.astype(np.int64)
        cells[:-1] = self._cells(cells[:-1], cells[1:])
        cells[bounds[1:] - 1] |= _NO_RULE << 32
        for starts, rows in self._merge_in_steps(
            cells, bounds[:-1][~is_long], lengths[~is_long]
        ):
            tokens[starts[:, None] + np.arange(rows.shape[1])] = rows & _TOKEN_MASK
        is_token = tokens != _MERGED_SENTINEL
        return (
            tokens[is_token].astype(symbols.dtype),
            lengths_to_bounds(is_token)[bounds],
        )

    def _cells(self, left_tokens: np.ndarray, right_tokens: np.ndarray) -> np.ndarray:
        ranks = (
            self._pairs.get_indexer(left_tokens << 32 | right_tokens & _TOKEN_MASK)
            & _NO_RULE
        )
        return ranks << 32 | left_tokens & _TOKEN_MASK

    def _merge_in_steps(
        self, cells: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the start offsets and cells of fully merged fragments, grouped by descending token count.

        Fragments of equal length form the rows of a table. Each step merges one pair per row, reducing the
        width by one, and the fragments of that new length are then appended to the table.
        """
        table, active_starts = cells[:0], starts[:0]
        for width in range(lengths.max(initial=0), 0, -1):
            new_starts = starts[lengths == width]
            table = np.append(table, cells[new_starts[:, None] + np.arange(width)])
            active_starts = np.append(active_starts, new_starts)
            merge_columns = table.reshape(-1, width).argmin(axis=1)
            left_indices = np.arange(0, len(table), width) + merge_columns
            ranks = table[left_indices] >> 32
            can_merge = ranks != _NO_RULE
            yield active_starts[~can_merge], table.reshape(-1, width)[~can_merge]

            keep_mask = np.repeat(can_merge, width)
            keep_mask[left_indices[can_merge] + 1] = False
            table = table[keep_mask]
            active_starts = active_starts[can_merge]
            merge_columns = merge_columns[can_merge]
            merged_indices = np.arange(len(active_starts)) * (width - 1) + merge_columns
            table[merged_indices] = _NO_RULE << 32 | self._merged[ranks[can_merge]]
            stale_indices = np.append(
                merged_indices[merge_columns > 0] - 1,
                merged_indices[merge_columns < width - 2],
            )
            table[stale_indices] = self._cells(
                table[stale_indices], table[stale_indices + 1]
            )

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Merge one fragment in O(n log n), leaving ``_MERGED_SENTINEL`` in place of each consumed symbol."""
        size, get_rank = len(tokens), self._rank_of.get
        # The sentinel matches no rule. It follows the last symbol and, as index -1, also precedes the first.
        tokens.append(_MERGED_SENTINEL)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 2))
        heap = [
            (rank, left)
            for left, rank in enumerate(map(get_rank, pairwise(tokens)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if get_rank((tokens[left], tokens[right])) == rank:
                tokens[left], tokens[right] = int(self._merged[rank]), _MERGED_SENTINEL
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for first, second in (
                    (prev_index[left], left),
                    (left, next_index[left]),
                ):
                    if (
                        new_rank := get_rank((tokens[first], tokens[second]))
                    ) is not None:
                        heappush(heap, (new_rank, first))
        return tokens[:size]

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, 1 << 32): rank
            for rank, pair in enumerate(self._pairs.tolist())
        }
