"""Block-max WAND (Ding and Suel, 2011), vectorized over a batch of queries.

Each query has one cursor per term into that term's posting list. Entries that cannot reach the threshold are
skipped, first using per-term maximum weights and then using per-block maximum weights, and the rest are scored
exactly. All queries in a batch advance in lockstep, so each step takes only a few array operations.
"""

import numpy as np
import pandas as pd

from priceloom.llm.support.ragged import owners, run_bounds


class BlockMaxIndex:
    """Inverted index from 64-bit ``terms`` to zero-based ``entries``. Integer weights keep all score bounds exact."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 8,
    ):
        unique_terms, term_ids = np.unique(terms, return_inverse=True)
        self._terms = pd.Index(unique_terms)
        self._end = int(entries.max(initial=0)) + 1
        # End each posting list with a zero-weight sentinel past the last entry, so cursors always stay in bounds.
        term_ids = np.concatenate([term_ids, np.arange(len(unique_terms))])
        entries = np.concatenate([entries, np.full(len(unique_terms), self._end)])
        order = np.lexsort((entries, term_ids))
        self._numbers = term_ids[order]
        self._entries = entries[order]
        self._weights = np.concatenate(
            [weights, np.zeros(len(unique_terms), np.int64)]
        )[order]
        self._keys = self._key(self._numbers, self._entries)

        list_bounds = run_bounds(self._numbers)
        self._heads = list_bounds[:-1]
        self._term_max = np.maximum.reduceat(self._weights, self._heads)[self._numbers]
        offset_in_list = np.arange(len(order)) - self._heads[self._numbers]
        block_bounds = np.append(
            np.flatnonzero(offset_in_list % block_size == 0), len(order)
        )
        self._block_max = np.maximum.reduceat(self._weights, block_bounds[:-1])
        self._block_last = self._entries[block_bounds[1:] - 1]
        self._block_keys = self._keys[block_bounds[1:] - 1]

    def numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id in the index, or -1 if it is not indexed."""
        return self._terms.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a (query id, entry, score) row for every score of at least ``threshold``, which must be positive.

        Query ``query_ids[i]`` contains term ``term_ids[i]``. Duplicate terms within a query count once.
        """
        pair_keys = np.sort(query_ids * len(self._terms) + term_ids)
        query_ids, term_ids = np.divmod(
            pair_keys[run_bounds(pair_keys)[:-1]], max(len(self._terms), 1)
        )
        cursors = self._heads[term_ids]
        hits = [np.zeros((0, 3), np.int64)]
        while len(cursors):
            order = np.argsort(
                self._key(query_ids, self._entries[cursors]), kind="stable"
            )
            query_ids, cursors, pivots = self._pivots(
                query_ids[order], cursors[order], threshold
            )
            hits.append(self._step(query_ids, cursors, pivots, threshold))
            is_active = self._entries[cursors] < self._end
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
        return np.concatenate(hits)

    def _key(self, group_ids: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return group_ids * (self._end + 1) + entries

    def _seek(self, cursors: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._keys, self._key(self._numbers[cursors], entries))

    def _pivots(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Find each query's pivot, the first entry whose upper bound from the term maxima reaches the threshold.

        Returns query ids, cursors and pivots, one element per cursor. Queries without a pivot are dropped.
        """
        bounds = run_bounds(query_ids)
        query_starts = bounds[:-1]
        group_ids = owners(bounds)
        max_weights = self._term_max[cursors]
        cumulative_max = np.cumsum(max_weights)
        pivot_indices = np.searchsorted(
            cumulative_max,
            cumulative_max[query_starts] - max_weights[query_starts] + threshold,
        )
        has_pivot = (pivot_indices < bounds[1:])[group_ids]
        return (
            query_ids[has_pivot],
            cursors[has_pivot],
            self._entries[cursors[pivot_indices[group_ids[has_pivot]]]],
        )

    def _step(
        self,
        query_ids: np.ndarray,
        cursors: np.ndarray,
        pivots: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Score pivots whose block maxima reach the threshold and skip the others' blocks. Advances ``cursors`` in place."""
        current_entries = self._entries[cursors]
        up_to_pivot = np.flatnonzero(current_entries <= pivots)
        next_entries = np.minimum.reduceat(
            np.where(current_entries > pivots, current_entries, self._end),
            run_bounds(query_ids)[:-1],
        )
        query_ids = query_ids[up_to_pivot]
        pivots = pivots[up_to_pivot]
        prefix_cursors = cursors[up_to_pivot]
        bounds = run_bounds(query_ids)
        query_starts = bounds[:-1]
        group_ids = owners(bounds)

        block_ids = np.searchsorted(
            self._block_keys, self._key(self._numbers[prefix_cursors], pivots)
        )
        is_candidate = (
            np.add.reduceat(self._block_max[block_ids], query_starts) >= threshold
        )
        to_score = np.flatnonzero(is_candidate[group_ids])
        seek_positions = self._seek(prefix_cursors[to_score], pivots[to_score])
        weights = np.zeros(len(prefix_cursors), np.int64)
        weights[to_score] = self._weights[seek_positions] * (
            self._entries[seek_positions] == pivots[to_score]
        )
        scores = np.add.reduceat(weights, query_starts)

        skip_targets = np.minimum(
            np.minimum.reduceat(self._block_last[block_ids], query_starts) + 1,
            next_entries,
        )
        cursors[up_to_pivot] = self._seek(
            prefix_cursors,
            np.where(is_candidate, pivots[query_starts] + 1, skip_targets)[group_ids],
        )
        return np.stack(
            [query_ids[query_starts], pivots[query_starts], scores], axis=1
        )[scores >= threshold]
