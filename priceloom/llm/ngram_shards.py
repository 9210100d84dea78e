"""Shard a corpus's n-grams by their penultimate word, shuffling a subset of the shards at a time.

All contexts of an n-gram end in that word, so each shard can count them independently. To limit skew, *hubs* (hot keys
too frequent for one shard) are salted by the preceding word. N-grams are shuffled in binary *packs*, with common words
dictionary-encoded in two bytes. The packs are still larger than the text, so a large corpus is scanned once per
*slice* of the shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.llm.support.cluster import ScratchSpace, broadcast_value, ship_library
from priceloom.llm.support.ragged import (
    iter_blocks,
    lengths_to_bounds,
    owners,
    pack_sequences,
    run_bounds,
    range_indexes,
    unpack_sequences,
)
from priceloom.llm.support.tokens import token_hashes
from priceloom.llm.support.weights import replication_frequency_threshold
from priceloom.llm.support.words import add_boundary_markers

SHARD_TOKENS = 1 << 20
# Reserved ``fold`` for packs that hold hub statistics instead of n-grams. Document folds must be lower.
HUB_STATS_FOLD = 127

_TASK_TOKENS = 3 * SHARD_TOKENS
_MIN_SHARDS_PER_CORE = 16
_MAX_SLICES = 5
_BYTES_PER_TOKEN = 5
_PACKS_SCHEMA = "shard int, fold int, codes binary, rare binary, details binary"
# Escape code for a word outside the dictionary. Its full hash is stored in the ``rare`` column.
_RARE_WORD_CODE = 0xFFFF
# Sentinel hashes for the begin-of-text and end-of-text markers.
_BEGIN = 0x1B873593CC9E2D51
_END = 0x7FB5D329728EA185


def estimate_token_count(documents: DataFrame) -> int:
    """Estimate the total token count from the size of the texts in bytes. The result is at least 1."""
    return (
        1
        + documents.selectExpr(
            f"coalesce(sum(octet_length(text) DIV {_BYTES_PER_TOKEN} + 1), 0)"
        ).first()[0]
    )


@dataclass(frozen=True)
class CommonWords:
    """Dictionary of frequent word ``hashes``. The hubs come first, and ``hub_shares`` holds their token fractions.

    It only affects partitioning and encoding size, so approximate counts are sufficient.
    """

    hashes: np.ndarray
    hub_shares: np.ndarray

    @classmethod
    def of(cls, documents: DataFrame, token_count: int) -> "CommonWords":
        spark = documents.sparkSession
        ship_library(spark)
        partial_counts = documents.select("text").mapInArrow(
            _count_repeated_words, "word long, frequency long"
        )
        with ScratchSpace(spark) as scratch:
            counts = scratch.keep(
                aggregate_by(partial_counts, ["word"], frequency="sum(frequency)")
            )
            common_words = counts.where(
                f"frequency >= {replication_frequency_threshold(counts, _RARE_WORD_CODE)}"
            ).toArrow()
        common_words = common_words.sort_by(
            [("frequency", "descending"), ("word", "ascending")]
        )
        shares = common_words["frequency"].to_numpy() / token_count
        num_shards = _shard_count(token_count, spark.sparkContext.defaultParallelism)
        return cls(common_words["word"].to_numpy(), shares[shares * num_shards > 0.5])

    def hub_numbers(self, words: np.ndarray) -> np.ndarray:
        """Return the hub index of each word, or -1 if it is not a hub."""
        return self._hubs.get_indexer(words)

    def codes(self, words: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(words).astype(np.uint16)

    def words(self, codes: np.ndarray, rare_hashes: np.ndarray) -> np.ndarray:
        words = np.append(self.hashes, 0).take(codes, mode="clip")
        words[codes == _RARE_WORD_CODE] = rare_hashes
        return words

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    @cached_property
    def _hubs(self) -> pd.Index:
        return pd.Index(self.hashes[: len(self.hub_shares)])


@dataclass(frozen=True)
class Shards:
    """Plan for ``count`` shards, run in ``slices`` of ``tasks`` tasks each. ``pieces`` is each hub's number of salts."""

    order: int
    common: CommonWords
    pieces: np.ndarray
    count: int
    slices: int
    tasks: int

    @classmethod
    def of(
        cls,
        order: int,
        common_words: CommonWords,
        token_count: int,
        cores: int,
        hub_rows: np.ndarray | int = 0,
    ) -> "Shards":
        """Plan shards for ``token_count`` tokens, sizing each hub split to at least the ``hub_rows`` replicated to it."""
        num_shards = _shard_count(token_count, cores)
        num_tasks = max(cores, math.ceil(token_count / _TASK_TOKENS))
        num_slices = min(_MAX_SLICES, math.ceil(num_tasks / cores))
        hub_splits = np.ceil(
            common_words.hub_shares
            * token_count
            / np.maximum(token_count / num_shards, hub_rows)
        ).astype(int)
        return cls(
            order,
            common_words,
            np.minimum(hub_splits, num_shards),
            num_shards,
            num_slices,
            math.ceil(num_tasks / num_slices),
        )

    def shuffled(
        self, number: int, documents: DataFrame, hub_stats: DataFrame | None = None
    ) -> DataFrame:
        """Return the packs of slice ``number``, sorted within partitions by shard and descending document ``fold``.

        ``hub_stats`` must have only integer columns. Each row is replicated to every split of its ``previous`` hub.
        """
        plan = broadcast_value(documents.sparkSession, self)
        packs = documents.select("doc_id", "text", "fold").mapInArrow(
            partial(_pack_ngrams, plan, number), _PACKS_SCHEMA
        )
        if hub_stats is not None:
            packs = packs.union(
                hub_stats.mapInArrow(
                    partial(_replicate_hub_packs, plan, number), _PACKS_SCHEMA
                )
            )
        partitioned = derive_columns(
            packs, task=f"int(shard DIV {self.slices} % {self.tasks})"
        ).repartitionById(self.tasks, "task")
        return partitioned.sortWithinPartitions("shard", desc("fold"))

    def ngrams(self, packs: pa.RecordBatch) -> np.ndarray:
        """Decode packs into word hashes with one column per n-gram. Row 0 is the last word, row 1 the one before, etc."""
        words = self.common.words(
            unpack_sequences(packs["codes"], np.uint16)[0],
            unpack_sequences(packs["rare"], np.int64)[0],
        )
        return np.ascontiguousarray(words.reshape(-1, self.order).T)


def group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[tuple[int, pa.RecordBatch]]]:
    """Group a task's packs by shard. Each group is an iterator of ``(fold, batch)`` with small, single-fold batches."""

    def iter_fold_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for block in iter_blocks(batches, "codes"):
            shards = block["shard"].to_numpy()
            folds = block["fold"].to_numpy()
            for start, stop in pairwise(
                run_bounds(shards * (HUB_STATS_FOLD + 1) + folds)
            ):
                yield int(folds[start]), block.slice(start, stop - start)

    return (
        group
        for _, group in groupby(
            iter_fold_batches(), lambda fold_batch: fold_batch[1]["shard"][0].as_py()
        )
    )


def unpack_details(packs: pa.RecordBatch, num_columns: int = 2) -> np.ndarray:
    """Decode ``details`` into the ``doc_id`` and length of each n-gram run, or into the hub statistics columns."""
    return unpack_sequences(packs["details"], np.int64)[0].reshape(-1, num_columns).T


def _shard_count(token_count: int, cores: int) -> int:
    return max(_MIN_SHARDS_PER_CORE * cores, math.ceil(token_count / SHARD_TOKENS))


def _hash_to_bucket(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map each hash to ``[0, num_buckets)``, using multiply-shift to avoid a division."""
    return (hashes & 0xFFFFFFFF) * num_buckets >> 32


def _count_repeated_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        codes, words = pd.factorize(token_hashes(block["text"])[0])
        counts = np.bincount(codes)
        yield pa.record_batch(
            {"word": words[counts > 1], "frequency": counts[counts > 1]}
        )


def _pack_ngrams(
    plan: Broadcast[Shards], number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shards = plan.value
    left_padding = max(2, shards.order - 1)
    hub_offsets = lengths_to_bounds(shards.pieces)
    is_in_slice = np.arange(shards.count) % shards.slices == number
    for block in iter_blocks(batches, "text"):
        hashes, bounds = add_boundary_markers(
            *token_hashes(block["text"]), [_BEGIN] * left_padding, [_END]
        )
        # Each word is the shard key of the n-gram that ends at the next word.
        shard_ids = _hash_to_bucket(hashes[:-1], shards.count)
        hub_ids = shards.common.hub_numbers(hashes[:-1])
        hub_positions = np.flatnonzero(hub_ids >= 0)
        hub_ids = hub_ids[hub_positions]
        shard_ids[hub_positions] = (
            hub_offsets[hub_ids]
            + _hash_to_bucket(hashes[hub_positions - 1], shards.pieces[hub_ids])
        ) % shards.count

        ngram_ends = (
            np.flatnonzero(is_in_slice.take(shard_ids) & (hashes[1:] != _BEGIN)) + 1
        )
        doc_rows = owners(np.searchsorted(ngram_ends, bounds))
        pack_keys = (
            shard_ids[ngram_ends - 1] * (HUB_STATS_FOLD + 1)
            + block["fold"].to_numpy()[doc_rows]
        )
        sort_order = np.argsort(
            pack_keys.astype(np.min_scalar_type(pack_keys.max(initial=0))),
            kind="stable",
        )
        ngram_ends = ngram_ends[sort_order]
        doc_rows = doc_rows[sort_order]
        pack_keys = pack_keys[sort_order]

        words = hashes.take(ngram_ends[:, None] - np.arange(shards.order)).ravel()
        codes = shards.common.codes(words)
        pack_bounds = run_bounds(pack_keys)
        doc_bounds = run_bounds(pack_keys * len(block) + doc_rows)
        rare_positions = np.flatnonzero(codes == _RARE_WORD_CODE)
        doc_runs = np.stack(
            [
                block["doc_id"].to_numpy()[doc_rows[doc_bounds[:-1]]],
                np.diff(doc_bounds),
            ],
            axis=1,
        )
        yield _build_pack_batch(
            *np.divmod(pack_keys[pack_bounds[:-1]], HUB_STATS_FOLD + 1),
            pack_sequences(codes, pack_bounds * shards.order),
            pack_sequences(
                words[rare_positions],
                np.searchsorted(rare_positions, pack_bounds * shards.order),
            ),
            pack_sequences(
                doc_runs.ravel(), 2 * np.searchsorted(doc_bounds, pack_bounds)
            ),
        )


def _replicate_hub_packs(
    plan: Broadcast[Shards], number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shards = plan.value
    for batch in batches:
        hub_ids = shards.common.hub_numbers(batch["previous"].to_numpy())
        shard_ids = (
            range_indexes(
                lengths_to_bounds(shards.pieces)[hub_ids], shards.pieces[hub_ids]
            )
            % shards.count
        )
        selected = np.flatnonzero(shard_ids % shards.slices == number)
        selected = selected[np.argsort(shard_ids[selected], kind="stable")]
        rows = np.stack([column.to_numpy() for column in batch.columns], axis=1)
        replicas = rows[owners(lengths_to_bounds(shards.pieces[hub_ids]))[selected]]
        pack_bounds = run_bounds(shard_ids[selected])
        pack_shards = shard_ids[selected[pack_bounds[:-1]]]
        empty_column = pack_sequences(np.zeros(0, np.uint8), np.zeros_like(pack_bounds))
        details = pack_sequences(replicas.ravel(), pack_bounds * batch.num_columns)
        yield _build_pack_batch(
            pack_shards,
            np.full_like(pack_shards, HUB_STATS_FOLD),
            empty_column,
            empty_column,
            details,
        )


def _build_pack_batch(
    shards: np.ndarray, folds: np.ndarray, *payload_columns: pa.Array
) -> pa.RecordBatch:
    columns = [shards.astype(np.int32), folds.astype(np.int32), *payload_columns]
    return pa.record_batch(columns, ["shard", "fold", "codes", "rare", "details"])
