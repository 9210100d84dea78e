"""Token alignment between two tokenizers, A and B, applied to the same texts.

Two tokens are *linked* if their byte spans overlap. Token boundaries shared by both tokenizers split the text into
*groups*. Groups make two models' predictions comparable, which is needed for distillation. The document frequency
of each linked id pair identifies the best B token for each A token, which is needed for vocabulary transfer.
"""

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from priceloom.functions.formulas import over
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.llm import lockstep
from priceloom.llm.lockstep import A_ENDS, B_ENDS, GROUP_END
from priceloom.llm.support.cluster import (
    ScratchSpace,
    broadcast_value,
    ship_library,
    stored,
)
from priceloom.llm.support.documents import texts
from priceloom.llm.support.ragged import (
    iter_blocks,
    lengths_to_bounds,
    gather_sequences,
    owners,
    pack_sequences,
    unpack_sequences,
)
from priceloom.llm.support.weights import (
    MAX_REPLICATED_KEYS,
    replication_frequency_threshold,
)

_ID_DTYPE = np.dtype("<u4")
_PACKED_COLUMNS = ("a_ids", "b_ids", "moves")
_ALIGNED_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long, n_links long,
    groups string, a_ids binary, b_ids binary, moves binary"""
# Separator after an id in ``groups``: within a side, after the A side, after a group, and after the last group.
_SEPARATORS = (",", "|", ";", "")


class Tokenizer(Protocol):
    """Tokenizer interface required for alignment, implemented by ``BytePairCodec`` and ``SentencePieceEncoder``."""

    spellings: pa.Array
    adds_space: bool

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]: ...


class _Tokens(NamedTuple):
    ids: np.ndarray
    bounds: np.ndarray

    def only(self, keep_mask: np.ndarray) -> "_Tokens":
        lengths = np.diff(self.bounds)
        return _Tokens(
            self.ids[np.repeat(keep_mask, lengths)].astype(_ID_DTYPE),
            lengths_to_bounds(lengths * keep_mask),
        )


def align_documents(
    documents: DataFrame, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer
) -> DataFrame:
    """Align every row, including duplicates, returning ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``.

    Both tokenizers receive the text with one leading space. ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``.
    ``a_ids`` and ``b_ids`` pack them as little-endian unsigned 32-bit integers, and ``moves`` encodes the links,
    which :func:`explode_token_links` expands into rows. A text has no tokens if it is null or empty, or does not
    round-trip byte for byte through both tokenizers. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    texts_df = texts(documents).withColumn("text", make_valid_utf8("text"))
    return texts_df.mapInArrow(
        partial(
            _align_batches,
            broadcast_value(documents.sparkSession, (tokenizer_a, tokenizer_b)),
        ),
        _ALIGNED_SCHEMA,
    )


def explode_token_links(aligned_df: DataFrame) -> DataFrame:
    """Return one row per link: ``doc_id``, zero-based ``group``, ``a_index`` and ``b_index``, ``a_id`` and ``b_id``."""
    ship_library(aligned_df.sparkSession)
    schema = "doc_id long, group long, a_index long, b_index long, a_id long, b_id long"
    return aligned_df.select("doc_id", *_PACKED_COLUMNS).mapInArrow(
        _explode_link_batches, schema
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the rows that link each ``a_id`` and ``b_id`` pair, returning ``frequency`` and ``is_best``.

    ``is_best`` flags the most frequent pair for each A id, including ties.
    """
    ship_library(aligned_df.sparkSession)
    partial_counts_df = aligned_df.select(*_PACKED_COLUMNS).mapInArrow(
        _count_pairs, "pair long, frequency long"
    )
    counts_df = aggregate_by(partial_counts_df, ["pair"], frequency="sum(frequency)")
    pairs_df = counts_df.selectExpr(
        "shiftright(pair, 32) AS a_id", f"pair & {2**32 - 1} AS b_id", "frequency"
    )
    # Each window partition is bounded by the size of B's vocabulary.
    return derive_columns(
        pairs_df, is_best=f"frequency = max(frequency) {over(['a_id'])}"
    )


def with_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_REPLICATED_KEYS
) -> DataFrame:
    """Replace the packed columns with ``n_best`` and ``count_sum``, which measure how common each row's links are.

    ``n_best`` counts the links flagged ``is_best`` by :func:`count_links`, and ``count_sum`` sums the pair
    frequencies of all links. Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast. Only the
    remaining pairs are joined, which keeps the join small and avoids skew from hot keys.
    """
    spark = aligned_df.sparkSession
    passthrough_struct = (
        struct("*").dropFields(*_PACKED_COLUMNS, "n_best", "count_sum").alias("carried")
    )
    with ScratchSpace(spark) as scratch:
        indexed_df = scratch.keep(
            aligned_df.select(
                monotonically_increasing_id().alias("row"),
                passthrough_struct,
                *_PACKED_COLUMNS,
            )
        )
        keyed_df = count_links(indexed_df).selectExpr(
            "shiftleft(a_id, 32) | b_id AS pair", "frequency", "is_best"
        )
        counts_df = scratch.keep(keyed_df)
        is_hot = col("frequency") >= replication_frequency_threshold(
            counts_df, max_broadcast_pairs
        )
        resolve_hot = partial(
            _resolve_hot_pairs,
            broadcast_value(spark, counts_df.where(is_hot).toArrow()),
        )
        partials_df = indexed_df.select("row", *_PACKED_COLUMNS).mapInArrow(
            resolve_hot, "row long, pair long, uses long, best long, total long"
        )
        support_df = aggregate_by(
            partials_df.join(counts_df.where(~is_hot), "pair", "left"),
            ["row"],
            n_best="sum(best + if(is_best, uses, 0))",
            count_sum="sum(total + uses * coalesce(frequency, 0))",
        )
        return stored(
            indexed_df.join(support_df, "row").select(
                "carried.*", "n_best", "count_sum"
            )
        )


def _align_batches(
    tokenizers: Broadcast[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    a_byte_lengths, b_byte_lengths = (
        pc.binary_length(tokenizer.spellings).to_numpy()
        for tokenizer in tokenizers.value
    )
    for block in iter_blocks(batches, "text"):
        a, b = _tokenize_lossless(block["text"].cast(pa.string()), *tokenizers.value)
        moves = lockstep.merge(
            np.cumsum(a_byte_lengths[a.ids]), np.cumsum(b_byte_lengths[b.ids]), a.bounds
        )
        link_bounds, group_ends = lockstep.document_link_bounds(
            moves, a.bounds
        ), np.flatnonzero(moves == GROUP_END)
        last_a, last_b = (
            lockstep.link_indices(moves, end_flag)[group_ends]
            for end_flag in (A_ENDS, B_ENDS)
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_a": np.diff(a.bounds),
                "n_b": np.diff(b.bounds),
                "n_groups": np.diff(np.searchsorted(group_ends, link_bounds)),
                "n_links": np.diff(link_bounds),
                "groups": _format_groups(a, b, last_a, last_b),
                "a_ids": pack_sequences(*a),
                "b_ids": pack_sequences(*b),
                "moves": pack_sequences(moves, link_bounds),
            }
        )


def _tokenize_lossless(strings: pa.Array, *tokenizers: Tokenizer) -> list[_Tokens]:
    """Encode with each tokenizer, keeping tokens only for texts that round-trip through all of them."""
    prefixed = pc.binary_join_element_wise(" ", strings, "")
    encoded = [
        _Tokens(*tokenizer.encode(strings if tokenizer.adds_space else prefixed))
        for tokenizer in tokenizers
    ]
    is_valid = pc.greater(pc.binary_length(strings), 0)
    for tokenizer, tokens in zip(tokenizers, encoded, strict=True):
        is_valid = pc.and_(
            is_valid,
            pc.equal(
                gather_sequences(tokenizer.spellings, *tokens),
                prefixed.cast(pa.binary()),
            ),
        )
    return [tokens.only(is_valid.to_numpy(zero_copy_only=False)) for tokens in encoded]


def _format_groups(
    a: _Tokens, b: _Tokens, last_a: np.ndarray, last_b: np.ndarray
) -> pa.Array:
    """Format each text's groups as a string, given the index of the last A and B token in each group."""
    side_lengths = np.column_stack(
        [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
    ).ravel()
    is_b = np.repeat(np.arange(len(side_lengths)) % 2 == 1, side_lengths)
    ids = np.empty(len(is_b), np.int64)
    ids[~is_b], ids[is_b] = a.ids, b.ids

    side_ends = np.cumsum(side_lengths)
    text_bounds = a.bounds + b.bounds
    separators = np.full(len(ids) + 1, _SEPARATORS.index(","), np.int8)
    separators[side_ends[0::2]] = _SEPARATORS.index("|")
    separators[side_ends[1::2]] = _SEPARATORS.index(";")
    separators[text_bounds] = _SEPARATORS.index("")
    number_strings = _build_number_strings(int(ids.max(initial=0)).bit_length())
    return gather_sequences(
        number_strings, ids * len(_SEPARATORS) + separators[1:], text_bounds
    ).cast(pa.string())


@cache
def _build_number_strings(bits: int) -> pa.Array:
    return pa.array(
        [
            f"{number}{separator}"
            for number in range(1 << bits)
            for separator in _SEPARATORS
        ]
    )


def _pairs(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's two ids packed into one 64-bit key, and the bounds of each row's links."""
    moves, bounds = unpack_sequences(block["moves"], np.uint8)
    (a_ids, _), (b_ids, _) = unpack_sequences(
        block["a_ids"], _ID_DTYPE
    ), unpack_sequences(block["b_ids"], _ID_DTYPE)
    linked_a = a_ids[lockstep.link_indices(moves, A_ENDS)]
    linked_b = b_ids[lockstep.link_indices(moves, B_ENDS)]
    return linked_a.astype(np.int64) << 32 | linked_b, bounds


def _explode_link_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "a_ids"):
        (pairs, bounds), (moves, _) = _pairs(block), unpack_sequences(
            block["moves"], np.uint8
        )
        row_indices, columns = owners(bounds), {}
        for name, end_flag in {
            "group": GROUP_END,
            "a_index": A_ENDS,
            "b_index": B_ENDS,
        }.items():
            block_indices = lockstep.link_indices(moves, end_flag)
            columns[name] = block_indices - block_indices[bounds[row_indices]]
        columns["a_id"], columns["b_id"] = np.divmod(pairs, 1 << 32)
        yield pa.record_batch({"doc_id": block["doc_id"].take(row_indices)} | columns)


def _uses(
    row_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, pair code and occurrence count of each distinct (row, code) combination."""
    keys, counts = np.unique(row_indices << 32 | codes, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "a_ids"):
        pairs, bounds = _pairs(block)
        codes, unique_pairs = pd.factorize(pairs)
        _, deduped_codes, _ = _uses(owners(bounds), codes)
        yield pa.record_batch(
            {"pair": unique_pairs, "frequency": np.bincount(deduped_codes)}
        )


def _resolve_hot_pairs(
    hot: Broadcast[pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hot_index = pd.Index(hot.value["pair"].to_numpy())
    # Pairs missing from the broadcast table map to index -1, so append a zero sentinel for them.
    is_best, frequency = (
        np.append(hot.value[name].to_numpy(), 0) for name in ("is_best", "frequency")
    )
    for block in iter_blocks(batches, "a_ids"):
        (pairs, bounds), row_ids = _pairs(block), block["row"].to_numpy()
        hot_positions = hot_index.get_indexer(pairs)
        best, total = (
            np.diff(lengths_to_bounds(values[hot_positions])[bounds])
            for values in (is_best, frequency)
        )
        # These rows only pass through the join. The row id is a dummy join key that spreads them across partitions.
        yield pa.record_batch(
            {
                "row": row_ids,
                "pair": row_ids,
                "uses": 0 * row_ids,
                "best": best,
                "total": total,
            }
        )

        unmatched = np.flatnonzero(hot_positions < 0)
        codes, unique_pairs = pd.factorize(pairs[unmatched])
        row_indices, deduped_codes, counts = _uses(
            np.searchsorted(bounds, unmatched, side="right") - 1, codes
        )
        yield pa.record_batch(
            {
                "row": row_ids[row_indices],
                "pair": unique_pairs[deduped_codes],
                "uses": counts,
                "best": 0 * counts,
                "total": 0 * counts,
            }
        )
