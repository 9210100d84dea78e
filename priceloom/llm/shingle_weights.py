"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

Most shingles occur in only one document. These contribute to the union of two documents but never to their
intersection, so only their total weight per document is needed. They are filtered out in packed form, at about
nine bytes each, and only shingles shared by multiple documents are expanded into rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.llm.support.cluster import ship_library, get_shuffle_partitions
from priceloom.llm.support.ragged import (
    iter_blocks,
    lengths_to_bounds,
    owners,
    pack_sequences,
    run_bounds,
    range_indexes,
    unpack_sequences,
)
from priceloom.llm.support.words import Words, padded_word_hashes, ngram_keys

# Target number of input characters per shard, which bounds the memory of the task that filters it.
_SHARD_CHARS = 8_000_000
# A shingle is down-weighted as boilerplate once it occurs in more than 1 / _BOILERPLATE_DIVISOR of the documents.
_BOILERPLATE_DIVISOR = 100
_FIELD_DTYPES = {
    "doc_id": np.int64,
    "shingle": np.int64,
    "uses": np.int32,
    "role": np.int8,
}
# Packed entry types: a possibly unique shingle, a shingle known to be shared, or a document's total shingle count.
_UNDECIDED, _SHARED, _TOTAL = range(3)


def find_shared_shingles(
    documents: DataFrame, total_chars: int, shingle_words: int
) -> DataFrame:
    """Return ``doc_id``, ``shingle`` and ``uses`` for the shingles that occur in at least two documents.

    Each document also gets one row with a null ``shingle``, where ``uses`` is its total shingle count.
    ``documents`` must have unique ids and contain about ``total_chars`` characters.
    """
    spark = documents.sparkSession
    ship_library(spark)
    num_partitions = get_shuffle_partitions(spark)
    shards = num_partitions * (total_chars // (num_partitions * _SHARD_CHARS) + 1)
    schema = ", ".join(["shard int", *(f"{name} binary" for name in _FIELD_DTYPES)])
    packed = documents.select("doc_id", "text").mapInArrow(
        partial(_partition_shingles, shingle_words, shards), schema
    )
    by_shard = packed.repartitionById(num_partitions, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        _filter_shared_shingles, "doc_id long, shingle long, uses int"
    )


def compute_shingle_weights(shared_shingles: DataFrame, num_docs: int) -> DataFrame:
    """Return each document's shared ``shingles``, their ``weights``, their sum ``common``, and its ``total`` weight.

    A shingle's weight is its term frequency times 1 + ln((1 + num_docs) / (1 + document frequency)), with the
    document frequency floored at 1% of ``num_docs``. Without the floor, each additional near duplicate would lower
    the weight of its cluster's shared shingles relative to the edits, and large clusters would split.
    """

    def idf_expr(doc_freq: str) -> str:
        min_doc_freq = num_docs // _BOILERPLATE_DIVISOR
        return f"(1 + ln({num_docs + 1}D / (if({doc_freq} < {min_doc_freq}, {min_doc_freq}, {doc_freq}) + 1)))"

    term_freqs = shared_shingles.where("shingle IS NOT NULL")
    with_doc_freqs = lookup_join(
        term_freqs,
        aggregate_by(term_freqs, ["shingle"], holders="count(*)"),
        ["shingle"],
    )
    combined = with_doc_freqs.unionByName(
        shared_shingles.where("shingle IS NULL"), allowMissingColumns=True
    ).repartition("doc_id")
    vectors = aggregate_by(
        derive_columns(combined, weight=f"uses * {idf_expr('holders')}"),
        ["doc_id"],
        entries="collect_list(struct(shingle, weight)) FILTER (WHERE shingle IS NOT NULL)",
        common="coalesce(sum(weight), 0)",
        own=f"sum(nvl2(shingle, -uses, uses)) * {idf_expr('1')}",
    )
    array_cols = ("entries.shingle AS shingles", "entries.weight AS weights")
    return vectors.selectExpr("doc_id", *array_cols, "common", "common + own AS total")


def _partition_shingles(
    shingle_words: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each block's shingles by shard and pack them into binary columns.

    When several documents in a block share a shingle, only the first entry goes to that shingle's shard. The rest
    are already known to be shared and are salted with their ``doc_id``, so that frequent shingles do not cause skew.
    """
    for block in iter_blocks(batches, "text"):
        doc_ids = block["doc_id"].to_numpy()
        words = Words.of(block["text"]).lowered()
        hashes, bounds = padded_word_hashes(words, [], [0] * shingle_words)
        totals = np.maximum(np.diff(words.bounds) - shingle_words + 1, 1)
        keys = ngram_keys(hashes, shingle_words)[range_indexes(bounds[:-1], totals)]

        unique_keys, key_indexes = np.unique(keys, return_inverse=True)
        pairs, term_freqs = np.unique(
            key_indexes * len(doc_ids) + owners(lengths_to_bounds(totals)),
            return_counts=True,
        )
        key_indexes, doc_indexes = np.divmod(pairs, len(doc_ids))
        key_bounds = run_bounds(key_indexes)
        rank_in_key = np.arange(len(key_indexes)) - key_bounds[key_indexes]
        entries = {
            "doc_id": np.concatenate([doc_ids[doc_indexes], doc_ids]),
            "shingle": np.concatenate([unique_keys[key_indexes], doc_ids]),
            "uses": np.concatenate([term_freqs, totals]),
            "role": np.concatenate(
                [
                    np.where(np.diff(key_bounds) > 1, _SHARED, _UNDECIDED)[key_indexes],
                    totals * 0 + _TOTAL,
                ]
            ),
        }
        salted_keys = (unique_keys[key_indexes] >> 16) + np.where(
            rank_in_key > 0, doc_ids[doc_indexes], 0
        )
        shard_ids = np.concatenate([salted_keys, doc_ids]) % shards
        # Sort entries by document within each shard so that the ids compress well.
        order = np.argsort(
            shard_ids * len(doc_ids)
            + np.concatenate([doc_indexes, np.arange(len(doc_ids))])
        )
        shard_bounds = run_bounds(shard_ids[order])
        columns = {
            name: pack_sequences(entries[name][order].astype(dtype), shard_bounds)
            for name, dtype in _FIELD_DTYPES.items()
        }
        yield pa.record_batch(
            {"shard": shard_ids[order[shard_bounds[:-1]]].astype(np.int32)} | columns
        )


def _filter_shared_shingles(shard: pa.Table) -> pa.Table:
    doc_ids, shingles, term_freqs, roles = (
        unpack_sequences(shard[name], dtype)[0] for name, dtype in _FIELD_DTYPES.items()
    )
    order = np.argsort(shingles)
    run_lengths = np.diff(run_bounds(shingles[order]))
    selected = order[
        np.repeat(run_lengths > 1, run_lengths) | (roles[order] != _UNDECIDED)
    ]
    shingle = pa.array(shingles[selected], mask=roles[selected] == _TOTAL)
    return pa.table(
        {"doc_id": doc_ids[selected], "shingle": shingle, "uses": term_freqs[selected]}
    )
