"""Per-document sums of n-gram weights, looked up in a table too large to broadcast."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, floor, log2

from priceloom.functions.frames import aggregate_by
from priceloom.llm.support.cluster import ship_library, get_shuffle_partitions
from priceloom.llm.support.ragged import iter_blocks

MAX_REPLICATED_KEYS = 1 << 19
# Maximum keys per partition for a shuffle hash join. Larger partitions use a sort-merge join, which can spill to disk.
_HASHED_SHARD_KEYS = 1 << 20
_BLOOM_FILTER_SLOTS = 1 << 19
# Bit offsets in a key from which its three bit positions in a Bloom filter slot are read.
_BLOOM_FILTER_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class NgramKeys:
    """The n-gram keys of a batch of texts, the text index of each key, and the token count of each text."""

    keys: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray


def sum_ngram_weights(
    documents: DataFrame,
    extract_keys: Callable[[pa.Array], NgramKeys],
    weights: DataFrame,
    max_broadcast_keys: int = MAX_REPLICATED_KEYS,
) -> DataFrame:
    """Return ``n_tokens``, the number of keys with a weight (``n_known``) and their ``total`` weight per ``doc_id``.

    ``weights`` is a materialized table of ``key``, ``weight`` and ``frequency``. It stays partitioned by key, and
    document keys are joined to it. Two bounded-size broadcasts reduce the join's skew and size: the most frequent
    entries (at most ``max_broadcast_keys``) are resolved map-side, and a Bloom filter drops most unmatched keys.
    """
    spark = documents.sparkSession
    is_hot = expr(
        f"frequency >= {replication_frequency_threshold(weights, max_broadcast_keys)}"
    )
    hot_table = weights.where(is_hot).select("key", "weight").toArrow()
    cold_df = weights.where(~is_hot).select("key", "weight")
    ship_library(spark)
    lookup_bc = spark.sparkContext.broadcast(
        (
            hot_table["key"].to_numpy(),
            hot_table["weight"].to_numpy(),
            _build_bloom_filter(cold_df),
        )
    )

    def preaggregate_hot_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_keys, hot_weights, bloom_filter = lookup_bc.value
        hot_index = pd.Index(hot_keys)
        for block in iter_blocks(batches, "text"):
            doc_ids = block["doc_id"].to_numpy()
            ngrams = extract_keys(block["text"])
            hot_positions = hot_index.get_indexer(ngrams.keys)
            is_hot_key = hot_positions >= 0
            doc_indices = ngrams.owners[is_hot_key]
            n_known = np.bincount(doc_indices, minlength=len(doc_ids))
            total = np.bincount(
                doc_indices, hot_weights[hot_positions[is_hot_key]], len(doc_ids)
            ).astype(float)
            partial_sums = pa.StructArray.from_arrays(
                [ngrams.tokens, n_known, total], ["n_tokens", "n_known", "total"]
            )
            # These rows only pass through the join. Using doc_id as the join key spreads them across partitions.
            yield pa.record_batch(
                {"doc_id": doc_ids, "key": doc_ids, "settled": partial_sums}
            )

            cold_indices = np.flatnonzero(~is_hot_key)
            cold_indices = cold_indices[
                _might_contain(bloom_filter, ngrams.keys[cold_indices])
            ]
            null_sums = pa.nulls(len(cold_indices), partial_sums.type)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[ngrams.owners[cold_indices]],
                    "key": ngrams.keys[cold_indices],
                    "settled": null_sums,
                }
            )

    probe_df = documents.select("doc_id", "text").mapInArrow(
        preaggregate_hot_keys,
        "doc_id long, key long, settled struct<n_tokens: long, n_known: long, total: double>",
    )
    if weights.count() <= _HASHED_SHARD_KEYS * get_shuffle_partitions(spark):
        cold_df = cold_df.hint("shuffle_hash")
    return aggregate_by(
        probe_df.join(cold_df, "key", "left"),
        ["doc_id"],
        n_tokens="sum(settled.n_tokens)",
        n_known="sum(coalesce(settled.n_known, nvl2(weight, 1, 0)))",
        total="sum(coalesce(settled.total, weight, 0))",
    )


def replication_frequency_threshold(
    weights: DataFrame, max_broadcast_keys: int
) -> float:
    """Return a frequency reached by at most ``max_broadcast_keys`` entries, using a histogram of up to 256 bins."""
    histogram = (
        weights.groupBy(floor(4 * log2("frequency")))
        .agg(F.max("frequency"), count("*"))
        .collect()
    )
    for _, max_frequency, n_keys in sorted(histogram, reverse=True):
        max_broadcast_keys -= n_keys
        if max_broadcast_keys < 0:
            return max_frequency + 1
    return 0


def _build_bloom_filter(weights: DataFrame) -> np.ndarray:
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    slots_df = weights.selectExpr(
        f"int(key & {_BLOOM_FILTER_SLOTS - 1}) AS slot", f"{bits_expr} AS bits"
    )
    slot_bits = aggregate_by(slots_df, ["slot"], bits="bit_or(bits)").toArrow()
    bloom_filter = np.zeros(_BLOOM_FILTER_SLOTS, np.int64)
    bloom_filter[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot_bits = bloom_filter[keys & (_BLOOM_FILTER_SLOTS - 1)]
    all_bits_set = 1
    for shift in _BLOOM_FILTER_SHIFTS:
        all_bits_set = all_bits_set & (slot_bits >> ((keys >> shift) & 63))
    return all_bits_set.astype(bool)
