"""Unigram language model scoring, used as a baseline for evaluating other language models."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.llm.support.cluster import ScratchSpace, ship_library, stored
from priceloom.llm.support.documents import texts
from priceloom.llm.support.ragged import iter_blocks, owners, run_bounds
from priceloom.llm.support.tokens import word_hashes
from priceloom.llm.support.weights import NgramKeys, sum_ngram_weights
from priceloom.llm.support.words import add_boundary_markers

# Sentinel hash for the end-of-text token.
_END_TOKEN_HASH = 0x7FB5D329728EA185
# Each task pre-aggregates about this many tokens at a time (32 MB of hashes), so it emits few duplicate keys to Spark.
_TALLIED_TOKENS = 1 << 22


def unigram_scores(
    documents: DataFrame, train_filter: Column, smoothing: float = 0.1
) -> DataFrame:
    """Train a unigram model on the documents matching ``train_filter`` and score all documents with it.

    Text is split on ASCII whitespace and ASCII-lowercased, with one end-of-text token appended. Additive
    ``smoothing`` is applied to every count, including that of a single unknown token. Returns one row per
    ``doc_id`` with ``n_tokens``, ``n_known``, the corpus's ``train_tokens`` and the log10 probability
    ``base_score``. Rows with the same id are summed.
    """
    ship_library(documents.sparkSession)
    partial_counts = (
        texts(documents.where(train_filter))
        .select("text")
        .mapInArrow(_count_unigrams, "key long, frequency long")
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        counts = scratch.keep(
            aggregate_by(partial_counts, ["key"], frequency="sum(frequency)")
        )
        vocab_size, token_count = counts.selectExpr(
            "count(*)", "coalesce(sum(frequency), 0)"
        ).first()
        unknown_log_prob = math.log10(
            smoothing / (token_count + smoothing * (vocab_size + 1))
        )
        weight_sums = sum_ngram_weights(
            texts(documents),
            _unigram_keys,
            derive_columns(counts, weight=f"log10(frequency / {smoothing}D + 1)"),
        )
        score_exprs = (
            f"{token_count}L AS train_tokens",
            f"total + n_tokens * {unknown_log_prob}D AS base_score",
        )
        return stored(
            weight_sums.selectExpr("doc_id", "n_tokens", "n_known", *score_exprs)
        )


def _hash_words(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return add_boundary_markers(
        *word_hashes(pc.ascii_lower(batch)), [], [_END_TOKEN_HASH]
    )


def _unigram_keys(batch: pa.Array) -> NgramKeys:
    hashes, offsets = _hash_words(batch)
    return NgramKeys(hashes, owners(offsets), np.diff(offsets))


def _count_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, token_count = [], 0
    for block in iter_blocks(batches, "text"):
        buffer.append(_hash_words(block["text"])[0])
        token_count += len(buffer[-1])
        if token_count >= _TALLIED_TOKENS:
            yield _count_hashes(buffer)
            buffer, token_count = [], 0
    if buffer:
        yield _count_hashes(buffer)


def _count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
    keys = np.concatenate(hashes)
    keys.sort()
    offsets = run_bounds(keys)
    return pa.record_batch({"key": keys[offsets[:-1]], "frequency": np.diff(offsets)})
