"""A distributed interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

A table of all n-grams would be several times as large as the text, so the model stores its training examples instead.
Their n-grams and the n-grams to score are shuffled to the same shards and counted there. Training only aggregates the
global statistics: discounts, unigram counts, and bigram counts for hubs (frequent context words that span shards).

Training examples have a ``fold`` of 1 or higher. Model 0 is trained on all folds, and model ``n`` holds out fold ``n``.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by, sums
from priceloom.functions.joins import lookup_join
from priceloom.llm.ngram_shards import (
    HUB_STATS_FOLD,
    SHARD_TOKENS,
    CommonWords,
    Shards,
    group_by_shard,
    unpack_details,
    estimate_token_count,
)
from priceloom.llm.support.cluster import ScratchSpace, broadcast_value, stored
from priceloom.llm.support.documents import texts
from priceloom.llm.support.ragged import lengths_to_bounds
from priceloom.llm.support.weights import (
    MAX_REPLICATED_KEYS,
    replication_frequency_threshold,
)
from priceloom.llm.support.words import extended
from priceloom.storage.scratch import Materializer

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Counts of counts record how many n-grams occur 1, 2, 3, 4 and 5+ times.
_HIGH_COUNT_THRESHOLD = 5
# A row is either a partial sum for a document, or a single token whose probability is ``own + share * P(word)``.
_SCORES_SCHEMA = "doc_id long, model long, n_tokens long, total double, word long, own double, share double"


@dataclass(frozen=True)
class KneserNey:
    """A trained model. Tokens are case-sensitive words and runs of punctuation, plus an end-of-text token."""

    order: int
    examples: DataFrame
    common: CommonWords
    # One row per ``word``, with its ``frequency`` and its unigram ``probabilities``, one for each model.
    vocabulary: DataFrame
    # Bigram counts of (``previous``, ``word``) where ``previous`` is a hub.
    followers: DataFrame
    # Indexed by n-gram size, model and count (capped at 3).
    discounts: dict[int, np.ndarray]
    unknown_probabilities: list[float]

    @classmethod
    def train(
        cls, documents: DataFrame, order: int = 3, materialize: Materializer = stored
    ) -> "KneserNey":
        """Train on ``documents`` and ``materialize`` the model. With empty input, every text has probability 1."""
        return _train_model(
            materialize(derive_columns(texts(documents), fold="1")),
            order,
            1,
            materialize,
        )

    def perplexity(
        self, documents: DataFrame, max_broadcast_words: int = MAX_REPLICATED_KEYS
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``perplexity``. Rows that share an id are scored as one document.

        Up to ``max_broadcast_words`` vocabulary words are broadcast, and the rest are looked up with a join.
        """
        combined_df = union_by_name(
            [self.examples, derive_columns(texts(documents), fold="0")]
        )
        return _compute_perplexities(
            self, combined_df, False, max_broadcast_words
        ).drop("model")


def cross_validated_perplexities(
    documents: DataFrame,
    num_folds: int,
    order: int,
    max_broadcast_words: int = MAX_REPLICATED_KEYS,
) -> DataFrame:
    """Return ``doc_id``, ``model``, ``n_tokens`` and ``perplexity``, training on the documents with ``fold`` > 0.

    All other documents must have ``fold`` 0. Every document is scored by model 0, and every training example is also
    scored by the model that holds out its fold. ``documents`` is read several times.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        model = _train_model(
            documents.where("fold > 0"), order, 1 + num_folds, scratch.keep
        )
        return _compute_perplexities(model, documents, True, max_broadcast_words)


def _train_model(
    examples: DataFrame, order: int, num_models: int, materialize: Materializer
) -> KneserNey:
    spark = examples.sparkSession
    num_tokens = estimate_token_count(examples)
    count_cols = [f"seen{n}" for n in range(num_models)]
    shards = Shards.of(
        order,
        CommonWords.of(examples, num_tokens),
        num_tokens,
        spark.sparkContext.defaultParallelism,
    )
    key_cols = ["size", "word", "previous"]
    count_fn = partial(
        _compute_shard_counts, broadcast_value(spark, shards), count_cols
    )
    schema = ", ".join(f"{name} long" for name in key_cols + count_cols)
    with ScratchSpace(spark) as scratch:
        slice_dfs = (
            shards.shuffled(slice_index, examples).mapInArrow(count_fn, schema)
            for slice_index in range(shards.slices)
        )
        shard_counts_df = union_by_name(
            scratch.keep(aggregate_by(df, key_cols, **sums(*count_cols)))
            for df in slice_dfs
        )
        hub_bigrams_df = materialize(
            aggregate_by(
                shard_counts_df.where("size = 2"),
                ["word", "previous"],
                **sums(*count_cols),
            )
        )
        continuations_df = derive_columns(
            hub_bigrams_df, **{name: f"least({name}, 1)" for name in count_cols}
        )
        unigrams_df = materialize(
            aggregate_by(
                union_by_name([shard_counts_df.where("size = 1"), continuations_df]),
                ["word"],
                **sums(*count_cols),
            )
        )
        counts_of_counts = _compute_counts_of_counts(
            union_by_name(
                [
                    derive_columns(unigrams_df, size="1L"),
                    derive_columns(hub_bigrams_df, size="2L"),
                ]
            ),
            shard_counts_df,
            order,
            count_cols,
        )

    discounts = {
        size: np.array(
            [
                [0, *_estimate_discounts(histogram)]
                for histogram in counts_of_counts[size]
            ]
        )
        for size in range(1, order + 1)
    }
    unknown_probs, prob_exprs = [], []
    totals = unigrams_df.selectExpr(
        *(f"coalesce(sum({name}), 0)" for name in count_cols)
    ).first()
    for name, total, histogram, discount in zip(
        count_cols, totals, counts_of_counts[1], discounts[1].tolist()
    ):
        discounted_mass = sum(
            discount[min(count, 3)] * num_words
            for count, num_words in enumerate(histogram, start=1)
        )
        unknown_probs.append(
            discounted_mass / total / (sum(histogram) + 1) if total else 1.0
        )
        prob_exprs.append(
            f"({name} - {_sql_double_array(discount)}[int(least({name}, 3))]) / {total or 1} + {unknown_probs[-1]}D"
        )
    vocabulary_df = unigrams_df.selectExpr(
        "word", "seen0 AS frequency", f"array({', '.join(prob_exprs)}) AS probabilities"
    )
    return KneserNey(
        order,
        examples,
        shards.common,
        vocabulary_df,
        hub_bigrams_df,
        discounts,
        unknown_probs,
    )


def _compute_perplexities(
    model: KneserNey,
    documents: DataFrame,
    score_examples: bool,
    max_broadcast_words: int,
) -> DataFrame:
    """Compute and materialize the perplexities of ``documents``, which must include the training examples.

    Each slice releases its scratch space before the next one is processed.
    """
    spark = documents.sparkSession
    common_words = model.common
    unknown_probs = model.unknown_probabilities
    hub_sizes = model.followers.groupBy("previous").count().toArrow()
    hub_row_counts = np.zeros(len(common_words.hub_shares))
    hub_row_counts[common_words.hub_numbers(hub_sizes["previous"].to_numpy())] = (
        hub_sizes["count"].to_numpy()
    )
    parallelism = spark.sparkContext.defaultParallelism
    shards = Shards.of(
        model.order,
        common_words,
        estimate_token_count(documents),
        parallelism,
        hub_row_counts,
    )

    min_frequency = replication_frequency_threshold(
        model.vocabulary, max_broadcast_words
    )
    frequent_words = (
        model.vocabulary.where(f"frequency >= {min_frequency}")
        .drop("frequency")
        .toArrow()
    )
    rare_words_df = model.vocabulary.where(f"frequency < {min_frequency}")
    unigram_probs = np.append(
        frequent_words["probabilities"].combine_chunks().flatten().to_numpy(),
        unknown_probs,
    ).reshape(-1, len(unknown_probs))
    scorer = _Scorer(
        shards,
        model.discounts,
        frequent_words["word"].to_numpy(),
        unigram_probs.T.copy(),
        not min_frequency,
        score_examples,
    )
    score_fn = partial(_score_shards, broadcast_value(spark, scorer))
    unigram_prob_expr = (
        f"coalesce(probabilities, {_sql_double_array(unknown_probs)})[int(model)]"
    )

    def sum_scores(dfs: Iterable[DataFrame]) -> DataFrame:
        return aggregate_by(
            union_by_name(dfs), ["doc_id", "model"], **sums("n_tokens", "total")
        )

    def score_slice(slice_index: int, materialize: Materializer) -> DataFrame:
        with ScratchSpace(spark) as slice_scratch:
            scores_df = slice_scratch.keep(
                shards.shuffled(slice_index, documents, model.followers).mapInArrow(
                    score_fn, _SCORES_SCHEMA
                )
            )
            joined_df = lookup_join(
                scores_df.where("word IS NOT NULL"), rare_words_df, ["word"], "left"
            )
            return materialize(
                sum_scores(
                    [
                        scores_df.where("word IS NULL"),
                        derive_columns(
                            joined_df, total=f"ln(own + share * {unigram_prob_expr})"
                        ),
                    ]
                )
            )

    with ScratchSpace(spark) as scratch:
        totals_df = sum_scores(
            score_slice(slice_index, scratch.keep)
            for slice_index in range(shards.slices)
        )
        return stored(
            totals_df.selectExpr(
                "doc_id", "model", "n_tokens", "exp(-total / n_tokens) AS perplexity"
            )
        )


def _compute_counts_of_counts(
    ngram_counts_df: DataFrame, shard_counts_df: DataFrame, order: int, seen: list[str]
) -> list[list[list[int]]]:
    """Return counts of counts by n-gram size and model, from stored n-gram counts and per-shard histograms."""
    explode_expr = f"posexplode(array({', '.join(seen)})) AS (model, seen)"
    ngrams_df = derive_columns(
        ngram_counts_df.selectExpr("size", explode_expr),
        times=f"least(seen, {_HIGH_COUNT_THRESHOLD})",
        entries="1L",
    )
    histograms_df = derive_columns(
        shard_counts_df.where("size < 0").selectExpr(
            "-size AS size", "word AS times", explode_expr
        ),
        entries="seen",
    )
    totals_df = aggregate_by(
        union_by_name([ngrams_df, histograms_df]),
        ["size", "model", "times"],
        **sums("entries"),
    )
    counts_of_counts = np.zeros(
        (order + 1, len(seen), _HIGH_COUNT_THRESHOLD + 1), np.int64
    )
    for size, model, count, num_ngrams in totals_df.collect():
        counts_of_counts[size, model, count] = num_ngrams
    return counts_of_counts[:, :, 1:].tolist()


def _estimate_discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    if not all(counts_of_counts[:4]):
        return _DEFAULT_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = [
        count
        - (count + 1) * ratio * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def _sql_double_array(values: Iterable[float]) -> str:
    return f"array({', '.join(f'{value}D' for value in values)})"


class _Counts(NamedTuple):
    """N-gram counts, one column per n-gram.

    ``words`` has one row per word position, last word first. ``seen`` has one row of counts per model.
    """

    words: np.ndarray
    seen: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["_Counts"]) -> "_Counts":
        return cls(*(np.concatenate(arrays, axis=1) for arrays in zip(*parts)))

    def merged(self) -> "_Counts":
        codes, unique_keys = pd.factorize(reduce(extended, self.words))
        unique_indices = np.empty(len(unique_keys), int)
        unique_indices[codes] = np.arange(len(codes))
        return _Counts(
            self.words.take(unique_indices, axis=1),
            _sum_by_code(codes, self.seen).astype(np.int64),
        )

    def continued(self) -> "_Counts":
        """Return continuation counts for the next lower order: the number of distinct words preceding each n-gram."""
        return _Counts(self.words[:-1], self.seen > 0).merged()

    def where(self, mask: np.ndarray) -> "_Counts":
        return _Counts(*(array.compress(mask, axis=1) for array in self))


def _sum_by_code(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(codes, row) for row in rows])


def _count_ngrams_by_order(
    shards: Shards, num_models: int, fold_batches: Iterable[tuple[int, pa.RecordBatch]]
) -> list[_Counts]:
    """Count a shard's n-grams from the highest order down to bigrams, merging duplicates incrementally."""
    buffered = [
        _Counts(np.zeros((shards.order, 0), np.int64), np.zeros((num_models, 0), bool))
    ]
    remaining_capacity = SHARD_TOKENS
    for fold, batch in fold_batches:
        words = shards.ngrams(batch)
        buffered.append(
            _Counts(
                words,
                np.repeat(
                    np.arange(num_models)[:, None] != fold, words.shape[1], axis=1
                ),
            )
        )
        remaining_capacity -= words.shape[1]
        if remaining_capacity < 0:
            buffered = [_Counts.joined(buffered).merged()]
            remaining_capacity = SHARD_TOKENS + buffered[0].words.shape[1]
    counts_by_order = [_Counts.joined(buffered).merged()]
    while len(counts_by_order[-1].words) > 2:
        counts_by_order.append(counts_by_order[-1].continued())
    return counts_by_order


def _compute_shard_counts(
    plan: Broadcast[Shards], seen: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's unigram and hub bigram counts.

    All other n-grams are summarized as counts of counts, in rows marked by a negative ``size``.
    """

    def to_batch(size: int, counts: _Counts) -> pa.RecordBatch:
        word = counts.words[0]
        key_arrays = [
            np.full_like(word, size),
            word,
            counts.words[1] if size == 2 else np.zeros_like(word),
        ]
        return pa.record_batch(
            [*key_arrays, *counts.seen], ["size", "word", "previous", *seen]
        )

    shards = plan.value
    for fold_batches in group_by_shard(batches):
        *higher_orders, lowest_order = _count_ngrams_by_order(
            shards, len(seen), fold_batches
        )
        if shards.order == 1:
            yield to_batch(1, lowest_order)
            continue
        follows_hub = shards.common.hub_numbers(lowest_order.words[1]) >= 0
        non_hub_bigrams = lowest_order.where(~follows_hub)
        yield to_batch(2, lowest_order.where(follows_hub))
        yield to_batch(1, non_hub_bigrams.continued())
        for counts in (*higher_orders, non_hub_bigrams):
            counts_of_counts = np.stack(
                [
                    np.bincount(
                        np.minimum(row, _HIGH_COUNT_THRESHOLD),
                        minlength=_HIGH_COUNT_THRESHOLD + 1,
                    )
                    for row in counts.seen
                ]
            )
            yield to_batch(
                -len(counts.words),
                _Counts(np.arange(_HIGH_COUNT_THRESHOLD + 1)[None], counts_of_counts),
            )


class _OrderProbabilities:
    """Per-model discounted n-gram probabilities (``own``) and context ``backoff`` weights for one order.

    The last entry of each array is the value for an unseen n-gram or context.
    """

    def __init__(self, counts: _Counts, discounts: np.ndarray):
        codes, contexts = pd.factorize(reduce(extended, counts.words[1:]))
        self.ngrams = pd.Index(reduce(extended, counts.words))
        self.contexts = pd.Index(contexts)
        self.own, self.backoff = [], []
        for model_counts, discount in zip(counts.seen, discounts):
            discounted_mass = discount.take(model_counts, mode="clip")
            context_totals = np.bincount(codes, model_counts)
            divisor = np.maximum(context_totals, 1)
            self.own.append(
                np.append((model_counts - discounted_mass) / divisor.take(codes), 0)
            )
            self.backoff.append(
                np.append(
                    np.where(
                        context_totals > 0,
                        np.bincount(codes, discounted_mass) / divisor,
                        1,
                    ),
                    1,
                )
            )


@dataclass(frozen=True)
class _Scorer:
    """Scoring state broadcast to every task.

    ``probabilities`` has one row per model: the unigram probabilities of ``words``, then that of an unknown word.
    """

    shards: Shards
    discounts: dict[int, np.ndarray]
    words: np.ndarray
    probabilities: np.ndarray
    has_all_words: bool
    scores_examples: bool

    def levels(
        self,
        examples: list[tuple[int, pa.RecordBatch]],
        hub_stats: list[pa.RecordBatch],
    ) -> list[_OrderProbabilities]:
        """Build a shard's probability tables, from the highest order down to bigrams."""
        if self.shards.order == 1:
            return []
        num_models = len(self.probabilities)
        *higher_orders, bigrams = _count_ngrams_by_order(
            self.shards, num_models, examples
        )
        hub_bigrams = (
            _Counts(*np.split(unpack_details(batch, 2 + num_models), [2]))
            for batch in hub_stats
        )
        bigrams = _Counts.joined(
            [
                bigrams.where(self.shards.common.hub_numbers(bigrams.words[1]) < 0),
                *hub_bigrams,
            ]
        )
        return [
            _OrderProbabilities(counts, self.discounts[len(counts.words)])
            for counts in (*higher_orders, bigrams)
        ]

    def to_score(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[list[_OrderProbabilities], int, pa.RecordBatch]]:
        """Yield each batch to score with its shard's probability tables and its fold.

        Training examples are buffered in memory, while the other documents are streamed.
        """
        for fold_batches in group_by_shard(batches):
            hub_stats, examples, remaining = [], [], []
            for fold, batch in fold_batches:
                if fold == HUB_STATS_FOLD:
                    hub_stats.append(batch)
                elif fold:
                    examples.append((fold, batch))
                else:
                    remaining = chain([(fold, batch)], fold_batches)
                    break
            levels = self.levels(examples, hub_stats)
            for fold_batch in chain(
                examples if self.scores_examples else [], remaining
            ):
                yield levels, *fold_batch


def _score_shards(
    known: Broadcast[_Scorer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scorer = known.value
    vocabulary = pd.Index(known.value.words)
    partial_scores = []
    for levels, fold, batch in scorer.to_score(batches):
        words, (doc_ids, lengths) = scorer.shards.ngrams(batch), unpack_details(batch)
        interpolation_terms = {
            model: (np.zeros(words.shape[1]), np.ones(words.shape[1]))
            for model in {0, fold}
        }
        for size, level in zip(range(len(words), 1, -1), levels):
            ngram_indices = level.ngrams.get_indexer(reduce(extended, words[:size]))
            context_indices = level.contexts.get_indexer(
                reduce(extended, words[1:size])
            )
            for model, (ngram_prob, backoff_weight) in interpolation_terms.items():
                ngram_prob += backoff_weight * level.own[model].take(ngram_indices)
                backoff_weight *= level.backoff[model].take(context_indices)

        word_indices = vocabulary.get_indexer(words[0])
        unresolved = np.flatnonzero((word_indices < 0) & (not scorer.has_all_words))
        unresolved_doc_ids = doc_ids.repeat(lengths)[unresolved]
        for model, (ngram_prob, backoff_weight) in interpolation_terms.items():
            log_probs = np.log(
                ngram_prob
                + backoff_weight * scorer.probabilities[model].take(word_indices)
            )
            log_probs[unresolved] = 0
            totals = np.add.reduceat(log_probs, lengths_to_bounds(lengths)[:-1])
            partial_scores.append(
                _build_score_batch(doc_ids, model, n_tokens=lengths, total=totals)
            )
            yield _build_score_batch(
                unresolved_doc_ids,
                model,
                word=words[0, unresolved],
                own=ngram_prob[unresolved],
                share=backoff_weight[unresolved],
            )
        if sum(map(len, partial_scores)) > SHARD_TOKENS:
            yield _sum_scores_by_document(partial_scores)
            partial_scores = []
    if partial_scores:
        yield _sum_scores_by_document(partial_scores)


def _sum_scores_by_document(scores: list[pa.RecordBatch]) -> pa.RecordBatch:
    groups = pa.Table.from_batches(scores).group_by(
        ["doc_id", "model"], use_threads=False
    )
    aggregated = groups.aggregate([("n_tokens", "sum"), ("total", "sum")])
    doc_ids, models, token_counts, totals = (
        aggregated[name].to_numpy()
        for name in (*groups.keys, "n_tokens_sum", "total_sum")
    )
    return _build_score_batch(doc_ids, models, n_tokens=token_counts, total=totals)


def _build_score_batch(
    doc_ids: np.ndarray, models: np.ndarray | int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build a batch matching ``_SCORES_SCHEMA``, filling omitted columns with nulls."""
    null_longs = pa.nulls(len(doc_ids), pa.int64())
    null_doubles = pa.nulls(len(doc_ids), pa.float64())
    defaults = {
        "n_tokens": null_longs,
        "total": null_doubles,
        "word": null_longs,
        "own": null_doubles,
        "share": null_doubles,
    }
    return pa.record_batch(
        {"doc_id": doc_ids, "model": np.full(len(doc_ids), models)} | defaults | columns
    )
