"""Test that the attention model is normalized, causal and trainable, and that unigram scores match their formula."""

import math
from collections import Counter
from dataclasses import replace
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from priceloom.llm import language_model, word_frequencies
from priceloom.llm.attention import Architecture, Network
from priceloom.llm.language_model import LanguageModel, TrainingConfig, score_documents
from priceloom.llm.queries import language_model_scores
from priceloom.llm.support.cluster import stored
from tests.builders import collect_by_key
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text
from tests.plans import settings

TINY_ARCHITECTURE = Architecture(
    context=5, stride=3, width=4, hidden=6, inputs=8, classes=5
)


@pytest.fixture
def model(encoder):
    """Return a model with random parameters and a 12-token vocabulary."""
    rng = np.random.default_rng(0)
    untrained = LanguageModel.untrained(
        rng.integers(0, 50, 12).astype(float), encoder, TINY_ARCHITECTURE
    )
    return replace(untrained, parameters=rng.normal(0, 0.5, len(untrained.parameters)))


def reference_log_probs(model, ids):
    """Compute each token's log probability with a naive forward pass, without batching or masking."""
    params = TINY_ARCHITECTURE.views(model.parameters)
    log_probs = []
    for position, target in enumerate(ids):
        context_length = (
            TINY_ARCHITECTURE.context
            - TINY_ARCHITECTURE.stride
            + position % TINY_ARCHITECTURE.stride
            + 1
        )
        embeddings = params["embedding"][
            model.embedding_of[
                ([model.end_id] * TINY_ARCHITECTURE.context + ids[:position])[
                    -context_length:
                ]
            ]
        ]
        weights = np.exp(
            embeddings @ params["key"] @ (embeddings[-1] @ params["query"])
            + params["distance_bias"][:context_length][::-1]
        )
        attention_output = (
            embeddings[-1] + weights @ embeddings @ params["value"] / weights.sum()
        )
        hidden_state = (
            attention_output
            + np.maximum(attention_output @ params["expand"], 0) @ params["contract"]
        )
        exp_logits = np.exp(hidden_state @ params["output"] + params["output_bias"])
        log_probs.append(
            math.log(exp_logits[model.class_of[target]] / exp_logits.sum())
            + model.log_share[target]
        )
    return log_probs


def test_batched_windows_score_each_token_once_from_its_preceding_context(model):
    sequences = [
        Random(length).choices(range(12), k=length) for length in (1, 3, 17, 4, 500)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    expected = [
        log_prob for ids in sequences for log_prob in reference_log_probs(model, ids)
    ]
    assert model.log_probabilities(np.concatenate(sequences), offsets) == pytest.approx(
        expected
    )


def test_next_token_probabilities_sum_to_one(model):
    continuations = np.array([[4, 9, 2, 7, next_token] for next_token in range(12)])
    log_probs = model.log_probabilities(continuations.ravel(), np.arange(13) * 5)
    assert np.exp(log_probs[4::5]).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(model):
    inputs, targets, loss_mask = model.windows(
        np.array(Random(0).choices(range(12), k=20)), np.array([0, 7, 20])
    )

    def loss(parameters):
        return (
            -Network(TINY_ARCHITECTURE, parameters)
            .log_probabilities(inputs, targets)[loss_mask]
            .mean()
        )

    perturbations = 1e-6 * np.eye(len(model.parameters))
    expected = [
        (loss(model.parameters + delta) - loss(model.parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    assert Network(TINY_ARCHITECTURE, model.parameters).gradient(
        inputs, targets, loss_mask
    ) == pytest.approx(expected, abs=1e-6)


def test_large_batch_gradient_is_weighted_mean_of_window_gradients(model):
    inputs, targets, loss_mask = model.windows(
        np.array(Random(1).choices(range(12), k=220)), np.array([0, 100, 220])
    )
    network = Network(TINY_ARCHITECTURE, model.parameters)
    window_gradients = [
        network.gradient(inputs[[i]], targets[[i]], loss_mask[[i]]).copy()
        for i in range(len(inputs))
    ]
    expected = np.average(window_gradients, axis=0, weights=loss_mask.sum(axis=1))
    assert network.gradient(inputs, targets, loss_mask) == pytest.approx(expected)


@pytest.mark.filterwarnings("error")
def test_large_logits_do_not_overflow_float32(model):
    parameters = model.parameters.astype(np.float32)
    TINY_ARCHITECTURE.views(parameters)["embedding"] *= 300
    inputs, targets, loss_mask = model.windows(
        np.array(Random(2).choices(range(12), k=60)), np.array([0, 60])
    )
    network = Network(TINY_ARCHITECTURE, parameters)
    log_probs = network.log_probabilities(inputs, targets)
    assert np.isfinite(log_probs).all() and log_probs.max() < 1e-5
    assert np.isfinite(network.gradient(inputs, targets, loss_mask)).all()


def test_scoring_uses_np_exp_for_widest_simd_support(model, monkeypatch):
    inputs, targets, _ = model.windows(
        np.array(Random(3).choices(range(12), k=60)), np.array([0, 60])
    )
    input_sizes, original_exp = [], np.exp

    def spy_exp(values, **kwargs):
        input_sizes.append(values.size)
        return original_exp(values, **kwargs)

    monkeypatch.setattr(np, "exp", spy_exp)
    Network(TINY_ARCHITECTURE, model.parameters).log_probabilities(inputs, targets)
    assert input_sizes[-2:] == [
        60 * TINY_ARCHITECTURE.context,
        60 * TINY_ARCHITECTURE.classes,
    ]


def test_training_learns_dependencies_beyond_the_previous_word(spark, encoder):
    rng = Random(0)
    phrases = [" cat is small", " dog is loud", " sun is hot", " ice is cold"]
    documents = make_corpus(
        spark, ["".join(rng.choices(phrases, k=700)) for _ in range(1000)]
    )

    def held_out_bits_per_phrase(config):
        scores_df = score_documents(
            documents, col("doc_id") >= 20, encoder, training=config
        ).where("doc_id < 20")
        return -scores_df.agg(avg("score")).first()[0] / 700 / math.log10(2)

    # Each phrase has 2 bits of entropy. A bigram model needs 4 bits, and a unigram model nearly 9.
    assert held_out_bits_per_phrase(TrainingConfig(phases=0)) > 8
    assert 1.9 < held_out_bits_per_phrase(TrainingConfig()) < 3


def test_scores_are_independent_of_input_and_shuffle_partitioning(spark, encoder):
    rng = Random(1)
    config = TrainingConfig(phases=2, replica_tokens=20_000)
    documents = make_corpus(spark, [generate_text(rng, 100) for _ in range(300)])

    def compute_scores(input_partitions, shuffle_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(shuffle_partitions)}):
            scores_df = score_documents(
                documents.repartition(input_partitions),
                lit(True),
                encoder,
                training=config,
            )
            return {row.doc_id: row.score for row in scores_df.collect()}

    baseline = compute_scores(1, 1)
    assert compute_scores(4, 4) == pytest.approx(baseline) and compute_scores(
        64, 3
    ) == pytest.approx(baseline)


@pytest.mark.parametrize("tokens", [1, 3e7, 3.1e7, 4e13])
def test_schedule_starts_with_one_replica_and_caps_tokens_per_replica(tokens):
    replicas, learning_rates = zip(*TrainingConfig().schedule(tokens))
    phase_fractions = 2 ** np.arange(len(replicas)) / (2 ** len(replicas) - 1)
    assert (
        replicas[0] == 1
        and (tokens * phase_fractions / replicas).max()
        <= TrainingConfig().replica_tokens
    )
    assert (learning_rates[0], learning_rates[-1]) == pytest.approx(
        (TrainingConfig().rate, TrainingConfig().last_rate)
    )


def test_phases_are_disjoint_and_only_the_last_ones_scan_the_full_corpus(spark):
    encoded_df = stored(spark.range(4000).selectExpr("id AS doc_id", "X'0100' AS ids"))
    hash_buckets = encoded_df.selectExpr(
        "doc_id", "pmod(xxhash64(doc_id), 1023) + 1"
    ).collect()
    phases = language_model._split_into_phases(encoded_df, 10, stored)
    assignments = [
        (row.doc_id, phase_index)
        for phase_index, phase in enumerate(phases)
        for row in phase.collect()
    ]
    assert sorted(assignments) == sorted(
        (doc_id, bucket.bit_length() - 1) for doc_id, bucket in hash_buckets
    )
    assert [
        set(phase.inputFiles()) == set(encoded_df.inputFiles()) for phase in phases
    ] == [False] * 7 + [True] * 3


def test_unigram_counts_are_aggregated_across_batches_up_to_buffer_limit(monkeypatch):
    def collect_frequencies():
        batches = [pa.record_batch({"text": ["a A a b b"]})] * 5
        return [
            sorted(partial_counts["frequency"].to_pylist())
            for partial_counts in word_frequencies._count_unigrams(iter(batches))
        ]

    assert collect_frequencies() == [[5, 10, 15]]
    monkeypatch.setattr(word_frequencies, "_TALLIED_TOKENS", 12)
    assert collect_frequencies() == [[2, 4, 6], [2, 4, 6], [1, 2, 3]]


def test_unigram_scores_match_additive_smoothing_formula(spark, tmp_path):
    rng = Random(0)
    texts = [
        *(generate_text(rng, 50) for _ in range(40)),
        "É é\x0bA\x1ca",
        *EDGE_CASE_TEXTS,
    ]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    tokenized_docs = [[*(text or "").encode().lower().split(), None] for text in texts]
    held_out = [crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out, strict=True)
        if not is_held_out
        for token in tokens
    )

    actual = collect_by_key(language_model_scores(spark, str(tmp_path)), "doc_id")
    for doc_id, tokens in enumerate(tokenized_docs):
        unigram_score = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        expected = [
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            unigram_score,
        ]
        assert list(actual[doc_id].values())[1:6] == pytest.approx(expected)
        assert -math.inf < actual[doc_id]["score"] < 0
