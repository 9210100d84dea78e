"""Tests that perplexities match a reference Kneser-Ney model and separate high- from low-quality text."""

import math
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from priceloom.llm.kneser_ney import KneserNey, cross_validated_perplexities
from priceloom.llm.quality import QualityPolicy, classify_quality
from priceloom.llm.queries import table, trusted_documents
from priceloom.llm.support.tokens import token_hashes
from priceloom.llm.support.words import Words
from priceloom.storage.scratch import Scratch
from tests.builders import collect_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    WORDS,
    make_corpus,
    generate_text,
)


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter(ngram[1:] for ngram in self.counts[size + 1])
        self.discounts = {
            size: self.estimate(Counter(counts.values()))
            for size, counts in self.counts.items()
        }

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text):
        tokens = (
            ["<s>"] * (self.order - 1) + re.findall(r"\w+|[^\w\s]+", text) + ["</s>"]
        )
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        counts = self.counts[len(ngram)]
        discounts = self.discounts[len(ngram)]
        backoff_prob = self.probability(ngram[1:])
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        discount_mass = sum(discounts[min(count, 3)] for count in context_counts)
        return (
            (
                counts[ngram]
                - discounts[min(counts[ngram], 3)]
                + discount_mass * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    def perplexity(self, text):
        ngrams = self.ngrams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@pytest.mark.parametrize(
    ("order", "replicated"), [(1, 50), (3, 0), (3, 300), (4, 10**6)]
)
def test_perplexity_matches_reference_for_any_replication_limit(
    spark, order, replicated
):
    rng = Random(order)
    train_texts = [
        *(generate_text(rng, 60) for _ in range(30)),
        "",
        "ba ke ba ke ba ke",
    ]
    eval_texts = [
        *(generate_text(rng, 25) for _ in range(5)),
        train_texts[0],
        "",
        "Unheard-of words?!",
    ]
    reference = ReferenceKneserNey(train_texts, order)
    context = ("ke", "ba", "ke")[: order - 1]
    assert sum(
        reference.probability(context + word) for word in [*reference.counts[1], ("?",)]
    ) == pytest.approx(1)

    result_df = KneserNey.train(make_corpus(spark, train_texts), order).perplexity(
        make_corpus(spark, eval_texts), replicated
    )
    assert [row.perplexity for row in sorted(result_df.collect())] == pytest.approx(
        list(map(reference.perplexity, eval_texts))
    )


def test_thresholds_are_per_language_with_fallback_for_rare_languages(spark):
    rng = Random(0)
    rows = [(i, generate_text(rng, 80), "varied", "web") for i in range(100)]
    rows += [
        (100 + i, " ".join(rng.choices("abc", k=80)), None, "web") for i in range(100)
    ]
    rows += [
        (200, generate_text(rng, 80), None, "web"),
        (201, generate_text(rng, 80), "rare", "web"),
        (202, " ", "rare", "web"),
    ]
    trusted_df = spark.range(200).toDF("doc_id")
    results = collect_by_key(
        classify_quality(spark.createDataFrame(rows, DOCUMENT_SCHEMA), trusted_df),
        "doc_id",
    )
    assert (
        results[100]["threshold"]
        < 10
        < results[201]["threshold"]
        <= results[0]["threshold"]
    )
    assert [doc_id for doc_id, row in sorted(results.items()) if not row["keep"]] == [
        200,
        202,
    ]


def test_rejects_only_blank_texts_without_trusted_documents(spark):
    result_df = classify_quality(
        make_corpus(spark, ["some words", None]),
        spark.range(0).toDF("doc_id"),
        QualityPolicy(order=2),
    )
    assert [(row.threshold, row.keep) for row in sorted(result_df.collect())] == [
        (None, True),
        (None, False),
    ]


def test_classifier_predicts_held_out_labels(spark, sample_dir):
    trusted_df = trusted_documents(spark, sample_dir).where("doc_id % 3 > 0")
    held_out_df = table(spark, sample_dir, "labels").join(
        trusted_df, "doc_id", "left_anti"
    )
    predictions_df = classify_quality(
        table(spark, sample_dir, "documents"), trusted_df
    ).join(held_out_df, "doc_id")
    keep_rates = dict(
        predictions_df.selectExpr("quality", "int(keep) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.25


def test_model_trains_on_all_trusted_documents(spark):
    documents_df = make_corpus(
        spark, [f"word{i} follows" for i in range(4500)] + ["stranger follows"]
    )
    *trusted_rows, unseen_row = sorted(
        classify_quality(documents_df, spark.range(4500).toDF("doc_id")).collect()
    )
    reference = ReferenceKneserNey([f"word{i} follows" for i in range(4500)], 3)
    assert [row.perplexity for row in trusted_rows] == pytest.approx(
        [reference.perplexity("word0 follows")] * 4500
    )
    assert unseen_row.perplexity == pytest.approx(
        reference.perplexity("stranger follows")
    )


def test_full_ngram_table_is_not_materialized(spark, monkeypatch):
    rng = Random(0)
    row_counts = []
    original_keep = Scratch.keep

    def keep_spy(self, df):
        materialized_df = original_keep(self, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", keep_spy)
    documents_df = make_corpus(
        spark, [" ".join(rng.choices(WORDS, k=1000)) for _ in range(20)]
    )
    classify_quality(documents_df, spark.range(20).toDF("doc_id"))
    assert max(row_counts) < 2 * len(WORDS)


@pytest.mark.parametrize("order", [2, 3])
def test_cross_validated_perplexities_match_reference_when_sharded(
    spark, monkeypatch, order
):
    monkeypatch.setattr("priceloom.llm.ngram_shards._TASK_TOKENS", 200)
    rng = Random(order)
    rows = [
        (doc_id, generate_text(rng, 40 * (doc_id > 2)), doc_id % 3)
        for doc_id in range(27)
    ]
    expected = {}
    for model in range(3):
        reference = ReferenceKneserNey(
            [text for _, text, fold in rows if fold not in (0, model)], order
        )
        expected |= {
            (doc_id, model): reference.perplexity(text)
            for doc_id, text, fold in rows
            if model in (0, fold)
        }

    result_df = cross_validated_perplexities(
        spark.createDataFrame(rows, "doc_id long, text string, fold int"), 2, order, 50
    )
    assert {
        (row.doc_id, row.model): row.perplexity for row in result_df.collect()
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    "texts",
    [
        [""],
        [*EDGE_CASE_TEXTS[1:], "a", "b_2 \x00\x00 e\u0301…\x1f", "12345678abcdefgh"],
    ],
)
def test_token_hashes_are_consistent_and_collision_free(texts):
    batch = pa.array(texts + [text[8:] + text[:8] for text in texts])
    words, (hashes, bounds) = Words.of(batch).respaced(
        r"[^\pL\pN\pM]+", r" \0 "
    ), token_hashes(batch)
    assert list(bounds) == list(words.bounds)
    assert (
        len(set(zip(hashes, words.codes))) == len(set(hashes)) == len(set(words.codes))
    )
