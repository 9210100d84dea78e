"""Test retrieval and verification of leaked benchmark items. All items are synthetic."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from priceloom.llm.decontamination import (
    ContaminationPolicy,
    find_leaks,
    flag_contaminated,
    split_questions_and_answers,
    find_untestable_items,
)
from priceloom.llm.queries import benchmark_leaks
from priceloom.llm.wand import BlockMaxIndex
from tests.builders import collect_by_key, read_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, make_corpus, generate_text, words

BENCHMARK_ITEM_SCHEMA = "item_id long, question string, answer string"


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 10**6), st.integers(1, 9), st.integers(1, 60))
def test_block_max_wand_matches_exhaustive_scoring(seed, block_size, threshold):
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 20, (12, 40)) * (
        rng.random((12, 40)) < rng.random((12, 1))
    )
    query_term_mask = rng.random((15, 12)) < 0.4
    terms, entries = np.nonzero(weights)
    index = BlockMaxIndex(terms * -7, entries, weights[terms, entries], block_size)
    query_ids, query_terms = (
        np.tile(indices, 2) for indices in np.nonzero(query_term_mask)
    )
    term_ids = index.numbers(query_terms * -7)
    hits = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    scores = query_term_mask @ weights
    assert sorted(hits.tolist()) == [
        [*position, scores[*position]]
        for position in np.argwhere(scores >= threshold).tolist()
    ]


def test_flags_full_partial_and_edited_leaks_without_false_positives(spark):
    rng = Random(0)
    question = generate_text(rng, 30)
    answer = generate_text(rng, 90)
    edited_words = [
        word if i % 12 else "changed"
        for i, word in enumerate(f"{question} {answer}".split())
    ]
    trigrams = [" ".join(question.split()[i : i + 3]) for i in range(0, 30, 3)]
    injected_texts = [
        f"Q: {question.upper()}\nA: {answer}",
        question,
        answer.replace(" ", " | "),
        " ".join(edited_words),
        " ".join(reversed(trigrams)),
        " ".join(answer.split()[:15]),
        "What colour is fresh snow? Answer: white.",
        "What colour is fresh snow? Nobody knows. Yes.",
    ]
    documents = make_corpus(
        spark,
        [
            f"{generate_text(rng, 70 * i)} {text} {generate_text(rng, 9)}"
            for i, text in enumerate(injected_texts)
        ],
    )
    rows = [
        (7, question, answer),
        (7, question, answer),
        (8, "What colour is fresh snow?", "White"),
        (9, "Yes", None),
    ]
    items = spark.createDataFrame(
        [*rows, (10, None, None), (None, injected_texts[4], "")], BENCHMARK_ITEM_SCHEMA
    )

    actual = collect_by_key(flag_contaminated(documents, items), "doc_id")
    assert [actual[doc_id]["item_ids"] for doc_id in range(8)] == [
        [7],
        [7],
        [7],
        [7],
        [],
        [],
        [8],
        [],
    ]
    overlaps = [
        (actual[doc_id]["question_overlap"], actual[doc_id]["answer_overlap"])
        for doc_id in (0, 1, 2, 4)
    ]
    assert overlaps == [(1, 1), (1, 0), (0, 1), (None, None)]
    assert not any(
        row.contaminated
        for row in flag_contaminated(documents, items.limit(0)).collect()
    )


def test_finds_items_at_any_offset_and_with_sharded_index(spark):
    rng = Random(1)
    item_texts = [generate_text(rng, 32) for _ in range(70)]
    items = spark.createDataFrame(
        [(item_id, text, "") for item_id, text in enumerate(item_texts)],
        BENCHMARK_ITEM_SCHEMA,
    )
    document_texts = [
        f"{generate_text(rng, offset)} {text} {generate_text(rng, offset % 3 * 20)}"
        for offset, text in enumerate(item_texts)
    ]
    documents = make_corpus(spark, document_texts)
    leaks = find_leaks(documents, items)
    assert sorted((row.doc_id, row.item_id, row.score) for row in leaks.collect()) == [
        (n, n, 1) for n in range(70)
    ]
    assert_same_rows(
        find_leaks(documents, items, ContaminationPolicy(index_chars=4000)), leaks
    )


def reference_bm25_scores(
    items: list[str], texts: list[str]
) -> dict[tuple[int, int], float]:
    """Return the best passage BM25 score per (text, item), divided by the item's total weight. Assumes one index entry per item."""
    entries, documents = (
        [list(pairwise(text.split())) for text in corpus] for corpus in (items, texts)
    )
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    scores = {}
    for item_id, entry in enumerate(entries):
        length_norm, weights = 1.2 * (0.25 + 0.75 * len(entry) / mean_length), Counter()
        for term, term_freq in Counter(entry).items():
            idf = math.log(
                1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            weights[term] = idf * term_freq * 2.2 / (term_freq + length_norm)
        for doc_id, terms in enumerate(documents):
            passages = (
                set(terms[start : start + 64]) for start in range(0, len(terms) + 1, 32)
            )
            scores[doc_id, item_id] = (
                max(sum(weights[term] for term in passage) for passage in passages)
                / weights.total()
            )
    return scores


@pytest.mark.parametrize("index_chars", [10**6, 500])
def test_scores_match_reference_bm25_in_a_single_scan_for_any_shard_count(
    spark, index_chars
):
    rng = Random(2)
    items = [words(rng, rng.randrange(16, 33)) for _ in range(50)]
    item_prefixes = (
        item[: rng.randrange(len(item) * 3 // 4, len(item) + 1)] for item in items
    )
    document_words = [
        words(rng, rng.randrange(150)) + prefix + words(rng, 40)
        for prefix in (*item_prefixes, [], [])
    ]
    items, texts = list(map(" ".join, items)), [
        *map(" ".join, document_words),
        "",
        "one",
        "",
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents = make_corpus(spark, texts).mapInArrow(count_rows, DOCUMENT_SCHEMA)
    items_df = spark.createDataFrame(
        [(item_id, item, "") for item_id, item in enumerate(items)],
        BENCHMARK_ITEM_SCHEMA,
    )
    leaks = find_leaks(
        documents, items_df, ContaminationPolicy(index_chars=index_chars)
    ).collect()
    expected = {
        (i, i): reference_bm25_scores(items, texts[i : i + 1])[0, i] for i in range(50)
    }
    assert {(leak.doc_id, leak.item_id): leak.score for leak in leaks} == pytest.approx(
        expected, abs=1e-5
    )
    assert rows_read.value == len(texts) and len(set(expected.values())) > 30


def test_reports_short_items_as_untestable(spark):
    items = spark.createDataFrame(
        [(1, "Is it?", "Yes"), (2, None, None), (3, "Is it so?", "Yes")],
        BENCHMARK_ITEM_SCHEMA,
    )
    assert sorted(row.item_id for row in find_untestable_items(items).collect()) == [
        1,
        2,
    ]


def test_splits_items_into_question_and_answer(spark):
    texts = [
        "Why? Is it so? It is. Truly.",
        "One. Two! Three.\n",
        "Just 3.5 words",
        None,
    ]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    qa_pairs = [row[1:] for row in sorted(split_questions_and_answers(items).collect())]
    assert qa_pairs == [
        ("Why? Is it so?", "It is. Truly."),
        ("One. Two!", "Three."),
        ("Just 3.5 words", ""),
        ("", ""),
    ]


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = {
        item["item_id"]: normalize(item["text"])
        for item in read_rows(sample_dir, "benchmark")
    }
    texts = {
        document["doc_id"]: normalize(document["text"])
        for document in read_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: sorted(
            item_id for item_id, item_text in items.items() if item_text in text
        )
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids for row in benchmark_leaks(spark, sample_dir).collect()
    } == expected
