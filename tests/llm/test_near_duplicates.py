"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from priceloom.llm import near_duplicates
from priceloom.llm.near_duplicates import SimilarityConfig, cluster_duplicates
from priceloom.llm.queries import near_duplicate_classes
from priceloom.llm.weighted_sampling import weighted_minhash
from tests.builders import read_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, words


def reference_tfidf_vectors(texts):
    tokenized = {
        text: [word.decode().lower() for word in text.encode().split()]
        for text in texts
    }
    tf = {
        t: Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))
        for t, w in tokenized.items()
    }
    doc_freq = Counter(shingle for shingles in tf.values() for shingle in shingles)
    idf = {
        s: 1 + math.log((1 + len(tf)) / (1 + max(n, len(tf) // 100)))
        for s, n in doc_freq.items()
    }
    return {
        text: Counter({s: n * idf[s] for s, n in shingles.items()})
        for text, shingles in tf.items()
    }


def are_similar(left, right, threshold=0.8):
    intersection = (left & right).total()
    return intersection >= threshold * (left.total() + right.total() - intersection)


def brute_force_clusters(texts):
    texts = [text or "" for text in texts]
    vectors = reference_tfidf_vectors(texts)
    clusters = {text: texts.index(text) for text in vectors}
    for left, right in combinations(vectors, 2):
        if are_similar(vectors[left], vectors[right]):
            merged = {clusters[left], clusters[right]}
            clusters = {
                text: min(merged) if label in merged else label
                for text, label in clusters.items()
            }
    return [clusters[text] for text in texts]


def find_duplicate_clusters(spark, texts, **config_kwargs):
    rows = sorted(
        cluster_duplicates(
            make_corpus(spark, texts), SimilarityConfig(**config_kwargs)
        ).collect()
    )
    assert all(row.keep == (row.doc_id == row.class_id) for row in rows)
    return [row.class_id for row in rows]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**6)}"
    return edited


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_match_rate_approximates_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(0)
    features = rng.integers(-(2**63), 2**63, 300)
    weights = rng.exponential(3, 300)
    perturbed = weights * rng.lognormal(0, spread, 300)
    match_rate = np.mean(
        weighted_minhash(features, weights, 4000)
        == weighted_minhash(features, perturbed, 4000)
    )
    assert match_rate == pytest.approx(
        np.minimum(weights, perturbed).sum() / np.maximum(weights, perturbed).sum(),
        abs=0.025,
    )


def test_clusters_match_brute_force_for_duplicates_edit_chains_and_edge_cases(spark):
    rng, word_lists = Random(0), []
    for _ in range(12):
        original = words(rng, rng.randrange(60, 300))
        word_lists += [original] * rng.randrange(1, 4) + [
            apply_random_edits(rng, original, num_edits) for num_edits in range(1, 8)
        ]
    for _ in range(25):
        word_lists.append(apply_random_edits(rng, word_lists[-1], 1))
    texts = [
        *map(" ".join, word_lists),
        " ".join(word_lists[0]).upper(),
        "a b " * 50,
        "a b " * 55,
        "a b " * 200,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 20 < len(set(expected)) < len(texts) - 60
    assert find_duplicate_clusters(spark, texts) == expected


def test_finds_all_matches_in_lsh_buckets_with_many_pairs_just_below_threshold(spark):
    rng = Random(1)
    template = words(rng, 400)
    inserts = [words(rng, 14) for _ in range(30)]
    texts = [" ".join(template + sum(rng.sample(inserts, 3), [])) for _ in range(150)]
    expected = brute_force_clusters(texts)
    assert 10 < len(set(expected)) < 140
    assert find_duplicate_clusters(spark, texts, bands=40, band_samples=3) == expected


def filled_templates(count):
    """Generate texts from a four-slot template. About ten texts share each slot value, and every tenth has a near duplicate."""
    rng = Random(3)
    parts = [words(rng, 60) for _ in range(4)]
    texts = []
    slot_values = [[words(rng, 2) for _ in range(count // 10)] for _ in parts]
    for i in range(count):
        text = " ".join(
            word
            for part, values in zip(parts, slot_values)
            for word in part + rng.choice(values)
        )
        texts += [text] if i % 10 else [text, f"{text} again"]
    return texts


def test_comparison_count_scales_linearly_for_templated_texts(spark, monkeypatch):
    original_verified = near_duplicates._verified
    pair_counts = []

    def verified_spy(pairs_df, *args):
        pair_counts[-1] += pairs_df.count()
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verified_spy)
    for texts in map(filled_templates, (150, 300)):
        pair_counts.append(0)
        assert find_duplicate_clusters(spark, texts) == brute_force_clusters(texts)
    assert pair_counts[1] < 2.5 * pair_counts[0] and pair_counts[1] < 20 * len(texts)


def test_similar_sample_documents_share_a_cluster(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    clusters = {
        row.doc_id: row.class_id
        for row in near_duplicate_classes(spark, sample_dir).collect()
    }
    vectors = reference_tfidf_vectors(texts.values())
    pairs = [
        (left, right)
        for left in texts
        if left % 10 == 0
        for right in texts
        if texts[left] != texts[right]
    ]
    similar_pairs = [
        (left, right)
        for left, right in pairs
        if are_similar(vectors[texts[left]], vectors[texts[right]])
    ]
    assert similar_pairs and all(
        clusters[left] == clusters[right] for left, right in similar_pairs
    )


def test_shared_boilerplate_is_downweighted(spark):
    rng = Random(2)
    boilerplate = " ".join(words(rng, 100))
    texts = [f"{boilerplate} {' '.join(words(rng, 9))}" for _ in range(100)]
    assert find_duplicate_clusters(spark, texts) == list(range(100))


def test_detects_near_duplicates_in_both_small_and_large_clusters(spark):
    rng = Random(4)

    def make_cluster(num_copies):
        """Return a text and copies with four words changed, each sharing 176 of its 196 shingles."""
        original = words(rng, 200)
        edit_positions = [
            range(rng.randrange(5, 45), 195, 50) for _ in range(num_copies)
        ]
        copies = [
            [f"edit{n}" if i in positions else w for i, w in enumerate(original)]
            for n, positions in enumerate(edit_positions)
        ]
        return [" ".join(text) for text in (original, *copies)]

    texts = [*make_cluster(1), *make_cluster(60), *(f"note {i}" for i in range(6500))]
    assert find_duplicate_clusters(spark, texts) == [0] * 2 + [2] * 61 + list(
        range(63, len(texts))
    )
