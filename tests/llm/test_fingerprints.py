"""Test that MinHash fingerprints estimate the Jaccard similarity of shingle sets."""

from random import Random
from statistics import mean

import pytest
import xxhash
from pyspark.sql.functions import col

from priceloom.llm.fingerprints import SketchConfig, to_hex, fingerprint_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, uses_python_udf, words


def jaccard(left, right):
    left_shingles, right_shingles = (
        {tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)}
        for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def compute_jaccard_errors(spark, sketch, length, prefix_length):
    rng, pairs = Random(length), []
    for _ in range(60):
        prefix = words(rng, prefix_length)
        pairs.append(
            tuple(
                " ".join(prefix + words(rng, length - prefix_length)) for _ in range(2)
            )
        )
    similarity_col = sketch.similarity(
        sketch.fingerprint(col("a")), sketch.fingerprint(col("b"))
    )
    rows = (
        spark.createDataFrame(pairs, "a string, b string")
        .select("a", "b", similarity_col)
        .collect()
    )
    return [estimate - jaccard(left, right) for left, right, estimate in rows]


@pytest.mark.parametrize(("length", "shared"), [(7, 6), (40, 30), (900, 700)])
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, length, shared):
    errors = compute_jaccard_errors(spark, SketchConfig(), length, shared)
    assert abs(mean(errors)) < 0.02
    assert mean(map(abs, errors)) < 0.05


def test_one_bit_estimates_are_corrected_for_random_collisions(spark):
    assert (
        abs(
            mean(
                compute_jaccard_errors(spark, SketchConfig(bins=512, bits=1), 300, 150)
            )
        )
        < 0.02
    )


def test_ignores_case_and_whitespace_and_treats_blank_texts_as_equal(spark):
    texts = ["A b c d e f", " a  B c\nd e f ", "a b c d f e", *EDGE_CASE_TEXTS]
    fingerprints_df = fingerprint_documents(make_corpus(spark, texts))
    assert not uses_python_udf(fingerprints_df)
    baseline, respaced, reordered, null, empty, blank, *others = (
        value
        for _, value in sorted(
            fingerprints_df.select("doc_id", to_hex(col("fingerprint"))).collect()
        )
    )
    assert baseline == respaced and null == empty == blank
    assert len({baseline, reordered, null, *others}) == 3 + len(others)
    assert len(baseline) * 4 == SketchConfig().bins * SketchConfig().bits


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        SketchConfig(bins=100)


def chained_hash(*parts: bytes) -> int:
    """Return Spark's ``xxhash64`` of multiple values as an unsigned integer."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state


def reference_fingerprint(text: str) -> str:
    """Compute the default fingerprint in pure Python, using a dict of bins and one hex digit per bin."""

    def to_little_endian(value: int, size: int = 4) -> bytes:
        return value.to_bytes(size, "little")

    tokens = text.lower().encode().split()
    min_hashes = {}
    hex_digits = ""
    for start in range(max(len(tokens) - 4, 1)):
        shingle_hash = (
            chained_hash(*tokens[start : start + 5], to_little_endian(0)) >> 1
        )
        min_hashes[shingle_hash >> 55] = min(
            shingle_hash, min_hashes.get(shingle_hash >> 55, shingle_hash)
        )
    for bin_id in range(256):
        candidate_bins = [
            chained_hash(to_little_endian(bin_id), to_little_endian(attempt)) % 256
            for attempt in range(8)
        ]
        candidate_bins.append(
            min(
                min_hashes,
                key=lambda candidate: chained_hash(
                    to_little_endian(bin_id), to_little_endian(candidate, 8)
                )
                ^ 1 << 63,
            )
        )
        source_bin = next(
            candidate for candidate in candidate_bins if candidate in min_hashes
        )
        hex_digits += f"{min_hashes.get(bin_id, chained_hash(to_little_endian(min_hashes[source_bin], 8), to_little_endian(bin_id))) % 16:x}"
    return hex_digits


def test_binning_densification_and_bit_packing_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words(Random(size), size)) for size in (5, 6, 30, 300, 3000)),
    ]
    actual = (
        fingerprint_documents(make_corpus(spark, texts))
        .select("doc_id", to_hex(col("fingerprint")))
        .collect()
    )
    assert [hex_digits for _, hex_digits in sorted(actual)] == [
        reference_fingerprint(text or "") for text in texts
    ]
