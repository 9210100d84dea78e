"""Tests for the shared LLM utilities against plain Python reference implementations."""

import json
import os
from bisect import bisect_left
from itertools import accumulate
from operator import add
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat
from tokenizers import Tokenizer

from priceloom.llm.byte_pairs import create_encoder
from priceloom.llm.support import subwords
from priceloom.llm.support.expressions import prefix_scan
from priceloom.llm.support.ragged import pack_sequences, unpack_sequences
from priceloom.llm.support.ranges import Ranges
from priceloom.llm.support.spans import SPANS_TYPE, replace_spans
from priceloom.llm.support.tokens import word_hashes
from priceloom.llm.support.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x85",
    "a",
    "The",
    "à",
    "'s",
    "'",
    "7",
    "!",
    ".",
]
FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        plain_ids(text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(subwords, "_REMEMBERED_WORDS", 20)
    small_cache_encoder = subwords.Encoder(subwords.default_tokenizer(), end_id=1)
    rng = Random(0)
    for text in [*(generate_text(rng, 200) for _ in range(5)), *EDGE_CASE_TEXTS[1:]]:
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == plain_ids(
            text
        )


def test_batch_bpe_encoding_of_uncached_words_matches_tokenizer(plain_ids, monkeypatch):
    monkeypatch.delattr(subwords, "Tokenizer")
    monkeypatch.setattr(subwords, "_REMEMBERED_WORDS", 20)
    bpe_encoder = create_encoder(subwords.default_tokenizer(), end_id=1)

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    @example(EDGE_CASE_TEXTS[1:])
    def assert_matches_tokenizer(texts):
        ids, bounds = bpe_encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
            plain_ids(text) for text in texts
        ]

    assert_matches_tokenizer()


def test_falls_back_to_tokenizer_for_options_unsupported_by_batch_bpe(tmp_path):
    tokenizer_config = json.loads(
        Path(subwords.default_tokenizer()).read_text(encoding="utf-8")
    )
    for token in tokenizer_config["added_tokens"]:
        token["single_word"] = True
    path = tmp_path / "tokenizer.json"
    text = "one<|endoftext|>word <|endoftext|> alone"
    path.write_text(json.dumps(tokenizer_config))
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert create_encoder(str(path), end_id=1).encode(pa.array([text]))[0].tolist() == [
        *expected,
        1,
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        subwords.Encoder(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=0
        )


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["skipped", *texts]).slice(1))
    actual = [
        words.vocabulary.take(codes).to_pylist()
        for codes in np.split(words.codes, words.bounds[1:-1])
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


@given(TEXTS)
@example(
    [
        *EDGE_CASE_TEXTS[1:],
        "a\x08b\x0bc\x0ed\x1ce a\x00 a",
        "12345678abcdefgh abcdefgh12345678",
    ]
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, bounds = word_hashes(pa.array(["skipped", *texts]).slice(1))
    word_lists = [text.encode().split() for text in texts]
    words = [word for word_list in word_lists for word in word_list]
    assert list(bounds) == [0, *accumulate(map(len, word_lists))]
    assert (
        len(set(zip(hashes, words, strict=True))) == len(set(hashes)) == len(set(words))
    )


def test_prefix_scan_computes_running_totals_for_varying_array_lengths(spark):
    arrays_df = spark.createDataFrame(
        [(list(range(1, size + 1)),) for size in range(20)], "items array<int>"
    )
    for items, totals in arrays_df.select(
        "items", prefix_scan(col("items"), add)
    ).collect():
        assert totals == list(accumulate(items))


def test_overlapping_spans_are_replaced_once(spark):
    spans = [(1, 4, "a"), (2, 3, "inside"), (3, 6, "across"), (8, 9, "last")]
    df = spark.createDataFrame(
        [("😀12345\ufeff78", spans)], f"text string, spans {SPANS_TYPE}"
    )
    masked = replace_spans(
        col("text"), col("spans"), lambda length: repeat(lit("#"), length)
    )
    assert df.select(masked).first()[0] == "😀#####\ufeff7#"


def test_range_partitions_are_balanced_for_skewed_ids(spark):
    ids = [-(2**63), *range(500), *(2**62 + 3**power for power in range(39)), 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in ids], "id long")
    ranges = Ranges.of(df, "id")
    partition_by_id = dict(df.select("id", ranges.number(col("id"))).collect())
    assert set(ranges.ends) <= set(ids)
    assert partition_by_id == {value: bisect_left(ranges.ends, value) for value in ids}
    assert (
        np.bincount(list(partition_by_id.values())).max()
        < 1.2 * len(ids) / ranges.count
    )


def test_unpack_sequences_handles_sliced_chunked_and_empty_arrays():
    packed = pack_sequences(np.arange(6, dtype=np.int32), np.array([0, 2, 2, 5, 6]))

    def unpack_to_lists(array):
        return [part.tolist() for part in unpack_sequences(array, np.int32)]

    assert unpack_to_lists(packed.slice(1, 2)) == [[2, 3, 4], [0, 0, 3]]
    assert unpack_to_lists(packed.cast(pa.large_binary()).slice(2)) == [
        [2, 3, 4, 5],
        [0, 3, 4],
    ]
    assert unpack_to_lists(pa.chunked_array([packed.slice(3), packed.slice(0, 1)])) == [
        [5, 0, 1],
        [0, 1, 3],
    ]
    assert unpack_to_lists(pa.array([b"", b""])) == [[], [0, 0, 0]]
    assert (
        unpack_to_lists(packed.slice(2, 0))
        == unpack_to_lists(pa.chunked_array([], pa.binary()))
        == [[], [0]]
    )
