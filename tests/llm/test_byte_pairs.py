"""Test that BPE encoding with forced token boundaries, and decoding, match the tokenizers library."""

import json
import os
import sys
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from priceloom.llm.byte_pairs import (
    BytePairCodec,
    DocumentEncoder,
    decode_documents,
    encode_documents,
)
from priceloom.llm.merges import MergeRules
from priceloom.llm.queries import byte_pair_round_trip
from priceloom.llm.support.subwords import default_tokenizer
from tests.builders import read_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text

# Fragments that cover every boundary type: contractions, whitespace, scripts, digits and partial special tokens.
TEXT_FRAGMENTS = [
    *"' s t re ve m ll d S a the ing 1 42 ! . é 日 😀 ² ٣ \u0301 \u200d <| endoftext |> <|endoftext|>".split(
        " "
    ),
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u180e\ufeff",
]
TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
    max_size=6,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(default_tokenizer())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def encode_with_codec(codec, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def encode_with_library(library, texts):
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


@settings(max_examples=600, deadline=None)
@given(TEXT_BATCHES)
def test_encode_matches_library_for_arbitrary_batches(codec, library, texts):
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)


def test_encode_matches_library_across_unicode_range(codec, library):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 29)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s {chr(code_point)}1"
            for code_point in code_points[start::50]
        )
        for start in range(50)
    ]
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)


def test_special_tokens_can_be_disabled_and_never_span_texts(codec, library):
    texts = ["a <|endoftext|>'s", "<|endof", "text|>"]
    plain_tokenizer = Tokenizer.from_file(default_tokenizer())
    plain_tokenizer.encode_special_tokens = True
    assert (
        encode_with_codec(codec, texts)
        == encode_with_library(library, texts)
        != encode_with_library(plain_tokenizer, texts)
    )
    assert encode_with_codec(
        BytePairCodec(default_tokenizer(), special_tokens=False), texts
    ) == encode_with_library(plain_tokenizer, texts)


def test_forced_cuts_occur_within_words_and_align_with_token_boundaries(codec, library):
    text = "parseXmlQuickly日本語のテキストqzxjПривет"
    cut_offsets = (
        np.flatnonzero(codec.forced_cuts(np.frombuffer(text.encode(), np.uint8))) + 1
    )
    (ids,) = encode_with_library(library, [text])
    assert (
        len(library.pre_tokenizer.pre_tokenize_str(text)) == 1 and len(cut_offsets) >= 8
    )
    assert set(cut_offsets) <= set(
        accumulate(map(len, codec.spellings.take(ids).to_pylist()))
    )


def test_encodes_long_runs_without_forced_cuts(codec, library):
    rng = Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("acgt", "a", "-=", "01")
        for size in (127, 9001)
    ]
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)


def test_slice_size_does_not_affect_encoding(codec, library, monkeypatch):
    rng = Random(2)
    texts = [
        "",
        generate_text(rng, 300),
        "",
        "".join(rng.choices(TEXT_FRAGMENTS, k=3000)),
        "x y",
        "",
    ]
    monkeypatch.setattr("priceloom.llm.byte_pairs._SLICE_BYTES", 7)
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.integers(0, 300) | st.integers(50_250, 50_260) | st.integers(0, 60_000),
        max_size=12,
    )
)
def test_decode_matches_library_for_arbitrary_ids(codec, library, ids):
    (text,) = codec.decode(
        np.array(ids, np.uint32), np.array([0, len(ids)])
    ).to_pylist()
    assert text == library.decode(ids, skip_special_tokens=False)


def test_edge_case_documents_round_trip(spark, codec, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(3), 800_000)]
    rows = sorted(
        decode_documents(
            encode_documents(make_corpus(spark, texts), codec), codec
        ).collect()
    )
    assert [row.ids for row in rows] == encode_with_library(library, texts)
    assert [(row.n_tokens, row.text) for row in rows] == [
        (len(row.ids), text or "") for row, text in zip(rows, texts)
    ]


def test_handles_invalid_utf8_and_null_or_unknown_ids(spark, codec):
    # Deliberately invalid UTF-8: a lone 0xFF byte between two letters.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        decode_documents(encode_documents(invalid_utf8_df, codec), codec).first().text
        == "a\ufffdb"
    )
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 2**40, 65],)], "ids array<long>"
    )
    decoded_df = decode_documents(ids_df.withColumn("text", lit(7)), codec)
    assert [row.text for row in decoded_df.collect()] == ["", "", "ab"]


def test_rejects_unsupported_tokenizers_and_duplicate_merge_rules(tmp_path):
    tokenizer_config = json.loads(Path(default_tokenizer()).read_text(encoding="utf-8"))
    (tmp_path / "lower.json").write_text(
        json.dumps(tokenizer_config | {"normalizer": {"type": "Lowercase"}})
    )
    for path in (
        tmp_path / "lower.json",
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
    ):
        with pytest.raises(ValueError, match="not a plain byte-level"):
            BytePairCodec(str(path))
    with pytest.raises(ValueError, match="listed once"):
        MergeRules([(0, 1, 2), (0, 1, 3)])


@pytest.mark.parametrize("repeats", [2, 200])
def test_higher_priority_merge_applies_as_soon_as_its_input_token_exists(repeats):
    tokens, _ = MergeRules([(2, 0, 3), (0, 1, 2)]).apply(
        np.array([0, 1] * repeats), np.array([0, 2 * repeats])
    )
    assert tokens.tolist() == [3, 1] * (repeats // 2)


def test_document_encoder_matches_library_and_appends_eos(codec, plain_ids):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    ids, offsets = DocumentEncoder(codec, end_id=1).encode(pa.array(texts))
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
        map(plain_ids, texts)
    )


def test_sample_document_digests_match_library(spark, sample_dir, library):
    actual = {
        row.doc_id: tuple(row)[1:]
        for row in byte_pair_round_trip(spark, sample_dir).collect()
    }
    expected = {}
    for document in read_rows(sample_dir, "documents"):
        (ids,) = encode_with_library(library, [document["text"]])
        payloads = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected[document["doc_id"]] = (
            len(ids),
            *(sha256(payload.encode()).hexdigest() for payload in payloads),
        )
    assert actual == expected
