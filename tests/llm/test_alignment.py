"""Test lockstep alignment against a brute-force comparison of all token pairs from the two tokenizers."""

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from priceloom.llm import lockstep
from priceloom.llm.alignment import (
    align_documents,
    count_links,
    with_link_support,
    explode_token_links,
)
from priceloom.llm.byte_pairs import BytePairCodec
from priceloom.llm.queries import tokenizer_alignment
from priceloom.llm.support.pieces import SentencePieceEncoder
from priceloom.llm.support.subwords import default_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a ▁ sign that one tokenizer reads as a space",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    " leading,  doubled and trailing spaces ",
    "ꙮ 🧑‍🚀 1234567",
    *["the same text twice"] * 2,
    *(generate_text(Random(seed), 10 * seed**2) for seed in range(1, 12)),
]


class Alignment(NamedTuple):
    a: list[int]
    b: list[int]
    groups: list[str]
    links: list[tuple[int, int, int]]

    @property
    def pairs(self):
        return [(self.a[i], self.b[j]) for _, i, j in self.links]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def tokenizers(model_path):
    return BytePairCodec(
        default_tokenizer(), special_tokens=False
    ), SentencePieceEncoder(model_path)


@pytest.fixture(scope="module")
def expected(model):
    """Reference alignments of ``TEXTS``, computed with both tokenizer libraries by comparing all byte range pairs."""
    byte_level_tokenizer = Tokenizer.from_file(default_tokenizer())
    byte_level_tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece_id):
        piece = model.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        b_ids = model.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return Alignment([], [], [], [])
        encoding = byte_level_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_offsets = np.array([0, *accumulate(map(len, encoding.tokens))])
        b_offsets = np.array(
            [0, *accumulate(len(piece_to_bytes(piece_id)) for piece_id in b_ids)]
        )
        group_bounds = np.intersect1d(a_offsets, b_offsets)
        tokenizations = (np.array(encoding.ids), a_offsets[:-1]), (
            np.array(b_ids),
            b_offsets[:-1],
        )
        groups = [
            "|".join(
                ",".join(map(str, ids[(start <= offsets) & (offsets < stop)]))
                for ids, offsets in tokenizations
            )
            for start, stop in pairwise(group_bounds)
        ]
        overlaps = np.argwhere(
            (a_offsets[:-1, None] < b_offsets[1:])
            & (b_offsets[:-1] < a_offsets[1:, None])
        ).tolist()
        return Alignment(
            encoding.ids,
            b_ids,
            groups,
            [
                (int((group_bounds <= a_offsets[i]).sum()) - 1, i, j)
                for i, j in overlaps
            ],
        )

    return [align(text) for text in TEXTS]


def count_token_pairs(alignments):
    """Return each token pair's document frequency and whether it is the maximum for its A id."""
    counts = Counter(pair for alignment in alignments for pair in set(alignment.pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return {
        pair: (count, count == max_counts[pair[0]]) for pair, count in counts.items()
    }


def compute_link_support(alignments):
    counts = count_token_pairs(alignments)
    return [
        tuple(sum(counts[pair][i] for pair in alignment.pairs) for i in (1, 0))
        for alignment in alignments
    ]


def test_lockstep_merge_matches_hand_computed_example():
    # A: ab|c|def and gh; B: a|bc|d|e|f and g|h.
    moves = lockstep.merge(
        np.array([2, 3, 6, 8]), np.array([1, 3, 4, 5, 6, 7, 8]), np.array([0, 3, 3, 4])
    )
    assert lockstep.link_indices(moves, lockstep.A_ENDS).tolist() == [
        0,
        0,
        1,
        2,
        2,
        2,
        3,
        3,
    ]
    assert lockstep.link_indices(moves, lockstep.B_ENDS).tolist() == [
        0,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert lockstep.link_indices(moves, lockstep.GROUP_END).tolist() == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
    ]
    assert lockstep.document_link_bounds(moves, np.array([0, 3, 3, 4])).tolist() == [
        0,
        6,
        6,
        8,
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(" ▁\n\tabé日Á1.", max_size=12) | st.text(), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(tokenizers, model, texts):
    ids, bounds = tokenizers[1].encode(pa.array(texts, pa.string()))
    assert [ids[start:stop].tolist() for start, stop in pairwise(bounds)] == [
        model.encode(text) for text in texts
    ]


def test_groups_links_and_counts_match_brute_force(spark, tokenizers, expected):
    aligned_df = align_documents(make_corpus(spark, TEXTS), *tokenizers)
    assert [row.groups for row in sorted(aligned_df.collect())] == [
        ";".join(alignment.groups) for alignment in expected
    ]
    expected_links = [
        (doc_id, *link, *pair)
        for doc_id, alignment in enumerate(expected)
        for link, pair in zip(alignment.links, alignment.pairs)
    ]
    assert (
        sorted(map(tuple, explode_token_links(aligned_df).collect())) == expected_links
    )

    counts = {
        (a_id, b_id): (frequency, is_best)
        for a_id, b_id, frequency, is_best in count_links(aligned_df).collect()
    }
    assert counts == count_token_pairs(expected)
    assert (
        max(
            Counter(
                a_id for (a_id, _), (_, is_best) in counts.items() if is_best
            ).values()
        )
        > 1
    )


def test_links_are_symmetric_when_tokenizers_are_swapped(spark, tokenizers):
    documents_df = make_corpus(spark, TEXTS)
    forward_df, backward_df = (
        explode_token_links(align_documents(documents_df, *pair))
        for pair in (tokenizers, tokenizers[::-1])
    )
    swapped_df = backward_df.select(
        "doc_id", "group", "b_index", "a_index", "b_id", "a_id"
    )
    assert sorted(forward_df.collect()) == sorted(swapped_df.collect())


@pytest.mark.parametrize("replicated", [0, 60])
def test_link_support_is_independent_of_replicated_pair_count(
    spark, tokenizers, expected, replicated
):
    conflicting_columns = {
        name: lit("kept") for name in ("row", "pair", "carried", "a.b", "n_best")
    }
    aligned_df = align_documents(make_corpus(spark, TEXTS), *tokenizers).withColumns(
        conflicting_columns
    )
    rows = sorted(with_link_support(aligned_df, replicated).collect())
    assert [(row.n_best, row.count_sum) for row in rows] == compute_link_support(
        expected
    )
    assert {(row["row"], row["a.b"]) for row in rows} == {("kept", "kept")}


def test_tokenizer_alignment_query_matches_reference(spark, tmp_path, expected):
    make_corpus(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    digests = [
        (
            sha256(";".join(alignment.groups).encode()).hexdigest()
            if alignment.groups
            else ""
        )
        for alignment in expected
    ]
    rows = enumerate(zip(expected, compute_link_support(expected), digests))
    expected_report = [
        (doc_id, *map(len, alignment), *support, digest)
        for doc_id, (alignment, support, digest) in rows
    ]
    assert (
        sorted(map(tuple, tokenizer_alignment(spark, str(tmp_path)).collect()))
        == expected_report
    )
    assert [doc_id for doc_id, n_a, *_ in expected_report if not n_a] == [
        0,
        1,
        len(EDGE_CASE_TEXTS),
    ]
