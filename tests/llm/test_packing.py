"""Tests that segmented packing matches a single deficit round-robin pass over all documents."""

from collections import Counter, defaultdict
from fractions import Fraction
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from priceloom.llm.packing import PackingConfig, pack_documents, compute_send_cycles
from priceloom.llm.queries import packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    make_corpus,
    generate_text,
)
from tests.plans import settings


def reference_token_schedule(lengths, quanta, deficits):
    """Run deficit round-robin and return the queue index of each token in output order."""
    remaining = list(lengths)
    deficits = list(deficits)
    schedule = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= 1:
                remaining[queue] -= 1
                deficits[queue] -= 1
                schedule.append(queue)
    return schedule


@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(1, 300), st.integers(0, 63)),
        min_size=1,
        max_size=5,
    )
)
def test_send_cycle_order_matches_sequential_deficit_round_robin(queues):
    lengths, quanta, deficits = np.array(queues).T
    expected = reference_token_schedule(
        lengths,
        *(
            [Fraction(int(n), 64) for n in numerators]
            for numerators in (quanta, deficits)
        ),
    )
    queue_ids = np.repeat(range(len(queues)), lengths)
    positions = np.concatenate(list(map(np.arange, lengths)))
    cycles = compute_send_cycles(
        positions, quanta[queue_ids] / 64, deficits[queue_ids] / 64
    )
    assert queue_ids[np.argsort(cycles, kind="stable")].tolist() == expected


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    texts = [
        *(generate_text(rng, rng.randrange(200)) for _ in range(200)),
        *EDGE_CASE_TEXTS,
    ]
    sources = rng.choices(
        ["web", "books", "code", "rare", None], [10, 4, 3, 1, 1], k=len(texts)
    )
    return [
        (doc_id, text, "en", source)
        for doc_id, (text, source) in enumerate(zip(texts, sources, strict=True))
    ]


def count_tokens_by_source(windows):
    return [
        sum((Counter({piece.source: piece.length}) for piece in w.pieces), Counter())
        for w in sorted(windows)
    ]


def test_packs_each_token_once_regardless_of_segment_size(
    spark, encoder, plain_ids, rows
):
    documents_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    multi_segment, single_segment = (
        PackingConfig(100, segment_windows=size) for size in (3, 10**6)
    )
    windows = sorted(
        pack_documents(documents_df, encoder, packing=multi_segment).collect()
    )
    assert windows == sorted(
        pack_documents(
            documents_df.coalesce(1), encoder, packing=single_segment
        ).collect()
    )
    assert [window.sequence_id for window in windows] == list(range(len(windows)))
    assert {window.n_tokens for window in windows[:-1]} == {100}

    unpacked = defaultdict(list)
    for window in windows:
        ids = np.frombuffer(window.ids, "<u4").tolist()
        offset = 0
        for piece in window.pieces:
            assert (piece.offset, piece.start) == (offset, len(unpacked[piece.doc_id]))
            unpacked[piece.doc_id] += ids[offset : offset + piece.length]
            offset += piece.length
        assert offset == window.n_tokens and not any(ids[offset:])
    assert unpacked == {doc_id: plain_ids(text) for doc_id, text, _, _ in rows}


def test_windows_are_independent_of_input_order_and_partitioning(spark, encoder, rows):
    rows_with_duplicate_ids = [
        *rows,
        (7, "one text", "en", "web"),
        (7, "another", "en", "web"),
    ]
    windows = sorted(
        pack_documents(
            spark.createDataFrame(rows_with_duplicate_ids, DOCUMENT_SCHEMA), encoder
        ).collect()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        reversed_df = spark.createDataFrame(
            rows_with_duplicate_ids[::-1], DOCUMENT_SCHEMA
        ).repartition(3)
        assert sorted(pack_documents(reversed_df, encoder).collect()) == windows


def test_full_windows_match_corpus_source_distribution(spark, encoder, rows):
    *full, last = count_tokens_by_source(
        pack_documents(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA),
            encoder,
            packing=PackingConfig(256),
        ).collect()
    )
    totals = sum(full, last)
    assert all(
        abs(counts[source] - 256 * totals[source] / totals.total()) < 4
        for counts in full
        for source in totals
    )


def test_cumulative_token_counts_track_target_shares_with_many_sources(spark, encoder):
    rng = Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(5, 60)), "en", f"site{doc_id % 1000}")
        for doc_id in range(2000)
    ]
    windows_df = pack_documents(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        encoder,
        packing=PackingConfig(segment_windows=8),
    )
    pieces_pdf = windows_df.selectExpr("sequence_id", "inline(pieces)").toPandas()
    cumulative = (
        pieces_pdf.pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
        .cumsum()
        .to_numpy()
    )
    assert cumulative.shape[0] > 50 and cumulative.shape[1] == 1000
    assert (
        np.abs(
            cumulative
            - np.outer(cumulative.sum(axis=1), cumulative[-1] / cumulative[-1].sum())
        ).max()
        < 6
    )


def test_single_source_is_split_only_at_window_boundaries(spark, encoder):
    documents_df = make_corpus(spark, [generate_text(Random(2), 2000)])
    windows = pack_documents(
        documents_df, encoder, {"web": 0.037}, PackingConfig(100, segment_windows=1)
    ).collect()
    assert len(windows) > 20 and {len(window.pieces) for window in windows} == {1}


def test_configured_shares_apply_until_source_is_exhausted(spark, encoder, rows):
    documents_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    windows = pack_documents(
        documents_df, encoder, {"books": 0.6}, PackingConfig(200)
    ).collect()
    book_tokens = [counts["books"] for counts in count_tokens_by_source(windows)]
    exhausted_at = sum(book_tokens) // 120
    assert all(
        abs(tokens - 120) < 4 for tokens in book_tokens[:exhausted_at]
    ) and not any(book_tokens[exhausted_at + 1 :])
    with pytest.raises(ValueError, match="leave room"):
        pack_documents(documents_df, encoder, {"books": 1.0})


@pytest.mark.parametrize(("documents", "length"), [(4, 4), (5, 2048)])
def test_last_window_is_padded_unless_length_is_power_of_two(
    spark, encoder, documents, length
):
    (window,) = pack_documents(make_corpus(spark, [""] * documents), encoder).collect()
    assert (window.n_tokens, len(window.ids)) == (documents, 4 * length)


def test_piece_checksums_match_token_ids(spark, plain_ids, rows, tmp_path):
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    encoded = [np.array(plain_ids(text), "<u4") for _, text, _, _ in rows]
    pieces = packed_pieces(spark, str(tmp_path)).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, encoded))
    for piece in pieces:
        ids = encoded[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            crc32(ids[piece.start : piece.start + piece.length]),
        )
