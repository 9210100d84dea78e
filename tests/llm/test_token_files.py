"""Tests that token files round-trip token IDs losslessly."""

from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from priceloom.llm.token_files import Layout, TokenFiles
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_chunk_encode_decode_round_trip(ids, plane_bits):
    layout = Layout(plane_bits=plane_bits)
    assert layout.decode(pa.BufferReader(layout.encode(np.array(ids)))).tolist() == ids


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_planes_add_minimal_overhead_and_corruption_is_detected(plane_bits):
    layout = Layout(plane_bits=plane_bits)
    ids = np.random.default_rng(0).integers(0, 2**12, 50_000)
    chunk = bytearray(layout.encode(ids))
    assert len(chunk) < 12.5 / 8 * len(ids)
    # Flip one bit to simulate data corruption.
    chunk[1000] ^= 1
    with pytest.raises(zstandard.ZstdError):
        layout.decode(pa.BufferReader(chunk))


@pytest.mark.parametrize(
    "layout", [Layout(chunk_ids=100), Layout(chunk_ids=1001, plane_bits=1)]
)
def test_documents_are_read_back_in_id_order(
    spark, encoder, plain_ids, tmp_path, layout
):
    rng = Random(0)
    texts = [
        *(generate_text(rng, rng.randrange(150)) for _ in range(80)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(rng.randrange(-(10**12), 10**12), text) for text in texts] + [
        (5, "b"),
        (5, "a"),
        (5, "a"),
    ]
    path = f"{tmp_path}/token files"
    TokenFiles.write(
        spark.createDataFrame(rows, "doc_id long, text string"), path, encoder, layout
    )
    # Simulate a partial shard file left behind by a lost executor.
    (tmp_path / "token files" / "shards" / "000000-unfinished.bin").write_bytes(b"half")

    sorted_rows = sorted((doc_id, text or "") for doc_id, text in rows)
    encoded = [plain_ids(text) for _, text in sorted_rows]
    starts = [0, *accumulate(map(len, encoded))]
    expected = [
        (start, doc_id, ids)
        for start, (doc_id, _), ids in zip(starts, sorted_rows, encoded, strict=False)
    ]

    def collect_documents(df):
        return sorted(
            (row.start, row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
            for row in df.collect()
        )

    files = TokenFiles(spark, path)
    assert files.n_ids == starts[-1]
    assert collect_documents(files.documents()) == expected
    assert (
        collect_documents(files.documents(starts[30], starts[40] + 1))
        == expected[30:41]
    )


def test_existing_files_are_not_overwritten(spark, encoder, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        TokenFiles.write(make_corpus(spark, ["text"]), str(tmp_path), encoder)
