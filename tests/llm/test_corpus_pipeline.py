"""Test the pipeline stages, each reading the previous stage's output. The corpus and its credential are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import inline, length, lit

import corpus_pipeline
from tests.builders import collect_by_key
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text

CLEAN_DOC_IDS = range(100)
JUNK, NULL, COPY, NEAR_COPY, LEAK, SECRET, LONG = range(100, 107)


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    clean_texts = [generate_text(rng, 200) for _ in CLEAN_DOC_IDS]
    junk = "BUY!! NOW!! $$$ " * 40
    near_duplicate = f"{clean_texts[1]} Ba."
    leak = generate_text(rng, 200)
    secret = f"{generate_text(rng, 200)} password=made-up-for-the-test"
    return [
        *clean_texts,
        junk,
        None,
        clean_texts[0],
        near_duplicate,
        leak,
        secret,
        generate_text(rng, 30_000),
    ]


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en" if doc_id % 9 else None, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    documents = spark.createDataFrame(
        [*rows, rows[5], (None, texts[6], "en", "a")], DOCUMENT_SCHEMA
    )
    conflicting_columns = {
        name: lit("clash")
        for name in ("keep", "row", "digest", "others", "spans", "contaminated", "a.b")
    }
    documents = documents.withColumns(
        {"n_chars": length("text").cast("long")} | conflicting_columns
    )
    documents.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.range(90).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark_text = " ".join(texts[LEAK].split()[50:90])
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, data_dir, tmp_path
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes = docs.dtypes
    remaining_ids = set(range(LONG + 1))
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{JUNK, NULL}, {COPY, NEAR_COPY}, {LEAK}, set()]
    ):
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs, remaining_ids = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    redacted = collect_by_key(docs, "doc_id")[SECRET]
    assert redacted["text"].endswith(". [SECRET]") and redacted["n_chars"] == len(
        redacted["text"]
    )
    assert redacted["spans"] == redacted["a.b"] == "clash"


def test_packed_windows_contain_exactly_the_cleaned_texts(
    spark, data_dir, texts, plain_ids
):
    unpacked_ids = {}
    for window in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        ids = np.frombuffer(window.ids, "<u4").tolist()
        for piece in window.pieces:
            unpacked_ids.setdefault(piece.doc_id, []).extend(
                ids[piece.offset : piece.offset + piece.length]
            )
    cleaned_texts = {
        doc_id: texts[doc_id].replace("password=made-up-for-the-test", "[SECRET]")
        for doc_id in (*CLEAN_DOC_IDS, SECRET, LONG)
    }
    assert unpacked_ids == {
        doc_id: plain_ids(text) for doc_id, text in cleaned_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "left"),
    [
        ("near_duplicates", [0, 2, 3]),
        ("decontamination", [0, 1, 2, 2]),
        ("secrets", [0, 1, 2, 2, 3]),
        ("packing", [0, 1, 2, 2, 3]),
    ],
)
def test_downstream_stages_handle_edge_cases_normally_filtered_upstream(
    spark, data_dir, texts, name, left
):
    long_text = " ".join(texts[doc_id] for doc_id in (LONG, LEAK, SECRET))
    rows = [
        (0, None),
        (1, ""),
        (2, texts[0]),
        (2, texts[0]),
        (3, long_text),
        (None, texts[1]),
    ]
    documents = spark.createDataFrame(
        [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, data_dir)
    if name == "packing":
        result = result.select(inline("pieces")).where("start = 0")
    if name == "secrets":
        assert result.where("text IS NULL OR text LIKE '%[SECRET]'").count() == 2
    assert sorted(row.doc_id for row in result.collect()) == left


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, data_dir, name, stage):
    assert (
        stage(
            spark,
            spark.read.parquet(f"{data_dir}/documents.parquet").limit(0),
            data_dir,
        ).collect()
        == []
    )
