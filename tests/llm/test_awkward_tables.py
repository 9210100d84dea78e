"""Test that every operator handles nulls, duplicate rows, conflicting column names and empty tables."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, inline, lit

from priceloom.llm.alignment import align_documents, with_link_support
from priceloom.llm.byte_pairs import BytePairCodec, decode_documents, encode_documents
from priceloom.llm.decontamination import flag_contaminated
from priceloom.llm.fingerprints import fingerprint_documents
from priceloom.llm.language_model import score_documents
from priceloom.llm.near_duplicates import cluster_duplicates
from priceloom.llm.packing import pack_documents
from priceloom.llm.personal_data import find_personal_data
from priceloom.llm.quality import classify_quality
from priceloom.llm.secret_scan import find_secrets
from priceloom.llm.support.subwords import default_tokenizer
from priceloom.llm.token_files import TokenFiles
from priceloom.llm.word_frequencies import unigram_scores
from priceloom.storage.scratch import new_scratch_path
from tests.llm.corpora import EDGE_CASE_TEXTS, DOCUMENT_SCHEMA, generate_text

EDGE_CASE_ROWS = [
    (doc_id, text, None, None)
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(Random(0), 40_000)])
]
EDGE_CASE_ROWS += [(-1, "twice the same", "en", "web")] * 2 + [
    (-2, "one text", "en", ""),
    (-2, "another", "fr", "web"),
]
EDGE_CASE_ROWS += [(None, "no id", "en", "web")]
CONFLICTING_COLUMNS = "spans ids key queue shard digest keep class_id fingerprint score teaches a.b".split()

BENCHMARK_ITEM_SQL = (
    "SELECT 1 AS item_id, 'a question that is nowhere' AS question, 'no' AS answer"
)


def round_trip(documents, _):
    codec = BytePairCodec(default_tokenizer())
    return decode_documents(encode_documents(documents, codec), codec)


def supported_links(documents, _):
    codecs = (
        BytePairCodec(default_tokenizer(), special_tokens)
        for special_tokens in (True, False)
    )
    return with_link_support(align_documents(documents, *codecs))


PER_ROW_OPERATORS = {
    "byte_pairs": round_trip,
    "alignment": supported_links,
    "fingerprints": lambda docs, _: fingerprint_documents(docs),
    "leaks": lambda docs, _: flag_contaminated(
        docs, docs.sparkSession.sql(BENCHMARK_ITEM_SQL)
    ),
    "personal_data": lambda docs, _: find_personal_data(docs),
    "secrets": lambda docs, _: find_secrets(docs),
    "packing": lambda docs, encoder: pack_documents(docs, encoder)
    .select(inline("pieces"))
    .where("start = 0"),
    "files": lambda docs, encoder: TokenFiles.write(
        docs, new_scratch_path(docs.sparkSession, "ids"), encoder
    ).documents(),
}
PER_ID_OPERATORS = {
    "quality": lambda docs, _: classify_quality(docs, docs),
    "duplicates": lambda docs, _: cluster_duplicates(docs),
    "attention": lambda docs, encoder: score_documents(
        docs, col("lang") == "en", encoder
    ),
    "word_frequencies": lambda docs, _: unigram_scores(docs, lit(False)),
}
OPERATORS = PER_ROW_OPERATORS | PER_ID_OPERATORS


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_or_id_and_skips_null_ids(spark, encoder, name):
    documents = spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA).withColumns(
        {column: lit("clash") for column in CONFLICTING_COLUMNS}
    )
    doc_ids = [doc_id for doc_id, *_ in EDGE_CASE_ROWS if doc_id is not None]
    actual_counts = Counter(
        row.doc_id for row in OPERATORS[name](documents, encoder).collect()
    )
    assert actual_counts == Counter(
        doc_ids if name in PER_ROW_OPERATORS else set(doc_ids)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, encoder, name):
    assert (
        OPERATORS[name](spark.createDataFrame([], DOCUMENT_SCHEMA), encoder).collect()
        == []
    )
