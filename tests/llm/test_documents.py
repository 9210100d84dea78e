"""Test the Bloom filter pre-filtering that limits the shuffle to roughly the affected documents."""

import pytest

from priceloom.llm.support import documents
from priceloom.llm.support.documents import split_by_bloom_filter, without


def ids_of(frame):
    return sorted(row.doc_id for row in frame.collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-10_000, 10_000).selectExpr(
        "int(id) AS doc_id", "'clash' AS slots"
    )
    candidate_ids, unmatched_ids = map(
        ids_of,
        split_by_bloom_filter(df, spark.range(-10_000, 10_000, 20).toDF("doc_id")),
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(-10_000, 10_000))
    assert all(doc_id % 20 for doc_id in unmatched_ids) and len(candidate_ids) < 1400


@pytest.mark.parametrize(("dropped", "slots"), [(0, 1 << 22), (300, 1 << 22), (300, 1)])
def test_anti_join_is_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, dropped, slots
):
    monkeypatch.setattr(documents, "_MOST_SLOTS", slots)
    df = spark.createDataFrame(
        [("text", doc_id) for doc_id in [None, 499, *range(500)]],
        "`a.b` string, doc_id long",
    )
    filtered_df = without(df, spark.range(dropped).toDF("doc_id"))
    assert filtered_df.columns == df.columns and ids_of(filtered_df) == [
        *range(dropped, 500),
        499,
    ]
