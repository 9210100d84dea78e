"""Near-duplicate detection using the weighted Jaccard similarity of TF-IDF shingle vectors.

Documents are sketched with improved consistent weighted sampling (weighted MinHash), and those that share an LSH
band are compared exactly. Frequent shingles get lower weights, so shared boilerplate does not cause false matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from priceloom.functions.components import find_component_roots
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.llm.passages import build_passage_vectors, find_shared_passages
from priceloom.llm.shingle_weights import find_shared_shingles, compute_shingle_weights
from priceloom.llm.support.cluster import ScratchSpace, with_compaction, stored
from priceloom.llm.support.documents import only, texts
from priceloom.llm.support.ragged import lengths_to_bounds, pack_sequences
from priceloom.llm.weighted_sampling import (
    lsh_band_keys,
    weighted_intersection,
    weighted_minhash,
)
from priceloom.storage.scratch import Materializer

# Floating-point sums depend on summation order. Rounding error must not affect pairs exactly at the threshold.
_TOLERANCE = 1e-9
_PIVOT_GROWTH = 16
_MEMBER_COLUMNS = ("bucket", "doc_id", "common", "total", "class_id", "pivot")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. The defaults give a false negative rate of 1 in 14,000 at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_samples: int = 5

    def reached(self, intersection: str, total: str, other_total: str) -> str:
        return f"{intersection} >= {self.threshold - _TOLERANCE}D * ({total} + {other_total} - {intersection})"


def cluster_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its cluster (``class_id``) and a ``keep`` flag.

    A cluster is a connected component of exact and near duplicates. Its id is its smallest ``doc_id``, which is the
    document to keep. Shingling ignores case and whitespace. A text shorter than a shingle counts as one shingle,
    so all null, empty and blank texts form one cluster. Identical texts count once toward document frequencies.
    If an id occurs with several texts, the text with the smallest SHA-256 is used.
    """
    spark = documents.sparkSession
    hashed_docs = derive_columns(texts(documents), digest="unhex(sha2(text, 256))")
    with ScratchSpace(spark) as scratch:
        exact_groups = _mark_exact_duplicates(
            scratch.keep(aggregate_by(hashed_docs, ["doc_id"], digest="min(digest)"))
        )
        originals = exact_groups.where("doc_id = original").select("doc_id", "digest")
        with ScratchSpace(spark) as shingle_scratch:
            with ScratchSpace(spark) as dedup_scratch:
                unique_docs = hashed_docs.join(
                    originals, ["doc_id", "digest"], "left_semi"
                ).dropDuplicates()
                unique_docs = dedup_scratch.keep(
                    unique_docs.selectExpr(
                        "doc_id", "text", "octet_length(text) AS chars"
                    )
                )
                doc_count, total_bytes = unique_docs.selectExpr(
                    "count(*)", "coalesce(sum(chars), 0)"
                ).first()
                shared_shingles = shingle_scratch.keep(
                    find_shared_shingles(
                        unique_docs, total_bytes, likeness.shingle_words
                    )
                )
            # Prune documents whose overlap with the rest of the corpus is too small for any pair to reach the threshold.
            vectors = compute_shingle_weights(shared_shingles, doc_count).where(
                likeness.reached("common", "total", "common")
            )
            vectors = scratch.keep(_with_lsh_buckets(vectors, likeness))

        roots = _link_near_duplicates(
            vectors, likeness, scratch.keep
        ).withColumnRenamed("node", "original")
        clusters = derive_columns(
            lookup_join(exact_groups, roots, ["original"], "left"),
            class_id="coalesce(lesser, original)",
        )
        return stored(
            clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS keep")
        )


def drop_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row of ``documents`` per cluster from :func:`cluster_duplicates`, even if its id is repeated."""
    representatives = only(
        documents, cluster_duplicates(documents, likeness).where("keep")
    )
    hashed_rows = representatives.selectExpr(
        "doc_id", "sha2(coalesce(text, ''), 256) AS digest", "struct(*) AS row"
    )
    return aggregate_by(hashed_rows, ["doc_id"], row="min_by(row, digest)").select(
        "row.*"
    )


def _mark_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Add ``original``, the smallest ``doc_id`` with the same text."""
    return lookup_join(
        digests, aggregate_by(digests, ["digest"], original="min(doc_id)"), ["digest"]
    )


def _with_lsh_buckets(vectors: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Add each document's LSH ``buckets``, one per band, and pack its shingles and weights into binary columns."""

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, weights = (
                batch[name].flatten().to_numpy() for name in ("shingles", "weights")
            )
            bounds = lengths_to_bounds(batch["shingles"].value_lengths().to_numpy())
            unique_weights = batch["total"].to_numpy() - batch["common"].to_numpy()
            buckets = []
            for doc_id, unique_weight, start, stop in zip(
                batch["doc_id"].to_numpy(), unique_weights, bounds, bounds[1:]
            ):
                features = shingles[start:stop]
                feature_weights = weights[start:stop]
                if unique_weight > 0:
                    # Represent all shingles unique to this document as a single synthetic feature.
                    features = np.append(features, ~doc_id)
                    feature_weights = np.append(feature_weights, unique_weight)
                signature = weighted_minhash(
                    features, feature_weights, likeness.bands * likeness.band_samples
                )
                buckets.append(lsh_band_keys(signature, likeness.bands))
            passthrough = {name: batch[name] for name in ("doc_id", "common", "total")}
            packed = {
                "shingles": pack_sequences(shingles, bounds),
                "weights": pack_sequences(weights, bounds),
            }
            yield pa.record_batch(
                passthrough
                | packed
                | {"buckets": pa.array(buckets, pa.list_(pa.int64()))}
            )

    schema = "doc_id long, common double, total double, shingles binary, weights binary, buckets array<long>"
    return vectors.mapInArrow(compute_buckets, schema)


def _link_near_duplicates(
    vectors: DataFrame, likeness: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Map each non-root ``node`` to ``lesser``, the smallest id in its connected component of near duplicates.

    Recall is no lower than with an all-pairs comparison in every bucket. Each bucket first compares a pivot, the
    document with the highest fraction of shared weight, with the others, which resolves nearly all buckets. A bucket
    is resolved once its remaining members are in one cluster. Other documents are rebucketed by their rarest passages.
    """
    members = vectors.selectExpr(
        "explode(buckets) AS bucket", "doc_id", "common", "total", "doc_id AS class_id"
    )
    bucket_pivots = aggregate_by(
        members,
        ["bucket"],
        size="count(*)",
        first="min_by(doc_id, struct(total / common, doc_id))",
    )
    members = derive_columns(
        lookup_join(members, bucket_pivots.where("size > 1"), ["bucket"]),
        pivot="doc_id = first",
    )
    members = keep(members.select(*_MEMBER_COLUMNS))
    roots = vectors.selectExpr("doc_id AS node", "doc_id AS lesser").where("false")
    roots = _merged(roots, members, vectors, likeness, keep)

    unresolved = keep(
        only(
            vectors,
            _with_next_pivots(members.where("NOT pivot"), roots, likeness, pivots=0),
        )
    )
    if unresolved.isEmpty():
        return roots
    return _link_by_passages(
        keep(find_shared_passages(unresolved)), roots, likeness, keep
    )


def _link_by_passages(
    passages: DataFrame,
    roots: DataFrame,
    likeness: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Update ``roots`` with all near-duplicate edges between the documents in ``passages``.

    A document is bucketed by each passage in its prefix, i.e. each one that could be the first it shares with a near
    duplicate. Every round samples a growing number of pivots from outside a bucket's largest cluster, compares them
    with the members of other clusters, and removes them from the bucket.
    """
    prefixes = passages.where(
        likeness.reached("common", "total", "common")
    ).withColumnRenamed("passage", "bucket")
    vectors = keep(build_passage_vectors(passages))
    pivots = _PIVOT_GROWTH
    members = keep(_with_next_pivots(prefixes, roots, likeness, pivots))
    while member_count := members.count():
        roots = _merged(roots, members, vectors, likeness, keep)
        pivots *= _PIVOT_GROWTH
        members = with_compaction(keep, member_count)(
            _with_next_pivots(members.where("NOT pivot"), roots, likeness, pivots)
        )
    return roots


def _merged(
    roots: DataFrame,
    members: DataFrame,
    vectors: DataFrame,
    likeness: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Update ``roots`` with the matches of each pivot in its bucket. ``members`` should already be materialized."""
    edges = with_compaction(keep, members.count())(
        _verified(_generate_pivot_pairs(members, likeness), vectors, likeness)
    )
    if edge_count := edges.count():
        return find_component_roots(
            edges.unionByName(roots), with_compaction(keep, edge_count + roots.count())
        )
    return roots


def _with_next_pivots(
    members: DataFrame, roots: DataFrame, likeness: SimilarityConfig, pivots: int
) -> DataFrame:
    """Return the members of multi-cluster buckets, flagging about ``pivots`` per bucket outside its largest cluster.

    Documents with too little shared weight to match even the bucket's lowest-weight document are dropped.
    """
    with_roots = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = derive_columns(with_roots, class_id="coalesce(lesser, doc_id)")
    bucket_stats = aggregate_by(
        aggregate_by(
            members, ["bucket", "class_id"], size="count(*)", lightest="min(total)"
        ),
        ["bucket"],
        largest="max(struct(size, class_id))",
        outside="sum(size) - max(size)",
        lightest="min(lightest)",
    )
    unresolved = lookup_join(members, bucket_stats.where("outside > 0"), ["bucket"])
    unresolved = unresolved.where(likeness.reached("common", "total", "lightest"))
    uniform_hash = f"(pmod(xxhash64(doc_id, {pivots}), {2**40}) / {2**40})"
    return derive_columns(
        unresolved,
        pivot=f"class_id != largest.class_id AND {uniform_hash} * outside < {pivots}",
    ).select(*_MEMBER_COLUMNS)


def _generate_pivot_pairs(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Pair each pivot with its bucket's members from other clusters, pruning pairs whose weights rule out a match."""
    pivots = members.where("pivot").selectExpr(
        "bucket", "struct(doc_id, common, total, class_id) AS other"
    )
    pairs = lookup_join(members, pivots, ["bucket"]).where("class_id != other.class_id")
    candidates = pairs.where(
        likeness.reached("least(common, other.common)", "total", "other.total")
    )
    ordered_pairs = candidates.selectExpr(
        "greatest(doc_id, other.doc_id) AS node",
        "least(doc_id, other.doc_id) AS lesser",
    )
    return ordered_pairs.distinct()


def _verified(
    pairs: DataFrame, vectors: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact weighted Jaccard similarity meets the threshold."""

    @arrow_udf("double")
    def intersection_udf(
        shingles: pa.Array,
        weights: pa.Array,
        other_shingles: pa.Array,
        other_weights: pa.Array,
    ) -> pa.Array:
        columns = (
            column.to_numpy(zero_copy_only=False)
            for column in (shingles, weights, other_shingles, other_weights)
        )
        dtypes = (np.int64, np.float64) * 2
        return pa.array(
            [
                weighted_intersection(*map(np.frombuffer, row, dtypes))
                for row in zip(*columns)
            ],
            pa.float64(),
        )

    def select_vectors(join_key: str, alias: str) -> DataFrame:
        return vectors.selectExpr(
            f"doc_id AS {join_key}", f"struct(shingles, weights, total) AS {alias}"
        )

    joined = lookup_join(
        lookup_join(pairs, select_vectors("node", "a"), ["node"]),
        select_vectors("lesser", "b"),
        ["lesser"],
    )
    scored = joined.withColumn(
        "shared", intersection_udf("a.shingles", "a.weights", "b.shingles", "b.weights")
    )
    return scored.where(likeness.reached("shared", "a.total", "b.total")).select(
        "node", "lesser"
    )
