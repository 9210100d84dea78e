"""Exact prefix filtering (Chaudhuri et al., 2006) to distinguish documents that share a template.

Shingles that occur in the same documents with the same weights are collapsed into one *passage*. This reduces a
templated document from hundreds of shingles to a few passages without changing its similarity to other documents.

Each document's passages are ordered rarest first. The overlap of two documents is bounded by the weight that either
has remaining at their first shared passage, so a document only needs comparing with those that contain a passage from
its prefix. The template sorts last and produces no candidate pairs unless it makes up nearly all of the documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from priceloom.functions.formulas import over
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.llm.support.ragged import (
    iter_blocks,
    lengths_to_bounds,
    owners,
    pack_sequences,
    unpack_sequences,
)


def find_shared_passages(vectors: DataFrame) -> DataFrame:
    """Return the ``weight`` per ``doc_id`` and ``passage``, for passages that occur in more than one document.

    ``common`` is the cumulative weight of the passage and the document's more frequent passages. ``total`` is passed
    through unchanged. ``vectors`` should already be materialized.
    """
    packed = vectors.select("doc_id", "total", "shingles", "weights")
    postings = packed.mapInArrow(
        _explode_shingles, "doc_id long, total double, shingle long, weight double"
    )
    signatures = aggregate_by(
        postings,
        ["shingle"],
        holders="count(*)",
        passage="bit_xor(xxhash64(doc_id, weight))",
    )
    shared_postings = lookup_join(
        postings, signatures.where("holders > 1"), ["shingle"]
    ).repartition("doc_id")
    passages = aggregate_by(
        shared_postings, ["doc_id", "total", "holders", "passage"], weight="sum(weight)"
    )
    suffix_window = over(
        ["doc_id"], "holders DESC, passage", "ROWS UNBOUNDED PRECEDING"
    )
    return derive_columns(passages, common=f"sum(weight) {suffix_window}").drop(
        "holders"
    )


def build_passage_vectors(passages: DataFrame) -> DataFrame:
    """Rebuild document vectors from the output of :func:`find_shared_passages`, with one shingle per passage."""
    collected = aggregate_by(
        passages, ["doc_id", "total"], entries="collect_list(struct(passage, weight))"
    )
    return collected.mapInArrow(
        _packed, "doc_id long, total double, shingles binary, weights binary"
    )


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "shingles"):
        (shingles, bounds), (weights, _) = unpack_sequences(
            block["shingles"], np.int64
        ), unpack_sequences(block["weights"], np.float64)
        passthrough = {
            name: block[name].take(owners(bounds)) for name in ("doc_id", "total")
        }
        yield pa.record_batch(passthrough | {"shingle": shingles, "weight": weights})


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = lengths_to_bounds(batch["entries"].value_lengths().to_numpy())
        passages, weights = (
            pack_sequences(field.to_numpy(), bounds)
            for field in batch["entries"].flatten().flatten()
        )
        yield batch.drop_columns("entries").append_column(
            "shingles", passages
        ).append_column("weights", weights)
