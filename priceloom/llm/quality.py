"""Perplexity-based quality filtering, using a language model trained on trusted documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.llm.kneser_ney import cross_validated_perplexities
from priceloom.llm.support.cluster import stored
from priceloom.llm.support.documents import only, split_by_bloom_filter, texts
from priceloom.storage.scratch import Materializer, ScratchSpace

# Log perplexities are rounded up to this many buckets per unit, which bounds the state of the exact quantile.
_QUANTILE_STEPS = 200


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for the n-gram model and the per-language perplexity thresholds.

    The model is trained on all trusted documents. To estimate the perplexity of unseen good text, they are also
    split into two folds by a hash of their ids, and each fold is scored by a model trained on the other.
    A language's threshold is the ``quantile`` of those held-out scores, times ``margin``. A language with fewer
    than ``min_examples`` scores falls back to the quantile across all languages.
    """

    order: int = 3
    quantile: float = 0.95
    margin: float = 2.0
    min_examples: int = 20


def classify_quality(
    documents: DataFrame, trusted: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``keep``.

    ``documents`` must include ``lang``, and ``trusted`` lists the ``doc_id`` of known-good documents. The threshold
    is inclusive. Documents with no tokens are always rejected. A null language is treated as a separate language.
    If either fold has no trusted documents, the threshold is null and every document with tokens is kept.
    Rows with the same id are scored together, under their minimum ``lang``.
    """
    docs = texts(documents, "lang")
    languages = aggregate_by(docs, ["doc_id"], lang="min(lang)")
    with ScratchSpace(documents.sparkSession) as scratch:
        scores = cross_validated_perplexities(
            _assign_folds(texts(documents), trusted, scratch.keep), 2, policy.order
        )
    scores = derive_columns(
        stored(scores.join(languages, "doc_id")), language="array(lang)"
    )

    (has_both_folds,) = scores.selectExpr(
        "count_if(model = 1) > 0 AND count_if(model = 2) > 0"
    ).first()
    scored = scores.where("model = 0")
    held_out = scores.where(f"model > 0 AND n_tokens > 1 AND {has_both_folds}")
    bucket = f"ceil(ln(perplexity) * {_QUANTILE_STEPS})"
    threshold = f"exp(percentile_disc({policy.quantile}) WITHIN GROUP (ORDER BY {bucket}) / {_QUANTILE_STEPS}) * {policy.margin}"
    fallback = lit(held_out.selectExpr(threshold).first()[0]).cast("double")
    lang_thresholds = aggregate_by(
        held_out,
        ["language"],
        threshold=f"if(count(*) >= {policy.min_examples}, {threshold}, NULL)",
    )

    joined = lookup_join(scored, lang_thresholds, ["language"], "left").withColumn(
        "threshold", coalesce("threshold", fallback)
    )
    keep_expr = "n_tokens > 1 AND coalesce(perplexity <= threshold, true) AS keep"
    return joined.selectExpr(
        "doc_id", "lang", "n_tokens", "perplexity", "threshold", keep_expr
    )


def keep_quality(
    documents: DataFrame, trusted: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Filter ``documents`` to the rows that pass :func:`classify_quality`."""
    return only(documents, classify_quality(documents, trusted, policy).where("keep"))


def _assign_folds(
    documents: DataFrame, trusted: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add a ``fold`` column: 1 or 2 for trusted documents, and 0 for the rest.

    A Bloom filter lets most untrusted documents skip the join and materialization. Reading the result needs no shuffle.
    """
    trusted_ids = materialize(
        trusted.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    )
    candidates, non_candidates = split_by_bloom_filter(documents, trusted_ids)
    with_folds = candidates.join(
        derive_columns(trusted_ids, fold="if(xxhash64(doc_id) < 0, 1, 2)"),
        "doc_id",
        "left",
    )
    return union_by_name(
        [
            materialize(derive_columns(with_folds, fold="coalesce(fold, 0)")),
            derive_columns(non_candidates, fold="0"),
        ]
    )
