"""Helpers for selecting an operator's input columns and filtering documents by id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from priceloom.functions.frames import aggregate_by
from priceloom.llm.support.cluster import stored

# The Bloom filter has one 64-bit slot per four ids, capped at 32 MB. Each id sets three bits in a single slot.
_IDS_PER_SLOT, _MOST_SLOTS = 4, 1 << 22
_DOC_ID_HASH = "xxhash64(bigint(doc_id))"
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright({_DOC_ID_HASH}, {shift}) & 63))"
    for shift in (40, 46, 52)
)


def texts(documents: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``columns`` from rows with a non-null id. Null text becomes an empty string."""
    valid = documents.where(col("doc_id").isNotNull())
    return valid.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *columns
    )


def only(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """Semi-join ``documents`` with ``chosen`` on ``doc_id``, preserving column order."""
    return documents.join(chosen.select("doc_id"), "doc_id", "left_semi").select(
        *_quote_column_names(documents)
    )


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded`` on ``doc_id``, preserving column order. Null ids are dropped."""
    ids = stored(excluded.select("doc_id"))
    candidates, non_candidates = split_by_bloom_filter(
        documents.where(col("doc_id").isNotNull()), ids
    )
    return non_candidates.union(
        candidates.join(ids, "doc_id", "left_anti").select(
            *_quote_column_names(documents)
        )
    )


def split_by_bloom_filter(
    documents: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``documents`` into rows whose ``doc_id`` might be in ``ids`` and rows whose ``doc_id`` definitely is not.

    ``ids`` should be materialized. A fixed-size Bloom filter is applied during the scan, so only the first group
    needs to be joined. Beyond tens of millions of ids the filter saturates and its false positive rate rises.
    """
    num_slots = min(_MOST_SLOTS, ids.count() // _IDS_PER_SLOT + 1)
    slot_expr = f"int(pmod({_DOC_ID_HASH}, {num_slots}))"
    empty_slots = documents.sparkSession.range(num_slots).selectExpr(
        "int(id) AS slot", "0L AS bits"
    )
    slot_bits = aggregate_by(
        empty_slots.union(ids.selectExpr(slot_expr, _BLOOM_MASK)),
        ["slot"],
        bits="bit_or(bits)",
    )
    bloom_filter = stored(
        slot_bits.selectExpr(
            "sort_array(collect_list(struct(slot, bits))).bits AS slots"
        )
    )
    might_contain = (
        bloom_filter.scalar()[expr(slot_expr)]
        .bitwiseAND(expr(_BLOOM_MASK))
        .eqNullSafe(expr(_BLOOM_MASK))
    )
    return documents.where(might_contain), documents.where(~might_contain)


def _quote_column_names(df: DataFrame) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in df.columns]
