"""Detect training documents that are contaminated with test items.

Test items are indexed with BM25 over word bigrams. Each passage of each document is used as a query, and block-max
WAND retrieves all items that score above a threshold. Each candidate is then verified by its n-gram overlap with
the item's question or answer. Case, punctuation and whitespace are ignored throughout.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    nullif,
    regexp_extract,
    substr,
)
from pyspark.sql.pandas.types import from_arrow_schema

from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.llm.support.cluster import (
    ScratchSpace,
    ship_library,
    get_shuffle_partitions,
    stored,
)
from priceloom.llm.support.documents import texts, without
from priceloom.llm.support.ragged import (
    iter_blocks,
    lengths_to_bounds,
    owners,
    pack_sequences,
    range_indexes,
    unpack_sequences,
)
from priceloom.llm.support.words import Words, ngram_keys
from priceloom.llm.wand import BlockMaxIndex
from priceloom.storage.scratch import Materializer

_TERM_WORDS = 2
# Fixed-point scale: the integer weight that represents an entry's full BM25 score against itself.
_WEIGHT_SCALE = 1 << 24
# Number of hash slots in the table of maximum term weights (16 MB). Terms may share a slot.
_UPPER_BOUND_SLOTS = 1 << 22
# Approximate size of a batch of word hashes. Each shard's index is built once per batch.
_BATCH_BYTES = 64 << 20
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class ContaminationPolicy:
    """Settings for retrieving candidate items and verifying them as leaks.

    Whole items, and their questions and answers separately, are indexed in entries of at most ``entry_words`` words.
    Passages are twice as long and overlap by half, so a copied entry always fits within one passage. An entry is
    retrieved when a passage scores at least ``min_score`` times the entry's BM25 score against itself.

    A word of an item matches if it is part of an n-gram of ``run_words`` words that also occurs in the document.
    The question, the answer or both combined count as leaked when at least ``min_overlap`` of their words, and at
    least ``min_words``, match. A shorter item must match in full, and an item shorter than one n-gram is never
    reported; :func:`find_untestable_items` lists those.

    An index holds up to about ``index_chars`` characters of items. A single index is broadcast to every task. Larger
    item sets are indexed in shards on the executors, and documents that may reach the threshold are shuffled to them.
    """

    entry_words: int = 32
    k1: float = 1.2
    b: float = 0.75
    min_score: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 10
    index_chars: int = 4_000_000

    @property
    def least_item_words(self) -> int:
        return max(self.run_words, _TERM_WORDS)

    @property
    def threshold(self) -> int:
        return max(1, int(self.min_score * _WEIGHT_SCALE))


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split each item's ``text``: the answer follows the last question mark, or else is the last sentence."""
    text = btrim(coalesce("text", lit("")), lit(" \t\r\n"))
    question_prefix, sentence_prefix = (
        regexp_extract(text, rf"(?s)^.*{terminator}(?=\s)", 0)
        for terminator in (r"\?", "[.!]")
    )
    question = coalesce(
        nullif(question_prefix, lit("")), nullif(sentence_prefix, lit("")), text
    )
    return items.select(
        "item_id",
        question.alias("question"),
        substr(text, length(question) + 2).alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    policy: ContaminationPolicy = ContaminationPolicy(),
) -> DataFrame:
    """Return one row for each pair of a document row and an item that it leaks.

    ``items`` has an integer ``item_id``, ``question`` and ``answer``. Null texts are treated as empty, identical items
    are deduplicated, and items with a null id are dropped. The result has ``doc_id``, ``item_id``, the best retrieval
    ``score`` and the match ratios ``question_overlap`` and ``answer_overlap``, which are null for a part with no words.
    """
    spark = documents.sparkSession
    ship_library(spark)
    items = _normalize_items(items)
    (total_chars,) = items.selectExpr(
        "coalesce(sum(length(question) + length(answer)), 0)"
    ).first()
    num_shards = total_chars // policy.index_chars + 1
    items = derive_columns(
        items,
        item="xxhash64(item_id, question, answer)",
        shard=f"pmod(item, {num_shards})",
    )
    with ScratchSpace(spark) as scratch:
        items = scratch.keep(items.repartition(num_shards))
        postings = scratch.keep(_build_postings(items, policy))
        if num_shards > 1:
            return stored(
                _search_shards(
                    texts(documents), items, postings, num_shards, policy, scratch.keep
                )
            )
        searcher = spark.sparkContext.broadcast(
            _ShardSearcher(items.toArrow(), postings.toArrow(), policy)
        )
    return texts(documents).mapInArrow(
        partial(_search_batches, searcher), from_arrow_schema(_LEAK_SCHEMA)
    )


def find_untestable_items(
    items: DataFrame, policy: ContaminationPolicy = ContaminationPolicy()
) -> DataFrame:
    """Return the items that have too few words to ever be reported as leaked."""

    def filter_short_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_counts = np.array(
                [sum(map(len, parts)) for parts in _hash_item_words(pa.table(batch))]
            )
            yield batch.filter(word_counts < policy.least_item_words)

    ship_library(items.sparkSession)
    normalized_df = _normalize_items(items)
    return normalized_df.mapInArrow(filter_short_items, normalized_df.schema)


def flag_contaminated(
    documents: DataFrame,
    items: DataFrame,
    policy: ContaminationPolicy = ContaminationPolicy(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the leaked ``item_ids`` and the maximum of each metric.

    The metrics come from :func:`find_leaks` and are null for a clean document. Rows with the same id get the same result.
    """
    metrics = {
        name: f"max({name})" for name in ("score", "question_overlap", "answer_overlap")
    }
    leaks_df = stored(find_leaks(documents, items, policy))
    per_document_df = aggregate_by(
        leaks_df, ["doc_id"], leaked="sort_array(collect_set(item_id))", **metrics
    )
    flagged_df = (
        texts(documents).select("doc_id").join(per_document_df, "doc_id", "left")
    )
    flag_exprs = (
        "leaked IS NOT NULL AS contaminated",
        "coalesce(leaked, array()) AS item_ids",
    )
    return flagged_df.selectExpr("doc_id", *flag_exprs, *metrics)


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    policy: ContaminationPolicy = ContaminationPolicy(),
) -> DataFrame:
    """Return the rows of ``documents`` that :func:`flag_contaminated` does not flag."""
    return without(
        documents,
        stored(find_leaks(documents, items, policy).select("doc_id").distinct()),
    )


def _normalize_items(items: DataFrame) -> DataFrame:
    text_exprs = (
        "coalesce(question, '') AS question",
        "coalesce(answer, '') AS answer",
    )
    return (
        items.where("item_id IS NOT NULL")
        .selectExpr("bigint(item_id) AS item_id", *text_exprs)
        .distinct()
    )


def _words(text_array: pa.Array) -> Words:
    return Words.of(text_array).lowered().respaced(r"[^\pL\pN\pM]+", " ")


def _hash_item_words(items: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the word hashes of each item's question and answer."""
    parts = [_words(items[name].combine_chunks()) for name in ("question", "answer")]
    return list(
        zip(
            *(np.split(words.hashes(), words.bounds[1:])[:-1] for words in parts),
            strict=True,
        )
    )


def _extract_entry_terms(
    policy: ContaminationPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, entries = [], []
        for row_idx, parts in enumerate(_hash_item_words(pa.table(batch))):
            item_words = np.concatenate(parts)
            if len(item_words) < policy.least_item_words:
                continue
            for words in (
                item_words,
                *(
                    part
                    for part in parts
                    if policy.min_words <= len(part) < len(item_words)
                ),
            ):
                for entry in np.array_split(
                    words, math.ceil(len(words) / policy.entry_words)
                ):
                    row_indices.append(row_idx)
                    entries.append(ngram_keys(entry, _TERM_WORDS))
        key_columns = {
            name: batch[name].take(pa.array(row_indices, pa.int64()))
            for name in ("shard", "item")
        }
        terms = pa.array(entries, pa.list_(pa.int64()))
        yield pa.record_batch(
            key_columns
            | {
                "entry": np.arange(len(row_indices))
                - np.searchsorted(row_indices, row_indices),
                "terms": terms,
            }
        )


def _build_postings(items: DataFrame, policy: ContaminationPolicy) -> DataFrame:
    """Compute the BM25 weight of each entry and ``term``, normalized by the entry's total. Statistics span all items."""
    entries_df = items.mapInArrow(
        partial(_extract_entry_terms, policy),
        "shard long, item long, entry long, terms array<long>",
    )
    num_entries, mean_length = entries_df.selectExpr(
        "count(*)", "coalesce(avg(size(terms)), 1)"
    ).first()
    terms_df = derive_columns(entries_df, length="size(terms)").selectExpr(
        "*", "explode(terms) AS term"
    )
    term_freq_df = aggregate_by(
        terms_df, ["shard", "item", "entry", "length", "term"], uses="count(*)"
    )
    term_stats_df = lookup_join(
        term_freq_df,
        aggregate_by(term_freq_df, ["term"], holders="count(uses)"),
        ["term"],
    )
    weighted_df = derive_columns(
        term_stats_df,
        rarity=f"ln(1 + ({num_entries} - holders + 0.5D) / (holders + 0.5D))",
        damping=f"{policy.k1}D * (1 - {policy.b}D + {policy.b}D * length / {mean_length}D)",
        bm25=f"rarity * uses * ({policy.k1}D + 1) / (uses + damping)",
    )
    normalized_bm25 = "bm25 / sum(bm25) OVER (PARTITION BY item, entry)"
    return weighted_df.selectExpr(
        "shard",
        "item",
        "entry",
        "term",
        f"ceil({_WEIGHT_SCALE} * {normalized_bm25}) AS weight",
    )


class _ShardSearcher:
    """Searches one shard of the items using a block-max index."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, policy: ContaminationPolicy
    ):
        items = items.sort_by("item")
        self._policy = policy
        self._item_ids = items["item_id"].to_pylist()
        self._words = _hash_item_words(items)
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        entry_keys, entry_ids = np.unique(
            (item_indices << 32) + postings["entry"].to_numpy(), return_inverse=True
        )
        self._item_of = entry_keys >> 32
        self._index = BlockMaxIndex(
            postings["term"].to_numpy(), entry_ids, postings["weight"].to_numpy()
        )

    def leaks(
        self, doc_ids: pa.Array, hashes: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        """Find the leaks in a batch of documents, given their word hashes."""
        records = []
        for (doc_idx, item_idx), score in self._retrieve(hashes, bounds).items():
            parts = self._words[item_idx]
            match_counts = [
                self._repeated(part, hashes[bounds[doc_idx] : bounds[doc_idx + 1]])
                for part in parts
            ]
            if self._is_leak(match_counts, [len(part) for part in parts]):
                overlaps = (
                    count / len(part) if len(part) else None
                    for count, part in zip(match_counts, parts)
                )
                records.append(
                    (
                        doc_ids[doc_idx].as_py(),
                        self._item_ids[item_idx],
                        min(1.0, score / _WEIGHT_SCALE),
                        *overlaps,
                    )
                )
        return pa.RecordBatch.from_pylist(
            [dict(zip(_LEAK_SCHEMA.names, leak, strict=True)) for leak in records],
            _LEAK_SCHEMA,
        )

    def _retrieve(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], int]:
        """Return the best score for each (document, item) pair with a passage that reaches the threshold."""
        doc_indices, starts, stops = _split_passages(bounds, self._policy)
        term_ids = self._index.numbers(ngram_keys(hashes, _TERM_WORDS))
        indexed_positions = np.flatnonzero(term_ids >= 0)
        query_starts = np.searchsorted(indexed_positions, starts)
        query_lengths = np.searchsorted(indexed_positions, stops) - query_starts
        query_terms = term_ids[
            indexed_positions[range_indexes(query_starts, query_lengths)]
        ]
        hits = self._index.search(
            owners(lengths_to_bounds(query_lengths)),
            query_terms,
            self._policy.threshold,
        )
        passage_ids, entry_ids, scores = hits[np.argsort(hits[:, 2])].T
        return dict(
            zip(
                zip(
                    doc_indices[passage_ids].tolist(), self._item_of[entry_ids].tolist()
                ),
                scores.tolist(),
            )
        )

    def _repeated(self, part: np.ndarray, doc_words: np.ndarray) -> int:
        """Count the words of ``part`` covered by an n-gram shared with ``doc_words``. A short part is a single n-gram."""
        if not len(part):
            return 0
        ngram_size = min(self._policy.run_words, len(part))
        is_shared = np.isin(
            ngram_keys(part, ngram_size), ngram_keys(doc_words, ngram_size)
        )
        return int(np.count_nonzero(np.convolve(is_shared, np.ones(ngram_size))))

    def _is_leak(self, match_counts: list[int], word_counts: list[int]) -> bool:
        policy = self._policy
        count_pairs = [
            *zip(match_counts, word_counts),
            (sum(match_counts), sum(word_counts)),
        ]
        meets_threshold = any(
            matched >= max(policy.min_words, policy.min_overlap * total)
            for matched, total in count_pairs
        )
        return meets_threshold or sum(match_counts) == sum(word_counts)


def _split_passages(
    bounds: np.ndarray, policy: ContaminationPolicy
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's document index and the start and stop offsets of its terms."""
    stride = policy.entry_words
    term_counts = np.maximum(np.diff(bounds) - _TERM_WORDS + 1, 0)
    passage_bounds = lengths_to_bounds(
        np.maximum(term_counts // stride, term_counts > 0)
    )
    doc_indices = owners(passage_bounds)
    offsets = (np.arange(len(doc_indices)) - passage_bounds[doc_indices]) * stride
    return (
        doc_indices,
        bounds[doc_indices] + offsets,
        bounds[doc_indices]
        + np.minimum(offsets + 2 * stride, term_counts[doc_indices]),
    )


def _search_batches(
    searcher: Broadcast[_ShardSearcher], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        words = _words(block["text"])
        yield searcher.value.leaks(block["doc_id"], words.hashes(), words.bounds)


def _search_shards(
    documents: DataFrame,
    items: DataFrame,
    postings: DataFrame,
    num_shards: int,
    policy: ContaminationPolicy,
    materialize: Materializer,
) -> DataFrame:
    """Scan the documents once, prune those that no shard can match, and search the rest against each shard in batches."""
    spark = documents.sparkSession
    upper_bounds = np.zeros(_UPPER_BOUND_SLOTS, np.int32)
    slots_df = derive_columns(postings, slot=f"int(pmod(term, {_UPPER_BOUND_SLOTS}))")
    max_weights = aggregate_by(slots_df, ["slot"], weight="int(max(weight))").toArrow()
    upper_bounds[max_weights["slot"].to_numpy()] = max_weights["weight"].to_numpy()
    prefilter = partial(
        _prefilter_candidates, spark.sparkContext.broadcast(upper_bounds), policy
    )
    candidates_df = materialize(
        documents.mapInArrow(prefilter, "doc_id long, words binary")
    )

    (num_batches,) = candidates_df.selectExpr(
        f"coalesce(sum(length(words)), 0) DIV {_BATCH_BYTES} + 1"
    ).first()
    queries_df = derive_columns(
        candidates_df,
        batch=f"pmod(xxhash64(doc_id), {num_batches})",
        shard=f"explode(sequence(0L, {num_shards - 1}))",
    )
    index_df = derive_columns(
        union_by_name([items, postings]),
        batch=f"explode(sequence(0L, {num_batches - 1}))",
    )

    def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        searcher = _ShardSearcher(
            shard.filter(shard["term"].is_null()),
            shard.filter(shard["term"].is_valid()),
            policy,
        )
        blocks = iter_blocks(queries.to_batches(), "words")
        return pa.Table.from_batches(
            [
                searcher.leaks(b["doc_id"], *unpack_sequences(b["words"], np.int64))
                for b in blocks
            ],
            _LEAK_SCHEMA,
        )

    num_partitions = get_shuffle_partitions(spark)
    group_keys = ("batch", "shard")
    left, right = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (queries_df, index_df)
    )
    return left.cogroup(right).applyInArrow(
        search_shard, from_arrow_schema(_LEAK_SCHEMA)
    )


def _prefilter_candidates(
    ceilings: Broadcast[np.ndarray],
    policy: ContaminationPolicy,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the word hashes of documents with a passage whose sum of maximum term weights reaches the threshold."""
    for block in iter_blocks(batches, "text"):
        words = _words(block["text"])
        hashes, (doc_indices, starts, stops) = words.hashes(), _split_passages(
            words.bounds, policy
        )
        prefix_sums = lengths_to_bounds(
            ceilings.value[ngram_keys(hashes, _TERM_WORDS) % _UPPER_BOUND_SLOTS]
        )
        candidate_indices = np.unique(
            doc_indices[prefix_sums[stops] - prefix_sums[starts] >= policy.threshold]
        )
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "words": pack_sequences(hashes, words.bounds)}
        ).take(candidate_indices)
