"""Pack documents into training windows that each have the same source mixture.

Each source has a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, 1996): every cycle adds a
quantum to the queue's deficit, the queue emits that many whole tokens, and the fractional remainder carries over.
The resulting token stream is split into windows, so only the final window needs padding.

A queue's deficit is its accumulated quanta minus the tokens it has emitted, independent of the other queues. Each
task can therefore process one segment of cycles with the same deficits as a sequential pass. The sources are never
collected, so their number is unbounded.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, when

from priceloom.functions.formulas import over
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.ranking import with_running_totals
from priceloom.llm.support.cluster import get_shuffle_partitions, stored
from priceloom.llm.support.documents import texts
from priceloom.llm.support.ragged import (
    iter_blocks,
    lengths_to_bounds,
    owners,
    pack_sequences,
    run_bounds,
    range_indexes,
    unpack_sequences,
)
from priceloom.llm.support.subwords import Encoder

# Fixed-point scale: quanta and deficits are integer multiples of 1 / _MAX_PARTS tokens.
_MAX_PARTS = 1 << 40
_PIECE_COLUMNS = ("doc_id", "source", "start", "length", "doc_tokens", "offset")
_WINDOWS_SCHEMA = """sequence_id long, n_tokens long, ids binary, pieces array<struct<
    doc_id: long, source: string, start: long, length: long, doc_tokens: long, offset: long>>"""
_QUEUED_SCHEMA = "doc_id long, source string, part int, queue long, place long, doc_tokens long, ids binary"
_ROUTED_SCHEMA = """segment long, doc_id long, source string, queue long, quantum double, doc_tokens long,
    place long, start long, ids binary"""


@dataclass(frozen=True)
class PackingConfig:
    """Window size, padding and scheduling settings.

    One cycle over all queues emits enough tokens for ``cycle_windows`` windows. At 1, every window matches the target
    mixture to within a few tokens per source. Higher values give longer pieces and match it over that many windows.
    """

    window: int = 2048
    pad_id: int = 0
    cycle_windows: int = 1
    segment_windows: int = 256


def initial_deficits(queues: np.ndarray) -> np.ndarray:
    """Return a fractional starting deficit per queue, staggered so that small sources do not all emit in one cycle."""
    return queues % _MAX_PARTS / _MAX_PARTS


def compute_send_cycles(
    positions: np.ndarray, quanta: np.ndarray, deficits: np.ndarray
) -> np.ndarray:
    """Return the zero-based cycle in which each token at ``positions`` is emitted, given the initial ``deficits``."""
    return np.ceil((positions + 1 - deficits) / quanta).astype(np.int64) - 1


@dataclass(frozen=True)
class _SourceRates:
    """Token count and quantum of each source with an explicit share, plus a final entry for all other sources."""

    lengths: Sequence[int]
    quanta: Sequence[float]
    segment_tokens: int

    def segments(self, cycles: np.ndarray) -> np.ndarray:
        """Map cycles to segments, which are ranges of consecutive cycles that emit about ``segment_tokens`` tokens."""
        emitted_tokens = sum(
            np.minimum(length, cycles * quantum)
            for length, quantum in zip(self.lengths, self.quanta)
        )
        return (emitted_tokens / self.segment_tokens).astype(np.int64)


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    shares: Mapping[str, float] | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one row per window with a zero-based ``sequence_id``, ``n_tokens``, ``ids`` and its document ``pieces``.

    ``documents`` must also have a ``source`` column. ``shares`` sets the fraction of each window for selected sources.
    The others split the remainder in proportion to their size, so by default each window matches the corpus mixture.
    Every token is packed exactly once: when a source is exhausted, its share is redistributed proportionally.

    ``ids`` holds little-endian unsigned 32-bit integers. The last window is padded unless its length is a power
    of two. A piece is ``length`` tokens from ``start`` in a document of ``doc_tokens`` tokens, placed at ``offset``.
    Documents in a queue are ordered by a hash of their ids, so the output does not depend on input order or
    partitioning. Rows with duplicate ids are all packed, ordered by text. An empty text is encoded as just the
    end-of-text id, and a null source is treated as a separate source.
    """
    spark = documents.sparkSession
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    dtype = encoder.dtype
    shuffled = _shuffle_by_id_hash(
        derive_columns(texts(documents, "source"), source="string(source)"),
        num_partitions,
    )
    encode = partial(_encode_and_enqueue, encoder.broadcast(spark))
    queued = stored(
        derive_columns(shuffled, queue="xxhash64(source)").mapInArrow(
            encode, _QUEUED_SCHEMA
        )
    )
    schedule, pace = _build_schedule(queued, dict(shares or {}), packing)
    scheduled = derive_columns(
        queued.join(schedule, ["part", "queue"]), place="place + beginning"
    )

    partial_counts = scheduled.drop("ids").mapInArrow(
        partial(_count_segment_tokens, pace), "segment long, tokens long"
    )
    segment_sizes = derive_columns(
        aggregate_by(partial_counts, ["segment"], tokens="sum(tokens)"), stream="0"
    )
    segment_ends = with_running_totals(
        segment_sizes, ["stream"], ["segment"], tokens="tokens"
    )
    routed = scheduled.mapInArrow(
        partial(_route_to_segments, pace, encoder.dtype), _ROUTED_SCHEMA
    )
    segment_rows = union_by_name(
        [
            routed,
            segment_ends.selectExpr("segment", "running_tokens - tokens AS position"),
        ]
    )

    partitioned = derive_columns(
        segment_rows, task=f"int(segment % {num_partitions})"
    ).repartitionById(num_partitions, "task")
    windows = partitioned.groupBy("task", "segment").applyInArrow(
        lambda group: _fill_windows(packing, dtype, group), _WINDOWS_SCHEMA
    )
    is_full = col("n_tokens") == packing.window
    merged = (
        windows.where(~is_full)
        .groupBy("sequence_id")
        .applyInArrow(
            lambda group: _merge_window_fragments(packing, group), _WINDOWS_SCHEMA
        )
    )
    return windows.where(is_full).union(merged)


def _shuffle_by_id_hash(df: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition and sort rows by id hash. Each ``part`` is one partition and covers an equal hash range."""
    id_hash = "shiftrightunsigned(xxhash64(doc_id), 32)"
    partitioned = derive_columns(
        df, part=f"int(shiftright({id_hash} * {num_partitions}, 32))"
    ).repartitionById(num_partitions, "part")
    return partitioned.sortWithinPartitions(expr(id_hash), "doc_id", "text")


def _build_schedule(
    queued: DataFrame, shares: dict[str, float], packing: PackingConfig
) -> tuple[DataFrame, _SourceRates]:
    """Return the start offset (``beginning``) and ``quantum`` per ``part`` and ``queue``, and the source rates."""
    share_position = array_position(
        lit(list(shares)).cast("array<string>"), col("source")
    )
    grouped = queued.withColumn(
        "group",
        when(share_position > 0, share_position - 1).otherwise(len(shares)).cast("int"),
    )
    partition_totals = aggregate_by(
        grouped, ("part", "queue", "group"), tokens="sum(doc_tokens)"
    )
    group_totals = dict(
        aggregate_by(partition_totals, ["group"], tokens="sum(tokens)").collect()
    )
    lengths = [group_totals.get(group, 0) for group in range(len(shares) + 1)]
    remaining_share = 1 - sum(shares.values())
    if (
        min(shares.values(), default=1) <= 0
        or remaining_share < -1e-9
        or (lengths[-1] and remaining_share < 1e-9)
    ):
        raise ValueError(
            "shares must be positive, add up to at most 1, and leave room for sources they omit"
        )

    quanta = [
        share * packing.window * packing.cycle_windows
        for share in (*shares.values(), max(remaining_share, 0))
    ]
    quanta_per_token = ", ".join(
        f"{quantum / max(length, 1)}D"
        for quantum, length in zip(quanta, lengths, strict=True)
    )
    schedule = partition_totals.selectExpr(
        "part",
        "queue",
        f"sum(tokens) {over(['queue'], 'part')} - tokens AS beginning",
        f"ceil(array({quanta_per_token})[group] * sum(tokens) {over(['queue'])} * {_MAX_PARTS}) / {_MAX_PARTS} AS quantum",
    )
    return stored(schedule), _SourceRates(
        lengths, quanta, packing.window * packing.segment_windows
    )


def _encode_and_enqueue(
    encoder: Broadcast[Encoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition and assign each document its partition-local token offset (``place``) in its queue."""
    queue_lengths = Counter()
    for block in iter_blocks(batches, "text"):
        ids, bounds = encoder.value.encode(block["text"])
        offsets = []
        for queue, length in zip(
            block["queue"].to_pylist(), np.diff(bounds).tolist(), strict=True
        ):
            offsets.append(queue_lengths[queue])
            queue_lengths[queue] += length
        passthrough = {
            name: block[name] for name in ("doc_id", "source", "part", "queue")
        }
        yield pa.record_batch(
            passthrough
            | {
                "place": offsets,
                "doc_tokens": np.diff(bounds),
                "ids": pack_sequences(ids, bounds),
            }
        )


def _split_by_segment(
    pace: _SourceRates, documents: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split documents at segment boundaries. Return each chunk's row index and segment, and the chunk bounds."""
    positions, quanta, lengths = (
        documents[name].to_numpy() for name in ("place", "quantum", "doc_tokens")
    )
    deficits = initial_deficits(documents["queue"].to_numpy())
    bounds = lengths_to_bounds(lengths)

    def get_segments(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return pace.segments(
            compute_send_cycles(positions[rows] + offsets, quanta[rows], deficits[rows])
        )

    all_rows = np.arange(len(lengths))
    chunk_bounds = [bounds]
    for row in np.flatnonzero(
        get_segments(all_rows, 0) < get_segments(all_rows, lengths - 1)
    ):
        chunk_bounds.append(
            bounds[row] + run_bounds(get_segments(row, np.arange(lengths[row])))
        )
    chunk_bounds = np.unique(np.concatenate(chunk_bounds))
    rows = np.searchsorted(bounds, chunk_bounds[:-1], side="right") - 1
    return rows, get_segments(rows, chunk_bounds[:-1] - bounds[rows]), chunk_bounds


def _count_segment_tokens(
    pace: _SourceRates, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, segments, chunk_bounds = _split_by_segment(pace, batch)
        yield pa.record_batch({"segment": segments, "tokens": np.diff(chunk_bounds)})


def _route_to_segments(
    pace: _SourceRates, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each document to its segment, splitting it into chunks if it spans several segments."""
    for block in iter_blocks(batches, "ids"):
        (ids, bounds), (rows, segments, chunk_bounds) = unpack_sequences(
            block["ids"], dtype
        ), _split_by_segment(pace, block)
        starts = chunk_bounds[:-1] - bounds[rows]
        passthrough = {
            name: block[name].take(rows)
            for name in ("doc_id", "source", "queue", "quantum", "doc_tokens")
        }
        chunk_columns = {
            "place": block["place"].to_numpy()[rows] + starts,
            "start": starts,
            "ids": pack_sequences(ids, chunk_bounds),
        }
        yield pa.record_batch({"segment": segments} | passthrough | chunk_columns)


def _fill_windows(
    packing: PackingConfig, dtype: np.dtype, segment: pa.Table
) -> pa.Table:
    """Interleave the queues of one segment and split the tokens into windows. The first and last may be partial."""
    (segment_offset,) = segment["position"].drop_null().to_pylist()
    documents = segment.filter(segment["position"].is_null()).sort_by(
        [("queue", "ascending"), ("place", "ascending")]
    )
    ids, bounds = unpack_sequences(documents["ids"], dtype)
    token_rows = owners(bounds)
    deficits = initial_deficits(documents["queue"].to_numpy())
    queue_positions = range_indexes(documents["place"].to_numpy(), np.diff(bounds))
    cycles = compute_send_cycles(
        queue_positions,
        documents["quantum"].to_numpy()[token_rows],
        deficits[token_rows],
    )
    chunk_bounds = np.union1d(run_bounds(cycles), bounds)
    chunk_order = np.argsort(cycles[chunk_bounds[:-1]], kind="stable")
    token_order = range_indexes(
        chunk_bounds[chunk_order], np.diff(chunk_bounds)[chunk_order]
    )

    window_starts = np.union1d(
        0, np.arange(-segment_offset % packing.window, len(ids), packing.window)
    )
    is_doc_start = np.zeros(len(ids), bool)
    is_doc_start[bounds[:-1]] = True
    is_piece_start = is_doc_start[token_order]
    is_piece_start[1:] |= np.diff(token_order) != 1
    is_piece_start[window_starts] = True
    piece_starts = np.flatnonzero(is_piece_start)
    piece_rows = token_rows[token_order[piece_starts]]
    doc_id, source, doc_tokens = (
        documents[name].combine_chunks().take(piece_rows)
        for name in ("doc_id", "source", "doc_tokens")
    )
    start = (
        documents["start"].to_numpy()[piece_rows]
        + token_order[piece_starts]
        - bounds[piece_rows]
    )
    length, (window_id, offset) = np.diff(piece_starts, append=len(ids)), np.divmod(
        segment_offset + piece_starts, packing.window
    )
    pieces = pa.StructArray.from_arrays(
        [doc_id, source, start, length, doc_tokens, offset], _PIECE_COLUMNS
    )
    return pa.table(
        {
            "sequence_id": (segment_offset + window_starts) // packing.window,
            "n_tokens": np.diff(window_starts, append=len(ids)),
            "ids": pack_sequences(
                ids[token_order].astype("<u4"), np.append(window_starts, len(ids))
            ),
            "pieces": pa.ListArray.from_arrays(
                run_bounds(window_id).astype(np.int32), pieces
            ),
        }
    )


def _merge_window_fragments(packing: PackingConfig, fragments: pa.Table) -> pa.Table:
    """Merge a window's fragments across segments. Only the final window can still be short and need padding."""
    window, *remaining = sorted(
        fragments.to_pylist(), key=lambda fragment: fragment["pieces"][0]["offset"]
    )
    for fragment in remaining:
        last_piece, next_piece = window["pieces"][-1], fragment["pieces"][0]
        is_contiguous = (
            next_piece["start"] == last_piece["start"] + last_piece["length"]
        )
        if is_contiguous and all(
            next_piece[name] == last_piece[name] for name in ("doc_id", "source")
        ):
            last_piece["length"] += fragment["pieces"].pop(0)["length"]
        for name in ("n_tokens", "ids", "pieces"):
            window[name] += fragment[name]
    if window["n_tokens"].bit_count() > 1:
        window["ids"] += np.full(
            packing.window - window["n_tokens"], packing.pad_id, "<u4"
        ).tobytes()
    return pa.Table.from_pylist([window], fragments.schema)
