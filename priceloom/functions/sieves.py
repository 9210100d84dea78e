"""Scan-time prefilters that drop rows outside their key's date range, avoiding the shuffle that a join would need."""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    unix_date,
)

from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by

# Takes a DataFrame and the name of its date column.
RowFilter = Callable[[DataFrame, str], DataFrame]

# Maximum number of date ranges pushed down to the file scan.
_MAX_DATE_RANGES = 16
# Broadcast overhead per key, excluding its string content.
_BYTES_PER_KEY = 64
# The start-date hash table has roughly this many slots per key, is built in pages, and is capped at 32 MB.
_SLOTS_PER_KEY = 32
_PAGE_SLOTS = 1 << 9
_LEAST_PAGES, _MOST_PAGES = 1 << 3, 1 << 14
_MIN_EPOCH_DAY = -(1 << 31)
# In the period hash table, each slot is a circular bitmask with one bit per block of days.
_DAYS_PER_BIT, _SLOT_BITS = 4, 31
_SLOTS_PER_ENTRY = 8


def everything(rows: DataFrame, column: str) -> DataFrame:
    """Return all rows unchanged (a no-op ``RowFilter``)."""
    return rows


def build_date_range_filter(
    key_ranges: DataFrame, keys: Sequence[str], first_day: str, last_day: str
) -> RowFilter:
    """Build a filter for rows dated from their key's ``first_day`` to ``last_day``. Reads ``key_ranges`` eagerly.

    Dates that no key needs are pruned at the scan, so one key with old dates does not force reading all later dates.
    Remaining rows are checked against their key's start date: with a broadcast join if the keys fit Spark's broadcast
    threshold, otherwise with a bounded-size hash table. False positives are possible, so an exact join must follow.
    """
    key_bounds = key_ranges.selectExpr(
        *keys, f"unix_date({first_day}) AS _start", f"unix_date({last_day}) AS _end"
    )
    size_expr = (
        f"sum({_BYTES_PER_KEY} + octet_length(concat_ws('', {', '.join(keys)})))"
    )
    stats_by_start = aggregate_by(
        key_bounds, ["_start"], end="max(_end)", keys_there="count(*)", size=size_expr
    ).collect()
    starts, ends, counts, sizes = zip(*stats_by_start) if stats_by_start else [()] * 4
    ranges = coalesce_ranges(zip(starts, ends), _MAX_DATE_RANGES)
    broadcast_threshold = (
        key_ranges.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )

    def filter_rows(rows: DataFrame, column: str) -> DataFrame:
        if not ranges:
            return rows.where("false")
        predicates = (
            f"{column} BETWEEN date_from_unix_date({a}) AND date_from_unix_date({b})"
            for a, b in ranges
        )
        candidates = rows.where(" OR ".join(predicates))
        epoch_day = unix_date(column)
        if sum(sizes) <= broadcast_threshold:
            key_starts = key_bounds.selectExpr(
                *(f"{key} AS _{key}" for key in keys), "_start"
            )
            join_conditions = [col(key) == col(f"_{key}") for key in keys]
            return candidates.join(
                broadcast(key_starts),
                [*join_conditions, epoch_day >= col("_start")],
                "left_semi",
            )
        # Most keys share the latest start date, so the hash table only needs to hold the others.
        latest_start, latest_count = max(zip(starts, counts))
        slot_start = _lookup_slot_start(
            key_bounds.where(f"_start < {latest_start}"),
            keys,
            sum(counts) - latest_count,
        )
        return candidates.where((epoch_day >= latest_start) | (epoch_day >= slot_start))

    return filter_rows


def start_date_prefilter(
    starts: DataFrame, keys: Sequence[str], first_day: str, column: str
) -> Column:
    """Return an approximate predicate for ``column`` >= the key's ``first_day`` in the materialized table ``starts``.

    There are no false negatives, but a few older rows may pass. A null ``first_day`` precedes every date,
    and a key missing from ``starts`` defaults to the latest start date.
    """
    key_starts = starts.selectExpr(
        *keys, f"coalesce(unix_date({first_day}), {_MIN_EPOCH_DAY}) AS _start"
    )
    counts_by_start = dict(key_starts.groupBy("_start").count().collect())
    latest_start = max(counts_by_start, default=_MIN_EPOCH_DAY)
    epoch_day = unix_date(column)
    if len(counts_by_start) <= 1:
        return epoch_day >= latest_start
    slot_start = _lookup_slot_start(
        key_starts.where(f"_start < {latest_start}"),
        keys,
        sum(counts_by_start.values()) - counts_by_start[latest_start],
    )
    return epoch_day >= coalesce(slot_start, lit(latest_start))


def key_prefilter(keys_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for key membership in ``keys_df``, with possible false positives but no false negatives."""
    return _lookup_slot_aggregate(
        derive_columns(keys_df, _bits="1"),
        keys,
        keys_df.count() * _SLOTS_PER_ENTRY,
        "bit_or",
        "_bits",
    ).isNotNull()


def period_prefilter(periods: DataFrame, keys: Sequence[str], column: str) -> Column:
    """Return an approximate predicate for ``column`` between ``first_day`` and ``last_day`` of any of the key's ``periods``.

    False positives are possible, false negatives are not. A key may have any number of periods, but none may be empty.
    """

    def block_index(date_column: str) -> str:
        return f"((unix_date({date_column}) + {-_MIN_EPOCH_DAY}L) DIV {_DAYS_PER_BIT})"

    num_bits = f"int(least({block_index('last_day')} - {block_index('first_day')} + 1, {_SLOT_BITS}))"
    mask = f"shiftleft(shiftleft(1L, {num_bits}) - 1, int({block_index('first_day')} % {_SLOT_BITS}))"
    period_masks = derive_columns(
        periods,
        _bits=f"int(({mask} | shiftright({mask}, {_SLOT_BITS})) & {(1 << _SLOT_BITS) - 1})",
    )
    slot_mask = _lookup_slot_aggregate(
        period_masks, keys, periods.count() * _SLOTS_PER_ENTRY, "bit_or", "_bits"
    )
    return bit_get(
        slot_mask, expr(f"int({block_index(column)} % {_SLOT_BITS})")
    ).eqNullSafe(1)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], most: int
) -> list[tuple[int, int]]:
    """Merge ``ranges`` into no more than ``most`` disjoint covering ranges, closing the narrowest gaps first."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    while len(merged) > most:
        _, idx = min(
            (right[0] - left[1], idx)
            for idx, (left, right) in enumerate(pairwise(merged))
        )
        merged[idx : idx + 2] = [(merged[idx][0], merged[idx + 1][1])]
    return merged


def _lookup_slot_start(
    key_starts: DataFrame, keys: Sequence[str], num_keys: int
) -> Column:
    """Look up the earliest start date in a row's hash slot, using a table sized for ``num_keys`` keys."""
    return _lookup_slot_aggregate(
        key_starts, keys, num_keys * _SLOTS_PER_KEY, "min", "_start"
    )


def _lookup_slot_aggregate(
    entries: DataFrame, keys: Sequence[str], num_slots: int, agg_func: str, column: str
) -> Column:
    """Look up ``agg_func`` of ``column`` over the entries in a row's hash slot, from an array sent to every task."""
    num_pages = min(_MOST_PAGES, max(_LEAST_PAGES, num_slots // _PAGE_SLOTS))
    slot_expr = f"int(pmod(xxhash64({', '.join(keys)}), {num_pages * _PAGE_SLOTS}))"
    hashed_entries = entries.selectExpr(
        f"{slot_expr} AS slot", f"slot DIV {_PAGE_SLOTS} AS page", column
    )
    last_slot_expr = f"int((id + 1) * {_PAGE_SLOTS} - 1)"
    sentinels = entries.sparkSession.range(0, num_pages, numPartitions=1).selectExpr(
        "id AS page", f"{last_slot_expr} AS slot"
    )
    slot_values = aggregate_by(
        union_by_name([hashed_entries, sentinels]).repartition("page"),
        ("page", "slot"),
        cell=f"{agg_func}({column})",
    )
    sparse_pages = aggregate_by(
        slot_values, ["page"], cells="sort_array(collect_list(struct(slot, cell)))"
    )
    # Pad each cell with nulls for the empty slots before it. A map lookup per slot would scan the whole page each time.
    gap_expr = (
        f"int(c.slot - coalesce(get(cells, at - 1).slot + 1, page * {_PAGE_SLOTS}))"
    )
    dense_expr = f"flatten(transform(cells, (c, at) -> concat(array_repeat(int(NULL), {gap_expr}), array(c.cell))))"
    dense_pages = sparse_pages.selectExpr("page", f"{dense_expr} AS cells")
    return dense_pages.selectExpr(
        "flatten(sort_array(collect_list(struct(page, cells))).cells)"
    ).scalar()[expr(slot_expr)]
