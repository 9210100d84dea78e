"""Skew-tolerant joins for data dominated by a single seller or product."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from priceloom.functions.formulas import day
from priceloom.functions.frames import derive_columns

_BIN_DAYS = 16
_NUM_BINS = 256


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which has many rows per key, to a ``lookup`` table with one or a few rows per key.

    Lookup tables grow with the data, so there is no broadcast hint: Spark broadcasts small ones and
    shuffles the rest. It can then split skewed partitions, but only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. Neither holds for a lookup that
    was just aggregated by ``keys``. Adding a hash of the keys to the join key ensures both.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    df = derive_columns(df, _key_hash=key_hash)
    lookup = derive_columns(lookup, _key_hash=key_hash)
    return df.join(lookup, ["_key_hash", *keys], how).drop("_key_hash")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``df`` so that neither side is collected to the driver for a broadcast.

    Spark estimates a side's size from its compressed source files and ignores rows added by later explodes.
    """
    return df.hint("merge")


def date_range_join(
    df: DataFrame, periods: DataFrame, keys: Sequence[str], today: date
) -> DataFrame:
    """Join rows to periods with the same key where ``order_date`` is between ``first_day`` and ``last_day``.

    Dates are binned and the bin is added to the join key, so each row is only compared with periods near
    its date. All dates after ``today`` fall into the first bin and all dates more than about a decade
    before it into the last, which bounds the fan-out of open-ended periods.
    """

    def date_bin(column: str) -> str:
        return f"least({_NUM_BINS}, greatest(0, datediff({day(today)}, {column}) DIV {_BIN_DAYS}))"

    binned_periods = derive_columns(
        periods.where("first_day <= last_day"),
        _block=f"explode(sequence({date_bin('last_day')}, {date_bin('first_day')}))",
    )
    candidates = lookup_join(
        derive_columns(df, _block=date_bin("order_date")),
        binned_periods,
        (*keys, "_block"),
    )
    return candidates.where("order_date BETWEEN first_day AND last_day").drop("_block")
