"""Range aggregates over any number of overlapping periods, using running aggregates and two as-of lookups per period.

Prefix sums answer a range query by subtraction, which does not work for aggregates such as min. Instead, each period is
split at its *pivot*, the day whose ordinal has the most trailing zero bits, and running aggregates are computed outward
from every pivot in both directions. Both halves are then prefixes that only need to be combined. Periods share pivots:
a day contributes to at most one pivot per power of two.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from priceloom.functions.formulas import over
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join, disable_broadcast


def aggregate_period_halves(
    days: DataFrame, periods: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per half of each period in ``periods``, with ``aggregates`` over the ``days`` in that half.

    ``days`` should have few rows per ``keys`` and ``order_date``. A period spans ``first_day`` to ``last_day``
    inclusive, and has only one half if the two are equal. Aggregates are null for a half with no data.
    """
    # The level is the highest bit in which the endpoints differ. The bits from there up identify one side of the pivot.
    leveled_periods = derive_columns(
        periods,
        _level=f"length(bin({_day_ordinal('first_day')} ^ {_day_ordinal('last_day')})) - 1",
    )
    side_key = (*keys, "_level", "_side")
    endpoint_key = (*keys, "_level", "_side", "_outward")
    halves = _with_pivot_position(
        derive_columns(
            leveled_periods, _end="explode(array_distinct(array(first_day, last_day)))"
        ),
        "_end",
    )

    level_bounds = aggregate_by(
        leveled_periods,
        (*keys, "_level"),
        first_day="min(first_day)",
        last_day="max(last_day)",
    )
    candidate_days = lookup_join(days, disable_broadcast(level_bounds), keys)
    days_in_range = _with_pivot_position(
        candidate_days.where("order_date BETWEEN first_day AND last_day"), "order_date"
    )
    # Union the distinct endpoints with the daily rows so that the window yields the running aggregates at each one.
    combined = union_by_name([days_in_range, halves.select(*endpoint_key).distinct()])
    running_exprs = (
        f"{expr} {over(side_key, '_outward')} AS {name}"
        for name, expr in aggregates.items()
    )
    endpoint_aggs = combined.selectExpr(
        *endpoint_key, "order_date IS NULL AS _is_end", *running_exprs
    ).where("_is_end")
    return lookup_join(halves, disable_broadcast(endpoint_aggs), endpoint_key).select(
        *periods.columns, *aggregates
    )


def _day_ordinal(column: str) -> str:
    return f"(unix_date({column}) + {2**31}L)"


def _with_pivot_position(df: DataFrame, column: str) -> DataFrame:
    """Add the date's side of the pivot at the row's level, and a sort key that increases away from that pivot."""
    ordinal = _day_ordinal(column)
    return derive_columns(
        df,
        _side=f"shiftright({ordinal}, _level)",
        _outward=f"if(_side % 2 = 1, {ordinal}, -{ordinal})",
    )
