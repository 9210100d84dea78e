"""Trailing 60-day windows.

Each window ends on its storefront's latest date, so inactive sellers retain their last weeks of
sales. A fixed date filter is therefore not equivalent.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from priceloom.functions.formulas import day, day_bitmask, over, all_not_null
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import STOREFRONT_KEY
from priceloom.functions.sieves import RowFilter, build_date_range_filter
from priceloom.policy import DEFAULT_POLICY, WINDOW_DAYS, Policy


def trailing_windows(
    df: DataFrame,
    date_column: str = "order_date",
    today: date | None = None,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return each storefront's ``period_start`` and ``period_end``, ending on its latest date capped at ``today``."""
    end_expr = (
        f"least(max({date_column}), {day(today)})" if today else f"max({date_column})"
    )
    period_ends = aggregate_by(
        df.where(all_not_null(*STOREFRONT_KEY, date_column)),
        STOREFRONT_KEY,
        period_end=end_expr,
    )
    return derive_columns(period_ends, period_start=f"date_sub(period_end, {days - 1})")


def assessed_windows(
    ledger: DataFrame, today: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return sales windows with their ``trading_days`` and whether they have enough sales to be analysed.

    Computing both in one pass lets the qualification flag be joined in with the window, which avoids recomputing
    product metrics for the rollup. ``last_entry`` is the latest date of any entry, including cancelled ones.
    """
    # Regardless of its end date, a window includes every sale in the 60 days up to today and none after.
    # Those days can share one bucket; only older days need their own.
    recent_start = day(today - timedelta(days=policy.window_days - 1))
    date_buckets = aggregate_by(
        derive_columns(
            ledger,
            stretch=f"if(NOT cancelled AND order_date <= {day(today)}, least(order_date, {recent_start}), NULL)",
        ),
        (*STOREFRONT_KEY, "stretch"),
        last_sale="max(if(cancelled, NULL, order_date))",
        last_entry="max(order_date)",
        units="sum(units)",
        day_bits=f"bit_or({day_bitmask('order_date')})",
    )
    with_latest_sale = derive_columns(
        date_buckets, latest=f"max(last_sale) {over(STOREFRONT_KEY)}"
    ).where("latest IS NOT NULL")
    with_period_end = derive_columns(
        with_latest_sale, period_end=f"least(latest, {day(today)})"
    )
    totals = aggregate_by(
        derive_columns(
            with_period_end,
            period_start=f"date_sub(period_end, {policy.window_days - 1})",
        ),
        (*STOREFRONT_KEY, "period_start", "period_end"),
        last_entry="max(last_entry)",
        trading_days="bit_count(bit_or(if(stretch >= period_start, day_bits, 0)))",
        units="sum(if(stretch >= period_start, units, 0))",
    )
    return derive_columns(
        totals, qualified_marketplace=policy.qualifies("trading_days", "units")
    ).drop("units")


def window_sieve(windows: DataFrame, last_day: str = "period_end") -> RowFilter:
    """Build a pre-filter for rows from the start of their storefront's stored window to ``last_day``.

    The filter is approximate, so a few older rows may also pass.
    """
    return build_date_range_filter(windows, STOREFRONT_KEY, "period_start", last_day)


def filter_to_windows(
    df: DataFrame, windows: DataFrame, date_column: str = "order_date"
) -> DataFrame:
    """Keep rows dated within their storefront's window and add the window's columns."""
    return lookup_join(df, windows, STOREFRONT_KEY).where(
        f"{date_column} BETWEEN period_start AND period_end"
    )
