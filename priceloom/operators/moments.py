"""Demand per price over a sliding window, stored as *moments*: sums that support exact incremental updates.

Means, standard deviations, stability and all regression fits are derived from them. ``max`` is not invertible, so
descriptors are part of the grouping key, and a price's selling days are kept as a bitmask that yields its last sale
date. Allocated ad metrics are summed as decimals, so rounding error does not accumulate as the window slides.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from priceloom.functions.formulas import day_bitmask, over, square
from priceloom.functions.frames import (
    descriptor_aggregates,
    derive_columns,
    union_by_name,
    aggregate_by,
    sums,
)
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY, STOREFRONT_KEY
from priceloom.operators.allocation import charged_days, with_allocated_ads
from priceloom.operators.evidence import aggregate_demand_by_price
from priceloom.operators.workspace import AD_TERMS
from priceloom.policy import Policy

_MOMENT_TERMS = {
    "lines": "lines",
    "units": "units",
    "unit_squares": square("units"),
    "days_seen": "1L",
} | {
    name: f"CAST(coalesce({term}, 0) AS DECIMAL(38, 18))"
    for name, term in AD_TERMS.items()
}


def compute_moments(sales: DataFrame, daily_ads: DataFrame) -> DataFrame:
    """Compute moments per product, price and descriptors. Each product-day in the input must be complete."""
    daily_sales = with_allocated_ads(charged_days(sales, daily_ads))
    return _sum_moments(
        derive_columns(daily_sales, **_MOMENT_TERMS, day_bits=day_bitmask("order_date"))
    )


def update_moments(
    moments: DataFrame, entering: DataFrame, leaving: DataFrame
) -> DataFrame:
    """Add ``entering`` to ``moments`` and subtract ``leaving``, dropping prices with no selling days left."""
    negated = derive_columns(leaving, **{name: f"-{name}" for name in _MOMENT_TERMS})
    return _sum_moments(union_by_name([moments, entering, negated])).where(
        "days_seen > 0"
    )


def demand(moments: DataFrame, windows: DataFrame, policy: Policy) -> DataFrame:
    """Roll up moments to one row per product and price, with the storefront's qualification flag."""
    is_qualified = policy.qualifies("bit_count(bit_or(day_bits))", "sum(units)")
    storefronts = aggregate_by(
        moments, STOREFRONT_KEY, qualified_marketplace=is_qualified
    ).join(windows, list(STOREFRONT_KEY))
    sale_dates = f"filter(sequence(period_start, period_end), sold -> day_bits & {day_bitmask('sold')} <> 0)"
    with_last_sale = derive_columns(
        lookup_join(moments, storefronts, STOREFRONT_KEY),
        last_sale_date=f"array_max({sale_dates})",
    )
    return derive_columns(
        aggregate_demand_by_price(with_last_sale, *AD_TERMS),
        **{name: f"double({name})" for name in AD_TERMS},
    )


def sliding_sums(
    days: DataFrame, keys: Sequence[str], window_days: int, **terms: str
) -> DataFrame:
    """Compute trailing sums of ``terms`` for all dates, as intervals from ``first_day`` through ``last_day``.

    Each day's values are added on its date and subtracted ``window_days`` later. Once a key's last day has
    expired, its sums are zero and ``last_day`` is null.
    """
    signed = derive_columns(days, sign="explode(array(1, -1))")
    events = derive_columns(
        signed, first_day=f"date_add(order_date, if(sign > 0, 0, {window_days}))"
    )
    deltas = aggregate_by(
        events,
        (*keys, "first_day"),
        **{name: f"sum(sign * {term})" for name, term in terms.items()},
    )
    cumulative_window = over(keys, "first_day")
    running_totals = {name: f"sum({name}) {cumulative_window}" for name in terms}
    return derive_columns(
        deltas,
        **running_totals,
        last_day=f"date_sub(lead(first_day) {cumulative_window}, 1)",
    )


def _sum_moments(df: DataFrame) -> DataFrame:
    return aggregate_by(
        df,
        (*PRODUCT_KEY, "price", *descriptor_aggregates(df)),
        **sums(*_MOMENT_TERMS),
        day_bits="bit_xor(day_bits)",
    )
