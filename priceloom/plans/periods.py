"""Product sales metrics over date ranges that may overlap.

A period has a unique key, a product, a ``first_day``, a ``last_day`` and a target ``price``.
Periods are joined only to daily aggregates, never to order lines. Prefilters drop most lines outside their product's
periods at scan time, and skip most series for prices that no period references.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from priceloom.functions.formulas import money, over
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by, sums
from priceloom.functions.joins import disable_broadcast, date_range_join
from priceloom.functions.keys import PRODUCT_KEY, PRODUCT_DAY_KEY
from priceloom.functions.prefixes import aggregate_period_halves
from priceloom.functions.sieves import period_prefilter, build_date_range_filter
from priceloom.operators.ledger import daily_prices

PERIOD_DAYS = "greatest(0, datediff(last_day, first_day) + 1)"

_PRODUCT_PRICE_KEYS = (*PRODUCT_KEY, "price")
# Each product has one daily series across all prices, plus one series per price.
_SERIES_KEYS = (*PRODUCT_KEY, "whole_day", "measured_price")
_MONEY_COLUMNS = ("revenue", "ads_spend")
_SUM_COLUMNS = ("lines", "units", *_MONEY_COLUMNS)


def _with_series_key(df: DataFrame, whole_day_expr: str) -> DataFrame:
    return derive_columns(
        derive_columns(df, whole_day=whole_day_expr),
        measured_price="if(whole_day, 0, price)",
    )


def _expand_to_both_grains(df: DataFrame) -> DataFrame:
    """Emit each row at both the ``whole_day`` and per-price grain, so one pass aggregates both."""
    return _with_series_key(df, "explode(array(true, false))")


def with_period_metrics(
    periods: DataFrame,
    key_columns: Sequence[str],
    sales: DataFrame,
    ad_reports: DataFrame | None = None,
) -> DataFrame:
    """Add each period's lines, units, revenue, ad spend and lowest price, plus units and first sale date at its price.

    Each period needs two lookups per series, regardless of its length or how many periods overlap it.
    """
    valid_periods = periods.where("first_day <= last_day").selectExpr(
        *key_columns, *_PRODUCT_PRICE_KEYS, "first_day", "last_day"
    )
    facts = sales.selectExpr(
        *PRODUCT_DAY_KEY, "price", "lines", "units", "decimal(NULL) AS ads_spend"
    )
    if ad_reports is not None:
        facts = union_by_name(
            [
                facts,
                ad_reports.selectExpr(
                    *PRODUCT_KEY, "report_date AS order_date", "ads_spend"
                ),
            ]
        )
    date_bounds = aggregate_by(
        valid_periods, PRODUCT_KEY, first_day="min(first_day)", last_day="max(last_day)"
    )
    facts_in_range = build_date_range_filter(
        date_bounds, PRODUCT_KEY, "first_day", "last_day"
    )(facts, "order_date")
    series_periods = _expand_to_both_grains(valid_periods)
    prefilter = period_prefilter(series_periods, _SERIES_KEYS, "order_date")
    filtered_facts = _with_series_key(facts_in_range, "true").where(prefilter)
    # High-precision decimal arithmetic is slow, so compute revenue only after aggregating lines by day.
    daily_price_totals = aggregate_by(
        filtered_facts,
        (*PRODUCT_DAY_KEY, "price"),
        **sums("lines", "units", "ads_spend"),
    )
    daily_series = _expand_to_both_grains(daily_price_totals).where(prefilter)
    running_aggregates = sums(*_SUM_COLUMNS) | {
        "revenue": "sum(price * units)",
        "lowest_price": "min(price)",
        "first_sale": "min(order_date)",
    }
    totals = aggregate_by(
        aggregate_period_halves(
            daily_series, series_periods, _SERIES_KEYS, **running_aggregates
        ),
        key_columns,
        **{name: f"sum({name}) FILTER (WHERE whole_day)" for name in _SUM_COLUMNS},
        lowest_price="min(lowest_price)",
        units_at_price="sum(units) FILTER (WHERE NOT whole_day)",
        first_day_at_price="min(first_sale) FILTER (WHERE NOT whole_day)",
    )
    return derive_columns(
        periods.join(disable_broadcast(totals), list(key_columns), "left"),
        **{
            name: f"coalesce({name}, 0)"
            for name in ("lines", "units", "units_at_price")
        },
        **{name: money(f"coalesce({name}, 0)") for name in _MONEY_COLUMNS},
    )


def daily_sales_vs_price(
    periods: DataFrame, sales: DataFrame, today: date
) -> DataFrame:
    """Return one row per period and day with sales, with daily totals and sales at and below the period's price.

    Joining every period to every price of a day would fan out. Instead, target prices are unioned with
    the day's actual prices as probe rows, and a running total ordered by price gives the sales below each.
    """
    prices = daily_prices(sales)
    target_prices = aggregate_by(
        periods,
        _PRODUCT_PRICE_KEYS,
        first_day="min(first_day)",
        last_day="max(last_day)",
    )
    probes = date_range_join(
        prices.select(*PRODUCT_DAY_KEY).distinct(), target_prices, PRODUCT_KEY, today
    )
    day_window = over(
        PRODUCT_DAY_KEY,
        "price",
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    running_window = over(PRODUCT_DAY_KEY, "price")
    same_price_window = over(PRODUCT_DAY_KEY, "price", "RANGE CURRENT ROW")
    daily_metrics = union_by_name(
        [prices, probes.selectExpr(*PRODUCT_DAY_KEY, "price")]
    ).selectExpr(
        *PRODUCT_DAY_KEY,
        "price",
        "lines IS NULL AS probe",
        f"sum(lines) {day_window} AS lines",
        f"sum(units) {day_window} AS units",
        f"sum(price * units) {day_window} AS revenue",
        f"sum(coalesce(units, 0)) {same_price_window} AS units_at_price",
        f"sum(coalesce(lines, 0)) {running_window} - sum(coalesce(lines, 0)) {same_price_window} AS lines_below",
    )
    return date_range_join(
        daily_metrics.where("probe").drop("probe"), periods, _PRODUCT_PRICE_KEYS, today
    )
