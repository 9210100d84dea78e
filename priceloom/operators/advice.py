"""Build the history of recommended prices per product, with a validity interval for each recommendation."""

from datetime import date

from pyspark.sql import DataFrame

from priceloom.functions.formulas import day, over, square
from priceloom.functions.frames import (
    repartition_by_product,
    derive_columns,
    aggregate_by,
)
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY, PRODUCT_DAY_KEY, STOREFRONT_KEY
from priceloom.operators import evidence
from priceloom.operators.moments import sliding_sums
from priceloom.operators.revenue import with_best_price
from priceloom.policy import Policy

ADVICE_COLUMNS = ("best_revenue_price", "demand_slope", "best_modeled_revenue_60d")
IS_CURRENT = "outcome = 'current'"


def compute_advice_history(
    daily_prices: DataFrame, end_date: date, policy: Policy
) -> DataFrame:
    """Compute the revenue-maximizing price for each day's trailing window, with ``valid_from`` and ``valid_to``.

    ``daily_prices`` holds units per product, day and price up to ``end_date``. The moments of all windows are
    computed in a single pass instead of re-aggregating each window. A window only advances when its storefront
    has a sale, so demand curves are fitted only on those days. A product's running sums share one shuffle.
    """
    daily_prices = repartition_by_product(daily_prices)
    demand_moments = {
        "days_seen": "1",
        "units": "units",
        "unit_squares": square("units"),
    }
    price_sums = sliding_sums(
        daily_prices, (*PRODUCT_KEY, "price"), policy.window_days, **demand_moments
    )
    effective_prices = _explode_days(
        price_sums.where(evidence.is_effective(policy)), end_date
    )

    product_days = aggregate_by(
        daily_prices,
        PRODUCT_DAY_KEY,
        sold="sum(units)",
        priced="sum(if(price > 0, units, 0))",
    )
    product_sums = sliding_sums(
        product_days,
        PRODUCT_KEY,
        policy.window_days,
        sold_on="1",
        units_sold="sold",
        priced_units="priced",
    )
    qualified_products = _explode_days(
        product_sums.where(policy.qualifies("sold_on", "units_sold")), end_date
    )

    flagged_prices = derive_columns(
        effective_prices.join(qualified_products, list(PRODUCT_DAY_KEY)),
        is_modeling_price_point=evidence.has_min_unit_share(policy),
    )
    price_points = aggregate_by(
        evidence.with_daily_means(flagged_prices),
        PRODUCT_DAY_KEY,
        points=evidence.modeling_points(flagged_prices),
    )
    trading_days = _qualified_trading_days(product_days, end_date, policy)
    advice = with_best_price(
        lookup_join(
            price_points.where("size(points) >= 2"),
            trading_days,
            (*STOREFRONT_KEY, "order_date"),
        )
    )
    return advice.selectExpr(
        *PRODUCT_KEY, "order_date AS valid_from", "valid_to", *ADVICE_COLUMNS
    )


def merge_advice_intervals(advice: DataFrame, end_date: date) -> DataFrame:
    """Merge a product's adjacent intervals with the same price, keep the first one's metrics, and add the outcome."""
    product_window = over(PRODUCT_KEY, "valid_from")
    is_continuation = f"""lag(valid_to) {product_window} <=> date_sub(valid_from, 1)
                    AND lag(best_revenue_price) {product_window} = best_revenue_price"""
    with_group_id = derive_columns(
        derive_columns(advice, continues=is_continuation),
        spell=f"count_if(NOT continues) {product_window}",
    )
    merged = aggregate_by(
        with_group_id,
        (*PRODUCT_KEY, "spell"),
        valid_from="min(valid_from)",
        valid_to="max(valid_to)",
        **{name: f"min_by({name}, valid_from)" for name in ADVICE_COLUMNS},
    )
    is_next_adjacent = f"lead(valid_from) {product_window} = date_add(valid_to, 1)"
    with_next_price = derive_columns(
        merged.drop("spell"),
        next_price=f"if({is_next_adjacent}, lead(best_revenue_price) {product_window}, NULL)",
    )
    outcome = f"if(valid_to = {day(end_date)}, 'current', nvl2(next_price, 'replaced', 'withdrawn'))"
    return derive_columns(with_next_price, outcome=outcome)


def _explode_days(intervals: DataFrame, end_date: date) -> DataFrame:
    started_intervals = intervals.where(
        f"first_day <= {day(end_date)} AND last_day IS NOT NULL"
    )
    explode_expr = f"explode(sequence(first_day, least(last_day, {day(end_date)})))"
    return derive_columns(started_intervals, order_date=explode_expr).drop(
        "first_day", "last_day"
    )


def _qualified_trading_days(
    product_days: DataFrame, end_date: date, policy: Policy
) -> DataFrame:
    """Return the sales days on which a storefront qualifies, each valid until the day before its next sale."""
    storefront_days = aggregate_by(
        product_days, (*STOREFRONT_KEY, "order_date"), sold="sum(sold)"
    )
    trailing_window = over(
        STOREFRONT_KEY,
        "unix_date(order_date)",
        f"RANGE {policy.window_days - 1} PRECEDING",
    )
    next_sale_date = f"lead(order_date) {over(STOREFRONT_KEY, 'unix_date(order_date)')}"
    flagged_days = derive_columns(
        storefront_days,
        qualifies=policy.qualifies(
            f"count(*) {trailing_window}", f"sum(sold) {trailing_window}"
        ),
        valid_to=f"coalesce(date_sub({next_sale_date}, 1), {day(end_date)})",
        window_days=str(policy.window_days),
    )
    return flagged_days.where("qualifies")
