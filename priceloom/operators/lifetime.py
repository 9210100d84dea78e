"""Lifetime profit reports, computed from unfiltered order lines.

These reports keep cancelled and incomplete lines and treat missing costs as 0. A product's daily ad spend is
attributed in full to its top-ranked line, ordered by price descending (nulls first) and then by lowest id.
"""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import (
    fine_money,
    money,
    over,
    all_not_null,
    safe_divide,
    rounded_quotient,
    sample_stddev,
)
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.keys import PRODUCT_KEY, PRODUCT_DAY_KEY
from priceloom.operators.ads import product_day_ads, with_daily_ads
from priceloom.operators.costs import (
    COST_COLUMNS,
    marketplace_fee,
    profit_before_ads,
    with_costs,
)
from priceloom.operators.ledger import TOTAL_REVENUE

_AD_COLUMNS = ("ads_spend", "clicks", "impressions")
_TOTALS = {
    "units": "sum(units)",
    "priced_units": "sum(if(price IS NULL, NULL, units))",
    "revenue": TOTAL_REVENUE,
    "ads_spend": money("sum(ads_spend)"),
    "deducted_spend": money("sum(deducted_spend)"),
    "clicks": "sum(clicks)",
    "impressions": "sum(impressions)",
}


def orders_with_ads(
    order_lines: DataFrame, ad_reports: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return every order line with its profit after ads.

    Top-ranked lines are found by aggregation and joined back on their unique id, to avoid sorting high-volume days.
    """
    first_lines = aggregate_by(
        order_lines.where(all_not_null(*PRODUCT_DAY_KEY)),
        (*PRODUCT_DAY_KEY, "price"),
        id="min(id)",
    )
    top_lines = aggregate_by(
        first_lines,
        PRODUCT_DAY_KEY,
        id="min_by(id, coalesce(-double(price), double('-inf')))",
    )
    attributed_ads = top_lines.join(
        product_day_ads(ad_reports).hint("merge"), list(PRODUCT_DAY_KEY)
    ).selectExpr("id", *_AD_COLUMNS)
    gross_profit = profit_before_ads("quantity", "revenue", missing_as_zero=True)
    lines = derive_columns(
        with_costs(order_lines, costs).join(attributed_ads, "id", "left"),
        revenue=money("price * quantity"),
        row_profit=fine_money(f"{gross_profit} - coalesce(ads_spend, 0)"),
    )
    return lines.selectExpr(
        "id",
        "user_id",
        "order_date",
        "marketplace",
        "sku",
        "quantity",
        "price",
        "revenue",
        *COST_COLUMNS,
        f"{marketplace_fee('revenue', 'coalesce(amazon_fee_percent, 0BD)')} AS amazon_fee",
        *_AD_COLUMNS,
        "row_profit",
        f"{safe_divide('row_profit', 'revenue')} AS row_margin",
        "currency_code",
    )


def _daily_prices_with_ads(order_lines: DataFrame, ad_reports: DataFrame) -> DataFrame:
    """Aggregate lines per product, day and price, attributing the day's ads to the top-ranked line's price."""
    prices = aggregate_by(
        order_lines,
        (*PRODUCT_DAY_KEY, "price"),
        lines="count(*)",
        counted_lines="count(quantity)",
        units="sum(quantity)",
        quantity_squares="sum(CAST(bigint(quantity) * quantity AS DECIMAL(28, 0)))",
        first_has_quantity="min(id) = min(if(quantity IS NULL, NULL, id))",
    )
    ranked = derive_columns(
        prices,
        leads=f"row_number() {over(PRODUCT_DAY_KEY, 'price DESC NULLS FIRST')} = 1",
    )
    return derive_columns(
        with_daily_ads(ranked, ad_reports),
        **{name: f"if(leads, daily_{name}, 0)" for name in _AD_COLUMNS},
        # A top-ranked line with a null price or quantity has null profit, so its ad spend is not deducted.
        deducted_spend="if(price IS NOT NULL AND first_has_quantity, ads_spend, 0)",
    )


def _with_margins(totals: DataFrame, costs: DataFrame) -> DataFrame:
    return derive_columns(
        with_costs(totals, costs),
        profit=f"{profit_before_ads('priced_units', 'revenue', missing_as_zero=True)} - deducted_spend",
        total_profit=money("profit"),
        profit_margin=rounded_quotient("profit", "revenue", places=4),
        ctr=rounded_quotient("clicks", "impressions", places=4),
    )


def daily_sku_performance(
    order_lines: DataFrame, ad_reports: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return units, revenue, profit, margin and ad metrics per product and day."""
    product_days = aggregate_by(
        _daily_prices_with_ads(order_lines, ad_reports),
        PRODUCT_DAY_KEY,
        **_TOTALS,
        line_prices="sum(price * lines)",
        priced_lines="sum(if(price IS NULL, 0, lines))",
    )
    return _with_margins(product_days, costs).selectExpr(
        "user_id",
        "order_date",
        "marketplace",
        "sku",
        "units AS units_sold",
        f"{rounded_quotient('line_prices', 'priced_lines', places=2, digits=10)} AS avg_price",
        "revenue",
        "total_profit",
        "profit_margin",
        *_AD_COLUMNS,
        "ctr",
    )


def lifetime_price_points(
    order_lines: DataFrame, ad_reports: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return lifetime volume, profit, ad cost and demand stability per product and positive price."""
    prices = aggregate_by(
        _daily_prices_with_ads(order_lines, ad_reports).where("price > 0"),
        (*PRODUCT_KEY, "price"),
        **_TOTALS,
        active_days="count(order_date)",
        counted_lines="sum(counted_lines)",
        quantity_squares="sum(quantity_squares)",
    )
    quantity_stddev = sample_stddev("counted_lines", "units", "quantity_squares")
    # Round to 12 decimal places first, so that floating-point error cannot change how an exact half is rounded.
    stability = f"CAST(1 - {safe_divide(quantity_stddev, safe_divide('units', 'counted_lines'))} AS DECIMAL(38, 12))"
    return _with_margins(prices, costs).selectExpr(
        *PRODUCT_KEY,
        "price",
        "active_days",
        "units AS total_units",
        f"{rounded_quotient('units', 'active_days', places=2, digits=18)} AS avg_daily_units",
        "revenue AS total_revenue",
        "total_profit",
        "profit_margin",
        "price AS avg_price",
        *_AD_COLUMNS,
        "ctr",
        f"{rounded_quotient('ads_spend', 'revenue', places=4)} AS tacos",
        f"CAST({stability} AS DECIMAL(24, 4)) AS price_performance",
    )
