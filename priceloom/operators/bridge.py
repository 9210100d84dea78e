"""Decompose the period-over-period change in profit after ads into price, volume and ads effects."""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import fine_money, money, safe_divide
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.keys import PRODUCT_KEY, PRODUCT_DAY_KEY
from priceloom.operators.costs import profit_before_ads, with_product_costs
from priceloom.operators.ledger import daily_totals
from priceloom.operators.windows import window_sieve, filter_to_windows

_PERIODS = {"before": "order_date < latest_start", "now": "order_date >= latest_start"}
_MEASURES = {"units": str, "revenue": money, "ads_spend": money}


def profit_bridge(
    sales: DataFrame, ad_reports: DataFrame, costs: DataFrame, windows: DataFrame
) -> DataFrame:
    """Compare each product's current window with the prior period of equal length and decompose the profit change.

    The price effect is the change in average price times current units, net of the marketplace fee.
    It requires sales in both periods. The ads effect is the reduction in spend, and the volume effect is the residual.
    If costs are incomplete, the price and volume effects are null.
    """
    extended_windows = windows.withColumnRenamed("period_start", "latest_start")
    extended_windows = derive_columns(
        extended_windows,
        period_start="date_sub(latest_start, datediff(period_end, latest_start) + 1)",
    )
    ad_spend = ad_reports.where("sku IS NOT NULL").selectExpr(
        *PRODUCT_KEY, "report_date AS order_date", "ads_spend"
    )
    sales_and_ads = window_sieve(extended_windows)(
        union_by_name(
            [sales.select(*PRODUCT_DAY_KEY, "price", "lines", "units"), ad_spend]
        ),
        "order_date",
    )
    aggregates = {
        f"{measure}_{period}": cast(
            f"coalesce(sum({measure}) FILTER (WHERE {period_filter}), 0)"
        )
        for measure, cast in _MEASURES.items()
        for period, period_filter in _PERIODS.items()
    }
    totals = aggregate_by(
        filter_to_windows(
            daily_totals(sales_and_ads, ads_spend="sum(ads_spend)"), extended_windows
        ),
        PRODUCT_KEY,
        **aggregates,
    )

    margins = {
        period: profit_before_ads(f"units_{period}", f"revenue_{period}")
        for period in _PERIODS
    }
    profits = {
        f"profit_{period}": fine_money(f"{margins[period]} - ads_spend_{period}")
        for period in _PERIODS
    }
    # Cross-multiply to keep the difference exact, so an unchanged price has an effect of exactly zero.
    gross_price_effect = safe_divide(
        "revenue_now * units_before - revenue_before * units_now", "units_before"
    )
    effects = {
        "price_effect": f"""CASE WHEN NOT has_complete_costs THEN NULL WHEN least(units_before, units_now) <= 0 THEN 0D
                                 ELSE {gross_price_effect} * double(1 - amazon_fee_percent * 0.01) END""",
        "volume_effect": "double(profit_now + ads_spend_now - profit_before - ads_spend_before) - price_effect",
        "ads_effect": money("ads_spend_before - ads_spend_now"),
    }
    with_effects = derive_columns(
        with_product_costs(totals, costs), **profits, **effects
    )
    return with_effects.select(*PRODUCT_KEY, *aggregates, *profits, *effects)
