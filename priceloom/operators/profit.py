"""The dashboard's profit model: current profit after ads and the profit-maximizing price."""

from pyspark.sql import DataFrame

from priceloom.functions import curves
from priceloom.functions.formulas import fine_money, divide_if_positive, safe_divide
from priceloom.functions.frames import derive_columns
from priceloom.functions.keys import PRODUCT_KEY, PRODUCT_HEADER_COLUMNS
from priceloom.operators.costs import (
    COST_COLUMNS,
    profit_before_ads,
    with_product_costs,
)
from priceloom.operators.revenue import (
    BEST_REVENUE_COLUMNS,
    CANDIDATE_REVENUE,
    CANDIDATE_UNITS,
)
from priceloom.policy import DEFAULT_POLICY, Policy

# The 60-day profit of a candidate ``c``, with ad spend held constant.
CANDIDATE_PROFIT = f"""({CANDIDATE_REVENUE} * double(1 - amazon_fee_percent * 0.01)
                        - {CANDIDATE_UNITS} * double(cogs + fba_fee) - double(ads_spend_60d))"""

_BEST_PROFIT_COLUMNS = (
    "best_profit_candidate_type",
    "best_profit_price",
    "best_profit_expected_units_60d",
    "best_profit_modeled_revenue_60d",
    "best_modeled_profit_60d",
)


def profit_model(
    revenue_model: DataFrame,
    actuals: DataFrame,
    costs: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Extend the revenue model with profit after ads, the profit-maximizing price and the profit opportunity.

    Current profit is based on gross ``actuals``. It falls back to the pricing window's totals when they
    are null and, unless ``policy.net_margin`` is set, also when they are 0.
    """

    def gross_or_fallback(gross_column: str, fallback_column: str) -> str:
        return f"coalesce({gross_column if policy.net_margin else f'nullif({gross_column}, 0)'}, {fallback_column})"

    products = derive_columns(
        revenue_model.join(actuals, list(PRODUCT_KEY), "left"),
        actual_units_60d=gross_or_fallback("gross_units", "units_sold"),
        actual_revenue_60d=gross_or_fallback("gross_revenue", "current_revenue_60d"),
        ads_spend_60d="coalesce(gross_ads_spend, 0)",
    )
    return _evaluate_with_costs(products, costs, policy)


def _evaluate_with_costs(
    products: DataFrame, costs: DataFrame, policy: Policy
) -> DataFrame:
    if policy.net_margin:
        margin = divide_if_positive("current_profit_60d", "current_revenue_60d")
    else:
        margin = f"if(actual_units_60d > 0, {safe_divide('gross_profit', 'actual_revenue_60d')}, NULL)"
    products_with_costs = derive_columns(
        with_product_costs(products, costs),
        gross_profit=profit_before_ads("actual_units_60d", "actual_revenue_60d"),
        c=curves.select_best_candidate("candidates", CANDIDATE_PROFIT),
    )
    with_best_candidate = derive_columns(
        products_with_costs,
        has_complete_cost_data="has_complete_costs",
        current_profit_60d=fine_money("gross_profit - ads_spend_60d"),
        best_profit_candidate_type="c.type",
        best_profit_price="c.price",
        best_profit_expected_units_60d=CANDIDATE_UNITS,
        best_profit_modeled_revenue_60d=CANDIDATE_REVENUE,
        best_modeled_profit_60d=CANDIDATE_PROFIT,
    )
    return derive_columns(
        with_best_candidate,
        profit_opportunity_60d=f"""CASE
            WHEN best_modeled_profit_60d IS NOT NULL
                THEN greatest(0D, best_modeled_profit_60d - double(current_profit_60d))
            WHEN current_revenue_60d > 0 AND revenue_opportunity_60d > 0 AND {margin} IS NOT NULL
                THEN revenue_opportunity_60d * greatest(0D, {margin}) END""",
    ).drop("c")


def current_profit_after_ads(model: DataFrame) -> DataFrame:
    """Return each qualified product's 60-day profit after costs, fees and ad spend."""
    return model.selectExpr(
        *PRODUCT_KEY,
        "actual_units_60d",
        "actual_revenue_60d",
        "ads_spend_60d",
        *COST_COLUMNS,
        "has_complete_cost_data",
        "current_profit_60d",
    )


def best_profit_price(model: DataFrame) -> DataFrame:
    """Return each modeled product's most profitable candidate, or its cheapest modeled one if costs are missing."""
    return curves.select_modeled_products(model, *_BEST_PROFIT_COLUMNS)


def profit_opportunities(model: DataFrame) -> DataFrame:
    """Return the estimated profit uplift from repricing each qualified product."""
    return model.selectExpr(
        *PRODUCT_HEADER_COLUMNS,
        "current_revenue_60d",
        "current_profit_60d",
        "revenue_opportunity_method",
        "revenue_opportunity_60d",
        *BEST_REVENUE_COLUMNS,
        *_BEST_PROFIT_COLUMNS,
        *COST_COLUMNS,
        "ads_spend_60d",
        "has_complete_cost_data",
        "profit_opportunity_60d",
    )


def cost_edit_impact(
    model: DataFrame, edited_costs: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare profit, best price and opportunity before and after a cost edit, for the affected products.

    Demand does not depend on costs, so the existing candidates are re-evaluated without refitting.
    """
    cost_struct = f"struct({', '.join(COST_COLUMNS)})"
    baseline = derive_columns(
        model,
        costs_before=cost_struct,
        profit_before="current_profit_60d",
        best_price_before="best_profit_price",
        opportunity_before="profit_opportunity_60d",
    )
    changed = _evaluate_with_costs(
        baseline.drop(*COST_COLUMNS), edited_costs, policy
    ).where(f"NOT costs_before <=> {cost_struct}")
    return changed.selectExpr(
        *PRODUCT_KEY,
        "profit_before",
        "current_profit_60d AS profit_after",
        "best_price_before",
        "best_profit_price AS best_price_after",
        "opportunity_before",
        "profit_opportunity_60d AS opportunity_after",
        "NOT best_price_before <=> best_profit_price AS price_moves",
    )


def break_even_prices(model: DataFrame) -> DataFrame:
    """Return each qualified product's break-even price, both excluding and including ad spend per unit.

    Products with incomplete costs are excluded. The prices are null when the marketplace fee is 100% or more.
    """
    net_revenue_share = "(1 - amazon_fee_percent * 0.01)"
    ads_per_unit = divide_if_positive("ads_spend_60d", "actual_units_60d")
    margins = derive_columns(
        model.where("has_complete_cost_data"),
        unit_margin=profit_before_ads("1", "current_price"),
    )
    return margins.selectExpr(
        *PRODUCT_KEY,
        "current_price",
        "unit_margin",
        f"{divide_if_positive('cogs + fba_fee', net_revenue_share)} AS break_even_price",
        f"{divide_if_positive(f'cogs + fba_fee + {ads_per_unit}', net_revenue_share)} AS break_even_price_with_ads",
        """CASE WHEN unit_margin < 0 THEN 'below_cost'
                WHEN unit_margin * actual_units_60d < ads_spend_60d THEN 'lost_to_ads'
                WHEN unit_margin IS NOT NULL THEN 'covered' END AS standing""",
    )
