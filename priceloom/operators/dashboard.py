"""Seller dashboard tables: opportunities per product and storefront, and products with missing costs."""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import (
    fine_money,
    money,
    divide_if_positive,
    rounded_quotient,
)
from priceloom.functions.frames import (
    descriptor_aggregates,
    derive_columns,
    aggregate_by,
)
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import (
    PRODUCT_KEY,
    PRODUCT_HEADER_COLUMNS,
    STOREFRONT_KEY,
    STOREFRONT_HEADER_COLUMNS,
)
from priceloom.functions.ranking import top_n_per_group, with_running_totals
from priceloom.operators.costs import (
    HAS_COMPLETE_COSTS,
    COST_COLUMNS,
    with_product_costs,
)
from priceloom.operators.evidence import EVIDENCE_PARTS
from priceloom.operators.ledger import TOTAL_REVENUE
from priceloom.policy import TOLERANCE

# Trim the SKU and lowercase ASCII letters only.
_NORMALIZED_SKU = (
    "translate(trim(sku), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def product_opportunities(profit_model: DataFrame) -> DataFrame:
    """Select each qualified product's revenue, profit, opportunity estimates and pricing evidence."""
    return profit_model.selectExpr(
        *PRODUCT_HEADER_COLUMNS,
        "current_revenue_60d",
        "revenue_opportunity_60d",
        "current_profit_60d",
        "profit_opportunity_60d",
        "has_complete_cost_data",
        "pricing_activity_label",
        "pricing_evidence_score",
        "pricing_evidence_label",
    )


def _label_counts(metric: str, *labels: str) -> dict[str, str]:
    return {
        f"{label.lower().replace(' ', '_')}_{metric}_skus": f"count_if(pricing_{metric}_label = '{label}')"
        for label in labels
    }


def dashboard_summary(profit_model: DataFrame) -> DataFrame:
    """Aggregate opportunities and evidence per storefront. There is no count column for 'Very High' activity."""

    def rounded_mean(column: str, scale_factor: int = 1) -> str:
        return rounded_quotient(
            f"sum({column})", f"{scale_factor} * count(*)", places=2, digits=18
        )

    aggregates = {
        "qualified_skus": "count(*)",
        "qualified_revenue_60d": money("sum(current_revenue_60d)"),
        "qualified_profit_60d": fine_money("coalesce(sum(current_profit_60d), 0)"),
        "avg_pricing_activity_score": rounded_mean("pricing_activity_score"),
        "avg_pricing_evidence_score": rounded_mean("evidence_parts", EVIDENCE_PARTS),
        **_label_counts("activity", "Very Low", "Low", "Medium", "High"),
        **_label_counts("evidence", "Insufficient", "Low", "Medium", "High"),
        "revenue_opportunity_60d": "sum(revenue_opportunity_60d)",
        "profit_opportunity_60d": "coalesce(sum(profit_opportunity_60d), 0)",
        "opportunity_skus": f"count_if(revenue_opportunity_60d > {TOLERANCE})",
        "model_based_skus": "count_if(revenue_opportunity_method = 'model_based')",
        "benchmark_skus": "count_if(revenue_opportunity_method <> 'model_based')",
        "products_with_costs": "count_if(has_complete_cost_data)",
        "products_missing_costs": "count_if(NOT has_complete_cost_data)",
    }
    storefronts = aggregate_by(
        profit_model,
        STOREFRONT_KEY,
        **descriptor_aggregates(profit_model),
        **aggregates,
    )
    return storefronts.selectExpr(*STOREFRONT_HEADER_COLUMNS, *aggregates)


def top_opportunities(ad_opportunities: DataFrame, limit: int = 10) -> DataFrame:
    """Return each storefront's top pricing or advertising actions by value, with their share of its total opportunity."""
    actions = ad_opportunities.selectExpr(
        *PRODUCT_KEY,
        """stack(2, 'price', pricing_revenue_opportunity_60d,
                    'ads', ads_revenue_opportunity_60d) AS (lever, amount)""",
    ).where(f"amount > {TOLERANCE}")
    top_actions = top_n_per_group(
        actions,
        STOREFRONT_KEY,
        "round(amount, 6) DESC, sku, lever",
        limit,
        measure="amount",
        shard_by="sku",
    )
    return top_actions.selectExpr(
        *STOREFRONT_KEY, "place", "sku", "lever", "amount", "amount / total AS share"
    )


def missing_cost_worklist(window_sales: DataFrame, costs: DataFrame) -> DataFrame:
    """List products with sales but incomplete costs, ranked by the revenue excluded from profit analysis.

    ``similar_sku`` identifies a complete cost row with the same normalized SKU, probably intended for this product.
    """
    products = with_product_costs(
        aggregate_by(window_sales, PRODUCT_KEY, revenue=TOTAL_REVENUE), costs
    )
    ranked = with_running_totals(
        products,
        STOREFRONT_KEY,
        ["-revenue", "sku"],
        gaps="int(NOT has_complete_costs)",
        sales="revenue",
    )
    complete_costs = derive_columns(
        costs.where(HAS_COMPLETE_COSTS), folded=_NORMALIZED_SKU
    )
    similar_skus = aggregate_by(
        complete_costs, (*STOREFRONT_KEY, "folded"), similar_sku="min(sku)"
    )
    incomplete_products = derive_columns(
        ranked.where("NOT has_complete_costs"), folded=_NORMALIZED_SKU
    )
    missing_cost_exprs = ", ".join(
        f"if({cost} IS NULL, '{cost}', NULL)" for cost in COST_COLUMNS
    )
    return lookup_join(
        incomplete_products, similar_skus, (*STOREFRONT_KEY, "folded"), "left"
    ).selectExpr(
        *PRODUCT_KEY,
        "revenue",
        f"concat_ws(',', {missing_cost_exprs}) AS missing",
        f"{divide_if_positive('revenue', 'total_sales')} AS revenue_share",
        "running_gaps AS priority",
        "similar_sku",
    )
