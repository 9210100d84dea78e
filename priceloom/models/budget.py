"""Ad budget allocation across a storefront's products under diminishing returns."""

from pyspark.sql import DataFrame

from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY, STOREFRONT_KEY
from priceloom.functions.ranking import with_running_totals
from priceloom.policy import DEFAULT_POLICY, Policy


def ad_budget_allocation(
    signals: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reallocate each storefront's current ad spend across its products to maximise ad sales.

    Assumes sales grow with the square root of spend, and lets spend rise up to the target TACOS.
    This is a water-filling problem: marginal returns are equal when each product gets the lesser of
    ``level * pull`` and its cap, where ``pull`` is sales squared over spend. Products reach their caps
    in a known order as the level rises. Each split of that order into capped and uncapped products gives
    a lower bound on the level, and one split is exact, so taking the maximum avoids an iterative search.
    """
    products = signals.where("ads_spend_60d > 0 AND ads_sales_60d > 0").selectExpr(
        *PRODUCT_KEY,
        "ads_spend_60d",
        "ads_sales_60d",
        f"greatest(ads_spend_60d, {policy.ads.target_tacos} * current_revenue_60d) AS cap",
        "pow(ads_sales_60d, 2) / ads_spend_60d AS pull",
    )
    last_capped_first = ["-cap / pull", "sku"]
    running_totals = with_running_totals(
        products,
        STOREFRONT_KEY,
        last_capped_first,
        cap="cap",
        pull="pull",
        spend="ads_spend_60d",
    )
    levels = aggregate_by(
        running_totals,
        STOREFRONT_KEY,
        level="max((total_spend - (total_cap - running_cap)) / running_pull)",
    )
    allocations = derive_columns(
        lookup_join(running_totals, levels, STOREFRONT_KEY),
        planned_spend="least(double(cap), level * pull)",
    )
    return allocations.selectExpr(
        *PRODUCT_KEY,
        "ads_spend_60d",
        "ads_sales_60d",
        "double(cap) AS max_spend",
        "planned_spend",
        "ads_sales_60d * sqrt(planned_spend / ads_spend_60d) AS planned_sales",
    )
