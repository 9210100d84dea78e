"""Classify advertising performance and estimate the revenue from additional ad spend per qualified product."""

from decimal import Decimal

from pyspark.sql import DataFrame

from priceloom.functions.formulas import divide_if_positive
from priceloom.functions.frames import derive_columns
from priceloom.functions.keys import PRODUCT_KEY, PRODUCT_HEADER_COLUMNS
from priceloom.operators.ads import WINDOW_TOTALS
from priceloom.policy import DEFAULT_POLICY, Policy

_AD_TOTALS = ("ads_days", *WINDOW_TOTALS)
_RATIOS = {
    "ctr": divide_if_positive("clicks_60d", "impressions_60d"),
    "cpc": divide_if_positive("ads_spend_60d", "clicks_60d"),
    "roas": divide_if_positive("ads_sales_60d", "ads_spend_60d"),
    "tacos": divide_if_positive("ads_spend_60d", "current_revenue_60d"),
}


# Cross-multiply instead of dividing to avoid rounding errors when a ratio is exactly at the threshold.
def _roas_condition(operator: str, threshold: Decimal) -> str:
    return (
        f"(ads_spend_60d > 0 AND ads_sales_60d {operator} {threshold} * ads_spend_60d)"
    )


def _tacos_condition(operator: str, threshold: Decimal) -> str:
    return f"(current_revenue_60d > 0 AND ads_spend_60d {operator} {threshold} * current_revenue_60d)"


def _opportunity_struct(opportunity_type: str, label: str, priority: int = 0) -> str:
    return f"named_struct('type', '{opportunity_type}', 'label', '{label}', 'priority', {priority})"


def with_ad_totals(products: DataFrame, trailing_ads: DataFrame) -> DataFrame:
    """Left join the 60-day ad totals to product-level rows, filling nulls with 0."""
    joined = products.join(
        trailing_ads.selectExpr(*PRODUCT_KEY, *_AD_TOTALS), list(PRODUCT_KEY), "left"
    )
    return derive_columns(
        joined, **{name: f"coalesce({name}, 0)" for name in _AD_TOTALS}
    )


def ad_signals(
    products: DataFrame, trailing_ads: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each product's advertising performance.

    ``products`` may be the live revenue model or the stored product opportunities.
    """
    ads_policy = policy.ads
    header_columns = [
        name for name in PRODUCT_HEADER_COLUMNS if name in products.columns
    ]
    product_columns = (
        *header_columns,
        "current_revenue_60d",
        "revenue_opportunity_60d",
    )
    has_min_volume = f"""(ads_spend_60d >= {ads_policy.scale_spend} OR clicks_60d >= {ads_policy.scale_clicks}
                  OR ads_units_60d >= {ads_policy.scale_units})"""
    classified = derive_columns(
        with_ad_totals(products.selectExpr(*product_columns), trailing_ads),
        **_RATIOS,
        signal=f"""CASE
            WHEN ads_spend_60d = 0 THEN {_opportunity_struct("no_ads", "No ads running", 1)}
            WHEN {_roas_condition(">=", ads_policy.scale_roas)} AND {_tacos_condition("<=", ads_policy.scale_tacos)} AND {has_min_volume}
                THEN {_opportunity_struct("underinvested", "High ROAS, consider scaling", 1)}
            WHEN {_roas_condition("<", ads_policy.poor_roas)} AND ads_spend_60d >= {ads_policy.poor_spend}
                THEN {_opportunity_struct("inefficient", "Advertising efficiency concern", 1)}
            WHEN {_roas_condition(">=", ads_policy.healthy_roas)} AND {_tacos_condition("<=", ads_policy.healthy_tacos)}
                THEN {_opportunity_struct("healthy", "Advertising healthy", 2)}
            ELSE {_opportunity_struct("monitor", "Monitor advertising performance", 3)} END""",
    )
    return classified.selectExpr(
        *product_columns,
        *_AD_TOTALS,
        *_RATIOS,
        "signal.type AS signal_type",
        "signal.label AS signal_label",
        "signal.priority AS signal_priority",
    )


def ad_opportunities(signals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Estimate the extra spend needed to reach the target TACOS and, where ROAS is healthy, the revenue it adds."""
    ads_policy = policy.ads
    estimates = derive_columns(
        signals,
        target=f"{ads_policy.target_tacos} * greatest(current_revenue_60d, 0)",
        extra="double(greatest(target - ads_spend_60d, 0))",
        conservative_roas=f"if(roas > {ads_policy.roas_cap}, {ads_policy.roas_cap}, roas) * {ads_policy.marginal_return}",
        expands=f"{_roas_condition('>=', ads_policy.healthy_roas)} AND {_tacos_condition('<', ads_policy.target_tacos)}",
        verdict=f"""CASE
            WHEN expands THEN {_opportunity_struct("ads_expansion", "Estimated ads expansion opportunity")}
            WHEN ads_spend_60d = 0 THEN {_opportunity_struct("no_ads_data", "No ads data")}
            ELSE {_opportunity_struct("no_ads_expansion_opportunity", "No clear ads expansion opportunity")} END""",
    )
    return estimates.selectExpr(
        *(name for name in PRODUCT_HEADER_COLUMNS if name in signals.columns),
        "current_revenue_60d",
        "revenue_opportunity_60d AS pricing_revenue_opportunity_60d",
        *_AD_TOTALS,
        *_RATIOS,
        f"double({ads_policy.target_tacos}) AS target_tacos",
        "double(target) AS target_ads_spend_60d",
        "extra AS additional_ads_spend_60d",
        "conservative_roas",
        "if(expands, extra * conservative_roas, 0D) AS ads_revenue_opportunity_60d",
        "verdict.type AS ads_opportunity_type",
        "verdict.label AS ads_opportunity_label",
    )
