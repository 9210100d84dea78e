"""Per-product workspace: models how units, profit and ad spend respond to price.

Unlike the dashboard, it attributes ad spend to the prices it supported, covers every product, and
projects over a product's actual selling days instead of all 60.
"""

from pyspark.sql import DataFrame

from priceloom.functions import curves
from priceloom.functions.formulas import (
    demand_confidence,
    fine_money,
    is_demand_stable,
    threshold_case,
    money,
    over,
    safe_divide,
    sample_stddev,
)
from priceloom.functions.frames import (
    descriptor_aggregates,
    derive_columns,
    aggregate_by,
    sums,
)
from priceloom.functions.keys import PRODUCT_KEY, PRODUCT_HEADER_COLUMNS
from priceloom.operators.ads import AD_MEASURES
from priceloom.operators.costs import profit_before_ads, with_product_costs
from priceloom.operators.evidence import (
    CURRENT_PRICE,
    DEMAND_MOMENTS,
    aggregate_demand_by_price,
    aggregate_price_variants,
)
from priceloom.operators.windows import filter_to_windows
from priceloom.policy import DEFAULT_POLICY, Policy

# Expressions to sum for each allocated ad metric: its signed value and its absolute value.
AD_TERMS = {
    **{f"{name}_total": f"{name}_allocated" for name in AD_MEASURES},
    **{f"{name}_turnover": f"abs({name}_allocated)" for name in AD_MEASURES},
}

# Label thresholds on the modeling price count and the total price count, respectively.
_EVIDENCE_LABELS = {2: "Limited", 3: "Strong"}
_ACTIVITY_LABELS = {3: "Medium", 7: "High"}

_TOTALS = (
    "lines AS orders",
    "units",
    "revenue",
    "profit_before_ads",
    "ads_spend",
    "profit",
    "impressions",
    "clicks",
    "ads_units",
    "ads_sales_revenue",
)
_ROAS = f"{safe_divide('ads_sales_revenue', 'ads_spend')} AS roas"
_ACOS = f"{safe_divide('ads_spend', 'ads_sales_revenue')} AS acos"
_TACOS = f"{safe_divide('ads_spend', 'revenue')} AS tacos"
_REGRESSION_COLUMNS = tuple(
    f"{target}_{coefficient}"
    for target in ("demand", "profit", "ads")
    for coefficient in ("slope", "intercept")
)
_RANK_COLUMNS = (
    "profit_rank",
    "revenue_rank",
    "modeling_profit_rank",
    "modeling_revenue_rank",
)
_BEST_PRICE_COLUMNS = (
    "for_revenue.price AS best_revenue_price",
    "for_revenue.revenue AS best_revenue_per_day",
    "for_revenue.profit AS best_revenue_profit_per_day",
    "for_revenue.ads_spend AS best_revenue_ads_spend_per_day",
    "for_revenue.type AS best_revenue_candidate_type",
    "for_profit.price AS best_profit_price",
    "for_profit.profit AS best_profit_per_day",
    "for_profit.revenue AS best_profit_revenue_per_day",
    "for_profit.ads_spend AS best_profit_ads_spend_per_day",
    "for_profit.type AS best_profit_candidate_type",
)


def _net_total(total: str, absolute_total: str) -> str:
    """Build SQL that rounds a near-zero sum of allocated doubles to 0.

    A refund that offsets its charge can leave floating-point error, which must not be used as a divisor.
    """
    return f"if(abs({total}) <= 1e-12 * {absolute_total}, 0D, {total})"


def measured_prices(
    allocated: DataFrame, costs: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per product and price with totals, daily averages and flags, grouped by product."""
    return price_metrics_after_ads(
        aggregate_demand_by_price(
            aggregate_price_variants(allocated, **AD_TERMS), *AD_TERMS
        ),
        costs,
        policy,
    )


def price_metrics_after_ads(
    prices: DataFrame, costs: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute :func:`measured_prices` from demand aggregated by positive price, including :data:`AD_TERMS` sums."""
    return derive_columns(
        with_product_costs(prices, costs),
        **{
            name: _net_total(f"{name}_total", f"{name}_turnover")
            for name in AD_MEASURES
        },
        profit_before_ads=profit_before_ads("units", "revenue"),
        profit="double(profit_before_ads) - ads_spend",
        **{
            f"daily_{name}": safe_divide(name, "days_seen")
            for name in ("profit", "ads_spend")
        },
        is_effective_price_point=is_demand_stable(
            *DEMAND_MOMENTS, policy.workspace_effective
        ),
        is_modeling_price_point=is_demand_stable(
            *DEMAND_MOMENTS, policy.workspace_modeling
        ),
    )


def price_insights(prices: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return demand, profit after ads, ad efficiency, confidence and any ranks for each :func:`measured_prices` row."""
    thresholds = policy.workspace_effective
    return prices.selectExpr(
        *PRODUCT_HEADER_COLUMNS,
        "price",
        "days_seen",
        *_TOTALS,
        *(
            f"daily_{name} AS avg_daily_{name}"
            for name in ("units", "revenue", "profit", "ads_spend")
        ),
        f"{sample_stddev(*DEMAND_MOMENTS)} AS stddev_daily_units",
        f"{demand_confidence(*DEMAND_MOMENTS)} AS confidence_per_price",
        *(
            f"daily_{name} AS {name}_per_day"
            for name in ("revenue", "profit", "ads_spend")
        ),
        "ads_sales_revenue / days_seen AS ads_sales_per_day",
        f"{safe_divide('clicks', 'impressions')} AS ctr",
        f"{safe_divide('ads_spend', 'clicks')} AS cpc",
        _ROAS,
        _ACOS,
        _TACOS,
        f"{safe_divide('lines', 'clicks')} AS orders_per_click",
        f"""CASE WHEN is_modeling_price_point THEN 'High'
                 WHEN days_seen >= {thresholds.days} AND units >= {thresholds.units} THEN 'Medium'
                 WHEN days_seen >= 2 THEN 'Low' ELSE 'Very Low' END AS confidence_label""",
        "is_effective_price_point",
        "is_modeling_price_point",
        *(name for name in _RANK_COLUMNS if name in prices.columns),
    )


def price_ranks(insights: DataFrame) -> DataFrame:
    """Rank each product's :func:`price_insights` by profit and by revenue, overall and among modeling prices."""

    def build_rank_window(goal: str) -> str:
        return over(
            PRODUCT_KEY,
            f"round({goal}_per_day, 6) DESC NULLS LAST, price",
            "ROWS UNBOUNDED PRECEDING",
        )

    # Rank modeling prices with a running count to reuse the sort from the overall ranking.
    goals = ("profit", "revenue")
    is_modeling = "is_modeling_price_point"
    return derive_columns(
        insights,
        **{f"{goal}_rank": f"count(*) {build_rank_window(goal)}" for goal in goals},
        **{
            f"modeling_{goal}_rank": f"if({is_modeling}, count_if({is_modeling}) {build_rank_window(goal)}, NULL)"
            for goal in goals
        },
    )


def with_price_ranks(prices: DataFrame) -> DataFrame:
    """Add :func:`price_ranks` to :func:`measured_prices`. Needs no shuffle if applied before the prices are stored."""
    ranked = price_ranks(
        derive_columns(
            prices, profit_per_day="daily_profit", revenue_per_day="daily_revenue"
        )
    )
    return ranked.select(*prices.columns, *_RANK_COLUMNS).sortWithinPartitions(
        *PRODUCT_KEY, "price"
    )


def response_model(prices: DataFrame) -> DataFrame:
    """Aggregate :func:`measured_prices` by product: totals, curves, ``candidates`` and best revenue and profit prices.

    Only modeling prices are collected into the row, and each requires a week of stable sales.
    """
    products = aggregate_by(
        prices,
        PRODUCT_KEY,
        **descriptor_aggregates(prices),
        **sums("lines", "units", "profit"),
        **{
            name: _net_total(f"sum({name})", f"sum({name}_turnover)")
            for name in AD_MEASURES
        },
        revenue=money("sum(revenue)"),
        profit_before_ads=fine_money("sum(profit_before_ads)"),
        selling_days="bit_count(bit_or(day_bits))",
        current_price=CURRENT_PRICE,
        raw_price_points="count(*)",
        effective_price_points="count_if(is_effective_price_point)",
        modeling_price_points="count_if(is_modeling_price_point)",
        points=curves.collect_points(
            prices, "daily_units", "daily_revenue", "daily_profit", "daily_ads_spend"
        ),
    )
    with_best_observed = derive_columns(
        derive_columns(products, points="if(modeling_price_points >= 2, points, NULL)"),
        dearest_first="reverse(points)",
        best_observed_revenue_price=f"{curves.select_best_candidate('dearest_first', 'c.daily_revenue')}.price",
        best_observed_profit_price=f"{curves.select_best_candidate('dearest_first', 'c.daily_profit')}.price",
    )
    fitted = curves.fit_linear_models(
        with_best_observed,
        demand="daily_units",
        profit="daily_profit",
        ads="daily_ads_spend",
    )
    predicted_units = f"greatest(0D, {curves.predict_at_price('demand', 'price')})"
    with_candidates = derive_columns(
        curves.with_price_grid(
            fitted, "best_observed_revenue_price", "best_observed_profit_price"
        ),
        candidates=curves.build_candidates(
            units=(predicted_units, "p.daily_units"),
            revenue=(f"double(price) * {predicted_units}", "p.daily_revenue"),
            ads_spend=(
                f"greatest(0D, {curves.predict_at_price('ads', 'price')})",
                "p.daily_ads_spend",
            ),
            profit=(curves.predict_at_price("profit", "price"), "p.daily_profit"),
        ),
    )
    return derive_columns(
        with_candidates,
        for_revenue=curves.select_best_candidate("candidates", "c.revenue"),
        for_profit=curves.select_best_candidate("candidates", "c.profit"),
    )


def response_curves(model: DataFrame) -> DataFrame:
    """Return the linear regressions of daily units, profit and ad spend on price for each modeled product."""
    return curves.select_modeled_products(
        model,
        "modeling_price_points",
        "modeled_candidate_count",
        "min_modeling_price",
        "max_modeling_price",
        "best_observed_revenue_price",
        "best_observed_profit_price",
        "price_step",
        *_REGRESSION_COLUMNS,
    )


def workspace_candidates(model: DataFrame) -> DataFrame:
    """Return observed and modeled prices with their expected daily units, revenue, ad spend and profit."""
    return curves.explode_candidates(model).selectExpr(
        *PRODUCT_HEADER_COLUMNS,
        "c.type AS candidate_type",
        "c.price AS candidate_price",
        *(
            f"c.{name} AS expected_daily_{name}"
            for name in ("units", "revenue", "ads_spend", "profit")
        ),
        "modeling_price_points",
        "modeled_candidate_count",
        *_REGRESSION_COLUMNS,
        "min_modeling_price",
        "max_modeling_price",
        "price_step",
        "c.source.price AS source_observed_price",
    )


def workspace_best_prices(model: DataFrame) -> DataFrame:
    """Return each modeled product's best price for daily revenue and for daily profit after ads."""
    return curves.select_modeled_products(model, *_BEST_PRICE_COLUMNS)


def workspace_summary(model: DataFrame) -> DataFrame:
    """Return totals, current and best prices, opportunities and ad ratios for every product.

    Without a best price, the best daily value defaults to 0, so an unmodeled product's entire loss counts as opportunity.
    """

    def build_opportunity_expr(goal: str) -> str:
        return f"greatest(0D, coalesce(for_{goal}.{goal}, 0) * selling_days - double({goal})) AS {goal}_opportunity"

    return model.selectExpr(
        *PRODUCT_HEADER_COLUMNS,
        "current_price",
        *_TOTALS,
        "raw_price_points",
        "effective_price_points",
        "modeling_price_points",
        *_BEST_PRICE_COLUMNS,
        *(
            f"double({name}) / selling_days AS current_{name}_per_day"
            for name in ("revenue", "profit", "ads_spend")
        ),
        build_opportunity_expr("revenue"),
        build_opportunity_expr("profit"),
        _TACOS,
        _ROAS,
        _ACOS,
        f"{threshold_case('modeling_price_points', _EVIDENCE_LABELS, 'Insufficient')} AS workspace_evidence_label",
        f"{threshold_case('raw_price_points', _ACTIVITY_LABELS, 'Low')} AS pricing_activity_label",
    )


def current_price(past_sales: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the highest positive price on each product's last selling day, if that day is within the window."""
    prices = aggregate_by(
        past_sales.where("price > 0"),
        (*PRODUCT_KEY, "price"),
        last_sale_date="max(order_date)",
    )
    latest_prices = aggregate_by(
        prices,
        PRODUCT_KEY,
        last_sale_date="max(last_sale_date)",
        current_price=CURRENT_PRICE,
    )
    return filter_to_windows(latest_prices, windows, "last_sale_date").selectExpr(
        *PRODUCT_KEY, "last_sale_date", "current_price"
    )


def best_price_agreement(model: DataFrame, dashboard_model: DataFrame) -> DataFrame:
    """Compare the workspace and dashboard price recommendations for each modeled product and goal."""
    dashboard_prices = curves.select_modeled_products(
        dashboard_model,
        "best_revenue_price",
        "best_profit_price",
        "true AS on_dashboard",
    )
    # A left join is enough: every product with a dashboard curve sold at a positive price, so it is in the workspace.
    prices_by_goal = (
        model.join(dashboard_prices, list(PRODUCT_KEY), "left")
        .where("on_dashboard OR points IS NOT NULL")
        .selectExpr(
            *PRODUCT_KEY,
            "current_price",
            """stack(2, 'revenue', best_revenue_price, for_revenue.price,
                        'profit', best_profit_price, for_profit.price) AS (goal, dashboard_price, workspace_price)""",
        )
    )
    return prices_by_goal.selectExpr(
        *PRODUCT_KEY,
        "goal",
        "current_price",
        "dashboard_price",
        "workspace_price",
        "CAST(workspace_price - dashboard_price AS DECIMAL(12, 2)) AS price_gap",
        """CASE WHEN workspace_price IS NULL THEN 'dashboard_only'
                WHEN dashboard_price IS NULL THEN 'workspace_only'
                WHEN dashboard_price = workspace_price THEN 'same_price'
                WHEN (dashboard_price - current_price) * (workspace_price - current_price) < 0 THEN 'opposite'
                ELSE 'compatible' END AS agreement""",
    )
