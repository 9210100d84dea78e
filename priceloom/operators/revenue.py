"""Dashboard demand model: the revenue-maximizing price and its expected revenue uplift."""

from pyspark.sql import DataFrame

from priceloom.functions import curves
from priceloom.functions.formulas import safe_divide
from priceloom.functions.frames import derive_columns
from priceloom.functions.keys import PRODUCT_HEADER_COLUMNS
from priceloom.operators.costs import profit_before_ads, with_product_costs
from priceloom.operators.evidence import with_gross_profit
from priceloom.policy import DEFAULT_POLICY, TOLERANCE, Policy

IS_ON_DASHBOARD = "qualified AND qualified_marketplace"

# Projected totals for candidate ``c``, assuming it sells on every day of the window.
CANDIDATE_UNITS = "(c.units * window_days)"
CANDIDATE_REVENUE = "(c.revenue * window_days)"

BEST_REVENUE_COLUMNS = (
    "best_revenue_candidate_type",
    "best_revenue_price",
    "best_revenue_expected_units_60d",
    "best_modeled_revenue_60d",
)
_CURVE_COLUMNS = ("demand_slope", "min_modeling_price", "max_modeling_price")


def with_best_price(products: DataFrame) -> DataFrame:
    """Fit a demand curve to each row's ``points``, then add ``candidates`` and the highest-revenue candidate."""
    # Use decimal division so equal daily revenues compare equal and ties go to the higher price.
    daily_revenues = "transform(points, p -> struct(p.revenue / int(p.days_seen) AS per_day, p.price AS price))"
    fitted = derive_columns(
        curves.fit_linear_models(products, demand="daily_units"),
        best_observed_price=f"array_max({daily_revenues}).price",
    )
    predicted_units = f"greatest(0D, {curves.predict_at_price('demand', 'price')})"
    with_candidates = derive_columns(
        curves.with_price_grid(fitted, "best_observed_price"),
        candidates=curves.build_candidates(
            units=(predicted_units, "p.daily_units"),
            revenue=(f"double(price) * {predicted_units}", "p.daily_revenue"),
        ),
    )
    return derive_columns(
        derive_columns(
            with_candidates,
            c=curves.select_best_candidate("candidates", CANDIDATE_REVENUE),
        ),
        best_revenue_candidate_type="c.type",
        best_revenue_price="c.price",
        best_revenue_expected_units_60d=CANDIDATE_UNITS,
        best_modeled_revenue_60d=CANDIDATE_REVENUE,
    ).drop("c")


def revenue_model(products: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the demand curve, ``candidates`` and revenue opportunity to products scored over assessed windows.

    A curve is fitted only for dashboard products with at least two modeling prices. The curve columns
    are null for all other products.
    """
    qualified = derive_columns(
        products,
        points=f"if({IS_ON_DASHBOARD} AND modeling_price_points >= 2, points, NULL)",
    )
    is_modeled = "points IS NOT NULL"
    return derive_columns(
        with_best_price(qualified),
        current_revenue_60d="revenue",
        revenue_opportunity_method=f"if({is_modeled}, 'model_based', 'benchmark_25pct')",
        revenue_opportunity_status=f"if({is_modeled}, 'model_based', 'benchmark_estimate')",
        raw_revenue_opportunity_60d=f"""if({is_modeled}, greatest(0D, best_modeled_revenue_60d - double(revenue)),
                                           double({policy.benchmark_share} * revenue))""",
        revenue_opportunity_60d=f"raw_revenue_opportunity_60d * if({is_modeled}, 1, benchmark_confidence)",
    )


def demand_curves(model: DataFrame) -> DataFrame:
    """Return the linear regression of daily units on price for each modeled product. Positive slopes are kept."""
    return curves.select_modeled_products(
        model,
        "modeling_price_points",
        "modeled_candidate_count",
        "min_modeling_price",
        "max_modeling_price",
        "best_observed_price",
        "price_step",
        "demand_slope",
        "demand_intercept",
    )


def candidate_price_grid(model: DataFrame) -> DataFrame:
    """Return the untested prices evaluated for each modeled product."""
    prices = curves.select_modeled_products(
        model, "explode_outer(grid) AS candidate_price", "direction"
    )
    return prices.where("candidate_price IS NOT NULL")


def price_candidates(model: DataFrame, costs: DataFrame) -> DataFrame:
    """Return observed and modeled prices with their expected sales. Profit is set only for observed prices."""
    candidates = derive_columns(
        curves.explode_candidates(with_product_costs(model, costs)),
        daily_profit=safe_divide(
            profit_before_ads("c.source.units", "c.source.revenue"),
            "c.source.days_seen",
        ),
    )
    return candidates.selectExpr(
        *PRODUCT_HEADER_COLUMNS,
        "c.type AS candidate_type",
        "c.price AS candidate_price",
        "c.units AS expected_daily_units",
        "c.revenue AS expected_daily_revenue",
        "daily_profit AS expected_daily_profit",
        f"{CANDIDATE_UNITS} AS expected_units_60d",
        f"{CANDIDATE_REVENUE} AS expected_revenue_60d",
        "daily_profit * window_days AS expected_profit_60d",
        "modeling_price_points",
        "modeled_candidate_count",
        "demand_slope",
        "demand_intercept",
        "min_modeling_price",
        "max_modeling_price",
        "price_step",
        "c.source.price AS source_observed_price",
    )


def best_revenue_price(model: DataFrame) -> DataFrame:
    """Return the candidate with the highest expected revenue for each modeled product."""
    return curves.select_modeled_products(model, *BEST_REVENUE_COLUMNS, *_CURVE_COLUMNS)


def revenue_opportunities(model: DataFrame, costs: DataFrame) -> DataFrame:
    """Return each qualified product's expected revenue uplift from repricing, with supporting evidence."""
    return with_gross_profit(model, costs).selectExpr(
        *PRODUCT_HEADER_COLUMNS,
        "days_with_data",
        "units_sold",
        "current_revenue_60d",
        "profit AS current_profit_60d",
        "raw_unique_prices",
        "effective_price_points",
        "modeling_price_points",
        "pricing_activity_score",
        "pricing_activity_label",
        "modeling_points_score",
        "days_score",
        "volume_score",
        "pricing_evidence_score",
        "pricing_evidence_label",
        "benchmark_confidence",
        *BEST_REVENUE_COLUMNS,
        *_CURVE_COLUMNS,
        "revenue_opportunity_method",
        "raw_revenue_opportunity_60d",
        "revenue_opportunity_60d",
        "revenue_opportunity_status",
    )


def opportunity_breakdown(model: DataFrame) -> DataFrame:
    """Split each modeled uplift into a price effect and an availability effect (assuming sales on every day).

    The two effects sum to the uplift before it is floored at 0. ``extrapolated`` and ``rising_demand``
    flag recommendations that may be unreliable.
    """
    full_window_revenue = "double(revenue) * window_days / days_with_data"
    return curves.select_modeled_products(
        model,
        "days_with_data",
        "current_revenue_60d",
        "revenue_opportunity_60d",
        f"{full_window_revenue} - double(revenue) AS availability_effect",
        f"best_modeled_revenue_60d - {full_window_revenue} AS price_effect",
        "best_revenue_price NOT BETWEEN min_modeling_price AND max_modeling_price AS extrapolated",
        f"demand_slope > {TOLERANCE} AS rising_demand",
    )
