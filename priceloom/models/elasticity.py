"""Price elasticity of demand: the relative change in units sold per relative change in price."""

from pyspark.sql import DataFrame

from priceloom.functions import kernels
from priceloom.functions.formulas import over, safe_divide
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY, STOREFRONT_KEY
from priceloom.storage.scratch import materialize

# Default prior: revenue is independent of price, and elasticities have this variance across products.
_NEUTRAL_ELASTICITY = -1.0
_DEFAULT_PRIOR_VARIANCE = 0.25
_MIN_PRIOR_VARIANCE = 0.01
# Approximate coefficient of variation of daily demand in excess of Poisson noise.
_DAILY_DEMAND_VARIATION = 0.25
# Daily units are capped at this multiple of their geometric mean. Longer sales gaps are treated as stock-outs.
_OUTLIER_CAP = 4
_MAX_GAP_DAYS = 7
# Peer group keys from broadest to narrowest. Each group updates the previous estimate, weighted by its evidence.
_PEER_GROUPS = (("marketplace",), ("marketplace", "price_band"), STOREFRONT_KEY)
# The parent group's estimate has the weight of this many noise-free members of the child group.
_PARENT_GROUP_WEIGHT = 4
# Elasticities are only extrapolated up to this relative change from the current price.
_MAX_PRICE_CHANGE = 0.10


def marketplace_elasticity(daily_sales: DataFrame) -> DataFrame:
    """Regress log units on log price per marketplace, with product and date fixed effects.

    Demeaning within each product removes its fixed effect. The remaining normal equations have one
    unknown per date and are a sum over products, so tasks compute partial sums. Only that small
    system is solved in a single task, so the fit is exact and takes one pass over the data.
    """
    positive_sales = daily_sales.where("units > 0 AND revenue > 0")
    observation = f"struct(unix_date(order_date) AS day, ln({safe_divide('revenue', 'units')}) AS x, ln(units) AS y)"
    products = aggregate_by(
        positive_sales, PRODUCT_KEY, days=f"collect_list({observation})"
    )
    partial_sums = products.selectExpr(
        "marketplace", "days.day", "days.x", "days.y"
    ).mapInPandas(
        kernels.panel_moments,
        "marketplace string, term string, row long, col long, value double",
    )
    normal_equations = aggregate_by(
        partial_sums, ("marketplace", "term", "row", "col"), value="sum(value)"
    )
    return normal_equations.groupBy("marketplace").applyInPandas(
        kernels.solve_panel,
        "marketplace string, observations long, products long, elasticity double",
    )


def product_elasticities(main_prices: DataFrame) -> DataFrame:
    """Estimate each product's ``elasticity`` and its ``variance`` by empirical Bayes.

    A product's own estimate is shrunk towards its peer estimate, weighted by its precision.
    Products with no price variation fall back to the peer estimate.
    """
    products = materialize(_unpooled_elasticities(main_prices))
    weighted = derive_columns(
        lookup_join(products, _variance_components(products), ["marketplace"]),
        own_weight="coalesce(spread / (spread + noise / sxx), 0)",
        own_evidence="coalesce(own_weight * own_elasticity, 0)",
    )
    pooled = derive_columns(weighted, peer_elasticity=f"{_NEUTRAL_ELASTICITY}D")
    for group_key in _PEER_GROUPS:
        group_totals = aggregate_by(
            weighted, group_key, weight="sum(own_weight)", evidence="sum(own_evidence)"
        )
        pooled = derive_columns(
            lookup_join(pooled, group_totals, group_key),
            peer_elasticity=f"""(evidence - own_evidence + {_PARENT_GROUP_WEIGHT} * peer_elasticity)
                                / (weight - own_weight + {_PARENT_GROUP_WEIGHT})""",
        ).drop("weight", "evidence")
    return pooled.selectExpr(
        *PRODUCT_KEY,
        "observations",
        "own_elasticity",
        "peer_elasticity",
        "own_weight",
        "own_evidence + (1 - own_weight) * peer_elasticity AS elasticity",
        "(1 - own_weight) * spread AS variance",
    )


def _unpooled_elasticities(main_prices: DataFrame) -> DataFrame:
    """Return each product's slope of relative demand on log price, with the underlying sums of squares.

    Slow-moving products respond to price mostly by selling on fewer days, so each day with sales also covers
    half of the zero-sales days on either side. The sums are scaled to the variance of the product's daily units.
    """
    date_window = over(PRODUCT_KEY, "order_date")

    def gap_days_expr(offset_function: str) -> str:
        return f"least({_MAX_GAP_DAYS}, coalesce(abs(datediff(order_date, {offset_function}(order_date) {date_window})) - 1, 0))"

    daily_sales = main_prices.where("units > 0").selectExpr(
        *PRODUCT_KEY,
        "price",
        f"ln(double(price) / first(double(price)) {date_window}) AS x",
        f"least(units, {_OUTLIER_CAP} * exp(avg(ln(units)) {over(PRODUCT_KEY)})) AS sold",
        f"1 + ({gap_days_expr('lag')} + {gap_days_expr('lead')}) / 2 AS span",
    )
    daily_rate = "(sum(sold) / sum(span))"
    mean_x = "(sum(span * x) / sum(span))"
    dispersion = f"(1 + {_DAILY_DEMAND_VARIATION**2} * {daily_rate})"
    moments = aggregate_by(
        daily_sales,
        PRODUCT_KEY,
        observations="count(*)",
        price_band="floor(log2(max(price)))",
        sxx=f"nullif(sum(span * x * x) - sum(span * x) * {mean_x}, 0) * {daily_rate} / {dispersion}",
        sxy=f"(sum(sold * x) - sum(sold) * {mean_x}) / {dispersion}",
        syy=f"(sum(sold * sold / span) / {daily_rate} - sum(sold)) / {dispersion}",
    )
    return derive_columns(moments, own_elasticity="sxy / sxx")


def _variance_components(products: DataFrame) -> DataFrame:
    """Estimate each marketplace's residual variance (``noise``) and variance of true elasticities (``spread``).

    ``spread`` uses the method-of-moments estimator of DerSimonian and Laird (1986).
    """
    totals = aggregate_by(
        products,
        ["marketplace"],
        noise=safe_divide(
            "sum(syy - coalesce(own_elasticity * sxy, 0))",
            "sum(observations - 1) - count(sxx)",
        ),
        fits="count(sxx)",
        disagreement="sum(own_elasticity * sxy) - pow(sum(own_elasticity * sxx), 2) / sum(sxx)",
        leverage="sum(sxx) - sum(sxx * sxx) / sum(sxx)",
    )
    prior_variance = f"if(fits > 1, {safe_divide('disagreement - (fits - 1) * noise', 'leverage')}, NULL)"
    return totals.selectExpr(
        "marketplace",
        "if(noise < 0, 0, noise) AS noise",
        f"greatest({_MIN_PRIOR_VARIANCE}D, coalesce({prior_variance}, {_DEFAULT_PRIOR_VARIANCE}D)) AS spread",
    )


def pooled_price_elasticity(
    revenue_model: DataFrame, elasticities: DataFrame
) -> DataFrame:
    """Return each qualified product's elasticity, suggested price and revenue opportunity.

    For products without a demand curve, the gain at the suggested price replaces the flat benchmark,
    which is reported separately. Demand is assumed to be linear and non-increasing near the current price.
    """
    optimal_change = (
        f"if(elasticity < 0, -(1 + elasticity) / (2 * elasticity), {_MAX_PRICE_CHANGE})"
    )
    price_changes = derive_columns(
        revenue_model.join(elasticities, list(PRODUCT_KEY), "left"),
        move=f"if(elasticity IS NULL, 0, least({_MAX_PRICE_CHANGE}, greatest(-{_MAX_PRICE_CHANGE}, {optimal_change})))",
        gain="greatest(0D, greatest(current_revenue_60d, 0) * ((1 + move) * (1 + least(elasticity, 0) * move) - 1))",
    )
    return price_changes.selectExpr(
        *PRODUCT_KEY,
        "modeling_price_points",
        "coalesce(observations, 0) AS observations",
        "own_elasticity",
        "peer_elasticity",
        "own_weight",
        "elasticity",
        "sqrt(variance) AS elasticity_std_error",
        "current_price",
        "if(points IS NULL, CAST(current_price * (1 + move) AS DECIMAL(12, 2)), best_revenue_price) AS suggested_price",
        "current_revenue_60d",
        "if(points IS NULL, revenue_opportunity_60d, NULL) AS benchmark_opportunity_60d",
        "if(points IS NULL, gain, revenue_opportunity_60d) AS revenue_opportunity_60d",
        "if(points IS NULL, 'pooled_elasticity', revenue_opportunity_method) AS revenue_opportunity_method",
    )
