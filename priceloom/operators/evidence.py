"""How much a product's sales say about its price: steady price points, scores and qualification.

:func:`price_points` and :func:`scored_products` do the work; the other functions are reports on them.
"""

from pyspark.sql import DataFrame

from priceloom.functions.curves import collect_points
from priceloom.functions.formulas import (
    day_bitmask,
    demand_confidence,
    fine_money,
    is_demand_stable,
    threshold_case,
    money,
    over,
    safe_divide,
    sample_stddev,
    square,
)
from priceloom.functions.frames import (
    descriptor_aggregates,
    derive_columns,
    aggregate_by,
    sums,
)
from priceloom.functions.keys import (
    PRODUCT_KEY,
    PRODUCT_HEADER_COLUMNS,
    STOREFRONT_KEY,
    STOREFRONT_HEADER_COLUMNS,
)
from priceloom.operators.costs import profit_before_ads, with_costs, with_product_costs
from priceloom.operators.ledger import REVENUE, TOTAL_REVENUE
from priceloom.policy import DEFAULT_POLICY, Policy

# Scores and labels by the number of effective prices.
_ACTIVITY_LABELS = {2: "Low", 3: "Medium", 4: "High", 5: "Very High"}
# Scores by the number of modeling prices, and the percentage of a benchmark estimate to believe.
_PRICE_POINT_SCORES = {2: 40, 3: 70, 4: 90, 5: 100}
_BENCHMARK_CONFIDENCE = {2: 70, 3: 85, 4: 100}
# Labels by the evidence score.
_EVIDENCE_LABELS = {40: "Low", 60: "Medium", 80: "High"}
_FULL_SCORE_VOLUME = 300

# The evidence score weighs points, days and volume 3:1:1. Counted in fifteenths it is a whole number.
EVIDENCE_PARTS = 15

DEMAND_MOMENTS = ("days_seen", "units", "unit_squares")

# The aggregate from one row per price to the highest price of the last selling day.
CURRENT_PRICE = "max_by(price, if(price > 0, struct(last_sale_date, price), NULL))"


def aggregate_price_variants(days: DataFrame, **more: str) -> DataFrame:
    """Sum one row per product, day and price over its days. The formulas in ``more`` are summed as well.

    Descriptors are part of the key while the rows are many, which keeps this a hash aggregation.
    """
    terms = {
        "lines": "lines",
        "units": "units",
        "unit_squares": square("units"),
        "days_seen": "1",
    } | more
    return aggregate_by(
        days,
        (*PRODUCT_KEY, "price", *descriptor_aggregates(days)),
        **{name: f"sum({term})" for name, term in terms.items()},
        day_bits=f"bit_or({day_bitmask('order_date')})",
        last_sale_date="max(order_date)",
    )


def aggregate_demand_by_price(variants: DataFrame, *more: str) -> DataFrame:
    """Reduce :func:`price_variants` and their ``more`` sums to a row per product and price, partitioned by product."""
    prices = aggregate_by(
        variants.repartition(*PRODUCT_KEY),
        (*PRODUCT_KEY, "price"),
        **descriptor_aggregates(variants),
        **sums("lines", *DEMAND_MOMENTS, *more),
        day_bits="bit_or(day_bits)",
        last_sale_date="max(last_sale_date)",
    )
    return with_daily_means(prices)


def with_daily_means(prices: DataFrame) -> DataFrame:
    """Add each price's revenue, and its units and revenue per selling day."""
    means = {
        "daily_units": safe_divide("units", "days_seen"),
        "daily_revenue": safe_divide(REVENUE, "days_seen"),
    }
    return derive_columns(prices, revenue=REVENUE, **means)


def is_effective(policy: Policy) -> str:
    """Whether a price is positive and sold steadily."""
    return f"(price > 0 AND {is_demand_stable(*DEMAND_MOMENTS, policy.dashboard_effective)})"


def has_min_unit_share(policy: Policy) -> str:
    """Whether a price sold enough of its product's ``priced_units`` to be modeled, if it is effective."""
    return f"(priced_units > 0 AND units >= {policy.dashboard_modeling_share} * priced_units)"


def modeling_points(prices: DataFrame) -> str:
    """The aggregate for the ``points`` that the dashboard fits a curve to."""
    return collect_points(
        prices, "days_seen", "units", "revenue", "daily_units", "daily_revenue"
    )


def price_points(window_sales: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per product and price, flagged as effective and as fit for modeling.

    Prices of zero or less stay, unflagged, because they count toward the product's totals.
    """
    # One shuffle serves days and prices. A compacted window has little more than 60 entries per price.
    price = ("price", *PRODUCT_KEY)
    entries = window_sales.repartition(*price)
    days = aggregate_by(
        entries,
        (*price, "order_date"),
        **descriptor_aggregates(entries),
        **sums("lines", "units"),
    )
    return daily_price_points(days, policy)


def daily_price_points(days: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The :func:`price_points` of sales that have one row per product, day and price."""
    return flag_price_points(
        aggregate_demand_by_price(aggregate_price_variants(days)), policy
    )


def flag_price_points(demand: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The :func:`price_points` of a :func:`demand_at_prices`."""
    shared = derive_columns(
        demand,
        priced_units=f"nullif(sum(if(price > 0, units, 0)) {over(PRODUCT_KEY)}, 0)",
        priced_revenue=f"sum(if(price > 0, revenue, 0)) {over(PRODUCT_KEY)}",
    )
    return derive_columns(
        shared,
        is_effective_price_point=is_effective(policy),
        is_modeling_price_point=f"is_effective_price_point AND {has_min_unit_share(policy)}",
    )


def score_products(prices: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per product of :func:`price_points`, with its totals, scores and modeling ``points``.

    A modeling price needs a twentieth of the product's units, which keeps ``points`` short.
    """
    products = aggregate_by(
        prices,
        PRODUCT_KEY,
        **descriptor_aggregates(prices),
        order_lines="sum(lines)",
        day_bits="bit_or(day_bits)",
        units_sold="sum(units)",
        revenue=money("sum(revenue)"),
        current_price=CURRENT_PRICE,
        raw_unique_prices="count_if(price > 0)",
        min_price="min(if(price > 0, price, NULL))",
        max_price="max(if(price > 0, price, NULL))",
        effective_price_points="count_if(is_effective_price_point)",
        modeling_price_points="count_if(is_modeling_price_point)",
        points=modeling_points(prices),
    )
    return derive_columns(
        derive_columns(products, days_with_data="bigint(bit_count(day_bits))"),
        avg_unit_price=safe_divide("revenue", "units_sold"),
        pricing_activity_score="int(least(5, greatest(1, effective_price_points)))",
        pricing_activity_label=threshold_case(
            "effective_price_points", _ACTIVITY_LABELS, "Very Low"
        ),
        modeling_points_score=threshold_case(
            "modeling_price_points", _PRICE_POINT_SCORES, 0
        ),
        window_days=str(policy.window_days),
        days_score=f"100D * days_with_data / {policy.window_days}",
        volume_score=f"100D * least(units_sold, {_FULL_SCORE_VOLUME}) / {_FULL_SCORE_VOLUME}",
        evidence_parts=f"9 * modeling_points_score + 5 * days_with_data + least(units_sold, {_FULL_SCORE_VOLUME})",
        pricing_evidence_score=f"evidence_parts / {EVIDENCE_PARTS}",
        pricing_evidence_label=threshold_case(
            f"evidence_parts DIV {EVIDENCE_PARTS}", _EVIDENCE_LABELS, "Insufficient"
        ),
        benchmark_confidence=f"{threshold_case('modeling_price_points', _BENCHMARK_CONFIDENCE, 50)} / 100",
        qualified=policy.qualifies("days_with_data", "units_sold"),
    )


def _price_report(prices: DataFrame, costs: DataFrame, *extra: str) -> DataFrame:
    priced = with_product_costs(prices.where("price > 0"), costs)
    return derive_columns(
        priced, profit=profit_before_ads("units", "revenue")
    ).selectExpr(
        *PRODUCT_HEADER_COLUMNS,
        "price",
        "days_seen",
        "units AS units_at_price",
        "revenue AS revenue_at_price",
        "profit AS profit_at_price",
        "daily_units AS avg_daily_units_at_price",
        "daily_revenue AS avg_daily_revenue_at_price",
        f"{safe_divide('profit', 'days_seen')} AS avg_daily_profit_at_price",
        f"{sample_stddev(*DEMAND_MOMENTS)} AS stddev_daily_units_at_price",
        f"{safe_divide('units', 'priced_units')} AS units_share",
        f"{safe_divide('revenue', 'priced_revenue')} AS revenue_share",
        f"{safe_divide('revenue', 'units')} AS avg_unit_price_at_price",
        *extra,
    )


def price_point_stats(prices: DataFrame, costs: DataFrame) -> DataFrame:
    """Daily demand, its spread and its share at each positive price. Means cover selling days only."""
    return _price_report(prices, costs)


def sku_price_points(prices: DataFrame, costs: DataFrame, *extra: str) -> DataFrame:
    """:func:`price_point_stats` with each price's confidence and flags, and any ``extra`` columns."""
    confidence = f"{demand_confidence(*DEMAND_MOMENTS)} AS confidence_per_price"
    return _price_report(
        prices,
        costs,
        confidence,
        "is_effective_price_point",
        "is_modeling_price_point",
        *extra,
    )


def with_gross_profit(products: DataFrame, costs: DataFrame) -> DataFrame:
    """Add unit costs and the window's ``profit`` before ads to :func:`scored_products`."""
    return derive_columns(
        with_product_costs(products, costs),
        profit=profit_before_ads("units_sold", "revenue"),
    )


def sku_sales_metrics(products: DataFrame, costs: DataFrame, *extra: str) -> DataFrame:
    """Each product's sales, selling days and price range, with any ``extra`` columns."""
    return with_gross_profit(products, costs).selectExpr(
        *PRODUCT_HEADER_COLUMNS,
        "order_lines",
        "days_with_data",
        "units_sold",
        "revenue",
        "profit",
        "30D * units_sold / window_days AS units_per_30_days",
        "avg_unit_price",
        "raw_unique_prices",
        "min_price",
        "max_price",
        "has_complete_costs",
        *extra,
    )


def sku_pricing_scores(products: DataFrame, costs: DataFrame) -> DataFrame:
    """:func:`sku_sales_metrics` with repricing activity, strength of evidence and qualification."""
    return sku_sales_metrics(
        products,
        costs,
        "effective_price_points",
        "modeling_price_points",
        f"{safe_divide('100 * (max_price - min_price)', 'avg_unit_price')} AS price_range_pct",
        "pricing_activity_score",
        "pricing_activity_label",
        "modeling_points_score",
        "days_score",
        "volume_score",
        "pricing_evidence_score",
        "benchmark_confidence",
        "qualified",
        "pricing_evidence_label",
    )


def marketplace_metrics(
    window_sales: DataFrame, costs: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Each storefront's totals over its window, and whether that is enough trade to analyse."""
    listings = aggregate_by(
        window_sales,
        (*STOREFRONT_HEADER_COLUMNS, "sku"),
        first_day="min(order_date)",
        last_day="max(order_date)",
        day_bits=f"bit_or({day_bitmask('order_date')})",
        units="sum(units)",
        revenue=TOTAL_REVENUE,
    )
    storefronts = aggregate_by(
        with_costs(listings, costs),
        STOREFRONT_KEY,
        **descriptor_aggregates(listings),
        period_start_actual="min(first_day)",
        period_end_actual="max(last_day)",
        days_with_data="bigint(bit_count(bit_or(day_bits)))",
        units_sold="sum(units)",
        revenue=money("sum(revenue)"),
        profit=fine_money(f"sum({profit_before_ads('units', 'revenue')})"),
    )
    return storefronts.selectExpr(
        *STOREFRONT_HEADER_COLUMNS,
        "period_start_actual",
        "period_end_actual",
        "days_with_data",
        "units_sold",
        "revenue",
        "profit",
        f"{policy.qualifies('days_with_data', 'units_sold')} AS qualified_marketplace",
    )
