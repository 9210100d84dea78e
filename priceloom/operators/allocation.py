"""Allocate each product's daily ad metrics across the prices it sold at that day.

Only positive prices receive an allocation. Ad metrics are allocated in proportion to revenue, so
they stay unallocated on days without positive revenue.
"""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import over, divide_if_positive, safe_divide
from priceloom.functions.frames import (
    repartition_by_product,
    descriptor_aggregates,
    derive_columns,
    union_by_name,
    aggregate_by,
    sums,
)
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import (
    LISTING_COLUMNS,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    STOREFRONT_KEY,
)
from priceloom.operators.ads import AD_MEASURES, with_daily_ads
from priceloom.operators.costs import profit_before_ads, with_costs, with_product_costs
from priceloom.operators.ledger import REVENUE, daily_totals


def priced_days(window_sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per product, day and positive price, partitioned by product and day."""
    priced_sales = window_sales.where("price > 0").repartition(*PRODUCT_DAY_KEY)
    totals = aggregate_by(
        priced_sales,
        (*PRODUCT_DAY_KEY, "price"),
        **descriptor_aggregates(priced_sales),
        **sums("lines", "units"),
    )
    return derive_columns(totals, revenue=REVENUE)


def allocate(daily_sales: DataFrame, ad_reports: DataFrame) -> DataFrame:
    """Add the ``daily_`` ad totals and each price's ``_allocated`` share to the output of :func:`priced_days`."""
    with_day_revenue = derive_columns(
        daily_sales, day_revenue=f"sum(revenue) {over(PRODUCT_DAY_KEY)}"
    )
    return with_allocated_ads(with_daily_ads(with_day_revenue, ad_reports))


def charged_days(
    compact_sales: DataFrame, daily_ads: DataFrame, windows: DataFrame | None = None
) -> DataFrame:
    """Return one row per product, day and price (positive or not) with ``day_revenue`` and the ``daily_`` ad totals.

    Sales and ads are combined in one shuffle, which leaves them partitioned by product for downstream aggregations.
    If given, ``windows`` filters the dates. It is joined on the product key to avoid reshuffling the daily rows.
    """
    combined = repartition_by_product(union_by_name([compact_sales, daily_ads]))
    if windows is not None:
        product_windows = lookup_join(
            compact_sales.select(*PRODUCT_KEY).distinct(), windows, STOREFRONT_KEY
        )
        combined = combined.join(
            product_windows.hint("shuffle_hash"), list(PRODUCT_KEY)
        )
        combined = combined.where("order_date BETWEEN period_start AND period_end")
    totals = aggregate_by(
        combined,
        (*PRODUCT_DAY_KEY, "price"),
        **descriptor_aggregates(combined),
        **sums("lines", "units", *AD_MEASURES),
    )
    sales_with_ads = derive_columns(
        derive_columns(totals, revenue=REVENUE),
        day_revenue=f"sum(if(price > 0, revenue, NULL)) {over(PRODUCT_DAY_KEY)}",
        **{
            f"daily_{name}": f"coalesce(max({name}) {over(PRODUCT_DAY_KEY)}, 0)"
            for name in AD_MEASURES
        },
    )
    return sales_with_ads.where("price IS NOT NULL").drop(*AD_MEASURES)


def with_allocated_ads(daily_sales: DataFrame) -> DataFrame:
    """Add each price's ``_allocated`` share of the ``daily_`` ad totals."""
    return derive_columns(
        daily_sales,
        share=f"if(price > 0, {divide_if_positive('revenue', 'day_revenue')}, NULL)",
        **{
            f"{name}_allocated": f"coalesce(double(daily_{name}) * share, 0)"
            for name in AD_MEASURES
        },
    )


def day_price_sales(
    daily_sales: DataFrame, costs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return sales and profit before ads per product, day and price, plus any ``extra_columns``."""
    with_profit = derive_columns(
        with_costs(daily_sales, costs),
        profit_before_ads=profit_before_ads("units", "revenue"),
    )
    return with_profit.selectExpr(
        *LISTING_COLUMNS,
        "order_date",
        "price",
        "currency_code",
        "lines AS orders",
        "units",
        "revenue",
        "profit_before_ads",
        "has_complete_costs",
        *extra_columns,
    )


def allocate_ads(allocated_sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Return :func:`day_price_sales` with the ad metrics from :func:`allocate` and the profit after ad spend."""
    return day_price_sales(
        allocated_sales,
        costs,
        *(f"daily_{name}" for name in AD_MEASURES),
        *(f"{name}_allocated" for name in AD_MEASURES),
        "double(profit_before_ads) - ads_spend_allocated AS profit",
    )


def selling_days(sales: DataFrame) -> DataFrame:
    """Aggregate units and revenue at positive prices per product and day."""
    return daily_totals(sales.where("price > 0"), **descriptor_aggregates(sales))


def daily_dynamics(
    daily_sales: DataFrame, ad_reports: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute revenue, profit, ad spend and average price for each row of :func:`selling_days`.

    A day's allocation shares sum to one, so the full spend is applied without splitting it by price.
    """
    return _compute_dynamics(with_costs(with_daily_ads(daily_sales, ad_reports), costs))


def daily_dynamics_with_ads(sales_with_ads: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute :func:`daily_dynamics` from the output of :func:`charged_days`, which already includes ad metrics."""
    priced_sales = repartition_by_product(sales_with_ads.where("price > 0"))
    daily_sales = daily_totals(
        priced_sales,
        **descriptor_aggregates(priced_sales),
        daily_ads_spend="max(daily_ads_spend)",
    )
    return _compute_dynamics(with_product_costs(daily_sales, costs))


def _compute_dynamics(sales_with_costs: DataFrame) -> DataFrame:
    return derive_columns(
        sales_with_costs, spend="if(revenue > 0, daily_ads_spend, 0)"
    ).selectExpr(
        *PRODUCT_DAY_KEY,
        "currency_code",
        "revenue",
        f"double({profit_before_ads('units', 'revenue')} - spend) AS profit",
        "double(spend) AS ads_spend",
        f"coalesce({safe_divide('revenue', 'units')}, 0) AS price",
    )
