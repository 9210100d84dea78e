"""Product page data, joined from the five serving tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from priceloom.functions.frames import aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY, STOREFRONT_KEY


def product_pages(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return each workspace product with its own and storefront opportunity, top-revenue price and last chart point."""
    price_summary = aggregate_by(
        read_table("price_insights"),
        PRODUCT_KEY,
        price_points="count(*)",
        top_revenue_price="max(price) FILTER (WHERE revenue_rank = 1)",
    )
    chart_summary = aggregate_by(
        read_table("daily_dynamics"),
        PRODUCT_KEY,
        chart_days="count(*)",
        last_date="max(order_date)",
        last_revenue="max_by(revenue, order_date)",
    )
    pages = read_table("workspace_summary").select(
        *PRODUCT_KEY, "current_price", "best_profit_price"
    )
    for section in (
        read_table("product_opportunities").select(
            *PRODUCT_KEY, "revenue_opportunity_60d"
        ),
        price_summary,
        chart_summary,
    ):
        pages = pages.join(section, list(PRODUCT_KEY), "left")
    storefront_opportunities = read_table("dashboard_summary").selectExpr(
        *STOREFRONT_KEY, "revenue_opportunity_60d AS overall"
    )
    return lookup_join(
        pages, storefront_opportunities, STOREFRONT_KEY, "left"
    ).selectExpr(
        *PRODUCT_KEY,
        "current_price",
        "best_profit_price",
        "revenue_opportunity_60d",
        "overall AS marketplace_opportunity_60d",
        "coalesce(price_points, 0) AS price_points",
        "top_revenue_price",
        "coalesce(chart_days, 0) AS chart_days",
        "last_date",
        "last_revenue",
    )
