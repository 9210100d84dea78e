"""Order line validation and per-line revenue and profit."""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import money, all_not_null
from priceloom.functions.frames import derive_columns
from priceloom.functions.keys import (
    LISTING_COLUMNS,
    PRODUCT_HEADER_COLUMNS,
    STOREFRONT_KEY,
)
from priceloom.operators.costs import (
    COST_COLUMNS,
    marketplace_fee,
    profit_before_ads,
    with_costs,
)
from priceloom.operators.windows import filter_to_windows

IS_COMPLETE = all_not_null("sku", "price", "quantity")
HAS_STOREFRONT_AND_DATE = all_not_null(*STOREFRONT_KEY, "order_date")
# Statuses are free text, with many spellings of "cancelled".
IS_CANCELLED = "coalesce(order_status RLIKE '(?i)cancel', false)"
IS_VALID = f"({IS_COMPLETE} AND NOT {IS_CANCELLED})"


def valid_orders(order_lines: DataFrame) -> DataFrame:
    """Filter to lines that are complete and not cancelled. Free items and returns are kept."""
    return order_lines.where(IS_VALID)


def order_economics(order_lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute revenue, marketplace fee and profit before ads for every valid line."""
    return line_economics(with_costs(valid_orders(order_lines), costs))


def line_economics(lines_with_costs: DataFrame) -> DataFrame:
    """Compute :func:`order_economics` for valid lines that are already joined to their costs."""
    return derive_columns(
        lines_with_costs, revenue=money("price * quantity")
    ).selectExpr(
        "id",
        *LISTING_COLUMNS,
        "order_date",
        "price",
        "quantity",
        "currency_code",
        "revenue",
        *COST_COLUMNS,
        f"{marketplace_fee('revenue')} AS amazon_fee",
        f"{profit_before_ads('quantity', 'revenue')} AS profit_before_ads",
        "has_complete_costs",
    )


def window_orders(
    order_lines: DataFrame, costs: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the valid lines within their storefront's window, with revenue and profit before ads."""
    lines = with_costs(filter_to_windows(valid_orders(order_lines), windows), costs)
    return derive_columns(lines, revenue=money("price * quantity")).selectExpr(
        "id",
        *PRODUCT_HEADER_COLUMNS,
        "order_date",
        "price",
        "quantity",
        "revenue",
        f"{profit_before_ads('quantity', 'revenue')} AS profit_before_ads",
        "has_complete_costs",
        "period_start",
        "period_end",
    )
