"""Combine gross sales with ad metrics.

Unlike the pricing metrics, these include cancelled lines, and their window ends at the storefront's
latest sale or ad report, even if it is future-dated.
"""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import money, all_not_null, rounded_quotient
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by, sums
from priceloom.functions.keys import PRODUCT_KEY, STOREFRONT_KEY
from priceloom.operators.orders import IS_COMPLETE
from priceloom.operators.windows import trailing_windows, filter_to_windows
from priceloom.policy import WINDOW_DAYS

IS_COUNTED_SALE = f"({IS_COMPLETE} AND order_date IS NOT NULL)"
IS_COUNTED_AD = f"(user_id <> '' AND {all_not_null('sku', 'report_date')})"

_STRING_COLUMNS = (
    "seller_connection_id",
    "marketplace_id",
    "currency_code",
    "sales_asin",
    "ads_asin",
)
_MONEY_COLUMNS = ("revenue", "ads_spend", "ads_sales_revenue")
_MEASURES = (
    "units_sold",
    "revenue",
    "ads_impressions",
    "ads_clicks",
    "ads_spend",
    "ads_units",
    "ads_sales_revenue",
)


def _sum_measure(measure: str) -> str:
    sum_expr = f"coalesce(sum({measure}), 0)"
    return money(sum_expr) if measure in _MONEY_COLUMNS else sum_expr


def activity(order_lines: DataFrame, ad_reports: DataFrame) -> DataFrame:
    """Union order lines and ad reports into a common schema. Either may be a streaming DataFrame."""
    # Rows with a null in the storefront key must not match the other source, so add the source to their grouping key.
    has_storefront_key = all_not_null(*STOREFRONT_KEY)
    sales = order_lines.where(IS_COUNTED_SALE).selectExpr(
        *PRODUCT_KEY,
        "order_date AS report_date",
        f"if({has_storefront_key}, NULL, 'sales') AS lone_side",
        "seller_connection_id",
        "marketplace_id",
        "currency_code",
        "asin AS sales_asin",
        "quantity AS units_sold",
        "price * quantity AS revenue",
    )
    ads = ad_reports.where(IS_COUNTED_AD).selectExpr(
        *PRODUCT_KEY,
        "report_date",
        f"if({has_storefront_key}, NULL, 'ads') AS lone_side",
        "seller_connection_id",
        "asin AS ads_asin",
        "impressions AS ads_impressions",
        "clicks AS ads_clicks",
        "ads_spend",
        "ads_units",
        "ads_sales_revenue",
    )
    return union_by_name([sales, ads])


def daily_activity(activity_df: DataFrame) -> DataFrame:
    """Aggregate :func:`activity` per product, connection and day; the result can be re-aggregated.

    Grouping the union replaces a full outer join. ``max`` on strings requires a sort-based aggregation,
    so rows with identical string values are pre-aggregated first. Each product's days are adjacent in the
    output, so the string columns compress well in later shuffles and files.
    """
    pre_aggregated = aggregate_by(
        activity_df,
        ("report_date", *PRODUCT_KEY, "lone_side", *_STRING_COLUMNS),
        **sums(*_MEASURES),
    )
    return aggregate_by(
        derive_columns(
            pre_aggregated, connection="coalesce(seller_connection_id, '')"
        ).repartition(*PRODUCT_KEY),
        (*PRODUCT_KEY, "report_date", "connection", "lone_side"),
        **{name: f"max({name})" for name in _STRING_COLUMNS},
        **{measure: _sum_measure(measure) for measure in _MEASURES},
    ).drop("connection")


def daily_sales_ads_fact(daily_activity_df: DataFrame) -> DataFrame:
    """Project :func:`daily_activity` to the fact table schema, covering days with sales, ads or both."""
    return daily_activity_df.selectExpr(
        "user_id",
        "seller_connection_id",
        "marketplace",
        "marketplace_id",
        "sku",
        "coalesce(sales_asin, ads_asin) AS asin",
        "report_date",
        "currency_code",
        *_MEASURES,
    )


def sku_ad_contribution(activity_df: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute revenue net of ad spend per product and connection over the trailing ``windows`` of :func:`activity`."""
    measures = ("revenue", "units_sold", "ads_spend", "ads_units", "ads_sales_revenue")
    fact = daily_sales_ads_fact(daily_activity(activity_df))
    totals = aggregate_by(
        filter_to_windows(fact, windows, "report_date"),
        ("user_id", "seller_connection_id", "marketplace", "sku"),
        asin="max(asin)",
        currency_code="max(currency_code)",
        **{measure: _sum_measure(measure) for measure in measures},
    )
    return derive_columns(
        totals,
        contribution_after_ads=money("revenue - ads_spend"),
        tacos=rounded_quotient("ads_spend", "greatest(revenue, 0)", places=4),
        acos=rounded_quotient("ads_spend", "greatest(ads_sales_revenue, 0)", places=4),
    )


def product_actuals(
    compact_ledger: DataFrame, ad_reports: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute gross units, revenue and spend per product as in :func:`sku_ad_contribution`, without descriptive columns."""
    ads = ad_reports.where(IS_COUNTED_AD).selectExpr(
        *PRODUCT_KEY, "report_date AS order_date", "ads_spend"
    )
    sales_and_ads = union_by_name([compact_ledger, ads])
    return aggregate_by(
        filter_to_windows(
            sales_and_ads, trailing_windows(sales_and_ads, days=window_days)
        ),
        PRODUCT_KEY,
        gross_units=_sum_measure("units"),
        gross_revenue=money(_sum_measure("price * units")),
        gross_ads_spend=_sum_measure("ads_spend"),
    )
