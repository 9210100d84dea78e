"""Ad report aggregations. Reports have no primary key, so every row is counted, including duplicates."""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import day_bitmask, money, all_not_null
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.keys import PRODUCT_KEY, PRODUCT_DAY_KEY, STOREFRONT_KEY
from priceloom.operators.windows import trailing_windows, filter_to_windows
from priceloom.policy import WINDOW_DAYS

AD_MEASURES = ("ads_spend", "impressions", "clicks", "ads_units", "ads_sales_revenue")
WINDOW_TOTALS = {
    "impressions_60d": "impressions",
    "clicks_60d": "clicks",
    "ads_spend_60d": "ads_spend",
    "ads_units_60d": "ads_units",
    "ads_sales_60d": "ads_sales_revenue",
}

_TOTALS = {
    "ads_spend": money("sum(ads_spend)"),
    "impressions": "sum(impressions)",
    "clicks": "sum(clicks)",
    "ads_units": "sum(ads_units)",
    "ads_sales_revenue": money("sum(ads_sales_revenue)"),
}


def daily_ads(ad_reports: DataFrame) -> DataFrame:
    """Aggregate ad metrics by product, connection and day, filling nulls with 0."""
    totals = aggregate_by(
        ad_reports.where(all_not_null(*PRODUCT_KEY, "report_date")),
        ("report_date", *PRODUCT_KEY, "seller_connection_id"),
        asin="max(asin)",
        **{name: f"coalesce({agg_expr}, 0)" for name, agg_expr in _TOTALS.items()},
    )
    return totals.selectExpr(
        "user_id",
        "seller_connection_id",
        "marketplace",
        "sku",
        "asin",
        "report_date AS order_date",
        *AD_MEASURES,
    )


def aggregate_daily_reports(ad_reports: DataFrame) -> DataFrame:
    """Aggregate reports to one row per product and date across connections. Brand campaigns keep their null SKU."""
    valid_reports = ad_reports.where(all_not_null(*STOREFRONT_KEY, "report_date"))
    return aggregate_by(
        valid_reports, (*PRODUCT_KEY, "report_date"), asin="max(asin)", **_TOTALS
    )


def product_day_ads(ad_reports: DataFrame) -> DataFrame:
    """Return daily ad metrics with the same key as sales. Metrics missing from every report are null."""
    daily_reports = aggregate_daily_reports(ad_reports.where("sku IS NOT NULL"))
    return daily_reports.selectExpr(
        *PRODUCT_KEY, "report_date AS order_date", *AD_MEASURES
    )


def with_sales_keys(ad_reports: DataFrame) -> DataFrame:
    """Return the unaggregated rows of :func:`product_day_ads`, for callers that already aggregate by product and day."""
    valid_reports = ad_reports.where(all_not_null(*PRODUCT_KEY, "report_date"))
    return valid_reports.selectExpr(
        *PRODUCT_KEY, "report_date AS order_date", *AD_MEASURES
    )


def with_daily_ads(df: DataFrame, ad_reports: DataFrame) -> DataFrame:
    """Add the ``daily_`` ad metrics, defaulting to 0, to a DataFrame partitioned by product and day."""
    # Both sides are already co-partitioned, so a sort-merge join needs no shuffle.
    joined = df.join(
        product_day_ads(ad_reports).hint("merge"), list(PRODUCT_DAY_KEY), "left"
    )
    return derive_columns(
        joined, **{f"daily_{name}": f"coalesce({name}, 0)" for name in AD_MEASURES}
    ).drop(*AD_MEASURES)


def report_windows(ad_reports: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Return the trailing window ending at each storefront's latest report date."""
    return trailing_windows(ad_reports, "report_date", days=days)


def reports_in_windows(ad_reports: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the rows of :func:`aggregate_daily_reports` that fall within the :func:`report_windows`."""
    return filter_to_windows(
        aggregate_daily_reports(ad_reports), windows, "report_date"
    )


def trailing_ads(ad_reports: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate each product's ad metrics over its storefront's latest 60 days of reports."""
    return aggregate_by(
        filter_to_windows(ad_reports.where("sku IS NOT NULL"), windows, "report_date"),
        PRODUCT_KEY,
        asin="max(asin)",
        ads_days=f"bigint(bit_count(bit_or({day_bitmask('report_date')})))",
        **{name: _TOTALS[measure] for name, measure in WINDOW_TOTALS.items()},
    )
