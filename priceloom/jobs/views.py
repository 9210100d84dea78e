"""Expose the analytics reports as temporary views for SQL users."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import Analytics, SharedAnalytics
from priceloom.functions.frames import union_by_name, aggregate_by
from priceloom.storage.scratch import Scratch, ScratchSpace, frugally

# Each view is named after its report method.
VIEWS = (
    Analytics.order_economics,
    Analytics.daily_ads,
    Analytics.daily_sales_ads_fact,
    Analytics.sku_ad_contribution,
    Analytics.orders_with_ads,
    Analytics.daily_sku_performance,
    Analytics.lifetime_price_points,
    Analytics.marketplace_metrics,
    Analytics.sku_price_points,
    Analytics.sku_pricing_scores,
    Analytics.price_candidates,
    Analytics.revenue_opportunities,
    Analytics.profit_opportunities,
    Analytics.product_opportunities,
    Analytics.dashboard_summary,
    Analytics.day_price_sales,
    Analytics.allocate_ads,
    Analytics.price_insights,
    Analytics.workspace_candidates,
    Analytics.workspace_summary,
    Analytics.ad_signals,
    Analytics.ad_opportunities,
)


def publish(analytics: Analytics) -> None:
    """Register every report as a session-scoped temporary view, replacing any existing view of the same name."""
    for report in VIEWS:
        report(analytics).createOrReplaceTempView(report.__name__)


def publish_and_count(spark: SparkSession, analytics: Analytics) -> DataFrame:
    """:func:`publish` the reports and return their row counts from :func:`count_view_rows`.

    During counting, the views share materialized intermediate results instead of each recomputing them from the
    order lines. Afterwards they are re-registered to read directly from their inputs.
    """
    try:
        with frugally(spark), Scratch(spark) as scratch:
            publish(SharedAnalytics.of(analytics.keeping(scratch.keep)))
            return count_view_rows(spark)
    finally:
        publish(analytics)


def count_view_rows(spark: SparkSession) -> DataFrame:
    """Return the row count and distinct seller count of each published view, with zeros for empty views.

    Views are counted eagerly and sequentially, so only one view's shuffle files are on disk at a time.
    """
    scratch_space = ScratchSpace(spark)
    return union_by_name(
        scratch_space.keep(_count_view(spark, report.__name__)) for report in VIEWS
    )


def _count_view(spark: SparkSession, name: str) -> DataFrame:
    seller_counts = aggregate_by(spark.table(name), ["user_id"], n="count(*)")
    return seller_counts.selectExpr(
        f"'{name}' AS view_name",
        "coalesce(sum(n), 0) AS row_count",
        "count(user_id) AS users",
    )
