"""Advertising signals, opportunities and budgets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.models import budget
from priceloom.operators import dashboard
from priceloom.queries.context import (
    TODAY,
    analytics,
    load_numeric_analytics,
    open_store,
)
from priceloom.storage.scratch import materialize


def trailing_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ad totals over its storefront's latest 60 days of reports."""
    return analytics(spark, data_dir).trailing_ads


def ad_signals(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Classify each qualified product's advertising as absent, underfunded, inefficient, healthy or inconclusive."""
    return analytics(spark, data_dir, today).ad_signals()


def ad_opportunities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Estimate worthwhile incremental ad spend from a rebuilt product cache and live ad reports."""
    store = open_store(spark, data_dir, output_dir)
    layer = store.analytics(today).keeping(materialize)
    return layer.ad_opportunities(store.caches.rebuild("product_opportunities", layer))


def top_opportunities(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the ten highest-value pricing or advertising actions per storefront."""
    return dashboard.top_opportunities(
        load_numeric_analytics(spark, data_dir, today).ad_opportunities()
    )


def ad_budget_allocation(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Allocate each storefront's current ad budget to maximize sales."""
    return budget.ad_budget_allocation(
        load_numeric_analytics(spark, data_dir, today).ad_signals()
    )
