"""Product workspace queries, with ad spend allocated to price points."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.operators import workspace
from priceloom.queries.context import TODAY, analytics, load_numeric_analytics


def day_price_sales(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Aggregate recent sales by product, day and price."""
    return analytics(spark, data_dir, today).day_price_sales()


def allocate_ads(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Allocate daily ad metrics to the sales at each price in proportion to revenue."""
    return analytics(spark, data_dir, today).allocate_ads()


def daily_dynamics(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the daily time series for each product's chart on demand."""
    return (
        analytics(spark, data_dir, today).describing("currency_code").daily_dynamics()
    )


def price_insights(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return demand, profit after ads, ad efficiency and confidence for each recent price point."""
    return workspace.price_insights(analytics(spark, data_dir, today).measured_prices)


def price_ranks(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Compute price insights on demand, ranked within each product by daily profit and revenue."""
    return analytics(spark, data_dir, today).price_insights()


def response_curves(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Fit linear regressions of daily units, profit and ad spend on price for each product."""
    return workspace.response_curves(
        load_numeric_analytics(spark, data_dir, today).response_model
    )


def workspace_candidates(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return observed and untested candidate prices with their expected daily units, revenue, spend and profit."""
    return analytics(spark, data_dir, today).workspace_candidates()


def current_price(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the latest selling price for each product."""
    return load_numeric_analytics(spark, data_dir, today).current_prices


def workspace_best_prices(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Select each modeled product's optimal price for daily revenue and for daily profit after ads."""
    return workspace.workspace_best_prices(
        load_numeric_analytics(spark, data_dir, today).response_model
    )


def workspace_summary(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute each product's totals, optimal prices and opportunities on demand."""
    return analytics(spark, data_dir, today, store_dir).workspace_summary()


def best_price_agreement(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Check whether the dashboard and workspace models agree on the direction of each product's price change."""
    pipeline = load_numeric_analytics(spark, data_dir, today).recent
    return workspace.best_price_agreement(
        pipeline.response_model, pipeline.profit_model
    )
