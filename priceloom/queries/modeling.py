"""Queries for the models that validate, refine or extend the linear demand curves."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import Analytics
from priceloom.functions.calendar import month_ends
from priceloom.functions.formulas import day
from priceloom.functions.keys import PRODUCT_KEY
from priceloom.models import cogs, demand, elasticity, families, forecast, trials
from priceloom.operators import ledger, windows
from priceloom.operators.costs import with_product_costs
from priceloom.plans.recommendations import items_with_guardrails
from priceloom.queries.context import TODAY, load_numeric_analytics, read
from priceloom.sources.schemas import EXPERIMENTS, ITEMS, PLANS, RECOMMENDATIONS


def _estimate_elasticities(pipeline: Analytics) -> DataFrame:
    return elasticity.product_elasticities(
        windows.filter_to_windows(
            ledger.main_prices(pipeline.recent_sales), pipeline.windows
        )
    )


def demand_slope_confidence(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate the confidence that each demand curve has a negative slope by resampling its daily sales."""
    pipeline = load_numeric_analytics(spark, data_dir, today).recent
    return demand.demand_slope_confidence(
        pipeline.revenue_model, pipeline.assessed_sales
    )


def robust_demand_curves(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Fit demand curves to daily sales that are robust to outliers such as bulk orders and spikes."""
    return demand.robust_demand_curves(
        load_numeric_analytics(spark, data_dir, today).assessed_sales
    )


def demand_curve_backtest(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Backtest last month's demand curves on this month's sales against a price-independent baseline."""
    pipeline, (cutoff,) = load_numeric_analytics(spark, data_dir, today), month_ends(
        today, 1
    )
    train_df = pipeline.tables["order_lines"].where(f"order_date <= {day(cutoff)}")
    train_pipeline = replace(
        pipeline, tables=pipeline.tables.replacing(order_lines=train_df), today=cutoff
    )
    test_df = ledger.main_prices(
        pipeline.past_sales.where(f"order_date > {day(cutoff)}")
    )
    return demand.demand_curve_backtest(train_pipeline.revenue_model, test_df)


def ad_adjusted_demand(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate the separate effects of price and ad spend on each product's daily units."""
    pipeline = load_numeric_analytics(spark, data_dir, today)
    return demand.ad_adjusted_demand(
        pipeline.selling_days, pipeline.tables["ad_reports"]
    )


def marketplace_elasticity(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate price elasticity per marketplace, controlling for product and day fixed effects."""
    return elasticity.marketplace_elasticity(
        load_numeric_analytics(spark, data_dir, today).selling_days
    )


def pooled_price_elasticity(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Pool elasticities across similar products and use them to estimate opportunities in place of the benchmark."""
    pipeline = load_numeric_analytics(spark, data_dir, today).recent
    return elasticity.pooled_price_elasticity(
        pipeline.revenue_model, _estimate_elasticities(pipeline)
    )


def next_price_experiments(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Select the most valuable price to test next for each active plan item, within its guardrails."""
    pipeline = load_numeric_analytics(spark, data_dir, today)
    tables = pipeline.tables
    recent_pipeline = pipeline.recent
    products_df = with_product_costs(
        recent_pipeline.products.select(*PRODUCT_KEY, "current_price", "units_sold"),
        pipeline.unit_costs,
    )
    items_df = items_with_guardrails(tables[PLANS], tables[ITEMS], products_df)
    history_dfs = (
        tables[RECOMMENDATIONS],
        tables[EXPERIMENTS],
        pipeline.sales,
        tables["ad_reports"],
    )
    return trials.next_price_experiments(
        items_df, _estimate_elasticities(recent_pipeline), *history_dfs, today
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return out-of-sample forecasts of daily units for the last two weeks alongside actual sales."""
    cutoff = today - timedelta(days=forecast.HORIZON_DAYS)
    return forecast.demand_forecast(
        load_numeric_analytics(spark, data_dir, today).sales, cutoff
    )


def estimate_missing_cogs(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate the cost of goods sold (COGS) for every product with sales from other products with known COGS."""
    pipeline = load_numeric_analytics(spark, data_dir, today)
    return cogs.estimate_missing_cogs(pipeline.window_sales, pipeline.unit_costs)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each storefront's SKUs into product families linked by shared catalog identifiers."""
    return families.product_families(read(spark, data_dir, "order_lines"))
