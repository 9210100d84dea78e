"""Dashboard queries: pricing evidence, demand curves, and revenue and profit opportunities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import Analytics
from priceloom.models import portfolio
from priceloom.operators import costs, dashboard, evidence, profit, revenue
from priceloom.policy import Policy
from priceloom.queries.context import TODAY, analytics, load_numeric_analytics
from priceloom.sources.tables import Tables
from priceloom.storage.scratch import materialize


def marketplace_metrics(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each storefront's 60-day totals and whether it has enough sales to qualify for analysis."""
    return analytics(spark, data_dir, today).marketplace_metrics()


def price_point_stats(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the mean, dispersion and share of daily demand for each product and recent price."""
    pipeline = analytics(spark, data_dir, today)
    return evidence.price_point_stats(pipeline.price_points, pipeline.unit_costs)


def sku_price_points(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Identify each product's recent price points with sales stable enough to count as pricing evidence."""
    return analytics(spark, data_dir, today).sku_price_points()


def sku_sales_metrics(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each product's 60-day sales, selling days and price range."""
    pipeline = analytics(spark, data_dir, today)
    return evidence.sku_sales_metrics(pipeline.products, pipeline.unit_costs)


def sku_pricing_scores(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Score each product's repricing activity and evidence strength, and flag whether it qualifies."""
    return analytics(spark, data_dir, today).sku_pricing_scores()


def demand_curves(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Fit a linear demand curve for each qualified product with at least two modeling price points."""
    return revenue.demand_curves(
        load_numeric_analytics(spark, data_dir, today).revenue_model
    )


def candidate_price_grid(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Generate the grid of untested prices to evaluate on each demand curve."""
    return revenue.candidate_price_grid(
        load_numeric_analytics(spark, data_dir, today).revenue_model
    )


def price_candidates(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return observed and untested candidate prices with their expected units and revenue."""
    return analytics(spark, data_dir, today).price_candidates()


def best_revenue_price(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Select the candidate price that maximizes expected revenue for each modeled product."""
    return revenue.best_revenue_price(
        load_numeric_analytics(spark, data_dir, today).revenue_model
    )


def revenue_opportunities(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Estimate the revenue uplift from price optimization for each qualified product."""
    return analytics(spark, data_dir, today, store_dir).revenue_opportunities()


def current_profit_after_ads(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute each qualified product's 60-day profit net of costs, fees and ad spend."""
    return profit.current_profit_after_ads(
        load_numeric_analytics(spark, data_dir, today).profit_model
    )


def best_profit_price(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Select the candidate price that maximizes expected profit at current ad spend for each modeled product."""
    return profit.best_profit_price(
        load_numeric_analytics(spark, data_dir, today).profit_model
    )


def profit_opportunities(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Estimate the profit uplift from price optimization for each qualified product."""
    return analytics(spark, data_dir, today, store_dir).profit_opportunities()


def profit_opportunities_net_margin(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate profit opportunities, using the margin net of ad spend for unmodeled products."""
    pipeline = Analytics(
        Tables.in_folder(spark, data_dir),
        today,
        Policy(net_margin=True),
        keep=materialize,
    )
    return pipeline.profit_opportunities()


def product_opportunities(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the dashboard's product list on demand."""
    return analytics(spark, data_dir, today, store_dir).product_opportunities()


def marketplace_summary(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the dashboard summary for each storefront on demand."""
    return analytics(spark, data_dir, today, store_dir).dashboard_summary()


def cost_edit_impact(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate the impact of pending cost edits on profit, optimal price and profit opportunity."""
    pipeline = load_numeric_analytics(spark, data_dir, today)
    updated_costs_df = costs.apply_edits(
        pipeline.unit_costs, pipeline.tables["cost_edits"]
    )
    return profit.cost_edit_impact(pipeline.profit_model, updated_costs_df)


def missing_cost_worklist(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """List products with missing costs by priority, flagging cost rows that may be mistyped."""
    pipeline = load_numeric_analytics(spark, data_dir, today)
    return dashboard.missing_cost_worklist(pipeline.window_sales, pipeline.unit_costs)


def opportunity_breakdown(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Decompose each modeled revenue opportunity into the effects of price and of additional selling days."""
    return revenue.opportunity_breakdown(
        load_numeric_analytics(spark, data_dir, today).revenue_model
    )


def break_even_prices(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute each qualified product's break-even price and whether it currently breaks even."""
    return profit.break_even_prices(
        load_numeric_analytics(spark, data_dir, today).profit_model
    )


def portfolio_prices(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Jointly optimize each storefront's prices to maximize profit without reducing its revenue."""
    return portfolio.portfolio_prices(
        analytics(spark, data_dir, today, store_dir).describing().profit_model
    )
