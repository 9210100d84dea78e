"""Source tables, order economics and daily facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.operators import bridge, market, orders, stock, timeline
from priceloom.queries.context import TODAY, analytics, load_numeric_analytics, read


def source_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order lines with their declared schema."""
    return read(spark, data_dir, "order_lines")


def source_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ad reports with their declared schema."""
    return read(spark, data_dir, "ad_reports")


def source_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all product cost rows with their declared schema."""
    return read(spark, data_dir, "product_costs")


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that count as sales: complete and not cancelled."""
    return orders.valid_orders(read(spark, data_dir, "order_lines"))


def unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit costs deduplicated to one row per product."""
    return analytics(spark, data_dir).unit_costs


def order_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, marketplace fees and profit before ads for each valid order line."""
    return analytics(spark, data_dir).order_economics()


def window_orders(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the valid order lines in each storefront's latest 60-day sales window."""
    layer = analytics(spark, data_dir, today)
    return orders.window_orders(
        layer.tables["order_lines"], layer.unit_costs, layer.windows
    )


def daily_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ad metrics by product, connection and day."""
    return analytics(spark, data_dir).daily_ads()


def daily_sales_ads_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine gross sales and ad metrics for every day on which a product had either."""
    return analytics(spark, data_dir).daily_sales_ads_fact()


def sku_ad_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's gross revenue minus ad spend over its latest 60 days."""
    return analytics(spark, data_dir).sku_ad_contribution()


def orders_with_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per raw order line, allocating daily ad spend to the product's highest-priced line."""
    return analytics(spark, data_dir).orders_with_ads()


def daily_sku_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit, margin and ad performance per product and day over the full history."""
    return analytics(spark, data_dir).daily_sku_performance()


def lifetime_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics for every historical price point of each product."""
    return analytics(spark, data_dir).lifetime_price_points()


def price_change_impact(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each product's constant-price periods and the impact of each price change on daily demand."""
    return timeline.price_change_impact(
        load_numeric_analytics(spark, data_dir, today).past_sales
    )


def rolling_product_metrics(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each product's rolling 60-day sales and changes in qualification status."""
    return timeline.rolling_product_metrics(
        load_numeric_analytics(spark, data_dir, today).past_sales
    )


def stockout_gaps(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each product's significant sales gaps, their cause and the revenue lost to stockouts."""
    layer = load_numeric_analytics(spark, data_dir, today)
    return stock.stockout_gaps(layer.past_sales, layer.tables["stock_levels"], today)


def profit_bridge(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Decompose each product's 60-day profit change into price, volume and ad spend effects."""
    layer = load_numeric_analytics(spark, data_dir, today)
    return bridge.profit_bridge(
        layer.past_sales, layer.tables["ad_reports"], layer.unit_costs, layer.windows
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate selling price percentiles per marketplace and month, across all sellers."""
    return market.approx_price_quantiles(read(spark, data_dir, "order_lines"))


def approx_active_products(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return approximate distinct counts of active sellers and products per marketplace over the trailing 60 days."""
    return market.approx_active_products(
        load_numeric_analytics(spark, data_dir, today).past_sales
    )
