"""Order and ad ledger loads, and the reports built on them. Reuse ``output_dir`` to load incrementally."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.jobs.bucketed_orders import BucketedOrders
from priceloom.operators.costs import unit_costs
from priceloom.queries.context import TODAY, open_store
from priceloom.storage.scratch import materialize


def load_order_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Load daily imports into the order ledger and return a log of each load's effect on each storefront's window."""
    store = open_store(spark, data_dir, output_dir)
    return store.orders.load(store.inputs["order_lines"], today)


def ledger_window_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Load the ledger and return each storefront's last 60 days of valid lines without scanning older history."""
    store = open_store(spark, data_dir, output_dir)
    store.orders.load(store.inputs["order_lines"], today)
    return store.orders.window_orders(unit_costs(store.costs.costs()))


def rebuild_from_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Load the ledger, rebuild the five serving tables from its open order lines, and summarize each table."""
    store = open_store(spark, data_dir, output_dir)
    store.orders.load(store.inputs["order_lines"], today)
    store.caches.rebuild_all(store.analytics(today))
    return store.caches.contents()


def load_ad_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Load the order and ad ledgers, overwriting restated days, and return an ad summary per storefront."""
    store = open_store(spark, data_dir, output_dir)
    store.load_ledgers(today)
    return store.ads.contents()


def ledger_trailing_ads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Load both ledgers and return trailing 60-day ad totals per product without scanning older reports."""
    store = open_store(spark, data_dir, output_dir)
    store.load_ledgers(today)
    return store.ads.trailing_ads()


def ledger_ad_opportunities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Load both ledgers and estimate ad spend opportunities using only their open order lines and ad reports."""
    store = open_store(spark, data_dir, output_dir)
    store.load_ledgers(today)
    pipeline = store.analytics(today).keeping(materialize)
    return pipeline.ad_opportunities(
        store.caches.rebuild("product_opportunities", pipeline)
    )


def bucketed_order_economics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Write order lines as today's batch, bucketed by product, and compute line economics without shuffling them."""
    store = open_store(spark, data_dir, output_dir)
    bucketed_orders = BucketedOrders(spark, f"{store.path}/bucketed_orders")
    bucketed_orders.add(store.inputs["order_lines"], today)
    return bucketed_orders.order_economics(unit_costs(store.costs.costs()))
