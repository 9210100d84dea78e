"""Build, refresh and read the serving tables, and publish SQL views."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import Analytics
from priceloom.functions.calendar import month_ends
from priceloom.functions.formulas import utc_midnight
from priceloom.functions.keys import DESCRIPTOR_COLUMNS, PRODUCT_KEY
from priceloom.jobs import views
from priceloom.jobs.backfill import backfill_dashboard
from priceloom.jobs.caches import build_refresh_report, sql_table_name
from priceloom.jobs.store import Store
from priceloom.operators.pages import product_pages
from priceloom.plans.constraints import IS_ACTIVE
from priceloom.queries.context import TODAY, open_store, output
from priceloom.sources.schemas import ITEMS
from priceloom.sources.tables import Tables


def _rebuild_serving_table(
    table_name: str,
    store: Store,
    today: date,
    descriptors: tuple[str, ...] = DESCRIPTOR_COLUMNS,
) -> DataFrame:
    return store.caches.rebuild(
        table_name, store.analytics(today).describing(*descriptors)
    )


def rebuild_product_opportunities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Rebuild the serving table of revenue and profit opportunities per qualified product."""
    return _rebuild_serving_table(
        "product_opportunities", open_store(spark, data_dir, output_dir), today
    )


def rebuild_dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Rebuild the serving table that summarizes opportunities and pricing evidence per storefront."""
    return _rebuild_serving_table(
        "dashboard_summary", open_store(spark, data_dir, output_dir), today
    )


def rebuild_price_insights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Rebuild the serving table of scores and ranks for each product's recent prices."""
    return _rebuild_serving_table(
        "price_insights", open_store(spark, data_dir, output_dir), today
    )


def rebuild_workspace_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Rebuild the serving table of totals, optimal prices and opportunities per product."""
    return _rebuild_serving_table(
        "workspace_summary", open_store(spark, data_dir, output_dir), today
    )


def rebuild_daily_dynamics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Rebuild the serving table of daily time series for the product charts."""
    return _rebuild_serving_table(
        "daily_dynamics",
        open_store(spark, data_dir, output_dir),
        today,
        ("currency_code",),
    )


def rebuild_all_caches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Rebuild all five serving tables in one run and return their row counts and revenue per storefront."""
    store = open_store(spark, data_dir, output_dir)
    store.caches.rebuild_all(store.analytics(today))
    return store.caches.contents()


def serve_stored_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Rebuild the five serving tables, publish them as SQL views, and build every product page from those views."""
    store = open_store(spark, data_dir, output_dir)
    store.caches.rebuild_all(store.analytics(today))
    store.caches.publish()
    return product_pages(lambda table_name: spark.table(sql_table_name(table_name)))


def snapshot_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Rebuild the daily time series and look up month-to-date rows for products in active plan items."""
    store = open_store(spark, data_dir, output_dir)
    _rebuild_serving_table("daily_dynamics", store, today, ("currency_code",))
    product_keys_df = store.plans[ITEMS].where(IS_ACTIVE).select(*PRODUCT_KEY)
    return store.caches.lookup(
        "daily_dynamics", product_keys_df, dates=(today.replace(day=1), today)
    )


def planned_product_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Rebuild the five serving tables and use key lookups to build pages for products in active plan items."""
    store = open_store(spark, data_dir, output_dir)
    store.caches.rebuild_all(store.analytics(today))
    return store.caches.pages(store.plans[ITEMS].where(IS_ACTIVE))


def incremental_opportunity_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Build product opportunities without the last week's imports, then refresh the storefronts they affect."""
    store = open_store(spark, data_dir, output_dir)
    inputs, caches = store.tables(), store.caches
    is_new = (
        f"coalesce(imported_at >= {utc_midnight(today - timedelta(days=6))}, false)"
    )
    baseline_inputs = inputs.replacing(
        order_lines=inputs["order_lines"].where(f"NOT {is_new}")
    )
    new_lines_df = inputs["order_lines"].where(is_new)
    before_df = caches.rebuild(
        "product_opportunities", Analytics(baseline_inputs, today)
    )
    after_df = caches.refresh(
        "product_opportunities", Analytics(inputs, today), new_lines_df
    )
    return build_refresh_report(before_df, after_df, new_lines_df)


def dashboard_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Backfill dashboard snapshots for today and the three previous month ends."""
    path = output(spark, output_dir, "dashboard_history")
    return backfill_dashboard(
        spark, Tables.in_folder(spark, data_dir), path, [*month_ends(today, 3), today]
    )


def publish_analytics_views(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Register every report as a session-scoped SQL view and return row and seller counts per view."""
    return views.publish_and_count(
        spark, Analytics(Tables.in_folder(spark, data_dir), today)
    )


def upsert_product_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert seller cost edits into the stored unit costs, quarantining edits that do not identify a product."""
    store = open_store(spark, data_dir, output_dir)
    return store.costs.merge(store.inputs["cost_edits"])
