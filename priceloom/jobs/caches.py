"""The five cache tables that serve the dashboard and the workspace."""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import CORE_INPUTS, Analytics, SharedAnalytics
from priceloom.functions.formulas import day, money, all_not_null
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY, PRODUCT_DAY_KEY, STOREFRONT_KEY
from priceloom.functions.skipping import near_keys, with_keys
from priceloom.operators.pages import product_pages
from priceloom.session import run_concurrently
from priceloom.storage.catalog import ServingViews
from priceloom.storage.layouts import Layout
from priceloom.storage.scratch import Scratch
from priceloom.storage.tables import StoredTable, TableGroup


class _CacheSpec(NamedTuple):
    report: Callable[[Analytics], DataFrame]
    key: tuple[str, ...]
    revenue_column: str = "revenue"


CACHES = {
    "product_opportunities": _CacheSpec(
        Analytics.product_opportunities, PRODUCT_KEY, "current_revenue_60d"
    ),
    "dashboard_summary": _CacheSpec(
        Analytics.dashboard_summary, STOREFRONT_KEY, "qualified_revenue_60d"
    ),
    "price_insights": _CacheSpec(
        lambda analytics: analytics.price_insights(), (*PRODUCT_KEY, "price")
    ),
    "workspace_summary": _CacheSpec(Analytics.workspace_summary, PRODUCT_KEY),
    "daily_dynamics": _CacheSpec(
        lambda analytics: analytics.daily_dynamics(), PRODUCT_DAY_KEY
    ),
}
# Files are sorted by key, so min/max statistics can prune by seller. A SKU may be in any multi-seller row group.
_LOOKUP_KEYS = ("user_id", "sku")


def sql_table_name(name: str) -> str:
    """Return the SQL name of a published cache table."""
    return f"{name}_cache"


class Caches:
    """The :data:`CACHES` tables under ``folder``, bucketed by seller and sorted by key."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def in_store(cls, spark: SparkSession, store_path: str) -> "Caches":
        return cls(spark, f"{store_path}/caches")

    def table(self, name: str) -> StoredTable:
        """Return a cache table as of the latest commit."""
        return _get_cache_table(TableGroup(self.spark, self.folder), name)

    def publish(self, database: str = "default") -> None:
        """Expose each stored table as a view in ``database``, named by :func:`sql_table_name`. No inputs are needed.

        The views are registered in the shared catalog, so they are visible to every session. Any session that
        rebuilds or refreshes the tables repoints the views to the new versions.
        """
        serving_views = ServingViews(self.spark, self.folder)
        tables = self._stored()
        if tables:
            serving_views.switch_to(tables)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name in CACHES:
            view = f"{database}.{sql_table_name(name)}"
            if name in tables:
                serving_views.define(view, name, tables[name].schema.names)
            else:
                self.spark.sql(f"DROP VIEW IF EXISTS {view}")

    def follow(self) -> None:
        """Repoint any published views to the latest commit. Called at the end of every rebuild and refresh."""
        serving_views = ServingViews(self.spark, self.folder)
        if serving_views.exist():
            serving_views.switch_to(self._stored())

    def rebuild(self, name: str, analytics: Analytics, **metadata: str) -> DataFrame:
        """Fully overwrite one table and return its stored contents."""
        table = self.table(name)
        with Scratch(self.spark) as scratch:
            table.replace(
                CACHES[name].report(analytics.keeping(scratch.keep)), **metadata
            )
        self.follow()
        return table.read()

    def rebuild_all(self, analytics: Analytics) -> None:
        """Overwrite all five tables in one commit, computing shared intermediate results once."""
        analytics.tables.check(*CORE_INPUTS)
        group = TableGroup(self.spark, self.folder)
        with Scratch(self.spark) as scratch, group.together():
            shared_analytics = SharedAnalytics.of(analytics.keeping(scratch.keep))

            def rebuild_table(name: str) -> None:
                _get_cache_table(group, name).replace(
                    CACHES[name].report(shared_analytics)
                )

            run_concurrently(
                self.spark, *(partial(rebuild_table, name) for name in CACHES)
            )
        self.follow()

    def refresh(
        self, name: str, analytics: Analytics, changes: DataFrame, **metadata: str
    ) -> DataFrame:
        """Recompute only the storefronts in ``changes`` and return the table's stored contents.

        A single new order line can shift a storefront's window, so a storefront is the smallest unit of refresh.
        """
        table = self.table(name)
        with Scratch(self.spark) as scratch:
            changed_storefronts = scratch.keep(distinct_storefronts(changes))
            scoped_analytics = analytics.keeping(scratch.keep).windows_of(
                changed_storefronts
            )
            table.replace_groups(
                changed_storefronts, CACHES[name].report(scoped_analytics), **metadata
            )
        self.follow()
        return table.read()

    def refresh_all(self, analytics: Analytics, changes: DataFrame) -> None:
        """:meth:`refresh` all five tables in one commit, computing shared intermediate results once."""
        group = TableGroup(self.spark, self.folder)
        with Scratch(self.spark) as scratch, group.together():
            changed_storefronts = scratch.keep(distinct_storefronts(changes))
            shared_analytics = SharedAnalytics.of(
                analytics.keeping(scratch.keep).windows_of(changed_storefronts)
            )

            def refresh_table(name: str) -> None:
                _get_cache_table(group, name).replace_groups(
                    changed_storefronts, CACHES[name].report(shared_analytics)
                )

            run_concurrently(
                self.spark, *(partial(refresh_table, name) for name in CACHES)
            )
        self.follow()

    def lookup(
        self, name: str, keys: DataFrame, dates: tuple[date, date] | None = None
    ) -> DataFrame:
        """Return the stored rows for the sellers, storefronts or products in ``keys``, optionally in a date range.

        Only the requested sellers' buckets are scanned. Row groups without a requested key are also skipped,
        unless the key set is very large.
        """
        table = self.table(name)
        df = table.read(table.partitions_of(keys))
        if dates:
            df = df.where(f"order_date BETWEEN {day(dates[0])} AND {day(dates[1])}")
        return with_keys(df, keys)

    def pages(self, products: DataFrame) -> DataFrame:
        """Return the :func:`product_pages` for ``products``, reading all five tables from the same commit."""
        tables = self._stored()

        def lookup_rows(name: str) -> DataFrame:
            keys = products.select(
                *(column for column in PRODUCT_KEY if column in CACHES[name].key)
            )
            # The workspace determines which pages exist, so price and daily rows are aggregated before the exact join.
            key_filter = (
                near_keys if len(CACHES[name].key) > len(PRODUCT_KEY) else with_keys
            )
            return key_filter(tables[name].read(tables[name].partitions_of(keys)), keys)

        results = run_concurrently(
            self.spark, *(partial(lookup_rows, name) for name in CACHES)
        )
        return product_pages(dict(zip(CACHES, results, strict=True)).__getitem__)

    def contents(self) -> DataFrame:
        """Return the row count and revenue per cache table and storefront."""
        df = union_by_name(
            self.table(name)
            .read()
            .selectExpr(
                f"'{name}' AS table_name", *STOREFRONT_KEY, f"{column} AS revenue"
            )
            for name, (_, _, column) in CACHES.items()
        )
        return aggregate_by(
            df,
            ("table_name", *STOREFRONT_KEY),
            row_count="count(*)",
            revenue=money("sum(revenue)"),
        )

    def _stored(self) -> dict[str, StoredTable]:
        group = TableGroup(self.spark, self.folder)
        return {name: group.table(name) for name in CACHES if name in group}


def _get_cache_table(group: TableGroup, name: str) -> StoredTable:
    key = CACHES[name].key
    return group.table(
        name,
        Layout.by_seller(
            group.spark, key, [column for column in _LOOKUP_KEYS if column in key]
        ),
    )


def distinct_storefronts(df: DataFrame) -> DataFrame:
    """Return the distinct non-null storefront keys in ``df``."""
    return df.where(all_not_null(*STOREFRONT_KEY)).select(*STOREFRONT_KEY).distinct()


def build_refresh_report(
    before: DataFrame, after: DataFrame, changes: DataFrame
) -> DataFrame:
    """Label each product opportunity as inserted, deleted, replaced or kept by the refresh for ``changes``."""
    previous = before.selectExpr(
        *PRODUCT_KEY, "current_revenue_60d AS previous_revenue_60d"
    )
    changed_storefronts = derive_columns(distinct_storefronts(changes), touched="true")
    return lookup_join(
        previous.join(after, list(PRODUCT_KEY), "full"),
        changed_storefronts,
        STOREFRONT_KEY,
        "left",
    ).selectExpr(
        *PRODUCT_KEY,
        """CASE WHEN previous_revenue_60d IS NULL THEN 'inserted' WHEN current_revenue_60d IS NULL THEN 'deleted'
                WHEN touched THEN 'replaced' ELSE 'kept' END AS outcome""",
        "previous_revenue_60d",
        "current_revenue_60d",
        "current_profit_60d",
        "revenue_opportunity_60d",
        "profit_opportunity_60d",
    )
