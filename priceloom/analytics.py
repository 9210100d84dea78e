"""Analytics layer that builds all reports from a set of input tables, a reporting date and a policy."""

from collections.abc import Callable
from dataclasses import dataclass, fields, replace
from datetime import date
from functools import cache, cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from priceloom.functions.formulas import day
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import DESCRIPTOR_COLUMNS, PRODUCT_KEY, STOREFRONT_KEY
from priceloom.functions.sieves import (
    RowFilter,
    everything,
    key_prefilter,
    start_date_prefilter,
)
from priceloom.operators import (
    ads,
    advertising,
    allocation,
    contribution,
    costs,
    dashboard,
    evidence,
    ledger,
    lifetime,
    loads,
    orders,
    profit,
    revenue,
    windows,
    workspace,
)
from priceloom.policy import DEFAULT_POLICY, Policy
from priceloom.session import run_concurrently
from priceloom.sources.tables import Tables
from priceloom.storage.scratch import Materializer, lazily

CORE_INPUTS = ("order_lines", "ad_reports", "product_costs")


@dataclass(frozen=True)
class Analytics:
    """DataFrames derived from order lines, ad reports and product costs, as of ``today``.

    Properties are intermediate results shared between reports. Each report method is documented on the operator
    it calls. Evaluation is lazy by default, so reports reflect changes to their inputs. If ``keep`` materializes
    results, a report scans the order lines twice: a narrow scan for the windows, then another for its metrics.
    """

    tables: Tables
    today: date
    policy: Policy = DEFAULT_POLICY
    # Compacted ledger to use instead of the order lines for pricing, profit and workspace metrics.
    stored_ledger: DataFrame | None = None
    # Descriptive text columns to include. They account for most of the data read and shuffled.
    descriptors: tuple[str, ...] = DESCRIPTOR_COLUMNS
    keep: Materializer = lazily
    # Ad reports from each storefront's window start onward, if stored separately from older reports.
    open_reports: DataFrame | None = None

    def describing(self, *descriptors: str) -> Self:
        """Return a copy with only the given descriptor columns, for reports that need no others."""
        return replace(self, descriptors=descriptors)

    def keeping(self, materialize: Materializer) -> Self:
        """Return a copy that applies ``materialize`` to intermediate results that a report reuses."""
        return replace(self, keep=materialize)

    def windows_of(self, storefronts: DataFrame) -> "Analytics":
        """Return windowed analytics for these storefronts, without compacting or materializing older entries."""
        entries, reports, cost_rows = (
            lookup_join(df, storefronts, STOREFRONT_KEY, "left_semi")
            for df in (
                self.open_entries,
                self.window_reports,
                self.tables["product_costs"],
            )
        )
        filtered_tables = self.tables.replacing(
            ad_reports=reports, product_costs=cost_rows
        )
        known_windows = self.keep(
            windows.assessed_windows(entries, self.today, self.policy)
        )
        recent_entries = self._compact(
            self._recent_entries(known_windows, "last_entry")
        )
        stored_ledger = self.keep(
            lookup_join(recent_entries, storefronts, STOREFRONT_KEY, "left_semi")
        )
        init_args = (
            self.today,
            self.policy,
            stored_ledger,
            self.descriptors,
            self.keep,
        )
        return RecentAnalytics(filtered_tables, *init_args, known_windows=known_windows)

    def recent_of(self, products: DataFrame) -> "RecentAnalytics":
        """Return :attr:`recent` analytics prefiltered to ``products``, for reports that are joined to them.

        The prefilter may let a few other products through. A storefront's gross window ends at its last entry
        across all products, so the last entries of other products are also retained, with a null SKU.
        """
        is_requested = key_prefilter(products, PRODUCT_KEY)
        is_latest = start_date_prefilter(
            self.assessed_windows, STOREFRONT_KEY, "period_end", "order_date"
        )
        entries = self._recent_entries(self.assessed_windows, "last_entry").where(
            is_requested | is_latest
        )
        return self._over(entries.withColumn("sku", when(is_requested, col("sku"))))

    @cached_property
    def recent(self) -> "RecentAnalytics":
        """Analytics over one materialized ledger of recent entries, for reports that need several windowed metrics."""
        return self._over(self._recent_entries(self.assessed_windows, "last_entry"))

    @cached_property
    def unit_costs(self) -> DataFrame:
        """One set of costs per product."""
        return costs.unit_costs(self.tables["product_costs"])

    @cached_property
    def ledger(self) -> DataFrame:
        """All ledger entries, including cancelled and future-dated ones."""
        entries = (
            ledger.to_ledger_entries(self.tables["order_lines"])
            if self.stored_ledger is None
            else self.stored_ledger
        )
        return self._described(entries)

    @property
    def open_entries(self) -> DataFrame:
        """Entries that may fall in or after a window. This is the full ledger until the windows are known."""
        return self.ledger

    @property
    def window_reports(self) -> DataFrame:
        """Ad reports that may fall in or after a window."""
        return (
            self.tables["ad_reports"]
            if self.open_reports is None
            else self.open_reports
        )

    @cached_property
    def sales(self) -> DataFrame:
        """Ledger entries that were not cancelled."""
        return ledger.sales(self.ledger)

    @cached_property
    def past_sales(self) -> DataFrame:
        """Sales dated on or before ``today``."""
        return ledger.filter_through_date(self.sales, self.today)

    @cached_property
    def windows(self) -> DataFrame:
        """Each storefront's trailing 60-day sales window."""
        return self.keep(
            windows.trailing_windows(
                self.sales, today=self.today, days=self.policy.window_days
            )
        )

    @cached_property
    def assessed_windows(self) -> DataFrame:
        """Windows with the storefront qualification flag."""
        return self.keep(windows.assessed_windows(self.ledger, self.today, self.policy))

    @cached_property
    def recent_sales(self) -> DataFrame:
        """Sales prefiltered to the windows before any shuffle. May include some rows outside the windows."""
        return self._since(self.windows)

    @cached_property
    def recent_ads(self) -> DataFrame:
        """Ad reports prefiltered to the windows before any shuffle. May include some older reports."""
        return self._sieve(self.windows)(self.window_reports, "report_date")

    @cached_property
    def window_sales(self) -> DataFrame:
        """Compacted sales within the windows."""
        return windows.filter_to_windows(self._compact(self.recent_sales), self.windows)

    @cached_property
    def assessed_sales(self) -> DataFrame:
        """Window sales with the storefront qualification flag."""
        return windows.filter_to_windows(
            self._compact(self._since(self.assessed_windows)), self.assessed_windows
        )

    @cached_property
    def selling_days(self) -> DataFrame:
        """One row per product and day of the window with a positive price."""
        return windows.filter_to_windows(
            allocation.selling_days(self.recent_sales), self.windows
        )

    @cached_property
    def current_prices(self) -> DataFrame:
        """The latest selling price of each product."""
        return workspace.current_price(self.recent_sales, self.windows)

    @cached_property
    def price_points(self) -> DataFrame:
        """One row per product and price, flagged by the dashboard's rules."""
        return evidence.price_points(self.window_sales, self.policy)

    @cached_property
    def products(self) -> DataFrame:
        """One scored row per product."""
        return evidence.score_products(self.price_points, self.policy)

    @cached_property
    def assessed_products(self) -> DataFrame:
        """Scored products with the storefront qualification flag."""
        return evidence.score_products(
            evidence.price_points(self.assessed_sales, self.policy), self.policy
        )

    @cached_property
    def revenue_model(self) -> DataFrame:
        """Dashboard products with their fitted curve, candidate prices and revenue opportunity."""
        return revenue.revenue_model(
            self.assessed_products.where(revenue.IS_ON_DASHBOARD), self.policy
        )

    @cached_property
    def profit_model(self) -> DataFrame:
        """The revenue model with costs, profit and profit opportunity."""
        return profit.profit_model(
            self.recent.revenue_model, self.recent.actuals, self.unit_costs, self.policy
        )

    @cached_property
    def priced_days(self) -> DataFrame:
        """One row per product, day and positive price within the window."""
        return allocation.priced_days(self.window_sales)

    @cached_property
    def allocated_days(self) -> DataFrame:
        """Priced days with their allocated share of the daily ad metrics."""
        return allocation.allocate(self.priced_days, self.recent_ads)

    @cached_property
    def measured_prices(self) -> DataFrame:
        """One row per product and price, net of ad spend and flagged by the workspace's rules."""
        return workspace.measured_prices(
            self.allocated_days, self.unit_costs, self.policy
        )

    @cached_property
    def response_model(self) -> DataFrame:
        """Workspace products with their fitted curves, candidate prices and best prices."""
        return workspace.response_model(self.measured_prices)

    @cached_property
    def activity(self) -> DataFrame:
        """Gross order lines and ad reports in a common schema."""
        return contribution.activity(
            self.tables["order_lines"], self.tables["ad_reports"]
        )

    @cached_property
    def trailing_ads(self) -> DataFrame:
        """Each product's ad totals over the latest 60 days of reports."""
        reports = self.window_reports
        periods = self.keep(ads.report_windows(reports, self.policy.window_days))
        return ads.trailing_ads(self._sieve(periods)(reports, "report_date"), periods)

    def order_economics(self) -> DataFrame:
        return orders.order_economics(self.tables["order_lines"], self.unit_costs)

    def daily_ads(self) -> DataFrame:
        return ads.daily_ads(self.tables["ad_reports"])

    def daily_sales_ads_fact(self) -> DataFrame:
        return contribution.daily_sales_ads_fact(
            contribution.daily_activity(self.activity)
        )

    def sku_ad_contribution(self) -> DataFrame:
        periods = self.keep(
            windows.trailing_windows(
                self.activity, "report_date", days=self.policy.window_days
            )
        )
        return contribution.sku_ad_contribution(
            self._sieve(periods)(self.activity, "report_date"), periods
        )

    def orders_with_ads(self) -> DataFrame:
        return lifetime.orders_with_ads(*self._unfiltered())

    def daily_sku_performance(self) -> DataFrame:
        return lifetime.daily_sku_performance(*self._unfiltered())

    def lifetime_price_points(self) -> DataFrame:
        return lifetime.lifetime_price_points(*self._unfiltered())

    def marketplace_metrics(self) -> DataFrame:
        return evidence.marketplace_metrics(
            self.window_sales, self.unit_costs, self.policy
        )

    def sku_price_points(self) -> DataFrame:
        return evidence.sku_price_points(self.price_points, self.unit_costs)

    def sku_pricing_scores(self) -> DataFrame:
        return evidence.sku_pricing_scores(self.products, self.unit_costs)

    def price_candidates(self) -> DataFrame:
        return revenue.price_candidates(self.revenue_model, self.unit_costs)

    def revenue_opportunities(self) -> DataFrame:
        return revenue.revenue_opportunities(self.revenue_model, self.unit_costs)

    def profit_opportunities(self) -> DataFrame:
        return profit.profit_opportunities(self.profit_model)

    def product_opportunities(self) -> DataFrame:
        return dashboard.product_opportunities(self.profit_model)

    def dashboard_summary(self) -> DataFrame:
        return dashboard.dashboard_summary(self.profit_model)

    def day_price_sales(self) -> DataFrame:
        return allocation.day_price_sales(self.priced_days, self.unit_costs)

    def allocate_ads(self) -> DataFrame:
        return allocation.allocate_ads(self.allocated_days, self.unit_costs)

    def daily_dynamics(self) -> DataFrame:
        selling_days = allocation.selling_days(self.window_sales)
        return allocation.daily_dynamics(selling_days, self.recent_ads, self.unit_costs)

    def price_insights(self) -> DataFrame:
        return workspace.price_ranks(
            workspace.price_insights(self.measured_prices, self.policy)
        )

    def workspace_candidates(self) -> DataFrame:
        return workspace.workspace_candidates(self.response_model)

    def workspace_summary(self) -> DataFrame:
        return workspace.workspace_summary(self.response_model)

    def ad_signals(self, stored_products: DataFrame | None = None) -> DataFrame:
        products = self.revenue_model if stored_products is None else stored_products
        return advertising.ad_signals(products, self.trailing_ads, self.policy)

    def ad_opportunities(self, stored_products: DataFrame | None = None) -> DataFrame:
        return advertising.ad_opportunities(
            self.ad_signals(stored_products), self.policy
        )

    def _over(self, recent_entries: DataFrame) -> "RecentAnalytics":
        needs_clustering = self.stored_ledger is None and self.keep is not lazily
        entries = self.keep(
            ledger.compact_by_product(recent_entries)
            if needs_clustering
            else self._compact(recent_entries)
        )
        kwargs = {
            field.name: getattr(self, field.name) for field in fields(Analytics)
        } | {"stored_ledger": entries}
        return RecentAnalytics(**kwargs, known_windows=self.assessed_windows)

    def _since(self, periods: DataFrame) -> DataFrame:
        return ledger.filter_through_date(
            ledger.sales(self._recent_entries(periods, "period_end")), self.today
        )

    def _recent_entries(self, periods: DataFrame, end_date_expr: str) -> DataFrame:
        return self._sieve(periods, end_date_expr)(self.open_entries, "order_date")

    def _sieve(
        self, periods: DataFrame, end_date_expr: str = "period_end"
    ) -> RowFilter:
        # A prefilter is a snapshot taken at creation, so skip it for lazy reports, which must reflect input changes.
        return (
            everything
            if self.keep is lazily
            else self._made_sieves(periods, end_date_expr)
        )

    @cached_property
    def _made_sieves(self) -> Callable[[DataFrame, str], RowFilter]:
        return cache(windows.window_sieve)

    def _described(self, entries: DataFrame) -> DataFrame:
        return entries.drop(
            *(name for name in DESCRIPTOR_COLUMNS if name not in self.descriptors)
        )

    def _compact(self, entries: DataFrame) -> DataFrame:
        return (
            ledger.compact_ledger_entries(entries)
            if self.stored_ledger is None
            else entries
        )

    def _unfiltered(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.tables["order_lines"], self.tables["ad_reports"], self.unit_costs


@dataclass(frozen=True, kw_only=True)
class LedgerBackedAnalytics(Analytics):
    """Analytics backed by an order ledger.

    Windows come from the daily aggregates in ``tallies`` and metrics from ``open_lines``, so a windowed report
    scans recent order lines once and never reads older ones.
    """

    open_lines: DataFrame
    tallies: DataFrame

    @cached_property
    def open_entries(self) -> DataFrame:
        return self._described(ledger.to_ledger_entries(self.open_lines))

    @cached_property
    def windows(self) -> DataFrame:
        return self.assessed_windows.select(
            *STOREFRONT_KEY, "period_start", "period_end"
        )

    @cached_property
    def assessed_windows(self) -> DataFrame:
        return self.keep(
            windows.assessed_windows(
                loads.to_storefront_ledger(self.tallies), self.today, self.policy
            )
        )

    def _recent_entries(self, periods: DataFrame, end_date_expr: str) -> DataFrame:
        return self.open_entries


@dataclass(frozen=True, kw_only=True)
class SlidingWindowAnalytics(Analytics):
    """Analytics that use the per-price ``demand`` maintained by a sliding window instead of aggregating daily rows."""

    demand: DataFrame

    @cached_property
    def price_points(self) -> DataFrame:
        return evidence.flag_price_points(self.demand, self.policy)

    @cached_property
    def assessed_products(self) -> DataFrame:
        return self.products

    @cached_property
    def measured_prices(self) -> DataFrame:
        return workspace.price_metrics_after_ads(
            self.demand.where("price > 0"), self.unit_costs, self.policy
        )


@dataclass(frozen=True, kw_only=True)
class RecentAnalytics(Analytics):
    """Analytics over a stored ledger that is already filtered to entries in or after ``known_windows``."""

    known_windows: DataFrame

    @property
    def recent(self) -> Self:
        return self

    @cached_property
    def windows(self) -> DataFrame:
        return self.known_windows.select(*STOREFRONT_KEY, "period_start", "period_end")

    @property
    def assessed_windows(self) -> DataFrame:
        return self.known_windows

    @cached_property
    def actuals(self) -> DataFrame:
        """Each product's gross units, revenue and ad spend. The gross window never starts before the sales window."""
        reports = self._sieve(self.windows, day(date.max))(
            self.window_reports, "report_date"
        )
        return contribution.product_actuals(
            self.ledger, reports, self.policy.window_days
        )

    def _recent_entries(self, periods: DataFrame, end_date_expr: str) -> DataFrame:
        return self.ledger


@dataclass(frozen=True)
class SharedAnalytics(RecentAnalytics):
    """Analytics that compute shared intermediate results once, for jobs that build many reports."""

    @classmethod
    def of(cls, analytics: Analytics) -> Self:
        """Eagerly compute all shared intermediate results using the ``analytics.keep`` materializer."""
        shared = cls(
            **{
                field.name: getattr(analytics.recent, field.name)
                for field in fields(cls)
            }
        )
        spark = shared.ledger.sparkSession
        run_concurrently(spark, lambda: shared.charged_days, lambda: shared.actuals)
        run_concurrently(
            spark, lambda: shared.assessed_products, lambda: shared.measured_prices
        )
        return shared

    @cached_property
    def charged_days(self) -> DataFrame:
        """Assessed sales per product, day and price, with the daily ad metrics."""
        reports = ads.with_sales_keys(self.recent_ads)
        return self.keep(
            allocation.charged_days(self.recent_sales, reports, self.assessed_windows)
        )

    @cached_property
    def priced_days(self) -> DataFrame:
        return self.charged_days.where("price > 0")

    @cached_property
    def allocated_days(self) -> DataFrame:
        return allocation.with_allocated_ads(self.priced_days)

    @cached_property
    def price_points(self) -> DataFrame:
        return evidence.daily_price_points(self.charged_days, self.policy)

    @cached_property
    def assessed_products(self) -> DataFrame:
        return self.keep(evidence.score_products(self.price_points, self.policy))

    @cached_property
    def products(self) -> DataFrame:
        return self.assessed_products

    @cached_property
    def actuals(self) -> DataFrame:
        return self.keep(super().actuals)

    @cached_property
    def measured_prices(self) -> DataFrame:
        return self.keep(workspace.with_price_ranks(super().measured_prices))

    def price_insights(self) -> DataFrame:
        return workspace.price_insights(self.measured_prices, self.policy)

    def daily_dynamics(self) -> DataFrame:
        return allocation.daily_dynamics_with_ads(self.charged_days, self.unit_costs)
