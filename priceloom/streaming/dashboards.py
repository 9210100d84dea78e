"""Windowed reports maintained incrementally from streams.

A single new row can shift a storefront's 60-day window and affect all of its products. These tables therefore
accumulate daily totals and use them to recompute the storefronts affected by each micro-batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import Analytics
from priceloom.functions.formulas import day
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY, STOREFRONT_KEY
from priceloom.jobs.caches import Caches, distinct_storefronts
from priceloom.operators import ads, advertising, ledger
from priceloom.policy import DEFAULT_POLICY, Policy
from priceloom.sources.tables import Tables
from priceloom.storage.layouts import Layout
from priceloom.storage.tables import StoredTable
from priceloom.streaming.live import LiveSums, LiveTable

_SUMMARY_TABLE = "dashboard_summary"


class LiveDashboardSummary(LiveSums):
    """Maintains the dashboard summary from a stream of order lines. Ads and costs come from ``inputs``.

    Ledger entries are additive, so each batch is appended to its sellers' buckets and only those buckets are reread.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inputs: Tables,
        today: date | None = None,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(
            spark, path, Layout.by_seller(spark, ("order_date", *PRODUCT_KEY)), today
        )
        self._inputs = inputs
        self._policy = policy
        self._caches = Caches(spark, path)

    def prepare(self, empty_df: DataFrame) -> None:
        super().prepare(empty_df)
        if (summary_table := self._caches.table(_SUMMARY_TABLE)).exists():
            self._follow_calendar()
        else:
            summary_table.create(self._seen_in([]).dashboard_summary().schema)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return ledger.compact_ledger_entries(
            ledger.to_ledger_entries(batch_df).drop("asin")
        )

    def combine(self, totals_df: DataFrame) -> DataFrame:
        return ledger.compact_ledger_entries(totals_df)

    def rebuild_report(self) -> None:
        analytics = self._seen_in(self.totals.partitions)
        self._caches.rebuild(_SUMMARY_TABLE, analytics, date=str(analytics.today))

    def refresh_report(self, changes_df: DataFrame) -> None:
        self._follow_calendar()
        self._caches.refresh(
            _SUMMARY_TABLE,
            self._seen_in(self.totals.partitions_of(changes_df)),
            changes_df,
        )

    def read(self) -> DataFrame:
        """Return the summary as of the last batch, recomputing it from the ledger if the date has since changed."""
        if self._report_date != self.today:
            return self._seen_in(self.totals.partitions).dashboard_summary()
        return self._caches.table(_SUMMARY_TABLE).read()

    @property
    def _report_date(self) -> date:
        return date.fromisoformat(
            self._caches.table(_SUMMARY_TABLE).note("date", str(date.min))
        )

    def _follow_calendar(self) -> None:
        """On a date change, recompute storefronts whose window shifts: those with order lines after the earlier date."""
        report_date, today = self._report_date, self.today
        if report_date != today:
            affected_df = self.totals.read().where(
                f"order_date > {day(min(report_date, today))}"
            )
            self._caches.refresh(
                _SUMMARY_TABLE,
                self._seen_in(self.totals.partitions_of(affected_df)),
                affected_df,
                date=str(today),
            )

    def _seen_in(self, buckets: list[str]) -> Analytics:
        return Analytics(
            self._inputs,
            self.today,
            self._policy,
            stored_ledger=self.totals.read(buckets),
        )


class LiveAdSignals(LiveTable):
    """Maintains the ad signal for each stored product opportunity from a stream of ad reports.

    A storefront's window only moves forward, so days that fall outside it are dropped during the merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        products: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(
            spark, path, Layout.by_seller(spark, (*PRODUCT_KEY, "report_date"))
        )
        self._signals = StoredTable(
            spark, f"{path}/signals", Layout.by_seller(spark, PRODUCT_KEY)
        )
        self._products = products
        self._policy = policy

    def prepare(self, empty_df: DataFrame) -> None:
        super().prepare(empty_df)
        if not self._signals.exists():
            self._signals.replace(self._classify(self._products, empty_df))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return ads.aggregate_daily_reports(batch_df)

    def combine(self, totals_df: DataFrame) -> DataFrame:
        return ads.reports_in_windows(
            totals_df, ads.report_windows(totals_df, self._policy.window_days)
        ).select(totals_df.columns)

    def rebuild_report(self) -> None:
        self._signals.replace(self._classify(self._products, self.totals.read()))

    def refresh_report(self, changes_df: DataFrame) -> None:
        affected_storefronts_df = distinct_storefronts(changes_df)
        products = lookup_join(
            self._products, affected_storefronts_df, STOREFRONT_KEY, "left_semi"
        )
        reports_df = self.totals.read(
            self.totals.partitions_of(affected_storefronts_df)
        )
        self._signals.replace_groups(
            affected_storefronts_df, self._classify(products, reports_df)
        )

    def read(self) -> DataFrame:
        return self._signals.read()

    def _classify(self, products: DataFrame, reports_df: DataFrame) -> DataFrame:
        trailing_ads_df = ads.trailing_ads(
            reports_df, ads.report_windows(reports_df, self._policy.window_days)
        )
        return advertising.ad_signals(products, trailing_ads_df, self._policy)
