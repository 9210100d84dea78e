"""All tables stored under one root directory, and the daily pipeline that updates them."""

from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import Analytics, LedgerBackedAnalytics
from priceloom.jobs.ad_ledger import AdLedger
from priceloom.jobs.caches import Caches
from priceloom.jobs.cost_store import MERGED_COSTS, CostStore
from priceloom.jobs.order_ledger import OrderLedger
from priceloom.jobs.plan_store import PlanStore
from priceloom.policy import DEFAULT_POLICY, Policy
from priceloom.sources.schemas import PLAN_TABLES
from priceloom.sources.tables import Tables


class Store:
    """The order, ad, cost, plan and cache tables under ``path``. Tables not yet stored fall back to ``inputs``."""

    def __init__(self, spark: SparkSession, path: str, inputs: Tables):
        self.spark = spark
        self.path = path
        self.inputs = inputs
        self.caches = Caches.in_store(spark, path)

    @cached_property
    def orders(self) -> OrderLedger:
        return OrderLedger(self.spark, f"{self.path}/orders")

    @cached_property
    def ads(self) -> AdLedger:
        return AdLedger(self.spark, f"{self.path}/ads")

    @cached_property
    def costs(self) -> CostStore:
        return CostStore(self.spark, f"{self.path}/costs", self.inputs)

    @cached_property
    def plans(self) -> PlanStore:
        return PlanStore(self.spark, f"{self.path}/plans", self.inputs)

    def tables(self) -> Tables:
        """Return the input tables, overridden by any stored order lines, ad reports, costs and plan tables."""

        def load_table(name: str) -> DataFrame:
            if name == "order_lines" and self.orders.exists():
                return self.orders.lines()
            if name == "ad_reports" and self.ads.exists():
                return self.ads.reports()
            if name == MERGED_COSTS:
                return self.costs.costs()
            return self.plans[name] if name in PLAN_TABLES else self.inputs[name]

        return Tables(load_table)

    def analytics(self, today: date, policy: Policy = DEFAULT_POLICY) -> Analytics:
        """Return analytics over :meth:`tables`. When ledgers exist, windowed reports skip older history."""
        analytics = (self.orders.analytics if self.orders.exists() else Analytics)(
            self.tables(), today, policy
        )
        # If the windows do not need closed order lines, they do not need closed ad reports either.
        if isinstance(analytics, LedgerBackedAnalytics) and self.ads.exists():
            return replace(analytics, open_reports=self.ads.open_reports())
        return analytics

    def load_ledgers(self, today: date) -> None:
        """Load the input order lines, then the ad reports, since the updated sales windows may close some reports."""
        self.orders.load(self.inputs["order_lines"], today)
        self.ads.load(self.inputs["ad_reports"], self.orders.windows())

    def run_cycle(self, today: date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
        """Run the daily pipeline and return every plan record.

        The stages update any existing ledgers, merge cost edits, load requests, generate recommendations, measure
        experiments and apply deletions. Each stage is idempotent, commits independently and reads the output of
        earlier stages, so an interrupted run can safely be retried.
        """
        self.inputs.check(
            "order_lines", "ad_reports", "cost_edits", "plan_inserts", "plan_deletions"
        )
        requests = self.inputs["plan_inserts"]
        deletions = self.inputs["plan_deletions"]
        # These deletions predate the IDs generated today, so reserve their IDs to avoid deleting a new record.
        reserved_ids = deletions.selectExpr("recommendation_id AS id")
        if self.orders.exists():
            self.orders.load(self.inputs["order_lines"], max(today, self.orders.today))
        if self.ads.exists():
            self.ads.load(self.inputs["ad_reports"], self.orders.windows())
        self.costs.merge(self.inputs["cost_edits"])
        self.plans.load(requests, reserved_ids)
        analytics = self.analytics(today, policy)
        self.plans.advise(analytics, reserved_ids)
        self.plans.measure_experiments(analytics)
        self.plans.delete(deletions)
        return self.plans.contents(requests, today)
