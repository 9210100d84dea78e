"""Incremental maintenance of each storefront's sliding window, without a full re-aggregation.

Each step adds the days entering a window to its stored moments and subtracts the days leaving it. To subtract exactly
what was added, the job stores its own daily totals, partitioned by day. For sellers with daily sales, a step therefore
reads only the new day's lines and one stored day. When a late line or a restated ad report changes a product-day,
the old values are subtracted and the updated values are added.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import SlidingWindowAnalytics
from priceloom.functions.formulas import day
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join, disable_broadcast
from priceloom.functions.keys import PRODUCT_KEY, PRODUCT_DAY_KEY, STOREFRONT_KEY
from priceloom.operators import ledger, moments
from priceloom.operators.ads import AD_MEASURES, product_day_ads
from priceloom.operators.windows import trailing_windows, window_sieve
from priceloom.policy import DEFAULT_POLICY, Policy
from priceloom.session import run_concurrently
from priceloom.sources.tables import Tables
from priceloom.storage.layouts import Layout
from priceloom.storage.scratch import Materializer, Scratch
from priceloom.storage.tables import TableGroup

_DAILY_LAYOUT = Layout("order_date", PRODUCT_KEY)


class SlidingWindow:
    """Moments per product and price over each storefront's window, stored in the ``tables`` group.

    The moments match a full rebuild from the lines dated up to the last processed day. Late lines are detected with
    a high-water mark on ``imported_at``. Ad reports have no import time, so the last ``restated_days`` are rechecked.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: Policy = DEFAULT_POLICY,
        restated_days: int = 7,
    ):
        self.tables = TableGroup(spark, path)
        self.policy = policy
        self._restated_days = restated_days
        self._moments, self._windows = self.tables.table("moments"), self.tables.table(
            "windows"
        )
        self._sales, self._ads = self.tables.table(
            "sales", _DAILY_LAYOUT
        ), self.tables.table("ads", _DAILY_LAYOUT)
        if self._moments.note("days", policy.window_days) != policy.window_days:
            raise ValueError(
                f"the window at {path} has {self._moments.note('days')} days"
            )

    @property
    def through(self) -> date | None:
        """The last processed day, or ``None`` before the first run."""
        return (
            date.fromisoformat(self._moments.note("through"))
            if self._moments.exists()
            else None
        )

    def advance(self, inputs: Tables, through: date) -> None:
        """Advance the windows to ``through`` in one commit. Rerunning the same day ingests only newly arrived data."""
        if through < (self.through or through):
            raise ValueError(
                f"the window has reached {self.through} and cannot move back to {through}"
            )
        spark = self.tables.spark
        with Scratch(spark) as scratch, self.tables.together():
            new_sales = self._unseen_sales(inputs["order_lines"], through)
            latest = aggregate_by(
                new_sales,
                STOREFRONT_KEY,
                order_date="max(order_date)",
                imported="max(imported)",
            )
            materialized_latest = scratch.keep(latest)
            (watermark,) = materialized_latest.selectExpr(
                f"greatest(max(imported), {self._imported}L)"
            ).first()

            previous_ends = (
                [derive_columns(self._windows.read(), order_date="period_end")]
                if self.through
                else []
            )
            windows = scratch.keep(
                trailing_windows(
                    union_by_name([materialized_latest, *previous_ends]),
                    days=self.policy.window_days,
                )
            )
            recent_sales = ledger.compact_ledger_entries(
                window_sieve(windows)(new_sales.drop("imported"), "order_date")
            )
            deltas = recent_sales, self._ad_changes(inputs["ad_reports"], through)
            sales, ads = run_concurrently(
                spark,
                *(
                    partial(scratch.keep, _filter_and_colocate(df, windows))
                    for df in deltas
                ),
            )
            updated_moments = (
                self._slid(sales, ads, windows, scratch.keep)
                if self.through
                else moments.compute_moments(sales, ads)
            )
            metadata = {
                "through": str(through),
                "imported": watermark,
                "days": self.policy.window_days,
            }
            run_concurrently(
                spark,
                partial(self._moments.replace, updated_moments, **metadata),
                partial(self._windows.replace, windows),
                partial(self._sales.append, sales),
                partial(self._ads.append, ads),
            )

    def analytics(self, inputs: Tables) -> SlidingWindowAnalytics:
        """Return analytics as of the last processed day. Price, product and curve reports read only moments and costs."""
        as_of_inputs = inputs.replacing(
            order_lines=inputs["order_lines"].where(
                f"order_date <= {day(self.through)}"
            )
        )
        demand = moments.demand(self._moments.read(), self._windows.read(), self.policy)
        return SlidingWindowAnalytics(
            as_of_inputs, self.through, self.policy, demand=demand
        )

    @property
    def _imported(self) -> int:
        return self._moments.note("imported", 0)

    def _unseen_sales(self, order_lines: DataFrame, through: date) -> DataFrame:
        lines = order_lines.where(f"order_date <= {day(through)}")
        if self.through:
            lines = lines.where(
                f"order_date > {day(self.through)} OR imported_at > timestamp_micros({self._imported})"
            )
        return ledger.sales(
            ledger.to_ledger_entries(lines, "unix_micros(imported_at) AS imported")
        )

    def _ad_changes(self, ad_reports: DataFrame, through: date) -> DataFrame:
        """Return the non-zero deltas between the ad reports and the stored totals for new and restated days."""
        reports = ad_reports.where(f"report_date <= {day(through)}")
        if self.through:
            cutoff = self.through - timedelta(days=self._restated_days)
            stored_ads = self._ads.read(
                name for name in self._ads.partitions if name > str(cutoff)
            )
            retractions = derive_columns(
                stored_ads,
                report_date="order_date",
                **{name: f"-{name}" for name in AD_MEASURES},
            )
            reports = union_by_name(
                [reports.where(f"report_date > {day(cutoff)}"), retractions]
            )
        return product_day_ads(reports).where(
            " OR ".join(f"{name} <> 0" for name in AD_MEASURES)
        )

    def _slid(
        self,
        sales: DataFrame,
        ads: DataFrame,
        windows: DataFrame,
        materialize: Materializer,
    ) -> DataFrame:
        """Return the stored moments advanced to the new ``windows``, with the ``sales`` and ``ads`` deltas applied."""
        previous_windows = self._windows.read()
        window_shifts = previous_windows.join(
            windows.selectExpr(*STOREFRONT_KEY, "period_start AS next_start"),
            list(STOREFRONT_KEY),
        )
        expired_dates_expr = "explode(sequence(period_start, least(period_end, date_sub(next_start, 1)))) AS order_date"
        amended_keys = (
            ledger.filter_through_date(union_by_name([sales, ads]), self.through)
            .select(*PRODUCT_DAY_KEY)
            .distinct()
        )
        affected_dates = (
            window_shifts.where("next_start > period_start")
            .selectExpr(expired_dates_expr)
            .union(amended_keys.select("order_date"))
        )
        partitions = self._sales.partitions_of(affected_dates)

        def filter_affected_rows(stored: DataFrame) -> DataFrame:
            flagged = lookup_join(
                stored,
                derive_columns(amended_keys, is_amended="true"),
                PRODUCT_DAY_KEY,
                "left",
            )
            with_windows = lookup_join(flagged, window_shifts, STOREFRONT_KEY, "left")
            is_unexpired = "coalesce(order_date >= period_start, true)"
            return materialize(
                with_windows.where(
                    f"{is_unexpired} AND (is_amended OR order_date < next_start)"
                ).select(stored.columns)
            )

        tasks = (
            partial(filter_affected_rows, table.read(partitions))
            for table in (self._sales, self._ads)
        )
        old_sales, old_ads = run_concurrently(self.tables.spark, *tasks)
        entering = moments.compute_moments(
            union_by_name([_drop_expired_rows(old_sales, windows), sales]),
            union_by_name([old_ads, ads]),
        )
        return moments.update_moments(
            self._moments.read(),
            entering,
            leaving=moments.compute_moments(old_sales, old_ads),
        )


def _filter_and_colocate(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Apply :func:`_drop_expired_rows` with a shuffle join and sort by product-day, so later shuffles compress well."""
    return _drop_expired_rows(df, disable_broadcast(windows)).sortWithinPartitions(
        *PRODUCT_DAY_KEY
    )


def _drop_expired_rows(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Drop rows dated before their storefront's window, keeping any that may fall in a future window."""
    with_windows = lookup_join(df, windows, STOREFRONT_KEY, "left")
    return with_windows.where("coalesce(order_date >= period_start, true)").select(
        df.columns
    )
