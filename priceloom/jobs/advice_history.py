"""The persisted history of price recommendations, updated incrementally one day at a time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from priceloom.functions.curves import select_modeled_products
from priceloom.functions.formulas import day
from priceloom.functions.frames import derive_columns, union_by_name
from priceloom.jobs.sliding_window import SlidingWindow
from priceloom.operators import advice, ledger
from priceloom.policy import DEFAULT_POLICY, Policy
from priceloom.session import run_concurrently
from priceloom.sources.schemas import get_schema_ddl
from priceloom.sources.tables import Tables
from priceloom.storage.scratch import Materializer, Scratch

_CURRENT = "current_advice"
_ENDED = "ended_advice"


class RecommendationHistory:
    """SCD Type 2 history of each product's revenue-maximizing price, stored under ``path`` with its sliding window.

    Closed intervals are immutable, so a daily update rewrites only the current intervals and appends the newly closed ones.
    Late-arriving order lines take effect from the next day; earlier recommendations are not restated.
    """

    def __init__(self, spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY):
        self.spark = spark
        self._window = SlidingWindow(spark, path, policy)
        self._tables = self._window.tables

    @property
    def through(self) -> date | None:
        """The last processed date, or ``None`` if there is no history yet."""
        return self._window.through

    def read(self) -> DataFrame:
        return union_by_name([self._tables[_ENDED], self._tables[_CURRENT]])

    def extend(self, order_lines: DataFrame, end_date: date) -> None:
        """Extend the history through ``end_date``. Does nothing if that date is already covered.

        A new history is backfilled in one pass. An existing one advances day by day, with one commit per day.
        """
        empty_ad_reports = self.spark.createDataFrame(
            [], get_schema_ddl("ad_reports")
        ).limit(0)
        inputs = Tables.of(order_lines=order_lines, ad_reports=empty_ad_reports)
        while self.through is None or self.through < end_date:
            with Scratch(self.spark) as scratch, self._tables.together():
                materialize = scratch.keep
                intervals = (
                    self._next_day(inputs, materialize)
                    if self.through
                    else self._past(inputs, end_date, materialize)
                )
                self._tables.commit(
                    replaced={_CURRENT: intervals.where(advice.IS_CURRENT)},
                    appended={_ENDED: intervals.where(f"NOT {advice.IS_CURRENT}")},
                )

    def _past(
        self, inputs: Tables, end_date: date, materialize: Materializer
    ) -> DataFrame:
        def build_intervals() -> DataFrame:
            sales = ledger.filter_through_date(
                ledger.sales(ledger.to_ledger_entries(inputs["order_lines"])), end_date
            )
            daily_advice = advice.compute_advice_history(
                materialize(ledger.cluster_by_product(ledger.daily_prices(sales))),
                end_date,
                self._window.policy,
            )
            return materialize(advice.merge_advice_intervals(daily_advice, end_date))

        intervals, _ = run_concurrently(
            self.spark, build_intervals, lambda: self._window.advance(inputs, end_date)
        )
        return intervals

    def _next_day(self, inputs: Tables, materialize: Materializer) -> DataFrame:
        today = self.through + timedelta(days=1)
        self._window.advance(inputs, today)
        new_advice = select_modeled_products(
            self._window.analytics(inputs).revenue_model, *advice.ADVICE_COLUMNS
        )
        combined = union_by_name(
            [
                self._tables[_CURRENT],
                derive_columns(new_advice, valid_from=day(today), valid_to=day(today)),
            ]
        )
        return materialize(advice.merge_advice_intervals(combined, today))
