"""Streaming monitor for open price experiments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.functions.formulas import day, money, safe_divide
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.keys import PRODUCT_KEY
from priceloom.operators import ledger
from priceloom.plans.experiments import IS_OPEN, with_trial_period
from priceloom.plans.periods import daily_sales_vs_price
from priceloom.storage.layouts import Layout
from priceloom.streaming.live import LiveTable

_EXPERIMENT_KEY = ("experiment_id", *PRODUCT_KEY, "tested_price")
_TOTAL_AGGREGATES = {
    "orders": "coalesce(sum(orders), 0)",
    "units": "coalesce(sum(units), 0)",
    "revenue": money("coalesce(sum(revenue), 0)"),
    "discounted_lines": "coalesce(sum(discounted_lines), 0)",
    "first_discount_date": "min(first_discount_date)",
    "units_at_price": "sum(units_at_price)",
}


class LiveExperimentMonitor(LiveTable):
    """Tracks sales, discounts and validity for every running, open experiment from a stream of order lines.

    Each experiment's row holds one partial aggregate for all days through today, plus one per future date that
    already has order lines. Those are included from their ``due`` date onward, even if no batch arrives that day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        experiments_df: DataFrame,
        today: date | None = None,
    ):
        super().__init__(
            spark, path, Layout.by_seller(spark, (*PRODUCT_KEY, "experiment_id")), today
        )
        open_trials_df = with_trial_period(
            derive_columns(experiments_df.where(IS_OPEN), experiment_id="id"), date.max
        )
        self._trials = open_trials_df.selectExpr(
            *_EXPERIMENT_KEY, "price", "first_day", "last_day"
        )

    def prepare(self, empty_df: DataFrame) -> None:
        if not self.totals.exists():
            self.totals.replace(
                self.combine(union_by_name([self.reduce(empty_df), self._trials]))
            )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        daily_sales_df = daily_sales_vs_price(
            self._trials, ledger.sales(ledger.to_ledger_entries(batch_df)), self.today
        )
        discount_exprs = {
            "discounted_lines": "lines_below",
            "first_discount_date": "if(lines_below > 0, order_date, NULL)",
        }
        return self._gather(
            derive_columns(
                daily_sales_df, due="order_date", orders="lines", **discount_exprs
            )
        )

    def combine(self, totals_df: DataFrame) -> DataFrame:
        return self._gather(
            totals_df.selectExpr(*_EXPERIMENT_KEY, "inline_outer(parts)")
        )

    def read(self) -> DataFrame:
        due_parts_expr = (
            f"filter(parts, part -> part.due IS NULL OR part.due <= {day(self.today)})"
        )
        totals_df = aggregate_by(
            self.totals.read().selectExpr(
                *_EXPERIMENT_KEY, f"inline_outer({due_parts_expr})"
            ),
            _EXPERIMENT_KEY,
            **_TOTAL_AGGREGATES,
        )
        return derive_columns(
            totals_df, validity_score=safe_divide("units_at_price", "units")
        ).drop("units_at_price")

    def _gather(self, partials_df: DataFrame) -> DataFrame:
        normalized_df = derive_columns(
            partials_df, due=f"if(due > {day(self.today)}, due, NULL)"
        )
        merged_df = aggregate_by(
            normalized_df, (*_EXPERIMENT_KEY, "due"), **_TOTAL_AGGREGATES
        )
        return aggregate_by(
            merged_df,
            _EXPERIMENT_KEY,
            parts=f"collect_list(struct(due, {', '.join(_TOTAL_AGGREGATES)}))",
        )
