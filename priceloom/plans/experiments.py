"""Price experiment metrics and uplift against the pre-experiment baseline."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from priceloom.functions.formulas import (
    day,
    fine_money,
    money,
    over,
    safe_divide,
    utc_date,
)
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join, disable_broadcast
from priceloom.functions.keys import PRODUCT_KEY
from priceloom.operators.costs import profit_before_ads, with_costs
from priceloom.plans.periods import PERIOD_DAYS, with_period_metrics

IS_OPEN = "status = 'running' AND ended_at IS NULL"
MEASUREMENT_COLUMNS = (
    "orders",
    "units",
    "revenue",
    "ads_spend",
    "profit",
    "discount_contaminated",
    "validity_score",
)

_CASTS = {"units": str, "revenue": money, "profit": fine_money}
# Aggregate expressions over a trial's test and baseline periods.
_BASELINE_COMPARISON = {
    **{f"baseline_{name}": f"max(if(baseline, {name}, NULL))" for name in _CASTS},
    **{
        f"{name}_uplift": cast(f"sum(if(baseline, -{name}, {name}))")
        for name, cast in _CASTS.items()
    },
}


def with_trial_period(experiments: DataFrame, today: date) -> DataFrame:
    """Add each experiment's period: its start date through the day before it ended, or ``today`` if it has no end."""
    return derive_columns(
        experiments,
        first_day=utc_date("started_at"),
        last_day=f"coalesce(date_sub({utc_date('ended_at')}, 1), {day(today)})",
        days=PERIOD_DAYS,
        price="tested_price",
    )


def _measure_periods(
    periods: DataFrame,
    key_columns: Sequence[str],
    sales: DataFrame,
    ad_reports: DataFrame,
    costs: DataFrame,
) -> DataFrame:
    return derive_columns(
        with_costs(
            with_period_metrics(
                periods.drop(*MEASUREMENT_COLUMNS), key_columns, sales, ad_reports
            ),
            disable_broadcast(costs),
        ),
        orders="lines",
        profit=fine_money(f"{profit_before_ads('units', 'revenue')} - ads_spend"),
        discount_contaminated="coalesce(lowest_price < tested_price, false)",
        validity_score=safe_divide("units_at_price", "units"),
    )


def experiment_results(
    experiments: DataFrame,
    sales: DataFrame,
    ad_reports: DataFrame,
    costs: DataFrame,
    today: date,
) -> DataFrame:
    """Recompute the metrics of every experiment.

    A trial is contaminated if any sale was below the tested price. Its validity score is the share of
    units sold at exactly that price.
    """
    metrics = _measure_periods(
        with_trial_period(experiments, today), ["id"], sales, ad_reports, costs
    )
    return metrics.selectExpr(
        "id AS experiment_id",
        *PRODUCT_KEY,
        "tested_price",
        "days",
        *MEASUREMENT_COLUMNS,
    )


def with_results(experiments: DataFrame, results: DataFrame) -> DataFrame:
    """Update experiment metrics from ``results``. Experiments without a matching result are unchanged."""
    updates = results.selectExpr(
        "experiment_id AS id", f"struct({', '.join(MEASUREMENT_COLUMNS)}) AS fresh"
    )
    merge_exprs = {
        name: f"if(fresh IS NULL, {name}, fresh.{name})" for name in MEASUREMENT_COLUMNS
    }
    return derive_columns(experiments.join(updates, "id", "left"), **merge_exprs)


def trials_and_baselines(trials: DataFrame) -> DataFrame:
    """Explode each trial into its test period and the immediately preceding ``baseline`` period of equal length."""
    return derive_columns(
        derive_columns(trials, baseline="explode(array(false, true))"),
        first_day="date_sub(first_day, if(baseline, days, 0))",
        last_day="date_sub(last_day, if(baseline, days, 0))",
    )


def _with_overlap_counts(trials: DataFrame) -> DataFrame:
    """Count each trial's overlaps with other trials of the same product, avoiding a pairwise self-join.

    The count is the trials started by its last day, minus those that ended before its first day, minus itself.
    """
    boundaries = trials.selectExpr(
        *PRODUCT_KEY, "stack(2, first_day, 1, last_day, 0) AS (edge, begins)"
    )
    daily_counts = aggregate_by(
        boundaries,
        (*PRODUCT_KEY, "edge"),
        beginning="sum(begins)",
        ending="sum(1 - begins)",
    )
    running_window = over(PRODUCT_KEY, "edge")
    running_counts = derive_columns(
        daily_counts,
        begun=f"sum(beginning) {running_window}",
        already_over=f"sum(ending) {running_window} - ending",
    )
    for date_column, count_column in (
        ("last_day", "begun"),
        ("first_day", "already_over"),
    ):
        boundary_counts = running_counts.selectExpr(
            *PRODUCT_KEY, f"edge AS {date_column}", count_column
        )
        trials = lookup_join(
            trials, disable_broadcast(boundary_counts), (*PRODUCT_KEY, date_column)
        )
    return derive_columns(trials, overlapping="begun - already_over - 1")


def with_uplift(
    trials: DataFrame, sales: DataFrame, ad_reports: DataFrame, costs: DataFrame
) -> DataFrame:
    """Add baseline and uplift metrics, ``goal_met`` and the ``was_undercut`` discount flag to each trial."""
    period_metrics = _measure_periods(
        trials_and_baselines(trials), ["id", "baseline"], sales, ad_reports, costs
    )
    uplift = aggregate_by(
        period_metrics,
        ["id"],
        **_BASELINE_COMPARISON,
        was_undercut="bool_or(discount_contaminated AND NOT baseline)",
    )
    goal_met = "CASE goal WHEN 'revenue' THEN revenue_uplift > 0 WHEN 'profit' THEN profit_uplift > 0 END"
    return derive_columns(
        trials.join(disable_broadcast(uplift), "id"), goal_met=goal_met
    )


def experiment_uplift(
    experiments: DataFrame,
    sales: DataFrame,
    ad_reports: DataFrame,
    costs: DataFrame,
    today: date,
) -> DataFrame:
    """Compare each trial of at least one day with its baseline and count overlapping trials that may confound it."""
    trials = with_trial_period(experiments, today).where("days > 0")
    overlaps = _with_overlap_counts(trials).select("id", "overlapping")
    uplift = with_uplift(trials, sales, ad_reports, costs).join(
        disable_broadcast(overlaps), "id"
    )
    return uplift.selectExpr(
        "id AS experiment_id",
        *PRODUCT_KEY,
        "goal",
        "days",
        *_BASELINE_COMPARISON,
        "overlapping",
        "goal_met",
    )
