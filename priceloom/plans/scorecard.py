"""Progress metrics per price plan: recommended, repriced and tested item counts, and trial uplift."""

from datetime import date

from pyspark.sql import DataFrame

from priceloom.functions.formulas import fine_money, money, over
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.plans.constraints import PlanTables
from priceloom.plans.experiments import with_trial_period, with_uplift
from priceloom.plans.recommendations import with_outcomes
from priceloom.sources.schemas import EXPERIMENTS, ITEMS, PLANS, RECOMMENDATIONS

_COUNTS = {
    "items": "count(*)",
    "advised_items": "count(was_adopted)",
    "adopted_items": "count_if(was_adopted)",
    "tested_items": "count(was_undercut)",
    "successful_items": "count_if(goal_met)",
    "contaminated_items": "count_if(was_undercut)",
}
_UPLIFTS = {
    "revenue_uplift": money("sum(revenue_uplift)"),
    "profit_uplift": fine_money("sum(profit_uplift)"),
}


def plan_scorecard(
    plan_tables: PlanTables,
    sales: DataFrame,
    ad_reports: DataFrame,
    costs: DataFrame,
    today: date,
) -> DataFrame:
    """Return one row per plan and item marketplace. Plans without items get a null marketplace.

    Each item counts once per column. It is adopted if it sold at any recommended price, and is evaluated on its
    latest completed trial of at least one day. Uplifts include contaminated trials.
    """
    outcomes = with_outcomes(
        plan_tables[RECOMMENDATIONS].where("plan_item_id IS NOT NULL"), sales, today
    )
    adoption = aggregate_by(
        outcomes, ["plan_item_id"], was_adopted="count(first_day_at_price) > 0"
    )
    trial_results = with_uplift(
        _latest_trials(plan_tables[EXPERIMENTS], today), sales, ad_reports, costs
    )

    items = plan_tables[ITEMS].selectExpr(
        "id AS plan_item_id", "plan_id", "marketplace"
    )
    for item_metrics in (
        adoption,
        trial_results.select("plan_item_id", "goal_met", "was_undercut", *_UPLIFTS),
    ):
        items = items.join(item_metrics, "plan_item_id", "left")
    totals = aggregate_by(items, ("plan_id", "marketplace"), **_COUNTS, **_UPLIFTS)
    plans = (
        plan_tables[PLANS]
        .selectExpr("id AS plan_id", "user_id", "status")
        .join(totals, "plan_id", "left")
    )
    count_exprs = (f"coalesce({name}, 0) AS {name}" for name in _COUNTS)
    return plans.selectExpr(
        "plan_id", "marketplace", "user_id", "status", *count_exprs, *_UPLIFTS
    )


def _latest_trials(experiments: DataFrame, today: date) -> DataFrame:
    completed = experiments.where("status = 'completed' AND plan_item_id IS NOT NULL")
    trials = with_trial_period(completed, today).where("days > 0")
    return derive_columns(
        trials, age=f"row_number() {over(['plan_item_id'], 'started_at DESC, id DESC')}"
    ).where("age = 1")
