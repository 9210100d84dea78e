"""Selection of the next price to test for each plan item.

The value of a test is its potential gain, since a better price is kept and a worse one is reverted. The
selected price therefore maximises expected improvement under the product's elasticity posterior, times
the probability that the seller accepts a price change of that size.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from priceloom.functions.formulas import day, safe_divide
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY
from priceloom.plans.experiments import (
    MEASUREMENT_COLUMNS,
    IS_OPEN,
    trials_and_baselines,
    with_trial_period,
)
from priceloom.plans.periods import with_period_metrics
from priceloom.plans.recommendations import ALLOWED_RANGE_COLUMNS
from priceloom.policy import WINDOW_DAYS
from priceloom.storage.scratch import materialize

# Number of grid steps across the allowed price range.
_PRICE_GRID_STEPS = 10
# Prices within this relative distance are treated as the same test.
_PRICE_BAND_WIDTH = 0.02
# A trial is valid if at least this fraction of its units sold at the tested price.
_MIN_VALIDITY_SCORE = 0.5
# Variance of log demand between two periods at the same price, in excess of Poisson noise.
_ELASTICITY_DRIFT = 0.02
# Assumed potential change in log demand from switching ads on or off.
_AD_SPEND_EFFECT = 0.5
# Run each test long enough to estimate elasticity to this standard error, clamped to one to four weeks.
_TARGET_STANDARD_ERROR = 0.5
_SHORTEST_TEST, _LONGEST_TEST = 7, 28


def _price_change_band(price: str, current_price: str) -> str:
    """Bin a relative price change into 5% steps, clamped to [-6, 6]."""
    return f"int(least(6, greatest(-6, round(try_divide(20 * ({price} - {current_price}), {current_price})))))"


def _price_band(price: str) -> str:
    return f"floor(ln({price}) / {_PRICE_BAND_WIDTH})"


def _finished_trials(
    experiments: DataFrame, sales: DataFrame, ad_reports: DataFrame, today: date
) -> DataFrame:
    """Return completed, valid trials with their observed changes in log price and log units.

    A trial's ``noise`` increases with any change in ad spend, which confounds the price effect.
    """
    trials = with_trial_period(experiments, today).where(
        f"days > 0 AND last_day < {day(today)}"
    )
    periods = trials_and_baselines(trials).drop(*MEASUREMENT_COLUMNS)
    period_key = ["id", "baseline"]
    period_metrics = with_period_metrics(periods, period_key, sales, ad_reports)
    sign = "if(baseline, -1, 1)"
    ad_spend_change = safe_divide(f"sum({sign} * ads_spend)", "sum(abs(ads_spend))")
    trial_results = aggregate_by(
        period_metrics.where("units > 0 AND revenue > 0"),
        ("id", *PRODUCT_KEY, "tested_price"),
        carried_out=f"count(*) = 2 AND bool_or(NOT baseline AND units_at_price >= {_MIN_VALIDITY_SCORE} * units)",
        last_day="max(last_day)",
        price_change=f"sum({sign} * ln(revenue / units))",
        units_change=f"sum({sign} * ln(units))",
        noise=f"sum(1 / units) + {_ELASTICITY_DRIFT} + pow({_AD_SPEND_EFFECT} * coalesce({ad_spend_change}, 0), 2)",
    )
    return trial_results.where("carried_out").drop("carried_out")


def _posterior_elasticities(
    elasticities: DataFrame, trials: DataFrame, today: date
) -> DataFrame:
    """Update the elasticities with trials that predate the modeling window, as later ones are already included."""
    older_trials = trials.where(
        f"last_day <= {day(today - timedelta(days=WINDOW_DAYS))}"
    )
    trial_stats = aggregate_by(
        older_trials,
        PRODUCT_KEY,
        information="sum(price_change * price_change / noise)",
        score="sum(price_change * units_change / noise)",
    )
    precision_ratio = "(1 + variance * coalesce(information, 0))"
    return elasticities.join(trial_stats, list(PRODUCT_KEY), "left").selectExpr(
        *PRODUCT_KEY,
        f"(elasticity + variance * coalesce(score, 0)) / {precision_ratio} AS elasticity",
        f"sqrt(variance / {precision_ratio}) AS elasticity_std_error",
    )


def _acceptance_rates(recommendations: DataFrame) -> DataFrame:
    """Return the smoothed acceptance rate of resolved recommendations for each of the 13 price change bands."""
    resolved = recommendations.where(
        "status IN ('accepted', 'dismissed', 'expired') AND recommended_price > 0 AND current_price > 0"
    )
    binned = derive_columns(
        resolved, move_band=_price_change_band("recommended_price", "current_price")
    )
    return aggregate_by(
        binned,
        ["move_band"],
        acceptance="(count_if(status = 'accepted') + 1) / (count(*) + 2)",
    )


def _untried_prices(items: DataFrame, trials: DataFrame) -> DataFrame:
    grid_price = f"min_allowed_price + (max_allowed_price - min_allowed_price) * step / {_PRICE_GRID_STEPS}"
    candidates = derive_columns(
        derive_columns(items, step=f"explode(sequence(0, {_PRICE_GRID_STEPS}))"),
        test_price=f"CAST({grid_price} AS DECIMAL(18, 2))",
        move=f"{safe_divide('test_price', 'current_price')} - 1",
        price_band=_price_band("test_price"),
    ).where(
        f"test_price > 0 AND min_allowed_price <= max_allowed_price AND abs(move) >= {_PRICE_BAND_WIDTH}"
    )
    tested_bands = trials.selectExpr(
        *PRODUCT_KEY, f"{_price_band('tested_price')} AS price_band"
    ).distinct()
    return lookup_join(
        candidates, tested_bands, (*PRODUCT_KEY, "price_band"), "left_anti"
    )


def _with_expected_gain(candidates: DataFrame) -> DataFrame:
    """Add each candidate price's expected 60-day ``gain`` and expected ``improvement``, which counts losses as zero."""
    unit_value_template = "double(if(goal = 'profit', {0} * (1 - amazon_fee_percent / 100) - cogs - fba_fee, {0}))"
    current_unit_value = unit_value_template.format("current_price")
    test_unit_value = unit_value_template.format("test_price")
    # Expected improvement is E[max(gain, 0)] for a normal gain, using the logistic approximation to the normal.
    return derive_columns(
        candidates,
        gain=f"units_sold * (greatest(0, 1 + least(elasticity, 0) * move) * {test_unit_value} - {current_unit_value})",
        doubt=f"abs(units_sold * elasticity_std_error * move * {test_unit_value}) / 1.702",
        improvement=f"greatest(0, gain) + coalesce(doubt * log1p(exp(-{safe_divide('abs(gain)', 'doubt')})), 0)",
    )


def _with_eligibility(
    items: DataFrame, posteriors: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Add each item's posterior elasticity and ``obstacle``, the reason it cannot be tested now (null if eligible)."""
    experiment_status = aggregate_by(
        experiments, PRODUCT_KEY, busy=f"bool_or({IS_OPEN})"
    )
    return derive_columns(
        lookup_join(
            items,
            posteriors.join(experiment_status, list(PRODUCT_KEY), "left"),
            PRODUCT_KEY,
            "left",
        ),
        obstacle="""CASE WHEN goal NOT IN ('revenue', 'profit') THEN 'unknown_goal'
                         WHEN elasticity IS NULL OR units_sold <= 0 THEN 'no_recent_sales'
                         WHEN goal = 'profit' AND NOT has_complete_costs THEN 'missing_costs'
                         WHEN busy THEN 'experiment_running' END""",
    )


def next_price_experiments(
    items: DataFrame,
    elasticities: DataFrame,
    recommendations: DataFrame,
    experiments: DataFrame,
    sales: DataFrame,
    ad_reports: DataFrame,
    today: date,
) -> DataFrame:
    """Return each plan item's next allowed, untested price and test duration, or the reason there is none.

    ``items`` must include their price guardrails and their product's ``units_sold`` and unit costs.
    """
    trials = materialize(_finished_trials(experiments, sales, ad_reports, today))
    items_with_eligibility = materialize(
        _with_eligibility(
            items, _posterior_elasticities(elasticities, trials, today), experiments
        )
    )
    candidates = derive_columns(
        _with_expected_gain(
            _untried_prices(items_with_eligibility.where("obstacle IS NULL"), trials)
        ),
        move_band=_price_change_band("test_price", "current_price"),
    ).join(broadcast(_acceptance_rates(recommendations)), "move_band", "left")
    best_candidates = aggregate_by(
        derive_columns(candidates, acceptance="coalesce(acceptance, 0.5D)"),
        ["plan_item_id"],
        best="""max_by(struct(test_price, move, gain, improvement, acceptance),
                       struct(round(acceptance * improvement, 6), round(gain, 6), test_price))""",
    )
    days_needed = safe_divide(
        f"2 * {WINDOW_DAYS}",
        f"units_sold * pow(best.move * {_TARGET_STANDARD_ERROR}, 2)",
    )
    return items_with_eligibility.join(
        best_candidates, "plan_item_id", "left"
    ).selectExpr(
        "plan_item_id",
        *PRODUCT_KEY,
        "goal",
        "current_price",
        *ALLOWED_RANGE_COLUMNS,
        "elasticity",
        "elasticity_std_error",
        "coalesce(obstacle, if(best IS NULL, 'no_untried_price', 'test')) AS decision",
        "best.test_price",
        f"if(best IS NULL, NULL, int(least({_LONGEST_TEST}, greatest({_SHORTEST_TEST}, {days_needed})))) AS test_days",
        "best.gain AS expected_gain_60d",
        "best.improvement AS expected_improvement_60d",
        "best.acceptance AS acceptance_probability",
    )
