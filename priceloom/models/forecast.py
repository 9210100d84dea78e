"""Two-week daily demand forecasts for products with enough sales history.

A forecast is the product's recent level times a weekday factor times a correction for its regime. The regime
reflects its sales volume, or how unlikely its current sales gap is, which indicates a stock-out. Factors and
corrections are fitted across all products by backtesting earlier two-week periods. Each correction is a
weighted median, which minimises absolute error, and is computed from a histogram of bounded size.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from priceloom.functions.formulas import day, threshold_case, over
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.keys import PRODUCT_KEY
from priceloom.operators.ledger import daily_totals
from priceloom.policy import DEFAULT_POLICY, WINDOW_DAYS, Policy
from priceloom.storage.scratch import materialize

HORIZON_DAYS = 14

# Backtest origins, in days before the cutoff. Whole weeks keep the weekdays aligned.
_BACKTEST_OFFSET_DAYS = (14, 28, 42)
_DAILY_DECAY = 0.5 ** (1 / 21)
# Cap daily units at this multiple of a typical day to limit the influence of bulk orders.
_OUTLIER_CAP = 3
# Cap each product's training weight at this many units per day.
_MAX_WEIGHT = 8
_VOLUME_REGIMES = {1: "slow", 2: "steady", 4: "fast", 16: "best-selling"}
_MIN_EXAMPLES = 3 * HORIZON_DAYS
# Pseudo-count of units added to every weekday, which shrinks the factors towards one for small samples.
_WEEKDAY_PRIOR = 50


def demand_forecast(
    sales: DataFrame, cutoff: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast whole units for the days after ``cutoff``, training on sales up to that date.

    Each row includes the actual units and the product's 60-day mean as a baseline.
    """
    features = materialize(_build_forecast_features(sales, cutoff, policy))
    horizon_steps = derive_columns(
        derive_columns(features, step=f"explode(sequence(1, {HORIZON_DAYS}))"),
        actual_units="coalesce(outcome[step], 0)",
        weekday="step % 7",
    )
    train_filter = "origin > 0 AND level > 0"
    # Broadcast both fitted tables, which are tiny: seven weekdays and seven regimes.
    seasonal_forecasts = derive_columns(
        horizon_steps.join(
            broadcast(_weekday_factors(horizon_steps.where(train_filter))),
            "weekday",
            "left",
        ),
        expected="level * coalesce(factor, 1)",
    )
    corrections = broadcast(_correction_factors(seasonal_forecasts.where(train_filter)))
    return (
        seasonal_forecasts.where("origin = 0")
        .join(corrections, "regime", "left")
        .selectExpr(
            *PRODUCT_KEY,
            f"date_add({day(cutoff)}, step) AS forecast_date",
            "actual_units",
            "baseline_units",
            "round(expected * coalesce(correction, if(regime = 'stopped', 0.5, 1))) AS forecast_units",
        )
    )


def _build_forecast_features(
    sales: DataFrame, cutoff: date, policy: Policy
) -> DataFrame:
    """Build point-in-time features per eligible product and origin, with actual units by days ahead in ``outcome``."""
    start_date = cutoff - timedelta(max(_BACKTEST_OFFSET_DAYS) + WINDOW_DAYS - 1)
    end_date = cutoff + timedelta(HORIZON_DAYS)
    daily_sales = daily_totals(
        sales.where(f"order_date BETWEEN {day(start_date)} AND {day(end_date)}")
    )
    sales_with_age = derive_columns(
        daily_sales, age=f"datediff({day(cutoff)}, order_date)"
    )
    series = aggregate_by(
        sales_with_age, PRODUCT_KEY, days="sort_array(collect_list(struct(age, units)))"
    )
    origins = derive_columns(
        series, origin=f"explode(array{(0, *_BACKTEST_OFFSET_DAYS)})"
    )
    history = derive_columns(
        origins,
        seen=f"filter(days, d -> d.age - origin BETWEEN 0 AND {WINDOW_DAYS - 1})",
    )
    history_stats = derive_columns(
        history.where(f"size(seen) >= {policy.qualifying_days}"),
        total="aggregate(seen, 0L, (so_far, d) -> so_far + d.units)",
        newest="seen[0].age",
        span="element_at(seen, -1).age - newest + 1",
        spike=f"{_OUTLIER_CAP} * total / size(seen)",
    )
    weighted_units = (
        f"greatest(0, least(d.units, spike)) * pow({_DAILY_DECAY}D, d.age - newest)"
    )
    total_weight = f"(1 - pow({_DAILY_DECAY}D, span)) / (1 - {_DAILY_DECAY}D)"
    features = derive_columns(
        history_stats,
        level=f"aggregate(seen, 0D, (so_far, d) -> so_far + {weighted_units}) / ({total_weight})",
        # Negative log probability of a sales gap this long while the product is in stock.
        surprise="(origin - newest) * ln(greatest(0.02, 1 - size(seen) / span))",
    )
    horizon_sales = f"filter(days, d -> origin - d.age BETWEEN 1 AND {HORIZON_DAYS})"
    return features.selectExpr(
        *PRODUCT_KEY,
        "origin",
        "level",
        f"total / {WINDOW_DAYS} AS baseline_units",
        f"""CASE WHEN surprise >= 7 THEN 'stopped' WHEN surprise >= 3.5 THEN 'faltering'
                 ELSE {threshold_case("level", _VOLUME_REGIMES, "rare")} END AS regime""",
        f"map_from_entries(transform({horizon_sales}, d -> struct(origin - d.age, d.units))) AS outcome",
    )


def _weekday_factors(examples: DataFrame) -> DataFrame:
    # Sum integer hundredths so the result does not depend on row order.
    capped_units = f"least(greatest(actual_units / level, 0), {_OUTLIER_CAP}) * least(level, {_MAX_WEIGHT})"
    totals = aggregate_by(
        examples,
        [],
        **{
            f"on_{n}": f"sum(if(weekday = {n}, bigint(100 * {capped_units}), 0)) / 100 + {_WEEKDAY_PRIOR}"
            for n in range(7)
        },
    )
    weekly_total = " + ".join(totals.columns)
    factors = ", ".join(f"7 * {name} / ({weekly_total})" for name in totals.columns)
    return totals.selectExpr(f"posexplode(array({factors})) AS (weekday, factor)")


def _correction_factors(examples: DataFrame) -> DataFrame:
    binned = derive_columns(
        examples,
        ratio=f"round(least(greatest(actual_units / expected, 0), {_OUTLIER_CAP}), 2)",
    )
    histogram = aggregate_by(
        binned,
        ("regime", "ratio"),
        examples="count(*)",
        weight=f"sum(ceil(100 * least(expected, {_MAX_WEIGHT})))",
    )
    regime_key = ["regime"]
    is_upper_half = (
        f"2 * sum(weight) {over(regime_key, 'ratio')} >= sum(weight) {over(regime_key)}"
    )
    return aggregate_by(
        derive_columns(histogram, upper_half=is_upper_half),
        regime_key,
        correction=f"if(sum(examples) >= {_MIN_EXAMPLES}, min(if(upper_half, ratio, NULL)), NULL)",
    )
