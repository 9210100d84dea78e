"""Price recommendations within seller-defined guardrails, and the outcomes of past recommendations."""

from datetime import date

from pyspark.sql import DataFrame

from priceloom.functions.curves import select_best_candidate
from priceloom.functions.formulas import day, money, over, utc_date
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join, date_range_join
from priceloom.functions.keys import PRODUCT_KEY, PRODUCT_DAY_KEY
from priceloom.operators.orders import valid_orders
from priceloom.operators.profit import CANDIDATE_PROFIT
from priceloom.operators.revenue import CANDIDATE_REVENUE
from priceloom.plans.constraints import IS_ACTIVE
from priceloom.plans.periods import PERIOD_DAYS, with_period_metrics
from priceloom.policy import TOLERANCE, WINDOW_DAYS

ALLOWED_RANGE_COLUMNS = ("min_allowed_price", "max_allowed_price")

_REASON = """CASE
    WHEN improves THEN concat('The allowed price with the highest expected ', goal, '.')
    WHEN goal NOT IN ('revenue', 'profit') THEN 'Only revenue and profit can be optimised.'
    WHEN current_price IS NULL THEN 'The product has no recent sales.'
    WHEN points IS NULL THEN 'There are too few sales or steady prices for a demand curve.'
    WHEN c IS NULL THEN 'No candidate price lies within the allowed range.'
    WHEN goal = 'profit' AND NOT has_complete_costs THEN 'The costs of the product are incomplete.'
    ELSE concat('No allowed price is expected to raise ', goal, '.') END"""


def items_with_guardrails(
    plans: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Join the active items of active plans to ``products`` and add their allowed price range.

    ``products`` must have a ``current_price`` column. Items without a current price get null bounds and allow no price.
    """
    active_plans = plans.where(IS_ACTIVE).selectExpr("id AS plan_id")
    active_items = lookup_join(
        items.where(IS_ACTIVE), active_plans, ["plan_id"], "left_semi"
    )
    return derive_columns(
        lookup_join(
            active_items, products.drop("asin", "currency_code"), PRODUCT_KEY, "left"
        ),
        plan_item_id="id",
        min_allowed_price="CAST(current_price * (100 - min_price_delta_percent) * 0.01 AS DECIMAL(18, 2))",
        max_allowed_price="CAST(current_price * (100 + max_price_delta_percent) * 0.01 AS DECIMAL(18, 2))",
    )


def price_guardrails(items: DataFrame) -> DataFrame:
    """Select each item's allowed price range from the output of :func:`items_with_guardrails`."""
    return items.selectExpr(
        "plan_item_id",
        "plan_id",
        *PRODUCT_KEY,
        "goal",
        "current_price",
        *ALLOWED_RANGE_COLUMNS,
    )


def price_recommendations(items: DataFrame) -> DataFrame:
    """Recommend the allowed candidate price that maximizes each item's goal, or give the reason to hold.

    Expects the output of :func:`items_with_guardrails` applied to the profit model of all products.
    """
    allowed_candidates = derive_columns(
        items,
        allowed="filter(candidates, c -> c.price BETWEEN min_allowed_price AND max_allowed_price)",
    )
    objective = f"CASE goal WHEN 'revenue' THEN {CANDIDATE_REVENUE} WHEN 'profit' THEN {CANDIDATE_PROFIT} END"
    scored_items = derive_columns(
        derive_columns(
            allowed_candidates, c=select_best_candidate("allowed", objective)
        ),
        recommended_price="c.price",
        expected_revenue_60d=CANDIDATE_REVENUE,
        expected_profit_60d=CANDIDATE_PROFIT,
        expected_revenue_uplift="expected_revenue_60d - double(current_revenue_60d)",
        expected_profit_uplift="expected_profit_60d - double(current_profit_60d)",
        improves=f"""CASE goal WHEN 'revenue' THEN expected_revenue_uplift
                               WHEN 'profit' THEN expected_profit_uplift END > {TOLERANCE}""",
    )

    def null_unless_improved(*columns: str) -> list[str]:
        return [f"if(improves, {column}, NULL) AS {column}" for column in columns]

    return scored_items.selectExpr(
        "plan_item_id",
        *PRODUCT_KEY,
        "asin",
        "currency_code",
        "goal",
        "if(improves, 'model_based', 'hold') AS algorithm_mode",
        "'new' AS status",
        "current_price",
        *null_unless_improved("recommended_price"),
        *ALLOWED_RANGE_COLUMNS,
        "pricing_evidence_score",
        "pricing_evidence_label",
        "int(modeling_price_points) AS modeling_price_points",
        "int(effective_price_points) AS effective_price_points",
        *null_unless_improved(
            "expected_revenue_60d",
            "expected_profit_60d",
            "expected_revenue_uplift",
            "expected_profit_uplift",
        ),
        f"{_REASON} AS reason",
    )


def with_outcomes(
    recommendations: DataFrame, sales: DataFrame, today: date
) -> DataFrame:
    """Return the recommendations that have a price, with their product's sales metrics for the following 60 days."""
    created_date = utc_date("created_at")
    outcome_periods = derive_columns(
        recommendations.where("recommended_price IS NOT NULL"),
        first_day=f"date_add({created_date}, 1)",
        last_day=f"least(date_add({created_date}, {WINDOW_DAYS}), {day(today)})",
        price="recommended_price",
    )
    return with_period_metrics(outcome_periods, ["id"], sales)


def recommendation_outcomes(
    recommendations: DataFrame, sales: DataFrame, today: date
) -> DataFrame:
    """Report whether each recommended price was adopted in the following 60 days, and the actual revenue."""
    return derive_columns(
        with_outcomes(recommendations, sales, today), days_observed=PERIOD_DAYS
    ).selectExpr(
        "id AS recommendation_id",
        *PRODUCT_KEY,
        "recommended_price",
        "days_observed",
        "first_day_at_price AS adopted_on",
        "units",
        "units_at_price",
        "revenue AS actual_revenue",
        f"if(days_observed = {WINDOW_DAYS}, {money('revenue - expected_revenue_60d')}, NULL) AS revenue_error",
    )


def guardrail_breaches(
    order_lines: DataFrame, recommendations: DataFrame, today: date
) -> DataFrame:
    """Return order lines priced outside the range of the accepted recommendation in effect on the order date.

    A recommendation is in effect from the day after its creation until a newer one supersedes it.
    """
    accepted = derive_columns(
        recommendations.where("status = 'accepted'"),
        first_day=f"date_add({utc_date('created_at')}, 1)",
    )
    latest_per_day = aggregate_by(
        accepted,
        (*PRODUCT_KEY, "first_day"),
        advice=f"max(struct(created_at, id, {', '.join(ALLOWED_RANGE_COLUMNS)}))",
    )
    next_first_day = f"lead(first_day) {over(PRODUCT_KEY, 'first_day')}"
    effective_periods = derive_columns(
        latest_per_day,
        last_day=f"coalesce(date_sub({next_first_day}, 1), {day(date.max)})",
    )
    # At most one period per product and day keeps the build side small; a shuffle hash join avoids sorting the lines.
    checked_lines = derive_columns(
        date_range_join(
            valid_orders(order_lines).where("price > 0"),
            effective_periods.hint("shuffle_hash"),
            PRODUCT_KEY,
            today,
        ),
        side="""CASE WHEN price < advice.min_allowed_price THEN 'below'
                     WHEN price > advice.max_allowed_price THEN 'above' END""",
        allowed_price="if(side = 'below', advice.min_allowed_price, advice.max_allowed_price)",
    )
    return checked_lines.where("side IS NOT NULL").selectExpr(
        "id",
        *PRODUCT_DAY_KEY,
        "price",
        "advice.id AS recommendation_id",
        "side",
        "allowed_price",
        f"{money('(price - allowed_price) * quantity')} AS revenue_gap",
    )
