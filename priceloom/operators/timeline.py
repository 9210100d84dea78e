"""Per-product time series metrics.

Order lines are first aggregated to one row per product and day, so window partition size is bounded
by the number of days, regardless of sales volume.
"""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import money, over, divide_if_positive, safe_divide
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.keys import PRODUCT_KEY, PRODUCT_DAY_KEY
from priceloom.operators.ledger import daily_totals, main_prices
from priceloom.policy import DEFAULT_POLICY, WINDOW_DAYS, Policy

_PRODUCT_DATE_WINDOW = over(PRODUCT_KEY, "order_date")


def trailing_sum(expression: str) -> str:
    """Build SQL for a product's trailing 60-day sum.

    Subtracts two running sums because a sliding frame would be re-aggregated for every row.
    """
    expired_window = over(
        PRODUCT_KEY,
        "order_date",
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {WINDOW_DAYS} PRECEDING",
    )
    return f"(sum({expression}) {_PRODUCT_DATE_WINDOW} - coalesce(sum({expression}) {expired_window}, 0))"


def price_change_impact(sales: DataFrame) -> DataFrame:
    """Group consecutive selling days with the same main price into periods and compute elasticity between them."""
    changes = derive_columns(
        main_prices(sales), changed=f"NOT price <=> lag(price) {_PRODUCT_DATE_WINDOW}"
    )
    price_periods = aggregate_by(
        derive_columns(changes, spell=f"count_if(changed) {_PRODUCT_DATE_WINDOW}"),
        (*PRODUCT_KEY, "spell"),
        start_date="min(order_date)",
        end_date="max(order_date)",
        price="max(price)",
        selling_days="count(*)",
        units="sum(units)",
        units_per_day="sum(units) / count(*)",
    )
    with_previous = derive_columns(
        price_periods,
        previous_price=f"lag(price) {over(PRODUCT_KEY, 'spell')}",
        previous_units_per_day=f"lag(units_per_day) {over(PRODUCT_KEY, 'spell')}",
    )
    demand_change = divide_if_positive(
        "units_per_day - previous_units_per_day", "previous_units_per_day"
    )
    price_change = safe_divide("price - previous_price", "previous_price")
    return derive_columns(
        with_previous, elasticity=f"{demand_change} / {price_change}"
    ).drop("spell")


def rolling_product_metrics(
    sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute trailing 60-day sales for each selling day and flag when qualification is gained or lost."""
    totals = daily_totals(sales).selectExpr(
        *PRODUCT_DAY_KEY,
        f"{trailing_sum('1')} AS days_60d",
        f"{trailing_sum('units')} AS units_60d",
        f"{money(trailing_sum('revenue'))} AS revenue_60d",
    )
    with_qualification = derive_columns(
        totals, qualified=policy.qualifies("days_60d", "units_60d")
    )
    return derive_columns(
        with_qualification,
        transition=f"if(qualified <> lag(qualified) {_PRODUCT_DATE_WINDOW}, if(qualified, 'gained', 'lost'), NULL)",
    )
