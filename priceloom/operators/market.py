"""Marketplace-level reports across all sellers.

A marketplace is too large a group for a sort or an exact distinct count, so these reports merge
fixed-size sketches that each task builds from its own partition.
"""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import over, all_not_null
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.operators.orders import valid_orders
from priceloom.policy import WINDOW_DAYS

_PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Theta sketches are exact up to 2**14 distinct values and have a standard error of 0.8% beyond that.
_SKETCH_BITS = 14


def approx_price_quantiles(order_lines: DataFrame) -> DataFrame:
    """Return approximate price percentiles of valid, positively priced lines per marketplace and month."""
    lines = valid_orders(order_lines).where(
        f"{all_not_null('marketplace', 'order_date')} AND price > 0"
    )
    fractions = ", ".join(str(percentile / 100) for percentile in _PERCENTILES)
    monthly_quantiles = aggregate_by(
        derive_columns(lines, month_start="trunc(order_date, 'month')"),
        ("marketplace", "month_start"),
        line_count="count(*)",
        cents=f"percentile_approx(bigint(price * 100), array({fractions}), {_RANK_ACCURACY})",
    )
    percentile_columns = {
        f"p{p}": f"CAST(cents[{index}] * 0.01 AS DECIMAL(10, 2))"
        for index, p in enumerate(_PERCENTILES)
    }
    return derive_columns(monthly_quantiles, **percentile_columns).drop("cents")


def approx_active_products(sales: DataFrame) -> DataFrame:
    """Count lines and approximate distinct sellers and products over the trailing 60 days.

    Returns one row per marketplace and selling day. A union of theta sketches keeps the smallest hashes,
    so row order and duplicates do not affect the estimates.
    """
    daily_sketches = aggregate_by(
        sales,
        ("order_date", "marketplace"),
        lines="sum(lines)",
        sellers=f"theta_sketch_agg(xxhash64(user_id), {_SKETCH_BITS})",
        products=f"theta_sketch_agg(xxhash64(user_id, sku), {_SKETCH_BITS})",
    )
    trailing_window = over(
        ["marketplace"], "order_date", f"RANGE {WINDOW_DAYS - 1} PRECEDING"
    )
    return daily_sketches.selectExpr(
        "marketplace",
        "order_date",
        f"sum(lines) {trailing_window} AS lines_60d",
        *(
            f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS}) {trailing_window}) AS {name}_60d"
            for name in ("sellers", "products")
        ),
    )
