"""Detect sales gaps, identify stockouts among them and estimate lost sales."""

from datetime import date

from pyspark.sql import DataFrame

from priceloom.functions.formulas import day, over, all_not_null
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY, STOREFRONT_KEY
from priceloom.operators.ledger import daily_totals
from priceloom.operators.timeline import trailing_sum
from priceloom.policy import WINDOW_DAYS

# Minimum selling days in the window before a gap for a reliable demand estimate.
_MIN_SELLING_DAYS = 5
# A gap with this many expected order lines occurs by chance about 1 time in 20,000.
_MIN_MISSED_LINES = 10
# A storefront with no sales for this many days is considered inactive.
_STOPPED_AFTER_DAYS = 14

_GAP_CAUSE = f"""CASE
    WHEN 2 * unlisted_days > read_days THEN 'delisted'
    WHEN ongoing AND silent_days >= {_STOPPED_AFTER_DAYS} THEN 'seller_stopped'
    WHEN ongoing AND days > {WINDOW_DAYS} THEN 'delisted'
    WHEN ongoing AND read_days = 0 AND was_read AND last_reading >= first_day THEN 'delisted'
    WHEN empty_days > 0 THEN 'stockout'
    WHEN 2 * read_days > days THEN 'in_stock'
    ELSE 'probable_stockout' END"""


def stockout_gaps(sales: DataFrame, stock_levels: DataFrame, today: date) -> DataFrame:
    """Return sales gaps that include an out-of-stock snapshot or are too long to be explained by chance.

    The ``cause`` is one of:

    - ``stockout``: a snapshot shows a listed product with no stock. Zero stock on a day with sales is ignored.
    - ``probable_stockout``: the gap is statistically significant, but there are too few snapshots to explain it.
    - ``in_stock``: stock was available, so the gap is attributed to lower demand.
    - ``delisted``: the product is marked as delisted, no longer appears in its storefront's snapshots, or has
      had no sales for more than a full window.
    - ``seller_stopped``: the whole storefront has stopped selling.

    Missed sales are estimated only for the first two causes. They use the product's daily averages in the window
    before the gap, counting only days since its first sale on which it was not known to be unavailable.
    """
    snapshots = stock_levels.where(
        f"{all_not_null(*PRODUCT_KEY, 'available_units')} AND stock_date <= {day(today)}"
    ).selectExpr(
        *PRODUCT_KEY,
        "stock_date AS order_date",
        "available_units",
        "coalesce(is_listed, true) AS is_listed",
    )
    events = union_by_name([sales, snapshots])
    storefronts = aggregate_by(
        events,
        STOREFRONT_KEY,
        silent_days=f"datediff({day(today)}, max(order_date) FILTER (WHERE lines > 0))",
        last_reading="max(order_date) FILTER (WHERE lines IS NULL)",
    )
    daily_activity = daily_totals(
        events, stock="max(available_units)", listed="bool_or(is_listed)"
    )
    significant_gaps = _find_sales_gaps(daily_activity, today).where(
        f"""days > 0 AND selling_days >= {_MIN_SELLING_DAYS}
            AND (empty_days > 0 OR lines * days >= {_MIN_MISSED_LINES} * days_on_sale)"""
    )
    classified_gaps = derive_columns(
        lookup_join(significant_gaps, storefronts, STOREFRONT_KEY),
        cause=_GAP_CAUSE,
        days_out="""CASE cause WHEN 'stockout' THEN days * empty_days / read_days
                               WHEN 'probable_stockout' THEN days END""",
    )
    return classified_gaps.selectExpr(
        *PRODUCT_KEY,
        "first_day",
        "last_day",
        "days",
        "ongoing",
        "cause",
        "lines * days_out / days_on_sale AS missed_lines",
        "double(revenue) * days_out / days_on_sale AS missed_revenue",
    )


def _find_sales_gaps(daily_activity: DataFrame, today: date) -> DataFrame:
    """Return one row per product and selling day, with trailing sales and snapshot counts until the next sale."""
    running_window = over(PRODUCT_KEY, "order_date")
    history = derive_columns(daily_activity, sold="lines IS NOT NULL").selectExpr(
        *PRODUCT_KEY,
        "sold",
        "stock",
        "listed",
        f"max(if(sold, order_date, NULL)) {running_window} AS last_sale",
        f"datediff(order_date, min(if(sold, order_date, NULL)) {running_window}) + 1 AS age",
        f"{trailing_sum('int(sold)')} AS selling_days",
        f"{trailing_sum('lines')} AS lines",
        f"{trailing_sum('revenue')} AS revenue",
        f"{trailing_sum('int(stock IS NOT NULL)')} > 0 AS was_read",
        "order_date",
    )
    unavailable_days = trailing_sum("int(NOT sold AND (stock <= 0 OR NOT listed))")
    since_first_sale = derive_columns(
        history.where("age > 0"),
        days_on_sale=f"least(age, {WINDOW_DAYS}) - {unavailable_days}",
    )
    baseline_columns = ("selling_days", "lines", "revenue", "was_read", "days_on_sale")
    gaps = aggregate_by(
        since_first_sale,
        (*PRODUCT_KEY, "last_sale"),
        **{name: f"max({name}) FILTER (WHERE sold)" for name in baseline_columns},
        read_days="count_if(NOT sold)",
        empty_days="count_if(NOT sold AND listed AND stock <= 0)",
        unlisted_days="count_if(NOT sold AND NOT listed)",
    )
    return derive_columns(
        derive_columns(
            gaps, next_sale=f"lead(last_sale) {over(PRODUCT_KEY, 'last_sale')}"
        ),
        first_day="date_add(last_sale, 1)",
        last_day=f"coalesce(date_sub(next_sale, 1), {day(today)})",
        days="datediff(last_day, last_sale)",
        ongoing="next_sale IS NULL",
    )
