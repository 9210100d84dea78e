"""Track how order line loads change each storefront's window, using daily totals instead of raw lines.

A row of *daily totals* holds the number of ``lines`` for a storefront and ``order_date``, plus the count (``sales``),
``units`` and ``revenue`` of the valid ones. Lines that can no longer fall in any window are grouped under a null date.
"""

from datetime import date

from pyspark.sql import DataFrame

from priceloom.functions.formulas import day, money, over, utc_date
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by, sums
from priceloom.functions.keys import STOREFRONT_KEY
from priceloom.operators.orders import HAS_STOREFRONT_AND_DATE, IS_VALID

LOAD_DATE = utc_date("imported_at")
# Used together with the row count to check whether two sets of lines have the same ids.
CHECKSUM = "bit_xor(xxhash64(id))"

_LAST_SALE_DATE = "max(if(sales > 0, order_date, NULL))"
_TOTALS = sums("lines", "sales", "units") | {"revenue": money("sum(revenue)")}
# Unlogged rows predate the first logged load, so they sort first.
_LOAD_KEYS = (*STOREFRONT_KEY, "is_logged", "load_date")
_CUMULATIVE_LOAD_WINDOW = over(STOREFRONT_KEY, "is_logged, load_date")


def aggregate_load_totals(order_lines: DataFrame) -> DataFrame:
    """Compute the daily totals for each ``load_date``, with a ``checksum`` of their line ids."""
    dated_lines = derive_columns(
        order_lines,
        load_date=LOAD_DATE,
        order_date=f"if({HAS_STOREFRONT_AND_DATE}, order_date, NULL)",
        is_sale=IS_VALID,
    )
    return aggregate_by(
        dated_lines,
        (*STOREFRONT_KEY, "order_date", "load_date"),
        lines="count(*)",
        sales="count_if(is_sale)",
        units="sum(if(is_sale, quantity, 0))",
        revenue=money("sum(if(is_sale, price * quantity, 0))"),
        checksum=CHECKSUM,
    )


def merge_load_totals(load_totals: DataFrame) -> DataFrame:
    """Sum the daily totals across loads, giving one row per storefront and order date."""
    return aggregate_by(load_totals, (*STOREFRONT_KEY, "order_date"), **_TOTALS)


def to_storefront_ledger(load_totals: DataFrame) -> DataFrame:
    """Convert dated totals to storefront-level ledger entries, which suffice to compute and qualify windows."""
    dated_totals = load_totals.where("order_date IS NOT NULL")
    return dated_totals.selectExpr(
        *STOREFRONT_KEY, "order_date", "sales = 0 AS cancelled", "units"
    )


def storefront_status(
    load_totals: DataFrame, today: date, window_days: int
) -> DataFrame:
    """Return each storefront's ``ledger_lines`` and window bounds. The bounds are null if it has no dated sale."""
    storefront_totals = aggregate_by(
        load_totals,
        STOREFRONT_KEY,
        ledger_lines="sum(lines)",
        last_sale=_LAST_SALE_DATE,
    )
    return _with_window(storefront_totals, today, window_days)


def build_load_log(load_totals: DataFrame, today: date, window_days: int) -> DataFrame:
    """Return one row per storefront and ``is_logged`` load, with the resulting window and entered and expired lines.

    A window only moves forward, so a line either enters it when loaded or never does. The lines expired as of a
    load are those that entered and are dated before that load's window start. Both are running totals, so any
    number of loads is processed in a single pass.
    """
    cumulative = derive_columns(
        load_totals,
        last_sale=f"{_LAST_SALE_DATE} {_CUMULATIVE_LOAD_WINDOW}",
        ledger_lines=f"sum(lines) {_CUMULATIVE_LOAD_WINDOW}",
    )
    windowed = derive_columns(
        _with_window(cumulative, today, window_days),
        enters="order_date BETWEEN period_start AND period_end",
    )
    loads = aggregate_by(
        windowed,
        (*_LOAD_KEYS, "ledger_lines", "period_start", "period_end"),
        loaded_lines="sum(lines)",
        entered_lines="sum(if(enters, sales, 0))",
        entered_revenue="sum(if(enters, revenue, 0))",
    )

    entered_totals = windowed.where("enters").select(
        *STOREFRONT_KEY, "order_date", "sales", "revenue"
    )
    timeline = union_by_name(
        [derive_columns(loads, order_date="date_sub(period_start, 1)"), entered_totals]
    )
    cumulative_date_window = over(STOREFRONT_KEY, "order_date")
    with_expired = derive_columns(
        timeline,
        **{
            f"gone_{name}": f"coalesce(sum({name}) {cumulative_date_window}, 0)"
            for name in ("sales", "revenue")
        },
    )
    load_log = with_expired.where("loaded_lines IS NOT NULL").selectExpr(
        "is_logged",
        "load_date",
        *STOREFRONT_KEY,
        "loaded_lines",
        "ledger_lines",
        "period_end",
        f"sum(entered_lines) {_CUMULATIVE_LOAD_WINDOW} - gone_sales AS window_lines",
        f"{money(f'sum(entered_revenue) {_CUMULATIVE_LOAD_WINDOW} - gone_revenue')} AS window_revenue",
        "entered_lines",
        f"gone_sales - lag(gone_sales, 1, 0) {_CUMULATIVE_LOAD_WINDOW} AS expired_lines",
    )
    return load_log.where("is_logged").drop("is_logged")


def _with_window(df: DataFrame, today: date, window_days: int) -> DataFrame:
    period_end = f"if(last_sale > {day(today)}, {day(today)}, last_sale)"
    return derive_columns(
        df,
        period_end=period_end,
        period_start=f"date_sub(period_end, {window_days - 1})",
    )
