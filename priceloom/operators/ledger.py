"""The sales ledger: order lines reduced to the columns the analysis needs.

An entry holds ``lines`` and ``units`` for a product, date, price, set of descriptors and cancelled
flag. The measures are additive, so a raw line is an entry with ``lines = 1``, and operators accept raw,
compacted and partly compacted ledgers. Revenue is not stored, since it is always ``price * units``.
"""

from datetime import date

from pyspark.sql import DataFrame

from priceloom.functions.formulas import day, money
from priceloom.functions.frames import derive_columns, aggregate_by, sums
from priceloom.functions.keys import DESCRIPTOR_COLUMNS, PRODUCT_KEY, PRODUCT_DAY_KEY
from priceloom.operators.orders import (
    IS_CANCELLED,
    IS_COMPLETE,
    HAS_STOREFRONT_AND_DATE,
)

_MEASURES = ("lines", "units")
# Number of consecutive days pivoted into a single row during shuffles.
_DAYS_PER_BUCKET = 16

REVENUE = money("price * units")
TOTAL_REVENUE = money("sum(price * units)")


def to_ledger_entries(order_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one entry per line that has a product, date, price and quantity, plus any ``extra_columns``."""
    return order_lines.where(f"{IS_COMPLETE} AND {HAS_STOREFRONT_AND_DATE}").selectExpr(
        *PRODUCT_DAY_KEY,
        "price",
        *DESCRIPTOR_COLUMNS,
        f"{IS_CANCELLED} AS cancelled",
        "1L AS lines",
        "bigint(quantity) AS units",
        *extra_columns,
    )


def sales(ledger: DataFrame) -> DataFrame:
    """Filter out cancelled entries and drop the ``cancelled`` column."""
    return ledger.where("NOT cancelled").drop("cancelled")


def filter_through_date(ledger: DataFrame, end_date: date) -> DataFrame:
    """Return the entries dated on or before ``end_date``."""
    return ledger.where(f"order_date <= {day(end_date)}")


def compact_ledger_entries(ledger: DataFrame) -> DataFrame:
    """Sum entries with the same key, reducing a high-volume product to its days and prices before any shuffle.

    Descriptors stay in the grouping key: aggregating them with ``max`` would make Spark sort every line.
    """
    return aggregate_by(
        ledger,
        [name for name in ledger.columns if name not in _MEASURES],
        **sums(*_MEASURES),
    )


def cluster_by_product(compacted: DataFrame) -> DataFrame:
    """Repartition and sort by product, for a ledger that is stored once and read several times.

    Clustering makes map-side aggregation more effective, and repeated keys compress well in later shuffles.
    """
    return compacted.repartition(*PRODUCT_KEY).sortWithinPartitions(
        *PRODUCT_KEY, "price", "order_date"
    )


def compact_by_product(ledger: DataFrame) -> DataFrame:
    """Return the same rows as :func:`compact_ledger_entries`, clustered with :func:`cluster_by_product`.

    Most of an entry's size is key and text columns that repeat from day to day. Each bucket of days is therefore
    pivoted into one row, with a column per day and measure, for both shuffles and the sort, then unpivoted.
    """
    keys = [name for name in ledger.columns if name not in _MEASURES]
    with_offset = derive_columns(
        ledger, place=f"pmod(unix_date(order_date), {_DAYS_PER_BUCKET})"
    )
    offsets = range(_DAYS_PER_BUCKET)
    pivoted = aggregate_by(
        derive_columns(with_offset, order_date="date_sub(order_date, place)"),
        keys,
        **{
            f"{name}_{offset}": f"sum(if(place = {offset}, {name}, NULL))"
            for offset in offsets
            for name in _MEASURES
        },
    )
    day_structs = ", ".join(
        f"struct({offset} AS place, lines_{offset} AS lines, units_{offset} AS units)"
        for offset in offsets
    )
    unpivoted = (
        cluster_by_product(pivoted)
        .selectExpr(*keys, f"inline(array({day_structs}))")
        .where("lines IS NOT NULL")
    )
    return derive_columns(unpivoted, order_date="date_add(order_date, place)").drop(
        "place"
    )


def daily_prices(ledger: DataFrame) -> DataFrame:
    """Sum lines and units per product, day and price."""
    return aggregate_by(ledger, (*PRODUCT_DAY_KEY, "price"), **sums(*_MEASURES))


def daily_totals(ledger: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Sum lines, units and revenue per product and day, and compute any ``extra_aggregates``."""
    return aggregate_by(
        ledger,
        PRODUCT_DAY_KEY,
        **sums(*_MEASURES),
        revenue=TOTAL_REVENUE,
        **extra_aggregates,
    )


def main_prices(ledger: DataFrame) -> DataFrame:
    """Return the best-selling positive price and the total units at positive prices, per product and day.

    Ties go to the higher price, so that a coupon price is not mistaken for the list price.
    """
    positive_prices = daily_prices(ledger.where("price > 0"))
    return aggregate_by(
        positive_prices,
        PRODUCT_DAY_KEY,
        price="max_by(price, struct(units, price))",
        units="sum(units)",
    )
