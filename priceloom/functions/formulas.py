"""Reusable Spark SQL expressions.

Money is summed and multiplied as exact decimals. Quotients are doubles, except where they are rounded
or compared with a threshold, because floating-point error could then change a label or a price.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from fractions import Fraction

from priceloom.policy import Steadiness

_MICROS_PER_DAY = 86_400_000_000


def all_not_null(*columns: str) -> str:
    """Return a predicate that is true when none of the columns is null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def over(partition_by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"


def threshold_case(
    value: str, thresholds: Mapping[int, object], default: object
) -> str:
    """Build a ``CASE`` that returns the result for the highest threshold ``value`` reaches, or ``default``."""
    when_clauses = " ".join(
        f"WHEN {value} >= {threshold} THEN {thresholds[threshold]!r}"
        for threshold in sorted(thresholds, reverse=True)
    )
    return f"CASE {when_clauses} ELSE {default!r} END"


def money(amount: str) -> str:
    """Cast an amount to two decimal places."""
    return f"CAST({amount} AS DECIMAL(24, 2))"


def fine_money(amount: str) -> str:
    """Cast an amount to six decimal places, the scale needed to keep percentage fees exact."""
    return f"CAST({amount} AS DECIMAL(28, 6))"


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide as doubles, returning null when the divisor is zero."""
    return f"try_divide(double({dividend}), double({divisor}))"


def divide_if_positive(dividend: str, divisor: str) -> str:
    """Divide as doubles, returning null unless the divisor is positive."""
    return f"if({divisor} > 0, {safe_divide(dividend, divisor)}, NULL)"


def rounded_quotient(dividend: str, divisor: str, places: int, digits: int = 24) -> str:
    """Return the exact quotient rounded half away from zero, or null when the divisor is zero.

    Decimal division already rounds, and double rounding can give the wrong result near a tie. Truncating to one
    extra decimal place avoids this but is slow, so quotients that are not near a tie use a floating-point fast path.
    """
    scale = places + 1
    dividend = f"CAST({dividend} AS DECIMAL(30, 6))"
    divisor = f"nullif({divisor}, 0)"
    scaled = f"({dividend} * {10**scale})"
    exact = f"({scaled} - {scaled} % {divisor}) / {divisor} * 1E-{scale}BD"
    # Below 1e11, the estimate's absolute error is less than 1e-4.
    estimate = f"(double({dividend}) * {10**places} / double({divisor}))"
    needs_exact = (
        f"abs({estimate}) >= 1e11 OR abs({estimate} - rint({estimate})) > 0.499D"
    )
    result_type = f"DECIMAL({digits}, {places})"
    return f"if({needs_exact}, CAST({exact} AS {result_type}), CAST(bigint(rint({estimate})) * 1E-{places}BD AS {result_type}))"


def day(value: date) -> str:
    """Return a SQL date literal."""
    return f"DATE '{value.isoformat()}'"


def utc_midnight(value: date) -> str:
    """Return a SQL timestamp literal for the start of the given day in UTC."""
    return f"TIMESTAMP '{value.isoformat()} 00:00:00Z'"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}))"


def day_bitmask(column: str) -> str:
    """Encode a date as one bit of a long, unique within any 64 consecutive days.

    ``bit_count(bit_or(...))`` therefore gives the exact number of distinct days in a window. Unlike a
    distinct count, it needs no extra shuffle and the masks can be re-aggregated.
    """
    return f"shiftleft(1L, pmod(unix_date({column}), 64))"


def square(expr: str) -> str:
    """Square an integer expression without overflow."""
    return f"(CAST({expr} AS DECIMAL(19, 0)) * CAST({expr} AS DECIMAL(19, 0)))"


def sample_stddev(count: str, total: str, sum_squares: str) -> str:
    """Return the sample standard deviation from exact power sums, or null with fewer than two values."""
    return f"sqrt({safe_divide(f'{count} * {sum_squares} - {square(total)}', f'double({count}) * ({count} - 1)')})"


def demand_confidence(days: str, units: str, sum_squares: str) -> str:
    """Return one minus the coefficient of variation of daily units, clamped to [0, 1], or 0 if undefined."""
    variation = safe_divide(
        sample_stddev(days, units, sum_squares), safe_divide(units, days)
    )
    return f"least(1D, greatest(0D, 1 - {variation}))"


def is_demand_stable(
    days: str, units: str, sum_squares: str, thresholds: Steadiness
) -> str:
    """Check whether demand meets ``thresholds``. The confidence test is squared so it can use integer arithmetic."""
    max_cv_squared = (1 - Fraction(thresholds.confidence)) ** 2
    scaled_variance = f"{max_cv_squared.denominator} * {days} * ({days} * {sum_squares} - {square(units)})"
    variance_limit = f"{max_cv_squared.numerator} * ({days} - 1) * {square(units)}"
    return f"({days} >= {max(thresholds.days, 2)} AND {units} >= {thresholds.units} AND {scaled_variance} <= {variance_limit})"
