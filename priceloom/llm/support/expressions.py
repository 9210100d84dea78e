"""Row-level column expression helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array under an associative ``combine``.

    Appending to an array copies it, so this doubles the stride on each pass to take O(n log n) rather than O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        exponents = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(
            transform(exponents, lambda power: bit_mask(power).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def bit_mask(position: Column) -> Column:
    """Return a long with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
