"""Range partitioning by id, for processing rows in global order without moving them to a single partition."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
)

from priceloom.llm.support.cluster import get_shuffle_partitions


@dataclass(frozen=True)
class Ranges:
    """Contiguous integer id ranges with roughly equal row counts, each defined by its inclusive upper bound."""

    ends: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Ranges":
        """Compute non-empty ranges, at most one per shuffle partition. Only ``column`` is read."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        quantiles = _array_literal(
            [(index + 1) / num_partitions for index in range(num_partitions)], "double"
        )
        (split_points,) = df.agg(
            percentile_approx(column, quantiles, max(10_000, 10 * num_partitions))
        ).first()
        approx_ranges = cls(tuple(split_points or ())[:-1])
        ends = (
            df.groupBy(approx_ranges.number(col(column))).agg(F.max(column)).collect()
        )
        return cls(tuple(sorted(end for _, end in ends)))

    @property
    def count(self) -> int:
        return max(1, len(self.ends))

    def number(self, value: Column) -> Column:
        """Return the zero-based index of the range that contains ``value``, using binary search."""
        steps = _array_literal(
            [1 << power for power in reversed(range(self.count.bit_length()))], "int"
        )
        return aggregate(
            steps,
            lit(0),
            lambda low, step: when(
                self.end(low + step - 1) < value, low + step
            ).otherwise(low),
        )

    def end(self, index: Column) -> Column:
        """Return the inclusive upper bound of the range at ``index``."""
        return get(_array_literal(list(self.ends), "bigint"), index)


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
