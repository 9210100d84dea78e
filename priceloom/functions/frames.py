"""Helpers for applying named Spark SQL expressions to DataFrames.

Expressions are written as SQL strings throughout the library. They read like the business rules they
implement, and each takes one JVM call where the equivalent ``Column`` tree would take dozens.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.functions.keys import DESCRIPTOR_COLUMNS, PRODUCT_KEY


def derive_columns(df: DataFrame, **exprs: str) -> DataFrame:
    """Add or replace columns. An expression may reference new columns defined before it."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def aggregate_by(df: DataFrame, keys: Sequence[str], **exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]
    return df.groupBy(*keys).agg(*aggregates)


def sums(*columns: str) -> dict[str, str]:
    """Return a ``sum`` aggregate for each column, keyed by column name."""
    return {column: f"sum({column})" for column in columns}


def descriptor_aggregates(df: DataFrame) -> dict[str, str]:
    """Return ``max`` aggregates that carry the descriptive columns present in ``df`` through a group-by."""
    return {
        name: f"max({name})"
        for name in (*DESCRIPTOR_COLUMNS, "qualified_marketplace")
        if name in df.columns
    }


def repartition_by_product(df: DataFrame) -> DataFrame:
    """Repartition rows stored in product order by product key, using an explicit partition count.

    These rows compress so well that Spark's size-based coalescing would create tasks too large to sort in memory.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *PRODUCT_KEY
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
