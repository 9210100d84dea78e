"""Key lookups on sorted Parquet that use predicate pushdown to skip row groups.

Join keys are not pushed down to the reader, but a filter on literals is. Parquet evaluates such a filter
against each row group's min/max statistics, then its dictionary or Bloom filter, and then its pages.
"""

from pyspark.sql import DataFrame

from priceloom.functions.joins import lookup_join

# Maximum size of a pushed-down IN list. Above this, only the min/max range is pushed down.
_MAX_IN_LIST_VALUES = 1000


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, which must be strings or integers."""
    distinct_keys = keys.dropna().distinct()
    return lookup_join(
        near_keys(rows, keys), distinct_keys, keys.columns, "left_semi"
    ).selectExpr(*rows.columns)


def near_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of :func:`with_keys` using only pushdown predicates, without shuffling ``rows``."""
    return rows.where(
        " AND ".join(
            _build_pushdown_predicate(keys.dropna(), column) for column in keys.columns
        )
    )


def _build_pushdown_predicate(keys: DataFrame, column: str) -> str:
    """Build a bounded-length SQL predicate that matches every value of ``column`` in ``keys``."""
    values = [
        value
        for (value,) in keys.select(column).distinct().take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) > _MAX_IN_LIST_VALUES:
        min_value, max_value = keys.selectExpr(
            f"min({column})", f"max({column})"
        ).first()
        return f"{column} >= {_sql_literal(min_value)} AND {column} <= {_sql_literal(max_value)}"
    return (
        f"{column} IN ({', '.join(map(_sql_literal, values))})" if values else "false"
    )


def _sql_literal(value: str | int) -> str:
    return (
        f"string(X'{value.encode().hex()}')"
        if isinstance(value, str)
        else f"{value:d}L"
    )
