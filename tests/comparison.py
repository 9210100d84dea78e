"""Helpers for comparing results with each other and with their reference SQL definitions."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from priceloom.queries.definitions import render_definition
from priceloom.sources.schemas import SCHEMAS


def run_duckdb_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the reference SQL definition ``name`` in DuckDB and return its result."""
    return run_duckdb_sql(data_dir, render_definition(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        both_null = pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-7, atol=1e-6
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(~(is_equal | both_null))
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\ninstead of\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_timestamp = pa.timestamp("us", "UTC")
    table = table.cast(
        pa.schema(
            (f.name, utc_timestamp if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        )
    )
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
