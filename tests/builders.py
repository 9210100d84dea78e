"""Row builders for small test input tables. All sellers, products and figures are synthetic."""

import json
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from priceloom.queries.context import TODAY
from priceloom.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULT_PRODUCT = {"user_id": "seller", "marketplace": "US", "sku": "MUG"}
_ids = count(1)


def date_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def timestamp_ago(days_ago: int, hour: int = 12) -> datetime:
    return datetime.combine(date_ago(days_ago), time(hour), UTC)


def make_order_line(**overrides) -> dict:
    return (
        _DEFAULT_PRODUCT
        | {"id": next(_ids), "order_date": TODAY, "price": 10, "quantity": 1}
        | overrides
    )


def make_daily_order_lines(days_ago: range, **overrides) -> list[dict]:
    return [
        make_order_line(order_date=date_ago(days), **overrides) for days in days_ago
    ]


def make_ad_report(**overrides) -> dict:
    return _DEFAULT_PRODUCT | {"report_date": TODAY} | overrides


def make_product_cost(**overrides) -> dict:
    return (
        _DEFAULT_PRODUCT
        | {"cogs": 3, "fba_fee": 2, "amazon_fee_percent": 15}
        | overrides
    )


def make_cost_edit(**overrides) -> dict:
    return (
        _DEFAULT_PRODUCT
        | {"edit_id": next(_ids), "edited_at": timestamp_ago(1)}
        | overrides
    )


def make_stock_snapshot(**overrides) -> dict:
    return (
        _DEFAULT_PRODUCT
        | {"stock_date": TODAY, "available_units": 50, "is_listed": True}
        | overrides
    )


def make_deletion_request(**overrides) -> dict:
    return {"deletion_id": next(_ids), "requested_at": timestamp_ago(1)} | overrides


def plan(**overrides) -> dict:
    limits = {"min_price_delta_percent": 10, "max_price_delta_percent": 15}
    state = {
        "status": "active",
        "created_at": timestamp_ago(90),
        "updated_at": timestamp_ago(90),
    }
    return (
        {"id": "plan", "user_id": "seller", "default_goal": "revenue"}
        | limits
        | state
        | overrides
    )


def item(**overrides) -> dict:
    return (
        plan(id="item", plan_id="plan", goal="revenue") | _DEFAULT_PRODUCT | overrides
    )


def make_recommendation(**overrides) -> dict:
    return item(id=next(_ids), algorithm_mode="model_based", status="new") | overrides


def make_experiment(**overrides) -> dict:
    state = {
        "status": "running",
        "started_at": timestamp_ago(10),
        "discount_contaminated": False,
    }
    return item(id=next(_ids), tested_price=10) | state | overrides


def make_insert_request(table: str | None, payload: dict | str | None) -> dict:
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "request_id": next(_ids),
        "target_table": table,
        "payload": payload_text,
        "received_at": timestamp_ago(1),
    }


def append_parquet_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append ``rows`` to a table as one Parquet file. Omitted columns are null."""
    columns = {}
    for field in SCHEMAS[table]:
        values = [row.get(field.name) for row in rows]
        if field.type.startswith("decimal"):
            arrow_type = pa.decimal128(
                *map(int, field.type.removeprefix("decimal(")[:-1].split(","))
            )
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        else:
            arrow_type = _ARROW_TYPES[field.type]
        columns[field.name] = pa.array(values, arrow_type)
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a stream reading the directory never sees a partial file.
    pq.write_table(pa.table(columns), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table and return the directory. Tables not passed in are written empty."""
    for table in SCHEMAS:
        append_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = collect_rows(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key
