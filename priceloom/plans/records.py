"""Cast computed results to the plan table schemas and list records across all plan tables."""

from pyspark.sql import DataFrame

from priceloom.functions.frames import derive_columns, union_by_name
from priceloom.plans.constraints import PlanTables
from priceloom.sources.schemas import PLAN_TABLES, SCHEMAS


def with_type_check(df: DataFrame, table: str) -> DataFrame:
    """Add a ``fits`` flag that is true when every value can be cast to its column's declared type in ``table``."""
    mismatched_fields = (
        field
        for field in SCHEMAS[table]
        if dict(df.dtypes).get(field.name, field.type) != field.type
    )
    cast_checks = [
        f"({field.name} IS NULL OR try_cast({field.name} AS {field.type}) IS NOT NULL)"
        for field in mismatched_fields
    ]
    return derive_columns(df, fits=" AND ".join(cast_checks) or "true")


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the columns of ``table`` and cast them to their declared types, rounding half away from zero."""
    return df.selectExpr(
        *(
            f"try_cast({field.name} AS {field.type}) AS {field.name}"
            for field in SCHEMAS[table]
        )
    )


def list_plan_records(plan_tables: PlanTables, origins: DataFrame) -> DataFrame:
    """Return the summary columns of every record in the plan tables.

    ``origins`` provides the ``origin`` and ``source_id`` of new records, keyed by ``table_name`` and a string ``id``.
    """
    records = union_by_name(
        derive_columns(plan_tables[table], table_name=f"'{table}'", id="string(id)")
        for table in PLAN_TABLES
    )
    return records.join(origins, ["table_name", "id"], "left").selectExpr(
        "table_name",
        "coalesce(origin, 'stored') AS origin",
        "coalesce(source_id, id) AS source_id",
        "user_id",
        "status",
        "coalesce(plan_id, plan_item_id) AS parent_id",
        "coalesce(recommended_price, tested_price) AS price",
        "algorithm_mode",
        "recommendation_id",
        "units",
        "profit",
    )
