"""Unique and foreign key constraints for the plan tables, with checks for stored and requested records."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from priceloom.functions.frames import union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY
from priceloom.plans.requests import well_formed_records
from priceloom.sources.schemas import (
    EXPERIMENTS,
    ITEMS,
    PLAN_TABLES,
    PLANS,
    RECOMMENDATIONS,
)

IS_ACTIVE = "status = 'active'"


class PlanTables(Protocol):
    """Provides the four plan tables by name."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class UniqueKey:
    """Unique constraint on ``columns`` for the rows of ``table`` that match ``condition``."""

    rule: str
    table: str
    columns: tuple[str, ...]
    condition: str = "true"


@dataclass(frozen=True)
class ForeignKey:
    """Foreign key constraint: a non-null ``column`` in ``table`` must reference an id in ``parent``."""

    table: str
    column: str
    parent: str
    # ON DELETE CASCADE if true, otherwise ON DELETE SET NULL.
    cascades: bool = True


UNIQUE_KEYS = (
    UniqueKey("plan_id", PLANS, ("id",)),
    UniqueKey("active_plan", PLANS, ("user_id",), IS_ACTIVE),
    UniqueKey("item_id", ITEMS, ("id",)),
    UniqueKey("active_item", ITEMS, PRODUCT_KEY, IS_ACTIVE),
)
FOREIGN_KEYS = (
    ForeignKey(ITEMS, "plan_id", PLANS),
    ForeignKey(RECOMMENDATIONS, "plan_item_id", ITEMS),
    ForeignKey(EXPERIMENTS, "plan_item_id", ITEMS),
    ForeignKey(EXPERIMENTS, "recommendation_id", RECOMMENDATIONS, cascades=False),
)


def _all_records(stored: PlanTables, requests: DataFrame, table: str) -> DataFrame:
    """Union the stored rows of ``table`` with its well-formed requests. Only requests have a ``request_id``."""
    return union_by_name([stored[table], well_formed_records(requests, table)])


def uniqueness_violations(stored: PlanTables, requests: DataFrame) -> DataFrame:
    """Return the unique keys that would be duplicated if every well-formed request were stored."""
    columns = ("id", *PRODUCT_KEY)

    def build_key_struct(key: UniqueKey) -> str:
        values = ", ".join(
            name if name in key.columns else f"string(NULL) AS {name}"
            for name in columns
        )
        return f"struct(if({key.condition}, '{key.rule}', NULL) AS rule, {values})"

    def explode_keys(table: str) -> DataFrame:
        key_structs = ", ".join(
            build_key_struct(key) for key in UNIQUE_KEYS if key.table == table
        )
        return _all_records(stored, requests, table).selectExpr(
            "request_id", f"inline(array({key_structs}))"
        )

    key_values = union_by_name(map(explode_keys, (PLANS, ITEMS))).where(
        "rule IS NOT NULL"
    )
    counts = aggregate_by(
        key_values,
        ("rule", *columns),
        records="count(*)",
        requested="count(request_id)",
    )
    return counts.where("records > 1")


def orphan_records(stored: PlanTables, requests: DataFrame) -> DataFrame:
    """Return stored or requested records that reference a parent that is neither stored nor requested."""
    tables = {table: _all_records(stored, requests, table) for table in PLAN_TABLES}

    def find_orphans(key: ForeignKey) -> DataFrame:
        children = tables[key.table].where(f"{key.column} IS NOT NULL")
        parents = tables[key.parent].selectExpr(f"id AS {key.column}").distinct()
        return lookup_join(children, parents, [key.column], "left_anti").selectExpr(
            f"'{key.table}' AS child_table",
            "if(request_id IS NULL, 'stored', 'request') AS origin",
            "coalesce(string(request_id), string(id)) AS child_id",
            f"'{key.column}' AS reference_column",
            f"string({key.column}) AS missing_id",
        )

    return union_by_name(map(find_orphans, FOREIGN_KEYS))
