"""Cascading deletes for plan records."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.plans.constraints import FOREIGN_KEYS, PlanTables
from priceloom.sources.schemas import (
    EXPERIMENTS,
    ITEMS,
    PLAN_TABLES,
    PLANS,
    RECOMMENDATIONS,
)
from priceloom.storage.scratch import Materializer

# Maps each table to the deletion request column that references its id.
_REQUEST_COLUMNS = {
    PLANS: "plan_id",
    ITEMS: "plan_item_id",
    RECOMMENDATIONS: "recommendation_id",
}


class CascadeResult(NamedTuple):
    """The ids to delete from each table, and the remaining experiments whose recommendation is deleted.

    Each row has the ``deletion_id`` of the earliest request that caused the change.
    """

    deleted: dict[str, DataFrame]
    unlinked: DataFrame


def cascade_deletes(
    stored: PlanTables, plan_deletions: DataFrame, materialize: Materializer
) -> CascadeResult:
    """Find the rows requested for deletion and their dependent rows, reading only ids and foreign keys.

    Deletes cascade from plans to items, and from items to recommendations and experiments. Deleting a
    recommendation only sets its experiments' foreign key to null. Ids with no stored row are ignored.
    """
    deleted = {}
    for table in PLAN_TABLES:
        deletions_by_column = {
            key.column: deleted[key.parent]
            for key in FOREIGN_KEYS
            if key.table == table and key.cascades
        }
        if column := _REQUEST_COLUMNS.get(table):
            deletions_by_column["id"] = aggregate_by(
                plan_deletions, [column], deletion_id="min(deletion_id)"
            )
        matched = union_by_name(
            _rows_referencing(stored[table], column, deletions)
            for column, deletions in deletions_by_column.items()
        )
        deleted[table] = materialize(
            aggregate_by(matched, ["id"], deletion_id="min(deletion_id)")
        )

    orphaned = _rows_referencing(
        stored[EXPERIMENTS], "recommendation_id", deleted[RECOMMENDATIONS]
    )
    return CascadeResult(
        deleted, materialize(orphaned.join(deleted[EXPERIMENTS], "id", "left_anti"))
    )


def _rows_referencing(df: DataFrame, column: str, deletions: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` matches an id in ``deletions``, with the matching ``deletion_id``."""
    return lookup_join(df, deletions.toDF(column, "deletion_id"), [column])


def remaining_records_report(stored: PlanTables, cleared_links: DataFrame) -> DataFrame:
    """Return every row of the plan tables, flagging the experiments listed in ``cleared_links``."""
    flagged_experiments = stored[EXPERIMENTS].join(
        cleared_links.select("id", "deletion_id"), "id", "left"
    )
    tables = {table: stored[table] for table in PLAN_TABLES} | {
        EXPERIMENTS: flagged_experiments
    }
    records = union_by_name(
        derive_columns(df, table_name=f"'{table}'", id="string(id)")
        for table, df in tables.items()
    )
    return records.selectExpr(
        "table_name",
        "id",
        "recommendation_id",
        "deletion_id IS NOT NULL AS link_cleared",
    )
