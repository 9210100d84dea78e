"""Validate insert requests for the plan tables as if they were processed sequentially in request order.

A plan or item has up to two unique keys: its id and, if active, its seller's or product's active key (``slot``).
It is accepted unless either key is used by a stored row or an earlier *accepted* request. A rejected request
leaves its other key available to later requests, so conflicts can form dependency chains.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from priceloom.functions import kernels
from priceloom.functions.components import find_component_roots
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.plans.constraints import FOREIGN_KEYS, UNIQUE_KEYS, PlanTables
from priceloom.plans.requests import malformed_requests, well_formed_records
from priceloom.sources.schemas import EXPERIMENTS, ITEMS, PLANS, RECOMMENDATIONS
from priceloom.storage.scratch import Materializer

_UNIQUE_KEY_COLUMNS = ("id", "slot")


class AdmissionResult(NamedTuple):
    """``outcomes`` has one row per request; ``accepted`` maps each table to its new records."""

    outcomes: DataFrame
    accepted: dict[str, DataFrame]


def admit_requests(
    stored: PlanTables, requests: DataFrame, materialize: Materializer
) -> AdmissionResult:
    """Accept or reject conformed requests: plans first, then items, then recommendations and experiments."""
    # Recommendation ids are assigned on write, so only stored recommendations can be referenced as parents.
    parent_ids = {
        table: stored[table].select("id") for table in (PLANS, ITEMS, RECOMMENDATIONS)
    }
    decisions = {}
    for table in (PLANS, ITEMS):
        incoming = _with_active_key(
            _with_orphan_flag(well_formed_records(requests, table), table, parent_ids),
            table,
        )
        decisions[table] = materialize(
            _resolve_key_conflicts(
                incoming, _with_active_key(stored[table], table), materialize
            )
        )
        parent_ids[table] = union_by_name(
            [
                parent_ids[table],
                decisions[table].where("outcome = 'accepted'").select("id"),
            ]
        )
    for table in (RECOMMENDATIONS, EXPERIMENTS):
        incoming = _with_orphan_flag(
            well_formed_records(requests, table), table, parent_ids
        )
        decisions[table] = derive_columns(
            incoming, outcome="if(orphan, 'orphan', 'accepted')"
        )

    outcomes = [
        malformed_requests(requests).selectExpr(
            "request_id", "target_table", "'malformed' AS outcome"
        )
    ]
    outcomes += [
        df.selectExpr("request_id", f"'{t}' AS target_table", "outcome")
        for t, df in decisions.items()
    ]
    return AdmissionResult(
        union_by_name(outcomes),
        {table: df.where("outcome = 'accepted'") for table, df in decisions.items()},
    )


def _with_active_key(df: DataFrame, table: str) -> DataFrame:
    """Add each row's active unique key as ``slot``. Inactive rows fall back to their id."""
    (key,) = (
        key for key in UNIQUE_KEYS if key.table == table and key.columns != ("id",)
    )
    active_key_expr = f"to_json(struct({', '.join(key.columns)}))"
    return derive_columns(
        df, slot=f"if({key.condition}, {active_key_expr}, to_json(struct(id)))"
    )


def _with_orphan_flag(
    df: DataFrame, table: str, parent_ids: dict[str, DataFrame]
) -> DataFrame:
    df = derive_columns(df, orphan="false")
    for key in FOREIGN_KEYS:
        if key.table == table:
            parents = parent_ids[key.parent].selectExpr(
                f"id AS {key.column}", "true AS found"
            )
            joined = lookup_join(df, parents, [key.column], "left")
            df = derive_columns(
                joined, orphan=f"orphan OR ({key.column} IS NOT NULL AND found IS NULL)"
            ).drop("found")
    return df


def _resolve_key_conflicts(
    incoming: DataFrame, existing: DataFrame, materialize: Materializer
) -> DataFrame:
    for key in _UNIQUE_KEY_COLUMNS:
        existing_keys = existing.selectExpr(key, f"true AS {key}_stored").distinct()
        incoming = lookup_join(incoming, existing_keys, [key], "left")
    incoming = materialize(incoming)
    eligible = incoming.where(
        "NOT orphan AND id_stored IS NULL AND slot_stored IS NULL"
    )
    accepted = select_first_come_winners(
        eligible.select("request_id", *_UNIQUE_KEY_COLUMNS), materialize
    )
    for key in _UNIQUE_KEY_COLUMNS:
        accepted_keys = accepted.selectExpr(key, f"request_id AS {key}_winner")
        incoming = lookup_join(incoming, accepted_keys, [key], "left")
    return derive_columns(
        incoming,
        outcome="""CASE WHEN id_stored OR id_winner < request_id THEN 'duplicate_id'
                        WHEN slot_stored OR slot_winner < request_id THEN 'second_active'
                        WHEN orphan THEN 'orphan' ELSE 'accepted' END""",
    )


def select_first_come_winners(
    requests: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the requests whose ``id`` and ``slot`` are both unused when processed in ``request_id`` order.

    Requests that are the earliest for both keys are accepted, and those conflicting with them are rejected. This
    resolves all but chained conflicts, however many requests share a key. The rest are split into connected
    components with no keys in common. Each decision within a component can depend on the previous one, so
    components are processed in parallel and the requests within each sequentially.
    """
    earliest = pending = requests
    for key in _UNIQUE_KEY_COLUMNS:
        first_per_key = aggregate_by(requests, [key], request_id="min(request_id)")
        earliest = earliest.join(
            first_per_key.select("request_id"), "request_id", "left_semi"
        )
    earliest = materialize(earliest)
    for key in _UNIQUE_KEY_COLUMNS:
        pending = lookup_join(pending, earliest.select(key), [key], "left_anti")
    pending = materialize(pending)
    if pending.isEmpty():
        return earliest

    conflict_edges = (
        lookup_join(
            pending, aggregate_by(pending, [key], lesser="min(request_id)"), [key]
        )
        for key in _UNIQUE_KEY_COLUMNS
    )
    roots = find_component_roots(
        derive_columns(union_by_name(conflict_edges), node="request_id").where(
            "node > lesser"
        ),
        materialize,
    )
    with_component = pending.join(
        roots.withColumnRenamed("node", "request_id"), "request_id", "left"
    ).selectExpr(*requests.columns, "coalesce(lesser, request_id) AS rivalry")
    sorted_requests = with_component.repartition("rivalry").sortWithinPartitions(
        "rivalry", "request_id"
    )
    return union_by_name(
        [
            earliest,
            materialize(
                sorted_requests.mapInPandas(
                    kernels.serve_in_order, with_component.schema
                ).drop("rivalry")
            ),
        ]
    )
