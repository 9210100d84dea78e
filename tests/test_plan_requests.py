"""Tests for insert requests, checked against a sequential pure-Python reference implementation."""

import json
import math
import re
from collections import Counter
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from priceloom.jobs.plan_store import QUARANTINE
from priceloom.plans.admission import select_first_come_winners
from priceloom.queries import planning
from priceloom.sources.schemas import (
    ITEMS,
    PLAN_TABLES,
    PLANS,
    RECOMMENDATIONS,
    SCHEMAS,
)
from priceloom.storage.scratch import materialize
from priceloom.storage.tables import TableGroup
from tests.builders import (
    collect_by_key,
    read_rows,
    make_recommendation,
    make_insert_request,
    collect_rows,
    write_tables,
)

FOREIGN_KEYS = {
    "plan_id": PLANS,
    "plan_item_id": ITEMS,
    "recommendation_id": RECOMMENDATIONS,
}
REPORTED_COLUMNS = (
    "user_id",
    "status",
    "min_price_delta_percent",
    "max_price_delta_percent",
    "created_at",
)


@pytest.fixture(params=["market_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_value(text, data_type):
    """Parse ``text`` as ``data_type``, returning None if it is invalid."""
    if data_type == "string":
        return text
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text)
    if data_type == "timestamp":
        try:
            return (
                datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
                if len(text) == 20
                else None
            )
        except ValueError:
            return None
    if not re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        return None
    if data_type == "double":
        return float(text)
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        return int(text) if "." not in text and -limit <= int(text) < limit else None
    precision, scale = map(int, re.findall(r"\d+", data_type))
    value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return value if abs(value) < 10 ** (precision - scale) else None


def reference_conform(insert):
    """Validate a request and return its verdict, failing columns and parsed record (empty unless the verdict is ok)."""
    if insert["target_table"] not in PLAN_TABLES:
        return "unknown_table", None, {}
    try:
        payload = json.loads(insert["payload"] or "")
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return "bad_json", None, {}
    fields = [field for field in SCHEMAS[insert["target_table"]] if not field.serial]
    record = {}
    for field in fields:
        text = payload.get(field.name, field.default and field.default.strip("'"))
        use_received_at = field.name not in payload and field.default == "received_at"
        record[field.name] = (
            insert["received_at"]
            if use_received_at
            else None if text is None else parse_value(text, field.type)
        )
    null_fields = [field for field in fields if record[field.name] is None]
    if invalid_columns := sorted(
        field.name for field in null_fields if payload.get(field.name) is not None
    ):
        return "bad_value", ",".join(invalid_columns), {}
    if missing_columns := sorted(field.name for field in null_fields if field.required):
        return "missing_value", ",".join(missing_columns), {}
    return "ok", None, record


def get_valid_records(data_dir, table):
    """Return the valid records requested for ``table``, keyed and ordered by request id."""
    inserts = sorted(
        read_rows(data_dir, "plan_inserts"), key=lambda insert: insert["request_id"]
    )
    records = {
        insert["request_id"]: reference_conform(insert)[2]
        for insert in inserts
        if insert["target_table"] == table
    }
    return {request_id: record for request_id, record in records.items() if record}


def active_slot(record):
    return record["status"] == "active" and (
        record["user_id"],
        record.get("marketplace"),
        record.get("sku"),
    )


def reference_load(data_dir):
    """Return each request's outcome and the resulting tables. New rows are not assigned serial ids."""
    tables = {table: read_rows(data_dir, table) for table in PLAN_TABLES}
    outcomes = {
        insert["request_id"]: "malformed"
        for insert in read_rows(data_dir, "plan_inserts")
    }

    def exists(table, record_id):
        return any(row.get("id") == record_id for row in tables[table])

    for table, rows in tables.items():
        for request_id, record in get_valid_records(data_dir, table).items():
            if "id" in record and exists(table, record["id"]):
                outcomes[request_id] = "duplicate_id"
            elif (
                "id" in record
                and active_slot(record)
                and active_slot(record) in map(active_slot, rows)
            ):
                outcomes[request_id] = "second_active"
            elif any(
                record.get(foreign_key) is not None
                and not exists(FOREIGN_KEYS[foreign_key], record[foreign_key])
                for foreign_key in FOREIGN_KEYS
            ):
                outcomes[request_id] = "orphan"
            else:
                outcomes[request_id] = "accepted"
                rows.append(record)
    return outcomes, tables


def to_multiset(rows, exclude_column=None):
    return Counter(
        frozenset(pair for pair in row.items() if pair[0] != exclude_column)
        for row in rows
    )


def test_requests_are_parsed_or_quarantined(spark, data_dir, tmp_path):
    verdicts = collect_by_key(
        planning.conform_plan_records(spark, data_dir, str(tmp_path)), "request_id"
    )
    inserts = read_rows(data_dir, "plan_inserts")
    invalid_requests = []
    assert len(verdicts) == len(inserts)
    for insert in inserts:
        verdict, bad_columns, record = reference_conform(insert)
        validation_result = {"verdict": verdict, "bad_columns": bad_columns}
        request_fields = {name: insert[name] for name in ("request_id", "target_table")}
        assert verdicts[insert["request_id"]] == request_fields | validation_result | {
            name: record.get(name) for name in REPORTED_COLUMNS
        }
        invalid_requests += [] if record else [insert | validation_result]

    staged_tables = TableGroup(spark, f"{tmp_path}/staged_requests")
    assert to_multiset(collect_rows(staged_tables[QUARANTINE])) == to_multiset(
        invalid_requests
    )
    for table in PLAN_TABLES:
        records = [
            {"request_id": request_id, "id": None} | record
            for request_id, record in get_valid_records(data_dir, table).items()
        ]
        assert to_multiset(collect_rows(staged_tables[table])) == to_multiset(records)


def test_uniqueness_violations_count_stored_and_requested_records(spark, data_dir):
    stored_counts = Counter()
    requested_counts = Counter()
    for table, entity in ((PLANS, "plan"), (ITEMS, "item")):
        for counts, records in (
            (stored_counts, read_rows(data_dir, table)),
            (requested_counts, get_valid_records(data_dir, table).values()),
        ):
            counts.update(
                (f"{entity}_id", record["id"], None, None, None) for record in records
            )
            counts.update(
                (f"active_{entity}", None, *slot)
                for slot in map(active_slot, records)
                if slot
            )
    expected = [
        (*key, count, requested_counts[key])
        for key, count in (stored_counts + requested_counts).items()
        if count > 1
    ]
    assert expected
    assert Counter(
        map(tuple, planning.uniqueness_violations(spark, data_dir).collect())
    ) == Counter(expected)


def test_orphans_are_found_among_stored_and_requested_records(spark, data_dir):
    records = [
        (table, "stored", row["id"], row)
        for table in PLAN_TABLES
        for row in read_rows(data_dir, table)
    ]
    records += [
        (table, "request", *entry)
        for table in PLAN_TABLES
        for entry in get_valid_records(data_dir, table).items()
    ]
    parent_keys = {(table, record.get("id")) for table, _, _, record in records}
    expected = [
        (table, origin, str(child_id), foreign_key, str(record[foreign_key]))
        for table, origin, child_id, record in records
        for foreign_key, parent_table in FOREIGN_KEYS.items()
        if record.get(foreign_key) is not None
        and (parent_table, record[foreign_key]) not in parent_keys
    ]
    assert expected
    assert Counter(
        map(tuple, planning.orphan_records(spark, data_dir).collect())
    ) == Counter(expected)


@pytest.mark.parametrize(("chains", "length"), [(1, 200_000), (2000, 7)])
def test_conflict_chains_resolve_to_alternating_winners_in_logarithmic_passes(
    spark, chains, length
):
    ids_df = spark.range(chains * length)
    chains_df = ids_df.selectExpr(
        "id AS request_id", f"id DIV {length} AS chain", f"id % {length} AS n"
    )
    requests_df = chains_df.selectExpr(
        "request_id",
        "chain || '/' || n DIV 2 AS id",
        "chain || '/' || (n + 1) DIV 2 AS slot",
    )
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    winner_ids = (
        select_first_come_winners(requests_df, materialize_spy)
        .toArrow()["request_id"]
        .to_pylist()
    )
    assert sorted(winner_ids) == [
        request_id
        for request_id in range(chains * length)
        if request_id % length % 2 == 0
    ]
    assert len(materialized_dfs) <= 5 + math.log2(length)


def test_payload_cannot_escape_its_json_wrapper(spark, tmp_path):
    valid_payload = json.dumps(
        {"id": "p", "user_id": "seller", "default_goal": "revenue"}
    )
    # These suffixes deliberately make the JSON malformed.
    invalid_suffixes = [",{}] junk", ", null]", " x", "]", ',{"seal": ""}]', ","]
    inserts = [
        make_insert_request(PLANS, valid_payload + suffix)
        for suffix in [" ", *invalid_suffixes]
    ]
    result_df = planning.conform_plan_records(
        spark, write_tables(tmp_path, plan_inserts=inserts)
    )
    assert [row.verdict for row in sorted(result_df.collect())] == ["ok"] + [
        "bad_json"
    ] * len(invalid_suffixes)


def test_assigns_unique_id_when_max_bigint_id_is_in_use(spark, tmp_path):
    payload = dict.fromkeys(
        ("user_id", "marketplace", "sku", "goal", "algorithm_mode"), "x"
    )
    tables = {
        RECOMMENDATIONS: [make_recommendation(id=2**63 - 1)],
        "plan_inserts": [make_insert_request(RECOMMENDATIONS, payload)],
    }
    planning.load_plan_store(
        spark, write_tables(tmp_path / "in", **tables), str(tmp_path)
    )
    assert (
        len(
            collect_by_key(
                TableGroup(spark, f"{tmp_path}/plans")[RECOMMENDATIONS], "id"
            )
        )
        == 2
    )
