"""Parse and validate raw insert requests into typed plan records.

A payload is a JSON object of string values. An omitted column takes its default, an explicit null stays
null, and unknown keys and serial ids are ignored.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from priceloom.functions.frames import derive_columns
from priceloom.sources.schemas import PLAN_TABLES, SCHEMAS, Field

REQUEST_COLUMNS = ("request_id", "target_table", "payload", "received_at")

# The only formats accepted for each type. A plain cast would also accept whitespace, exponents and more.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "double": r"-?0*[0-9]{1,308}(\.[0-9]+)?",
    "timestamp": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z",
    "boolean": r"true|false",
}

# The JSON parser ignores content after the first value, so wrap the payload in an array followed by a sentinel ("seal").
# The payload was fully parsed only if the sentinel is the second element. Using the payload's own hash prevents forgery.
_PAYLOAD_HASH = "sha2(payload, 256)"
_PARSED_PAYLOAD = f"""from_json(concat('[', payload, ', {{"seal": "', {_PAYLOAD_HASH}, '"}}]'), 'array<map<string, string>>',
                        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
_RECORD = f"if(get(parsed, 1)['seal'] = {_PAYLOAD_HASH}, parsed[0], NULL)"


def _case_by_table(build_expr: Callable[[str], str]) -> str:
    cases = " ".join(
        f"WHEN '{table}' THEN {build_expr(table)}" for table in PLAN_TABLES
    )
    return f"CASE target_table {cases} END"


def _settable_fields(predicate: Callable[[Field], bool]) -> str:
    """Build a SQL array of the target table's non-serial fields that match ``predicate``, sorted by name."""

    def build_field_array(table: str) -> str:
        fields = sorted(
            (f for f in SCHEMAS[table] if predicate(f) and not f.serial),
            key=lambda f: f.name,
        )
        structs = (
            f"struct('{f.name}' AS name, '{f.type}' AS type, {bool(f.default)} AS optional)"
            for f in fields
        )
        return f"array({', '.join(structs)})"

    return _case_by_table(build_field_array)


def _is_parsable(value_expr: str, type_expr: str) -> str:
    """Build a SQL predicate checking that ``value_expr`` has a valid format and range for the type in ``type_expr``."""
    types = sorted(
        {field.type for table in PLAN_TABLES for field in SCHEMAS[table]} - {"string"}
    )
    cases = (
        rf"""WHEN '{name}' THEN {value_expr} RLIKE r'\A(?:{_TYPE_PATTERNS[name.split("(")[0]]})\z'
                                AND try_cast({value_expr} AS {name}) IS NOT NULL"""
        for name in types
    )
    return f"CASE {type_expr} {' '.join(cases)} ELSE true END"


def _typed_value(field: Field) -> str:
    """Build the SQL expression for a field's typed value in a well-formed request, using its default if omitted."""
    default = f"CAST({field.default or 'NULL'} AS {field.type})"
    provided = f"try_cast(record['{field.name}'] AS {field.type})"
    return (
        default
        if field.serial
        else f"if(map_contains_key(record, '{field.name}'), {provided}, {default})"
    )


def conform_requests(plan_inserts: DataFrame) -> DataFrame:
    """Parse and validate each request, adding its ``record``, a ``verdict`` and any ``bad_columns``."""
    # Emitting the record from a generator ensures it is parsed once, however many expressions and filters use it.
    parsed = derive_columns(plan_inserts, parsed=_PARSED_PAYLOAD).selectExpr(
        *REQUEST_COLUMNS, f"explode(array({_RECORD})) AS record"
    )
    typed_fields = _settable_fields(lambda field: field.type != "string")
    required_fields = _settable_fields(lambda field: field.required)
    raw_value = "record[f.name]"
    is_invalid = f"{raw_value} IS NOT NULL AND NOT {_is_parsable(raw_value, 'f.type')}"
    is_missing = (
        f"{raw_value} IS NULL AND (NOT f.optional OR map_contains_key(record, f.name))"
    )
    validated = derive_columns(
        parsed,
        misspelt=f"array_join(filter({typed_fields}, f -> {is_invalid}).name, ',')",
        missing=f"array_join(filter({required_fields}, f -> {is_missing}).name, ',')",
    )
    return derive_columns(
        validated,
        verdict="""CASE WHEN missing IS NULL THEN 'unknown_table' WHEN record IS NULL THEN 'bad_json'
                        WHEN misspelt <> '' THEN 'bad_value' WHEN missing <> '' THEN 'missing_value'
                        ELSE 'ok' END""",
        bad_columns="CASE verdict WHEN 'bad_value' THEN misspelt WHEN 'missing_value' THEN missing END",
    ).drop("misspelt", "missing")


def well_formed_records(requests: DataFrame, table: str) -> DataFrame:
    """Return the ``request_id`` and typed columns of each well-formed request for ``table``. Serial ids are null."""
    columns = (f"{_typed_value(field)} AS {field.name}" for field in SCHEMAS[table])
    return requests.where(f"target_table = '{table}' AND verdict = 'ok'").selectExpr(
        "request_id", *columns
    )


def malformed_requests(requests: DataFrame) -> DataFrame:
    """Return malformed requests as received, with their validation errors."""
    return requests.where("verdict <> 'ok'").selectExpr(
        *REQUEST_COLUMNS, "verdict", "bad_columns"
    )


def validation_results(requests: DataFrame) -> DataFrame:
    """Return each request's verdict and, if it is well-formed, the summary columns that exist in its target table."""

    def build_summary_expr(name: str) -> str:
        value = _case_by_table(
            lambda table: next(
                (_typed_value(f) for f in SCHEMAS[table] if f.name == name), "NULL"
            )
        )
        return f"if(verdict = 'ok', {value}, NULL) AS {name}"

    summary_columns = (
        "user_id",
        "status",
        "min_price_delta_percent",
        "max_price_delta_percent",
        "created_at",
    )
    return requests.selectExpr(
        "request_id",
        "target_table",
        "verdict",
        "bad_columns",
        *map(build_summary_expr, summary_columns),
    )
