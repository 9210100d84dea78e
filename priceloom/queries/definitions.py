"""Reference implementations of the queries in plain DuckDB SQL.

The files in ``sql/`` favor clarity over performance, and the tests validate the Spark queries against
them. A file can read the input tables, the single-row ``calendar`` and the dependencies listed in its
``-- uses:`` header. ``${name}`` inlines another complete definition so it can run on filtered inputs.
"""

from datetime import date
from importlib.resources import files
from string import Template

from priceloom.queries.context import TODAY

_SQL_DIR = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def render_definition(name: str, today: date = TODAY) -> str:
    """Render a definition as a self-contained SQL statement over the input tables."""
    return f"WITH calendar AS (SELECT DATE '{today}' AS today)\nSELECT * FROM (\n{_build_query_sql(name)}\n)"


def _build_query_sql(name: str) -> str:
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> dict[str, str]:
    """Return the SQL of ``name`` and its transitive dependencies, keyed by CTE name in dependency order."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    header = template.template.splitlines()[0]
    ctes = {}
    if header.startswith(_USES_PREFIX):
        for dependency in header.removeprefix(_USES_PREFIX).split(","):
            ctes |= _steps(dependency.strip())
    subqueries = {
        placeholder: _build_query_sql(placeholder)
        for placeholder in template.get_identifiers()
    }
    return ctes | {name: template.substitute(subqueries)}
