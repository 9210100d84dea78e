"""Command-line interface to list or run queries, execute SQL, and list superseded table versions."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import Analytics
from priceloom.functions.calendar import utc_today
from priceloom.jobs import views
from priceloom.jobs.caches import Caches
from priceloom.jobs.store import Store
from priceloom.queries.catalog import QUERIES
from priceloom.session import create_session
from priceloom.sources.tables import Tables
from priceloom.storage.tables import list_unreferenced_dirs


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--today",
        type=date.fromisoformat,
        help="reporting date (default: the date in UTC)",
    )
    common_parser.add_argument(
        "--result",
        help="new Parquet folder for the result (default: print its first rows)",
    )
    common_parser.set_defaults(today=utc_today())

    parser = argparse.ArgumentParser(prog="priceloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a query"
    )
    run_parser.add_argument("query", choices=QUERIES, metavar="query")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output",
        help="folder of the stored tables; required for a query that stores some",
    )
    sql_parser = subparsers.add_parser(
        "sql",
        parents=[common_parser],
        help="run SQL over the live views or the stored tables",
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--data", help="folder of the input tables, for the live views"
    )
    sql_parser.add_argument(
        "--store",
        help="folder of the stored tables, for those and for the edited costs",
    )
    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders of a store that are no longer served"
    )
    superseded_parser.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )
    return parser


def _get_usage_error(options: argparse.Namespace) -> str | None:
    if options.command == "sql" and not (options.data or options.store):
        return "sql needs --data, --store or both"
    if (
        options.command == "run"
        and not options.output
        and "output_dir" in _parameters(options.query)
    ):
        return f"{options.query} stores tables; say where with --output"
    return None


def _parameters(query_name: str) -> list[str]:
    return list(inspect.signature(QUERIES[query_name]).parameters)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.store:
        Caches.in_store(spark, options.store).publish()
    if options.data:
        inputs = Tables.in_folder(spark, options.data)
        store = Store(spark, options.store, inputs) if options.store else None
        views.publish(
            store.analytics(options.today)
            if store
            else Analytics(inputs, options.today)
        )
    return spark.sql(options.statement)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    available_kwargs = {
        "today": options.today,
        "output_dir": options.output,
        "store_dir": options.output,
    }
    query_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in _parameters(options.query)
    }
    return QUERIES[options.query](spark, options.data, **query_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if usage_error := _get_usage_error(options):
        parser.error(usage_error)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<34}{inspect.getdoc(query).splitlines()[0]}")
    elif options.command == "superseded":
        spark = create_session()
        # If a job stopped right after committing, the published names still point to the previous version.
        Caches.in_store(spark, options.store).follow()
        for directory in list_unreferenced_dirs(spark, options.store):
            print(directory)
    else:
        result = (_run_sql if options.command == "sql" else _run_query)(
            create_session(), options
        )
        if options.result:
            result.write.parquet(options.result)
        else:
            result.show(truncate=False)
