"""Shared query helpers: the default reporting date and access to inputs and outputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import Analytics
from priceloom.jobs.store import Store
from priceloom.sources.tables import Tables
from priceloom.storage.scratch import new_scratch_path, materialize

# Default reporting date, fixed so that results are reproducible.
TODAY = date(2026, 6, 30)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return Tables.in_folder(spark, data_dir)[table]


def analytics(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    store_dir: str | None = None,
) -> Analytics:
    """Build the analytics layer over ``data_dir``. Data in the store at ``store_dir`` takes precedence, if given."""
    if store_dir:
        return (
            open_store(spark, data_dir, store_dir).analytics(today).keeping(materialize)
        )
    return Analytics(Tables.in_folder(spark, data_dir), today, keep=materialize)


def load_numeric_analytics(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> Analytics:
    """Build the analytics layer for queries that need no descriptive text columns."""
    return analytics(spark, data_dir, today).describing()


def open_store(spark: SparkSession, data_dir: str, output_dir: str | None) -> Store:
    """Open a store over the tables in ``data_dir``, located at ``output_dir`` or a new scratch path."""
    return Store(
        spark,
        output_dir or new_scratch_path(spark, "store"),
        Tables.in_folder(spark, data_dir),
    )


def output(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the output path for ``name``, falling back to a new scratch path."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)
