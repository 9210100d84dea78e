"""Data quality audits of the input tables and reconciliations against the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.operators import allocation, audits, windows
from priceloom.queries.context import TODAY, analytics, load_numeric_analytics, read
from priceloom.sources.tables import Tables


def input_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find storefronts with multiple connections, marketplace IDs or currencies, and duplicate cost rows."""
    pipeline = analytics(spark, data_dir)
    return audits.input_grain_audit(
        pipeline.tables["order_lines"],
        pipeline.tables["ad_reports"],
        pipeline.unit_costs,
    )


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Reconcile raw revenue with dashboard revenue, breaking down excluded amounts by reason."""
    pipeline = load_numeric_analytics(spark, data_dir, today)
    return audits.revenue_reconciliation(
        pipeline.tables["order_lines"], pipeline.assessed_windows
    )


def ad_spend_reconciliation(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Reconcile reported ad spend with spend allocated to products, breaking down the remainder by reason."""
    pipeline = load_numeric_analytics(spark, data_dir, today)
    selling_days_df = allocation.selling_days(
        windows.window_sieve(pipeline.assessed_windows)(
            pipeline.past_sales, "order_date"
        )
    )
    return audits.ad_spend_reconciliation(
        pipeline.tables["ad_reports"], selling_days_df, pipeline.assessed_windows
    )


def window_anchor_audit(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report the offsets between each storefront's pricing, profit and ad windows, and their staleness."""
    tables = Tables.in_folder(spark, data_dir)
    return audits.window_anchor_audit(
        tables["order_lines"], tables["ad_reports"], today
    )


def repeated_import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order dates that were imported more than once and report the resulting duplicate revenue."""
    return audits.repeated_import_audit(read(spark, data_dir, "order_lines"))


def import_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each storefront's ingestion lag, which shows how far back late-arriving lines can change its metrics."""
    return audits.import_delay_audit(read(spark, data_dir, "order_lines"))
