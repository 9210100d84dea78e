"""Point-in-time backfill of the dashboard summary for past dates."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import CORE_INPUTS, Analytics
from priceloom.functions.formulas import day, utc_date
from priceloom.functions.keys import STOREFRONT_KEY
from priceloom.operators import ledger
from priceloom.policy import DEFAULT_POLICY, Policy
from priceloom.session import run_concurrently
from priceloom.sources.tables import Tables
from priceloom.storage.layouts import Layout
from priceloom.storage.scratch import Scratch
from priceloom.storage.tables import StoredTable


def backfill_dashboard(
    spark: SparkSession,
    inputs: Tables,
    path: str,
    dates: Iterable[date],
    policy: Policy = DEFAULT_POLICY,
    overwrite: bool = False,
) -> DataFrame:
    """Write a dashboard snapshot for each date from the data available as of that date, and return the history.

    Each date is committed separately, and existing dates are skipped unless ``overwrite`` is set. The order
    lines are scanned once for all dates, into a ledger that records when each entry became available.
    """
    inputs.check(*CORE_INPUTS)
    history = StoredTable(spark, path, Layout("as_of", STOREFRONT_KEY))
    pending_dates = sorted(
        {
            as_of
            for as_of in dates
            if overwrite or as_of.isoformat() not in history.partitions
        }
    )
    if not pending_dates:
        return history.read()

    when_clauses = " ".join(
        f"WHEN imported_at IS NULL OR {utc_date('imported_at')} <= {day(as_of)} THEN {day(as_of)}"
        for as_of in pending_dates
    )
    entries = ledger.to_ledger_entries(
        inputs["order_lines"], f"CASE {when_clauses} END AS known_on"
    )
    with Scratch(spark) as scratch:
        known_entries = scratch.keep(
            ledger.cluster_by_product(
                ledger.compact_ledger_entries(
                    entries.where("known_on IS NOT NULL").drop("asin")
                )
            )
        )

        def write_snapshot(as_of: date) -> None:
            ads_as_of = inputs["ad_reports"].where(f"report_date <= {day(as_of)}")
            entries_as_of = known_entries.where(f"known_on <= {day(as_of)}").drop(
                "known_on"
            )
            analytics = Analytics(
                inputs.replacing(ad_reports=ads_as_of),
                as_of,
                policy,
                entries_as_of,
                keep=scratch.keep,
            )
            summary = analytics.dashboard_summary()
            history.replace(
                summary.selectExpr(f"{day(as_of)} AS as_of", "*"), [as_of.isoformat()]
            )

        run_concurrently(
            spark, *(partial(write_snapshot, as_of) for as_of in pending_dates)
        )
    return history.read()
