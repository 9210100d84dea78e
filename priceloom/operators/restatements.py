"""Change detection for ad report batches, using one fingerprint per storefront and day instead of the raw reports.

Reports have no primary key, and ad platforms keep revising a day's data for weeks. A batch therefore overwrites
the stored data for every storefront and day that it contains. Keys and values are compared null-safely.
"""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import money, over, all_not_null
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import STOREFRONT_KEY
from priceloom.sources.schemas import column_names

REPORT_DAY_KEYS = (*STOREFRONT_KEY, "report_date")
IS_RESTATED = "(is_changed AND earlier IS NOT NULL)"

# xxhash64 skips nulls, so each column's null flag is hashed too. Hashes are summed so that duplicate reports all count.
_HASH_INPUTS = ", ".join(
    f"{name}, {name} IS NULL" for name in column_names("ad_reports")
)
_CHECKSUM = f"sum(CAST(xxhash64({_HASH_INPUTS}) AS DECIMAL(28, 0)))"
_FINGERPRINT = f"struct(count(*) AS reports, {money('coalesce(sum(ads_spend), 0)')} AS spend, {_CHECKSUM} AS checksum)"


def compute_fingerprints(ad_reports: DataFrame) -> DataFrame:
    """Fingerprint each storefront and date as a ``receipt`` struct: ``reports`` count, ``spend`` and ``checksum``."""
    return aggregate_by(ad_reports, REPORT_DAY_KEYS, receipt=_FINGERPRINT)


def compare_fingerprints(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each day's current (``receipt``) and stored (``earlier``) fingerprint, ``is_changed`` and ``was_open``."""
    combined = union_by_name(
        [
            incoming,
            stored.selectExpr(
                *REPORT_DAY_KEYS, "receipt AS earlier", "is_open AS was_open"
            ),
        ]
    )
    # A storefront has at most two rows per date. Partitioning by storefront avoids another shuffle to find its latest date.
    combined = combined.repartition(*STOREFRONT_KEY)
    report_days = aggregate_by(
        combined,
        REPORT_DAY_KEYS,
        offered="max(receipt)",
        earlier="max(earlier)",
        was_open="max(was_open)",
    )
    return derive_columns(
        report_days,
        receipt="coalesce(offered, earlier)",
        is_changed="NOT receipt <=> earlier",
    ).drop("offered")


def with_open_flag(
    report_days: DataFrame, sales_windows: DataFrame, window_days: int
) -> DataFrame:
    """Add ``is_open``, which is true until both the sales window and the report window have moved past the day.

    ``report_days`` must include each storefront's latest date. A storefront without a sales window keeps its
    days open, because its eventual window could cover any of them.
    """
    with_last_report = derive_columns(
        report_days, last_report=f"max(report_date) {over(STOREFRONT_KEY)}"
    )
    with_period_start = lookup_join(
        with_last_report,
        sales_windows.select(*STOREFRONT_KEY, "period_start"),
        STOREFRONT_KEY,
        "left",
    )
    is_needed = f"datediff(last_report, report_date) < {window_days} OR coalesce(report_date >= period_start, true)"
    return derive_columns(
        with_period_start, is_open=f"{all_not_null(*REPORT_DAY_KEYS)} AND ({is_needed})"
    ).drop("last_report", "period_start")


def restatements(report_days: DataFrame) -> DataFrame:
    """Return the restated days from :func:`compare_fingerprints`, with previous and current report count and spend."""
    return report_days.where(IS_RESTATED).selectExpr(
        *REPORT_DAY_KEYS,
        "earlier.reports AS previous_reports",
        "receipt.reports AS reports",
        "earlier.spend AS previous_ads_spend",
        "receipt.spend AS ads_spend",
    )
