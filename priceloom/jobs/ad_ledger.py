"""The ad ledger: all ad reports, partitioned so that the current windows can be read without scanning the history.

Reports are needed from the start of two windows: the 60 days up to the storefront's latest report, and the 60 days up to
its latest sale. Both only move forward, so a report dated before both is permanently *closed*. As in the order ledger,
closed reports are stored in monthly partitions that window queries skip, and *open* reports in daily partitions.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from priceloom.functions.formulas import money, all_not_null
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY, STOREFRONT_KEY
from priceloom.functions.sieves import start_date_prefilter
from priceloom.operators import ads, restatements
from priceloom.operators.restatements import IS_RESTATED, REPORT_DAY_KEYS
from priceloom.policy import WINDOW_DAYS
from priceloom.session import run_concurrently
from priceloom.sources.schemas import column_names
from priceloom.sources.tables import conform_to_schema
from priceloom.storage.layouts import Layout
from priceloom.storage.scratch import Materializer, Scratch
from priceloom.storage.tables import StoredTable, TableGroup

_WINDOWS = "windows"
_RESTATEMENTS = "restatements"
_OPEN_PREFIX = "open_"
# Struct equality is null-safe per field, so this join key also matches reports with null key columns.
_REPORT_DAY_STRUCT = f"struct({', '.join(REPORT_DAY_KEYS)})"


class AdLedger:
    """Ad reports, per-storefront windows and a restatement log, stored under ``path`` and committed atomically.

    A daily partition is rewritten when one of its storefronts is restated or its closed fraction exceeds ``stale_share``.
    """

    def __init__(self, spark: SparkSession, path: str, stale_share: float = 0.05):
        self._tables = TableGroup(spark, path)
        self._reports = self._tables.table(
            "reports", Layout(_partition_expr("is_open"), (*PRODUCT_KEY, "report_date"))
        )
        # A day's fingerprint (``receipt``) uses the same partition name as its reports.
        self._receipts = self._tables.table(
            "receipts", Layout(_partition_expr("is_open"), REPORT_DAY_KEYS)
        )
        self._stale_share = stale_share

    def exists(self) -> bool:
        return self._reports.exists()

    def reports(self) -> DataFrame:
        """Return the latest version of each day's reports, including duplicates."""
        return self._read(self._reports.partitions)

    def open_reports(self) -> DataFrame:
        """Return the reports since the start of each storefront's earlier window, plus a few stale ones."""
        return self._read(_list_open_partitions(self._reports))

    def windows(self) -> DataFrame:
        """Return each storefront's ``period_start`` and ``period_end`` (the date of its latest report)."""
        return self._tables[_WINDOWS]

    def restatements(self) -> DataFrame:
        """Return the log of changes to stored days, each with the ``load`` number that introduced it."""
        return self._tables[_RESTATEMENTS]

    def trailing_ads(self) -> DataFrame:
        """Return each product's ad totals within the stored windows."""
        return ads.trailing_ads(self.open_reports(), self.windows())

    def contents(self) -> DataFrame:
        """Summarize each storefront: day and report counts, spend, latest report date and open report count."""
        return aggregate_by(
            self._receipts.read(),
            STOREFRONT_KEY,
            report_days="count(report_date)",
            reports="sum(receipt.reports)",
            ads_spend=money("sum(receipt.spend)"),
            last_report="max(report_date)",
            open_reports="sum(if(is_open, receipt.reports, 0))",
        )

    def load(self, ad_reports: DataFrame, sales_windows: DataFrame) -> None:
        """Upsert a batch, which must contain all reports for each storefront and date that it covers.

        The batch may be the full history or only recent days. Unchanged days are skipped, and changed days replace
        the stored ones. No ``period_start`` in ``sales_windows`` may move backward between loads.
        """
        spark = self._tables.spark
        incoming_reports = conform_to_schema(ad_reports, "ad_reports")
        with Scratch(spark) as scratch, self._tables.together():
            fingerprints = scratch.keep(
                restatements.compute_fingerprints(incoming_reports)
            )
            self._receipts.create(derive_columns(fingerprints, is_open="true").schema)
            closed_partitions = self._receipts.partitions_of(
                derive_columns(fingerprints, is_open="false")
            )
            candidate_partitions = [
                *_list_open_partitions(self._receipts),
                *closed_partitions,
            ]
            day_status = restatements.compare_fingerprints(
                fingerprints, self._receipts.read(candidate_partitions)
            )
            day_status = scratch.keep(
                restatements.with_open_flag(day_status, sales_windows, WINDOW_DAYS)
            )
            outdated_partitions = self._outdated(day_status)
            if (
                self.exists()
                and not outdated_partitions
                and day_status.where("is_changed").isEmpty()
            ):
                return

            restatement_log = derive_columns(
                restatements.restatements(day_status),
                load=str(self._reports.version + 1),
            )
            run_concurrently(
                spark,
                partial(
                    self._shelve_reports,
                    incoming_reports,
                    day_status,
                    outdated_partitions,
                    scratch.keep,
                ),
                partial(self._shelve_receipts, day_status, outdated_partitions),
                partial(
                    self._tables.table(_WINDOWS).replace, ads.report_windows(day_status)
                ),
                partial(self._tables.table(_RESTATEMENTS).append, restatement_log),
            )

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        return self._reports.read(partitions).drop("is_open")

    def _outdated(self, day_status: DataFrame) -> list[str]:
        """List partitions with a restated day or too many closed reports. The date range bounds the collected result."""
        stored_days = derive_columns(
            day_status.where("earlier IS NOT NULL"), is_stale="was_open AND NOT is_open"
        )
        partition_status = aggregate_by(
            derive_columns(stored_days, part=_partition_expr("was_open")),
            ["part"],
            is_restated=f"bool_or({IS_RESTATED})",
            is_stale=f"sum(if(is_stale, earlier.reports, 0)) > {self._stale_share} * sum(earlier.reports)",
        )
        return [
            row.part
            for row in partition_status.where("is_restated OR is_stale").collect()
        ]

    def _shelve_reports(
        self,
        incoming_reports: DataFrame,
        day_status: DataFrame,
        outdated_partitions: list[str],
        materialize: Materializer,
    ) -> None:
        """Write the changed days, and the unchanged days from outdated partitions, to their target partitions."""

        def filter_by_day(reports: DataFrame, condition: str) -> DataFrame:
            selected_days = day_status.where(condition).selectExpr(
                f"{_REPORT_DAY_STRUCT} AS day", "is_open"
            )
            return lookup_join(
                derive_columns(reports, day=_REPORT_DAY_STRUCT), selected_days, ["day"]
            )

        unchanged = (
            [filter_by_day(self._read(outdated_partitions), "NOT is_changed")]
            if outdated_partitions
            else []
        )
        changed = (
            filter_by_day(incoming_reports, "is_changed")
            if self.exists()
            else _prepare_initial_load(incoming_reports, day_status, materialize)
        )
        to_write = union_by_name([changed, *unchanged])
        self._reports.append(
            to_write.select(*column_names("ad_reports"), "is_open"), outdated_partitions
        )

    def _shelve_receipts(
        self, day_status: DataFrame, outdated_partitions: list[str]
    ) -> None:
        with_partition = derive_columns(day_status, part=_partition_expr("was_open"))
        to_write = with_partition.where(
            with_partition.is_changed | with_partition.part.isin(outdated_partitions)
        )
        self._receipts.append(
            to_write.select(*REPORT_DAY_KEYS, "receipt", "is_open"), outdated_partitions
        )


def _prepare_initial_load(
    reports: DataFrame, day_status: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add ``is_open`` to the reports of an initial load, using one cutoff date per storefront instead of a row per day.

    Only reports that pass the prefilter and precede the latest cutoff of any storefront are joined to their cutoff.
    """
    first_open_expr = "date_add(max(if(is_open, NULL, report_date)), 1)"
    cutoffs = materialize(
        aggregate_by(
            day_status.where(all_not_null(*REPORT_DAY_KEYS)),
            STOREFRONT_KEY,
            first_open=first_open_expr,
        )
    )
    (latest_cutoff,) = cutoffs.selectExpr("unix_date(max(first_open))").first()
    may_be_open = expr(all_not_null(*REPORT_DAY_KEYS)) & start_date_prefilter(
        cutoffs, STOREFRONT_KEY, "first_open", "report_date"
    )
    flagged = reports.withColumn("is_open", may_be_open)
    if latest_cutoff is None:
        return flagged
    is_ambiguous = f"(is_open AND report_date < date_from_unix_date({latest_cutoff}))"
    with_cutoff = lookup_join(
        flagged.where(is_ambiguous), cutoffs, STOREFRONT_KEY, "left"
    )
    resolved = derive_columns(
        with_cutoff, is_open="coalesce(report_date >= first_open, true)"
    )
    return union_by_name([flagged.where(f"NOT {is_ambiguous}"), resolved])


def _list_open_partitions(table: StoredTable) -> list[str]:
    return [name for name in table.partitions if name.startswith(_OPEN_PREFIX)]


def _partition_expr(is_open: str) -> str:
    return f"if({is_open}, concat('{_OPEN_PREFIX}', report_date), concat_ws('_', 'closed', trunc(report_date, 'MONTH')))"
