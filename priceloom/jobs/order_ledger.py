"""The order ledger: all imported order lines, partitioned so that reading the current windows skips the history.

Partitioning by date alone is not enough. An inactive seller's window is far in the past, and reading it would scan
every other seller's lines for those dates. Windows only move forward, though, so a line dated before its
storefront's stored window is permanently *closed*. Closed lines go to monthly partitions that window queries never
read. All other lines are *open* and go to daily partitions, which are compacted once enough of their lines close.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from priceloom.analytics import Analytics, LedgerBackedAnalytics
from priceloom.functions.formulas import day, utc_midnight
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.keys import PRODUCT_DAY_KEY, STOREFRONT_KEY
from priceloom.functions.sieves import start_date_prefilter
from priceloom.operators import loads, orders
from priceloom.policy import DEFAULT_POLICY, WINDOW_DAYS, Policy
from priceloom.session import run_concurrently
from priceloom.sources.schemas import column_names
from priceloom.sources.tables import Tables, conform_to_schema
from priceloom.storage.layouts import Layout
from priceloom.storage.scratch import Scratch
from priceloom.storage.tables import TableGroup

_TALLIES = "tallies"
_WINDOWS = "windows"
_LOG = "log"
_OPEN_PREFIX = "open_"
_LAYOUT = Layout(
    f"if(is_open, concat('{_OPEN_PREFIX}', order_date), concat_ws('_', 'closed', trunc(order_date, 'MONTH')))",
    PRODUCT_DAY_KEY,
)
# A load is named after its date. Lines without an import time use the empty string, which sorts first.
_LOAD_NAME_EXPR = "coalesce(string(load_date), '')"


class _LoadStats(NamedTuple):
    """Row count and checksum of the lines stored for one load."""

    lines: int = 0
    checksum: int = 0


class OrderLedger:
    """Order lines stored under ``path``, committed atomically with the storefront windows and the load log.

    A daily partition is rewritten once more than ``stale_share`` of its lines have left their windows. This bounds
    both read amplification and write amplification.
    """

    def __init__(self, spark: SparkSession, path: str, stale_share: float = 0.05):
        self._tables = TableGroup(spark, path)
        self._lines = self._tables.table("lines", _LAYOUT)
        self._stale_share = stale_share

    def exists(self) -> bool:
        return self._lines.exists()

    @property
    def today(self) -> date:
        """The as-of date of the stored windows."""
        return date.fromisoformat(self._lines.note("today", str(date.min)))

    def lines(self) -> DataFrame:
        """Return every loaded line exactly once, unmodified."""
        return self._read(self._lines.partitions)

    def open_lines(self, last_day: date = date.max) -> DataFrame:
        """Return the lines from each storefront's window start through ``last_day``. May include some stale lines."""
        return self._read(
            name
            for name in self._lines.partitions
            if _OPEN_PREFIX <= name <= f"{_OPEN_PREFIX}{last_day}"
        )

    def windows(self) -> DataFrame:
        """Return each storefront's ``ledger_lines``, ``last_sale``, ``period_start`` and ``period_end``."""
        return self._tables[_WINDOWS]

    def log(self) -> DataFrame:
        """Return the load log: what each load added per storefront and how it changed the window."""
        return self._tables[_LOG]

    def window_orders(self, unit_costs: DataFrame) -> DataFrame:
        """Return the valid lines within the stored windows, with per-line earnings."""
        return orders.window_orders(
            self.open_lines(self.today), unit_costs, self.windows()
        )

    def analytics(
        self, tables: Tables, today: date, policy: Policy = DEFAULT_POLICY
    ) -> Analytics:
        """Return analytics over the ledger. Only an earlier date or a longer window requires the closed lines."""
        ledger_tables = Tables(
            lambda name: self.lines() if name == "order_lines" else tables[name]
        )
        if today < self.today or policy.window_days > WINDOW_DAYS:
            return Analytics(ledger_tables, today, policy)
        return LedgerBackedAnalytics(
            ledger_tables,
            today,
            policy,
            open_lines=self.open_lines(),
            tallies=self._tables[_TALLIES],
        )

    def load(self, order_lines: DataFrame, today: date) -> DataFrame:
        """Ingest any number of loads and return the full load log. A load is the lines imported on one UTC date.

        Redelivering all or part of a load adds no rows. A line that arrives after its own or a later load was
        logged is still stored and counted from then on, but does not change the log.
        """
        if today < self.today:
            raise ValueError(
                f"the ledger's windows hold as of {self.today} and cannot move back to {today}"
            )
        load_stats = {
            name: _LoadStats(*stats)
            for name, stats in self._lines.note("receipts", {}).items()
        }
        new_lines = self._unseen(
            conform_to_schema(order_lines, "order_lines"), load_stats
        )
        spark = self._tables.spark
        with Scratch(spark) as scratch, self._tables.together():
            new_totals = scratch.keep(loads.aggregate_load_totals(new_lines))
            new_stats = _receipts(new_totals, "sum(lines)", "bit_xor(checksum)")
            if not new_stats and today == self.today:
                return self.log()

            is_logged = (
                f"{_LOAD_NAME_EXPR} > '{max(load_stats)}'" if load_stats else "true"
            )
            stored_totals = (
                [
                    derive_columns(
                        self._tables[_TALLIES], is_stored="true", is_logged="false"
                    )
                ]
                if self.exists()
                else []
            )
            totals = union_by_name(
                [
                    derive_columns(new_totals, is_stored="false", is_logged=is_logged),
                    *stored_totals,
                ]
            )
            self._tables.table(_WINDOWS).replace(
                loads.storefront_status(totals, today, WINDOW_DAYS)
            )
            is_open = self._is_open()
            flagged_totals = totals.withColumn("is_open", is_open)
            stale_days = (
                self._stale_days(flagged_totals.where("is_stored"))
                if stored_totals
                else []
            )

            for name, stats in new_stats.items():
                previous = load_stats.get(name, _LoadStats())
                load_stats[name] = _LoadStats(
                    previous.lines + stats.lines, previous.checksum ^ stats.checksum
                )
            run_concurrently(
                spark,
                partial(
                    self._shelve,
                    new_lines,
                    stale_days,
                    is_open,
                    today=str(today),
                    receipts=load_stats,
                ),
                partial(
                    self._tables.table(_TALLIES).replace,
                    _mask_closed_dates(flagged_totals, stale_days),
                ),
                partial(
                    self._tables.table(_LOG).append,
                    loads.build_load_log(totals, today, WINDOW_DAYS),
                ),
            )
        return self.log()

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        return self._lines.read(partitions).drop("is_open")

    def _unseen(self, lines: DataFrame, receipts: dict[str, _LoadStats]) -> DataFrame:
        """Return the lines not yet stored. IDs are compared only for loads whose stats differ from ``receipts``."""
        if not receipts:
            return lines
        is_new_load = _imported_after_predicate(max(receipts))
        redelivered = derive_columns(
            lines.where(f"imported_at IS NULL OR NOT {is_new_load}"),
            load_date=loads.LOAD_DATE,
        )
        incoming_stats = _receipts(redelivered, "count(*)", loads.CHECKSUM)
        mismatched_loads = [
            name
            for name, stats in incoming_stats.items()
            if stats != receipts.get(name)
        ]
        if not mismatched_loads:
            return lines.where(is_new_load)
        in_mismatched_load = _imported_on_predicate(mismatched_loads)
        late_lines = lines.where(in_mismatched_load).join(
            self.lines().where(in_mismatched_load), "id", "left_anti"
        )
        return union_by_name([lines.where(is_new_load), late_lines])

    def _is_open(self) -> Column:
        """Return a predicate for the lines or totals that stay open.

        Rows of a storefront with no window stay open, since they may fall in its first one. To avoid joining every
        line to the windows, the predicate allows a few false positives, which are treated like stale lines.
        """
        return expr(orders.HAS_STOREFRONT_AND_DATE) & start_date_prefilter(
            self.windows(), STOREFRONT_KEY, "period_start", "order_date"
        )

    def _stale_days(self, totals: DataFrame) -> list[date]:
        dated_totals = totals.where("order_date IS NOT NULL")
        daily_counts = aggregate_by(
            dated_totals,
            ["order_date"],
            lines="sum(lines)",
            closed="sum(if(is_open, 0, lines))",
        )
        return [
            row.order_date
            for row in daily_counts.where(
                f"closed > {self._stale_share} * lines"
            ).collect()
        ]

    def _shelve(
        self,
        new_lines: DataFrame,
        stale_days: list[date],
        is_open: Column,
        **metadata: object,
    ) -> None:
        """Append the new lines and rewrite the stale daily partitions, routing each line by ``is_open``."""
        stale_partitions = [f"{_OPEN_PREFIX}{stale_day}" for stale_day in stale_days]
        lines = (
            union_by_name([new_lines, self._read(stale_partitions)])
            if stale_partitions
            else new_lines
        )
        self._lines.append(
            lines.select(*column_names("order_lines"), is_open.alias("is_open")),
            stale_partitions,
            **metadata,
        )


def _mask_closed_dates(totals: DataFrame, stale_days: list[date]) -> DataFrame:
    """Set ``order_date`` to null on totals whose lines are not in a daily partition, then re-aggregate."""
    is_rewritten = (
        f"order_date IN ({', '.join(map(day, stale_days))})" if stale_days else "false"
    )
    in_daily_partition = f"is_open OR (is_stored AND NOT {is_rewritten})"
    return loads.merge_load_totals(
        derive_columns(totals, order_date=f"if({in_daily_partition}, order_date, NULL)")
    )


def _receipts(
    df: DataFrame, count_expr: str, checksum_expr: str
) -> dict[str, _LoadStats]:
    """Collect the row count and checksum of each load in ``df``. There is at most one load per day."""
    totals = aggregate_by(
        derive_columns(df, load=_LOAD_NAME_EXPR),
        ["load"],
        lines=count_expr,
        checksum=checksum_expr,
    )
    return {name: _LoadStats(*stats) for name, *stats in totals.collect()}


def _imported_after_predicate(load_name: str) -> str:
    if not load_name:
        return "(imported_at IS NOT NULL)"
    return f"(imported_at >= {utc_midnight(date.fromisoformat(load_name) + timedelta(days=1))})"


def _imported_on_predicate(load_names: list[str]) -> str:
    """Build a SQL predicate for the lines of these loads. The ``imported_at`` bounds enable predicate pushdown."""
    in_loads = f"coalesce(string({loads.LOAD_DATE}), '') IN ({', '.join(map(repr, load_names))})"
    if "" in load_names:
        return in_loads
    lower_bound = utc_midnight(date.fromisoformat(min(load_names)))
    return f"{in_loads} AND imported_at >= {lower_bound} AND NOT {_imported_after_predicate(max(load_names))}"
