"""The stored plan tables and the jobs that update them."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import Analytics
from priceloom.functions.formulas import day, utc_midnight
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.ranking import with_surrogate_ids
from priceloom.operators.profit import profit_model
from priceloom.operators.revenue import revenue_model
from priceloom.plans import deletion, experiments
from priceloom.plans.admission import admit_requests
from priceloom.plans.constraints import IS_ACTIVE, FOREIGN_KEYS, PlanTables
from priceloom.plans.recommendations import items_with_guardrails, price_recommendations
from priceloom.plans.records import cast_to_schema, list_plan_records, with_type_check
from priceloom.plans.requests import (
    REQUEST_COLUMNS,
    conform_requests,
    malformed_requests,
    well_formed_records,
    validation_results,
)
from priceloom.session import run_concurrently
from priceloom.sources.schemas import (
    EXPERIMENTS,
    ITEMS,
    PLAN_TABLES,
    PLANS,
    RECOMMENDATIONS,
    column_names,
)
from priceloom.storage.scratch import Scratch
from priceloom.storage.tables import TableGroup

OUTCOMES = "request_outcomes"
QUARANTINE = "quarantine"
VERDICTS = "verdicts"
CLEARED_LINKS = "cleared_links"
REQUESTED_IDS = "requested_ids"
# Full-precision results. Rows that overflow the plan tables' column types are stored only here, with ``fits`` false.
ADVICE = "advice"
MEASUREMENTS = "measurements"

# A table is compacted once half of its rows on disk are deleted, which rewrites at most one row per deleted row.
_DELETED_FRACTION = 0.5
# IDs are grouped into blocks of 2 ** 48, which is more than a single job can allocate.
_ID_BLOCK_BITS = 48
_MAX_ID_BLOCK = (2**63 - 1) >> _ID_BLOCK_BITS


class PlanStore:
    """Plan tables stored at ``path``. A table that does not exist yet is seeded from ``initial``.

    Each job commits all of its tables atomically, so the constraints hold even if it is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str, initial: PlanTables):
        self.tables = TableGroup(spark, path)
        self._initial = initial

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else self._initial[name]

    def load(
        self, plan_inserts: DataFrame, reserved_ids: DataFrame | None = None
    ) -> DataFrame:
        """Insert the valid requests, quarantine the rest and return the outcome of every request.

        Outcomes are stored with the records, and requests that already have an outcome are skipped.
        Generated IDs never collide with an ``id`` in ``reserved_ids``.
        """
        self.tables.create_missing(PLAN_TABLES, self._initial.__getitem__)
        unprocessed = plan_inserts
        if OUTCOMES in self.tables:
            unprocessed = plan_inserts.join(
                self.tables[OUTCOMES], "request_id", "left_anti"
            )
        with Scratch(self.tables.spark) as scratch:
            requests = scratch.keep(conform_requests(unprocessed))
            outcomes, accepted = admit_requests(self, requests, scratch.keep)
            for table in (RECOMMENDATIONS, EXPERIMENTS):
                accepted[table] = with_surrogate_ids(
                    accepted[table],
                    ["request_id"],
                    after=self._last_id(table, reserved_ids),
                )
            rejected = outcomes.where("outcome <> 'accepted'").drop("target_table")
            quarantine = requests.selectExpr(
                *REQUEST_COLUMNS, "verdict", "bad_columns"
            ).join(rejected, "request_id")
            new_rows = {
                table: df.selectExpr(*column_names(table))
                for table, df in accepted.items()
            }
            id_mapping = union_by_name(
                df.selectExpr(
                    "request_id", f"'{table}' AS table_name", "string(id) AS id"
                )
                for table, df in accepted.items()
            )
            self.tables.append(
                new_rows
                | {
                    OUTCOMES: outcomes,
                    QUARANTINE: quarantine,
                    REQUESTED_IDS: id_mapping,
                }
            )
        return self.tables[OUTCOMES].join(plan_inserts, "request_id", "left_semi")

    def delete(self, plan_deletions: DataFrame) -> DataFrame:
        """Apply deletion requests, cascading to dependent rows, and report the remaining rows.

        Writes only a tombstone per deleted row and a new row for each experiment whose foreign key is set to null.
        Cleared foreign keys are logged with their deletion request, so replaying requests gives the same report.
        """
        self.tables.create_missing(PLAN_TABLES, self._initial.__getitem__)
        spark = self.tables.spark
        with Scratch(spark) as scratch, self.tables.together():
            deleted, unlinked = deletion.cascade_deletes(
                self, plan_deletions, scratch.keep
            )
            deleted[EXPERIMENTS] = union_by_name(
                [deleted[EXPERIMENTS], unlinked.select("id")]
            )
            run_concurrently(
                spark,
                *(partial(self._remove, table, ids) for table, ids in deleted.items()),
            )
            log = self.tables.table(CLEARED_LINKS)
            cleared_links = unlinked.select("id", "recommendation_id", "deletion_id")
            log.create(cleared_links.schema)
            if not unlinked.isEmpty():
                log.append(cleared_links)
                self.tables.table(EXPERIMENTS).append(
                    cast_to_schema(
                        derive_columns(unlinked, recommendation_id="NULL"), EXPERIMENTS
                    )
                )
        batch_cleared_links = lookup_join(
            self.tables[CLEARED_LINKS], plan_deletions, ["deletion_id"], "left_semi"
        )
        return deletion.remaining_records_report(self, batch_cleared_links)

    def advise(
        self, analytics: Analytics, reserved_ids: DataFrame | None = None
    ) -> DataFrame:
        """Insert a recommendation for every active item, once per date, and return that date's recommendations.

        Recommendations that overflow the table's column types are returned but not inserted.
        Generated IDs never collide with an ``id`` in ``reserved_ids``.
        """
        if ADVICE not in self.tables or self._advice_of(analytics.today).isEmpty():
            self.tables.create_missing([RECOMMENDATIONS], self._initial.__getitem__)
            with Scratch(self.tables.spark) as scratch:
                recommendations = with_type_check(
                    self._advice(analytics.describing().keeping(scratch.keep)),
                    RECOMMENDATIONS,
                )
                with_ids = with_surrogate_ids(
                    recommendations,
                    ["plan_item_id"],
                    after=self._last_id(RECOMMENDATIONS, reserved_ids),
                )
                batch = scratch.keep(
                    derive_columns(with_ids, advised_on=day(analytics.today))
                )
                valid_rows = derive_columns(
                    batch.where("fits"), created_at=utc_midnight(analytics.today)
                )
                self.tables.append(
                    {
                        RECOMMENDATIONS: cast_to_schema(valid_rows, RECOMMENDATIONS),
                        ADVICE: batch,
                    }
                )
        return self._advice_of(analytics.today).drop(
            "id", "asin", "currency_code", "fits", "advised_on"
        )

    def measure_experiments(self, analytics: Analytics) -> DataFrame:
        """Update each experiment whose new measurements fit the column types, and return all measurements."""
        results = experiments.experiment_results(
            self[EXPERIMENTS],
            analytics.sales,
            analytics.tables["ad_reports"],
            analytics.unit_costs,
            analytics.today,
        )
        with Scratch(self.tables.spark) as scratch:
            results = scratch.keep(with_type_check(results, EXPERIMENTS))
            merged = experiments.with_results(self[EXPERIMENTS], results.where("fits"))
            self.tables.replace(
                {
                    EXPERIMENTS: cast_to_schema(merged, EXPERIMENTS),
                    MEASUREMENTS: results,
                }
            )
        return self.tables[MEASUREMENTS].drop("fits")

    def contents(self, plan_inserts: DataFrame, today: date) -> DataFrame:
        """List every record with its origin: a loaded ``plan_inserts`` request, today's recommendations or earlier."""
        id_mapping = self.tables[REQUESTED_IDS].join(
            plan_inserts, "request_id", "left_semi"
        )
        requested = aggregate_by(
            id_mapping, ("table_name", "id"), source_id="string(max(request_id))"
        )
        recommended = self._advice_of(today).selectExpr(
            f"'{RECOMMENDATIONS}' AS table_name",
            "string(id) AS id",
            "plan_item_id AS source_id",
        )
        return list_plan_records(
            self,
            union_by_name(
                [
                    derive_columns(requested, origin="'request'"),
                    derive_columns(recommended, origin="'advice'"),
                ]
            ),
        )

    def _remove(self, name: str, ids: DataFrame) -> None:
        if not ids.isEmpty():
            table = self.tables.table(name)
            table.delete(ids)
            table.purge(_DELETED_FRACTION)

    def _advice(self, analytics: Analytics) -> DataFrame:
        item_analytics = analytics.recent_of(self[ITEMS].where(IS_ACTIVE))
        # Items may reference products that are not on the dashboard, and those must still report their evidence.
        all_products_model = revenue_model(
            item_analytics.assessed_products, analytics.policy
        )
        model = profit_model(
            all_products_model,
            item_analytics.actuals,
            analytics.unit_costs,
            analytics.policy,
        )
        return price_recommendations(
            items_with_guardrails(self[PLANS], self[ITEMS], model)
        )

    def _advice_of(self, today: date) -> DataFrame:
        return self.tables[ADVICE].where(f"advised_on = {day(today)}")

    def _last_id(self, table: str, reserved_ids: DataFrame | None) -> int:
        """Return the highest used ID followed by a free block. Previously issued or referenced IDs count as used."""
        id_sources = [self[table], *([] if reserved_ids is None else [reserved_ids])]
        id_sources += [
            self[key.table].selectExpr(f"{key.column} AS id")
            for key in FOREIGN_KEYS
            if key.parent == table
        ]
        if REQUESTED_IDS in self.tables:
            id_sources.append(
                self.tables[REQUESTED_IDS].where(f"table_name = '{table}'")
            )
        if ADVICE in self.tables and table == RECOMMENDATIONS:
            id_sources.append(self.tables[ADVICE])
        ids = union_by_name(
            df.selectExpr("try_cast(id AS bigint) AS id") for df in id_sources
        ).where("id IS NOT NULL")
        blocks = aggregate_by(
            derive_columns(ids, block=f"shiftright(id, {_ID_BLOCK_BITS})"),
            ["block"],
            last="max(id)",
        )
        max_id_by_block = {0: 0} | dict(blocks.collect())
        return max_id_by_block[
            max(
                block
                for block in max_id_by_block
                if block + 1 not in max_id_by_block and block < _MAX_ID_BLOCK
            )
        ]


def stage_requests(
    spark: SparkSession, plan_inserts: DataFrame, path: str
) -> DataFrame:
    """Split requests into typed staging tables and a quarantine table at ``path``. Return the validation results."""
    staging_tables = TableGroup(spark, path)
    with Scratch(spark) as scratch:
        requests = scratch.keep(conform_requests(plan_inserts))
        typed_records = {
            table: well_formed_records(requests, table) for table in PLAN_TABLES
        }
        staging_tables.replace(
            typed_records
            | {
                QUARANTINE: malformed_requests(requests),
                VERDICTS: validation_results(requests),
            }
        )
    return staging_tables[VERDICTS]
