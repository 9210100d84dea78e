"""Price plan queries: load and audit plan records, generate recommendations, and measure experiments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.functions.calendar import month_ends
from priceloom.jobs.batches import PricePointHistory
from priceloom.jobs.plan_store import stage_requests
from priceloom.plans import (
    constraints,
    experiments,
    history,
    recommendations,
    scorecard,
)
from priceloom.plans.requests import conform_requests
from priceloom.queries.context import (
    TODAY,
    analytics,
    load_numeric_analytics,
    open_store,
    output,
    read,
)
from priceloom.sources.schemas import EXPERIMENTS, ITEMS, PLANS, RECOMMENDATIONS
from priceloom.sources.tables import Tables


def conform_plan_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage valid insert requests as typed records, quarantine the rest, and return each validation result."""
    path = output(spark, output_dir, "staged_requests")
    return stage_requests(spark, read(spark, data_dir, "plan_inserts"), path)


def load_plan_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the requested records that satisfy the plan table constraints and return each request's outcome."""
    store = open_store(spark, data_dir, output_dir)
    return store.plans.load(store.inputs["plan_inserts"])


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested plan records, cascading to child records, and return the remaining rows."""
    store = open_store(spark, data_dir, output_dir)
    return store.plans.delete(store.inputs["plan_deletions"])


def run_pricing_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Run cost upserts, inserts, recommendations, measurement and deletes on one store and return its plan records."""
    return open_store(spark, data_dir, output_dir).run_cycle(today)


def uniqueness_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs, active plans and active items across stored and requested records."""
    tables = Tables.in_folder(spark, data_dir)
    return constraints.uniqueness_violations(
        tables, conform_requests(tables["plan_inserts"])
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and requested records whose parent record does not exist."""
    tables = Tables.in_folder(spark, data_dir)
    return constraints.orphan_records(tables, conform_requests(tables["plan_inserts"]))


def latest_plan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest recommendations and experiments, both overall and among open records."""
    tables = Tables.in_folder(spark, data_dir)
    return history.latest_plan_records(tables[RECOMMENDATIONS], tables[EXPERIMENTS])


def price_point_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Add today's scored price points to the history table and return that batch."""
    history_store = PricePointHistory(spark, output(spark, output_dir, "price_points"))
    return history_store.record(analytics(spark, data_dir, today))


def latest_price_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Write price points for today and the two previous month ends, and return the latest for each product."""
    history_store = PricePointHistory(spark, output(spark, output_dir, "price_points"))
    history_store.record_dates(
        analytics(spark, data_dir), [*month_ends(today, 2), today]
    )
    return history_store.latest().drop("id")


def price_guardrails(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each active plan item's allowed range around the current price, using stored plans if available."""
    plan_store = open_store(spark, data_dir, store_dir).plans
    items_df = recommendations.items_with_guardrails(
        plan_store[PLANS],
        plan_store[ITEMS],
        load_numeric_analytics(spark, data_dir, today).current_prices,
    )
    return recommendations.price_guardrails(items_df)


def price_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Write and return a recommendation per active plan item: the best allowed price for its goal, or a hold."""
    store = open_store(spark, data_dir, output_dir)
    return store.plans.advise(store.analytics(today))


def experiment_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Compute each price experiment's sales, profit and validity, and update its stored record."""
    store = open_store(spark, data_dir, output_dir)
    return store.plans.measure_experiments(store.analytics(today))


def experiment_uplift(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compare each price experiment with a baseline period of equal length immediately before it."""
    pipeline = load_numeric_analytics(spark, data_dir, today)
    experiments_df = pipeline.tables[EXPERIMENTS]
    ads_df = pipeline.tables["ad_reports"]
    return experiments.experiment_uplift(
        experiments_df, pipeline.sales, ads_df, pipeline.unit_costs, today
    )


def recommendation_outcomes(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report whether past recommendations were followed and how actual revenue differed from expected revenue."""
    pipeline = load_numeric_analytics(spark, data_dir, today)
    return recommendations.recommendation_outcomes(
        pipeline.tables[RECOMMENDATIONS], pipeline.sales, today
    )


def guardrail_breaches(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find order lines priced outside the guardrails of the accepted recommendation in effect at the time."""
    tables = Tables.in_folder(spark, data_dir)
    return recommendations.guardrail_breaches(
        tables["order_lines"], tables[RECOMMENDATIONS], today
    )


def plan_scorecard(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Count each plan's recommended, repriced and tested items, and report the uplift of their latest experiments."""
    pipeline = analytics(spark, data_dir, today, store_dir).describing()
    return scorecard.plan_scorecard(
        pipeline.tables,
        pipeline.sales,
        pipeline.tables["ad_reports"],
        pipeline.unit_costs,
        today,
    )
