"""Deduplicate and join unit costs, compute profit before ads, and apply sellers' cost edits."""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import fine_money, all_not_null
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY

COST_COLUMNS = ("cogs", "fba_fee", "amazon_fee_percent")
HAS_COMPLETE_COSTS = all_not_null(*COST_COLUMNS)


def marketplace_fee(revenue: str, fee_percent: str = "amazon_fee_percent") -> str:
    """Return a SQL expression for the marketplace fee on ``revenue``."""
    return fine_money(f"{revenue} * {fee_percent} * 0.01")


def profit_before_ads(units: str, revenue: str, missing_as_zero: bool = False) -> str:
    """Return a SQL expression for revenue less COGS, fulfilment and marketplace fees; by default null if any is null.

    The formula is linear and a product has one set of costs, so it gives the same result on summed
    units and revenue as on individual lines. Operators therefore join costs after aggregating.
    """
    cogs, fba_fee, fee_percent = (
        f"coalesce({cost}, 0BD)" if missing_as_zero else cost for cost in COST_COLUMNS
    )
    return fine_money(
        f"{revenue} - {units} * ({cogs} + {fba_fee}) - {marketplace_fee(revenue, fee_percent)}"
    )


def unit_costs(product_costs: DataFrame) -> DataFrame:
    """Deduplicate to one row per product, taking the maximum of each cost, so joins to sales never fan out."""
    max_aggregates = {cost: f"max({cost})" for cost in COST_COLUMNS}
    deduplicated = aggregate_by(
        product_costs.where(all_not_null(*PRODUCT_KEY)),
        PRODUCT_KEY,
        **max_aggregates,
        cost_rows="count(*)",
    )
    return deduplicated.selectExpr(
        *PRODUCT_KEY,
        *COST_COLUMNS,
        f"{HAS_COMPLETE_COSTS} AS has_complete_costs",
        "cost_rows",
    )


def with_costs(df: DataFrame, costs: DataFrame) -> DataFrame:
    """Left join unit costs to a DataFrame that may be heavily skewed by product."""
    joined = lookup_join(
        df, costs.selectExpr(*PRODUCT_KEY, *COST_COLUMNS), PRODUCT_KEY, "left"
    )
    return derive_columns(joined, has_complete_costs=HAS_COMPLETE_COSTS)


def with_product_costs(products: DataFrame, costs: DataFrame) -> DataFrame:
    """Left join unit costs to rows already partitioned by product, without reshuffling them."""
    joined = products.join(
        costs.selectExpr(*PRODUCT_KEY, *COST_COLUMNS), list(PRODUCT_KEY), "left"
    )
    return derive_columns(joined, has_complete_costs=HAS_COMPLETE_COSTS)


def accepted_edits(cost_edits: DataFrame) -> DataFrame:
    """Return the distinct edits with a complete product key."""
    return cost_edits.where(all_not_null(*PRODUCT_KEY)).distinct()


def rejected_edits(cost_edits: DataFrame) -> DataFrame:
    """Return the distinct edits with a null in the product key."""
    return cost_edits.where(f"NOT {all_not_null(*PRODUCT_KEY)}").distinct()


def apply_edits(costs: DataFrame, cost_edits: DataFrame) -> DataFrame:
    """Upsert edits into unit costs. Each cost takes its latest non-null edit; nulls leave it unchanged."""
    latest_aggregates = {
        f"edited_{cost}": f"max_by({cost}, if({cost} IS NULL, NULL, struct(edited_at, edit_id)))"
        for cost in COST_COLUMNS
    }
    latest_edits = aggregate_by(
        accepted_edits(cost_edits), PRODUCT_KEY, **latest_aggregates, edits="count(*)"
    )
    merged = derive_columns(costs, was_stored="true").join(
        latest_edits, list(PRODUCT_KEY), "full"
    )
    return merged.selectExpr(
        *PRODUCT_KEY,
        *(f"coalesce(edited_{cost}, {cost}) AS {cost}" for cost in COST_COLUMNS),
        "coalesce(edits, 0) AS edits",
        "CASE WHEN edits IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS outcome",
    )
