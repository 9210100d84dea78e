"""Input data quality checks, and reconciliation of source revenue and ad spend with the dashboard."""

from datetime import date

from pyspark.sql import DataFrame

from priceloom.functions.formulas import day, money, over, all_not_null, utc_date
from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by, sums
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import (
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    STOREFRONT_KEY,
    STOREFRONT_HEADER_COLUMNS,
)
from priceloom.operators.contribution import IS_COUNTED_AD, IS_COUNTED_SALE
from priceloom.operators.orders import (
    IS_CANCELLED,
    IS_COMPLETE,
    HAS_STOREFRONT_AND_DATE,
    IS_VALID,
)
from priceloom.policy import DEFAULT_POLICY, WINDOW_DAYS, Policy

# Imports with fewer lines than this can be identical by chance.
_MIN_DUPLICATE_IMPORT_LINES = 5
# A line imported more than this many days after its order date counts as late.
_TYPICAL_DELAY_DAYS = 2


def input_grain_audit(
    order_lines: DataFrame, ad_reports: DataFrame, costs: DataFrame
) -> DataFrame:
    """Find storefronts with multiple connections, marketplace IDs or currencies, and products with multiple cost rows."""
    has_storefront_key = all_not_null(*STOREFRONT_KEY)
    storefronts = (
        order_lines.where(has_storefront_key)
        .selectExpr(*STOREFRONT_HEADER_COLUMNS)
        .distinct()
    )
    order_values = storefronts.selectExpr(
        *STOREFRONT_KEY,
        """stack(3, 'connections', seller_connection_id, 'marketplace_ids', marketplace_id,
                    'currencies', currency_code) AS (rule, value)""",
    ).where("rule <> 'currencies' OR value IS NOT NULL")
    ad_values = ad_reports.where(has_storefront_key).selectExpr(
        *STOREFRONT_KEY, "'connections' AS rule", "seller_connection_id AS value"
    )
    distinct_counts = aggregate_by(
        union_by_name([order_values, ad_values]).distinct(),
        ("rule", *STOREFRONT_KEY),
        found="count(*)",
    )
    cost_row_counts = costs.selectExpr(
        "'cost_rows' AS rule", *PRODUCT_KEY, "cost_rows AS found"
    )
    return union_by_name([cost_row_counts, distinct_counts]).where("found > 1")


def revenue_reconciliation(
    order_lines: DataFrame, windows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Bucket and total all order lines by the first reason, if any, that excludes them from the dashboard.

    ``windows`` are the sales windows with their qualification results.
    """
    exclusion_reason = f"""CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete' WHEN {IS_CANCELLED} THEN 'cancelled'
                    WHEN NOT {HAS_STOREFRONT_AND_DATE} THEN 'unplaced' END"""
    aggregates = sums("line_count", "units") | {"revenue": money("sum(revenue)")}
    daily_sales = aggregate_by(
        derive_columns(order_lines, bucket=exclusion_reason),
        (*PRODUCT_DAY_KEY, "bucket"),
        line_count="count(*)",
        units="coalesce(sum(quantity), 0)",
        revenue=money("coalesce(sum(price * quantity), 0)"),
    )
    sales_with_windows = derive_columns(
        lookup_join(daily_sales, windows, STOREFRONT_KEY, "left"),
        bucket="coalesce(bucket, if(order_date BETWEEN period_start AND period_end, NULL, 'outside_window'))",
    )
    product_totals = aggregate_by(
        sales_with_windows,
        (*PRODUCT_KEY, "bucket", "qualified_marketplace"),
        **aggregates,
        days="count(*)",
    )
    is_on_dashboard = f"qualified_marketplace AND {policy.qualifies('days', 'units')}"
    bucketed = derive_columns(
        product_totals,
        bucket=f"coalesce(bucket, if({is_on_dashboard}, 'on_dashboard', 'unqualified'))",
    )
    return aggregate_by(bucketed, (*STOREFRONT_KEY, "bucket"), **aggregates)


def ad_spend_reconciliation(
    ad_reports: DataFrame, daily_sales: DataFrame, windows: DataFrame
) -> DataFrame:
    """Bucket and total all ad reports by the first reason, if any, that excludes their spend from product profit.

    ``windows`` are the sales windows with their qualification results.
    """
    distinct_reports = aggregate_by(ad_reports, ad_reports.columns, copies="count(*)")
    daily_spend = aggregate_by(
        distinct_reports.withColumnRenamed("report_date", "order_date"),
        PRODUCT_DAY_KEY,
        report_rows="sum(copies)",
        ads_spend="sum(ads_spend * copies)",
        repeated_spend="sum(ads_spend * (copies - 1))",
    )
    daily_revenue = daily_sales.selectExpr(*PRODUCT_DAY_KEY, "revenue").hint("merge")
    bucketed = derive_columns(
        lookup_join(
            daily_spend.join(daily_revenue, list(PRODUCT_DAY_KEY), "left"),
            windows,
            STOREFRONT_KEY,
            "left",
        ),
        bucket=f"""CASE WHEN NOT {all_not_null(*PRODUCT_DAY_KEY)} THEN 'unplaced'
                        WHEN coalesce(trading_days, 0) = 0 THEN 'no_orders'
                        WHEN order_date NOT BETWEEN period_start AND period_end THEN 'outside_window'
                        WHEN revenue > 0 THEN 'allocated' ELSE 'no_sales' END""",
    )
    return aggregate_by(
        bucketed,
        (*STOREFRONT_KEY, "bucket"),
        report_rows="sum(report_rows)",
        **{
            name: money(f"coalesce(sum({name}), 0)")
            for name in ("ads_spend", "repeated_spend")
        },
    )


def window_anchor_audit(
    order_lines: DataFrame, ad_reports: DataFrame, today: date
) -> DataFrame:
    """Report each storefront's pricing, profit and ad window end dates, with their spread and staleness."""
    sales = order_lines.where(IS_COUNTED_SALE).selectExpr(
        *STOREFRONT_KEY,
        f"if({IS_CANCELLED}, NULL, least(order_date, {day(today)})) AS order_end",
        "order_date AS fact_end",
    )
    ads = ad_reports.where("report_date IS NOT NULL").selectExpr(
        *STOREFRONT_KEY,
        f"if({IS_COUNTED_AD}, report_date, NULL) AS fact_end",
        "report_date AS ads_end",
    )
    end_columns = ("order_end", "fact_end", "ads_end")
    dates = union_by_name([sales, ads]).where(all_not_null(*STOREFRONT_KEY))
    return derive_columns(
        aggregate_by(
            dates, STOREFRONT_KEY, **{name: f"max({name})" for name in end_columns}
        ),
        spread_days=f"datediff(greatest({', '.join(end_columns)}), least({', '.join(end_columns)}))",
        shared_days=f"greatest(0, {WINDOW_DAYS} - spread_days)",
        stale_days=f"datediff({day(today)}, order_end)",
    )


def repeated_import_audit(order_lines: DataFrame) -> DataFrame:
    """Find imports that duplicate an earlier import for the same storefront and order date.

    Two imports count as duplicates when they match on line count, revenue and two sums of independent
    64-bit line hashes. Sums are order-independent, reflect duplicate lines and support partial aggregation,
    so imports never need to be collected or compared pairwise.
    """
    # xxhash64 skips nulls, so hash a null indicator after each value.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL"
        for name in ("sku", "price", "quantity", "order_status")
    )
    fingerprint = {
        "line_count": "count(*)",
        "overstated_revenue": money(f"sum(if({IS_VALID}, price * quantity, 0))"),
        **{
            f"digest_{seed}": f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS DECIMAL(28, 0)))"
            for seed in (1, 2)
        },
    }
    storefront_day_key = (*STOREFRONT_KEY, "order_date")
    lines = order_lines.where(all_not_null(*storefront_day_key, "imported_at"))
    imports = aggregate_by(lines, (*storefront_day_key, "imported_at"), **fingerprint)
    candidates = imports.where(f"line_count >= {_MIN_DUPLICATE_IMPORT_LINES}")
    dedup_key = (*storefront_day_key, *fingerprint)
    first_imports = aggregate_by(
        candidates, dedup_key, first_imported_at="min(imported_at)", copies="count(*)"
    )
    duplicates = lookup_join(
        candidates, first_imports.where("copies > 1"), dedup_key
    ).where("imported_at > first_imported_at")
    return duplicates.selectExpr(
        *storefront_day_key,
        "imported_at",
        "first_imported_at",
        "line_count",
        "overstated_revenue",
    )


def import_delay_audit(order_lines: DataFrame) -> DataFrame:
    """Measure the import delay of valid lines per storefront, to show how many recent days are still incomplete.

    The percentile is exact: it is computed from a histogram with one row per day of delay.
    """
    valid_lines = order_lines.where(
        f"{IS_VALID} AND {HAS_STOREFRONT_AND_DATE} AND imported_at IS NOT NULL"
    )
    delay_histogram = aggregate_by(
        derive_columns(
            valid_lines,
            delay=f"greatest(0, datediff({utc_date('imported_at')}, order_date))",
        ),
        (*STOREFRONT_KEY, "delay"),
        lines="count(*)",
        revenue="sum(price * quantity)",
    )
    reaches_p99 = f"100 * sum(lines) {over(STOREFRONT_KEY, 'delay')} >= 99 * sum(lines) {over(STOREFRONT_KEY)}"
    return aggregate_by(
        derive_columns(
            delay_histogram, settled=reaches_p99, late=f"delay > {_TYPICAL_DELAY_DAYS}"
        ),
        STOREFRONT_KEY,
        line_count="sum(lines)",
        late_lines="sum(if(late, lines, 0))",
        late_revenue=money("sum(if(late, revenue, 0))"),
        p99_delay_days="min(if(settled, delay, NULL))",
        max_delay_days="max(delay)",
    )
