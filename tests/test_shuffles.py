"""Tests that jobs avoid unnecessary shuffles and materialization, which drive their disk and memory usage."""

import re

import pytest

from priceloom import Tables
from priceloom.analytics import SharedAnalytics
from priceloom.functions.frames import derive_columns
from priceloom.jobs.ad_ledger import AdLedger
from priceloom.jobs.backfill import backfill_dashboard
from priceloom.jobs.caches import distinct_storefronts
from priceloom.jobs.order_ledger import OrderLedger
from priceloom.jobs.sliding_window import SlidingWindow
from priceloom.operators.advice import compute_advice_history
from priceloom.operators.ledger import compact_ledger_entries
from priceloom.plans.periods import with_period_metrics
from priceloom.queries.catalog import QUERIES
from priceloom.queries.context import TODAY, analytics
from priceloom.storage.scratch import Scratch, materialize
from tests.builders import (
    make_ad_report,
    date_ago,
    make_daily_order_lines,
    write_tables,
)
from tests.plans import LARGE_DATA_CONF, explain_plan, settings, count_shuffled_rows


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written from any thread."""
    writer_cls = type(spark.range(0).write)
    plans, original_parquet = [], writer_cls.parquet

    def parquet_spy(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", parquet_spy)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


@pytest.fixture
def data_dir(tmp_path):
    """Write input tables for one product with a sale on each of the last 200 days."""
    return write_tables(
        tmp_path / "in",
        order_lines=make_daily_order_lines(range(200)),
        ad_reports=[make_ad_report(ads_spend=1)],
    )


def count_shuffles(plans: list[str], key_pattern: str) -> int:
    """Count the shuffles whose partitioning keys match ``key_pattern``."""
    return len(
        re.findall(rf"Exchange hashpartitioning\(.*(?:{key_pattern})", "\n".join(plans))
    )


def test_experiments_and_their_periods_are_not_broadcast(spark, market_dir):
    broadcast_joins = re.findall(
        "BroadcastHashJoin.*",
        explain_plan(QUERIES["experiment_uplift"](spark, market_dir)),
    )
    # Only the semi-join pruning filter may be broadcast, since its size is measured first.
    assert all("LeftSemi" in join for join in broadcast_joins)


def test_cache_rebuild_shuffles_by_date_only_for_compaction(spark, data_dir, written):
    QUERIES["rebuild_all_caches"](spark, data_dir)
    assert count_shuffles(written, "order_date") == 1


def test_views_are_counted_separately_and_reuse_windows(spark, data_dir, written):
    row_counts_df = QUERIES["publish_analytics_views"](spark, data_dir)
    scan_counts = [
        plan.count("order_lines.parquet")
        for plan in (explain_plan(row_counts_df), *written)
    ]
    assert max(scan_counts) <= 2 and sum(scan_counts) <= 10


def test_refresh_materializes_only_windows_of_its_storefronts(spark, data_dir):
    layer = analytics(spark, data_dir)
    assert layer.windows_of(distinct_storefronts(layer.ledger)).ledger.count() == 60


def test_daily_sales_and_ads_shuffle_by_date_only_for_compaction(spark, data_dir):
    assert (
        count_shuffles(
            [explain_plan(QUERIES["daily_sales_ads_fact"](spark, data_dir))],
            "report_date",
        )
        == 1
    )


def test_backfill_sorts_ledger_by_product_and_does_not_shuffle_ads_by_date(
    spark, data_dir, written
):
    backfill_dashboard(
        spark, Tables.in_folder(spark, data_dir), f"{data_dir}/history", [TODAY]
    )
    (ledger_plan,) = (plan for plan in written if "order_lines.parquet" in plan)
    assert (
        "Sort [user_id" in ledger_plan and count_shuffles(written, "report_date") == 0
    )


def test_new_sliding_window_does_not_materialize_days_before_window(
    spark, data_dir, monkeypatch
):
    row_counts, original_keep = [], Scratch.keep

    def keep_spy(self, df):
        materialized_df = original_keep(self, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", keep_spy)
    SlidingWindow(spark, f"{data_dir}/window").advance(
        Tables.in_folder(spark, data_dir), TODAY
    )
    assert max(row_counts) == 60


def test_advice_history_running_sums_add_no_shuffles(spark, data_dir):
    layer = analytics(spark, data_dir)
    advice_df = compute_advice_history(layer.keep(layer.sales), TODAY, layer.policy)
    assert count_shuffles([explain_plan(advice_df)], "first_day|price") == 0


def test_initial_ad_load_does_not_join_on_day(spark, data_dir, written):
    layer = analytics(spark, data_dir)
    ledger = AdLedger(spark, f"{data_dir}/ads")
    ledger.load(layer.tables["ad_reports"], layer.windows)
    assert ledger.open_reports().count() == 1 and not re.search(
        r"Join .*\bday#", "".join(written)
    )


def test_price_point_history_prunes_unused_string_columns(spark, data_dir, written):
    QUERIES["latest_price_points"](spark, data_dir)
    (ledger_plan,) = (plan for plan in written if "order_lines.parquet" in plan)
    assert not re.search(
        "ReadSchema:.*(seller_connection_id|marketplace_id)", ledger_plan
    )


def test_guardrail_breaches_use_shuffled_hash_join(spark, market_dir):
    plan = explain_plan(QUERIES["guardrail_breaches"](spark, market_dir))
    assert re.findall(r"\w+Join", plan) == ["ShuffledHashJoin"]


def test_order_lines_are_partitioned_without_join(spark, tmp_path, written):
    lines = make_daily_order_lines(range(70)) + make_daily_order_lines(
        range(100, 200, 50), user_id="dormant"
    )
    lines += make_daily_order_lines(
        range(300, 303), user_id="unsold", order_status="Cancelled"
    )
    inputs = Tables.in_folder(spark, write_tables(tmp_path / "in", order_lines=lines))
    ledger = OrderLedger(spark, f"{tmp_path}/orders")
    with settings(spark, LARGE_DATA_CONF):
        ledger.load(inputs["order_lines"], TODAY)
    assert "Join" not in "".join(written)
    assert (ledger.open_lines().count(), ledger.lines().count()) == (
        60 + 2 + 3,
        len(lines),
    )


def test_recent_ledger_is_clustered_by_product_and_sorted_by_date(spark, tmp_path):
    lines = [row for sku in "ABC" for row in make_daily_order_lines(range(20), sku=sku)]
    ledger_df = analytics(
        spark, write_tables(tmp_path, order_lines=lines)
    ).recent.ledger
    rows = ledger_df.select("sku", "order_date").collect()
    assert sorted(rows[offset : offset + 20] for offset in (0, 20, 40)) == [
        sorted(rows)[offset : offset + 20] for offset in (0, 20, 40)
    ]


def test_only_possibly_expired_ad_reports_are_joined_and_totals_are_not_shuffled_by_date(
    spark, tmp_path, written
):
    reports = [
        make_ad_report(report_date=date_ago(days)) for days in (0, 0, 59, 60, 150)
    ]
    reports += [
        make_ad_report(user_id="dormant", report_date=date_ago(days))
        for days in (100, 159, 160)
    ]
    reports += [
        make_ad_report(user_id="unsold", report_date=date_ago(300)),
        make_ad_report(user_id=None),
        make_ad_report(report_date=None),
    ]
    lines = make_daily_order_lines(range(1)) + make_daily_order_lines(
        range(100, 101), user_id="dormant"
    )
    layer = analytics(
        spark, write_tables(tmp_path / "in", order_lines=lines, ad_reports=reports)
    )
    ledger = AdLedger(spark, f"{tmp_path}/ads")
    ledger.load(layer.tables["ad_reports"], layer.windows)
    assert (ledger.open_reports().count(), ledger.reports().count()) == (
        3 + 2 + 1,
        len(reports),
    )
    assert f"LessThan(report_date,{date_ago(59)})" in "".join(written)
    assert dict(ledger.trailing_ads().select("user_id", "ads_days").collect()) == dict(
        seller=2, dormant=2, unsold=1
    )
    assert count_shuffles([explain_plan(ledger.trailing_ads())], "report_date") == 0


def test_new_sliding_window_joins_sales_and_ads_to_windows_once_each(
    spark, data_dir, written
):
    with settings(spark, LARGE_DATA_CONF):
        SlidingWindow(spark, f"{data_dir}/window").advance(
            Tables.in_folder(spark, data_dir), TODAY
        )
    assert len(re.findall(r"\w+Join", "".join(written))) == 2


def test_ad_spend_allocation_shuffles_sales_and_ads_only_once(spark, data_dir, written):
    with settings(spark, LARGE_DATA_CONF):
        shared_layer = SharedAnalytics.of(analytics(spark, data_dir))
    (allocation_plan,) = (plan for plan in written if "AS day_revenue" in plan)
    assert count_shuffles([allocation_plan], "report_date") == 0 and not re.search(
        "SortMergeJoin.*order_date", allocation_plan
    )
    assert tuple(
        shared_layer.charged_days.selectExpr("count(*)", "sum(daily_ads_spend)").first()
    ) == (60, 1)


def test_planned_product_pages_do_not_shuffle_ads_by_date(spark, data_dir, written):
    QUERIES["planned_product_pages"](spark, data_dir)
    assert (
        "ad_reports.parquet" in "".join(written)
        and count_shuffles(written, "report_date") == 0
    )


@pytest.fixture
def measured(spark):
    """Yield a factory that returns an analytics layer and a list of row counts for each shuffle of its intermediates."""

    def create_layer(data_dir):
        shuffle_row_counts = []

        def materialize_spy(df):
            shuffle_row_counts.extend(count_shuffled_rows(df))
            return materialize(df)

        return analytics(spark, data_dir).keeping(materialize_spy), shuffle_row_counts

    with settings(spark, LARGE_DATA_CONF):
        yield create_layer


def test_ledger_days_are_packed_for_shuffle_without_data_loss(measured, tmp_path):
    lines = make_daily_order_lines(range(-3, 60)) + make_daily_order_lines(
        range(0, 60, 7), quantity=-1
    )
    lines += make_daily_order_lines(
        range(30), order_status="Cancelled"
    ) + make_daily_order_lines(range(25_000, 25_020), user_id="dormant")
    layer, shuffle_row_counts = measured(write_tables(tmp_path, order_lines=lines))
    assert layer.assessed_windows.count() == 2
    shuffle_row_counts.clear()
    assert sorted(layer.recent.ledger.collect()) == sorted(
        compact_ledger_entries(layer.ledger).collect()
    )
    assert max(shuffle_row_counts) <= 5 + 3 + 3


def test_days_and_prices_outside_requested_periods_are_not_shuffled(spark, tmp_path):
    lines = [
        row
        for price in range(1, 9)
        for sku in "AB"
        for row in make_daily_order_lines(range(140), sku=sku, price=price)
    ]
    sales_df = analytics(spark, write_tables(tmp_path, order_lines=lines)).sales
    # Together, B's periods start at every bit of a slot's bitmask, and one is longer than the whole bitmask covers.
    period_ranges = [
        ("A", 139, 130),
        ("A", 60, 60),
        ("B", 139, 0),
        *(("B", last + 9, last) for last in range(130)),
    ]
    rows = [
        (period_id, sku, 1 + (period_id > 2), date_ago(first), date_ago(last))
        for period_id, (sku, first, last) in enumerate(period_ranges)
    ]
    periods_df = spark.createDataFrame(
        rows, "id long, sku string, price int, first_day date, last_day date"
    )
    periods_df = derive_columns(
        periods_df,
        user_id="'seller'",
        marketplace="'US'",
        price="CAST(price AS DECIMAL(10, 2))",
    )
    with settings(spark, LARGE_DATA_CONF):
        actual = (
            with_period_metrics(periods_df, ["id"], sales_df)
            .select("id", "units", "units_at_price")
            .collect()
        )
        # A's periods overlap at most five bits of four days each, and each day has eight prices plus the requested one.
        assert (
            max(
                count_shuffled_rows(
                    with_period_metrics(periods_df.where("sku = 'A'"), ["id"], sales_df)
                )
            )
            <= 5 * 4 * 9
        )
    period_lengths = [first - last + 1 for _, first, last in period_ranges]
    assert sorted(actual) == [
        (period_id, 8 * days, days) for period_id, days in enumerate(period_lengths)
    ]


def test_unplanned_products_are_excluded_from_ledger_but_still_determine_window_end(
    spark, tmp_path
):
    lines = make_daily_order_lines(range(5, 80)) + make_daily_order_lines(
        range(3, 80), sku="OTHER"
    )
    lines += make_daily_order_lines(range(1, 2), sku="OTHER", order_status="Cancelled")
    layer = analytics(spark, write_tables(tmp_path, order_lines=lines))
    planned_layer = layer.recent_of(layer.ledger.where("sku = 'MUG'"))
    assert planned_layer.ledger.count() == 58 + 2
    assert planned_layer.assessed_products.where("sku = 'MUG'").first().units_sold == 58
    assert planned_layer.actuals.where("sku = 'MUG'").first().gross_units == 56
