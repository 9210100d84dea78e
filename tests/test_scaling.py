"""Tests for the physical plan properties that let queries scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from priceloom import Analytics, Tables
from priceloom.queries.catalog import QUERIES
from priceloom.queries.context import TODAY, analytics
from tests.builders import (
    make_ad_report,
    append_parquet_file,
    date_ago,
    make_product_cost,
    make_daily_order_lines,
    make_order_line,
    write_tables,
)
from tests.plans import LARGE_DATA_CONF, explain_plan, collect_scan_metrics, settings


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of every DataFrame written as an intermediate result or a stored table."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(self, *args, **kwargs):
        plans.append(explain_plan(self._df))
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("daily_sales_ads_fact", 1),
        ("lifetime_price_points", 1),
        ("demand_curves", 2),
        ("revenue_opportunities", 2),
        ("rebuild_dashboard_summary", 2),
        ("rebuild_all_caches", 2),
        ("workspace_summary", 2),
        ("top_opportunities", 2),
        ("profit_bridge", 2),
        ("guardrail_breaches", 1),
        ("experiment_results", 1),
        ("experiment_uplift", 1),
        ("recommendation_outcomes", 1),
    ],
)
def test_core_plans_avoid_python_udfs_and_forced_broadcasts(
    spark, market_dir, written, name, passes
):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plans = "\n".join([explain_plan(QUERIES[name](spark, market_dir)), *written])
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plans)
    assert plans.count("order_lines.parquet") == passes
    # Only the date pruning filter, whose size is bounded, is aggregated in a single partition.
    single_partition_aggs = re.findall(
        r"SinglePartition.*\n.*functions=\[(\w+\([a-z_(]+)", plans
    )
    assert len(single_partition_aggs) == plans.count("SinglePartition")
    assert set(single_partition_aggs) <= {
        "partial_min(period_start",
        "partial_min(first_day",
        "partial_collect_list(struct(page",
    }


def test_scans_use_predicate_pushdown_and_column_pruning(spark, market_dir):
    plan = explain_plan(QUERIES["demand_curves"](spark, market_dir), "formatted")
    assert (
        "LessThanOrEqual(order_date,2026-06-30)" in plan
        and "GreaterThanOrEqual(order_date," in plan
    )
    assert not re.search("ReadSchema:.*(asin|imported_at)", plan)
    lookup_plan = explain_plan(
        QUERIES["snapshot_lookup"](spark, market_dir), "formatted"
    )
    assert "GreaterThanOrEqual(order_date,2026-06-01)" in lookup_plan


def test_old_history_of_active_sellers_is_not_shuffled(spark, tmp_path):
    lines = [
        *make_daily_order_lines(range(-3, 60)),
        *make_daily_order_lines(range(900, 930), user_id="dormant"),
    ]
    data_dir = write_tables(tmp_path, order_lines=lines, ad_reports=[make_ad_report()])
    append_parquet_file(
        data_dir, "order_lines", make_daily_order_lines(range(60, 1000))
    )
    append_parquet_file(
        data_dir,
        "ad_reports",
        [make_ad_report(report_date=date_ago(days)) for days in range(60, 1000)],
    )
    with settings(spark, LARGE_DATA_CONF):
        layer = analytics(spark, data_dir)
        for df, expected_count in ((layer.recent_sales, 90), (layer.recent_ads, 1)):
            # input_file_name() is empty after a shuffle.
            assert (
                df.count()
                == df.where("input_file_name() <> ''").count()
                == expected_count
            )
        assert layer.recent.ledger.count() == len(lines)


@pytest.mark.parametrize(
    "size", [{}, LARGE_DATA_CONF], ids=["few sellers", "many sellers"]
)
def test_scan_skips_files_between_dormant_and_active_seller_windows(
    spark, tmp_path, size
):
    data_dir = write_tables(
        tmp_path, order_lines=make_daily_order_lines(range(900, 930), user_id="dormant")
    )
    for day_offset in range(0, 1080, 60):
        append_parquet_file(
            data_dir,
            "order_lines",
            make_daily_order_lines(range(day_offset, day_offset + 60)),
        )
    with settings(spark, size):
        recent_sales_df = analytics(spark, data_dir).recent_sales
        assert [
            scan["rows"]
            for scan in collect_scan_metrics(recent_sales_df, "order_lines")
        ] == [60 + 30 + 60]
        assert recent_sales_df.count() == 60 + 30


def test_live_view_scans_order_lines_at_most_four_times(spark, market_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = explain_plan(
            Analytics(Tables.in_folder(spark, market_dir), TODAY).dashboard_summary()
        )
    assert plan.count("order_lines.parquet") <= 4 and "Subquery" not in plan
