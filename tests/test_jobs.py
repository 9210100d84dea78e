"""Tests that jobs which persist results are idempotent and resumable."""

from shutil import rmtree

from priceloom import Tables
from priceloom.jobs.caches import CACHES, Caches
from priceloom.jobs.plan_store import ADVICE
from priceloom.jobs.views import VIEWS
from priceloom.plans.experiments import MEASUREMENT_COLUMNS
from priceloom.queries import planning, serving
from priceloom.queries.context import analytics
from priceloom.sources.schemas import EXPERIMENTS, ITEMS, PLANS, RECOMMENDATIONS
from priceloom.storage.tables import StoredTable, TableGroup, list_unreferenced_dirs
from tests.builders import (
    make_ad_report,
    append_parquet_file,
    date_ago,
    make_product_cost,
    make_daily_order_lines,
    make_deletion_request,
    make_cost_edit,
    make_experiment,
    item,
    collect_by_key,
    make_order_line,
    plan,
    make_recommendation,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.plans import count_rows_on_disk


def open_plan_tables(spark, store_dir):
    return TableGroup(spark, f"{store_dir}/plans")


def test_refresh_inserts_and_deletes_only_in_affected_storefronts(spark, tmp_path):
    initial_lines = [
        *make_daily_order_lines(range(50, 90), user_id="lapses"),
        *make_daily_order_lines(range(1, 30), user_id="qualifies", quantity=2),
        *make_daily_order_lines(range(40), user_id="untouched"),
    ]
    data_dir = write_tables(tmp_path / "in", order_lines=initial_lines)
    caches = Caches(spark, f"{tmp_path}/out")
    caches.rebuild("product_opportunities", analytics(spark, data_dir))
    append_parquet_file(
        data_dir,
        "order_lines",
        [
            make_order_line(user_id=seller)
            for seller in ("lapses", "qualifies", "untouched")
        ],
    )
    analytics_layer = analytics(spark, data_dir)
    changed_df = analytics_layer.tables["order_lines"].where("user_id <> 'untouched'")

    for _ in range(2):
        rows_by_seller = collect_by_key(
            caches.refresh("product_opportunities", analytics_layer, changed_df),
            "user_id",
        )
        revenues = {
            seller: row["current_revenue_60d"] for seller, row in rows_by_seller.items()
        }
        assert revenues == {"qualifies": 590, "untouched": 400}


def test_lookup_by_seller_prunes_other_buckets(spark, market_dir, tmp_path):
    caches = Caches(spark, str(tmp_path))
    full_df = caches.rebuild("daily_dynamics", analytics(spark, market_dir))
    lookup_df = caches.lookup(
        "daily_dynamics", spark.createDataFrame([("ann",), ("ann",)], "user_id string")
    )
    assert_same_rows(lookup_df, full_df.where("user_id = 'ann'"))
    assert 0 < len(lookup_df.inputFiles()) < len(full_df.inputFiles())


def test_ad_signals_join_cached_revenue_to_live_spend(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", order_lines=make_daily_order_lines(range(40))
    )
    cached_df = Caches(spark, f"{tmp_path}/out").rebuild(
        "product_opportunities", analytics(spark, data_dir)
    )
    append_parquet_file(data_dir, "order_lines", [make_order_line()])
    append_parquet_file(data_dir, "ad_reports", [make_ad_report(ads_spend=7)])
    signal = analytics(spark, data_dir).ad_signals(cached_df).first()
    assert (signal.current_revenue_60d, signal.ads_spend_60d) == (400, 7)


def test_price_point_history_is_idempotent_with_unique_ids(spark, market_dir, tmp_path):
    previous_df = planning.price_point_history(
        spark, market_dir, str(tmp_path), today=date_ago(1)
    )
    planning.price_point_history(spark, market_dir, str(tmp_path))
    latest_df = planning.price_point_history(spark, market_dir, str(tmp_path))
    history_df = StoredTable(spark, f"{tmp_path}/price_points").read()
    assert_same_rows(history_df, previous_df.union(latest_df))
    assert history_df.select("id").dropna().distinct().count() == history_df.count()


def test_recommendations_are_appended_once_per_day_and_include_a_reason(
    spark, market_dir, tmp_path
):
    for _ in range(2):
        recommendations_df = planning.price_recommendations(
            spark, market_dir, str(tmp_path)
        )
    stored_df = open_plan_tables(spark, tmp_path)[RECOMMENDATIONS]
    source_df = Tables.in_folder(spark, market_dir)[RECOMMENDATIONS]
    assert stored_df.dtypes == source_df.dtypes
    assert (
        stored_df.count()
        == stored_df.select("id").distinct().count()
        == source_df.count() + recommendations_df.count()
    )
    assert stored_df.exceptAll(source_df).select("created_at").distinct().count() == 1
    assert all(row.reason for row in recommendations_df.collect())


def test_overflowing_recommendations_and_measurements_are_excluded_from_target_tables(
    spark, tmp_path
):
    lines = [
        make_order_line(price="99999999.99", quantity=2**31 - 1),
        make_order_line(quantity=1),
        make_order_line(sku="BOWL"),
    ]
    experiments = [make_experiment(id=1, units=5), make_experiment(id=2, sku="BOWL")]
    tables = {
        PLANS: [plan()],
        ITEMS: [item(id="dear"), item(id="fine", sku="BOWL")],
        EXPERIMENTS: experiments,
    }
    data_dir = write_tables(tmp_path / "in", order_lines=lines, **tables)
    assert planning.price_recommendations(spark, data_dir, str(tmp_path)).count() == 2
    assert (
        collect_by_key(
            planning.experiment_results(spark, data_dir, str(tmp_path)), "experiment_id"
        )[1]["units"]
        == 2**31
    )

    stored_tables = open_plan_tables(spark, tmp_path)
    assert list(collect_by_key(stored_tables[RECOMMENDATIONS], "plan_item_id")) == [
        "fine"
    ]
    assert list(
        collect_by_key(stored_tables[ADVICE].where("NOT fits"), "plan_item_id")
    ) == ["dear"]
    assert {
        key: row["units"]
        for key, row in collect_by_key(stored_tables[EXPERIMENTS], "id").items()
    } == {1: 5, 2: 1}


def test_rebuild_reflects_upserted_cost_edit(spark, tmp_path):
    tables = {
        "order_lines": [make_order_line()],
        "product_costs": [make_product_cost()],
        "cost_edits": [make_cost_edit(cogs=7)],
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    assert (
        serving.rebuild_daily_dynamics(spark, data_dir, str(tmp_path)).first().profit
        == 3.5
    )
    serving.upsert_product_costs(spark, data_dir, str(tmp_path))
    assert (
        serving.rebuild_daily_dynamics(spark, data_dir, str(tmp_path)).first().profit
        == -0.5
    )


def test_published_views_reflect_source_changes(spark, tmp_path):
    session = spark.newSession()
    data_dir = write_tables(tmp_path, order_lines=make_daily_order_lines(range(45)))
    serving.publish_analytics_views(session, data_dir)
    append_parquet_file(data_dir, "order_lines", [make_order_line(quantity=100)])
    session.sql("REFRESH TABLE order_economics")
    for report in VIEWS:
        assert all(
            data_dir in file for file in session.table(report.__name__).inputFiles()
        )
    for view in (
        "order_economics",
        "day_price_sales",
        "workspace_summary",
        "dashboard_summary",
    ):
        column = "qualified_revenue_60d" if view == "dashboard_summary" else "revenue"
        assert session.sql(f"SELECT sum({column}) FROM {view}").first()[0] == 1450


def test_published_caches_do_not_scan_sources_and_reflect_rebuilds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", order_lines=make_daily_order_lines(range(45))
    )
    store_dir = f"{tmp_path}/out"
    serving.rebuild_all_caches(spark, data_dir, store_dir)
    append_parquet_file(data_dir, "order_lines", [make_order_line(quantity=100)])
    session = spark.newSession()
    Caches.in_store(session, store_dir).publish()
    assert all(
        store_dir in file
        for name in CACHES
        for file in session.table(f"{name}_cache").inputFiles()
    )

    query = "SELECT sum(qualified_revenue_60d) FROM dashboard_summary_cache"
    assert session.sql(query).first()[0] == 450
    serving.rebuild_dashboard_summary(session, data_dir, store_dir)
    (superseded_dir,) = list_unreferenced_dirs(spark, store_dir)
    rmtree(superseded_dir)
    assert session.sql(query).first()[0] == 1450


def test_cascade_delete_writes_only_affected_rows_and_is_idempotent(spark, tmp_path):
    tables = {
        PLANS: [plan(id=f"plan{i}") for i in range(100)],
        ITEMS: [item(id=f"item{i}", plan_id=f"plan{i % 100}") for i in range(300)],
        RECOMMENDATIONS: [
            make_recommendation(id=i, plan_item_id=f"item{i % 300}") for i in range(600)
        ],
        EXPERIMENTS: [make_experiment(id=i, recommendation_id=i) for i in range(50)],
    }
    store_dir, row_counts = f"{tmp_path}/out", []
    for i, requests in enumerate(
        [
            [],
            [make_deletion_request(plan_id="plan7")],
            [make_deletion_request(plan_id="plan7")],
        ]
    ):
        data_dir = write_tables(tmp_path / str(i), plan_deletions=requests, **tables)
        row_counts.append(
            (
                planning.cascade_delete(spark, data_dir, store_dir).count(),
                count_rows_on_disk(store_dir),
            )
        )
    # The delete cascades to 3 items and 6 recommendations. Unlinking an experiment writes a tombstone, a row and a log entry.
    assert row_counts == [(1050, 1050), (1040, 1050 + 10 + 3), (1040, 1050 + 10 + 3)]


def test_experiment_results_updates_only_measurement_columns(
    spark, market_dir, tmp_path
):
    planning.experiment_results(spark, market_dir, str(tmp_path))
    stored_tables = TableGroup(spark, f"{tmp_path}/plans")
    source_tables = Tables.in_folder(spark, market_dir)
    assert stored_tables[EXPERIMENTS].dtypes == source_tables[EXPERIMENTS].dtypes
    assert_same_rows(
        stored_tables[EXPERIMENTS].drop(*MEASUREMENT_COLUMNS),
        source_tables[EXPERIMENTS].drop(*MEASUREMENT_COLUMNS),
    )
