"""Test that the daily pricing cycle persists state across runs."""

from collections import Counter

import pytest

from priceloom.functions.frames import union_by_name
from priceloom.queries import planning
from priceloom.sources.schemas import EXPERIMENTS, ITEMS, PLANS, RECOMMENDATIONS
from priceloom.storage.tables import TableGroup
from tests.builders import (
    date_ago,
    make_product_cost,
    make_daily_order_lines,
    make_deletion_request,
    make_cost_edit,
    collect_by_key,
    read_rows,
    make_insert_request,
    collect_rows,
    write_tables,
)
from tests.comparison import assert_same_rows, run_reference_query
from tests.test_plan_requests import reference_load

PRODUCT = {"user_id": "seller", "marketplace": "US", "sku": "MUG", "goal": "revenue"}


def test_plan_item_lifecycle_across_three_daily_runs(spark, tmp_path):
    order_lines = make_daily_order_lines(
        range(2, 32), price=12, quantity=9
    ) + make_daily_order_lines(range(32, 62), quantity=10)
    store_dir = f"{tmp_path}/store"

    def cycle(days_ago, **input_tables):
        data_dir = write_tables(
            tmp_path / str(days_ago),
            order_lines=order_lines,
            product_costs=[make_product_cost()],
            **input_tables,
        )
        return collect_rows(
            planning.run_pricing_cycle(spark, data_dir, store_dir, date_ago(days_ago))
        )

    price_limits = {"min_price_delta_percent": "10", "max_price_delta_percent": "15"}
    insert_requests = [
        make_insert_request(
            PLANS, {"id": "plan", "user_id": "seller", "default_goal": "revenue"}
        ),
        make_insert_request(
            ITEMS, PRODUCT | price_limits | {"id": "item", "plan_id": "plan"}
        ),
    ]
    unmatched_deletions = [
        make_deletion_request(recommendation_id=candidate_id)
        for candidate_id in (*range(5000), 2**63 - 1, -(2**63))
    ]
    day1_rows = cycle(
        2,
        plan_inserts=insert_requests,
        cost_edits=[make_cost_edit(cogs=4)],
        plan_deletions=unmatched_deletions,
    )
    assert Counter(row["origin"] for row in day1_rows) == {"request": 2, "advice": 1}
    assert (
        planning.price_guardrails(spark, f"{tmp_path}/2", store_dir=store_dir)
        .first()
        .plan_item_id
        == "item"
    )
    ((recommendation_id, recommendation),) = collect_by_key(
        TableGroup(spark, f"{store_dir}/plans")[RECOMMENDATIONS], "id"
    ).items()
    assert (
        str(recommendation["recommended_price"]),
        str(recommendation["expected_revenue_uplift"]),
    ) == ("12.98", "387.59")

    experiment_fields = {
        "recommendation_id": str(recommendation_id),
        "plan_item_id": "item",
        "started_at": "2026-06-28T00:00:00Z",
    }
    experiment_request = make_insert_request(
        EXPERIMENTS, PRODUCT | experiment_fields | {"tested_price": "12"}
    )
    day2_rows = cycle(
        1, plan_inserts=[experiment_request], cost_edits=[make_cost_edit(fba_fee=1)]
    )
    assert Counter(row["origin"] for row in day2_rows) == {
        "stored": 3,
        "request": 1,
        "advice": 1,
    }
    (experiment_row,) = (row for row in day2_rows if row["table_name"] == EXPERIMENTS)
    assert (
        experiment_row["recommendation_id"],
        experiment_row["units"],
        float(experiment_row["profit"]),
    ) == (recommendation_id, 9, 46.8)

    for _ in range(2):
        remaining_rows = cycle(
            0,
            plan_inserts=insert_requests,
            plan_deletions=[make_deletion_request(plan_item_id="item")],
        )
        assert [row["table_name"] for row in remaining_rows] == [PLANS]


@pytest.fixture(scope="module")
def one_cycle(spark, market_dir, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    return planning.run_pricing_cycle(spark, market_dir, str(store_dir)), TableGroup(
        spark, f"{store_dir}/plans"
    )


def test_deletions_apply_to_existing_and_newly_inserted_records(
    one_cycle, market_dir, tmp_path
):
    _, loaded_tables = reference_load(market_dir)
    unchanged_tables = {
        name: read_rows(market_dir, name)
        for name in (RECOMMENDATIONS, EXPERIMENTS, "plan_deletions")
    }
    expected = run_reference_query(
        write_tables(tmp_path, **loaded_tables | unchanged_tables), "cascade_delete"
    ).drop_columns("link_cleared")

    report_df, tables = one_cycle
    existing_df = report_df.where(
        f"origin = 'stored' AND table_name IN {RECOMMENDATIONS, EXPERIMENTS}"
    )
    plan_and_item_dfs = (
        tables[name].selectExpr(f"'{name}' AS table_name", "id")
        for name in (PLANS, ITEMS)
    )
    assert_same_rows(
        union_by_name(
            [
                existing_df.selectExpr(
                    "table_name", "source_id AS id", "recommendation_id"
                ),
                *plan_and_item_dfs,
            ]
        ),
        expected,
    )
    assert (
        report_df.select("table_name", "origin", "source_id").distinct().count()
        == report_df.count()
    )
