"""Tests for the plan scorecard, checked against hand-calculated values."""

from priceloom.queries.planning import plan_scorecard
from priceloom.sources.schemas import EXPERIMENTS, ITEMS, PLANS, RECOMMENDATIONS
from tests.builders import (
    timestamp_ago,
    make_product_cost,
    make_daily_order_lines,
    make_experiment,
    item,
    plan,
    make_recommendation,
    collect_rows,
    write_tables,
)


def test_counts_each_item_once_using_latest_completed_experiment(spark, tmp_path):
    lines = make_daily_order_lines(range(1, 11), price=12) + make_daily_order_lines(
        range(11, 21)
    )
    lines += make_daily_order_lines(range(1, 21), sku="BOWL", price=9)
    completed_fields = {
        "status": "completed",
        "started_at": timestamp_ago(10),
        "ended_at": timestamp_ago(0),
    }
    tables = {
        PLANS: [plan(), plan(id="empty", status="paused")],
        ITEMS: [
            item(id="mug"),
            item(id="bowl", sku="BOWL", status="paused"),
            item(id="abroad", marketplace="DE"),
        ],
        RECOMMENDATIONS: [
            *(
                make_recommendation(
                    plan_item_id="mug",
                    recommended_price=12,
                    created_at=timestamp_ago(days),
                )
                for days in (15, 30)
            ),
            make_recommendation(
                plan_item_id="bowl",
                sku="BOWL",
                recommended_price=11,
                created_at=timestamp_ago(15),
            ),
            make_recommendation(plan_item_id="abroad"),
        ],
        EXPERIMENTS: [
            make_experiment(
                id=1, plan_item_id="mug", tested_price=99, **completed_fields
            ),
            make_experiment(
                id=2, plan_item_id="mug", tested_price=12, **completed_fields
            ),
            make_experiment(id=3, plan_item_id="mug", started_at=timestamp_ago(2)),
            make_experiment(
                id=4,
                plan_item_id="mug",
                **completed_fields | {"started_at": timestamp_ago(0)}
            ),
            make_experiment(id=5, plan_item_id="bowl", sku="BOWL", **completed_fields),
            make_experiment(id=6, plan_item_id="unknown", **completed_fields),
        ],
    }
    data_dir = write_tables(
        tmp_path, order_lines=lines, product_costs=[make_product_cost()], **tables
    )
    # Ten days at 12 instead of 10 add 20 in revenue, before a 15% marketplace fee. The bowl sold below its tested price.
    assert [
        tuple(row.values())
        for row in collect_rows(
            plan_scorecard(spark, data_dir).sort("plan_id", "marketplace")
        )
    ] == [
        ("empty", None, "seller", "paused", 0, 0, 0, 0, 0, 0, None, None),
        ("plan", "DE", "seller", "active", 1, 0, 0, 0, 0, 0, None, None),
        ("plan", "US", "seller", "active", 2, 2, 1, 2, 1, 1, 20, 17),
    ]
