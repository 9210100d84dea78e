"""Tests for stockout detection, missed revenue estimates and sales gap classification on synthetic demand."""

import numpy as np
import pytest

from priceloom.queries.facts import stockout_gaps
from tests.builders import (
    date_ago,
    make_daily_order_lines,
    make_order_line,
    make_stock_snapshot,
    collect_rows,
    write_tables,
)

DAYS = 150


def generate_stockout_dataset():
    """Return order lines, stock snapshots and the true number of order lines lost to stockouts per SKU."""
    rng = np.random.default_rng(0)
    lines = []
    snapshots = []
    lost_lines = {}
    for product_index in range(200):
        product, scenario = {
            "user_id": f"seller{product_index // 10}",
            "sku": str(product_index),
        }, product_index % 5
        launch_days_ago = 30 if scenario == 1 else DAYS
        end_days_ago = 40 if product_index < 20 else 70 if scenario == 2 else 0
        stockout_start = rng.integers(5, 20)
        stockout_days = (
            range(max(0, stockout_start - rng.integers(5, 15)), stockout_start)
            if scenario < 2 and not end_days_ago
            else range(0)
        )
        for days_ago, demand in enumerate(rng.poisson(rng.uniform(2, 8), DAYS)):
            is_active = end_days_ago <= days_ago < launch_days_ago
            available_units = 50 if is_active and days_ago not in stockout_days else 0
            inventory = {
                "available_units": available_units,
                "is_listed": is_active or product_index < 20,
            }
            snapshots.append(
                make_stock_snapshot(
                    **product, **inventory, stock_date=date_ago(days_ago)
                )
            )
            lines += [
                make_order_line(**product, order_date=date_ago(days_ago))
                for _ in range(demand if available_units else 0)
            ]
            if days_ago in stockout_days:
                lost_lines[product["sku"]] = lost_lines.get(product["sku"], 0) + demand
    return lines, snapshots, lost_lines


@pytest.mark.parametrize(("with_readings", "least_recall"), [(True, 1), (False, 0.9)])
def test_precision_recall_and_missed_revenue(
    spark, tmp_path, with_readings, least_recall
):
    lines, snapshots, lost_lines = generate_stockout_dataset()
    data_dir = write_tables(
        tmp_path, order_lines=lines, stock_levels=snapshots if with_readings else []
    )
    gaps = collect_rows(stockout_gaps(spark, data_dir))
    detected = {
        gap["sku"]: gap["missed_revenue"]
        for gap in gaps
        if gap["missed_revenue"] is not None
    }
    true_positives = detected.keys() & lost_lines.keys()
    assert len(true_positives) >= 0.97 * len(detected) and len(
        true_positives
    ) >= least_recall * len(lost_lines)
    assert sum(detected[sku] for sku in true_positives) == pytest.approx(
        10 * sum(lost_lines[sku] for sku in true_positives), rel=0.05
    )
    assert {gap["user_id"] for gap in gaps if gap["cause"] == "seller_stopped"} == {
        "seller0",
        "seller1",
    }
    assert {int(gap["sku"]) for gap in gaps if gap["cause"] == "delisted"} == set(
        range(22, 200, 5)
    )


def test_classifies_gaps_and_estimates_missed_lines(spark, tmp_path):
    def make_high_volume_lines(sku, *periods):
        return [
            row
            for days in periods
            for _ in range(10)
            for row in make_daily_order_lines(days, sku=sku)
        ]

    lines = [
        *make_high_volume_lines("new", range(10, 20)),
        *make_high_volume_lines("again", range(5, 10), range(15, 20)),
        *make_high_volume_lines("unwanted", range(3, 20)),
    ]
    lines += [
        make_order_line(sku="steady"),
        make_order_line(sku="one-off", order_date=date_ago(365)),
        make_order_line(sku="one-off", order_date=date_ago(365)),
    ]
    snapshots = [
        make_stock_snapshot(sku="again", stock_date=date_ago(days), available_units=0)
        for days in (*range(5), *range(9, 15))
    ]
    snapshots += [
        make_stock_snapshot(sku="unwanted", stock_date=date_ago(days))
        for days in range(20)
    ]
    gaps_df = stockout_gaps(
        spark, write_tables(tmp_path, order_lines=lines, stock_levels=snapshots)
    )
    assert sorted(
        map(tuple, gaps_df.select("sku", "ongoing", "cause", "missed_lines").collect())
    ) == [
        ("again", False, "stockout", 50),
        ("again", True, "stockout", 50),
        ("new", True, "probable_stockout", 100),
        ("unwanted", True, "in_stock", None),
    ]
