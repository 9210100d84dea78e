"""Tests for the models against brute-force results, ground truth and held-out data."""

from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from priceloom.functions.keys import PRODUCT_KEY, STOREFRONT_KEY
from priceloom.models.budget import ad_budget_allocation
from priceloom.queries import facts, modeling
from priceloom.sources.schemas import EXPERIMENTS, ITEMS, PLANS, RECOMMENDATIONS
from tests import builders
from tests.builders import (
    date_ago,
    timestamp_ago,
    make_daily_order_lines,
    collect_by_key,
    make_order_line,
    read_rows,
    write_tables,
)
from tests.comparison import assert_same_rows, run_reference_query


@pytest.fixture(params=["market_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, data_dir
):
    prices = defaultdict(list)
    for row in run_reference_query(data_dir, "valid_orders").to_pylist():
        if row["marketplace"] is not None and row["order_date"] and row["price"] > 0:
            prices[row["marketplace"], row["order_date"].replace(day=1)].append(
                row["price"]
            )
    actual = facts.approx_price_quantiles(spark, data_dir).collect()
    assert len(actual) == len(prices)
    for row in actual:
        group_prices = np.array(prices[row.marketplace, row.month_start])
        assert row.line_count == len(group_prices)
        assert row.p10 <= row.p50 <= row.p90 <= row.p99
        for percentile in (10, 50, 90, 99):
            price = row[f"p{percentile}"]
            assert price in group_prices
            assert (
                np.mean(group_prices < price) - 0.005
                <= percentile / 100
                <= np.mean(group_prices <= price) + 0.005
            )


def test_approx_active_counts_match_exact_counts(spark, data_dir):
    sales = (
        run_reference_query(data_dir, "past_sales")
        .select([*PRODUCT_KEY, "order_date"])
        .to_pandas()
    )
    sales_by_marketplace = dict(list(sales.groupby("marketplace")))
    actual = facts.approx_active_products(spark, data_dir).collect()
    assert len(actual) == len(sales.drop_duplicates(["marketplace", "order_date"]))
    for row in actual:
        lines = sales_by_marketplace[row.marketplace]
        lines = lines[
            lines.order_date.between(
                row.order_date - timedelta(days=59), row.order_date
            )
        ]
        assert row.lines_60d == len(lines)
        assert row.sellers_60d == lines.user_id.nunique()
        assert row.products_60d == len(lines.drop_duplicates(["user_id", "sku"]))


def test_approx_active_counts_stay_within_tolerance_above_sketch_capacity(
    spark, tmp_path
):
    lines = [
        make_order_line(sku=str(i), order_date=date_ago(i % 3)) for i in range(90_000)
    ]
    actual = collect_by_key(
        facts.approx_active_products(spark, write_tables(tmp_path, order_lines=lines)),
        "order_date",
    )
    assert actual[date_ago(0)]["products_60d"] == pytest.approx(90_000, rel=0.03)


def test_slope_confidence_matches_exhaustive_bootstrap(spark, tmp_path):
    units_by_price = {10: [9, 12, 15], 11: [8, 12, 13], 14: [8, 10, 16]}
    lines = make_daily_order_lines(range(40), price=0)
    for price, daily_units in units_by_price.items():
        lines += [
            make_order_line(order_date=date_ago(index), price=price, quantity=units)
            for index, units in enumerate(daily_units)
        ]
    lines += [row | {"sku": "FLAT", "id": -row["id"], "quantity": 9} for row in lines]
    actual = collect_by_key(
        modeling.demand_slope_confidence(
            spark, write_tables(tmp_path, order_lines=lines)
        ),
        "sku",
    )

    means = [
        [np.mean(resample) for resample in product(daily_units, repeat=3)]
        for daily_units in units_by_price.values()
    ]
    slopes = np.polyfit(list(units_by_price), np.array(list(product(*means))).T, 1)[0]
    assert actual["MUG"]["slope_std_error"] == pytest.approx(slopes.std())
    assert actual["MUG"]["falling_probability"] == pytest.approx(
        np.mean(slopes < -1e-9), abs=0.05
    )
    assert (
        actual["FLAT"]["slope_std_error"],
        actual["FLAT"]["falling_probability"],
    ) == (0, 0)


def test_elasticity_is_null_when_prices_are_collinear(spark, tmp_path):
    lines = [
        make_order_line(
            sku=str(k), order_date=date_ago(d), price=k * (d + 1), quantity=k + d
        )
        for k in (1, 2)
        for d in range(5)
    ]
    data_dir = write_tables(
        tmp_path, order_lines=[*lines, make_order_line(marketplace="JP")]
    )
    assert [
        row.elasticity
        for row in modeling.marketplace_elasticity(spark, data_dir).collect()
    ] == [None, None]


def test_product_families_handle_long_chains_and_high_degree_asins(spark, tmp_path):
    shuffled_skus = np.random.default_rng(0).permutation(200)
    chain = [
        make_order_line(sku=f"C{sku:03d}", asin=f"X{index + offset}")
        for index, sku in enumerate(shuffled_skus)
        for offset in (0, 1)
    ]
    star = [make_order_line(sku=f"S{i:04d}", asin="shared") for i in range(2000)]
    families_df = modeling.product_families(
        spark, write_tables(tmp_path, order_lines=chain + star)
    )
    counts_df = families_df.groupBy("family_sku", "family_size", "family_asins").count()
    assert sorted(map(tuple, counts_df.collect())) == [
        ("C000", 200, 201, 200),
        ("S0000", 2000, 1, 2000),
    ]


def assert_optimal_budgets(allocation: pd.DataFrame):
    """Assert that each budget is fully spent and no product below its cap has a higher marginal return than any other."""
    allocation = allocation.astype({"ads_spend_60d": float, "ads_sales_60d": float})
    for _, rows in allocation.groupby(list(STOREFRONT_KEY)):
        assert rows.planned_spend.sum() == pytest.approx(
            rows.ads_spend_60d.sum(), rel=1e-9
        )
        assert rows.planned_spend.between(0, rows.max_spend).all()
        assert np.allclose(
            rows.planned_sales,
            rows.ads_sales_60d * (rows.planned_spend / rows.ads_spend_60d) ** 0.5,
        )
        marginal = rows.planned_sales / rows.planned_spend
        assert (
            marginal[rows.planned_spend < rows.max_spend - 1e-6]
            <= marginal.min() * (1 + 1e-9)
        ).all()


def test_ad_budgets_are_optimal_across_many_orders_of_magnitude(spark):
    amount_columns = ("ads_spend_60d", "ads_sales_60d", "current_revenue_60d")
    signals_df = spark.range(3000).selectExpr(
        "string(id % 3) AS user_id",
        "'US' AS marketplace",
        "string(id) AS sku",
        *(
            f"CAST(pow(10, pmod(hash(id, '{name}'), 80) / 10 - 2) AS DECIMAL(24, 2)) AS {name}"
            for name in amount_columns
        ),
    )
    assert_optimal_budgets(ad_budget_allocation(signals_df).toArrow().to_pandas())


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir, tmp_path):
    forecasts = modeling.demand_forecast(spark, sample_dir).toArrow()
    rows = forecasts.to_pandas().set_index(list(PRODUCT_KEY))
    assert np.isfinite(rows.forecast_units).all() and (rows.forecast_units >= 0).all()
    model_error, baseline_error = (
        (rows[f"{prefix}_units"] - rows.actual_units).abs().sum()
        for prefix in ("forecast", "baseline")
    )
    assert model_error < 0.95 * baseline_error

    sales = run_reference_query(sample_dir, "past_sales").to_pandas()
    history = sales[sales.order_date.between(date_ago(73), date_ago(14))].groupby(
        list(PRODUCT_KEY)
    )
    baseline = (history.quantity.sum() / 60)[history.order_date.nunique() >= 30]
    daily_units = sales.groupby([*PRODUCT_KEY, "order_date"]).quantity.sum().to_dict()
    assert len(rows) == 14 * len(baseline)
    assert np.allclose(rows.baseline_units, baseline[rows.index])
    assert all(
        row.actual_units == daily_units.get((*row.Index, row.forecast_date), 0)
        for row in rows.itertuples()
    )

    training_lines = [
        row
        for row in read_rows(sample_dir, "order_lines")
        if (row["order_date"] or date_ago(0)) <= date_ago(14)
    ]
    without_holdout_df = modeling.demand_forecast(
        spark, write_tables(tmp_path, order_lines=training_lines)
    )
    assert_same_rows(
        without_holdout_df.drop("actual_units"), forecasts.drop_columns("actual_units")
    )


def test_cogs_estimate_has_no_target_leakage(spark, tmp_path):
    def estimate_cogs(**cogs_by_sku):
        lines = [make_order_line(sku=sku) for sku in "ABC"]
        costs = [
            builders.make_product_cost(sku=sku, cogs=cogs)
            for sku, cogs in cogs_by_sku.items()
        ]
        data_dir = write_tables(
            tmp_path / str(sum(cogs_by_sku.values())),
            order_lines=lines,
            product_costs=costs,
        )
        return {
            row.sku: row.estimated_cogs
            for row in modeling.estimate_missing_cogs(spark, data_dir).collect()
        }

    assert estimate_cogs(A=4, B=0) == {
        "A": None,
        "B": pytest.approx(4),
        "C": pytest.approx(4),
    }
    assert (
        estimate_cogs(A=4, B=2)["A"] == estimate_cogs(A=7, B=2)["A"] == pytest.approx(2)
    )


def test_pooled_elasticity_is_more_accurate_than_per_product_estimates(spark, tmp_path):
    rng = np.random.default_rng(0)
    true_elasticity = {}
    lines = []
    for seller, mean_elasticity in (("sensitive", -2.5), ("loyal", -0.5)):
        for i in range(45):
            sku = f"{seller}-{i}"
            price_ratios = ([1], [1, 1.02], [0.8, 1, 1.2])[i % 3]
            true_elasticity[sku] = mean_elasticity + rng.normal(0, 0.2)
            for days in range(60):
                price_ratio = price_ratios[days % len(price_ratios)]
                units = round(
                    50 * price_ratio ** true_elasticity[sku] * rng.lognormal(0, 0.2)
                )
                lines.append(
                    make_order_line(
                        user_id=seller,
                        sku=sku,
                        order_date=date_ago(days),
                        price=10 * price_ratio,
                        quantity=units,
                    )
                )
    rows = (
        modeling.pooled_price_elasticity(
            spark, write_tables(tmp_path, order_lines=lines)
        )
        .toArrow()
        .to_pandas()
    )
    pooled_error, unpooled_error = (
        (rows[name] - rows.sku.map(true_elasticity)).abs()
        for name in ("elasticity", "own_elasticity")
    )
    assert pooled_error[unpooled_error.notna()].mean() < unpooled_error.mean() / 3
    assert pooled_error[unpooled_error.isna()].mean() < 0.4

    never_repriced = rows[unpooled_error.isna()]
    assert set(never_repriced.revenue_opportunity_method) == {"pooled_elasticity"}
    assert never_repriced.groupby("user_id").suggested_price.agg(set).to_dict() == {
        "sensitive": {9},
        "loyal": {11},
    }
    assert never_repriced.revenue_opportunity_60d.between(
        1, never_repriced.benchmark_opportunity_60d
    ).all()


def test_elasticity_includes_zero_sales_days_for_low_volume_products(spark, tmp_path):
    rng, lines = np.random.default_rng(0), []
    for i, days in product(range(300), range(60)):
        price = (8, 12)[(i + days // 30) % 2]
        units_sold = rng.poisson(0.8 * (price / 10) ** -2)
        lines += [
            make_order_line(sku=str(i), order_date=date_ago(days), price=price)
            for _ in range(units_sold)
        ]
    rows = (
        modeling.pooled_price_elasticity(
            spark, write_tables(tmp_path, order_lines=lines)
        )
        .toArrow()
        .to_pandas()
    )
    assert rows.elasticity.mean() == pytest.approx(-2, abs=0.3)


def test_next_experiment_accounts_for_past_experiments_and_dismissed_recommendations(
    spark, tmp_path
):
    def make_experiment_lines(sku, units):
        lines = make_daily_order_lines(
            range(100, 120), sku=sku, price=11.5, quantity=units
        )
        return (
            lines
            + make_daily_order_lines(range(120, 140), sku=sku, quantity=100)
            + make_daily_order_lines(range(60), sku=sku)
        )

    skus = ("COLLAPSED", "HELD_UP", "BUSY")
    completed_fields = {
        "tested_price": 11.5,
        "started_at": timestamp_ago(119),
        "ended_at": timestamp_ago(99),
        "status": "completed",
    }
    tables = {
        "order_lines": make_experiment_lines("COLLAPSED", 10)
        + make_experiment_lines("HELD_UP", 200)
        + make_daily_order_lines(range(60), sku="BUSY"),
        PLANS: [builders.plan()],
        ITEMS: [builders.item(id=sku, sku=sku) for sku in skus],
        EXPERIMENTS: [
            builders.make_experiment(sku="BUSY"),
            *(
                builders.make_experiment(sku=sku, **completed_fields)
                for sku in skus[:2]
            ),
        ],
    }
    proposals = collect_by_key(
        modeling.next_price_experiments(spark, write_tables(tmp_path / "a", **tables)),
        "sku",
    )
    assert [proposals[sku]["test_price"] for sku in skus] == [9, 11.25, None]
    assert proposals["BUSY"]["decision"] == "experiment_running"

    dismissed_fields = {
        "current_price": 10,
        "recommended_price": 9,
        "status": "dismissed",
    }
    tables[RECOMMENDATIONS] = [
        builders.make_recommendation(**dismissed_fields) for _ in range(30)
    ]
    proposals = collect_by_key(
        modeling.next_price_experiments(spark, write_tables(tmp_path / "b", **tables)),
        "sku",
    )
    assert proposals["COLLAPSED"]["test_price"] == 9.5

    tables["ad_reports"] = [
        builders.make_ad_report(sku="HELD_UP", report_date=date_ago(110), ads_spend=500)
    ]
    confounded_proposals = collect_by_key(
        modeling.next_price_experiments(spark, write_tables(tmp_path / "c", **tables)),
        "sku",
    )
    assert (
        -1
        < confounded_proposals["HELD_UP"]["elasticity"]
        < proposals["HELD_UP"]["elasticity"] - 0.5
    )
