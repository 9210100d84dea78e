"""Tests that portfolio prices meet the revenue floor and are within tolerance of the exact optimum."""

from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from priceloom.functions.frames import derive_columns
from priceloom.functions.keys import PRODUCT_KEY
from priceloom.functions.knapsack import solve_min_cost_cover
from priceloom.models.portfolio import portfolio_prices
from tests import plans
from tests.builders import collect_rows
from tests.comparison import assert_same_rows

MODEL_SCHEMA = """user_id string, sku string, current_revenue_60d long,
    candidates array<struct<type: string, price: int, units: double, revenue: double>>"""
# With these costs, a candidate's profit equals its revenue minus its units.
UNIT_COST_EXPRS = {
    "window_days": "1",
    "amazon_fee_percent": "0",
    "cogs": "1",
    "fba_fee": "0",
    "ads_spend_60d": "0",
}
PRODUCT_OPTIONS = st.lists(
    st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=1, max_size=4
)


def compute_optimal_profit(
    products: list[list[tuple[float, float]]], revenue_floor: float
) -> float:
    """Return the maximum profit that meets the revenue floor, using the Pareto frontier of (revenue, profit) totals."""
    frontier = np.zeros((1, 2))
    for options in products:
        frontier = (frontier[:, None] + np.array(options)).reshape(-1, 2)
        frontier = frontier[np.lexsort((-frontier[:, 1], -frontier[:, 0]))]
        frontier = frontier[
            frontier[:, 1] > np.maximum.accumulate(np.append(-np.inf, frontier[:-1, 1]))
        ]
    return frontier[frontier[:, 0] >= revenue_floor - 1e-6, 1].max()


def assert_near_optimal(rows: list[dict], options: dict, current_revenue: dict) -> int:
    """Assert that every storefront is near-optimal and return the number whose revenue floor reduces profit."""
    storefronts = defaultdict(list)
    constrained_count = 0
    for row in rows:
        storefronts[row["user_id"], row["marketplace"]].append(
            (tuple(row[name] for name in PRODUCT_KEY), row)
        )
    assert sorted(
        key for selections in storefronts.values() for key, _ in selections
    ) == sorted(options)
    for selections in storefronts.values():
        choices = [list(options[key].values()) for key, _ in selections]
        revenue_floor = min(
            sum(current_revenue[key] for key, _ in selections),
            sum(max(candidates)[0] for candidates in choices),
        )
        for key, row in selections:
            actual = (
                row["expected_revenue_60d"],
                row["expected_profit_60d"],
                row["revenue_floor"],
            )
            assert actual == pytest.approx(
                (
                    *options[key][row["candidate_type"], row["candidate_price"]],
                    revenue_floor,
                )
            )
        optimal_profit = compute_optimal_profit(choices, revenue_floor)
        assert (
            sum(row["expected_revenue_60d"] for _, row in selections)
            >= revenue_floor - 0.01
        )
        assert (
            sum(row["expected_profit_60d"] for _, row in selections)
            >= optimal_profit - 0.001 * abs(revenue_floor) - 0.01
        )
        constrained_count += (
            optimal_profit
            < sum(max(profit for _, profit in candidates) for candidates in choices)
            - 0.01
        )
    return constrained_count


@settings(max_examples=400, deadline=None)
@given(
    st.lists(PRODUCT_OPTIONS, max_size=5),
    PRODUCT_OPTIONS,
    st.floats(0, 1),
    st.sampled_from([1e-6, 8.0]),
)
def test_solver_matches_brute_force_within_tolerance(
    items, increments, target_fraction, tolerance
):
    items = [*items, np.cumsum([(0, 0), *increments], axis=0).tolist()]
    required_gain = target_fraction * sum(max(item)[0] for item in items)
    selected_indices = solve_min_cost_cover(
        required_gain,
        tolerance,
        *(
            [[option[position] for option in item] for item in items]
            for position in (0, 1)
        ),
    )
    gain, loss = np.sum(
        [item[index] for item, index in zip(items, selected_indices, strict=True)],
        axis=0,
    )
    totals = np.sum(list(product(*items)), axis=1)
    assert (
        gain >= required_gain - 1e-9
        and loss <= totals[totals[:, 0] >= required_gain, 1].min() + tolerance
    )


def test_prices_are_near_optimal_for_synthetic_storefronts_of_varying_size_and_skew(
    spark,
):
    rng = Random(0)
    rows = []
    options = {}
    current_revenue = {}
    scales_by_seller = {
        f"small{n}": [rng.choice([50, 5000]) for _ in range(rng.randint(1, 12))]
        for n in range(150)
    }
    scales_by_seller |= {
        "many": [12] * 2500,
        "giants": [12] * 1500 + [3000] * 4,
        "returns": [50] * 3,
        "twins": [400] * 40,
    }
    for seller, scales in scales_by_seller.items():
        revenue_multiplier = (
            -1
            if seller == "returns"
            else rng.choice([1.65, 1.7, 3]) if "small" in seller else 1.7
        )
        for product_index, scale in enumerate(scales):
            product_rng = Random(1) if seller == "twins" else rng
            revenues = [product_rng.randint(scale, 2 * scale) for _ in range(4)]
            product_options = {
                ("modeled", n): (r, product_rng.randint(0, scale // 2) - r // 2)
                for n, r in enumerate(revenues)
            }
            key = seller, "US", str(product_index)
            options[key], current_revenue[key] = product_options, int(
                revenue_multiplier * scale
            )
            candidates = [
                (*candidate_key, float(revenue - profit), float(revenue))
                for candidate_key, (revenue, profit) in product_options.items()
            ]
            rows.append((seller, str(product_index), current_revenue[key], candidates))
    model_df = derive_columns(
        spark.createDataFrame(rows, MODEL_SCHEMA),
        marketplace="'US'",
        points="1",
        has_complete_cost_data="true",
    )
    model_df = derive_columns(model_df, **UNIT_COST_EXPRS)

    prices_df = portfolio_prices(model_df)
    assert assert_near_optimal(collect_rows(prices_df), options, current_revenue) > 100
    with plans.settings(spark, plans.LARGE_DATA_CONF):
        subset_prices_df = portfolio_prices(
            model_df.where("user_id NOT LIKE 'small%'").repartition(7)
        )
        assert_same_rows(subset_prices_df, prices_df.where("user_id NOT LIKE 'small%'"))
