"""Tests against hand-calculated values. Each case has its own seller, so each report only needs to run once."""

from decimal import Decimal
from functools import cache

import pytest

from priceloom.queries.catalog import QUERIES
from tests.builders import (
    make_ad_report,
    date_ago,
    make_product_cost,
    make_daily_order_lines,
    make_order_line,
    collect_rows,
    write_tables,
)


def two_prices(seller, days=30, low=10, high=12, units_at_high=9):
    high_price_lines = make_daily_order_lines(
        range(days), user_id=seller, price=high, quantity=units_at_high
    )
    return high_price_lines + make_daily_order_lines(
        range(days, 2 * days), user_id=seller, price=low, quantity=10
    )


def make_constant_ad_reports(seller):
    metrics = {
        "ads_spend": 2,
        "ads_sales_revenue": 12,
        "impressions": 100,
        "clicks": 4,
        "ads_units": 1,
    }
    return [
        make_ad_report(user_id=seller, report_date=date_ago(days), **metrics)
        for days in range(60)
    ]


# Seller -> (ad spend, ad sales, expected signal), for products with a revenue of 6000.
AD_THRESHOLD_CASES = {
    "on_scaling_limits": (300, 1500, "underinvested"),
    "cost_too_high_to_scale": (300.01, 3000, "healthy"),
    "too_little_proof_to_scale": (49.99, 500, "healthy"),
    "on_healthy_limits": (600, 1800, "healthy"),
    "return_just_unhealthy": (600, 1799.99, "monitor"),
    "just_inefficient": (100, 199.99, "inefficient"),
    "refunded": (-5, 0, "monitor"),
    "free": (0, 10, "no_ads"),
}

ORDER_LINES = [
    *two_prices("two_prices"),
    *make_daily_order_lines(range(60), user_id="one_price", quantity=10),
    *two_prices("half_the_days", days=15),
    *two_prices("no_costs", units_at_high=5),
    *two_prices("cheap", low=1, high=1.2),
    *(
        make_order_line(user_id="statuses", order_status=status)
        for status in ("Cancelled", "pending_CANCEL", None)
    ),
    *(
        make_order_line(user_id="edges", order_date=date_ago(days))
        for days in (60, 59, -1)
    ),
    *(
        make_order_line(user_id="dormant", order_date=date_ago(days))
        for days in (260, 259, 200)
    ),
    make_order_line(user_id="no_fulfilment_fee"),
    *make_daily_order_lines(range(10), user_id="twenty_units", quantity=2),
    *make_daily_order_lines(range(10), user_id="loss"),
    *(
        make_order_line(
            user_id="five_prices",
            order_date=date_ago(days),
            price=10 + days % 5,
            quantity=9,
        )
        for days in range(60)
    ),
    make_order_line(user_id="giveaway", price=0),
    *(make_order_line(user_id="shared_day", price=price) for price in (30, 70)),
    *(
        make_order_line(user_id="unpriced_lead", price=price)
        for price in (12, None, 12)
    ),
    *(make_order_line(user_id="equal_leads", price=price) for price in (11, 12, 12)),
    make_order_line(user_id="blank_connection"),
    *(
        make_order_line(
            user_id="half_confident", order_date=date_ago(days), quantity=5 * days
        )
        for days in (1, 2, 3)
    ),
    *make_daily_order_lines(range(29), user_id="29_days", quantity=2),
    *make_daily_order_lines(range(30), user_id="39_units"),
    make_order_line(user_id="39_units", quantity=9),
    *make_daily_order_lines(range(30), user_id="40_units"),
    make_order_line(user_id="40_units", quantity=10),
    *make_daily_order_lines(range(40), user_id="outweighed_by_returns"),
    make_order_line(user_id="outweighed_by_returns", sku="BOWL", quantity=-1),
    *(
        row
        for seller in AD_THRESHOLD_CASES
        for row in make_daily_order_lines(range(60), user_id=seller, quantity=10)
    ),
]
AD_REPORTS = [
    *make_constant_ad_reports("two_prices"),
    *make_constant_ad_reports("one_price"),
    make_ad_report(user_id="shared_day", ads_spend=10),
    make_ad_report(user_id="shared_day", ads_spend=5, report_date=date_ago(1)),
    make_ad_report(user_id="unpriced_lead", ads_spend=1),
    make_ad_report(user_id="equal_leads", ads_spend=1),
    make_ad_report(user_id="blank_connection", seller_connection_id="", ads_spend=1),
    *(
        make_ad_report(user_id=seller, ads_spend=spend, ads_sales_revenue=sales)
        for seller, (spend, sales, _) in AD_THRESHOLD_CASES.items()
    ),
]
PRODUCT_COSTS = [
    make_product_cost(user_id="two_prices"),
    make_product_cost(user_id="two_prices", cogs=1, fba_fee=None),
    make_product_cost(user_id="one_price"),
    make_product_cost(user_id="no_fulfilment_fee", fba_fee=None),
    make_product_cost(user_id="loss", cogs=15, fba_fee=0, amazon_fee_percent=0),
]


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    """Return a function that gets the sorted values of a report column for one seller."""
    tmp_dir = tmp_path_factory.mktemp("examples")
    data_dir = write_tables(
        tmp_dir,
        order_lines=ORDER_LINES,
        ad_reports=AD_REPORTS,
        product_costs=PRODUCT_COSTS,
    )
    run_report = cache(
        lambda report_name: collect_rows(QUERIES[report_name](spark, data_dir))
    )

    def get_column_values(report_name, seller, column, order=None):
        rows = sorted(
            (row for row in run_report(report_name) if row["user_id"] == seller),
            key=lambda row: row[order or column],
        )
        values = [row[column] for row in rows]
        return [
            round(float(value), 6) if isinstance(value, Decimal | float) else value
            for value in values
        ]

    return get_column_values


def test_two_prices_yield_linear_demand_curve_and_grid_above_best_price(answer):
    assert answer("demand_curves", "two_prices", "demand_slope") == [-0.5]
    assert answer("demand_curves", "two_prices", "demand_intercept") == [15]
    assert answer("demand_curves", "two_prices", "price_step") == [0.11]
    assert answer("candidate_price_grid", "two_prices", "candidate_price") == [
        12.21,
        12.43,
        12.65,
        12.76,
        12.98,
    ]


@pytest.mark.parametrize(
    ("report", "column", "with_curve", "without_curve"),
    [
        ("revenue_opportunities", "current_revenue_60d", 6240, 6000),
        ("revenue_opportunities", "current_profit_60d", 2454, 2100),
        ("revenue_opportunities", "pricing_evidence_score", 64, 40),
        ("revenue_opportunities", "pricing_evidence_label", "Medium", "Low"),
        ("revenue_opportunities", "best_revenue_price", 12.98, None),
        ("revenue_opportunities", "revenue_opportunity_60d", 387.588, 750),
        ("profit_opportunities", "current_profit_60d", 2334, 1980),
        ("profit_opportunities", "profit_opportunity_60d", 626.4498, 262.5),
        ("profit_opportunities_net_margin", "profit_opportunity_60d", 626.4498, 247.5),
        ("workspace_summary", "current_price", 12, 10),
        ("workspace_summary", "revenue_opportunity", 387.588, 0),
        ("workspace_summary", "profit_opportunity", 700.92, 0),
        ("ad_signals", "signal_type", "underinvested", "underinvested"),
        ("ad_opportunities", "additional_ads_spend_60d", 379.2, 360),
        ("ad_opportunities", "ads_revenue_opportunity_60d", 948, 900),
    ],
)
def test_metrics_with_and_without_demand_curve(
    answer, report, column, with_curve, without_curve
):
    assert answer(report, "two_prices", column) == [with_curve]
    assert answer(report, "one_price", column) == [without_curve]


def test_cancelled_lines_count_only_in_gross_metrics(answer):
    assert answer("valid_orders", "statuses", "order_status") == [None]
    assert answer("daily_sales_ads_fact", "statuses", "units_sold") == [3]
    assert answer("orders_with_ads", "statuses", "quantity") == [1, 1, 1]


def test_future_dated_line_is_excluded_but_anchors_window_to_today(answer):
    assert answer("window_orders", "edges", "order_date") == [date_ago(59)]


def test_dormant_seller_window_ends_on_last_order_date(answer):
    assert answer("window_orders", "dormant", "order_date") == [
        date_ago(259),
        date_ago(200),
    ]


def test_missing_cost_yields_null_profit_except_in_unfiltered_reports(answer):
    assert answer("order_economics", "no_fulfilment_fee", "amazon_fee") == [1.5]
    assert answer("order_economics", "no_fulfilment_fee", "profit_before_ads") == [None]
    assert answer("orders_with_ads", "no_fulfilment_fee", "row_profit") == [5.5]


def test_dashboard_projects_over_60_days_and_workspace_over_selling_days(answer):
    assert answer(
        "revenue_opportunities", "half_the_days", "revenue_opportunity_60d"
    ) == [3507.588]
    assert answer("workspace_summary", "half_the_days", "revenue_opportunity") == [
        193.794
    ]


def test_20_units_meet_price_point_threshold_only_in_workspace(answer):
    assert answer("sku_price_points", "twenty_units", "is_effective_price_point") == [
        False
    ]
    assert answer("workspace_summary", "twenty_units", "modeling_price_points") == [1]


def test_profit_opportunity_equals_unmodeled_loss_and_is_zero_for_unknown_profit(
    answer,
):
    assert answer("workspace_summary", "loss", "profit_opportunity") == [50]
    assert answer("workspace_summary", "twenty_units", "profit_opportunity") == [0]


def test_best_profit_price_uses_tie_breakers_when_costs_are_missing(answer):
    assert set(answer("candidate_price_grid", "no_costs", "direction")) == {"down"}
    assert answer("profit_opportunities", "no_costs", "best_profit_price") == [9.13]
    assert answer("workspace_summary", "no_costs", "best_profit_price") == [12.21]


def test_very_high_activity_skus_are_excluded_from_activity_counts(answer):
    assert answer("marketplace_summary", "five_prices", "qualified_skus") == [1]
    for label in ("very_low", "low", "medium", "high"):
        assert answer(
            "marketplace_summary", "five_prices", f"{label}_activity_skus"
        ) == [0]


def test_zero_price_line_counts_as_sale_but_not_as_price_point(answer):
    assert answer("sku_sales_metrics", "giveaway", "units_sold") == [1]
    assert answer("sku_price_points", "giveaway", "price") == []


def test_ad_spend_is_allocated_by_revenue_and_unallocated_on_days_without_sales(answer):
    assert answer(
        "allocate_ads", "shared_day", "ads_spend_allocated", order="price"
    ) == [3, 7]
    assert answer("daily_sales_ads_fact", "shared_day", "ads_spend") == [5, 10]


def test_ad_spend_is_assigned_to_null_price_line_or_first_highest_priced_line(answer):
    assert answer("orders_with_ads", "unpriced_lead", "ads_spend", order="id") == [
        None,
        1,
        None,
    ]
    assert answer("orders_with_ads", "equal_leads", "ads_spend", order="id") == [
        None,
        1,
        None,
    ]


def test_grid_price_may_duplicate_observed_price(answer):
    assert answer("price_candidates", "cheap", "candidate_price") == [1, 1.2, 1.2, 1.3]


def test_null_and_empty_connection_ids_merge_into_one_daily_row(answer):
    assert answer(
        "daily_sales_ads_fact", "blank_connection", "seller_connection_id"
    ) == [""]


def test_confidence_threshold_is_inclusive(answer):
    assert answer("sku_price_points", "half_confident", "confidence_per_price") == [0.5]
    assert answer("sku_price_points", "half_confident", "is_modeling_price_point") == [
        True
    ]


@pytest.mark.parametrize(
    ("seller", "units"),
    [
        ("29_days", []),
        ("39_units", []),
        ("40_units", [40]),
        ("outweighed_by_returns", []),
    ],
)
def test_product_and_storefront_must_both_qualify(answer, seller, units):
    assert answer("revenue_opportunities", seller, "units_sold") == units


@pytest.mark.parametrize("seller", AD_THRESHOLD_CASES)
def test_ad_signals_at_threshold_boundaries(answer, seller):
    assert answer("ad_signals", seller, "signal_type") == [
        AD_THRESHOLD_CASES[seller][2]
    ]
