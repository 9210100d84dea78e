"""Tests of history, plan and audit reports against hand-calculated values. Each synthetic seller is one case."""

from decimal import Decimal
from functools import cache

import pytest

from priceloom import Analytics, Policy, Tables
from priceloom.queries.catalog import QUERIES
from priceloom.queries.context import TODAY
from priceloom.sources.schemas import EXPERIMENTS, ITEMS, PLANS, RECOMMENDATIONS
from tests import builders
from tests.builders import (
    make_ad_report,
    date_ago,
    timestamp_ago,
    make_product_cost,
    make_daily_order_lines,
    make_cost_edit,
    make_experiment,
    item,
    make_order_line,
    plan,
    make_recommendation,
    collect_rows,
)


def of(seller, *rows):
    return [row | {"user_id": seller} for row in rows]


def make_price_increase_lines(shift=0, days=30):
    """Return order lines for 10 units a day at price 10, followed by 9 units a day at price 12."""
    high_price_lines = make_daily_order_lines(
        range(shift, shift + days), price=12, quantity=9
    )
    return high_price_lines + make_daily_order_lines(
        range(shift + days, shift + 2 * days), quantity=10
    )


def ad_driven_line(days_ago):
    price_increase = days_ago % 2
    ad_uplift = days_ago % 3
    return make_order_line(
        order_date=date_ago(days_ago),
        price=10 + price_increase,
        quantity=10 - 2 * price_increase + ad_uplift,
    )


def make_import_batch(size, order_days_ago, import_days_ago):
    return [
        make_order_line(
            order_date=date_ago(order_days_ago),
            imported_at=timestamp_ago(import_days_ago),
        )
        for _ in range(size)
    ]


TABLES = {
    "order_lines": [
        *make_price_increase_lines(),
        *of("half_the_days", *make_price_increase_lines(days=15)),
        *of(
            "early_ad",
            make_order_line(price=150),
            make_order_line(price=50, order_status="Cancelled"),
            make_order_line(order_date=date_ago(59)),
        ),
        *of(
            "mixed_day",
            make_order_line(),
            make_order_line(price=10.01, quantity=3, order_status="Cancelled"),
            make_order_line(price=None, quantity=2),
        ),
        *of(
            "uneven",
            make_order_line(),
            make_order_line(),
            make_order_line(order_date=date_ago(1), quantity=10),
            make_order_line(price=0),
            make_order_line(price=12),
        ),
        *of(
            "tied",
            make_order_line(quantity=6),
            make_order_line(price=12, quantity=5),
            make_order_line(price=20),
        ),
        *of("equal_prices", make_order_line(), make_order_line(price=10.05)),
        *of(
            "typo",
            make_order_line(quantity=3),
            make_order_line(sku="BOWL", quantity=3),
            make_order_line(sku="PLATE", quantity=4),
        ),
        *of(
            "last_month",
            *make_price_increase_lines(shift=30),
            make_order_line(price=14, quantity=8),
        ),
        *of("ad_driven", *map(ad_driven_line, range(30))),
        *of(
            "untidy",
            *make_daily_order_lines(range(61)),
            make_order_line(sku="BOWL", seller_connection_id=""),
            make_order_line(price=None),
        ),
        *of(
            "untidy",
            make_order_line(order_date=None),
            make_order_line(order_date=None, order_status="CANCELED"),
        ),
        *of(
            "twice",
            *make_import_batch(5, 9, 8),
            *make_import_batch(5, 9, 1),
            *make_import_batch(4, 5, 4),
            *make_import_batch(4, 5, 3),
        ),
        *of(
            "bridged",
            make_order_line(order_date=date_ago(120)),
            make_order_line(order_date=date_ago(119), quantity=4),
            make_order_line(price=12, quantity=6),
        ),
    ],
    "ad_reports": [
        *(
            make_ad_report(
                report_date=date_ago(days), ads_spend=2, ads_sales_revenue=12
            )
            for days in range(60)
        ),
        *of("early_ad", make_ad_report(report_date=date_ago(-1), ads_spend=0.01)),
        *of("mixed_day", make_ad_report(ads_spend=1, clicks=1, impressions=3)),
        *of(
            "ad_driven",
            *(
                make_ad_report(report_date=date_ago(days), ads_spend=days % 3 * 4)
                for days in range(30)
            ),
        ),
        *of(
            "untidy",
            make_ad_report(ads_spend=1),
            make_ad_report(ads_spend=1),
            make_ad_report(sku=None, ads_spend=3, report_date=date_ago(-70)),
        ),
        *of(
            "untidy",
            make_ad_report(sku="CUP", ads_spend=4),
            make_ad_report(report_date=date_ago(60), ads_spend=5),
        ),
        *of(
            "bridged",
            make_ad_report(report_date=date_ago(60), ads_spend=5),
            make_ad_report(report_date=date_ago(59), ads_spend=2),
        ),
    ],
    "product_costs": [
        *(
            make_product_cost(user_id=seller)
            for seller in ("seller", "tied", "bridged")
        ),
        *of(
            "typo",
            make_product_cost(sku="mug "),
            make_product_cost(sku="BOWL", fba_fee=None),
            make_product_cost(sku="PLATE"),
        ),
    ],
    "cost_edits": [
        make_cost_edit(cogs=9, edited_at=timestamp_ago(3)),
        make_cost_edit(cogs=5),
        make_cost_edit(cogs=4),
    ],
    PLANS: [plan()],
    ITEMS: [
        item(max_price_delta_percent=5.42),
        item(id="other", user_id="equal_prices"),
    ],
    EXPERIMENTS: [
        make_experiment(
            id=1,
            tested_price=12,
            started_at=timestamp_ago(32),
            ended_at=timestamp_ago(27),
        ),
        make_experiment(id=2, tested_price=12, started_at=timestamp_ago(27)),
        make_experiment(
            id=3,
            tested_price=12,
            started_at=timestamp_ago(28),
            ended_at=timestamp_ago(26),
        ),
    ],
    RECOMMENDATIONS: [
        make_recommendation(
            id=1,
            recommended_price=12,
            expected_revenue_60d=6000,
            created_at=timestamp_ago(60),
        ),
        make_recommendation(
            id=2,
            recommended_price=11,
            expected_revenue_60d=6000,
            created_at=timestamp_ago(59),
        ),
        make_recommendation(
            id=3,
            status="accepted",
            min_allowed_price=10,
            max_allowed_price=12,
            created_at=timestamp_ago(70),
        ),
        make_recommendation(
            id=4,
            status="accepted",
            max_allowed_price=11.99,
            created_at=timestamp_ago(2),
        ),
    ],
}

# Each case is (report name, seller, columns, expected rows sorted by the first column).
CASES = [
    (
        "sku_ad_contribution",
        "seller",
        "contribution_after_ads tacos acos",
        [(6120, 0.0192, 0.1667)],
    ),
    ("sku_ad_contribution", "early_ad", "revenue tacos acos", [(200, 0.0001, None)]),
    (
        "daily_sku_performance",
        "mixed_day",
        "units_sold avg_price total_profit ctr",
        [(6, 10.01, 40.03, 0.3333)],
    ),
    (
        "lifetime_price_points",
        "uneven",
        "price avg_daily_units price_performance",
        [(10, 6, -0.299), (12, 1, None)],
    ),
    (
        "price_ranks",
        "tied",
        "price revenue_rank profit_rank",
        [(10, 1, 2), (12, 2, 1), (20, 3, 3)],
    ),
    ("price_ranks", "seller", "price modeling_revenue_rank", [(10, 2), (12, 1)]),
    (
        "price_change_impact",
        "seller",
        "price units_per_day elasticity",
        [(10, 10, None), (12, 9, -0.5)],
    ),
    ("price_change_impact", "equal_prices", "price units", [(10.05, 2)]),
    (
        "cost_edit_impact",
        "seller",
        "profit_before profit_after price_moves",
        [(2334, 1764, False)],
    ),
    (
        "missing_cost_worklist",
        "typo",
        "priority sku missing revenue_share similar_sku",
        [
            (1, "BOWL", "fba_fee", 0.3, None),
            (2, "MUG", "cogs,fba_fee,amazon_fee_percent", 0.3, "mug "),
        ],
    ),
    (
        "opportunity_breakdown",
        "half_the_days",
        "availability_effect price_effect",
        [(3120, 387.588)],
    ),
    (
        "break_even_prices",
        "seller",
        "break_even_price break_even_price_with_ads",
        [(5.882353, 6.130031)],
    ),
    (
        "best_price_agreement",
        "seller",
        "goal workspace_price price_gap",
        [("profit", 12.98, 0), ("revenue", 12.98, 0)],
    ),
    (
        "price_guardrails",
        "equal_prices",
        "min_allowed_price max_allowed_price",
        [(9.05, 11.56)],
    ),
    (
        "price_recommendations",
        "seller",
        "max_allowed_price recommended_price",
        [(12.65, 12.65)],
    ),
    (
        "price_recommendations",
        "seller",
        "algorithm_mode expected_revenue_uplift",
        [("model_based", 344.325)],
    ),
    (
        "price_recommendations",
        "equal_prices",
        "algorithm_mode recommended_price",
        [("hold", None)],
    ),
    (
        "experiment_results",
        "seller",
        "experiment_id days units profit discount_contaminated validity_score",
        [
            (1, 5, 48, 188.6, True, 0.375),
            (2, 28, 252, 1254.4, False, 1),
            (3, 2, 18, 89.6, False, 1),
        ],
    ),
    (
        "experiment_uplift",
        "seller",
        "experiment_id units_uplift revenue_uplift profit_uplift overlapping",
        [(1, -2, 16, 23.6, 1), (2, -26, 208, 306.8, 1), (3, -1, 8, 11.8, 2)],
    ),
    (
        "recommendation_outcomes",
        "seller",
        "recommendation_id days_observed adopted_on units_at_price revenue_error",
        [(1, 60, date_ago(29), 270, 240), (2, 59, None, 0, None)],
    ),
    (
        "guardrail_breaches",
        "seller",
        "order_date recommendation_id revenue_gap",
        [(date_ago(1), 4, 0.09), (TODAY, 4, 0.09)],
    ),
    (
        "demand_curve_backtest",
        "last_month",
        "demand_slope test_days model_error flat_error",
        [(-0.5, 1, 0, 1.5)],
    ),
    (
        "ad_adjusted_demand",
        "ad_driven",
        "intercept price_effect spend_effect r_squared",
        [(30, -2, 0.25, 1)],
    ),
    ("profit_bridge", "bridged", "profit_before profit_now", [(9, 29.2)]),
    (
        "profit_bridge",
        "bridged",
        "price_effect volume_effect ads_effect",
        [(10.2, 7, 3)],
    ),
    ("input_grain_audit", "untidy", "rule found", [("connections", 2)]),
    (
        "revenue_reconciliation",
        "untidy",
        "bucket revenue",
        [
            ("cancelled", 10),
            ("incomplete", 0),
            ("on_dashboard", 600),
            ("outside_window", 10),
            ("unplaced", 10),
            ("unqualified", 10),
        ],
    ),
    (
        "ad_spend_reconciliation",
        "untidy",
        "bucket ads_spend repeated_spend",
        [
            ("allocated", 2, 1),
            ("no_sales", 4, 0),
            ("outside_window", 5, 0),
            ("unplaced", 3, 0),
        ],
    ),
    (
        "window_anchor_audit",
        "untidy",
        "fact_end ads_end spread_days shared_days",
        [(TODAY, date_ago(-70), 70, 0)],
    ),
    (
        "repeated_import_audit",
        "twice",
        "order_date first_imported_at overstated_revenue",
        [(date_ago(9), timestamp_ago(8), 50)],
    ),
    (
        "import_delay_audit",
        "twice",
        "line_count late_lines late_revenue p99_delay_days",
        [(18, 5, 50, 8)],
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("reports"), **TABLES)


@pytest.fixture(scope="module")
def figures(spark, data_dir):
    """Return a function that selects columns from a report, optionally filtered to one seller."""
    run_report = cache(
        lambda report_name: collect_rows(QUERIES[report_name](spark, data_dir))
    )

    def normalize_value(value):
        return round(float(value), 6) if isinstance(value, Decimal | float) else value

    def select_rows(report_name, columns, seller=None):
        matching_rows = (
            row for row in run_report(report_name) if seller in (None, row["user_id"])
        )
        return sorted(
            (
                tuple(normalize_value(row[column]) for column in columns.split())
                for row in matching_rows
            ),
            key=lambda r: r[0],
        )

    return select_rows


@pytest.mark.parametrize(
    ("name", "seller", "columns", "expected"),
    CASES,
    ids=[f"{c[0]}-{c[1]}" for c in CASES],
)
def test_report_matches_expected_rows(figures, name, seller, columns, expected):
    assert figures(name, columns, seller) == expected


def test_product_qualifies_on_30th_selling_day(figures):
    daily_rows = figures(
        "rolling_product_metrics", "order_date units_60d transition", "seller"
    )
    assert [row for row in daily_rows if row[2]] == [(date_ago(30), 300, "gained")]
    assert figures("rolling_product_metrics", "order_date days_60d", "untidy")[-1] == (
        TODAY,
        60,
    )


def test_reconciliations_cover_all_rows_and_match_report_totals(figures):
    revenue_buckets = figures(
        "revenue_reconciliation", "user_id revenue bucket line_count"
    )
    assert sum(row[3] for row in revenue_buckets) == len(TABLES["order_lines"])
    dashboard_revenue = [row[:2] for row in revenue_buckets if row[2] == "on_dashboard"]
    assert dashboard_revenue == figures(
        "marketplace_summary", "user_id qualified_revenue_60d"
    )

    spend_buckets = figures("ad_spend_reconciliation", "bucket ads_spend report_rows")
    assert sum(row[2] for row in spend_buckets) == len(TABLES["ad_reports"])
    allocated_spend = sum(
        spend for (spend,) in figures("allocate_ads", "ads_spend_allocated")
    )
    assert sum(
        row[1] for row in spend_buckets if row[0] == "allocated"
    ) == pytest.approx(allocated_spend)


def test_policy_configures_window_length_and_benchmark_share(spark, data_dir):
    policy = Policy(window_days=30, benchmark_share=Decimal("0.1"))
    analytics = Analytics(Tables.in_folder(spark, data_dir), TODAY, policy)
    row = analytics.profit_opportunities().where("user_id = 'seller'").first()
    assert (
        row.current_revenue_60d,
        row.current_profit_60d,
        row.revenue_opportunity_60d,
    ) == (3240, 1344, 162)
    with pytest.raises(ValueError, match="1 to 64 days"):
        Policy(window_days=65)
