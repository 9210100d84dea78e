"""Synthetic dataset with frequent edge cases: nulls, returns, ties, duplicates and orphaned foreign keys."""

import json
from decimal import Decimal
from pathlib import Path
from random import Random

from priceloom.sources.schemas import EXPERIMENTS, ITEMS, PLANS, RECOMMENDATIONS
from tests import builders
from tests.builders import date_ago, timestamp_ago

_SELLERS = ("ann", "Ann", "", "ben", "zoë", None)
_MARKETPLACES = ("US", "JP", None)
_SKUS = ("MUG", "mug", "MUG ", "", "Maß", "😀", "Ａ'\"", None)
_CODES = (None, "", *(f"X{number}" for number in range(12)))
_STATUSES = (*["Shipped"] * 30, None, "", "Cancelled", "pending_CANCEL")
_GOALS = ("revenue", "revenue", "profit", "profit", "Profit")


def write_random_dataset(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    lines, ads, costs, products = [], [], [], []
    for seller in _SELLERS:
        for marketplace in _MARKETPLACES:
            idle_days = rng.choice([0, 0, 0, 3, 70, -5])
            for sku in _SKUS:
                product = {"user_id": seller, "marketplace": marketplace, "sku": sku}
                base_price = Decimal(
                    rng.choice(["0.10", "1.00", "10.00", "19.90", "4000.00"])
                )
                prices = [
                    base_price + base_price * step / 10
                    for step in range(rng.choice([1, 2, 2, 3, 4, 6]))
                ]
                products.append((product, prices))
                lines += _lines(rng, product, prices, idle_days)
                ads += _ads(rng, product, idle_days + rng.choice([0, 0, 9, -4]))
                costs += [
                    _generate_product_cost(rng, product, base_price)
                    for _ in range(rng.choice([0, 1, 1, 1, 2]))
                ]
    lines += [
        builders.make_order_line(user_id="early", order_date=date_ago(-3)),
        *_generate_reimported_lines(rng, lines),
    ]
    ads.append(builders.make_ad_report(user_id="early", ads_spend=1))
    edits = [
        _generate_product_cost(rng, rng.choice(products)[0], Decimal(10))
        | {"edit_id": n, "edited_at": timestamp_ago(rng.randrange(3))}
        for n in range(120)
    ]
    return builders.write_tables(
        output_dir,
        order_lines=rng.sample(lines, len(lines)),
        ad_reports=ads + rng.sample(ads, 200),
        product_costs=costs,
        cost_edits=edits + edits[:20],
        **_generate_plan_tables(
            rng, [entry for entry in products if None not in entry[0].values()]
        ),
        stock_levels=[
            row
            for product, _ in products
            for row in _generate_stock_snapshots(rng, product)
        ],
    )


def _generate_stock_snapshots(rng: Random, product: dict) -> list[dict]:
    delisted_days_ago = rng.choice([-9, -9, 2, 75])
    rows = []
    for days in rng.choice([range(0), range(-2, 140), range(5, 140), range(0, 200, 3)]):
        units = rng.choice([9, 9, 0, -1])
        values = {
            "stock_date": date_ago(days),
            "available_units": units,
            "is_listed": days > delisted_days_ago,
        }
        rows += [
            product | _inject_nulls(rng, values, 0.02)
            for _ in range(rng.choice([1, 1, 2]))
        ]
    return rows


def _inject_nulls(rng: Random, values: dict, null_rate: float) -> dict:
    return {
        name: None if rng.random() < null_rate else value
        for name, value in values.items()
    }


def _lines(
    rng: Random, product: dict, prices: list[Decimal], idle_days: int
) -> list[dict]:
    quantities = rng.choice(
        [[5], [5], [4, 5, 6], [4, 5, 6], [5, 10, 15], [1, 1, 2, 0, -1], [-1, 1], [-9]]
    )
    daily_line_counts = rng.choice([[1], [1], [1, 1, 1, 1, 2, 0], [0, 1], [0, 0, 1]])
    asins, rows = rng.sample(_CODES, 2), []
    for days in range(idle_days, idle_days + 125):
        for _ in range(rng.choice(daily_line_counts)):
            price = prices[days // 9 % len(prices)]
            values = {
                "order_date": date_ago(days),
                "price": (
                    price if rng.random() < 0.93 else rng.choice([0, -price, prices[0]])
                ),
                "quantity": rng.choice(quantities),
                "seller_connection_id": rng.choice(
                    ["link", "link", "link", "", None, "old"]
                ),
                "marketplace_id": rng.choice(["m1"] * 20 + ["m2"]),
                "currency_code": rng.choice(["EUR"] * 20 + ["USD"]),
                "asin": rng.choice(asins),
                "order_status": rng.choice(_STATUSES),
                "imported_at": timestamp_ago(
                    days - rng.choice([0] * 12 + [20]), hour=23 * (days % 2)
                ),
            }
            rows.append(
                builders.make_order_line(**product, **_inject_nulls(rng, values, 0.01))
            )
    return rows


def _generate_reimported_lines(rng: Random, lines: list[dict]) -> list[dict]:
    reimported_dates = {date_ago(days) for days in rng.sample(range(100), 3)}
    return [
        row
        | {
            "id": -row["id"] - copy_index * 10**9,
            "imported_at": timestamp_ago(-copy_index),
        }
        for row in lines
        if row["order_date"] in reimported_dates
        for copy_index in range(1 + row["order_date"].day % 2)
    ]


def _ads(rng: Random, product: dict, idle_days: int) -> list[dict]:
    base_spend = Decimal(rng.choice(["0", "0.10", "0.50", "4", "90"]))
    roas, rows = rng.choice([0, 1, 2, 3, 5, 8]), []
    for days in rng.choices(
        range(idle_days, idle_days + 90), k=rng.choice([0, 5, 90, 90])
    ):
        spend = base_spend * rng.choice([1, 1, 1, 2, -1])
        values = {
            "report_date": date_ago(days),
            "seller_connection_id": rng.choice(["link", "link", "", None]),
            "asin": rng.choice(_CODES),
            "impressions": rng.choice([0, 32, 160]),
            "clicks": rng.randrange(3),
            "ads_units": rng.randrange(2),
            "ads_spend": spend,
            "ads_sales_revenue": spend * roas,
        }
        rows.append(product | _inject_nulls(rng, values, 0.01))
    return rows


def _generate_product_cost(rng: Random, product: dict, price: Decimal) -> dict:
    values = {
        "cogs": price * rng.choice([0, 3, 3, 12]) / 10,
        "fba_fee": rng.choice(["0", "0.01", "1.50"]),
        "amazon_fee_percent": rng.choice(["0", "15", "15.45"]),
    }
    return product | _inject_nulls(rng, values, 0.1)


def _generate_plan_tables(
    rng: Random, products: list[tuple[dict, list[Decimal]]]
) -> dict[str, list[dict]]:
    """Generate plan tables and requests from a small pool of IDs, some of which match no stored row."""

    def random_status() -> str:
        return rng.choice(["active", "active", "active", "Active", "paused"])

    def random_foreign_keys() -> dict:
        ids = {
            "plan_id": f"p{rng.randrange(10)}",
            "plan_item_id": f"i{rng.randrange(140)}",
            "recommendation_id": rng.randrange(330),
        }
        return _inject_nulls(rng, ids, 0.2)

    recommendations, experiments = [], []
    for i in range(300):
        product, prices = rng.choice(products)
        start_days_ago = rng.randrange(-5, 100, 5)
        price_columns = (
            "current_price",
            "recommended_price",
            "min_allowed_price",
            "max_allowed_price",
        )
        amounts = {name: rng.choice(prices) for name in price_columns} | {
            "expected_revenue_60d": 500
        }
        recommendations.append(
            builders.make_recommendation(
                id=i,
                created_at=timestamp_ago(start_days_ago, rng.choice([0, 23])),
                **product,
                **random_foreign_keys(),
            )
            | _inject_nulls(rng, amounts, 0.1)
            | {"status": rng.choice(["accepted", "accepted", "new", "dismissed"])}
        )
        experiments.append(
            builders.make_experiment(
                id=i,
                tested_price=rng.choice(prices),
                **product,
                **random_foreign_keys(),
            )
            | {
                "started_at": timestamp_ago(start_days_ago, rng.choice([0, 23])),
                "status": rng.choice(["running", "completed"]),
            }
            | {
                "ended_at": rng.choice(
                    [
                        None,
                        *(
                            timestamp_ago(start_days_ago - days, 1)
                            for days in (-2, 0, 1, 5, 10, 10)
                        ),
                    ]
                )
            }
        )
    items = [
        builders.item(
            id=f"i{i}", plan_id=f"p{rng.randrange(10)}", **rng.choice(products)[0]
        )
        | {"status": random_status(), "goal": rng.choice(_GOALS)}
        | {
            f"{bound}_price_delta_percent": rng.choice([0, 7.5, 15, 120])
            for bound in ("min", "max")
        }
        for i in range(120)
    ]
    return {
        PLANS: [
            builders.plan(id=f"p{i}", user_id=f"u{i}", status=random_status())
            for i in range(8)
        ],
        ITEMS: items,
        RECOMMENDATIONS: recommendations,
        EXPERIMENTS: experiments,
        "plan_inserts": [_generate_insert_request(rng) for _ in range(1200)],
        "plan_deletions": [
            {"deletion_id": i, "requested_at": timestamp_ago(0)}
            | random_foreign_keys()
            | {"plan_id": plan_id}
            for i, plan_id in enumerate(["p1", "p1", "p9", *[None] * 40])
        ],
    }


def _generate_insert_request(rng: Random) -> dict:
    table = rng.choice(
        [PLANS, ITEMS, ITEMS, RECOMMENDATIONS, EXPERIMENTS] * 8 + [PLANS.upper(), None]
    )
    payload = {
        "id": (
            f"p{rng.randrange(70)}" if table == PLANS else f"i{rng.randrange(100, 260)}"
        ),
        "user_id": f"u{rng.randrange(70)}",
        "plan_id": f"p{rng.randrange(80)}",
        "plan_item_id": f"i{rng.randrange(300)}",
        "recommendation_id": f"{rng.randrange(400):04d}",
        "marketplace": "US",
        "sku": rng.choice(["MUG", "Maß"]),
        "status": rng.choice(["active", "active", "active", "Active"]),
        "created_at": "2026-02-28T23:59:59Z",
        "discount_contaminated": "true",
        "units": "-3",
        **dict.fromkeys(("goal", "default_goal", "algorithm_mode"), "revenue"),
        **dict.fromkeys(
            ("min_price_delta_percent", "max_price_delta_percent", "tested_price"),
            "12.345",
        ),
        "validity_score": "0.5",
    }
    # The malformed and boundary values below are synthetic test data.
    edge_case_values = [
        "",
        " 1",
        "1\n",
        "1e2",
        "+1",
        ".5",
        "1.",
        "٣",
        "TRUE",
        "99999999.995",
        "99999999.994",
        "2147483648",
    ]
    edge_case_values += [
        "2026-02-30T00:00:00Z",
        "2026-02-01T24:00:00Z",
        "2026-02-01 00:00:00",
        None,
        None,
        None,
    ]
    for name in list(payload):
        if rng.random() < 0.02:
            payload[name] = rng.choice(edge_case_values)
        elif rng.random() < 0.02:
            del payload[name]
    text = json.dumps(payload)
    malformed_payloads = [
        None,
        "",
        "[]",
        "null",
        text[:-1],
        text + " x",
        f"{text},{text}",
        f"[{text}]",
        text.replace('"', "'"),
    ]
    return builders.make_insert_request(
        table, rng.choice(malformed_payloads) if rng.random() < 0.06 else text
    )
