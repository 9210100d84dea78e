"""Tests for shared SQL expressions and DataFrame helpers against exact arithmetic and naive implementations."""

from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

import pytest

from priceloom.functions import curves
from priceloom.functions.formulas import day, rounded_quotient, utc_date
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import date_range_join
from priceloom.functions.prefixes import aggregate_period_halves
from priceloom.functions.ranking import (
    top_n_per_group,
    with_running_totals,
    with_surrogate_ids,
)
from priceloom.functions.sieves import coalesce_ranges, build_date_range_filter
from priceloom.queries.context import TODAY
from tests.comparison import assert_same_rows
from tests.plans import explain_plan, settings


def round_half_away_from_zero(value: Fraction) -> int:
    return floor(abs(value) + Fraction(1, 2)) * (1 if value >= 0 else -1)


def make_skewed_df(spark):
    """Return a DataFrame with more than half of its rows in one group and many tied scores."""
    return spark.range(3000).selectExpr(
        "id", "greatest(0, id % 50 - 30) AS team", "pmod(hash(id), 7) - 2 AS score"
    )


def test_rounded_quotient_avoids_double_rounding(spark):
    pairs = [
        ("1", "32"),
        ("-1", "32"),
        ("1", "-32"),
        ("2", "3"),
        ("49999999999.999999", "1000000000000000"),
    ]
    pairs.append(("100000000000000000", "0.03"))
    pairs = [
        (Decimal(numerator), Decimal(denominator)) for numerator, denominator in pairs
    ]
    df = spark.createDataFrame(
        [*pairs, (Decimal(1), Decimal(0))], "a decimal(28,6), b decimal(24,2)"
    )
    actual = [
        quotient
        for (quotient,) in df.selectExpr(rounded_quotient("a", "b", places=4)).collect()
    ]
    assert actual == [
        *(
            Decimal(round_half_away_from_zero(Fraction(a) / Fraction(b) * 10_000))
            / 10_000
            for a, b in pairs
        ),
        None,
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2026-06-30 00:00:00",
        "2026-06-30 23:59:59.999999",
    ]
    dates = (
        spark.range(1)
        .selectExpr(
            *(utc_date(f"TIMESTAMP '{timestamp}Z'") for timestamp in timestamps)
        )
        .first()
    )
    assert [date.isoformat() for date in dates] == [
        timestamp[:10] for timestamp in timestamps
    ]


def test_price_grid_matches_exact_arithmetic(spark):
    rng, cases = Random(0), []
    for _ in range(1500):
        cents = sorted(rng.sample(range(1, rng.choice([8, 300, 3000, 10**10])), 3))
        prices = [Decimal(value) / 100 for value in cents]
        cases.append(([(price,) for price in prices], rng.choice(prices)))
    products_df = spark.createDataFrame(
        cases, "points array<struct<price: decimal(10,2)>>, best decimal(10,2)"
    )

    for row in curves.with_price_grid(
        curves.fit_linear_models(products_df), "best"
    ).collect():
        low = Fraction(row.points[0].price)
        high = Fraction(row.points[-1].price)
        start, end = {high: (high, high * 11 / 10), low: (low * 9 / 10, low)}.get(
            Fraction(row.best), (low, high)
        )
        step = max(Fraction(1, 10), (low + high) / 200)
        grid_points = (start + (end - start) * index / 8 for index in range(1, 8))
        cents = {
            round_half_away_from_zero(
                round_half_away_from_zero(point / step) * step * 100
            )
            for point in grid_points
        } - {0}
        assert [price * 100 for price in row.grid] == sorted(cents)


def test_running_totals_match_window_function(spark):
    df = make_skewed_df(spark)
    expected_df = derive_columns(
        df,
        running_points="sum(score) OVER (PARTITION BY team ORDER BY score DESC, id)",
        total_points="sum(score) OVER (PARTITION BY team)",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual_df = with_running_totals(df, ["team"], ["-score", "id"], points="score")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_top_n_per_group_matches_window_function(spark):
    df = make_skewed_df(spark)
    ranked_df = derive_columns(
        df,
        place="row_number() OVER (PARTITION BY team ORDER BY score DESC, id)",
        total="sum(score) OVER (PARTITION BY team)",
    )
    actual_df = top_n_per_group(
        df, ["team"], "score DESC, id", limit=2, measure="score", shard_by="id"
    )
    assert_same_rows(actual_df, ranked_df.where("place <= 2"))


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    df = with_surrogate_ids(spark.range(20_000).toDF("name"), ["name"], after=2**40)
    assert df.where(f"id > {2**40}").select("id").distinct().count() == 20_000
    assert_same_rows(
        with_surrogate_ids(df.drop("id").repartition(7), ["name"], after=2**40), df
    )


def random_date_expr(seed: int) -> str:
    """Return a SQL expression that maps each id to a pseudorandom date, weeks to centuries from today."""
    max_offset_days = (
        f"element_at(array(40, 400, 9000, 600000), pmod(hash(id, {seed}, 0), 4) + 1)"
    )
    return f"date_add({day(TODAY)}, hash(id, {seed}) % {max_offset_days})"


def test_date_range_join_matches_naive_join_for_extreme_dates(spark):
    orders_df = spark.range(400).selectExpr(
        "id AS row", "id % 2 AS key", f"{random_date_expr(1)} AS order_date"
    )
    periods_df = spark.range(200).selectExpr(
        "id AS period",
        "id % 3 AS key",
        f"{random_date_expr(2)} AS first_day",
        f"{random_date_expr(3)} AS last_day",
    )
    expected_df = orders_df.join(periods_df, "key").where(
        "order_date BETWEEN first_day AND last_day"
    )
    assert_same_rows(
        date_range_join(orders_df, periods_df, ["key"], TODAY), expected_df
    )


def test_period_halves_match_range_join_aggregates_for_overlapping_periods(spark):
    orders_df = spark.range(900).selectExpr(
        "id % 2 AS key",
        f"{random_date_expr(1)} AS order_date",
        "hash(id) % 50 AS units",
    )
    daily_df = aggregate_by(
        orders_df, ("key", "order_date"), units="sum(units)", least="min(units)"
    )
    last_day_expr = f"if(id % 5 = 0, date_add(first_day, int(id % 3)), {random_date_expr(3)}) AS last_day"
    periods_df = spark.range(3000).selectExpr(
        "id AS period",
        "id % 3 AS key",
        f"{random_date_expr(2)} AS first_day",
        last_day_expr,
    )
    periods_df = periods_df.where("first_day <= last_day")
    measures = {"units": "sum(units)", "least": "min(least)"}

    halves_df = aggregate_period_halves(daily_df, periods_df, ["key"], **measures)
    assert (
        halves_df.count()
        == periods_df.count() + periods_df.where("first_day < last_day").count()
    )
    joined_df = daily_df.join(periods_df, "key").where(
        "order_date BETWEEN first_day AND last_day"
    )
    assert_same_rows(
        aggregate_by(halves_df, ["period"], **measures).dropna(),
        aggregate_by(joined_df, ["period"], **measures),
    )
    assert joined_df.count() > 20 * halves_df.count()


def test_coalesce_ranges_preserves_widest_gaps():
    ranges = [(50, 60), (1, 9), (2, 3), (10, 12), (15, 20), (100, 100)]
    assert coalesce_ranges(ranges, most=9) == [(1, 12), (15, 20), (50, 60), (100, 100)]
    assert coalesce_ranges(ranges, most=2) == [(1, 60), (100, 100)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_date_range_filter_keeps_all_matches_with_few_false_positives(
    spark, broadcast_limit
):
    ranges_df = spark.range(500).selectExpr(
        "id AS key", f"date_sub({day(TODAY)}, int(id % 90)) AS first_day"
    )
    sales_df = spark.range(60_000).selectExpr(
        "id % 600 AS key", f"date_sub({day(TODAY)}, int(id DIV 600)) AS sold"
    )
    matching_df = (
        sales_df.join(ranges_df, "key")
        .where("sold >= first_day")
        .select(*sales_df.columns)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        filtered_df = build_date_range_filter(
            ranges_df, ["key"], "first_day", day(TODAY)
        )(sales_df, "sold")
        assert (
            matching_df.exceptAll(filtered_df).isEmpty()
            and filtered_df.count() < 1.05 * matching_df.count()
        )


def test_rounded_quotient_floating_point_fast_path_is_exact_at_and_near_ties(spark):
    operands_df = spark.range(60_000).selectExpr(
        "(id DIV 600 - 50) * 0.01 + (id % 3 - 1) * 0.000001 AS a", "id % 200 AS b"
    )
    df = operands_df.selectExpr(
        "a", "b", f"{rounded_quotient('a', 'b', places=4)} AS quotient"
    )
    assert "rint" in explain_plan(df)
    for a, b, quotient in df.collect():
        assert quotient == (
            Decimal(round_half_away_from_zero(Fraction(a) / b * 10_000)) / 10_000
            if b
            else None
        )
