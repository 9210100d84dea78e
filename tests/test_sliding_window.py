"""Tests that the incremental sliding window and the recommendation history built on it match a full rebuild."""

from pathlib import Path

import pytest

from priceloom import Policy, Tables
from priceloom.jobs.advice_history import RecommendationHistory
from priceloom.jobs.sliding_window import SlidingWindow
from priceloom.queries.context import TODAY, read
from priceloom.queries.daily import price_advice_history
from priceloom.storage.tables import StoredTable
from tests.builders import (
    make_ad_report,
    append_parquet_file,
    date_ago,
    timestamp_ago,
    make_daily_order_lines,
    make_order_line,
    collect_rows,
    write_tables,
)


def advance_window(spark, path, data_dir, days_ago):
    window = SlidingWindow(spark, str(path))
    inputs = Tables.in_folder(spark, data_dir)
    window.advance(inputs, date_ago(days_ago))
    return window.analytics(inputs)


def test_advance_needs_only_new_day_and_reads_only_expired_partition(
    spark, tmp_path, monkeypatch
):
    history = make_daily_order_lines(range(1, 200), asin="A")
    history += [
        make_order_line(order_date=date_ago(60), price=99),
        make_order_line(order_date=date_ago(60), asin="Z"),
    ]
    ads = [
        make_ad_report(report_date=date_ago(days), ads_spend=1) for days in range(200)
    ]
    advance_window(
        spark,
        tmp_path / "window",
        write_tables(tmp_path / "old", order_lines=history, ad_reports=ads),
        1,
    )
    partitions_read = []
    original_read = StoredTable.read

    def spy_read(self, partitions=None):
        if Path(self.path).name == "sales":
            partitions_read.extend(partitions)
        return original_read(self, partitions)

    monkeypatch.setattr(StoredTable, "read", spy_read)
    new_day_dir = write_tables(
        tmp_path / "new", order_lines=[make_order_line(quantity=3)], ad_reports=ads
    )
    (row,) = (
        advance_window(spark, tmp_path / "window", new_day_dir, 0)
        .price_insights()
        .collect()
    )
    assert partitions_read == [str(date_ago(60))]
    assert (row.price, row.asin, row.days_seen, row.units, row.ads_spend) == (
        10,
        "A",
        60,
        62,
        60.0,
    )

    with pytest.raises(ValueError, match="cannot move back"):
        advance_window(spark, tmp_path / "window", new_day_dir, 1)
    with pytest.raises(ValueError, match="has 60 days"):
        SlidingWindow(spark, f"{tmp_path}/window", Policy(window_days=30))


def test_recommendation_stays_valid_during_sales_pause_until_withdrawn(spark, tmp_path):
    # Daily sales are 10 units at price 10, then 9 units at price 12, which reaches the 21-unit threshold on day three.
    # After a pause in sales, an order for another product advances the window past all sales at price 10.
    lines = make_daily_order_lines(
        range(71, 101), quantity=10
    ) + make_daily_order_lines(range(41, 71), price=12, quantity=9)
    data_dir = write_tables(
        tmp_path / "in",
        order_lines=[*lines, make_order_line(sku="BOWL", order_date=date_ago(3))],
    )
    (record,) = collect_rows(price_advice_history(spark, data_dir))
    assert (
        record["valid_from"],
        record["valid_to"],
        str(record["best_revenue_price"]),
    ) == (date_ago(68), date_ago(4), "12.98")
    assert (record["demand_slope"], record["next_price"], record["outcome"]) == (
        -0.5,
        None,
        "withdrawn",
    )


def test_late_arriving_lines_change_recommendation_from_next_day(spark, tmp_path):
    lines = make_daily_order_lines(range(31, 59), quantity=10) + make_daily_order_lines(
        range(1, 31), price=12, quantity=9
    )
    data_dir = write_tables(tmp_path / "in", order_lines=lines)
    RecommendationHistory(spark, f"{tmp_path}/advice_history").extend(
        read(spark, data_dir, "order_lines"), date_ago(1)
    )
    append_parquet_file(
        data_dir,
        "order_lines",
        make_daily_order_lines(
            range(31, 59), quantity=10, imported_at=timestamp_ago(0)
        ),
    )
    first, second = collect_rows(
        price_advice_history(spark, data_dir, str(tmp_path)).orderBy("valid_from")
    )
    assert (first["valid_to"], first["outcome"], second["valid_from"]) == (
        date_ago(1),
        "replaced",
        TODAY,
    )
    assert (
        first["next_price"]
        == second["best_revenue_price"]
        < 10
        < first["best_revenue_price"]
    )
