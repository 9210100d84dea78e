"""Tests for the order ledger: deduplication, load logging, and serving windows without scanning the history."""

import pytest

from priceloom import Policy, Store, Tables
from priceloom.jobs.order_ledger import OrderLedger
from priceloom.queries import planning
from priceloom.queries.context import TODAY, analytics, read
from priceloom.sources.schemas import EXPERIMENTS
from tests.builders import (
    date_ago,
    timestamp_ago,
    make_product_cost,
    make_daily_order_lines,
    make_experiment,
    collect_by_key,
    make_order_line,
    collect_rows,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.plans import count_rows_on_disk


def make_daily_imports(days_ago: range, **overrides) -> list[dict]:
    return [
        make_order_line(
            order_date=date_ago(days), imported_at=timestamp_ago(days), **overrides
        )
        for days in days_ago
    ]


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that loads a batch of order lines into the same ledger, simulating a new run per call."""

    def load_batch(lines, today=TODAY, **options):
        input_dir = write_tables(
            tmp_path / f"in{len(list(tmp_path.iterdir()))}", order_lines=lines
        )
        ledger = OrderLedger(spark, f"{tmp_path}/store/orders", **options)
        ledger.load(read(spark, input_dir, "order_lines"), today)
        return ledger

    return load_batch


def count_lines_in_scanned_files(spark, df):
    """Return a DataFrame of all order lines in the ledger files that ``df`` scans."""
    return spark.read.parquet(*(file for file in df.inputFiles() if "/lines/" in file))


def test_load_log_matches_expected_values(load):
    lines = [
        make_order_line(order_date=date_ago(100), order_status="Cancelled"),
        make_order_line(
            order_date=date_ago(100), imported_at=timestamp_ago(3, hour=0), quantity=2
        ),
        make_order_line(
            order_date=date_ago(70), imported_at=timestamp_ago(3, hour=23), price=7
        ),
        make_order_line(order_date=date_ago(30), imported_at=timestamp_ago(2), price=1),
        make_order_line(order_date=date_ago(95), imported_at=timestamp_ago(2)),
        make_order_line(order_date=date_ago(-365), imported_at=timestamp_ago(1)),
        make_order_line(user_id=None, imported_at=timestamp_ago(1)),
    ]
    log_df = load(lines).log().orderBy("user_id", "load_date").drop("marketplace")
    assert [tuple(row.values()) for row in collect_rows(log_df)] == [
        (date_ago(1), None, 1, 1, None, 0, 0, 0, 0),
        (None, "seller", 1, 1, None, 0, 0, 0, 0),
        (date_ago(3), "seller", 2, 3, date_ago(70), 2, 27, 2, 0),
        (date_ago(2), "seller", 2, 5, date_ago(30), 2, 8, 1, 1),
        (date_ago(1), "seller", 1, 6, TODAY, 1, 1, 0, 1),
    ]


def test_incremental_load_archives_expired_lines_of_active_and_reactivated_sellers(
    spark, load, tmp_path
):
    history = [
        row for sku in "ABC" for row in make_daily_imports(range(2, 200), sku=sku)
    ]
    load(history + make_daily_imports(range(40, 70), user_id="dormant"), date_ago(2))
    initial_row_count = count_rows_on_disk(tmp_path / "store/orders/lines")
    ledger = load(
        [row for sku in "ABC" for row in make_daily_imports(range(1, 2), sku=sku)],
        date_ago(1),
    )
    assert (
        count_rows_on_disk(tmp_path / "store/orders/lines") - initial_row_count == 3 + 4
    )
    assert (
        count_lines_in_scanned_files(spark, ledger.open_lines()).count() == 3 * 60 + 30
    )

    ledger = load(make_daily_imports(range(1), user_id="dormant"))
    assert (
        count_lines_in_scanned_files(spark, ledger.open_lines()).count() == 3 * 60 + 21
    )
    assert (
        ledger.lines().count()
        == ledger.lines().select("id").distinct().count()
        == 3 * 199 + 31
    )


def test_stale_lines_below_threshold_stay_in_partition_but_are_excluded_from_window(
    spark, load
):
    dormant_lines = [
        row
        for _ in range(3)
        for row in make_daily_imports(range(100, 102), user_id="dormant")
    ]
    load(dormant_lines + make_daily_imports(range(100, 102)), stale_share=0.3)
    ledger = load(make_daily_imports(range(1)), stale_share=0.3)
    empty_costs_df = spark.createDataFrame([make_product_cost()]).limit(0)
    assert (
        ledger.open_lines().count(),
        ledger.window_orders(empty_costs_df).count(),
    ) == (9, 7)


def test_late_arriving_line_is_stored_without_changing_log(load):
    first_batch = make_daily_imports(range(5, 8))
    late_lines = make_daily_imports(range(6, 7))
    next_batch = make_daily_imports(range(1))
    initial_log_df = load(first_batch).log()
    for _ in range(2):
        ledger = load(first_batch + late_lines)
    assert_same_rows(ledger.log(), initial_log_df)
    latest_entry = collect_by_key(load(next_batch).log(), "load_date")[TODAY]
    assert (
        latest_entry["loaded_lines"],
        latest_entry["ledger_lines"],
        latest_entry["window_lines"],
        latest_entry["entered_lines"],
    ) == (1, 5, 5, 1)


def test_pricing_cycle_loads_new_lines_and_computes_metrics_over_full_ledger(
    spark, load, tmp_path
):
    load(make_daily_imports(range(1, 5)), date_ago(1))
    data_dir = write_tables(
        tmp_path / "today",
        order_lines=make_daily_imports(range(1)),
        **{EXPERIMENTS: [make_experiment()]},
    )
    assert (
        planning.run_pricing_cycle(spark, data_dir, f"{tmp_path}/store").first().units
        == 5
    )


def test_windows_only_advance_and_other_date_ranges_use_full_history(
    spark, load, tmp_path
):
    lines = make_daily_order_lines(range(-2, 100), quantity=2)
    load(lines, date_ago(5))
    assert load([]).windows().first().period_end == TODAY
    with pytest.raises(ValueError, match="cannot move back"):
        load([], date_ago(1))

    store = Store(
        spark,
        f"{tmp_path}/store",
        Tables.in_folder(spark, write_tables(tmp_path / "none")),
    )
    for days_ago, window_days in ((-1, 60), (30, 60), (0, 64)):
        metrics = (
            store.analytics(date_ago(days_ago), Policy(window_days=window_days))
            .marketplace_metrics()
            .first()
        )
        assert (metrics.period_end_actual, metrics.days_with_data) == (
            date_ago(days_ago),
            window_days,
        )
