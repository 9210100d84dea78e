"""Tests that the ad ledger keeps the latest version of each day and serves trailing windows without a history scan."""

import pytest
from priceloom.jobs.ad_ledger import AdLedger
from priceloom.queries.context import read
from tests.builders import (
    make_ad_report,
    date_ago,
    make_product_cost,
    read_rows,
    write_tables,
)
from tests.comparison import assert_same_rows, run_reference_query
from tests.plans import count_rows_on_disk

WINDOW_SCHEMA = "user_id string, marketplace string, period_start date"


def daily_ads(days_ago: range, **overrides) -> list[dict]:
    return [
        make_ad_report(report_date=date_ago(days), ads_spend=1, ads_sales_revenue=6)
        | overrides
        for days in days_ago
    ]


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that loads a batch of reports into the same ledger, simulating a new run on each call.

    Its keyword arguments map each seller to the number of days since their last sale.
    """

    def load_batch(reports, **days_since_last_sale):
        data_dir = write_tables(
            tmp_path / f"in{len(list(tmp_path.iterdir()))}", ad_reports=reports
        )
        windows = [
            (seller, "US", date_ago(days + 59))
            for seller, days in days_since_last_sale.items()
        ]
        ledger = AdLedger(spark, f"{tmp_path}/ads")
        ledger.load(
            read(spark, data_dir, "ad_reports"),
            spark.createDataFrame(windows, WINDOW_SCHEMA),
        )
        return ledger

    return load_batch


def test_daily_load_writes_new_day_and_archives_one_old_day(load, tmp_path):
    load(daily_ads(range(1, 100)) * 2, seller=1)
    initial_row_count = count_rows_on_disk(tmp_path / "ads/reports")
    for _ in range(2):
        ledger = load(daily_ads(range(14)) * 2, seller=0)
    assert count_rows_on_disk(tmp_path / "ads/reports") - initial_row_count == 2 + 2
    assert (
        ledger.open_reports().count(),
        ledger.reports().count(),
        ledger.restatements().count(),
    ) == (120, 200, 0)


def test_overlapping_batches_of_dirty_reports_match_reference(load, market_dir):
    reports = read_rows(market_dir, "ad_reports")
    assert load([]).trailing_ads().isEmpty()
    load(reports[::2])
    ledger = load(reports)
    assert_same_rows(ledger.reports(), run_reference_query(market_dir, "source_ads"))
    assert_same_rows(
        ledger.trailing_ads(), run_reference_query(market_dir, "trailing_ads")
    )
