"""Tests that serving tables are queryable by name from any session and that key lookups read few row groups."""

from uuid import uuid4

import pytest

from priceloom.functions.keys import PRODUCT_KEY
from priceloom.functions.skipping import with_keys
from priceloom.jobs.caches import CACHES, Caches, sql_table_name
from priceloom.queries.context import TODAY, analytics
from priceloom.storage import catalog
from priceloom.storage.layouts import Layout
from priceloom.storage.tables import StoredTable
from tests.builders import (
    make_product_cost,
    make_daily_order_lines,
    collect_by_key,
    make_order_line,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.plans import collect_scan_metrics, settings

SMALL_ROW_GROUP_CONF = {
    "spark.priceloom.rowGroupRows": "500",
    "spark.priceloom.sellerBuckets": "2",
}


def query_revenue_totals(session, database):
    """Return the distinct revenue totals of the five cache tables, queried in a single SQL statement."""
    subqueries = (
        f"(SELECT sum({column}) FROM {database}.{sql_table_name(name)})"
        for name, (_, _, column) in CACHES.items()
    )
    return set(session.sql(f"SELECT {', '.join(subqueries)}").first())


def test_product_pages_match_expected_values(spark, tmp_path):
    lines = make_daily_order_lines(
        range(30), price=12, quantity=9
    ) + make_daily_order_lines(range(30, 60), quantity=10)
    lines += [
        make_order_line(sku="BOWL", price=4, quantity=2),
        make_order_line(sku="unasked"),
    ]
    data_dir = write_tables(
        tmp_path / "in", order_lines=lines, product_costs=[make_product_cost()]
    )
    caches = Caches(spark, f"{tmp_path}/out")
    caches.rebuild_all(analytics(spark, data_dir))
    keys_df = spark.createDataFrame(
        [("seller", "US", sku) for sku in ("MUG", "MUG", "BOWL", "mug", None)],
        PRODUCT_KEY,
    )
    pages = {
        sku: list(page.values())[3:]
        for sku, page in collect_by_key(caches.pages(keys_df), "sku").items()
    }

    # Demand is 15 - price / 2. The price grid above 12 ends at 12.98, and window revenue is 30 * 108 + 30 * 100.
    uplift = pytest.approx(60 * 12.98 * (15 - 12.98 / 2) - 6240)
    assert str(pages["MUG"].pop(1)) == "12.98"
    assert pages == {
        "MUG": [12, uplift, uplift, 2, 12, 60, TODAY, 108],
        "BOWL": [4, None, None, uplift, 1, 4, 1, TODAY, 8],
    }


@pytest.fixture(scope="module")
def charts(spark, tmp_path_factory):
    """Write synthetic daily series for 2,000 products, half of them from one seller, in row groups of 500 rows."""
    daily_df = spark.range(100_000).selectExpr(
        "concat('seller', greatest(id DIV 5000, 9)) AS user_id",
        "element_at(array('DE', 'US'), int(id DIV 50 % 2) + 1) AS marketplace",
        "md5(string(id DIV 50)) AS sku",
        f"date_sub(DATE '{TODAY}', int(id % 50)) AS order_date",
        "id AS revenue",
    )
    caches = Caches(spark, str(tmp_path_factory.mktemp("charts")))
    with settings(spark, SMALL_ROW_GROUP_CONF):
        caches.table("daily_dynamics").replace(daily_df)
    return caches, daily_df


def test_product_lookup_reads_only_matching_row_groups(charts):
    caches, daily_df = charts
    for product_index in (7, 1500):
        product_df = daily_df.where(f"revenue DIV 50 = {product_index}")
        result_df = caches.lookup("daily_dynamics", product_df.select(*PRODUCT_KEY))
        assert [
            scan["rows"] for scan in collect_scan_metrics(result_df, caches.folder)
        ] == [500]
        assert_same_rows(result_df, product_df)


def test_sql_query_on_published_table_reads_one_bucket_and_one_row_group(spark, charts):
    (caches, daily_df), database = charts, f"shop_{uuid4().hex}"
    caches.publish(database)
    product_filter = " AND ".join(
        f"{name} = '{value}'" for name, value in zip(PRODUCT_KEY, daily_df.first())
    )
    result_df = spark.newSession().sql(
        f"SELECT * FROM {database}.daily_dynamics_cache WHERE {product_filter}"
    )
    assert [
        (scan["files"], scan["rows"])
        for scan in collect_scan_metrics(result_df, caches.folder)
    ] == [(1, 500)]
    assert_same_rows(result_df, daily_df.where(product_filter))
    assert [
        table.name for table in spark.catalog.listTables(database) if table.database
    ] == ["daily_dynamics_cache"]


@pytest.mark.parametrize("wanted", ["revenue DIV 50 % 3 > 0", "false"])
def test_lookup_is_exact_for_large_and_empty_key_sets(charts, wanted):
    caches, daily_df = charts
    assert_same_rows(
        caches.lookup("daily_dynamics", daily_df.where(wanted).select(*PRODUCT_KEY)),
        daily_df.where(wanted),
    )


def test_bloom_filters_skip_row_groups_that_min_max_statistics_cannot(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id DIV 10 AS user_id", "md5(string(id)) AS sku"
    )
    rows_scanned = {}
    for name, lookup_keys in {"with": ["sku"], "without": ["user_id"]}.items():
        table = StoredTable(
            spark, f"{tmp_path}/{name}", Layout("0", ["user_id", "sku"], lookup_keys)
        )
        with settings(spark, SMALL_ROW_GROUP_CONF):
            table.replace(df)
        (scan,) = collect_scan_metrics(
            with_keys(table.read(), spark.sql("SELECT md5('777') AS sku")), table.path
        )
        rows_scanned[name] = scan["rows"]
    assert 500 <= rows_scanned["with"] <= 1500 and rows_scanned["without"] == 20_000


def test_keys_with_special_characters_match_exactly(spark):
    keys = ["it's", 'a "b"', "\\", "${HOME}", "", "é", "x"]
    df = spark.createDataFrame(
        [(key,) for key in (*keys, "X", "x ", "e\N{COMBINING ACUTE ACCENT}", None)],
        ["sku"],
    )
    keys_df = spark.createDataFrame([(key,) for key in (*keys, None)], ["sku"])
    assert_same_rows(with_keys(df, keys_df), keys_df.dropna())
