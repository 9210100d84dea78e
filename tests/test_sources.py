"""Tests that source tables are normalized to their declared schemas or rejected."""

import pytest

from priceloom import SchemaError, Tables
from priceloom.queries.serving import rebuild_all_caches
from priceloom.sources.tables import read_stream
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("user_column", ["userId", "userid"])
def test_normalizes_source_column_names_and_types(
    spark, market_dir, tmp_path, user_column
):
    lines_df = Tables.in_folder(spark, market_dir)["order_lines"]
    column_aliases = {
        "user_id": user_column,
        "seller_connection_id": "sellerConnectionId",
        "marketplace_id": "marketplaceId",
        "order_status": "orderStatus",
    }
    raw_df = lines_df.withColumnsRenamed(column_aliases).withColumn(
        "price", lines_df.price.cast("string")
    )
    raw_df.selectExpr("1 AS unrelated", "*").write.parquet(
        f"{tmp_path}/order_lines.parquet"
    )

    assert_same_rows(Tables.in_folder(spark, str(tmp_path))["order_lines"], lines_df)
    assert read_stream(spark, str(tmp_path), "order_lines").dtypes == lines_df.dtypes


def test_schema_error_names_missing_column(spark, market_dir):
    costs_df = Tables.in_folder(spark, market_dir)["product_costs"]
    with pytest.raises(
        SchemaError, match=r"product_costs lacks the columns \['fba_fee'\]"
    ):
        Tables.of(product_costs=costs_df.drop("fba_fee")).check("product_costs")


def test_writes_no_output_when_input_schema_is_invalid(spark, market_dir, tmp_path):
    tables = Tables.in_folder(spark, market_dir)
    for name in ("order_lines", "ad_reports", "product_costs"):
        tables[name].drop("cogs").write.parquet(f"{tmp_path}/in/{name}.parquet")
    with pytest.raises(SchemaError):
        rebuild_all_caches(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_reads_tables_from_catalog(spark, market_dir):
    costs_df = Tables.in_folder(spark, market_dir)["product_costs"]
    costs_df.createOrReplaceGlobalTempView("product_costs")
    assert_same_rows(
        Tables.in_database(spark, "global_temp")["product_costs"], costs_df
    )
