"""Tests for the bucketed join between order lines and product costs."""

from priceloom.queries import ledgers, serving
from priceloom.queries.context import analytics
from tests.builders import (
    make_product_cost,
    make_cost_edit,
    make_order_line,
    write_tables,
)
from tests.plans import LARGE_DATA_CONF, settings


def test_bucketed_order_economics_reflects_cost_edit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        order_lines=[make_order_line()],
        product_costs=[make_product_cost()],
        cost_edits=[make_cost_edit(cogs=7)],
    )
    serving.upsert_product_costs(spark, data_dir, str(tmp_path))
    assert (
        ledgers.bucketed_order_economics(spark, data_dir, str(tmp_path))
        .first()
        .profit_before_ads
        == -0.5
    )
