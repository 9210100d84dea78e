"""Product families: connected components of SKUs linked by shared ASINs."""

from pyspark.sql import DataFrame

from priceloom.functions.components import find_component_roots
from priceloom.functions.formulas import all_not_null
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY, STOREFRONT_KEY
from priceloom.storage.scratch import Scratch, materialize


def product_families(order_lines: DataFrame) -> DataFrame:
    """Return each product with its family's minimum SKU and distinct SKU and ASIN counts."""
    valid_lines = order_lines.where(all_not_null(*PRODUCT_KEY))
    listings = materialize(
        valid_lines.selectExpr(*PRODUCT_KEY, "nullif(asin, '') AS asin").distinct()
    )

    # Link SKUs that share an ASIN to the minimum SKU instead of generating all pairwise edges.
    asin_key = (*STOREFRONT_KEY, "asin")
    asin_groups = aggregate_by(
        listings.where("asin IS NOT NULL"),
        asin_key,
        lesser="min(sku)",
        sharers="count(*)",
    )
    edges = lookup_join(listings, asin_groups.where("sharers > 1"), asin_key).where(
        "sku > lesser"
    )
    with Scratch(order_lines.sparkSession) as scratch:
        roots = find_component_roots(
            edges.withColumnRenamed("sku", "node"), scratch.keep, STOREFRONT_KEY
        )
        roots = materialize(roots.withColumnRenamed("node", "sku"))

    family_key = (*STOREFRONT_KEY, "family_sku")
    members = derive_columns(
        lookup_join(listings, roots, PRODUCT_KEY, "left"),
        family_sku="coalesce(lesser, sku)",
    )
    family_sizes = aggregate_by(
        members,
        family_key,
        family_size="count(DISTINCT sku)",
        family_asins="count(DISTINCT asin)",
    )
    products = members.select(*PRODUCT_KEY, "family_sku").distinct()
    return lookup_join(products, family_sizes, family_key).selectExpr(
        *PRODUCT_KEY, "family_sku", "family_size", "family_asins"
    )
