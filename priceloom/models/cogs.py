"""Imputation of missing cost of goods sold (COGS)."""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import safe_divide
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY, STOREFRONT_KEY
from priceloom.operators.costs import with_product_costs
from priceloom.operators.ledger import TOTAL_REVENUE
from priceloom.storage.scratch import materialize

# Peer group keys from broadest to narrowest, each with the weight (in labels) given to the previous estimate.
_PEER_GROUP_PRIOR_WEIGHTS = {
    ("user_id",): 0.5,
    STOREFRONT_KEY: 20,
    ("user_id", "sku"): 10,
}
# Cost-to-price ratios outside this range are treated as data entry errors and clipped.
_LEAST_SHARE, _GREATEST_SHARE = 0.01, 1.0
# Labels are integer millionths, so subtracting a product's own label from a sum is exact and leaks nothing.
_LABEL_SCALE = 1_000_000


def estimate_missing_cogs(window_sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Return a leave-one-out COGS estimate for each product with sales.

    Sellers tend to use a consistent markup, so the model averages the log cost-to-price ratio: first
    globally, then by seller, by storefront and by the same SKU in other marketplaces. The ratio is
    independent of currency. Comparing the estimates with the known costs gives the leave-one-out
    error.
    """
    avg_prices = aggregate_by(
        window_sales,
        PRODUCT_KEY,
        avg_unit_price=safe_divide(TOTAL_REVENUE, "sum(units)"),
    )
    cost_ratio = (
        f"least({_GREATEST_SHARE}, greatest({_LEAST_SHARE}, cogs / avg_unit_price))"
    )
    products = materialize(
        with_product_costs(avg_prices.where("avg_unit_price > 0"), costs).selectExpr(
            *PRODUCT_KEY,
            "avg_unit_price",
            "if(cogs > 0, cogs, NULL) AS known_cogs",
            "if(cogs > 0, 1, 0) AS labelled",
            f"if(cogs > 0, bigint({_LABEL_SCALE} * ln({cost_ratio})), 0) AS label",
        )
    )
    label_sum, label_count = products.selectExpr(
        "coalesce(sum(label), 0)", "coalesce(sum(labelled), 0)"
    ).first()
    estimates = derive_columns(
        products,
        estimate=safe_divide(f"{label_sum} - label", f"{label_count} - labelled"),
    )
    for group_key, prior_weight in _PEER_GROUP_PRIOR_WEIGHTS.items():
        group_totals = aggregate_by(
            products, group_key, labels="sum(label)", peers="sum(labelled)"
        )
        estimates = derive_columns(
            lookup_join(estimates, group_totals, group_key),
            estimate=f"(labels - label + {prior_weight} * estimate) / (peers - labelled + {prior_weight})",
        ).drop("labels", "peers")
    return estimates.selectExpr(
        *PRODUCT_KEY,
        "avg_unit_price",
        "known_cogs",
        f"avg_unit_price * exp(estimate / {_LABEL_SCALE}) AS estimated_cogs",
    )
