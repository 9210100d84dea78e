"""Joint price optimisation for a storefront's products: maximise profit subject to a revenue floor.

Every product starts at its most profitable candidate. If the storefront is then below its revenue floor, some
products must trade profit (a *loss*) for revenue (a *gain*). A product is *minor* if its maximum loss is a small
fraction of the error tolerance. Taking minor products' steps greedily, cheapest first, is accurate enough and only
needs a distributed running total. Only the *major* products, and that running total sampled at the same resolution,
go to a single knapsack task. Their count is bounded by the profit at stake divided by the tolerance, regardless of
how many products a seller has.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY, STOREFRONT_KEY
from priceloom.functions.knapsack import cover_needs
from priceloom.functions.ranking import with_running_totals
from priceloom.operators.profit import CANDIDATE_PROFIT
from priceloom.operators.revenue import CANDIDATE_REVENUE
from priceloom.storage.scratch import materialize

# Totals may miss their targets by this much to allow for rounding error.
_ROUNDING_TOLERANCE = 0.001

# Sorted by profit, descending. The remaining struct fields break ties, in order.
_PRICE_OPTIONS = f"""sort_array(transform(candidates, c -> named_struct(
    'profit', {CANDIDATE_PROFIT}, 'revenue', {CANDIDATE_REVENUE}, 'type', c.type, 'price', c.price)), false)"""

# Starting from the first option, each step moves to the one with the lowest profit loss per unit of added revenue.
_CURRENT_OPTION = "options[element_at(path, -1).option]"
_NEXT_STEPS = f"""transform(options, (o, option) -> if(o.revenue > {_CURRENT_OPTION}.revenue, named_struct(
    'rate', greatest(element_at(path, -1).rate, ({_CURRENT_OPTION}.profit - o.profit) / (o.revenue - {_CURRENT_OPTION}.revenue)),
    'step', size(path), 'option', option,
    'gain', o.revenue - {_CURRENT_OPTION}.revenue, 'loss', {_CURRENT_OPTION}.profit - o.profit), NULL))"""
_GREEDY_PATH = f"""aggregate(options, array(named_struct('rate', -1D, 'step', 0, 'option', 0, 'gain', 0D, 'loss', 0D)),
    (path, unused) -> array_compact(array_append(path, array_min({_NEXT_STEPS}))))"""


def portfolio_prices(
    profit_model: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Select a candidate price for each modeled product with complete costs, with its storefront's ``revenue_floor``.

    The floor is the lesser of these products' current revenue and the maximum their candidates can achieve.
    Total revenue meets the floor, and total profit is within ``relative_error`` times the floor of the
    constrained optimum.
    """
    eligible_products = profit_model.where(
        "points IS NOT NULL AND has_complete_cost_data"
    )
    products = materialize(
        eligible_products.selectExpr(
            *PRODUCT_KEY, "current_revenue_60d", f"{_PRICE_OPTIONS} AS options"
        )
    )
    storefronts = materialize(_revenue_targets(products, relative_error))
    products_with_targets = derive_columns(
        lookup_join(products, storefronts, STOREFRONT_KEY),
        options="filter(options, o -> o.revenue >= options[0].revenue)",
    )
    classified = derive_columns(
        products_with_targets,
        is_major="options[0].profit - array_min(options.profit) > tolerance / 4",
        path=_GREEDY_PATH,
    )

    solutions = materialize(
        _solve_storefronts(
            classified.where("shortfall > 0"), storefronts.where("shortfall > 0")
        )
    )
    major_selections = solutions.selectExpr(
        *STOREFRONT_KEY,
        "inline(zip_with(skus, picks, (sku, pick) -> struct(sku, pick)))",
    )
    products_with_last_step = lookup_join(
        classified,
        solutions.select(*STOREFRONT_KEY, "last_step"),
        STOREFRONT_KEY,
        "left",
    )
    selected_steps = (
        "filter(path, s -> s.step = 0 OR struct(s.rate, sku, s.step) <= last_step)"
    )
    option_index = f"coalesce(pick, element_at({selected_steps}, -1).option)"
    return derive_columns(
        products_with_last_step.join(major_selections, list(PRODUCT_KEY), "left"),
        c=f"options[{option_index}]",
    ).selectExpr(
        *PRODUCT_KEY,
        "c.type AS candidate_type",
        "c.price AS candidate_price",
        "c.revenue AS expected_revenue_60d",
        "c.profit AS expected_profit_60d",
        "revenue_floor",
    )


def _to_exact_amount(amount: str) -> str:
    """Cast to decimal so that sums are order-independent and the result does not depend on partitioning."""
    return f"CAST({amount} AS DECIMAL(38, 10))"


def _revenue_targets(products: DataFrame, relative_error: float) -> DataFrame:
    totals = aggregate_by(
        products,
        STOREFRONT_KEY,
        revenue_floor=f"least(double(sum(current_revenue_60d)), double(sum({_to_exact_amount('array_max(options.revenue)')})))",
        start=f"double(sum({_to_exact_amount('options[0].revenue')}))",
    )
    return derive_columns(
        totals,
        shortfall=f"revenue_floor - start - {_ROUNDING_TOLERANCE}D",
        tolerance=f"{relative_error}D * abs(revenue_floor) + {_ROUNDING_TOLERANCE}D",
    )


def _solve_storefronts(products: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Solve each storefront's knapsack, returning ``picks`` for its major ``skus`` and its minor products' ``last_step``.

    The tolerance is split into a quarter for one minor step, a quarter for sampling and half for the solver.
    """
    major_options = derive_columns(
        products.where("is_major"),
        gains="transform(options, o -> o.revenue - options[0].revenue)",
        losses="transform(options, o -> options[0].profit - o.profit)",
    )
    major_products = aggregate_by(
        major_options,
        STOREFRONT_KEY,
        majors="sort_array(collect_list(struct(sku, gains, losses)))",
    )
    solver_inputs = storefronts.join(major_products, list(STOREFRONT_KEY), "left").join(
        _sample_minor_steps(products), list(STOREFRONT_KEY), "left"
    )

    def knapsack_items_expr(major_values: str, minor_values: str) -> str:
        return f"array_append(coalesce({major_values}, array()), array_prepend(coalesce({minor_values}, array()), 0D))"

    solver_args = (
        "shortfall",
        "tolerance / 2",
        knapsack_items_expr("majors.gains", "marks.gain"),
        knapsack_items_expr("majors.losses", "marks.loss"),
    )
    solutions = solver_inputs.withColumn(
        "picks", pandas_udf(cover_needs, "array<int>")(*map(expr, solver_args))
    )
    last_step = "get(marks, element_at(picks, -1) - 1).last_step AS last_step"
    return solutions.selectExpr(
        *STOREFRONT_KEY, "majors.sku AS skus", "picks", last_step
    )


def _sample_minor_steps(products: DataFrame) -> DataFrame:
    """Sample the running gain and loss of each storefront's minor steps, cheapest first, once per ``tolerance / 4`` of loss."""
    steps = (
        products.where("NOT is_major")
        .selectExpr(*PRODUCT_KEY, "tolerance", "inline_outer(path)")
        .where("step > 0")
    )
    running_totals = with_running_totals(
        steps,
        STOREFRONT_KEY,
        ("rate", "sku", "step"),
        gain=_to_exact_amount("gain"),
        loss=_to_exact_amount("loss"),
    )
    sample_struct = "struct(double(running_gain) AS gain, double(running_loss) AS loss, struct(rate, sku, step) AS last_step)"
    binned = derive_columns(running_totals, band="floor(4 * running_loss / tolerance)")
    samples = aggregate_by(
        binned, (*STOREFRONT_KEY, "band"), mark=f"max({sample_struct})"
    )
    return aggregate_by(samples, STOREFRONT_KEY, marks="sort_array(collect_list(mark))")
