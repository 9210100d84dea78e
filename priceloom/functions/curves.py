"""Fit linear models to a product's modeling prices, generate candidate prices and select the best one.

All functions operate within a single product row, on the ``points`` array: the modeling prices in
ascending order with their daily means, or null if the product has no curve. Fitting, candidate
generation and selection therefore need no shuffle or join.
"""

from pyspark.sql import DataFrame

from priceloom.functions.formulas import threshold_case
from priceloom.functions.frames import derive_columns
from priceloom.functions.keys import DESCRIPTOR_COLUMNS, PRODUCT_KEY
from priceloom.policy import TOLERANCE

# Number of unobserved prices to evaluate, keyed by the number of modeling prices.
_GRID_SIZES = {3: 7, 4: 9}
_MIN_GRID_SIZE = 5

# The grid step is 1% of the midpoint of the min and max prices, and at least 0.10. In units of
# 1/200 of a cent it is an integer: the sum of the two prices in cents.
_STEP_DIVISOR = 200
_MIN_STEP_CENTS = 10


def collect_points(prices: DataFrame, *fields: str) -> str:
    """Return the aggregate expression that collects a product's modeling rows from ``prices`` into ``points``."""
    struct_fields = ", ".join(
        [
            "price",
            *fields,
            *(name for name in DESCRIPTOR_COLUMNS if name in prices.columns),
        ]
    )
    return f"sort_array(collect_list(if(is_modeling_price_point, struct({struct_fields}), NULL)))"


def total(term: str) -> str:
    """Sum ``term`` over ``points``. The term refers to the current point as ``p``."""
    return f"aggregate(points, 0D, (so_far, p) -> so_far + {term})"


def centered_price_cents(price: str) -> str:
    """Return ``price`` minus the mean modeling price, in cents."""
    return f"(double({price} * 100) - centre_cents)"


def fit_linear_models(products: DataFrame, **targets: str) -> DataFrame:
    """Add the price range, the grid size and step, and ``<name>_slope`` and ``<name>_intercept``.

    ``targets`` maps each model name to a field of ``points``, which is regressed on price by ordinary least squares.
    """
    with_stats = derive_columns(
        products,
        min_modeling_price="get(points, 0).price",
        max_modeling_price="try_element_at(points, -1).price",
        modeled_candidate_count=threshold_case(
            "array_size(points)", _GRID_SIZES, _MIN_GRID_SIZE
        ),
        centre_cents=f"{total('double(p.price * 100)')} / array_size(points)",
        **{
            f"{name}_mean": f"{total(f'p.{field}')} / array_size(points)"
            for name, field in targets.items()
        },
    )
    deviation = centered_price_cents("p.price")
    min_max_sum_cents = "bigint((min_modeling_price + max_modeling_price) * 100)"
    exprs = {
        "step_parts": f"greatest({_MIN_STEP_CENTS * _STEP_DIVISOR}, {min_max_sum_cents})",
        "price_step": f"step_parts / {_STEP_DIVISOR * 100}D",
        "price_scatter": total(f"{deviation} * {deviation}"),
    }
    for name, field in targets.items():
        exprs[f"{name}_slope"] = (
            f"100 * {total(f'{deviation} * (p.{field} - {name}_mean)')} / price_scatter"
        )
        exprs[f"{name}_intercept"] = f"{name}_mean - {name}_slope * centre_cents / 100"
    return derive_columns(with_stats, **exprs)


def predict_at_price(model_name: str, price: str) -> str:
    """Evaluate a linear model at ``price``, in mean-centered form to avoid catastrophic cancellation."""
    return f"({model_name}_mean + {model_name}_slope * {centered_price_cents(price)} / 100)"


def with_price_grid(curves: DataFrame, *best_prices: str) -> DataFrame:
    """Add the search ``direction`` and a ``grid`` of distinct, positive prices in ascending order.

    If any best observed price is the highest modeling price, the grid covers the 10% above it. Otherwise, if
    any is the lowest, it covers the 10% below it. Failing both, it covers the modeling range. Evenly spaced
    points are rounded to the step and then to cents. Both roundings often hit exact ties, so they use
    integer arithmetic.
    """
    best_prices_sql = ", ".join(best_prices)
    min_cents = "bigint(min_modeling_price * 100)"
    max_cents = "bigint(max_modeling_price * 100)"
    num_intervals = "(modeled_candidate_count + 1)"
    scaled_price = f"(band_start * {num_intervals} + (band_end - band_start) * i)"
    num_steps = _round_div(
        f"{scaled_price} * {_STEP_DIVISOR}", f"10 * {num_intervals} * step_parts"
    )
    cents = _round_div(f"{num_steps} * step_parts", str(_STEP_DIVISOR))
    prices = f"transform(sequence(1, modeled_candidate_count), i -> CAST({cents} * 0.01 AS DECIMAL(12, 2)))"
    with_grid = derive_columns(
        curves,
        direction=f"""CASE WHEN max_modeling_price IN ({best_prices_sql}) THEN 'up'
                           WHEN min_modeling_price IN ({best_prices_sql}) THEN 'down' ELSE 'inside' END""",
        band_start=f"CASE direction WHEN 'up' THEN 10 * {max_cents} WHEN 'down' THEN 9 * {min_cents} ELSE 10 * {min_cents} END",
        band_end=f"CASE direction WHEN 'up' THEN 11 * {max_cents} WHEN 'down' THEN 10 * {min_cents} ELSE 10 * {max_cents} END",
        grid=f"if(points IS NULL, NULL, filter(array_distinct({prices}), price -> price > 0))",
    )
    return with_grid.drop("band_start", "band_end")


def _round_div(dividend: str, divisor: str) -> str:
    return f"((2 * {dividend} + {divisor}) DIV (2 * {divisor}))"


def build_candidates(**fields: tuple[str, str]) -> str:
    """Build the candidate array in tie-break order: grid prices first, then modeling prices.

    Each field has two expressions: one for a modeled ``price`` and one for an observed point ``p``.
    """
    modeled_fields = ", ".join(
        f"'{name}', {expr}" for name, (expr, _) in fields.items()
    )
    observed_fields = ", ".join(
        f"'{name}', {expr}" for name, (_, expr) in fields.items()
    )
    return f"""concat(
        transform(grid, price -> named_struct(
            'type', 'modeled', 'price', price, 'source', if(false, get(points, 0), NULL), {modeled_fields})),
        transform(points, p -> named_struct(
            'type', 'observed', 'price', CAST(p.price AS DECIMAL(12, 2)), 'source', p, {observed_fields})))"""


def select_best_candidate(candidates: str, objective: str) -> str:
    """Select the first candidate ``c`` whose ``objective`` is within ``TOLERANCE`` of the maximum.

    If every objective value is null, the first candidate is selected.
    """
    return f"""aggregate({candidates}, double(NULL), (top, c) -> greatest(top, {objective}),
        top -> get(filter({candidates}, c -> top IS NULL OR top - ({objective}) <= {TOLERANCE}D), 0))"""


def explode_candidates(curves: DataFrame) -> DataFrame:
    """Explode to one row per candidate ``c``.

    Observed candidates keep their own descriptors. Modeled candidates use the maximum across all modeling prices.
    """
    default_descriptors = {
        name: f"array_max(points.{name})" for name in DESCRIPTOR_COLUMNS
    }
    modeled_products = derive_columns(
        curves.where("points IS NOT NULL"), **default_descriptors
    )
    # explode_outer stops Spark from inferring a filter that would evaluate every array a second time.
    exploded = derive_columns(modeled_products, c="explode_outer(candidates)")
    return derive_columns(
        exploded,
        **{
            name: f"if(c.type = 'observed', c.source.{name}, {name})"
            for name in DESCRIPTOR_COLUMNS
        },
    )


def select_modeled_products(products: DataFrame, *columns: str) -> DataFrame:
    """Select the product key and ``columns`` for products that have a curve."""
    return products.where("points IS NOT NULL").selectExpr(*PRODUCT_KEY, *columns)
