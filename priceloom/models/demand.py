"""Second opinions on a product's demand line. Each works on at most one row per product and day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, xxhash64

from priceloom.functions import curves, kernels
from priceloom.functions.formulas import safe_divide
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.keys import PRODUCT_KEY
from priceloom.operators.ads import with_daily_ads
from priceloom.operators.ledger import daily_prices
from priceloom.policy import DEFAULT_POLICY, TOLERANCE, Policy

_MIN_OBSERVATIONS = 30
# Price and spend can only be told apart if both vary, and not in lockstep.
_MIN_VARIANCE = 1e-9
_MAX_SQUARED_CORRELATION = 0.9999


def demand_slope_confidence(model: DataFrame, window_sales: DataFrame) -> DataFrame:
    """How much each demand slope would vary had other days been drawn, and how often it would fall.

    Days are resampled separately at every modeling price, seeded by the product so that runs agree.
    """
    points = curves.select_modeled_products(
        model, "demand_slope", "explode_outer(points.price) AS price"
    )
    price = (*PRODUCT_KEY, "price")
    days = daily_prices(window_sales.repartition(*price)).join(points, list(price))
    samples = aggregate_by(
        days,
        price,
        demand_slope="max(demand_slope)",
        units="sort_array(collect_list(units))",
    )
    # The rows are small but slow, so they are spread over all cores instead of being packed by size.
    products = aggregate_by(
        samples.repartition(
            model.sparkSession.sparkContext.defaultParallelism, *PRODUCT_KEY
        ),
        PRODUCT_KEY,
        demand_slope="max(demand_slope)",
        samples="sort_array(collect_list(struct(double(price) AS price, units)))",
    )
    resample = pandas_udf(
        kernels.bootstrap_slopes, "slope_std_error double, falling_probability double"
    )
    spread = resample("samples.price", "samples.units", xxhash64(*PRODUCT_KEY))
    return products.withColumn("spread", spread).selectExpr(
        *PRODUCT_KEY, "demand_slope", "spread.*"
    )


def robust_demand_curves(
    assessed_sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """For each qualified product with two main prices, the line of daily units with least absolute error."""
    day = (*PRODUCT_KEY, "qualified_marketplace", "order_date")
    prices = aggregate_by(
        assessed_sales.repartition(*day), (*day, "price"), units="sum(units)"
    )
    days = aggregate_by(
        prices,
        day,
        all_units="sum(units)",
        units="sum(if(price > 0, units, NULL))",
        price="double(max_by(price, if(price > 0, struct(units, price), NULL)))",
    )
    products = aggregate_by(
        days.where("qualified_marketplace"),
        PRODUCT_KEY,
        fits=f"{policy.qualifies('count(*)', 'sum(all_units)')} AND min(price) < max(price)",
        observations="count(price)",
        days="sort_array(collect_list(if(price IS NULL, NULL, struct(price, units))))",
    )
    fit = pandas_udf(
        kernels.least_absolute_lines,
        "robust_slope double, robust_intercept double, mean_abs_error double",
    )
    fitted = products.where("fits").withColumn("line", fit("days.price", "days.units"))
    return fitted.selectExpr(*PRODUCT_KEY, "observations", "line.*")


def demand_curve_backtest(model: DataFrame, test_days: DataFrame) -> DataFrame:
    """Each curve's error on later days' main prices and units, beside that of its mean daily units."""
    trained = curves.select_modeled_products(
        model,
        "demand_slope",
        "demand_intercept",
        "demand_mean",
        "centre_cents",
        "units_sold / days_with_data AS flat_units",
    )
    errors = aggregate_by(
        test_days.join(trained, list(PRODUCT_KEY)),
        (*PRODUCT_KEY, "demand_slope", "demand_intercept"),
        test_days="count(*)",
        model_error=f"avg(abs(units - greatest(0D, {curves.predict_at_price('demand', 'price')})))",
        flat_error="avg(abs(units - flat_units))",
    )
    return derive_columns(errors, model_wins=f"flat_error - model_error > {TOLERANCE}")


def ad_adjusted_demand(selling_days: DataFrame, ad_reports: DataFrame) -> DataFrame:
    """The least-squares fit of each product's daily units on price and ad spend together.

    With two regressors the fit follows in closed form from their variances and covariances.
    """
    days = with_daily_ads(selling_days.where("units > 0 AND revenue > 0"), ad_reports)
    moments = aggregate_by(
        derive_columns(
            days, price=safe_divide("revenue", "units"), spend="double(daily_ads_spend)"
        ),
        PRODUCT_KEY,
        observations="count(*)",
        **{f"mean_{name}": f"avg({name})" for name in ("price", "spend", "units")},
        **{f"var_{name}": f"var_pop({name})" for name in ("price", "spend", "units")},
        price_spend="covar_pop(price, spend)",
        price_units="covar_pop(price, units)",
        spend_units="covar_pop(spend, units)",
    )
    separable = f"""least(var_price, var_spend) >= {_MIN_VARIANCE}
                    AND price_spend * price_spend <= {_MAX_SQUARED_CORRELATION} * var_price * var_spend"""
    effects = derive_columns(
        moments.where(f"observations >= {_MIN_OBSERVATIONS}"),
        determinant=f"if({separable}, var_price * var_spend - price_spend * price_spend, NULL)",
        price_effect="(price_units * var_spend - spend_units * price_spend) / determinant",
        spend_effect="(spend_units * var_price - price_units * price_spend) / determinant",
    )
    return effects.selectExpr(
        *PRODUCT_KEY,
        "observations",
        "mean_units - price_effect * mean_price - spend_effect * mean_spend AS intercept",
        "price_effect",
        "spend_effect",
        f"{safe_divide('price_effect * price_units + spend_effect * spend_units', 'var_units')} AS r_squared",
    )
