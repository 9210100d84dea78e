"""History records and latest-record lookups per product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join
from priceloom.functions.keys import PRODUCT_KEY
from priceloom.operators.evidence import sku_price_points


def get_latest_records(
    df: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return the rows with the latest ``time_column`` for each key, including ties."""
    latest_times = aggregate_by(df, keys, **{time_column: f"max({time_column})"})
    return lookup_join(df, latest_times, (*keys, time_column), "left_semi").selectExpr(
        *df.columns
    )


def latest_plan_records(
    recommendations: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Return each product's latest recommendations and experiments, both overall and among open records."""

    def explode_scopes(
        df: DataFrame,
        record_type: str,
        open_status: str,
        price_column: str,
        time_column: str,
    ) -> DataFrame:
        scopes = f"if(status = '{open_status}', array('{record_type}', '{open_status}_{record_type}'), array('{record_type}'))"
        return derive_columns(df, scope=f"explode({scopes})").selectExpr(
            "scope",
            "id",
            *PRODUCT_KEY,
            "status",
            f"{price_column} AS price",
            f"{time_column} AS record_time",
        )

    records = [
        explode_scopes(
            recommendations, "recommendation", "new", "recommended_price", "created_at"
        ),
        explode_scopes(
            experiments, "experiment", "running", "tested_price", "started_at"
        ),
    ]
    return get_latest_records(
        union_by_name(records), ("scope", *PRODUCT_KEY), "record_time"
    )


def price_point_records(price_points: DataFrame, costs: DataFrame) -> DataFrame:
    """Map scored price points to the price-point history schema."""
    return sku_price_points(price_points, costs, "lines").selectExpr(
        *PRODUCT_KEY,
        "asin",
        "currency_code",
        "price",
        "units_at_price AS units_60d",
        "lines AS orders_60d",
        "revenue_at_price AS revenue_60d",
        "profit_at_price AS profit_60d",
        "int(days_seen) AS active_days",
        "units_share",
        "avg_daily_units_at_price AS avg_units_per_day",
        "avg_daily_revenue_at_price AS avg_revenue_per_day",
        "avg_daily_profit_at_price AS avg_profit_per_day",
        "confidence_per_price AS demand_confidence",
        "is_effective_price_point AS is_effective",
        "coalesce(is_modeling_price_point, false) AS is_modeling_point",
    )
