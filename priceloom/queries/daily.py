"""Queries updated incrementally each day. Reuse the same ``output_dir`` to resume from the saved state.

The first run bootstraps the previous day's state, then applies the same incremental step as every later run.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import Analytics
from priceloom.jobs.advice_history import RecommendationHistory
from priceloom.jobs.sliding_window import SlidingWindow
from priceloom.queries.context import TODAY, open_store


def _sliding_window_analytics(
    spark: SparkSession, data_dir: str, output_dir: str | None, today: date
) -> Analytics:
    store = open_store(spark, data_dir, output_dir)
    window = SlidingWindow(spark, f"{store.path}/sliding_window")
    inputs = store.tables()
    if window.through is None:
        window.advance(inputs, today - timedelta(days=1))
    window.advance(inputs, today)
    return window.analytics(inputs)


def price_advice_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Return how long each product's revenue-maximizing price stayed valid and what superseded it."""
    store = open_store(spark, data_dir, output_dir)
    history = RecommendationHistory(spark, f"{store.path}/advice_history")
    order_lines = store.tables()["order_lines"]
    history.extend(order_lines, today - timedelta(days=1))
    history.extend(order_lines, today)
    return history.read()


def sliding_revenue_opportunities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Compute revenue opportunities through today incrementally, from yesterday's moments and the changed days."""
    return _sliding_window_analytics(
        spark, data_dir, output_dir, today
    ).revenue_opportunities()


def sliding_workspace_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Compute the workspace summary through today incrementally, from yesterday's moments and the changed days."""
    return _sliding_window_analytics(
        spark, data_dir, output_dir, today
    ).workspace_summary()
