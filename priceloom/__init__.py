"""Pricing, profit and advertising analytics for marketplace sellers, on Apache Spark."""

from priceloom.analytics import Analytics, SharedAnalytics
from priceloom.jobs.store import Store
from priceloom.policy import AdPolicy, Policy, Steadiness
from priceloom.session import create_session
from priceloom.sources.tables import SchemaError, Tables

__all__ = [
    "AdPolicy",
    "Analytics",
    "Policy",
    "SchemaError",
    "SharedAnalytics",
    "Steadiness",
    "Store",
    "Tables",
    "create_session",
]
