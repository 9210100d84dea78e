"""Business rules and thresholds for the analysis."""

from dataclasses import dataclass
from decimal import Decimal

# Calendar days covered by a "_60d" metric, unless overridden by a policy.
WINDOW_DAYS = 60
# The days in a window are tracked in a 64-bit bitmask.
_MAX_WINDOW_DAYS = 64

# Modeled amounts closer than this are treated as equal.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class Steadiness:
    """Minimum thresholds for a price point's demand to be considered reliable. All bounds are inclusive."""

    days: int
    units: int
    confidence: Decimal


@dataclass(frozen=True)
class AdPolicy:
    """Thresholds for ad return (ROAS, ad sales / spend) and cost (TACOS, spend / total revenue)."""

    scale_roas: Decimal = Decimal("5")
    scale_tacos: Decimal = Decimal("0.05")
    scale_spend: Decimal = Decimal("50")
    scale_clicks: int = 20
    scale_units: int = 3
    poor_roas: Decimal = Decimal("2")
    poor_spend: Decimal = Decimal("100")
    healthy_roas: Decimal = Decimal("3")
    healthy_tacos: Decimal = Decimal("0.10")
    target_tacos: Decimal = Decimal("0.08")
    # Incremental spend is expected to earn this fraction of the current ROAS, with ROAS capped at roas_cap.
    marginal_return: Decimal = Decimal("0.5")
    roas_cap: Decimal = Decimal("5")


@dataclass(frozen=True)
class Policy:
    """Thresholds for qualification, price evidence and advertising.

    The dashboard summarizes a whole portfolio and only covers qualified products. The workspace
    analyzes any single product, so it skips qualification but requires more days per price point.
    Column names and labels do not change with the window length or the benchmark.
    """

    window_days: int = WINDOW_DAYS
    qualifying_days: int = 30
    qualifying_units: int = 40
    dashboard_effective: Steadiness = Steadiness(
        days=2, units=21, confidence=Decimal("0.5")
    )
    dashboard_modeling_share: Decimal = Decimal("0.05")
    workspace_effective: Steadiness = Steadiness(
        days=3, units=10, confidence=Decimal("0.3")
    )
    workspace_modeling: Steadiness = Steadiness(
        days=7, units=20, confidence=Decimal("0.5")
    )
    # Assumed pricing uplift, as a share of revenue, for products without a demand curve.
    benchmark_share: Decimal = Decimal("0.25")
    # Use margin after ads instead of unit margin for products without a demand curve.
    net_margin: bool = False
    ads: AdPolicy = AdPolicy()

    def __post_init__(self) -> None:
        if not 1 <= self.window_days <= _MAX_WINDOW_DAYS:
            raise ValueError(f"a window must have 1 to {_MAX_WINDOW_DAYS} days")

    def qualifies(self, days_expr: str, units_expr: str) -> str:
        """Build a SQL predicate checking that a window has enough sales days and units to analyze."""
        return f"({days_expr} >= {self.qualifying_days} AND {units_expr} >= {self.qualifying_units})"


DEFAULT_POLICY = Policy()
