"""Numerical routines that run as Python UDFs on Arrow batches prepared by Spark."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

_NUM_RESAMPLES = 1000
# A slope counts as negative only if it is more than this far below zero.
_FLAT_SLOPE_TOLERANCE = 1e-9
# Enough iterations to narrow any plausible slope range to double precision.
_BISECTION_STEPS = 80
# Below this residual variation in log price, an elasticity estimate would be noise.
_MIN_PRICE_VARIATION = 1e-6


def bootstrap_slopes(
    prices: pd.Series, samples: pd.Series, seeds: pd.Series
) -> pd.DataFrame:
    """Return each row's bootstrap slope standard error and the fraction of resamples with a negative slope.

    The slope is a weighted sum of independent means, so its standard error is computed analytically.
    """
    results = []
    for price, samples_by_price, seed in zip(prices, samples, seeds, strict=True):
        rng = np.random.default_rng(abs(seed))
        centered = price - price.mean()
        slopes, variance = np.zeros(_NUM_RESAMPLES), 0.0
        for weight, units in zip(
            centered / (centered @ centered), samples_by_price, strict=True
        ):
            # The weights only sum to approximately zero, so subtract a common baseline to limit rounding error.
            resamples = rng.choice(
                units - samples_by_price[0][0], (len(units), _NUM_RESAMPLES)
            )
            slopes += weight * resamples.mean(axis=0)
            variance += weight**2 * units.var() / len(units)
        results.append((np.sqrt(variance), np.mean(slopes < -_FLAT_SLOPE_TOLERANCE)))
    return pd.DataFrame(results, columns=["slope_std_error", "falling_probability"])


def least_absolute_lines(prices: pd.Series, units: pd.Series) -> pd.DataFrame:
    """Fit a least absolute deviations (LAD) line of units on price per row, with its mean absolute error."""
    fits = np.empty((len(prices), 3))
    lengths = prices.map(len).to_numpy()
    for length in np.unique(lengths):
        mask = lengths == length
        fits[mask] = _bisect_slopes(
            np.stack(prices[mask].tolist()), np.stack(units[mask].tolist())
        )
    return pd.DataFrame(
        fits, columns=["robust_slope", "robust_intercept", "mean_abs_error"]
    )


def _bisect_slopes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit all rows by vectorized bisection. For a given slope the optimal intercept is the median residual.
    The resulting error is convex in the slope, so the sign of its derivative selects the half to keep.
    """
    num_points = x.shape[1]
    residual_signs = np.sign(np.arange(num_points) - (num_points - 1) / 2)
    # The slope is bounded: an optimal line passes through two observations, and prices differ by at least a cent.
    high = 100.0 * np.ptp(y, axis=1, keepdims=True)
    low = -high
    for _ in range(_BISECTION_STEPS):
        slope = (low + high) / 2
        x_by_residual = np.take_along_axis(x, np.argsort(y - slope * x, axis=1), axis=1)
        slope_too_low = (x_by_residual * residual_signs).sum(axis=1, keepdims=True) > 0
        low = np.where(slope_too_low, slope, low)
        high = np.where(slope_too_low, high, slope)
    intercept = np.median(y - slope * x, axis=1, keepdims=True)
    return np.hstack(
        [
            slope,
            intercept,
            np.abs(y - intercept - slope * x).mean(axis=1, keepdims=True),
        ]
    )


def panel_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's contribution to the per-marketplace normal equations, after demeaning by product.

    The terms are cross-product sums of ``x``, ``y`` and the date indicators ``d``.
    """
    for batch in batches:
        for marketplace, products in batch.groupby("marketplace"):
            lengths = products["day"].map(len).to_numpy()
            product_idx = np.repeat(np.arange(len(products)), lengths)
            days, day_idx = np.unique(
                np.concatenate(products["day"].tolist()), return_inverse=True
            )
            x, y = (np.concatenate(products[name].tolist()) for name in ("x", "y"))
            x, y = (
                values - (np.bincount(product_idx, values) / lengths)[product_idx]
                for values in (x, y)
            )
            incidence = np.zeros((len(products), len(days)))
            incidence[product_idx, day_idx] = 1
            dd = np.diag(incidence.sum(axis=0)) - (incidence.T / lengths) @ incidence
            rows, cols = np.nonzero(dd)
            terms = [
                {
                    "term": ["observations", "products", "xx", "xy"],
                    "value": [len(x), len(products), x @ x, x @ y],
                },
                {"term": "dx", "row": days, "value": np.bincount(day_idx, x)},
                {"term": "dy", "row": days, "value": np.bincount(day_idx, y)},
                {
                    "term": "dd",
                    "row": days[rows],
                    "col": days[cols],
                    "value": dd[rows, cols],
                },
            ]
            yield from (
                pd.DataFrame({"marketplace": marketplace, "row": 0, "col": 0} | term)
                for term in terms
            )


def solve_panel(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve for one marketplace's fixed-effects slope of ``y`` on ``x`` from its summed :func:`panel_moments`."""

    def get_term(name: str) -> pd.DataFrame:
        return equations[equations["term"] == name].sort_values("row")

    observations, products, xx, xy = (
        get_term(name)["value"].item()
        for name in ("observations", "products", "xx", "xy")
    )
    days = get_term("dx")["row"].to_numpy()
    dx = get_term("dx")["value"].to_numpy()
    dy = get_term("dy")["value"].to_numpy()
    dd = np.zeros((len(days), len(days)))
    dd_entries = get_term("dd")
    dd[days.searchsorted(dd_entries["row"]), days.searchsorted(dd_entries["col"])] = (
        dd_entries["value"]
    )
    # Date fixed effects are only identified up to a constant, so the matrix is singular.
    date_effects = np.linalg.pinv(dd, rcond=1e-13, hermitian=True) @ dx
    variation = xx - date_effects @ dx
    slope = (
        (xy - date_effects @ dy) / variation
        if variation >= _MIN_PRICE_VARIATION
        else None
    )
    row = (equations["marketplace"].iloc[0], int(observations), int(products), slope)
    return pd.DataFrame(
        [row], columns=["marketplace", "observations", "products", "elasticity"]
    )


def serve_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match greedily in input order, keeping rows whose ``id`` and ``slot`` are both unused in their ``rivalry`` group."""
    current_group = None
    used_ids = set()
    used_slots = set()
    for batch in batches:
        matched_positions = []
        for position, (group_id, record_id, slot) in enumerate(
            batch[["rivalry", "id", "slot"]].itertuples(False)
        ):
            if group_id != current_group:
                current_group = group_id
                used_ids = set()
                used_slots = set()
            if record_id not in used_ids and slot not in used_slots:
                used_ids.add(record_id)
                used_slots.add(slot)
                matched_positions.append(position)
        yield batch.iloc[matched_positions]


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
