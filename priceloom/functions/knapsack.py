"""Select one option per item so that the total gain meets a target at near-minimal total loss.

This is the multiple-choice knapsack problem. The solver runs on executors, on the few items that Spark left undecided.
The search expands a core around the optimum of the linear relaxation (Pisinger, "A minimal algorithm for the
multiple-choice knapsack problem", 1995).
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

_BISECTION_STEPS = 100
# Upper bound on the loss per unit of gain.
_MAX_MARGINAL_RATE = 1e18


def cover_needs(
    needs: pd.Series, tolerances: pd.Series, gains: pd.Series, losses: pd.Series
) -> pd.Series:
    """Apply :func:`solve_min_cost_cover` to each row."""
    return pd.Series(
        [
            solve_min_cost_cover(*row)
            for row in zip(needs, tolerances, gains, losses, strict=True)
        ]
    )


def solve_min_cost_cover(
    target_gain: float, tolerance: float, gains: Sequence, losses: Sequence
) -> list[int]:
    """Return the selected option index for each item. The total loss is within ``tolerance`` of the optimum.

    The last item may have many options, sorted ascending by both gain and loss. It is not expanded in the search, but
    covers the remaining shortfall. If the target is infeasible, each item takes its maximum-gain option.
    """
    gains, losses = (
        [np.asarray(item, float) for item in values] for values in (gains, losses)
    )
    rate = _find_marginal_rate(target_gain, gains, losses)
    reduced_costs = [
        loss - rate * gain for gain, loss in zip(gains, losses, strict=True)
    ]
    initial = [int(item.argmin()) for item in reduced_costs]
    # A feasible solution loses at least this bound plus its reduced cost in excess of the initial solution's.
    lower_bound = rate * target_gain + sum(item.min() for item in reduced_costs)
    best_options = [int(item.argmax()) for item in gains]
    best_loss = sum(
        item[option] for item, option in zip(losses, best_options, strict=True)
    )

    # A state assigns an option to every item but the last, and differs from the initial solution only in expanded items.
    gain, loss = (
        np.array([sum(map(np.take, values[:-1], initial))], float)
        for values in (gains, losses)
    )
    excess, backpointers = np.zeros(1), []
    pending_items = sorted(
        range(len(gains) - 1),
        key=lambda item: -np.ptp(np.sort(reduced_costs[item])[:2]),
    )
    resolution = tolerance / (2 * len(gains))
    while len(gain):
        last_item_options = np.searchsorted(gains[-1], target_gain - gain)
        total_losses = loss + np.append(losses[-1], np.inf)[last_item_options]
        if total_losses.min() < best_loss:
            state = int(total_losses.argmin())
            best_loss, best_options = total_losses[state], [
                *initial[:-1],
                int(last_item_options[state]),
            ]
            for item, source_indices in reversed(backpointers):
                state, best_options[item] = divmod(
                    int(source_indices[state]), len(gains[item])
                )
        if not pending_items:
            break
        item = pending_items.pop()
        gain, loss, excess = (
            np.add.outer(acc, values[item] - values[item][initial[item]]).ravel()
            for acc, values in ((gain, gains), (loss, losses), (excess, reduced_costs))
        )
        candidates = np.flatnonzero(lower_bound + excess < best_loss - tolerance / 2)
        frontier = candidates[
            _pareto_frontier(gain[candidates], np.floor(loss[candidates] / resolution))
        ]
        gain, loss, excess = gain[frontier], loss[frontier], excess[frontier]
        backpointers.append((item, frontier))
    return best_options


def _find_marginal_rate(
    target_gain: float, gains: list[np.ndarray], losses: list[np.ndarray]
) -> float:
    """Find the smallest Lagrange multiplier (loss per unit of gain) at which the per-item optima meet the target."""
    sizes = [len(item) for item in gains]
    offsets = np.cumsum([0, *sizes[:-1]])
    gain = np.concatenate(gains)
    loss = np.concatenate(losses)
    low, high = 0.0, _MAX_MARGINAL_RATE
    for _ in range(_BISECTION_STEPS):
        rate = (low + high) / 2
        reduced_costs = loss - rate * gain
        is_best = reduced_costs == np.repeat(
            np.minimum.reduceat(reduced_costs, offsets), sizes
        )
        meets_target = (
            np.maximum.reduceat(np.where(is_best, gain, -np.inf), offsets).sum()
            >= target_gain
        )
        low, high = (low, rate) if meets_target else (rate, high)
    return high


def _pareto_frontier(gain: np.ndarray, loss: np.ndarray) -> np.ndarray:
    """Return the indices of the non-dominated states, maximizing gain and minimizing loss."""
    order = np.lexsort((-gain, loss))
    return order[
        gain[order] > np.maximum.accumulate(np.append(-np.inf, gain[order]))[:-1]
    ]


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
