"""Choose how many documents of each length to sample to meet a budget."""

import math
import random

import numpy as np

# Amounts of the budget reserved for the subset-sum solver, tried in order until the fit is exact.
RESERVE_SIZES = (1 << 8, 1 << 11, 1 << 14, 1 << 17, 1 << 20, 1 << 23)


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents to select per size, up to its count, to approximate the budget.

    Most of the budget is allocated proportionally, which preserves the size distribution. A bounded
    knapsack fills the remainder, retrying with a larger reserve if it misses the target. The result
    is optimal for budgets up to the last of :data:`RESERVE_SIZES`; beyond that, the error is at
    most half a document. Ties are broken in favour of the smaller total.
    """
    for reserve in RESERVE_SIZES:
        rng = random.Random(seed)
        selected = _allocate_proportionally(
            sizes, counts, max(budget - reserve, 0), rng
        )
        selected += _solve_subset_sum(
            sizes, counts - selected, budget - int(sizes @ selected), rng
        )
        # Totals are multiples of the GCD of the sizes, so an error below half the GCD is optimal.
        if (
            2 * abs(int(sizes @ selected) - budget) < np.gcd.reduce(sizes)
            or reserve >= budget
        ):
            break
    return selected


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: random.Random
) -> np.ndarray:
    """Allocate within the budget using stochastic rounding. Smaller sizes absorb the error."""
    selected = np.zeros_like(counts)
    available = int(sizes @ counts)
    for size_idx in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        size = int(sizes[size_idx])
        count = int(counts[size_idx])
        quota = math.floor(count * budget / available + rng.random())
        available -= size * count
        min_required = -((available - budget) // size)
        selected[size_idx] = n_docs = min(
            max(quota, min_required), count, budget // size
        )
        budget -= size * n_docs
    return selected


def _solve_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: random.Random
) -> np.ndarray:
    """Solve bounded subset sum by binary splitting of counts into items of 1, 2, 4, ... docs."""
    items = []
    for size_idx in np.flatnonzero(sizes):
        remaining = min(int(counts[size_idx]), 2 * budget // int(sizes[size_idx]))
        n_docs = 1
        while remaining:
            items.append((size_idx, min(n_docs, remaining)))
            remaining = remaining - min(n_docs, remaining)
            n_docs = 2 * n_docs
    rng.shuffle(items)

    # A total above twice the budget has a larger error than selecting nothing.
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for item_idx, (size_idx, n_docs) in enumerate(items):
        if reachable[budget]:
            break
        weight = sizes[size_idx] * n_docs
        new_totals = weight + np.flatnonzero(reachable[:-weight] > reachable[weight:])
        reachable[new_totals], backpointers[new_totals] = True, item_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        size_idx, n_docs = items[backpointers[total]]
        selected[size_idx] += n_docs
        total -= sizes[size_idx] * n_docs
    return selected
