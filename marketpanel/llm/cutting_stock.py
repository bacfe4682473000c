"""Cutting-stock patterns for packing pieces into sequences of a fixed length.

The lengths' histogram is the demand of a linear program whose columns are patterns: how
many pieces of each length class share one sequence.  Columns are generated as needed: a
knapsack dynamic program looks for the pattern that the current prices value most.  The
solution is rounded down, and the few pieces left over are packed one sequence at a time.
Everything here depends on the histogram alone, whose size is bounded by the length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Lengths up to EXACT are classes of their own; longer ones share a class with up to STEP - 1 shorter ones.
EXACT = 64
STEP = 8

# The linear program stops this close to the lower bound, or after so many new columns for each
# class; by then further columns save less than the rounding costs.
GAP = 0.002
COLUMNS = 2


def class_of(length: np.ndarray) -> np.ndarray:
    """The class of each length: the length itself if small, else the next multiple of STEP."""
    return np.where(length <= EXACT, length, -(-length // STEP) * STEP)


def _best_pattern(sizes: np.ndarray, values: np.ndarray, limits: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of pieces that fits: a bounded knapsack, with copies taken in powers of two."""
    best = np.zeros(capacity + 1)
    steps = []
    for i, (size, value, limit) in enumerate(zip(sizes.tolist(), values.tolist(), limits.tolist(), strict=True)):
        copies, left = 1, min(capacity // size, limit)
        while left > 0 and value > 0:
            copies = min(copies, left)
            with_it = best[: capacity + 1 - size * copies] + value * copies
            better = with_it > best[size * copies :] + 1e-12
            best[size * copies :] = np.where(better, with_it, best[size * copies :])
            steps.append((i, copies, better))
            left -= copies
            copies *= 2
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    for i, copies, better in reversed(steps):
        at = room - sizes[i] * copies
        if at >= 0 and better[at]:
            pattern[i] += copies
            room = at
    return float(best[capacity]), pattern


def _fullest(sizes: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """A pattern with the largest piece left and the set of others that fills the rest best.

    Among equally full sets, larger pieces come first: small ones are what fills later gaps.
    """
    largest = int(np.flatnonzero(left > 0)[-1])
    own = np.zeros(len(sizes), dtype=np.int64)
    own[largest] = 1
    others = np.maximum(np.ceil(left - 1e-9).astype(np.int64) - own, 0)
    return own + _best_pattern(sizes, sizes * (1 + 1e-4 * sizes / capacity), others, capacity - int(sizes[largest]))[1]


def _first_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """One pattern for each class, and fractional amounts that meet the demand.

    Each pattern is used until one of its classes runs out, and later ones do without that
    class, so the patterns are independent.
    """
    basis, amount, left = np.diag(capacity // sizes).astype(float), np.zeros(len(sizes)), demand.astype(float)
    while (left > 0).any():
        pattern = _fullest(sizes, left, capacity)
        share = np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)
        out = int(np.argmin(share))
        basis[:, out], amount[out] = pattern, share[out]
        left = np.where(left - share[out] * pattern > 1e-9 * demand, left - share[out] * pattern, 0)
        left[out] = 0
    return basis, amount


@dataclass
class Patterns:
    """Patterns over ``sizes`` (one row each) and how many sequences use each."""

    sizes: np.ndarray
    patterns: np.ndarray
    counts: np.ndarray


def solve(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Patterns:
    """Patterns that place exactly ``demand[i]`` pieces of every class ``sizes[i]``."""
    if not len(sizes):
        return Patterns(sizes, np.zeros((0, 0), dtype=np.int64), np.zeros(0, dtype=np.int64))
    m, least = len(sizes), float(sizes @ demand) / capacity
    basis, amount = _first_basis(sizes, demand, capacity)
    inverse = np.linalg.inv(basis)
    for _ in range(COLUMNS * m):
        if amount.sum() <= least * (1 + GAP):
            break
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(sizes, prices, np.full(m, capacity), capacity)
        least = max(least, float(prices @ demand) / max(value, 1))
        if value <= 1 + 1e-6:
            break
        direction = inverse @ pattern
        ratio = np.where(direction > 1e-9, amount / np.maximum(direction, 1e-9), np.inf)
        leaving = int(np.argmin(ratio))
        amount = np.maximum(amount - ratio[leaving] * direction, 0)
        amount[leaving] = ratio[leaving]
        basis[:, leaving] = pattern
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        inverse[leaving] = pivot
    patterns, counts = basis.T.astype(np.int64), np.floor(amount + 1e-6).astype(np.int64)
    used = counts > 0
    patterns, counts = patterns[used], counts[used]
    left = demand - counts @ patterns
    while (left < 0).any():  # a rounded-up amount placed a piece too many
        over = int(np.flatnonzero(left < 0)[0])
        counts[np.flatnonzero((patterns[:, over] > 0) & (counts > 0))[0]] -= 1
        left = demand - counts @ patterns
    rest = []
    while left.any():
        pattern = _fullest(sizes, left, capacity)
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        rest.append((pattern, times))
        left = left - times * pattern
    if rest:
        patterns = np.vstack([patterns, [p for p, _ in rest]])
        counts = np.concatenate([counts, [n for _, n in rest]])
    return Patterns(sizes, patterns, counts)


class Slots:
    """Where the n-th piece of each class goes: pieces of a class fill its patterns one after another."""

    def __init__(self, plan: Patterns):
        first = np.concatenate([[0], np.cumsum(plan.counts)])
        self._of_class = {}
        for i, size in enumerate(plan.sizes.tolist()):
            using = np.flatnonzero(plan.patterns[:, i] * plan.counts > 0)
            copies = plan.patterns[using, i]
            ends = np.cumsum(copies * plan.counts[using])
            self._of_class[size] = (ends, ends - copies * plan.counts[using], copies, first[using])

    def sequence(self, size: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The sequence of the piece with this class and rank (from 0) within the class."""
        out = np.empty(len(size), dtype=np.int64)
        for value in np.unique(size):
            at = np.flatnonzero(size == value)
            ends, begins, copies, first = self._of_class[int(value)]
            pattern = np.searchsorted(ends, rank[at], side="right")
            out[at] = first[pattern] + (rank[at] - begins[pattern]) // copies[pattern]
        return out
