"""Solve sequence packing as a cutting stock problem, using column generation (Gilmore and Gomory, 1961).

The input is a histogram of piece lengths, so runtime depends on the sequence length and not on the corpus size.
A pattern lists the lengths of one sequence's pieces, longest first. Its cost is its padded length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

_PRICINGS_PER_SERIES = 16
_EPSILON = 1e-7


def padded_length(num_tokens: int, capacity: int) -> int:
    """Return the length after padding. A sequence is padded to ``capacity`` unless its length is a power of two."""
    return num_tokens if num_tokens.bit_count() <= 1 else capacity


class _MasterProblem:
    """The restricted master problem: the LP over the patterns found so far, stored as a revised simplex basis.

    Each sequence costs one token more than its padded length, which breaks ties between equally tight
    packings in favor of longer sequences.
    """

    def __init__(self, lengths: np.ndarray, counts: np.ndarray, capacity: int):
        self.lengths = lengths
        self.costs = np.array(
            [padded_length(total, capacity) + 1.0 for total in range(capacity + 1)]
        )
        # Perturb the demands so that degeneracy doesn't stall the simplex method.
        self.demand = counts + 1e-4 * np.random.default_rng(0).random(len(lengths))
        self.basis = np.eye(len(lengths))
        self.inverse = np.eye(len(lengths))
        self.refresh()
        # Start with singleton patterns, then replace them one at a time with greedy longest-first patterns.
        singletons = np.arange(len(lengths))
        while len(singletons):
            column = np.zeros(len(lengths))
            free_space = capacity
            while num_feasible := np.searchsorted(
                lengths[singletons], free_space, "right"
            ):
                column[singletons[num_feasible - 1]], free_space = divmod(
                    free_space, lengths[singletons[num_feasible - 1]]
                )
            singletons = singletons[singletons != self.pivot(column)]

    def refresh(self) -> None:
        """Refine the basis inverse with a Newton step to correct rounding errors from earlier pivots.

        Recomputing the inverse would need an LU factorization, which can hang in OpenBLAS after PySpark forks.
        """
        self.inverse += self.inverse @ (
            np.eye(len(self.basis)) - self.basis @ self.inverse
        )
        self.uses, self.prices = (
            self.demand @ self.inverse,
            self.inverse @ self.cost_of(self.basis),
        )

    def cost_of(self, columns: np.ndarray) -> np.ndarray:
        return self.costs[(columns @ self.lengths).astype(int)]

    def gain_of(self, columns: np.ndarray) -> np.ndarray:
        return columns @ self.prices - self.cost_of(columns)

    def pivot(self, column: np.ndarray) -> int:
        """Pivot ``column`` into the basis and return the index of the leaving column."""
        nonzero = np.flatnonzero(column)
        direction = column[nonzero] @ self.inverse[nonzero]
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[(self.uses[candidates] / direction[candidates]).argmin()]
        step_size = self.uses[leaving] / direction[leaving]
        dual_direction = self.inverse[:, leaving] / direction[leaving]
        direction[leaving] -= 1
        affected_rows = np.flatnonzero(np.abs(dual_direction) > 1e-13)
        self.inverse[affected_rows] -= np.outer(
            dual_direction[affected_rows], direction
        )
        self.uses -= step_size * direction
        self.prices -= self.gain_of(column) * dual_direction
        self.basis[leaving] = column
        return leaving


def _price_columns(
    lengths: np.ndarray, prices: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Solve the pricing knapsack. Return the best pattern containing each length, and the best value-to-cost ratio."""
    best_value = np.full(len(costs), -np.inf)
    last_piece = np.zeros(len(costs), int)
    best_value[0] = 0
    for total in range(lengths[0], len(costs)):
        num_feasible = np.searchsorted(lengths, total, "right")
        candidate_values = (
            prices[:num_feasible] + best_value[total - lengths[:num_feasible]]
        )
        last_piece[total] = candidate_values.argmax()
        best_value[total] = candidate_values[last_piece[total]]
    remaining = np.array(
        [
            (best_value[: len(costs) - length] - costs[length:]).argmax()
            for length in lengths
        ]
    )
    columns = np.eye(len(lengths))
    while len(unfilled := np.flatnonzero(remaining)):
        columns[unfilled, last_piece[remaining[unfilled]]] += 1
        remaining[unfilled] -= lengths[last_piece[remaining[unfilled]]]
    return columns, (best_value / costs).max()


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int, gap: float
) -> dict[Pattern, float]:
    """Solve the LP relaxation and return the fractional count of each pattern.

    Columns are generated until the cost is within the relative ``gap`` of a proven lower bound (Farley, 1990),
    or the relative improvement over a full series of pricing iterations is less than ``gap``.
    """
    lengths, counts = np.array(sorted(histogram.items())).T
    master = _MasterProblem(lengths, counts, capacity)
    lower_bound = master.demand @ lengths * master.costs[-1] / capacity
    previous_cost = np.inf
    while (
        lower_bound * (1 + gap)
        < (cost := master.demand @ master.prices)
        < previous_cost * (1 - gap)
    ):
        previous_cost = cost
        for _ in range(_PRICINGS_PER_SERIES):
            columns, best_ratio = _price_columns(lengths, master.prices, master.costs)
            lower_bound = max(lower_bound, master.demand @ master.prices / best_ratio)
            for column in columns[
                np.argsort(
                    -master.gain_of(columns) / (columns**2).sum(axis=1), kind="stable"
                )
            ]:
                if master.gain_of(column) > _EPSILON:
                    master.pivot(column)
        master.refresh()
    patterns = (
        tuple(np.repeat(lengths, column)[::-1].tolist())
        for column in master.basis.astype(int)
    )
    return {
        pattern: count
        for pattern, count in zip(patterns, (counts @ master.inverse).tolist())
        if count > _EPSILON
    }


def _pack_best_fit(pieces: Counter, capacity: int) -> Counter:
    sequences: list[tuple[int, Pattern]] = []
    for length in sorted(pieces.elements(), reverse=True):
        index = bisect_left(sequences, (length,))
        free_space, pattern = (
            sequences.pop(index) if index < len(sequences) else (capacity, ())
        )
        insort(sequences, (free_space - length, (*pattern, length)))
    return Counter(pattern for _, pattern in sequences)


def _round_solution(
    solution: dict[Pattern, float],
    histogram: Mapping[int, int],
    capacity: int,
    threshold: float,
) -> Counter:
    """Round down, then up where a fraction reaches ``threshold`` and pieces remain. Pack the rest with best fit."""
    remaining, plan = Counter(histogram), Counter()
    rounded_down = [
        (pattern, int(count + _EPSILON)) for pattern, count in solution.items()
    ]
    by_fraction = sorted(solution, key=lambda pattern: -(solution[pattern] % 1))
    round_ups = [
        (pattern, 1) for pattern in by_fraction if solution[pattern] % 1 >= threshold
    ]
    for pattern, target_count in rounded_down + round_ups:
        required = Counter(pattern)
        count = min(
            target_count,
            *(remaining[length] // copies for length, copies in required.items()),
        )
        plan[pattern] += count
        remaining.subtract(
            {length: copies * count for length, copies in required.items()}
        )
    return plan + _pack_best_fit(remaining, capacity)


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, gap: float = 1e-4
) -> Counter:
    """Return the number of sequences per pattern. The plan covers exactly the pieces in ``histogram``."""
    solution = solve_lp_relaxation(histogram, capacity, gap) if histogram else {}
    plans = (
        _round_solution(solution, histogram, capacity, threshold)
        for threshold in (0.5, 0.75, 1)
    )
    return min(
        plans,
        key=lambda plan: sum(
            count * padded_length(sum(pattern), capacity)
            for pattern, count in plan.items()
        ),
    )
