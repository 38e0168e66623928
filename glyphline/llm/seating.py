"""Gibbs sampling of table counts in a hierarchical Chinese restaurant process (Teh, 2006).

In CRP terms, each context is a restaurant and each next word is a dish. Every table adds one customer to the parent
restaurant, which is the shorter context. Predictions depend on the seating arrangement only through the table count
per dish, so those counts are sampled directly; generalised Stirling numbers marginalise over the arrangements
(Buntine and Hutter, 2010).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from glyphline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
    sum_by_code,
)

# Resample each table count within a random window of this size, so the cost per step does not grow with the count.
_WINDOW = 24
_EXACT_CUSTOMERS = 256
_DISH_BATCH_SIZE = 1 << 14

Odds = Callable[[np.ndarray, np.ndarray], np.ndarray]


class StirlingRatios:
    """Compute ``S(c, t + 1) / S(c, t)``, exactly for small ``c`` and by saddle-point approximation otherwise."""

    def __init__(self, discount: float):
        self._discount = discount
        self._exact = np.ones((_EXACT_CUSTOMERS + 1, _EXACT_CUSTOMERS + 1))
        log_stirling = np.zeros(1)
        for n_customers in range(1, _EXACT_CUSTOMERS):
            log_existing_table = log_stirling + np.log(
                n_customers - discount * np.arange(1, n_customers + 1)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
            )
            self._exact[n_customers + 1, 1 : n_customers + 1] = np.exp(
                np.diff(log_stirling)
            )
        # Tabulate the generating function of table sizes, 1 - (1 - z) ** discount, on a grid of 1 - z.
        one_minus_z = 1 / (1 + np.exp(np.linspace(200, -12, 4000)))
        self._generating = 1 - one_minus_z**discount
        self._tables_per_customer = (
            self._generating
            * one_minus_z ** (1 - discount)
            / (discount * (1 - one_minus_z))
        )

    def __call__(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        ratios = self._exact.take(
            customers * (_EXACT_CUSTOMERS + 1) + tables, mode="clip"
        )
        large_idx = np.flatnonzero(customers > _EXACT_CUSTOMERS)
        generating = np.interp(
            tables[large_idx] / customers[large_idx],
            self._tables_per_customer,
            self._generating,
        )
        ratios[large_idx] = generating / (self._discount * tables[large_idx])
        return ratios


class Level:
    """Per-dish counts for one task's restaurants at one context length.

    ``restaurant`` is each dish's restaurant index, in ascending order, and ``parent`` is its dish index in the parent
    level. The ``outside`` counts are other tasks' contributions to each restaurant's totals, and ``guests`` is their
    contribution to each dish's customer count.
    """

    def __init__(
        self,
        discount: float,
        strength: float,
        restaurant: np.ndarray,
        parent: np.ndarray,
    ):
        self.discount = discount
        self.strength = strength
        self.restaurant = restaurant
        self.parent = parent
        self._first_dishes = run_bounds(restaurant)[:-1]
        self.customers, self.tables = np.zeros((2, len(parent)), np.int64)
        self.outside_customers, self.outside_tables = np.zeros(
            (2, len(self._first_dishes)), np.int64
        )
        self.guests = 0

    def own_totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the task-local customer and table totals for each restaurant."""
        return tuple(
            np.add.reduceat(counts, self._first_dishes)
            for counts in (self.customers, self.tables)
        )

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the new-table weight and the total weight for each restaurant."""
        customers, tables = self.own_totals()
        new_table_weight = self.strength + self.discount * (
            tables + self.outside_tables
        )
        return new_table_weight, self.strength + customers + self.outside_customers


class Franchise:
    """A Chinese restaurant franchise with levels ordered from the root down and uniform base probability ``base``."""

    def __init__(self, levels: list[Level], counts: np.ndarray, base: float):
        self.levels, self.base = levels, base
        levels[-1].customers = counts
        self.seat([level.tables for level in levels[1:]])

    def seat(self, tables: list[np.ndarray]) -> None:
        """Set the table counts of the non-root levels, clamped to the range their customer counts allow."""
        for depth in range(len(self.levels) - 1, 0, -1):
            self._set_tables(depth, tables[depth - 1])

    def probabilities(self, depth: int) -> np.ndarray:
        """Return the predictive probability of each dish at ``depth``, given the current counts."""
        level = self.levels[depth]
        new_table_weight, total_weight = level.weights()
        backoff = new_table_weight[level.restaurant] * self._parent_probabilities(depth)
        return (
            level.customers - level.discount * level.tables + backoff
        ) / total_weight[level.restaurant]

    def sweep(self, rng: np.random.Generator, recentre: bool = False) -> None:
        """Resample the table count of every non-root dish, longest contexts first."""
        for depth in range(len(self.levels) - 1, 0, -1):
            level = self.levels[depth]
            odds = self._odds(depth, rng)
            self._set_tables(
                depth,
                sample_table_counts(level.customers, level.tables, odds, rng, recentre),
            )

    def _parent_probabilities(self, depth: int) -> np.ndarray | float:
        return (
            self.probabilities(depth - 1)[self.levels[depth].parent]
            if depth
            else self.base
        )

    def _odds(self, depth: int, rng: np.random.Generator) -> Odds:
        """Build a function that computes ``P(t + 1 tables) / P(t tables)`` for dishes at ``depth``.

        An auxiliary gamma variable per restaurant makes its dishes conditionally independent, so all can be sampled
        at once. Each dish uses the current parent counts, adjusted only for its own change.
        """
        level = self.levels[depth]
        parent_level = self.levels[depth - 1]
        stirling = StirlingRatios(level.discount)
        rate = level.discount * rng.gamma(level.weights()[0] / level.discount)
        new_table_weight, total_weight = (
            weight[parent_level.restaurant] for weight in parent_level.weights()
        )
        backoff = new_table_weight * self._parent_probabilities(depth - 1)

        def compute_odds(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
            parents = level.parent[dishes]
            delta = tables - level.tables[dishes]
            customers = parent_level.customers[parents] + delta
            weight = (
                customers
                - parent_level.discount
                * np.minimum(parent_level.tables[parents], customers)
                + backoff[parents]
            )
            parent_prob = weight / (total_weight[parents] + delta)
            return (
                stirling(level.customers[dishes], tables)
                * rate[level.restaurant[dishes]]
                * parent_prob
            )

        return compute_odds

    def _set_tables(self, depth: int, tables: np.ndarray) -> None:
        level = self.levels[depth]
        parent_level = self.levels[depth - 1]
        level.tables = np.minimum(np.maximum(tables, 1), level.customers)
        parent_level.customers = (
            sum_by_code(level.parent, level.tables, len(parent_level.parent))
            + parent_level.guests
        )
        parent_level.tables = np.minimum(
            np.maximum(parent_level.tables, 1), parent_level.customers
        )


def sample_table_counts(
    customers: np.ndarray,
    tables: np.ndarray,
    odds: Odds,
    rng: np.random.Generator,
    recentre: bool = False,
) -> np.ndarray:
    """Run one Gibbs step on the table count of each dish.

    Use ``recentre`` during burn-in: it first moves high-count dishes to their mode, which windowed sampling would
    reach only slowly.
    """
    sampled = tables.copy()
    if recentre:
        large_idx = np.flatnonzero(customers > _WINDOW)
        sampled[large_idx] = _find_modes(large_idx, customers[large_idx], odds)
    resample_idx = np.flatnonzero(customers > 1)
    for start in range(0, len(resample_idx), _DISH_BATCH_SIZE):
        dishes = resample_idx[start : start + _DISH_BATCH_SIZE]
        max_tables = customers[dishes]
        low = np.where(
            max_tables > _WINDOW,
            sampled[dishes] - rng.integers(_WINDOW, size=len(dishes)),
            1,
        )
        low, high = np.maximum(low, 1), np.minimum(low + _WINDOW - 1, max_tables)
        sampled[dishes] = low + _sample_steps(dishes, low, high - low, odds, rng)
    return sampled


def _sample_steps(
    dishes: np.ndarray,
    low: np.ndarray,
    n_steps: np.ndarray,
    odds: Odds,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a step count in ``[0, n_steps]`` for each dish, weighted by the cumulative product of the odds."""
    offsets = lengths_to_offsets(n_steps + 1)
    log_weights = np.zeros(offsets[-1])
    log_weights[concat_ranges(offsets[:-1] + 1, n_steps)] = np.log(
        odds(dishes[lengths_to_segment_ids(n_steps)], concat_ranges(low, n_steps))
    )
    log_weights = np.cumsum(log_weights)
    weights = np.exp(
        log_weights
        - np.repeat(np.maximum.reduceat(log_weights, offsets[:-1]), n_steps + 1)
    )
    cum_weights = np.append(0, np.cumsum(weights))
    targets = rng.uniform(cum_weights[offsets[:-1]], cum_weights[offsets[1:]])
    return np.clip(
        np.searchsorted(cum_weights, targets, side="right") - 1 - offsets[:-1],
        0,
        n_steps,
    )


def _find_modes(dishes: np.ndarray, max_tables: np.ndarray, odds: Odds) -> np.ndarray:
    """Binary search for each dish's mode: the first table count at which the probability stops increasing."""
    low = np.ones_like(max_tables)
    high = max_tables.copy()
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_increasing = odds(dishes[active], mid) > 1
        low[active[is_increasing]], high[active[~is_increasing]] = (
            mid[is_increasing] + 1,
            mid[~is_increasing],
        )
    return low


def sample_root_table_counts(
    customers: np.ndarray,
    discount: float,
    strength: float,
    n_partitions: int,
    n_sweeps: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts for one of ``n_partitions`` random partitions of the root's dishes.

    The other partitions are assumed to have the same totals. ``customers`` has one row per sample, and the Markov
    chain continues from each row to the next.
    """
    stirling = StirlingRatios(discount)
    tables = np.minimum(customers[0], 1)
    samples = []
    base = 1 / (n_partitions * tables.sum() + 1)
    for n_customers in customers:
        tables = np.minimum(tables, n_customers)
        for _ in range(1 if samples else n_sweeps):
            rate = (
                discount
                * rng.gamma(strength / discount + n_partitions * tables.sum())
                * base
            )
            tables = sample_table_counts(
                n_customers,
                tables,
                lambda dishes, counts: stirling(n_customers[dishes], counts) * rate,
                rng,
            )
        samples.append(tables)
    return np.array(samples)
