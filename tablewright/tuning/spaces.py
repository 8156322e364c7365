"""Hyperparameter search spaces: value lists for grid search, and ranges and choices for Bayesian search."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

Params = dict[str, Any]
Grid = Mapping[str, Sequence[Any]]


def grid_candidates(grid: Grid) -> list[Params]:
    """Return all parameter combinations in the grid."""
    return [dict(zip(grid, values)) for values in product(*grid.values())]


def random_candidates(grid: Grid, count: int, seed: int = 0) -> list[Params]:
    """Sample up to ``count`` combinations without replacement. The grid is never materialised, so it can be large."""
    grid_size = math.prod(map(len, grid.values()))
    candidates = []
    for flat_index in random.Random(seed).sample(
        range(grid_size), min(count, grid_size)
    ):
        candidate = {}
        for name, values in grid.items():
            flat_index, value_index = divmod(flat_index, len(values))
            candidate[name] = values[value_index]
        candidates.append(candidate)
    return candidates


@dataclass(frozen=True)
class Choice:
    """A categorical parameter with unordered values."""

    values: Sequence[Any]

    def at(self, quantile: float) -> Any:
        return self.values[min(int(quantile * len(self.values)), len(self.values) - 1)]

    def share_of(self, value: Any) -> float:
        return (self.values.index(value) + 0.5) / len(self.values)


class IntRange(Choice):
    """An integer parameter from ``low`` to ``high`` inclusive. Nearby values are expected to have similar scores."""

    def __init__(self, low: int, high: int):
        super().__init__(range(low, high + 1))


@dataclass(frozen=True)
class FloatRange:
    """A continuous parameter from ``low`` to ``high``. A ``skew`` above 1 biases sampling towards ``low``."""

    low: float
    high: float
    skew: float = 1.0

    def at(self, quantile: float) -> float:
        return float(self.low + (self.high - self.low) * quantile**self.skew)

    def share_of(self, value: float) -> float:
        return ((value - self.low) / (self.high - self.low)) ** (1 / self.skew)


Space = Mapping[str, Choice | FloatRange]
