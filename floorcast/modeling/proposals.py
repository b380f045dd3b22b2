"""Propose the next hyperparameters to evaluate from the trial results so far.

Uses the Parzen estimator search (TPE) of Bergstra et al. (2011): fit one density to the best
trials and another to the rest, then pick the candidates with the highest ratio between the two.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from floorcast.modeling.boosting import Family, Hyperparameters

_INTEGER_PARAMS = ("depth", "min_leaf_rows")
_FLOAT_PARAMS = ("learning_rate", "row_share", "feature_share", "split_penalty")
_TOP_TRIAL_FRACTION = 0.15
_DRAWS_PER_PROPOSAL = 32
_KERNEL_BANDWIDTH = 0.2


class _SearchSpace:
    """Maps a family's hyperparameters to the unit hypercube, one dimension per tunable range.

    Each integer value maps to the centre of an equal-width interval.
    """

    def __init__(self, family: Family, seed: int) -> None:
        self._typical = family.typical(seed)
        ranges = {
            name: getattr(family, name) for name in (*_INTEGER_PARAMS, *_FLOAT_PARAMS)
        }
        self._ranges = {
            name: bounds
            for name, bounds in ranges.items()
            if bounds and bounds[0] < bounds[1]
        }
        margins = np.array([0.5 * (name in _INTEGER_PARAMS) for name in self._ranges])
        lows, highs = np.reshape(list(self._ranges.values()), (-1, 2)).T
        self._origin = lows - margins
        self._sides = highs - lows + 2 * margins

    def points(self, param_sets: Sequence[Hyperparameters]) -> np.ndarray:
        values = [
            [getattr(params, name) for name in self._ranges] for params in param_sets
        ]
        return (
            np.reshape(values, (len(param_sets), len(self._sides))) - self._origin
        ) / self._sides

    def settings(self, point: np.ndarray) -> Hyperparameters:
        values = (self._origin + point * self._sides).tolist()
        overrides = {}
        for (name, (low, high)), value in zip(
            self._ranges.items(), values, strict=True
        ):
            overrides[name] = min(
                max(round(value) if name in _INTEGER_PARAMS else value, low), high
            )
        return replace(self._typical, **overrides)


class _KernelDensity:
    """Gaussian KDE with reflection at the unit hypercube's bounds and one uniform component."""

    def __init__(self, points: np.ndarray) -> None:
        count, dims = points.shape
        self._points = points
        self._width = _KERNEL_BANDWIDTH * (count + 1) ** (-1 / (dims + 4))

    def draw(self, rng: random.Random) -> np.ndarray:
        count, dims = self._points.shape
        if (component := rng.randrange(count + 1)) == count:
            return np.array([rng.random() for _ in range(dims)])
        sample = np.array(
            [rng.gauss(centre, self._width) for centre in self._points[component]]
        )
        return 1 - np.abs(sample % 2 - 1)

    def at(self, query_points: np.ndarray) -> np.ndarray:
        reflections = np.stack([-self._points, self._points, 2 - self._points])
        z_scores = (query_points[:, None, None] - reflections) / self._width
        density_by_dim = np.exp(-(z_scores**2) / 2).sum(axis=1) / (
            self._width * math.sqrt(math.tau)
        )
        return (density_by_dim.prod(axis=2).sum(axis=1) + 1) / (len(self._points) + 1)


def propose_hyperparameters(
    family: Family, ranked_trials: Sequence[Hyperparameters], count: int, seed: int
) -> list[Hyperparameters]:
    """Propose `count` hyperparameter sets within the family's ranges, given trials best first.

    Only the ranking is used, so penalty scores and rounding noise do not distort the search.
    Pending proposals count as bad trials, which keeps a batch diverse. For a given seed, a larger
    `count` only appends proposals. Duplicates occur only if no sampled candidate is new.
    """
    space = _SearchSpace(family, seed)
    trials = list(ranked_trials)
    top_count = math.ceil(_TOP_TRIAL_FRACTION * len(ranked_trials))
    good_density = _KernelDensity(space.points(ranked_trials[:top_count]))
    rng = random.Random(f"{family.name}/{seed}/{len(ranked_trials)}")
    for _ in range(count):
        samples = [
            space.settings(good_density.draw(rng)) for _ in range(_DRAWS_PER_PROPOSAL)
        ]
        candidates = [params for params in samples if params not in trials] or samples
        points = space.points(candidates)
        bad_density = _KernelDensity(space.points(trials[top_count:]))
        trials.append(
            candidates[np.argmax(good_density.at(points) / bad_density.at(points))]
        )
    return trials[len(ranked_trials) :]
