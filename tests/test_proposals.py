"""Compare guided search with random search on synthetic loss surfaces with a known optimum."""

from dataclasses import replace
from statistics import fmean

import pytest

from floorcast.modeling.boosting import (
    MODEL_FAMILIES,
    Family,
    Hyperparameters,
    override_family_ranges,
)
from floorcast.modeling.proposals import propose_hyperparameters

HYPERPARAMETER_NAMES = (
    "depth",
    "min_leaf_rows",
    "learning_rate",
    "row_share",
    "feature_share",
    "split_penalty",
)
FIXED_FAMILY = Family("fixed", 3, (3, 3), (5, 5), (1.0, 1.0), (0.1, 0.1), (0.5, 0.5))


def squared_distance(
    family: Family, left: Hyperparameters, right: Hyperparameters
) -> float:
    return sum(
        ((getattr(left, name) - getattr(right, name)) / (bounds[1] - bounds[0])) ** 2
        for name in HYPERPARAMETER_NAMES
        if (bounds := getattr(family, name)) and bounds[0] < bounds[1]
    )


@pytest.mark.parametrize("family", MODEL_FAMILIES, ids=lambda family: family.name)
def test_guided_search_beats_random_search_over_forty_trials(family):
    def get_best_losses(seed: int) -> tuple[float, float]:
        (optimum,) = family.draw(1, seed + 1000)

        def loss(params: Hyperparameters) -> float:
            return squared_distance(family, params, optimum)

        trials = family.draw(10, seed)
        for _ in range(3):
            trials += propose_hyperparameters(
                family, sorted(trials, key=loss), 10, seed
            )
        return min(map(loss, trials)), min(map(loss, family.draw(40, seed)))

    guided_losses, random_losses = zip(*map(get_best_losses, range(20)))
    assert fmean(guided_losses) < fmean(random_losses) / 2


@pytest.mark.parametrize(
    "family",
    [*MODEL_FAMILIES, *override_family_ranges({"long_run": {"depth": [4, 6]}})],
)
@pytest.mark.parametrize("known", [0, 1, 10])
def test_proposals_are_unique_within_bounds_and_reproducible(family, known):
    trials = family.draw(known, 7)
    proposals = propose_hyperparameters(family, trials, 30, 7)
    assert len({*trials, *proposals}) == known + 30
    assert propose_hyperparameters(family, trials, 4, 7) == proposals[:4]
    for params in proposals:
        assert (params.family, params.trees, params.seed) == (
            family.name,
            family.trees,
            7,
        )
        assert type(params.depth) is type(params.min_leaf_rows) is int
        for name in HYPERPARAMETER_NAMES:
            bounds = getattr(family, name)
            value = getattr(params, name)
            assert bounds[0] <= value <= bounds[1] if bounds else value is None


def test_proposals_repeat_only_after_search_space_is_exhausted():
    assert (
        propose_hyperparameters(
            FIXED_FAMILY, FIXED_FAMILY.draw(1), 2, Hyperparameters.seed
        )
        == [FIXED_FAMILY.typical()] * 2
    )
    family = replace(FIXED_FAMILY, depth=(3, 5))
    depths = [
        params.depth
        for params in propose_hyperparameters(
            family, [family.typical()], 3, Hyperparameters.seed
        )
    ]
    assert sorted(depths[:2]) == [3, 5] and len(depths) == 3
