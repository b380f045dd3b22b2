"""Compute budgets for feature selection and hyperparameter tuning."""

from __future__ import annotations

from dataclasses import dataclass

from floorcast.modeling.splits import NUM_FOLDS


@dataclass(frozen=True)
class Budget:
    """Limits on the candidate models fitted for comparison. They never shrink the final model."""

    trials: int = 40
    """Number of hyperparameter trials per label and model family."""
    folds: int = NUM_FOLDS
    """Number of folds to use. The latest are preferred, as they have the most training rows."""
    shuffles: int = 10
    """Number of permutations per feature when measuring permutation importance."""
    search_trees: int | None = None
    """Maximum number of trees when scoring a trial, offset by a higher learning rate."""
    probe_trees: int | None = None
    """Like `search_trees`, but for the models that measure feature importance."""
    halving: int | None = None
    """Successive halving factor n: rescore the top 1/n with n times the trees, up to full size."""
    wave: int = 10
    """Trials per batch. The first batch is random; later ones are guided by earlier scores."""
    seed: int = 42
    concurrent_fits: int = 8
    """Maximum number of concurrent fits. Trials that share passes over a fold count as one."""

    def __post_init__(self) -> None:
        counts = [
            self.trials,
            self.folds,
            self.shuffles,
            self.wave,
            self.concurrent_fits,
        ]
        counts += [
            limit
            for limit in (self.search_trees, self.probe_trees)
            if limit is not None
        ]
        if min(counts) < 1 or self.folds > NUM_FOLDS:
            raise ValueError(
                f"counts must be positive and folds at most {NUM_FOLDS}: {self}"
            )
        if self.halving is not None and (self.halving < 2 or self.search_trees is None):
            raise ValueError(
                f"halving needs a factor of 2 or more, and search_trees: {self}"
            )


FULL_BUDGET = Budget()
"""The production search: 1,800 fits of 300 to 500 trees, which take hours."""

STAGED_BUDGET = Budget(search_trees=20, halving=5)
"""The same trials and folds with a sixth of the total trees; two per family run at full size."""

BRIEF_BUDGET = Budget(trials=2, search_trees=8)
"""Full feature selection, plus a search on all five folds that finishes in minutes."""

QUICK_BUDGET = Budget(trials=2, folds=2, shuffles=2, search_trees=4, probe_trees=4)
"""A minimal budget for smoke-testing a job, running the same steps on the same rows."""
