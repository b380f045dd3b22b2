"""The cube method of balanced sampling (Deville and Tillé, 2004) for one block of documents.

Inclusion probabilities follow a random walk along directions that preserve both the expected
document count and the expected total size. Each step preserves every document's expected value and
ends on a face of the unit cube, where at least one more probability is fixed at 0 or 1.
"""

from __future__ import annotations

from itertools import product

import numpy as np

NUM_CONSTRAINTS = 2

_TOLERANCE = 1e-9


def find_undecided(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _take_random_step(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row along or against its direction to the cube boundary, without bias."""
    with np.errstate(divide="ignore"):
        to_one = (1 - probs) / np.abs(direction)
        to_zero = probs / np.abs(direction)
    forward_step = np.where(direction > 0, to_one, to_zero).min(axis=-1, keepdims=True)
    backward_step = np.where(direction > 0, to_zero, to_one).min(axis=-1, keepdims=True)
    is_forward = (
        rng.random(forward_step.shape) * (forward_step + backward_step) < backward_step
    )
    updated = probs + np.where(is_forward, forward_step, -backward_step) * direction
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )


def run_triple_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but at most `max_undecided` documents, updating many disjoint triples at once.

    For three documents, the null space of the constraints is the cross product of sizes and ones.
    """
    probs = probs.copy()
    while (
        excess := len(undecided := find_undecided(probs))
        - max(max_undecided, NUM_CONSTRAINTS)
    ) > 0:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)[:excess]
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        probs[triples] = _take_random_step(probs[triples], direction, rng)
    return probs


def run_largest_first_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but at most two documents, largest first, so that those left tend to be small.

    The direction is the largest undecided document's axis, projected onto the null space. The other
    documents compensate for its change, each weighted by its remaining variance.
    """
    probs = probs.copy()
    while len(undecided := find_undecided(probs)) > NUM_CONSTRAINTS:
        stddev = np.sqrt(probs[undecided] * (1 - probs[undecided]))
        basis, _ = np.linalg.qr(np.column_stack([stddev, stddev * sizes[undecided]]))
        movable = np.flatnonzero((basis**2).sum(axis=1) < 1 - 1e-6)
        largest = movable[sizes[undecided][movable].argmax()]
        direction = -basis @ basis[largest]
        direction[largest] += 1
        probs[undecided] = _take_random_step(probs[undecided], stddev * direction, rng)
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to minimise the size error, then the count error."""
    probs, undecided = probs.copy(), find_undecided(probs)

    def rounding_error(choice: tuple[int, ...]) -> tuple[float, float]:
        delta = choice - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    probs[undecided] = min(product((0, 1), repeat=len(undecided)), key=rounding_error)
    return probs
