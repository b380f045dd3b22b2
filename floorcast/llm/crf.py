"""A linear-chain conditional random field with two states, trained from partial labels."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from floorcast.llm.descent import Adam

UNLABELLED = -1


def forward_backward(
    emissions: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the state marginals at each position and the expected transition counts.

    `emissions` holds potentials indexed by position, sequence and state; `mask` is false at padding.
    """
    potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for t in range(1, len(emissions)):
        forward[t] *= _normalise(forward[t - 1]) @ potentials
    counts = np.zeros((2, 2))
    for t in range(len(emissions) - 1, 0, -1):
        weighted_beta = (emissions[t] * backward[t])[mask[t]]
        alpha = forward[t - 1, mask[t]]
        beta = weighted_beta @ potentials.T
        counts += (
            (alpha / (alpha * beta).sum(axis=1, keepdims=True)).T
            @ weighted_beta
            * potentials
        )
        backward[t - 1, mask[t]] = _normalise(beta)
    return _normalise(forward * backward) * mask[..., None], counts


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / (values[..., :1] + values[..., 1:])


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores `features @ weights` at positions labelled 1, plus `transitions` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        weight_penalty: float = 3e-5,
        transition_penalty: float = 1e-3,
        steps: int = 80,
    ) -> LinearChainCRF:
        """Maximise the marginal likelihood of the known labels of ragged sequences.

        The likelihood gradient is the expectation with known labels clamped minus the unconstrained
        one. Transitions are regularised more strongly, so they only affect ambiguous positions.
        """
        lengths = np.diff(offsets)
        mask = np.arange(lengths.max(initial=0))[:, None] < lengths
        rows = np.where(mask, offsets[:-1] + np.arange(len(mask))[:, None], 0)
        allowed = np.stack([labels[rows] != 1, labels[rows] != 0], axis=-1)
        optimiser = Adam(np.zeros(features.shape[1] + 4), rate=0.5)
        weights = optimiser.values[:-4]
        transitions = optimiser.values[-4:].reshape(2, 2)
        penalty = np.repeat([weight_penalty, transition_penalty], [len(weights), 4])
        for _ in range(steps if len(labels) else 0):
            sqrt_odds = np.exp(np.clip(features @ weights, -60, 60) / 2)[rows]
            emissions = np.stack([1 / sqrt_odds, sqrt_odds], axis=-1)
            free_marginals, free_counts = forward_backward(emissions, mask, transitions)
            clamped_marginals, clamped_counts = forward_backward(
                emissions * allowed, mask, transitions
            )
            residuals = (free_marginals - clamped_marginals)[..., 1].T[mask.T]
            gradient = np.append(
                residuals @ features, free_counts - clamped_counts
            ) / len(labels)
            optimiser.step(gradient + penalty * optimiser.values)
        return cls(weights, transitions)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi labelling of each ragged sequence. Ties resolve to state 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        # With two states, the trellis is one number per position: the margin of state 1 over 0.
        margin = (features @ self.weights).tolist()
        states = [False] * len(margin)
        for start, stop in pairwise(offsets.tolist()):
            for t in range(start + 1, stop):
                margin[t] += max(trans_01, margin[t - 1] + trans_11) - max(
                    trans_00, margin[t - 1] + trans_10
                )
            threshold = 0.0
            for t in range(stop - 1, start - 1, -1):
                states[t] = margin[t] > threshold
                threshold = trans_01 - trans_11 if states[t] else trans_00 - trans_10
        return np.array(states, bool)
