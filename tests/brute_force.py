"""NumPy reference implementations of the statistics, written directly from their definitions."""

import numpy as np


def yeo_johnson(values: np.ndarray, power: float) -> np.ndarray:
    def box_cox_1p(magnitude: np.ndarray, exponent: float) -> np.ndarray:
        return (
            ((1 + magnitude) ** exponent - 1) / exponent
            if exponent
            else np.log1p(magnitude)
        )

    x = np.asarray(values, dtype=np.longdouble)
    return box_cox_1p(np.maximum(x, 0), power) - box_cox_1p(
        np.maximum(-x, 0), 2 - power
    )


def log_likelihood(values: np.ndarray, power: float) -> float:
    signed_log_sum = np.sum(np.sign(values) * np.log1p(np.abs(values)))
    variance = yeo_johnson(values, power).var()
    return float(-len(values) / 2 * np.log(variance) + (power - 1) * signed_log_sum)


def maximizes_likelihood(values: np.ndarray, power: float) -> bool:
    """Check that `power` is near a local maximum of the log-likelihood (global, by concavity)."""
    step = 0.0005 * max(1, abs(power))
    neighbour_likelihoods = (
        log_likelihood(values, power + sign * step) for sign in (-1, 1)
    )
    return log_likelihood(values, power) > max(neighbour_likelihoods)


def rmse(predicted: np.ndarray | float, actual: np.ndarray) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))
