"""Gradient descent optimiser shared by the small models that are fitted on bounded samples."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with default decay rates. Updates `values` in place."""

    def __init__(self, values: np.ndarray, rate: float) -> None:
        self.values = values
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        m_hat = self._mean / (1 - 0.9**self._steps)
        v_hat = self._square / (1 - 0.999**self._steps)
        self.values -= self._rate * m_hat / (np.sqrt(v_hat) + 1e-8)
