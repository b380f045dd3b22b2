"""Critical values of Student's t distribution, which Spark SQL does not provide.

Uses formulas 26.7.3 to 26.7.5 of Abramowitz and Stegun, Handbook of Mathematical Functions.
"""

import math
from functools import cache
from statistics import NormalDist

from floorcast.functions.sql import array_of, literal, sum_of

# Beyond this many degrees of freedom the asymptotic series is accurate to nine digits.
_MAX_EXACT_DEGREES = 100


def _central_probability(angle: float, degrees: int) -> float:
    """Return P(|T| < sqrt(degrees) * tan(angle))."""
    is_odd = degrees % 2
    total, term = 0.0, math.cos(angle) ** is_odd
    for power in range(is_odd, degrees - 1, 2):
        total += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    series = math.sin(angle) * total
    return (angle + series) * 2 / math.pi if is_odd else series


@cache
def _exact_critical_value(degrees: int, alpha: float) -> float:
    low, high = 0.0, math.pi / 2
    while high - low > 1e-14:
        mid = (low + high) / 2
        if _central_probability(mid, degrees) < 1 - alpha:
            low = mid
        else:
            high = mid
    return math.sqrt(degrees) * math.tan(low)


def critical_t(degrees: str, alpha: float = 0.05) -> str:
    """Return the two-sided critical t value at level `alpha`, or null if `degrees` is below 1."""
    z = NormalDist().inv_cdf(1 - alpha / 2)
    coefficients = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    series = sum_of(
        f"{literal(coefficient)} * pow({degrees}, {-power})"
        for power, coefficient in enumerate(coefficients)
    )
    exact_values = array_of(
        literal(_exact_critical_value(dof, alpha))
        for dof in range(1, _MAX_EXACT_DEGREES + 1)
    )
    return (
        f"CASE WHEN {degrees} > {_MAX_EXACT_DEGREES} THEN {series} "
        f"ELSE get({exact_values}, int({degrees}) - 1) END"
    )
