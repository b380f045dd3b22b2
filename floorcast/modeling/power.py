"""Yeo-Johnson transforms (Biometrika 87(4), 2000), fitted by maximum likelihood on Spark.

With m = ln(1 + |x|), the transform is sign(x) * (exp(p * m) - 1) / p, where the power p is lambda
for x >= 0 and 2 - lambda for x < 0. The log-likelihood is concave in lambda, so the maximum is
bracketed by the neighbours of the best value evaluated so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from floorcast.functions.numbers import finite, is_finite
from floorcast.functions.sql import alias_agg_columns, array_of, literal, alias_exprs
from floorcast.modeling.skew import SKEW_THRESHOLD, skew_profile
from floorcast.operators.frames import create_small_dataframe, with_expressions
from floorcast.storage.catalog import POWER_FITS

LAMBDA_TOLERANCE = 1e-4

_INITIAL_LAMBDAS = (-4.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0, 4.0)


def _exponent_for_sign(power_lambda: float, sign: float) -> float:
    return power_lambda if sign > 0 else 2 - power_lambda


def _power_expr(magnitude: str, power: float) -> str:
    return (
        f"expm1({literal(power)} * {magnitude}) / {literal(power)}"
        if power
        else magnitude
    )


def _inverse_power_expr(transformed: str, power: float) -> str:
    """Invert `_power_expr`. Spark's `log1p` returns null exactly where no inverse exists."""
    return (
        f"log1p({literal(power)} * {transformed}) / {literal(power)}"
        if power
        else transformed
    )


@dataclass(frozen=True)
class PowerFit:
    """A column's fitted lambda, with the mean and standard deviation of its transformed values."""

    column_name: str
    value_count: int
    power_lambda: float
    fit_mean: float
    fit_std: float
    log_likelihood: float
    centre: float = 0.0
    """The magnitude m that transforms to the mean, if known.

    Far from zero, a negative power saturates the transform, so subtracting the mean would cause
    catastrophic cancellation. Measuring from the centre gives that difference directly.
    """

    def forward(self, value: str) -> str:
        """Return a SQL expression that transforms and standardises `value`."""

        def deviation_expr(sign: int) -> str:
            power, origin, scale, shift = self._branch(sign)
            return f"{scale} * {_power_expr(f'(log1p(abs({value})) - {origin})', power)} - {shift}"

        return f"(if({value} >= 0, {deviation_expr(1)}, {deviation_expr(-1)}) / {literal(self.fit_std)})"

    def inverse(self, value: str) -> str:
        """Return a SQL expression that inverts `forward`; null outside the transform's range."""
        deviation = f"({value}) * {literal(self.fit_std)}"

        def abs_value_expr(sign: int) -> str:
            power, origin, scale, shift = self._branch(sign)
            return f"expm1({origin} + {_inverse_power_expr(f'({deviation} + {shift}) / {scale}', power)})"

        return f"if({deviation} + {literal(self.fit_mean)} >= 0, {abs_value_expr(1)}, -{abs_value_expr(-1)})"

    def _branch(self, sign: int) -> tuple[float, str, str, str]:
        """Return the power, origin, scale and shift for one sign of x.

        They satisfy: transform - mean = scale * _power_expr(m - origin, power) - shift.
        """
        power = _exponent_for_sign(self.power_lambda, sign)
        origin = self.centre if sign * self.fit_mean > 0 else 0.0
        scale = sign * math.exp(power * origin)
        shift = 0.0 if origin else self.fit_mean
        return power, literal(origin), literal(scale), literal(shift)


class PowerTransforms:
    """Fitted transforms for a table's skewed columns. Other columns pass through unchanged."""

    def __init__(self, fits: Iterable[PowerFit]) -> None:
        self.fits = {fit.column_name: fit for fit in fits}

    @classmethod
    def from_frame(cls, fits: DataFrame) -> PowerTransforms:
        return cls(PowerFit(**row.asDict()) for row in fits.collect())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per fitted column."""
        return create_small_dataframe(
            spark, map(astuple, self.fits.values()), POWER_FITS.schema
        )

    def forward(self, column: str) -> str:
        """Return a SQL expression for `column` on the model scale. Infinities count as missing."""
        fit = self.fits.get(column)
        if fit is None:
            return finite(column)
        return f"if({is_finite(column)}, {fit.forward(column)}, NULL)"

    def inverse(self, column: str, value: str) -> str:
        """Return a SQL expression that maps `value` back to the original scale of `column`.

        The result is null if the value has no finite inverse.
        """
        fit = self.fits.get(column)
        return finite(fit.inverse(value) if fit else value)

    def apply(self, df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
        """Replace `columns` with their transformed values; by default, all fitted ones in `df`."""
        if columns is None:
            columns = [name for name in df.columns if name in self.fits]
        return with_expressions(df, **{name: self.forward(name) for name in columns})


@dataclass
class _LambdaSearch:
    """State of the lambda search for one column.

    To avoid losing the variance to rounding error, tasks measure magnitudes from `anchor`, the
    point of the column's range nearest to zero. The driver restores the exact scale and shift.
    """

    column: str
    value_count: int
    anchor: float
    tried: dict[float, PowerFit] = field(default_factory=dict)

    @property
    def anchor_magnitude(self) -> float:
        return math.log1p(abs(self.anchor))

    @property
    def best(self) -> PowerFit:
        fits = self.tried.values()
        return max(fits, key=lambda fit: (fit.log_likelihood, -abs(fit.power_lambda)))

    def record(self, moments: Row) -> None:
        exponent = moments.exponent
        sign = math.copysign(1, self.anchor or moments.mean)
        abs_mean = abs(moments.mean)
        power = _exponent_for_sign(exponent, sign)
        magnitude = self.anchor_magnitude
        try:
            scale = math.exp(power * magnitude)
            transformed_anchor = (
                math.expm1(power * magnitude) / power if power else magnitude
            )
            mean = sign * transformed_anchor + scale * moments.mean
            centre = magnitude + (
                math.log1p(power * abs_mean) / power if power else abs_mean
            )
            std = scale * math.sqrt(moments.variance)
            log_likelihood = (
                exponent - 1
            ) * moments.signed_logs - self.value_count * math.log(std)
        except (OverflowError, ValueError):
            mean = centre = std = log_likelihood = math.nan
        if not math.isfinite(log_likelihood + mean):
            log_likelihood = -math.inf
        self.tried[exponent] = PowerFit(
            self.column, self.value_count, exponent, mean, std, log_likelihood, centre
        )

    def next_lambdas(self, tolerance: float) -> list[float]:
        """Return the next lambdas to try; empty once the best is bracketed within `tolerance`."""
        if not self.tried:
            return list(_INITIAL_LAMBDAS)
        best = self.best.power_lambda
        low = max((value for value in self.tried if value < best), default=None)
        high = min((value for value in self.tried if value > best), default=None)
        if low is None or high is None:
            return [best * 2**doublings for doublings in range(1, 7)]
        abs_tolerance = tolerance * max(1.0, abs(best))
        if max(best - low, high - best) <= abs_tolerance:
            return []
        # Geometric steps around the parabola's peak bracket the maximum at the scale of the
        # interpolation error. The two midpoints guarantee progress when the parabola fits poorly.
        peak = self._parabola_peak(low, best, high)
        steps = [
            sign * 0.9 * abs_tolerance * 5**i for i in range(5) for sign in (-1, 1)
        ]
        candidates = {
            peak,
            *(peak + step for step in steps),
            (low + best) / 2,
            (best + high) / 2,
        }
        return sorted(
            value for value in candidates if low < value < high and value != best
        )

    def _parabola_peak(self, low: float, best: float, high: float) -> float:
        left, middle, right = (
            self.tried[value].log_likelihood for value in (low, best, high)
        )
        rise = (middle - left) / (best - low)
        fall = (middle - right) / (high - best)
        if not 0 < rise + fall < math.inf:
            return best
        return (low + best) / 2 + (high - low) / 2 * rise / (rise + fall)


def _evaluate_lambdas(
    df: DataFrame, searches: Sequence[_LambdaSearch], lambdas: Sequence[list[float]]
) -> None:
    """Evaluate every column's candidate lambdas in one pass and record them in `searches`."""
    values_expr = array_of(f"double({search.column})" for search in searches)
    anchors_expr = array_of(literal(search.anchor_magnitude) for search in searches)
    lambdas_expr = array_of(
        array_of(map(literal, candidates)) for candidates in lambdas
    )
    transformed_df = (
        df.selectExpr(f"posexplode({values_expr}) AS (search_no, x)")
        .filter(is_finite("x"))
        .selectExpr(
            "search_no",
            *alias_exprs(side="if(x >= 0, 1D, -1D)", magnitude="log1p(abs(x))"),
        )
        .selectExpr("*", f"magnitude - {anchors_expr}[search_no] AS beyond_anchor")
        .selectExpr("*", f"explode({lambdas_expr}[search_no]) AS exponent")
        .selectExpr("*", "if(side > 0, exponent, 2 - exponent) AS p")
        .selectExpr(
            "*", "side * if(p = 0, beyond_anchor, expm1(p * beyond_anchor) / p) AS y"
        )
    )
    moments_df = transformed_df.groupBy("search_no", "exponent").agg(
        *alias_agg_columns(
            mean="avg(y)", variance="var_pop(y)", signed_logs="sum(side * magnitude)"
        )
    )
    for row in moments_df.collect():
        searches[row.search_no].record(row)


def fit_power_transforms(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = SKEW_THRESHOLD,
    tolerance: float = LAMBDA_TOLERANCE,
) -> PowerTransforms:
    """Fit a transform for each skewed column in `columns`, in about five shared aggregation passes.

    `df` is read once per pass, so it should be checkpointed.
    """
    skewed_profiles: Mapping[str, Row] = {
        row.column_name: row
        for row in skew_profile(df, columns, threshold)
        .filter("needs_transform")
        .collect()
    }
    searches = [
        _LambdaSearch(
            name, row.value_count, anchor=min(max(0.0, row.min_value), row.max_value)
        )
        for name in columns
        if (row := skewed_profiles.get(name))
    ]
    while pending := [search for search in searches if search.next_lambdas(tolerance)]:
        _evaluate_lambdas(
            df, pending, [search.next_lambdas(tolerance) for search in pending]
        )
    return PowerTransforms(
        search.best for search in searches if math.isfinite(search.best.log_likelihood)
    )
