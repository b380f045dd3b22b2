"""Yeo-Johnson transforms as a persistable MLlib pipeline stage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasThreshold, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from floorcast.modeling.power import (
    LAMBDA_TOLERANCE,
    PowerFit,
    PowerTransforms,
    fit_power_transforms,
)
from floorcast.modeling.skew import SKEW_THRESHOLD
from floorcast.operators.frames import with_expressions


class SkewCorrectionModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each fitted column in a DataFrame with its transformed, standardised values."""

    fits = Param(
        Params._dummy(), "fits", "the fit of each skewed column", TypeConverters.toList
    )

    @property
    def transforms(self) -> PowerTransforms:
        return PowerTransforms(PowerFit(**fit) for fit in self.getOrDefault(self.fits))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.transforms.apply(dataset)

    def restore(self, dataset: DataFrame) -> DataFrame:
        """Invert `transform`. Values with no finite inverse become null."""
        transforms = self.transforms
        fitted_columns = transforms.fits.keys() & dataset.columns
        return with_expressions(
            dataset, **{name: transforms.inverse(name, name) for name in fitted_columns}
        )


class SkewCorrection(
    Estimator[SkewCorrectionModel],
    HasInputCols,
    HasThreshold,
    HasTol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits the `columns` whose skewness exceeds `threshold`, each lambda to within `tolerance`."""

    def __init__(
        self,
        columns: Sequence[str] = (),
        threshold: float = SKEW_THRESHOLD,
        tolerance: float = LAMBDA_TOLERANCE,
    ) -> None:
        super().__init__()
        self._set(inputCols=list(columns), threshold=threshold, tol=tolerance)

    def _fit(self, dataset: DataFrame) -> SkewCorrectionModel:
        fit_args = self.getInputCols(), self.getThreshold(), self.getTol()
        transforms = fit_power_transforms(dataset, *fit_args)
        return SkewCorrectionModel()._set(
            fits=[asdict(fit) for fit in transforms.fits.values()]
        )
