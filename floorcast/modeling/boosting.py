"""Gradient-boosted trees with squared-error loss on MLlib, with three hyperparameter families."""

from __future__ import annotations

import json
import math
import random
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.functions.sql import alias_agg_columns, array_of, literal
from floorcast.operators.frames import with_expressions

# MLlib fits each tree to twice the residual, so halve the step size to get the usual learning rate.
_STEP_PER_RATE = 1 / 2

# Doubling the residuals quadruples the gain. Per unit of penalty, a split must therefore reduce its
# node's mean squared error by 1/512 of the label variance.
_GAIN_PER_PENALTY = 1 / 128

# Match tree headers and nodes in MLlib's debug string, which prints numbers at full precision.
_TREE_PATTERN = re.compile(r"Tree \d+ \(weight (\S+)\):")
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Hyperparameters:
    family: str
    trees: int
    learning_rate: float
    depth: int
    min_leaf_rows: int
    row_share: float = 1.0
    feature_share: float = 1.0
    split_penalty: float | None = None
    """Optional penalty that sets the minimum gain required for a split."""
    seed: int = 42

    def shortened(self, num_trees: int | None) -> Hyperparameters:
        """Return a cheaper proxy capped at `num_trees`, raising the learning rate to compensate."""
        num_trees = min(self.trees, num_trees or self.trees)
        learning_rate = min(1.0, self.learning_rate * math.sqrt(self.trees / num_trees))
        return replace(self, trees=num_trees, learning_rate=learning_rate)

    @property
    def min_gain(self) -> float:
        return (self.split_penalty or 0) * _GAIN_PER_PENALTY

    def to_json(self) -> str:
        return json.dumps(
            {key: value for key, value in asdict(self).items() if value is not None}
        )

    def parameters(self, regressor: GBTRegressor) -> dict[Param, float | str]:
        return {
            regressor.maxIter: self.trees,
            regressor.stepSize: self.learning_rate * _STEP_PER_RATE,
            regressor.maxDepth: self.depth,
            regressor.minInstancesPerNode: self.min_leaf_rows,
            regressor.subsamplingRate: float(self.row_share),
            regressor.featureSubsetStrategy: str(float(self.feature_share)),
            regressor.minInfoGain: self.min_gain,
            regressor.seed: self.seed,
        }


@dataclass(frozen=True)
class Family:
    """A search space with a fixed tree count and inclusive ranges for the other hyperparameters."""

    name: str
    trees: int
    depth: tuple[int, int]
    min_leaf_rows: tuple[int, int] = (10, 30)
    row_share: tuple[float, float] = (0.5, 0.8)
    learning_rate: tuple[float, float] = (0.01, 0.05)
    feature_share: tuple[float, float] = (0.6, 0.8)
    split_penalty: tuple[float, float] | None = None

    def typical(self, seed: int = Hyperparameters.seed) -> Hyperparameters:
        """Return the hyperparameters at the midpoint of every range."""
        return Hyperparameters(
            self.name,
            self.trees,
            learning_rate=sum(self.learning_rate) / 2,
            depth=sum(self.depth) // 2,
            min_leaf_rows=sum(self.min_leaf_rows) // 2,
            row_share=sum(self.row_share) / 2,
            feature_share=sum(self.feature_share) / 2,
            split_penalty=self.split_penalty and sum(self.split_penalty) / 2,
            seed=seed,
        )

    def draw(
        self, count: int, seed: int = Hyperparameters.seed
    ) -> list[Hyperparameters]:
        """Sample random hyperparameters. For a given seed, a larger count extends the same list."""
        rng = random.Random(f"{self.name}/{seed}")
        return [
            Hyperparameters(
                self.name,
                self.trees,
                learning_rate=rng.uniform(*self.learning_rate),
                depth=rng.randint(*self.depth),
                min_leaf_rows=rng.randint(*self.min_leaf_rows),
                row_share=rng.uniform(*self.row_share),
                feature_share=rng.uniform(*self.feature_share),
                split_penalty=self.split_penalty and rng.uniform(*self.split_penalty),
                seed=seed,
            )
            for _ in range(count)
        ]


# MLlib has no penalty on leaf values, so every family is regularised by its minimum leaf size.
MODEL_FAMILIES = (
    Family("small_leaves", trees=300, depth=(3, 4)),
    Family(
        "subsampled",
        trees=300,
        depth=(3, 5),
        min_leaf_rows=(5, 15),
        split_penalty=(0.1, 5.0),
    ),
    Family(
        "long_run", trees=500, depth=(3, 5), min_leaf_rows=(5, 15), row_share=(1.0, 1.0)
    ),
)


def override_family_ranges(
    ranges: Mapping[str, Mapping[str, int | Sequence[float]]],
) -> tuple[Family, ...]:
    """Return the named `MODEL_FAMILIES` with overrides, e.g. `{"long_run": {"depth": [4, 6]}}`."""
    families_by_name = {family.name: family for family in MODEL_FAMILIES}
    return tuple(
        replace(families_by_name[name], **overrides)
        for name, overrides in ranges.items()
    )


class LabelScaler(NamedTuple):
    """A label's mean and standard deviation on the training rows.

    Trees are fitted on the standardised label, so a tree with an empty row subsample predicts
    the mean, and split penalties are comparable across labels.
    """

    mean: float = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class Vectorizer:
    """Builds MLlib's `features` vector from the `feature_values` array, which may contain nulls.

    MLlib's trees reject missing values, so each is imputed with the feature's training median. An
    auction with a missing feature is then scored like a typical one, while the missing-value
    indicators still expose the missingness. Also stores each label's scaler for the same rows.
    """

    medians: tuple[float, ...]
    scales: dict[str, LabelScaler]

    @classmethod
    def fit(
        cls, train_df: DataFrame, labels: Sequence[str], cutoffs: Sequence[int]
    ) -> dict[int, Vectorizer]:
        """Fit one vectorizer per cutoff on the rows with `pos < cutoff`, in a single pass."""

        def aggregate_per_cutoff(agg_expr: str) -> str:
            return array_of(
                f"coalesce({agg_expr} FILTER (WHERE pos < {cutoff}), 0D)"
                for cutoff in cutoffs
            )

        explode_expr = f"posexplode(concat({array_of(labels)}, feature_values)) AS (element, value)"
        agg_columns = alias_agg_columns(
            medians=aggregate_per_cutoff("percentile_approx(value, 0.5, 1000)"),
            means=aggregate_per_cutoff("avg(value)"),
            spreads=aggregate_per_cutoff("stddev_pop(value)"),
        )
        stats = sorted(
            train_df.selectExpr("pos", explode_expr)
            .groupBy("element")
            .agg(*agg_columns)
            .collect()
        )
        return {
            # MLlib needs at least one feature, so an empty selection becomes a single constant.
            # Rounding removes floating-point noise that summation order introduces in the scalers.
            cutoff: cls(
                tuple(row.medians[i] for row in stats[len(labels) :]) or (0.0,),
                {
                    label: LabelScaler(
                        round(row.means[i], 9), round(row.spreads[i], 9) or 1.0
                    )
                    for label, row in zip(labels, stats)
                },
            )
            for i, cutoff in enumerate(cutoffs)
        }

    @property
    def filled(self) -> str:
        """The SQL expression for `feature_values` with nulls imputed by the medians."""
        return f"""zip_with(feature_values, {array_of(map(literal, self.medians))},
                            (value, median) -> coalesce(value, median))"""

    def apply(self, examples_df: DataFrame) -> DataFrame:
        return with_features(examples_df, self.filled)


def with_features(examples_df: DataFrame, array_expr: str) -> DataFrame:
    """Add MLlib's `features` vector from an array expression that contains no nulls."""
    return examples_df.withColumn("features", array_to_vector(F.expr(array_expr)))


class DecisionTable(NamedTuple):
    """A shallow tree compiled to a lookup table, whose size doubles with every split."""

    splits: list[tuple[int, float]]
    """The (feature index, threshold) of each split. Values at or below the threshold go left."""
    outputs: np.ndarray
    """The tree's contribution to a prediction. Bit k of the index is set if split k goes left."""

    @classmethod
    def of(cls, debug_string: str, weight: float) -> DecisionTable:
        nodes = _NODE_PATTERN.findall(debug_string)
        splits = [
            (int(index), float(threshold))
            for index, threshold, leaf_value in nodes
            if not leaf_value
        ]
        bitmasks = np.arange(1 << len(splits))
        node_iter = iter(nodes)
        bit_positions = iter(range(len(splits)))

        def parse_subtree() -> np.ndarray:
            if leaf_value := next(node_iter)[-1]:
                return np.full(len(bitmasks), float(leaf_value) * weight)
            return np.where(
                bitmasks >> next(bit_positions) & 1, parse_subtree(), parse_subtree()
            )

        return cls(splits, parse_subtree())


@dataclass(frozen=True)
class BoostedTrees:
    """A boosted-tree ensemble fitted on a label standardised by `scale`."""

    ensemble: GBTRegressionModel
    scale: LabelScaler

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        label: str,
        scaler: LabelScaler,
        params: Hyperparameters,
    ) -> BoostedTrees:
        """Fit on rows already transformed by a `Vectorizer`."""
        label_expr = (
            f"({label} - {literal(scaler.mean)}) / {literal(scaler.spread)} AS label"
        )
        regressor = GBTRegressor()
        train_df = examples_df.selectExpr("features", label_expr)
        return cls(regressor.fit(train_df, params.parameters(regressor)), scaler)

    @property
    def count(self) -> int:
        return self.ensemble.getNumTrees

    @property
    def learning_rate(self) -> float:
        return self.ensemble.getStepSize() / _STEP_PER_RATE

    @property
    def split_penalty(self) -> float | None:
        return self.ensemble.getMinInfoGain() / _GAIN_PER_PENALTY or None

    @cached_property
    def tables(self) -> list[DecisionTable]:
        """One lookup table per tree, in the label's units. Intended for trees up to depth four."""
        _, *parts = _TREE_PATTERN.split(self.ensemble.toDebugString)
        tables = [
            DecisionTable.of(debug_string, float(weight) * self.scale.spread)
            for weight, debug_string in zip(parts[::2], parts[1::2], strict=True)
        ]
        if (
            sum(2 * len(table.splits) + 1 for table in tables)
            != self.ensemble.totalNumNodes
        ):
            raise RuntimeError(
                "the description of the trees does not list all their splits"
            )
        return tables

    def apply(self, examples_df: DataFrame, output: str) -> DataFrame:
        """Add the prediction column to rows already transformed by a `Vectorizer`."""
        mean, stddev = map(literal, self.scale)
        output_exprs = {output: f"prediction * {stddev} + {mean}"}
        return with_expressions(
            self.ensemble.transform(examples_df), **output_exprs
        ).drop("prediction")
