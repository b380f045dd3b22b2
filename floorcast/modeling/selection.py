"""Feature selection: drop collinear features, then rank the rest by permutation importance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns, array_of, literal, alias_exprs
from floorcast.modeling.boosting import (
    Hyperparameters,
    BoostedTrees,
    Vectorizer,
    with_features,
)
from floorcast.modeling.budget import Budget
from floorcast.modeling.probes import ProbeModel, ProbeDataset, fit_probes
from floorcast.modeling.splits import Fold
from floorcast.operators.correlation import Batches, pairwise_correlations
from floorcast.operators.execution import map_concurrently
from floorcast.operators.frames import create_small_dataframe, with_expressions
from floorcast.operators.permutation import permuted

MAX_CORRELATION = 0.9
SELECTION_SIZE = 30

# Foreign issuers are too rare to rank highly, but are priced differently, so always keep the flag.
MANDATORY_FEATURES = ("is_ky",)

PROBE_HYPERPARAMETERS = Hyperparameters(
    "probe", trees=100, learning_rate=0.05, depth=3, min_leaf_rows=20
)
"""Hyperparameters of the shallow model used to measure permutation importance."""


def compute_collinearity(
    df: DataFrame, features: Sequence[str], threshold: float = MAX_CORRELATION
) -> DataFrame:
    """Return each feature's max absolute correlation with any earlier feature, and a `kept` flag.

    Earlier features are included in the comparison even if they are dropped themselves.
    """
    correlations = pairwise_correlations(df, features).selectExpr(
        "later AS feature", "r"
    )
    all_features_df = create_small_dataframe(
        df.sparkSession, [(name, None) for name in features], "feature string, r double"
    )
    return (
        correlations.unionByName(all_features_df)
        .groupBy("feature")
        .agg(*alias_agg_columns(max_abs_r="max(abs(r))"))
        .selectExpr(
            "feature",
            f"int(array_position({array_of(map(literal, features))}, feature)) AS feature_no",
            "max_abs_r",
            f"(max_abs_r > {literal(threshold)}) IS NOT TRUE AS kept",
        )
    )


def drop_collinear_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the features that `compute_collinearity` marks as `kept`, in input order."""
    retained = {
        row.feature
        for row in compute_collinearity(df, features).filter("kept").collect()
    }
    return [name for name in features if name in retained]


@dataclass(frozen=True)
class FeatureImportance:
    feature: str
    by_fold: tuple[float, ...]
    """Per-fold average increase in mean absolute error (MAE) when the feature is permuted."""

    @property
    def mean(self) -> float:
        return fmean(self.by_fold)


def get_probe_hyperparameters(budget: Budget) -> Hyperparameters:
    return replace(PROBE_HYPERPARAMETERS, seed=budget.seed).shortened(
        budget.probe_trees
    )


def permutation_exprs(fold: Fold, shuffles: int, seed: int) -> list[str]:
    """Build one SQL expression per shuffle that permutes `pos` over a fold's validation rows."""
    offset = f"pos - {fold.train_rows}"
    keys = (f"{seed}/{fold.number}/{shuffle}" for shuffle in range(shuffles))
    return [
        f"{fold.train_rows} + {permuted(offset, fold.validation_rows, key)}"
        for key in keys
    ]


def _join_permuted_rows(
    validation_df: DataFrame,
    vectorizer: Vectorizer,
    models: Mapping[str, ProbeModel | BoostedTrees],
    permutations: Sequence[str],
    used_indices: Sequence[int],
) -> DataFrame:
    """Pair each row's used feature values (`own`) with those of one `donor` row per permutation.

    Each label column holds the row's baseline prediction error, with no feature permuted.
    """
    imputed_df = with_expressions(validation_df, feature_values=vectorizer.filled)
    values_expr = array_of(f"feature_values[{index}]" for index in used_indices)
    predictions_df = with_features(imputed_df, "feature_values")
    for label, model in models.items():
        predictions_df = model.apply(predictions_df, f"intact_{label}")
    error_exprs = {label: f"intact_{label} - {label}" for label in models}
    baseline_df = predictions_df.selectExpr(
        "pos", *alias_exprs(own=values_expr, **error_exprs)
    )
    donors_df = imputed_df.selectExpr(*alias_exprs(donor_pos="pos", donor=values_expr))
    exploded_df = with_expressions(
        baseline_df, donor_pos=f"explode({array_of(permutations)})"
    )
    return exploded_df.join(donors_df, "donor_pos").select("own", "donor", *models)


def _make_error_increase_task(
    models: Mapping[str, ProbeModel | BoostedTrees], used_indices: Sequence[int]
) -> Callable[[Batches], Batches]:
    """Build a `mapInArrow` function that sums the absolute error increase per label and feature.

    Its input is the output of `_join_permuted_rows`. Substituting a donor's value can only flip
    the splits on that feature, so only the trees that use it are re-evaluated, with one lookup
    each, and permuted rows are never materialized. The function is a closure over plain values,
    so executors do not need to import this package.
    """
    position_by_index = {index: position for position, index in enumerate(used_indices)}
    tables = {
        label: [
            (
                [(position_by_index[index], threshold) for index, threshold in splits],
                outputs,
            )
            for splits, outputs in model.tables
        ]
        for label, model in models.items()
    }

    def to_feature_matrix(column: pa.Array) -> np.ndarray:
        values = column.flatten().to_numpy(zero_copy_only=False)
        return np.ascontiguousarray(values.reshape(-1, len(used_indices)).T)

    def compute_deltas(
        label: str, original: np.ndarray, donor: np.ndarray
    ) -> np.ndarray:
        deltas = np.zeros(original.shape)
        for splits, outputs in tables[label]:
            mask_dtype = np.min_scalar_type(len(outputs) - 1).type
            split_mask, flip_masks = 0, defaultdict(int)
            for split_index, (feature, threshold) in enumerate(splits):
                bit = mask_dtype(1 << split_index)
                goes_left = original[feature] <= threshold
                split_mask |= goes_left * bit
                flip_masks[feature] |= (
                    goes_left != (donor[feature] <= threshold)
                ) * bit
            baseline = outputs.take(split_mask)
            for feature, flip_mask in flip_masks.items():
                deltas[feature] += outputs.take(split_mask ^ flip_mask) - baseline
        return deltas

    def reduce_batches(batches: Batches) -> Batches:
        sums = {label: np.zeros(len(used_indices)) for label in tables}
        counts = dict.fromkeys(tables, 0)
        for batch in batches:
            original = to_feature_matrix(batch["own"])
            donor = to_feature_matrix(batch["donor"])
            for label in tables:
                error = batch[label].to_numpy(zero_copy_only=False)
                increases = np.abs(
                    error + compute_deltas(label, original, donor)
                ) - np.abs(error)
                sums[label] += np.nansum(increases, axis=1)
                counts[label] += len(batch) - batch[label].null_count
        for label, increases in sums.items():
            columns = [
                [label] * len(used_indices),
                list(used_indices),
                increases,
                [counts[label]] * len(used_indices),
            ]
            yield pa.record_batch(columns, names=["label", "swapped", "rise", "pairs"])

    return reduce_batches


def _compute_error_increases(
    validation_df: DataFrame,
    vectorizer: Vectorizer,
    models: Mapping[str, ProbeModel | BoostedTrees],
    permutations: Sequence[str],
) -> dict[tuple[str, int], float]:
    """Return the MAE increase by label and feature index, omitting zero and null results.

    The mean is taken over all labelled rows and permutations. A substitution that does not change
    the leaves a row falls into contributes exactly 0.
    """
    tables = [table for model in models.values() for table in model.tables]
    used_indices = sorted({index for table in tables for index, _ in table.splits})
    if not used_indices:
        return {}
    schema = "label string, swapped bigint, rise double, pairs bigint"
    means_df = (
        _join_permuted_rows(
            validation_df, vectorizer, models, permutations, used_indices
        )
        .mapInArrow(_make_error_increase_task(models, used_indices), schema)
        .groupBy("label", "swapped")
        .agg(*alias_agg_columns(rise="try_divide(sum(rise), sum(pairs))"))
    )
    return {
        (label, index): increase
        for label, index, increase in means_df.collect()
        if increase
    }


def permutation_importance(
    train_df: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    folds: Sequence[Fold],
    budget: Budget,
) -> dict[str, list[FeatureImportance]]:
    """Compute permutation importances for each label, in feature order.

    `train_df` must already be transformed and have row numbers in `pos`. Each fold's models and
    imputation medians are fitted on that fold's training rows only.
    """
    if not folds:
        return {label: [] for label in labels}
    spark = train_df.sparkSession
    hyperparameters = get_probe_hyperparameters(budget)
    values_df = train_df.selectExpr(
        "pos", *labels, f"{array_of(features)} AS feature_values"
    )
    vectorizers = Vectorizer.fit(values_df, labels, [fold.train_rows for fold in folds])

    def build_probe_dataset(fold: Fold) -> ProbeDataset:
        vectorizer = vectorizers[fold.train_rows]
        fold_df = with_expressions(
            values_df.filter(fold.trains_on), feature_values=vectorizer.filled
        )
        return ProbeDataset(fold_df, fold.train_rows, vectorizer.scales)

    models_by_fold = dict(
        zip(
            folds,
            fit_probes(list(map(build_probe_dataset, folds)), hyperparameters),
            strict=True,
        )
    )

    def evaluate_fold(fold: Fold) -> dict[tuple[str, int], float]:
        return _compute_error_increases(
            values_df.filter(fold.validates_on),
            vectorizers[fold.train_rows],
            models_by_fold[fold],
            permutation_exprs(fold, budget.shuffles, budget.seed),
        )

    fold_results = map_concurrently(spark, evaluate_fold, folds, budget.concurrent_fits)
    return {
        label: [
            FeatureImportance(
                feature,
                tuple(increases.get((label, index), 0.0) for increases in fold_results),
            )
            for index, feature in enumerate(features)
        ]
        for label in labels
    }


def select_top_features(
    importances: Sequence[FeatureImportance], size: int = SELECTION_SIZE
) -> list[str]:
    """Return up to `size` features with positive importance, highest first, ties in input order."""
    ranked = sorted(
        (item for item in importances if item.mean > 0), key=lambda item: -item.mean
    )
    return [item.feature for item in ranked[:size]]


def select_features(
    importances: Sequence[FeatureImportance], size: int = SELECTION_SIZE
) -> list[str]:
    """Return the top features, followed by mandatory features that were scored but not selected."""
    selected = select_top_features(importances, size)
    unselected = {item.feature for item in importances}.difference(selected)
    return selected + [name for name in MANDATORY_FEATURES if name in unselected]
