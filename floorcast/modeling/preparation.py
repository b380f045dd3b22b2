"""Preprocessing and feature selection, fitted on the training rows before model tuning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from floorcast.columns import FEATURES, LABELS
from floorcast.functions.sql import array_of
from floorcast.modeling.boosting import Hyperparameters, BoostedTrees, Vectorizer
from floorcast.modeling.budget import Budget
from floorcast.modeling.model import FeatureEncoding, LabelModel, TrainingSet
from floorcast.modeling.power_stage import SkewCorrection
from floorcast.modeling.selection import (
    FeatureImportance,
    drop_collinear_features,
    permutation_importance,
    select_features,
)
from floorcast.modeling.splits import Split, expanding_folds, repartition_and_checkpoint
from floorcast.operators.execution import map_concurrently, materialize


class Preparation:
    """Fits power transforms on a split's training rows and selects features on demand."""

    def __init__(
        self,
        split: Split,
        features: Sequence[str] = FEATURES,
        labels: Sequence[str] = LABELS,
    ) -> None:
        self.split = split
        self.features = tuple(features)
        self.labels = tuple(labels)
        self._columns = (*features, *labels)
        train_df = split.rows("train").selectExpr("pos", *self._columns)
        self._train = repartition_and_checkpoint(train_df, split.train_rows)
        self.transforms = SkewCorrection(self._columns).fit(self._train).transforms

    @cached_property
    def transformed_train(self) -> DataFrame:
        return materialize(self.transforms.apply(self._train, self._columns))

    def importances(self, budget: Budget) -> dict[str, list[FeatureImportance]]:
        """Return each label's permutation importances, after dropping collinear features."""
        train_df = self.transformed_train
        candidates = drop_collinear_features(train_df, self.features)
        folds = expanding_folds(self.split.train_rows, budget.folds)
        return permutation_importance(train_df, candidates, self.labels, folds, budget)

    def selected_encodings(self, budget: Budget) -> list[FeatureEncoding]:
        """Return one encoding per label, with its selected features in rank order."""
        return [
            FeatureEncoding(label, tuple(select_features(importances)), self.transforms)
            for label, importances in self.importances(budget).items()
        ]

    def training_sets(self, budget: Budget) -> list[TrainingSet]:
        """Build one training set per label from the split, using the label's selected features."""
        return map_concurrently(
            self.split.table.sparkSession,
            lambda encoding: TrainingSet.from_split(encoding, self.split),
            self.selected_encodings(budget),
        )

    def full_encoding(self, label: str) -> FeatureEncoding:
        """Return an encoding for `label` that uses all features."""
        return FeatureEncoding(label, self.features, self.transforms)

    def full_models(self, params: Hyperparameters) -> list[LabelModel]:
        """Fit one model per label on all features and training rows, sharing feature vectors."""
        train_df = self.transformed_train
        row_count = self.split.train_rows
        features_expr = f"{array_of(self.features)} AS feature_values"
        examples_df = train_df.selectExpr("pos", *self.labels, features_expr)
        shared_vectorizer = Vectorizer.fit(examples_df, self.labels, [row_count])[
            row_count
        ]
        vectors_df = materialize(
            shared_vectorizer.apply(examples_df).select("features", *self.labels)
        )

        def fit_label_model(label: str) -> LabelModel:
            scaler = shared_vectorizer.scales[label]
            vectorizer = Vectorizer(shared_vectorizer.medians, {"label_value": scaler})
            trees = BoostedTrees.fit(vectors_df, label, scaler, params)
            return LabelModel(self.full_encoding(label), vectorizer, params, trees)

        return map_concurrently(train_df.sparkSession, fit_label_model, self.labels)
