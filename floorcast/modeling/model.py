"""Per-label models, bundled with the preprocessing needed to score raw feature rows."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from threading import RLock

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from floorcast.columns import AUCTION_KEY
from floorcast.functions.numbers import finite
from floorcast.functions.sql import alias_agg_columns, array_of, alias_exprs
from floorcast.modeling.boosting import (
    LabelScaler,
    Hyperparameters,
    BoostedTrees,
    Vectorizer,
    with_features,
)
from floorcast.modeling.power import PowerFit, PowerTransforms
from floorcast.modeling.probes import ProbeModel, ProbeDataset, fit_trials
from floorcast.modeling.splits import (
    NUM_FOLDS,
    Fold,
    Split,
    expanding_folds,
    repartition_and_checkpoint,
)
from floorcast.operators.execution import materialize
from floorcast.operators.frames import with_expressions
from floorcast.storage.files import FileSystemClient


@dataclass(frozen=True)
class FeatureEncoding:
    """A model's label and input features, and the power transforms applied to them."""

    label: str
    features: tuple[str, ...]
    transforms: PowerTransforms

    @property
    def feature_values(self) -> str:
        array_expr = array_of(map(self.transforms.forward, self.features))
        return f"CAST({array_expr} AS array<double>)"

    def examples(self, df: DataFrame) -> DataFrame:
        """Encode feature-table rows, indexed by `pos`, as training or test examples."""
        return df.selectExpr(
            *AUCTION_KEY,
            "pos",
            *alias_exprs(
                feature_values=self.feature_values,
                raw_label=self.label,
                label_value=self.transforms.forward(self.label),
            ),
        )


@dataclass(frozen=True)
class LabelModel:
    """A model stored with its own transforms, so refitting them later cannot cause serving skew."""

    encoding: FeatureEncoding
    vectorizer: Vectorizer
    settings: Hyperparameters
    trees: BoostedTrees
    cv_score: float | None = None
    """The cross-validation score, if the hyperparameters were selected by a search."""

    def predict_examples(self, examples_df: DataFrame) -> DataFrame:
        """Add `predicted` on the original label scale; null if the inverse transform fails."""
        scored_df = self.trees.apply(self.vectorizer.apply(examples_df), "predicted")
        inverse_expr = self.encoding.transforms.inverse(
            self.encoding.label, "predicted"
        )
        return with_expressions(scored_df, predicted=inverse_expr).drop("features")

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add `predicted` to rows of the feature table."""
        encoded_df = with_expressions(
            features_df, feature_values=self.encoding.feature_values
        )
        return self.predict_examples(encoded_df).drop("feature_values")

    def save(self, spark: SparkSession, path: str, rmse: float | None = None) -> None:
        """Save the model to a new directory, along with its test RMSE if known."""
        self.trees.ensemble.write().session(spark).save(f"{path}/trees")
        used_columns = {self.encoding.label, *self.encoding.features}
        fits = self.encoding.transforms.fits
        metadata = {
            "label": self.encoding.label,
            "features": self.encoding.features,
            "transforms": [
                asdict(fit) for name, fit in fits.items() if name in used_columns
            ],
            "medians": self.vectorizer.medians,
            **self.trees.scale._asdict(),
            "settings": asdict(self.settings),
            "cv_score": self.cv_score,
            "rmse": rmse,
        }
        FileSystemClient(spark, path).write_json(f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelModel:
        metadata = FileSystemClient(spark, path).read_json(f"{path}/model.json")
        transforms = PowerTransforms(PowerFit(**fit) for fit in metadata["transforms"])
        scaler = LabelScaler(
            **{name: metadata[name] for name in LabelScaler._fields if name in metadata}
        )
        return cls(
            FeatureEncoding(metadata["label"], tuple(metadata["features"]), transforms),
            Vectorizer(tuple(metadata["medians"]), {"label_value": scaler}),
            Hyperparameters(**metadata["settings"]),
            BoostedTrees(
                GBTRegressionModel.read().session(spark).load(f"{path}/trees"), scaler
            ),
            metadata.get("cv_score"),
        )


@dataclass(frozen=True, eq=False)
class PreparedFold:
    """A fold's imputed rows, reusable for fitting and scoring any number of trials."""

    encoding: FeatureEncoding
    fold: Fold
    vectors: DataFrame
    scale: LabelScaler

    def fit(self, params: Hyperparameters) -> BoostedTrees:
        """Fit a persistable model on the fold's training rows."""
        train_df = self.vectors.filter(self.fold.trains_on)
        return BoostedTrees.fit(train_df, "label_value", self.scale, params)

    def score(self, param_sets: Sequence[Hyperparameters]) -> list[float | None]:
        """Return the validation RMSE of each hyperparameter set, fitting all in shared passes."""
        train_df = self.vectors.filter(self.fold.trains_on).select(
            "feature_values", "label_value"
        )
        dataset = ProbeDataset(
            train_df, self.fold.train_rows, {"label_value": self.scale}
        )
        return self.validation_rmse(fit_trials(dataset, param_sets))

    def validation_rmse(
        self, models: Sequence[ProbeModel | BoostedTrees]
    ) -> list[float | None]:
        """Compute each model's validation RMSE on the original label scale, in a single pass."""
        scored_df = self.vectors.filter(self.fold.validates_on)
        prediction_columns = [f"predicted_{i}" for i in range(len(models))]
        for model, column in zip(models, prediction_columns, strict=True):
            scored_df = model.apply(scored_df, column)
        explode_expr = f"posexplode({array_of(prediction_columns)}) AS (number, value)"
        exploded_df = scored_df.selectExpr("raw_label", explode_expr)
        inverse_expr = self.encoding.transforms.inverse(self.encoding.label, "value")
        by_model = with_expressions(exploded_df, predicted=inverse_expr).groupBy(
            "number"
        )
        errors_df = by_model.agg(
            *alias_agg_columns(error=rmse("predicted", "raw_label"))
        )
        return [error for _, error in sorted(errors_df.collect())]


class TrainingSet:
    """A label's training examples, checkpointed for repeated fitting, and its test examples.

    Each fold imputes missing values from its own training rows to avoid leakage from later auctions.
    """

    def __init__(
        self,
        encoding: FeatureEncoding,
        train: DataFrame,
        test: DataFrame,
        train_rows: int,
    ) -> None:
        self.encoding = encoding
        self.train = repartition_and_checkpoint(train, train_rows)
        self.test = test
        self.train_rows = train_rows
        self._vectorizers: dict[int, Vectorizer] = {}
        self._for_refits: dict[Fold, PreparedFold] = {}
        self._lock = RLock()

    @classmethod
    def from_split(cls, encoding: FeatureEncoding, split: Split) -> TrainingSet:
        train_df, test_df = (
            encoding.examples(split.rows(subset)) for subset in ("train", "test")
        )
        return cls(encoding, train_df, test_df, split.train_rows)

    @cached_property
    def version(self) -> str:
        """A fingerprint of the training data and inverse transform behind the validation scores."""
        row_hash = (
            "xxhash64(to_json(struct(pos, feature_values, raw_label, label_value)))"
        )
        count_and_checksum = self.train.selectExpr(
            "count(*)", f"bit_xor({row_hash})"
        ).first()
        inverse_expr = self.encoding.transforms.inverse(self.encoding.label, "value")
        return hashlib.sha256(
            repr((*count_and_checksum, inverse_expr)).encode()
        ).hexdigest()[:32]

    @cached_property
    def baselines(self) -> dict[Fold, float]:
        """Each fold's validation RMSE for a baseline that predicts the mean training label."""

        def build_rmse_expr(fold: Fold) -> str:
            train_filter, validation_filter = (
                f"FILTER (WHERE {predicate})"
                for predicate in (fold.trains_on, fold.validates_on)
            )
            bias = f"avg(raw_label) {validation_filter} - avg(raw_label) {train_filter}"
            return f"sqrt(var_pop(raw_label) {validation_filter} + pow({bias}, 2))"

        folds = expanding_folds(self.train_rows)
        errors = (
            self.train.selectExpr(*map(build_rmse_expr, folds)).first() if folds else ()
        )
        return dict(zip(folds, errors, strict=True))

    def _vectorizer(self, fold: Fold) -> Vectorizer:
        """Return the fold's vectorizer, fitting it on first use.

        A single pass covers all folds, but a fit on the full training set skips the per-fold work.
        """
        with self._lock:
            if fold.train_rows not in self._vectorizers:
                folds = (
                    expanding_folds(self.train_rows) if fold.validation_rows else [fold]
                )
                required_cutoffs = {self.train_rows, *(f.train_rows for f in folds)}
                missing_cutoffs = sorted(required_cutoffs.difference(self._vectorizers))
                self._vectorizers |= Vectorizer.fit(
                    self.train, ["label_value"], missing_cutoffs
                )
            return self._vectorizers[fold.train_rows]

    def prepare(self, fold: Fold) -> PreparedFold:
        """Impute a fold's missing values and build its feature vectors.

        Vectors for the full training set are materialized to truncate the lineage for the many jobs
        of a fit. This happens only once, regardless of how many models are fitted on them.
        """
        vectorizer = self._vectorizer(fold)
        fold_df = self.train.filter(f"{fold.trains_on} OR {fold.validates_on}")
        imputed_df = with_expressions(fold_df, feature_values=vectorizer.filled)
        vectors_df = with_features(imputed_df, "feature_values")
        scaler = vectorizer.scales["label_value"]
        if fold.validation_rows:
            return PreparedFold(self.encoding, fold, vectors_df, scaler)
        with self._lock:
            if fold not in self._for_refits:
                materialized_df = materialize(
                    vectors_df.select("pos", "features", "raw_label", "label_value")
                )
                self._for_refits[fold] = PreparedFold(
                    self.encoding, fold, materialized_df, scaler
                )
            return self._for_refits[fold]

    def fit(
        self,
        params: Hyperparameters,
        fold: Fold | None = None,
        cv_score: float | None = None,
    ) -> LabelModel:
        """Fit on all training examples, or only on the training rows of `fold` if given."""
        fold = fold or Fold(NUM_FOLDS, self.train_rows, validation_rows=0)
        trees = self.prepare(fold).fit(params)
        return LabelModel(
            self.encoding, self._vectorizer(fold), params, trees, cv_score
        )


def rmse(predicted: str, actual: str) -> str:
    """Return a SQL aggregate for the root mean squared error; null if any prediction is null."""
    rmse_expr = f"sqrt(avg(pow({predicted} - {actual}, 2)))"
    return f"if(count({predicted}) = count(*), {finite(rmse_expr)}, NULL)"
