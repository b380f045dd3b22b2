"""Store, load and evaluate the champion model for each label."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame

from floorcast.columns import LABELS
from floorcast.functions.sql import array_of, literal, alias_exprs
from floorcast.modeling.model import LabelModel
from floorcast.modeling.model import rmse as rmse_of
from floorcast.operators.execution import map_concurrently
from floorcast.operators.frames import create_small_dataframe, union_all
from floorcast.storage.catalog import ALL_FEATURES
from floorcast.storage.warehouse import Snapshot, Transaction

_DESCRIPTION_SCHEMA = """label_name string, model_family string, tree_count int, learning_rate double,
    split_penalty double, feature_names array<string>, settings string, cv_score double,
    train_rows bigint, test_rows bigint, test_rmse double, baseline_rmse double"""


@dataclass(frozen=True)
class Champion:
    rmse: float | None = None
    """The RMSE a challenger must beat; None until an evaluated model has been promoted."""
    folder: str | None = None
    """The model directory; None if only the score is known, from an imported log."""
    since: str | None = None
    """The date of the training run that promoted the model, if any."""


def get_champion(snapshot: Snapshot, label: str) -> Champion:
    return Champion(**snapshot.note(f"champion/{label}", {}))


def set_champion(transaction: Transaction, label: str, champion: Champion) -> None:
    transaction.set_note(f"champion/{label}", asdict(champion))


def crown(
    transaction: Transaction,
    model: LabelModel,
    rmse: float | None,
    day: date | None = None,
) -> None:
    """Promote a model to champion for its label. If `rmse` is None, keep the previous RMSE."""
    label = model.encoding.label
    folder = transaction.new_folder(f"models/{label}")
    model.save(transaction.spark, transaction.warehouse.path(folder), rmse)
    champion_rmse = get_champion(transaction, label).rmse if rmse is None else rmse
    set_champion(
        transaction, label, Champion(champion_rmse, folder, day and day.isoformat())
    )


def load_models(snapshot: Snapshot) -> dict[str, LabelModel]:
    """Load the champion models, keyed by label. Labels without a saved model are omitted."""

    def load_model(folder: str) -> LabelModel:
        return LabelModel.load(snapshot.spark, snapshot.warehouse.path(folder))

    folders = [
        folder for label in LABELS if (folder := get_champion(snapshot, label).folder)
    ]
    return {
        model.encoding.label: model
        for model in map_concurrently(snapshot.spark, load_model, folders)
    }


def describe_champions(snapshot: Snapshot) -> DataFrame:
    """Return each saved champion's hyperparameters and its metrics on the current test split.

    Tree count, learning rate and split penalty come from the loaded trees, not the saved settings.
    RMSE is recomputed from untransformed rows, the same input that the prediction stage reads.
    """
    features_df = snapshot.read(ALL_FEATURES)
    mean_exprs = alias_exprs(**{label: f"avg({label})" for label in LABELS})
    train_stats = (
        features_df.filter("split = 'train'")
        .selectExpr("count(*) AS train_rows", *mean_exprs)
        .first()
    )

    def describe_model(label: str, model: LabelModel) -> DataFrame:
        metadata = {
            "label_name": label,
            "model_family": model.settings.family,
            "tree_count": model.trees.count,
            "learning_rate": model.trees.learning_rate,
            "split_penalty": model.trees.split_penalty,
            "settings": model.settings.to_json(),
            "cv_score": model.cv_score,
            "train_rows": train_stats.train_rows,
        }
        columns = alias_exprs(
            **{name: literal(value) for name, value in metadata.items()},
            feature_names=array_of(map(literal, model.encoding.features)),
            test_rows="count(*)",
            test_rmse=rmse_of("predicted", label),
            baseline_rmse=rmse_of(f"double({literal(train_stats[label])})", label),
        )
        return model.predict(features_df.filter("split = 'test'")).selectExpr(*columns)

    descriptions = [
        describe_model(*champion) for champion in load_models(snapshot).items()
    ]
    return union_all(
        [create_small_dataframe(snapshot.spark, [], _DESCRIPTION_SCHEMA), *descriptions]
    )
