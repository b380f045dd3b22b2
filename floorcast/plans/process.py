"""Processing stage: build training tables from the stored feature groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from floorcast.columns import FEATURES, LABELS
from floorcast.features.groups import AuctionFrames
from floorcast.modeling.budget import Budget
from floorcast.modeling.model import FeatureEncoding, TrainingSet
from floorcast.modeling.power import PowerTransforms
from floorcast.modeling.preparation import Preparation
from floorcast.modeling.splits import Split, chronological_split
from floorcast.operators.execution import map_concurrently, materialize
from floorcast.operators.frames import create_small_dataframe
from floorcast.plans.feature_upkeep import refresh_feature_table
from floorcast.storage import catalog
from floorcast.storage.table import Table
from floorcast.storage.warehouse import Snapshot, Transaction, Warehouse

_TRAINING_INPUTS_KEY = "training_sets/learned_from"


def split_feature_table(frames: AuctionFrames) -> Split:
    """Split the feature table chronologically, ordering rows before joining the wide features."""
    spine_split = chronological_split(frames.spine())
    return replace(spine_split, table=materialize(frames.widened(spine_split.table)))


def process(warehouse: Warehouse, budget: Budget) -> None:
    """Refresh the feature table and commit it together with the training sets."""
    with warehouse.transaction() as transaction:
        refresh_feature_table(transaction)
        split = chronological_split(transaction.read(catalog.FEATURE_TABLE))
        _update_training_sets(transaction, split, budget)


def store_training_sets(split: Split, warehouse: Warehouse, budget: Budget) -> None:
    """Write training sets built from a caller-supplied feature table instead of the stored one."""
    with warehouse.transaction() as transaction:
        _update_training_sets(transaction, split, budget)


def _update_training_sets(
    transaction: Transaction, split: Split, budget: Budget
) -> None:
    """Write the training sets, refitting only if the training rows or selection budget changed.

    On days when no auction completes, the stored transforms and feature selections are reused.
    """
    train_stats = split.rows("train").selectExpr(
        "count(*)", "bit_xor(xxhash64(to_json(struct(*))))"
    )
    fingerprint = [
        *train_stats.first(),
        budget.folds,
        budget.shuffles,
        budget.probe_trees,
        budget.seed,
    ]
    if transaction.note(_TRAINING_INPUTS_KEY) == fingerprint:
        encodings = load_encodings(transaction)
        transforms = encodings[0].transforms
    else:
        preparation = Preparation(split)
        encodings = preparation.selected_encodings(budget)
        transforms = preparation.transforms
    transaction.replace_all(_build_training_tables(split, transforms, encodings))
    transaction.set_note(_TRAINING_INPUTS_KEY, fingerprint)


def _build_training_tables(
    split: Split, transforms: PowerTransforms, encodings: Sequence[FeatureEncoding]
) -> dict[Table, DataFrame]:
    """Build the output tables: features, examples, fitted transforms and feature selections."""
    spark = split.table.sparkSession
    examples = {
        catalog.get_examples_table(encoding.label, split_name): encoding.examples(
            split.rows(split_name)
        )
        for encoding in encodings
        for split_name in ("train", "test")
    }
    selections = {encoding.label: encoding.features for encoding in encodings}
    return {
        catalog.ALL_FEATURES: split.table,
        catalog.PREDICT_TABLE: transforms.apply(split.rows("predict"), FEATURES),
        **examples,
        catalog.POWER_FITS: transforms.to_frame(spark),
        catalog.SELECTED_FEATURES: build_selection_df(spark, selections),
    }


def build_selection_df(
    spark: SparkSession, selections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build a DataFrame of each label's selected features and their ranks."""
    rows = [
        (label, rank, feature)
        for label, features in selections.items()
        for rank, feature in enumerate(features, start=1)
    ]
    return create_small_dataframe(spark, rows, catalog.SELECTED_FEATURES.schema)


def load_encodings(snapshot: Snapshot) -> list[FeatureEncoding]:
    """Load the stored feature selection and transforms for each label."""
    transforms = PowerTransforms.from_frame(snapshot.read(catalog.POWER_FITS))
    ranked_features = sorted(snapshot.read(catalog.SELECTED_FEATURES).collect())
    return [
        FeatureEncoding(
            label,
            tuple(row.feature for row in ranked_features if row.label_name == label),
            transforms,
        )
        for label in LABELS
    ]


def load_training_sets(snapshot: Snapshot) -> list[TrainingSet]:
    def load_training_set(encoding: FeatureEncoding) -> TrainingSet:
        train_df = snapshot.read(catalog.get_examples_table(encoding.label, "train"))
        test_df = snapshot.read(catalog.get_examples_table(encoding.label, "test"))
        return TrainingSet(encoding, train_df, test_df, train_df.count())

    return map_concurrently(snapshot.spark, load_training_set, load_encodings(snapshot))
