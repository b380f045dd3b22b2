"""Test the probe models used for feature importance against MLlib on synthetic data."""

import uuid
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pytest

from floorcast.modeling import probes, selection, splits
from floorcast.modeling.boosting import (
    MODEL_FAMILIES,
    LabelScaler,
    BoostedTrees,
    with_features,
)
from floorcast.modeling.budget import Budget
from floorcast.modeling.probes import ProbeDataset, fit_probes
from floorcast.operators.frames import with_expressions
from tests.test_modeling import make_double_df

FEATURES = ("smooth", "twin", "coarse", "sparse", "flag", "constant")
SCALES = {
    "bent": LabelScaler(0.4, 1.3),
    "stepped": LabelScaler(-1.0, 0.5),
    "flat": LabelScaler(2.0, 1.0),
}


def make_train_df(spark, num_rows: int):
    """Build training data with ties, many zeros, and two features that yield identical splits."""
    rng = np.random.default_rng(num_rows)
    smooth, noise = rng.normal(size=(2, num_rows))
    coarse = rng.integers(-3, 4, num_rows) * 1.0
    flag = rng.integers(0, 2, num_rows) * 1.0
    sparse = np.where(rng.random(num_rows) < 0.6, 0, rng.normal(size=num_rows))
    features = dict(
        zip(FEATURES, (smooth, smooth**3, coarse, sparse, flag, np.ones(num_rows)))
    )
    labels = dict(
        zip(
            SCALES, (smooth * coarse + sparse + noise / 4, flag, np.full(num_rows, 2.0))
        )
    )
    df = make_double_df(spark, pos=np.arange(num_rows) * 1.0, **features, **labels)
    features_expr = f"array({', '.join(FEATURES)})"
    return splits.repartition_and_checkpoint(
        with_expressions(df, pos="bigint(pos)", feature_values=features_expr), num_rows
    )


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def assert_same_as_mllib(train_df, train_sizes: list[int], trees: int) -> None:
    params = selection.PROBE_HYPERPARAMETERS.shortened(trees)
    datasets = [
        ProbeDataset(train_df.where(f"pos < {size}"), size, SCALES)
        for size in train_sizes
    ]
    for dataset, probe_models in zip(
        datasets, fit_probes(datasets, params), strict=True
    ):
        fold_train_df, scored_df = (
            with_features(df, "feature_values") for df in (dataset.rows, train_df)
        )
        for label, scaler in SCALES.items():
            scored_df = probe_models[label].apply(scored_df, f"probe_{label}")
            scored_df = BoostedTrees.fit(fold_train_df, label, scaler, params).apply(
                scored_df, f"mllib_{label}"
            )
        scored_pdf = scored_df.drop("features").toPandas()
        for label in SCALES:
            np.testing.assert_allclose(
                scored_pdf[f"probe_{label}"], scored_pdf[f"mllib_{label}"], 0, 1e-12
            )


def test_probe_predictions_match_mllib(spark):
    assert_same_as_mllib(make_train_df(spark, 400), [7, 300], trees=12)


def test_all_folds_and_labels_share_one_job_per_tree_level(spark):
    train_df = make_train_df(spark, 900)
    folds = splits.expanding_folds(900, latest=2)

    def count_importance_jobs(trees: int) -> int:
        args = (
            train_df,
            FEATURES,
            list(SCALES),
            folds,
            Budget(shuffles=1, probe_trees=trees),
        )
        return count_spark_jobs(spark, lambda: selection.permutation_importance(*args))

    assert (
        count_importance_jobs(9) - count_importance_jobs(1)
        < 1.5 * 8 * selection.PROBE_HYPERPARAMETERS.depth
    )


def test_probes_reject_null_labels_and_subsampling(spark):
    null_label_df = with_expressions(
        make_train_df(spark, 50), bent="if(pos = 3, NULL, bent)"
    )
    with pytest.raises(Exception, match="labels must not be null"):
        fit_probes(
            [ProbeDataset(null_label_df, 50, SCALES)], selection.PROBE_HYPERPARAMETERS
        )
    with pytest.raises(ValueError, match="neither sampled"):
        fit_probes(
            [ProbeDataset(null_label_df, 50, SCALES)], MODEL_FAMILIES[0].typical()
        )


def test_probe_predictions_match_mllib_on_large_multi_partition_input(
    spark, monkeypatch
):
    monkeypatch.setattr(probes, "_MAX_COLLECTED_TASKS", 2)
    assert_same_as_mllib(make_train_df(spark, 27_000), [12_000, 26_000], trees=2)
