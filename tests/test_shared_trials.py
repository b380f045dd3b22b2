"""Compare batched trials, which share data scans, with MLlib fits on synthetic data."""

from dataclasses import replace

import numpy as np
import pytest

from floorcast.modeling import probes, splits
from floorcast.modeling.boosting import MODEL_FAMILIES, BoostedTrees, with_features
from floorcast.modeling.model import FeatureEncoding, TrainingSet
from floorcast.modeling.power import PowerTransforms
from floorcast.modeling.probes import ProbeDataset, fit_trials
from tests.test_probes import FEATURES, SCALES, make_train_df


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    columns = "pos", "feature_values", "bent AS raw_label", "bent AS label_value"
    train_df = make_train_df(spark, 600).selectExpr(*columns)
    return TrainingSet(
        FeatureEncoding("bent", FEATURES, PowerTransforms([])), train_df, train_df, 600
    )


@pytest.mark.parametrize("end", [1, 500])
def test_subsampled_and_penalised_trials_match_mllib_predictions(
    spark, monkeypatch, end
):
    monkeypatch.setattr(splits, "_FEWEST_TASK_ROWS", 100)
    monkeypatch.setattr(probes, "_TRIAL_TASK_ROWS", 100)
    monkeypatch.setattr(probes, "_TREES_BEFORE_CACHING", 2)
    monkeypatch.setattr(probes, "_TREES_BEFORE_CHECKPOINT", 2)
    full_df = make_train_df(spark, 600)
    scale = SCALES["bent"]
    train_df = full_df.where(f"pos < {end}")
    param_sets = [
        family.draw(1)[0].shortened(num_trees)
        for family, num_trees in zip(MODEL_FAMILIES, (4, 3, 2))
    ]
    scored_df, vectors_df = (
        with_features(df, "feature_values") for df in (full_df, train_df)
    )
    for i, trial in enumerate(
        fit_trials(ProbeDataset(train_df, end, {"bent": scale}), param_sets)
    ):
        scored_df = trial.apply(scored_df, f"trial_{i}")
        scored_df = BoostedTrees.fit(vectors_df, "bent", scale, param_sets[i]).apply(
            scored_df, f"own_{i}"
        )
    scored_pdf = scored_df.drop("features").toPandas()
    np.testing.assert_allclose(
        scored_pdf.filter(like="trial_"), scored_pdf.filter(like="own_"), 0, 1e-12
    )


@pytest.mark.parametrize(
    "change", [{"trees": 0}, {"row_share": 0.0}, {"feature_share": 1.5}]
)
def test_invalid_hyperparameters_are_rejected(data, change):
    fold = data.prepare(*splits.expanding_folds(data.train_rows, latest=1))
    with pytest.raises(ValueError, match="no trees"):
        fold.score([replace(MODEL_FAMILIES[0].typical(), **change)])
