"""Test the initial, untuned prediction models on synthetic data."""

from dataclasses import replace

import numpy as np

from floorcast.columns import FEATURES, LABELS
from floorcast.modeling import splits
from floorcast.modeling.boosting import Vectorizer
from floorcast.modeling.model import TrainingSet
from floorcast.operators.frames import with_expressions
from floorcast.plans.champions import load_models
from floorcast.plans.train import fit_missing_models
from tests.support import SMALL_FAMILIES, assert_same_rows, rows
from tests.test_modeling import make_double_df


def test_labels_share_one_vectorizer_fit_and_match_separately_fitted_models(
    spark, warehouse, monkeypatch
):
    rng = np.random.default_rng(11)
    features = {name: rng.normal(size=200) for name in FEATURES}
    labels = {
        label: np.exp(features["gap_pct"] + rng.normal(size=200) / 4)
        for label in LABELS
    }
    df = with_expressions(
        make_double_df(spark, pos=np.arange(200.0), **features, **labels),
        pos="bigint(pos)",
        code="string(pos)",
        bid_start="date'2024-01-01'",
        split="if(pos < 160, 'train', 'test')",
        gap_pct="if(pos % 9 = 0, NULL, exp(gap_pct))",
    )
    split = splits.Split(df, 160, 40)
    original_fit = Vectorizer.fit
    fit_calls = []

    def spy_fit(train, labels, ends):
        fit_calls.append(tuple(labels))
        return original_fit(train, labels, ends)

    monkeypatch.setattr(splits, "_FEWEST_TASK_ROWS", 40)
    monkeypatch.setattr(Vectorizer, "fit", spy_fit)
    fit_missing_models(split, warehouse, SMALL_FAMILIES[0])
    assert fit_calls == [tuple(LABELS)]

    models = load_models(warehouse.snapshot())
    assert list(models) == list(LABELS)
    for model in models.values():
        reference_model = TrainingSet.from_split(model.encoding, split).fit(
            model.settings
        )
        assert model.vectorizer == reference_model.vectorizer
        assert_same_rows(
            *(rows(m.predict(df), "pos", "predicted") for m in (model, reference_model))
        )
