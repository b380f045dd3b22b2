"""Test hyperparameter search budgets, concurrency and model fitting on synthetic data."""

import json
import threading
from dataclasses import replace

import numpy as np
import pytest
from floorcast.modeling.boosting import MODEL_FAMILIES, Vectorizer
from floorcast.modeling.budget import Budget
from floorcast.modeling.model import TrainingSet
from floorcast.modeling.preparation import Preparation
from floorcast.modeling.splits import expanding_folds
from floorcast.operators.execution import iter_completed, map_concurrently, materialize
from floorcast.operators.frames import with_expressions
from tests.support import rows
from tests.test_modeling import FEATURES, make_synthetic_split

BUDGET = Budget(trials=3, folds=2, search_trees=2, concurrent_fits=4)
PENALISED_FAMILY = MODEL_FAMILIES[1]


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    preparation = Preparation(
        make_synthetic_split(spark, 240), FEATURES, ["avg_markup"]
    )
    return TrainingSet.from_split(
        preparation.full_encoding("avg_markup"), preparation.split
    )


@pytest.mark.parametrize("limits", [{"halving": 3}, {"halving": 1, "search_trees": 5}])
def test_halving_requires_initial_tree_count_and_valid_factor(limits):
    with pytest.raises(ValueError, match="halving"):
        Budget(**limits)


def test_slow_job_does_not_block_others_and_result_buffer_is_bounded(spark):
    release_event, submitted, consumed = threading.Event(), [], []

    def generate_jobs():
        yield lambda: release_event.wait(60) and "slow"
        for job_id in range(50):
            submitted.append(job_id)
            assert len(submitted) - len(consumed) <= 4
            yield lambda job_id=job_id: job_id

    for results in iter_completed(spark, generate_jobs(), threads=2):
        consumed += results
        if len(consumed) == 50:
            release_event.set()
    assert sorted(consumed[:50]) == submitted and consumed[50:] == ["slow"]


def test_fold_medians_are_computed_lazily_in_one_pass(data, monkeypatch):
    original_fit, fit_calls = Vectorizer.fit, []

    def spy_fit(train_df, labels, ends):
        fit_calls.append(list(ends))
        return original_fit(train_df, labels, ends)

    monkeypatch.setattr(Vectorizer, "fit", spy_fit)
    training_set = TrainingSet(data.encoding, data.train, data.test, data.train_rows)
    model = training_set.fit(PENALISED_FAMILY.typical().shortened(1))
    assert fit_calls == [[192]]
    for fold in expanding_folds(192):
        training_set.prepare(fold)
    assert fit_calls == [[192], [32, 64, 96, 128, 160]]
    assert (
        model.vectorizer
        == original_fit(data.train, ["label_value"], [192, *fit_calls[1]])[192]
    )


def test_concurrent_refits_materialize_feature_vectors_once(spark, data, monkeypatch):
    training_set = TrainingSet(data.encoding, data.train, data.test, data.train_rows)
    materialized_dfs = []

    def spy_materialize(vectors_df):
        materialized_dfs.append(vectors_df)
        return materialize(vectors_df)

    monkeypatch.setattr("floorcast.modeling.model.materialize", spy_materialize)
    param_sets = [family.typical().shortened(1) for family in MODEL_FAMILIES]
    assert [
        model.settings
        for model in map_concurrently(spark, training_set.fit, param_sets)
    ] == param_sets
    assert len(materialized_dfs) == 1


def test_split_penalty_prunes_splits_regardless_of_label_scale(data):
    def count_nodes(training_set: TrainingSet, penalty: float | None) -> int:
        params = replace(PENALISED_FAMILY.typical(), split_penalty=penalty).shortened(3)
        return training_set.fit(params).trees.ensemble.totalNumNodes

    node_counts = [count_nodes(data, penalty) for penalty in (None, 1.0, 5.0, 1e4)]
    assert (np.diff(node_counts) < 0).all() and node_counts[-1] == 3
    scaled_df = with_expressions(data.train, label_value="label_value * 100")
    assert (
        count_nodes(
            TrainingSet(data.encoding, scaled_df, data.test, data.train_rows), 5.0
        )
        == node_counts[2]
    )
