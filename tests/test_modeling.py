"""Tests for transforms, feature selection, tuning and model promotion on small synthetic data."""

import math
import random
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors

from floorcast.modeling import promotion, selection, splits
from floorcast.modeling.boosting import MODEL_FAMILIES, BoostedTrees, Vectorizer
from floorcast.modeling.budget import QUICK_BUDGET, Budget
from floorcast.modeling.model import LabelModel, TrainingSet
from floorcast.modeling.power import PowerFit, PowerTransforms, fit_power_transforms
from floorcast.modeling.power_stage import SkewCorrection
from floorcast.modeling.preparation import Preparation
from floorcast.modeling.selection import FeatureImportance
from floorcast.modeling.skew import skew_profile
from floorcast.modeling.splits import Fold, Split, chronological_split, expanding_folds
from floorcast.operators.frames import create_small_dataframe, with_expressions
from floorcast.operators.permutation import permuted
from floorcast.storage.catalog import REGISTER, TRAINING_LOG
from tests import brute_force
from tests.support import assert_same_rows, make_table_df, rows

FEATURES = ("noise", "signal", "echo", "constant", "absent", "is_ky")


def make_double_df(spark, **columns):
    values = zip(
        *(np.asarray(column).tolist() for column in columns.values()), strict=True
    )
    return create_small_dataframe(
        spark, values, ", ".join(f"{name} double" for name in columns)
    )


def make_synthetic_split(spark, num_auctions: int) -> Split:
    """Build a train/test split of completed auctions with a skewed label derived from `signal`.

    The `signal` column is occasionally null or infinite.
    """
    rng = random.Random(5)
    records = []
    for index in range(num_auctions):
        signal = rng.lognormvariate(0, 0.7)
        label = signal / 4 + rng.gauss(0, 0.01)
        observed_signal = {7: None, 8: math.inf}.get(index % 50, signal)
        bid_start = date(2020, 1, 1) + timedelta(index // 3)
        features = (
            rng.random(),
            observed_signal,
            signal * 2,
            1.0,
            None,
            float(index % 97 == 0),
        )
        records.append((f"{index:04d}", bid_start, "all_complete", *features, label))
    numeric_fields = ", ".join(f"{name} double" for name in (*FEATURES, "avg_markup"))
    schema = f"code string, bid_start date, status string, {numeric_fields}"
    return chronological_split(create_small_dataframe(spark, records, schema))


@pytest.fixture(scope="module")
def preparation(spark):
    return Preparation(make_synthetic_split(spark, 435), FEATURES, ["avg_markup"])


@pytest.fixture(scope="module")
def training_set(preparation):
    return TrainingSet.from_split(
        preparation.full_encoding("avg_markup"), preparation.split
    )


def test_split_and_folds_are_chronological(preparation):
    split = preparation.split
    assert (split.train_rows, split.test_rows) == (348, 87)
    assert rows(split.rows("train"), "int(code)", "pos") == [
        (pos, pos) for pos in range(348)
    ]
    assert expanding_folds(348) == [
        Fold(index, 58 * (index + 1), 58) for index in range(5)
    ]
    assert expanding_folds(11, latest=2) == [Fold(3, 9, 1), Fold(4, 10, 1)]
    assert expanding_folds(5) == []


def test_skew_profile(spark):
    columns = {
        "skewed": [1, 2, 3, 10, math.inf],
        "flag": [0, 0, 0, 0, 1],
        "avg_markup": [0, 0, 0, 0, 1],
        "flat": [0.1] * 5,
        "short": [2, 3, None, None, None],
        "absent": [None] * 5,
    }
    profile_df = skew_profile(make_double_df(spark, **columns), list(columns))
    assert rows(
        profile_df, "column_name", "is_binary", "round(skew, 4)", "needs_transform"
    ) == [
        ("absent", True, None, False),
        ("avg_markup", True, 2.2361, True),
        ("flag", True, 2.2361, False),
        ("flat", False, 0, False),
        ("short", False, None, False),
        ("skewed", False, 1.7636, True),
    ]


def test_fitted_lambdas_maximize_likelihood_at_any_magnitude(spark):
    samples = np.random.default_rng(6).lognormal(size=300)
    columns = {
        "right": samples * 1000,
        "left": -samples * 1000,
        "mixed": (samples - 1.5) * 1e10,
        "tiny": samples / 1000,
        "tiny_left": 0.05 - samples / 1000,
        "offset": 20 + samples * 5,
    }
    df = make_double_df(spark, **columns, even=np.linspace(0, 1, 300))
    transforms = fit_power_transforms(df, df.columns)
    assert list(transforms.fits) == list(columns)
    assert transforms.fits["tiny"].power_lambda < -100
    assert transforms.fits["tiny_left"].power_lambda > 100
    transformed_pdf = transforms.apply(df).toPandas()
    for name, values in columns.items():
        fit = transforms.fits[name]
        assert brute_force.maximizes_likelihood(values, fit.power_lambda), name
        log_likelihood = brute_force.log_likelihood(values, fit.power_lambda)
        assert fit.log_likelihood == pytest.approx(log_likelihood)
        unscaled = brute_force.yeo_johnson(values, fit.power_lambda)
        np.testing.assert_allclose(
            transformed_pdf[name],
            (unscaled - unscaled.mean()) / unscaled.std(),
            atol=1e-6,
        )
    np.testing.assert_array_equal(transformed_pdf["even"], np.linspace(0, 1, 300))
    assert (
        PowerTransforms.from_frame(transforms.to_frame(spark)).fits == transforms.fits
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_negative_power_preserves_precision_of_large_values(spark, sign):
    volumes = sign * (3e6 + 2e5 * np.random.default_rng(10).lognormal(size=200))
    df = make_double_df(spark, x=volumes)
    transforms = fit_power_transforms(df, ["x"])
    assert transforms.fits["x"].fit_std < 1e-20
    round_trip_rows = (
        transforms.apply(df).selectExpr("x", transforms.inverse("x", "x")).collect()
    )
    transformed, restored = np.array(round_trip_rows, dtype=float).T
    np.testing.assert_allclose(
        [transformed.mean(), transformed.std()], [0, 1], atol=1e-9
    )
    np.testing.assert_allclose(restored, volumes)


@pytest.mark.parametrize("power", [-1.5, 0.0, 0.7, 2.0, 3.5])
def test_inverse_transform_restores_original_values(spark, power):
    transforms = PowerTransforms([PowerFit("x", 5, power, 0.3, 1.7, 0.0)])
    values = [-40.0, -0.25, 0.0, 0.25, 40.0]
    transformed_df = transforms.apply(
        make_double_df(spark, x=[*values, None, -math.inf])
    )
    restored = [
        row[0]
        for row in transformed_df.selectExpr(transforms.inverse("x", "x")).collect()
    ]
    assert restored[:5] == pytest.approx(values, abs=1e-9) and restored[5:] == [
        None,
        None,
    ]


def test_inverse_transform_returns_null_for_out_of_range_values(spark):
    bounded_above = PowerTransforms([PowerFit("x", 5, -2.0, 0.0, 1.0, 0.0)])
    restored_df = make_double_df(spark, x=[0.375, 0.5, 0.6]).selectExpr(
        bounded_above.inverse("x", "x")
    )
    assert [row[0] for row in restored_df.collect()] == [pytest.approx(1), None, None]


def test_skew_correction_stage_supports_pipeline_save_and_load(spark, tmp_path):
    df = make_double_df(
        spark, x=np.random.default_rng(3).lognormal(size=200), even=np.arange(200.0)
    )
    stages = [
        SkewCorrection(df.columns, 0.5),
        VectorAssembler(inputCols=["x"], outputCol="v"),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "plan"))
    pipeline = Pipeline.load(str(tmp_path / "plan"))
    assert pipeline.getStages()[0].getThreshold() == 0.5
    pipeline.fit(df).save(str(tmp_path / "fitted"))
    pipeline_model = PipelineModel.load(str(tmp_path / "fitted"))
    expected_df = fit_power_transforms(df, df.columns).apply(df)
    assert rows(pipeline_model.transform(df).drop("v")) == rows(expected_df) != rows(df)
    assert_same_rows(rows(pipeline_model.stages[0].restore(expected_df)), rows(df))


def test_feature_collinear_with_dropped_feature_is_also_dropped(spark):
    a, noise = np.random.default_rng(7).normal(size=(2, 2000))
    df = make_double_df(
        spark, a=a, b=a + 0.35 * noise, c=a + 0.8 * noise, flat=np.ones(2000)
    )
    assert abs(np.corrcoef(a, a + 0.8 * noise)[0, 1]) < 0.9
    assert selection.drop_collinear_features(df, df.columns) == ["a", "flat"]


@pytest.mark.parametrize("size", [1, 2, 12, 97])
def test_permutation_exprs_permute_validation_rows(spark, size):
    permutations = selection.permutation_exprs(Fold(0, 40, size), shuffles=4, seed=1)
    permuted_rows = (
        spark.range(40, 40 + size).toDF("pos").selectExpr(*permutations).collect()
    )
    assert [sorted(column) for column in zip(*permuted_rows, strict=True)] == [
        [*range(40, 40 + size)]
    ] * 4


def test_permutation_is_bijective_and_pseudorandom(spark):
    size = 20_011
    permutations_df = spark.range(size).selectExpr(
        *(permuted("id", size, key) for key in "aab")
    )
    positions, same_key, other_key = (
        column.to_numpy() for column in permutations_df.toArrow().columns
    )
    assert np.array_equal(np.sort(positions), np.arange(size)) and np.array_equal(
        positions, same_key
    )
    for baseline in (np.arange(size), np.roll(positions, 1), other_key):
        assert (
            abs(np.corrcoef(positions, baseline)[0, 1]) < 0.03
            and (positions == baseline).sum() < 8
        )
    # Consecutive differences of a random permutation cover about 1 - 1/e of all values, whereas
    # a linear map has a single constant difference.
    assert len(set(np.diff(positions) % size)) / size == pytest.approx(
        1 - 1 / math.e, abs=0.02
    )


def test_permutation_stays_in_range_for_very_large_sizes(spark):
    size = 2**62 + 1
    positions = rows(spark.range(size - 50, size), permuted("id", size, "key"))
    assert len(set(positions)) == 50 and all(0 <= pos < size for (pos,) in positions)


def test_importance_identifies_informative_feature(preparation):
    importances = preparation.importances(replace(QUICK_BUDGET, folds=3))["avg_markup"]
    by_feature = {item.feature: item for item in importances}
    assert list(by_feature) == ["noise", "signal", "constant", "absent", "is_ky"]
    assert min(by_feature["signal"].by_fold) > 10 * abs(by_feature["noise"].mean)
    assert by_feature["constant"].by_fold == by_feature["absent"].by_fold == (0, 0, 0)
    selected = selection.select_features(importances)
    assert (selected[0], selected[-1]) == ("signal", "is_ky")


def test_error_increases_score_only_threshold_crossing_swaps_and_match_brute_force(
    spark, monkeypatch
):
    # Training values are even, so odd validation values fall exactly on split thresholds.
    rng = np.random.default_rng(2)
    fold = Fold(0, 200, 12)
    x = np.vstack([2.0 * rng.integers(-1, 1, (200, 3)), rng.integers(-2, 1, (12, 3))])
    x[203, 0] = np.nan
    labels = {"a": x[:, 0] + x[:, 2] / 2, "b": x[:, 1] * x[:, 2], "flat": np.ones(212)}
    df = make_double_df(
        spark, pos=np.arange(212.0), **dict(zip("uvw", x.T)), **labels
    ).selectExpr(
        "bigint(pos) AS pos",
        "array(nanvl(u, NULL), v, w) AS feature_values",
        *(f"nanvl({label}, NULL) AS {label}" for label in labels),
    )
    vectorizer = Vectorizer.fit(df, list(labels), [200])[200]
    train_df = vectorizer.apply(df.where(fold.trains_on))
    params = selection.PROBE_HYPERPARAMETERS.shortened(2)
    models = {
        name: BoostedTrees.fit(train_df, name, vectorizer.scales[name], params)
        for name in labels
    }
    validation_df = df.where(fold.validates_on)
    permutations = selection.permutation_exprs(fold, 2, 1)
    pairs = rows(validation_df, "pos", f"explode(array({', '.join(permutations)}))")
    original_apply = BoostedTrees.apply
    scored_row_counts = []

    def spy_apply(trees, examples, output):
        scored_row_counts.append(examples.count())
        return original_apply(trees, examples, output)

    monkeypatch.setattr(BoostedTrees, "apply", spy_apply)
    error_increases = selection._compute_error_increases(
        validation_df, vectorizer, models, permutations
    )
    assert max(scored_row_counts) < 0.7 * 3 * len(pairs)

    imputed = np.where(np.isnan(x), vectorizer.medians, x)

    def compute_error(
        label: str, feature_index: int, pos: int, donor_pos: int
    ) -> float:
        values = Vectors.dense(
            np.where(np.arange(3) == feature_index, imputed[donor_pos], imputed[pos])
        )
        mean, std = models[label].scale
        return abs(
            models[label].ensemble.predict(values) * std + mean - labels[label][pos]
        )

    for key in product(labels, range(3)):
        expected = np.nanmean(
            [
                compute_error(*key, pos, donor_pos) - compute_error(*key, pos, pos)
                for pos, donor_pos in pairs
            ]
        )
        assert error_increases.get(key, 0.0) == pytest.approx(expected, abs=1e-12)
    assert min(error_increases["a", 0], error_increases["b", 1]) > 0


def test_permutation_scoring_predicts_each_row_once(spark, monkeypatch):
    rng = np.random.default_rng(4)
    fold = Fold(0, 300, 15)
    x = rng.normal(size=(315, 3))
    y = x[:, 0] * x[:, 1] + np.abs(x[:, 2])
    df = make_double_df(
        spark, pos=np.arange(315.0), y=y, **dict(zip("uvw", x.T))
    ).selectExpr("bigint(pos) AS pos", "array(u, v, w) AS feature_values", "y")
    vectorizer = Vectorizer.fit(df, ["y"], [300])[300]
    train_df = vectorizer.apply(df.where(fold.trains_on))
    params = selection.PROBE_HYPERPARAMETERS.shortened(5)
    model = BoostedTrees.fit(train_df, "y", vectorizer.scales["y"], params)
    validation_df = df.where(fold.validates_on).repartition(4)
    permutations = selection.permutation_exprs(fold, 4, 1)
    pairs = rows(validation_df, "pos", f"explode(array({', '.join(permutations)}))")
    original_apply = BoostedTrees.apply
    scored_row_counts = []

    def spy_apply(trees, examples, output):
        scored_row_counts.append(examples.count())
        return original_apply(trees, examples, output)

    monkeypatch.setattr(BoostedTrees, "apply", spy_apply)
    error_increases = selection._compute_error_increases(
        validation_df, vectorizer, {"y": model}, permutations
    )
    assert scored_row_counts == [fold.validation_rows]

    def compute_error(feature_index: int, pos: int, donor_pos: int) -> float:
        values = Vectors.dense(
            np.where(np.arange(3) == feature_index, x[donor_pos], x[pos])
        )
        return abs(
            model.ensemble.predict(values) * model.scale.spread
            + model.scale.mean
            - y[pos]
        )

    expected = {
        ("y", index): np.mean(
            [
                compute_error(index, pos, donor_pos) - compute_error(index, pos, pos)
                for pos, donor_pos in pairs
            ]
        )
        for index in range(3)
    }
    assert error_increases == pytest.approx(expected, abs=1e-12)


def test_feature_selection_rules():
    scores = {"a": 0.1, "b": 0.3, "c": 0.1, "zero": 0.0, "harmful": -0.2, "is_ky": 0.05}
    importances = [FeatureImportance(name, (score,)) for name, score in scores.items()]
    assert selection.select_features(importances) == ["b", "a", "c", "is_ky"]
    assert selection.select_features(importances, size=2) == ["b", "a", "is_ky"]
    assert selection.select_features(importances[:-1], size=1) == ["b"]


@pytest.mark.parametrize("family", MODEL_FAMILIES, ids=lambda family: family.name)
def test_sampled_hyperparameters_are_distinct_reproducible_and_in_range(family):
    candidates = family.draw(40)
    assert len(set(candidates)) == 40
    assert candidates == family.draw(50)[:40] != family.draw(40, seed=1)
    for name in (
        "learning_rate",
        "depth",
        "min_leaf_rows",
        "row_share",
        "feature_share",
    ):
        low, high = getattr(family, name)
        assert all(low <= getattr(params, name) <= high for params in candidates)
    assert {params.trees for params in candidates} == {family.trees}
    penalties = {params.split_penalty for params in candidates}
    if family.name == "subsampled":
        assert 0.1 <= min(penalties) < 1 and 4 < max(penalties) <= 5
    else:
        assert penalties == {None}


def test_search_budget_rejects_invalid_counts():
    for options in (
        {"trials": 0},
        {"folds": 6},
        {"search_trees": 0},
        {"probe_trees": 0},
    ):
        with pytest.raises(ValueError):
            Budget(**options)


def test_shortened_hyperparameters_increase_learning_rate_and_never_add_trees():
    params = MODEL_FAMILIES[0].typical()
    assert params.shortened(None) == params.shortened(999) == params
    shortened_params = params.shortened(3)
    assert (shortened_params.trees, shortened_params.learning_rate) == (
        3,
        pytest.approx(0.3),
    )


def test_full_300_tree_model_outperforms_quick_model(preparation, training_set):
    def compute_test_rmse(num_trees: int) -> float:
        model = training_set.fit(MODEL_FAMILIES[0].typical().shortened(num_trees))
        assert model.trees.ensemble.getNumTrees == num_trees
        predictions_pdf = model.predict(preparation.split.rows("test")).toPandas()
        return brute_force.rmse(predictions_pdf.predicted, predictions_pdf.avg_markup)

    assert compute_test_rmse(300) < compute_test_rmse(4)


def test_multi_partition_fit_is_independent_of_core_count(preparation, monkeypatch):
    monkeypatch.setattr(splits, "_FEWEST_TASK_ROWS", 25)

    def fit_and_predict(num_cores: int) -> list[tuple]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        split = replace(
            preparation.split, table=preparation.split.table.repartition(num_cores)
        )
        dataset = TrainingSet.from_split(preparation.full_encoding("avg_markup"), split)
        assert dataset.train.rdd.getNumPartitions() == 4
        model = dataset.fit(MODEL_FAMILIES[1].typical().shortened(4))
        return rows(model.predict_examples(dataset.test), "pos", "predicted")

    assert_same_rows(fit_and_predict(2), fit_and_predict(16))


def test_future_rows_do_not_leak_into_fold(preparation):
    fold, encoding = expanding_folds(348)[1], preparation.full_encoding("avg_markup")
    with_nulls_df = with_expressions(
        preparation.split.table, signal="if(pos % 4 = 0, NULL, signal)"
    )
    is_after_fold = f"pos >= {fold.train_rows + fold.validation_rows}"
    overrides = {
        name: f"if({is_after_fold}, 90, {name})" for name in ("signal", "avg_markup")
    }
    corrupted_df = with_expressions(with_nulls_df, **overrides)
    encoding = replace(encoding, features=("noise", "signal"))

    def compute_fold_metrics(df) -> tuple:
        split = replace(preparation.split, table=df)
        dataset = TrainingSet.from_split(encoding, split)
        model = dataset.fit(MODEL_FAMILIES[1].typical().shortened(4), fold)
        (rmse,) = dataset.prepare(fold).validation_rmse([model.trees])
        train_df = splits.repartition_and_checkpoint(
            preparation.transforms.apply(split.rows("train")), 348
        )
        importances = selection.permutation_importance(
            train_df, ["signal"], ["avg_markup"], [fold], QUICK_BUDGET
        )
        return rmse, importances["avg_markup"][0].mean

    assert min(baseline := compute_fold_metrics(with_nulls_df)) > 0
    assert compute_fold_metrics(corrupted_df) == pytest.approx(baseline, rel=1e-12)


def test_reloaded_model_matches_original_and_beats_mean_baseline(
    spark, tmp_path, preparation, training_set
):
    model = training_set.fit(MODEL_FAMILIES[1].typical().shortened(12))
    model.save(spark, str(tmp_path / "model"))
    test_df = preparation.split.rows("test")
    predictions_pdf = model.predict(test_df).toPandas()
    reloaded = LabelModel.load(spark, str(tmp_path / "model"))
    assert reloaded.settings == model.settings
    pd.testing.assert_frame_equal(reloaded.predict(test_df).toPandas(), predictions_pdf)
    rmse = brute_force.rmse(predictions_pdf.predicted, predictions_pdf.avg_markup)
    assert rmse < 0.5 * predictions_pdf.avg_markup.std()


def test_holdout_rows_do_not_leak_into_preparation(preparation):
    split = preparation.split
    overrides = {
        name: f"if(split = 'test', -1e6, {name})" for name in ("signal", "avg_markup")
    }
    corrupted_split = replace(split, table=with_expressions(split.table, **overrides))
    corrupted_preparation = Preparation(corrupted_split, FEATURES, ["avg_markup"])
    assert corrupted_preparation.transforms.fits == preparation.transforms.fits
    assert corrupted_preparation.importances(QUICK_BUDGET) == preparation.importances(
        QUICK_BUDGET
    )


def test_promotion_requires_over_five_percent_improvement():
    assert promotion.should_promote(0.94, 1.0) and promotion.should_promote(9.0, None)
    assert not promotion.should_promote(0.95, 1.0) and not promotion.should_promote(
        None, None
    )


def test_replay_promotions_matches_sequential_reference(spark):
    rng = random.Random(8)
    error_generators = {
        "falling": lambda step: 0.99**step + rng.random() / 50,
        "dirty": lambda step: rng.choice([None, math.inf, rng.uniform(-1, 3)]),
        "never": lambda step: None,
    }
    attempt_ids = rng.sample(range(10**6), 600)
    log_rows, expected, champion_scores = [], [], {}
    for label, generate_error in error_generators.items():
        days = (datetime(2020, 1, 1) + timedelta(step // 2 * 5) for step in range(200))
        champion_error = None
        for step, (trained_at, attempt_id) in enumerate(
            sorted((day, attempt_ids.pop()) for day in days)
        ):
            error = generate_error(step)
            promoted = error != math.inf and promotion.should_promote(
                error, champion_error
            )
            log_rows.append((attempt_id, trained_at, label, None, None, error))
            expected.append(
                (
                    attempt_id,
                    champion_error,
                    promoted,
                    error if promoted else champion_error,
                )
            )
            if promoted:
                champion_error = champion_scores[label] = error
    log_df = create_small_dataframe(
        spark, rng.sample(log_rows, len(log_rows)), TRAINING_LOG.schema
    )
    columns = ("attempt_id", "champion_before", "promoted", "champion_after")
    assert rows(promotion.replay_promotions(log_df), *columns) == sorted(expected)
    assert (
        promotion.get_champion_scores(log_df, tuple(error_generators))
        == champion_scores
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [([9, 6], (6, 19, False)), ([5], (5, 20, True)), ([], (0, 25, True))],
)
def test_retraining_is_due_after_twenty_more_auctions(spark, counts, expected):
    register_df = make_table_df(
        spark, REGISTER, [{"status": "all_complete"}] * 25 + [{}]
    )
    attempts = [
        {
            "attempt_id": attempt_id,
            "trained_at": datetime(2025, 1, 1),
            "completed_count": count,
        }
        for attempt_id, count in enumerate(counts)
    ]
    status_df = promotion.get_retraining_status(
        register_df, make_table_df(spark, TRAINING_LOG, attempts)
    )
    assert rows(status_df) == [(25, *expected)]
