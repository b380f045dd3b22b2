import math
from dataclasses import astuple
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from floorcast.llm import queries
from floorcast.llm.spectral import eigenpairs, polar_factor
from floorcast.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    compute_moments,
)
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import rows

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
SPECTRA = {
    "even": np.linspace(-3, 5, 64),
    "steep": 0.5 ** np.arange(80),
    "tied": np.repeat([4.0, 1.0, 0.0], [5, 11, 9]),
    "close": 1 + 1e-13 * np.arange(30),
    "one direction": np.eye(1, 20)[0] * 1e200,
    "flat": np.full(7, 2.5),
    "zero": np.zeros(3),
    "single": np.array([1e-200]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues),) * 2)
    ).Q
    return rotation * eigenvalues @ rotation.T


def assert_components_match_reference(
    actual: pd.DataFrame, vectors: dict[int, list[float]]
) -> None:
    """Compare the query result with a LAPACK and exact-integer reference for the valid vectors."""
    points = np.floor(256 * np.array(list(vectors.values()), float)).astype(int)
    distinct = np.unique(points, axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    deviations = (
        (len(distinct) * points - distinct.sum(axis=0)).astype(object) ** 2
    ).sum(axis=1)
    assert sorted(set(actual.component)) == list(
        range(1, min(4, (variances > 1e-9).sum()) + 1)
    )
    for component, group in actual.groupby("component"):
        group = group.set_index("vec_id").loc[list(vectors)]
        variance = variances[-component]
        axis = axes[:, -component]
        expected = (points - distinct.mean(axis=0)) @ axis / math.sqrt(variance)
        sign = np.sign(group.whitened @ expected)
        np.testing.assert_allclose(sign * group.whitened, expected, 0, 1e-9)
        np.testing.assert_allclose(group.explained, variance / variances.sum())
        assert group.deviation.tolist() == deviations.tolist() and set(group.n) == {
            len(distinct)
        }
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-10


@pytest.mark.parametrize("condition", [1, 1e4, 1e14])
def test_polar_factor_is_orthogonal_regardless_of_condition_number(condition):
    eigenvalues = np.geomspace(1, condition, 20) * np.resize([1, -1], 20)
    factor = polar_factor(make_matrix_with_spectrum(eigenvalues))
    np.testing.assert_allclose(factor.T @ factor, np.eye(20), atol=1e-13)
    positive_factor = factor.T @ make_matrix_with_spectrum(eigenvalues)
    np.testing.assert_allclose(
        positive_factor,
        make_matrix_with_spectrum(np.abs(eigenvalues)),
        atol=1e-13 * condition,
    )


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_eigenpairs_reach_double_precision(spectrum):
    matrix = make_matrix_with_spectrum(spectrum)
    tolerance = 1e-13 * np.abs(spectrum).max()
    values, vectors = map(np.array, zip(*eigenpairs(matrix), strict=True))
    np.testing.assert_allclose(values, np.sort(spectrum)[::-1], 0, tolerance)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), 0, 1e-13)
    np.testing.assert_allclose(
        vectors @ matrix, values[:, None] * vectors, 0, tolerance
    )


def test_eigenpairs_handle_shift_equal_to_eigenvalue():
    tridiagonal = 2 * np.eye(5) + np.eye(5, k=1) + np.eye(5, k=-1)
    values = [value for value, _ in islice(eigenpairs(tridiagonal), 3)]
    assert values == pytest.approx([2 + math.sqrt(3), 3, 2], abs=1e-13)


def test_whitening_gives_identity_covariance_with_large_mean(spark):
    rng = np.random.default_rng(2)
    vectors = 1e8 + rng.standard_normal((3000, 24)) @ make_matrix_with_spectrum(
        np.geomspace(0.01, 50, 24)
    )
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    model = fit_whitening(df)
    np.testing.assert_allclose(
        model.fitted_on.covariance, np.cov(vectors.T, bias=True), 0, 1e-9
    )
    assert model.explained.sum() == pytest.approx(1)
    whitened = np.array(
        [vector for _, vector in rows(model.apply(df), "vec_id", "whitened")]
    )
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(24), 0, 1e-7)
    restored = model.fitted_on.mean + whitened * np.sqrt(model.variances) @ model.axes
    np.testing.assert_allclose(restored, vectors, 0, 1e-6)
    assert identity_error(model.apply(df)) < 1e-7 < 1 < identity_error(df, "embedding")


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    vectors = [(1, [3.0, 0.0]), (1, [3.0, 0.0]), (2, [-3.0]), (None, [-3.0, 0.0])]
    df = table(spark, [*vectors, *enumerate(INVALID_VECTORS, start=3)], SCHEMA)
    conflicting_df = with_conflicting_columns(df, "Whitened", "vector", "place")
    model = fit_whitening(conflicting_df)
    assert (model.fitted_on.count, model.variances.tolist()) == (4, [9])
    assert rows(model.apply(conflicting_df), "vec_id", "whitened", "vector") == [
        *[(1, [1.0], "mine")] * 2,
        (2, [-1.0], "mine"),
        *((vec_id, None, "mine") for vec_id in range(3, 7)),
        (None, [-1.0], "mine"),
    ]
    assert rows(model.apply(table(spark, [(1, [1.0] * 3)], SCHEMA)), "whitened") == [
        (None,)
    ]


def test_integer_vector_sums_are_exact(spark):
    large_values_df = table(spark, [([2**62 + 1],)] * 5, "embedding array<long>")
    assert compute_moments(large_values_df).sums == (5 * 2**62 + 5,)


@pytest.fixture
def components_of(spark, tmp_path):
    def run_query(vectors: list) -> pd.DataFrame:
        conflicting_df = with_conflicting_columns(
            table(spark, enumerate(vectors), SCHEMA), "n", "deviation", "pos"
        )
        conflicting_df.write.parquet(f"{tmp_path}/embeddings.parquet")
        return queries.whitened_components(spark, str(tmp_path)).toPandas()

    return run_query


def test_fit_deduplicates_vectors_but_output_keeps_duplicates(components_of):
    vectors = [
        [0.5, 0.1, -0.0],
        [-0.3, 0.2, 0.0],
        [0.1, -0.7, 0.0],
        *[[0.5001, 0.1, 0.0]] * 20,
    ]
    assert_components_match_reference(
        components_of([*vectors, *INVALID_VECTORS]), dict(enumerate(vectors))
    )


def test_deviation_is_null_on_long_overflow(components_of):
    result = components_of([[1e12], [-1e12]])
    assert result.deviation.isna().all() and sorted(result.whitened) == pytest.approx(
        [-1, 1]
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[]], [[0.5, 1.0]] * 3])
def test_zero_variance_returns_no_components(components_of, vectors):
    assert components_of(vectors).shape == (0, 7)


def test_reconstruction_error_equals_variance_of_dropped_components(spark):
    vectors = 5 + np.random.default_rng(3).standard_normal(
        (200, 6)
    ) @ make_matrix_with_spectrum(np.r_[1:7])
    df = table(spark, enumerate([*vectors.tolist(), *INVALID_VECTORS]), SCHEMA)
    model = fit_whitening(df)
    whitened_df = model.apply(df).selectExpr("*", "slice(whitened, 1, 2) AS rough")
    restored_df = model.restore(model.restore(whitened_df), "rough", "rough")
    _, restored, low_rank = zip(
        *rows(restored_df, "vec_id", "restored", "rough"), strict=True
    )
    assert {*restored[200:], *low_rank[200:]} == {None}
    np.testing.assert_allclose(restored[:200], vectors, 0, 1e-11)
    reconstruction_error = (
        ((np.array(low_rank[:200]) - vectors) ** 2).sum(axis=1).mean()
    )
    assert reconstruction_error == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:4].sum()
    )


@pytest.mark.parametrize(
    "vectors", [[], [[1.0, 2.0]], [[0.1, 2.0, 7.0], [3.0], [1 / 3, 5.0]]]
)
def test_save_and_load_round_trip_is_exact(spark, tmp_path, vectors):
    model = fit_whitening(table(spark, enumerate(vectors), SCHEMA))
    model_path = str(tmp_path / "map")
    model.save(spark, model_path)
    np.testing.assert_equal(astuple(Whitening.load(spark, model_path)), astuple(model))
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, model_path)
