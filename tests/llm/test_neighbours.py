import math

import numpy as np
import pytest

from floorcast.llm.hamming import IndexCell, Quantiser, SubstringLayout
from floorcast.llm.neighbours import (
    find_exact_neighbours,
    find_approximate_neighbours,
    compute_recall,
)
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import assert_same_rows, rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_expected_neighbours(vectors: np.ndarray) -> list[tuple]:
    expected = []
    for query in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query], axis=1)
        nearest = [
            n for n in np.argsort(distances, kind="stable")[:11].tolist() if n != query
        ]
        expected += [
            (query, rank, n, distances[n]) for rank, n in enumerate(nearest[:10], 1)
        ]
    return expected


@pytest.mark.parametrize("radius", [0, 5, 25, 60, 128])
def test_probing_finds_every_code_within_the_radius_exactly_once(radius):
    rng = np.random.default_rng(1)
    bits = (rng.random((8, 128)) < 0.5).repeat(50, axis=0) ^ (
        rng.random((400, 128)) < 0.1
    )
    codes = np.packbits(bits, axis=1).view(np.uint64)
    layout = SubstringLayout.suiting(400, 128, 5)
    queries = np.arange(0, 400, 57)
    matches = []
    probe_count = 0
    radii = np.full(len(queries), radius)
    max_results = np.full(len(queries), 400)
    for table_idx in range(layout.tables):
        ((query_indices, prefixes),) = layout.cells_within(
            codes[queries], table_idx, radii
        )
        probe_count += len(query_indices)
        for prefix in set(prefixes):
            members = np.flatnonzero(layout.prefixes(codes, table_idx) == prefix)
            cell_queries = queries[query_indices[prefixes == prefix]]
            cell = IndexCell(layout, table_idx, prefix, codes[members])
            query_idx, member_idx, distances = cell.probe(
                codes[cell_queries], radii[0], radii, max_results
            )
            matches += zip(cell_queries[query_idx], members[member_idx], distances)
    distances = (bits[:, None] != bits).sum(axis=2)
    pairs = [
        (query, vec_id, distances[query, vec_id])
        for query in queries
        for vec_id in range(400)
    ]
    assert sorted(matches) == [pair for pair in pairs if pair[2] <= radius]
    assert radius >= layout.tables or probe_count == len(queries) * (radius + 1)


def test_quantiser_fit_rotates_sample_towards_hypercube_vertices():
    sample = np.random.default_rng(2).standard_normal((10, 16)).repeat(30, axis=0)

    def mean_abs_projection(steps: int) -> float:
        quantiser = Quantiser.fit(sample, 64, steps=steps)
        return np.abs((sample - quantiser.centre) @ quantiser.axes).mean()

    assert mean_abs_projection(20) > 1.1 * mean_abs_projection(0)


def test_recall_on_uniform_vectors_with_one_third_duplicates(spark):
    vectors = np.random.default_rng(3).standard_normal((6000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] = vectors[0]
    corpus_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    expected = compute_expected_neighbours(vectors)
    queries_df = corpus_df.filter("vec_id % 100 = 0")
    exact_df = find_exact_neighbours(
        queries_df, corpus_df, shard_rows=3000, block_rows=40
    )
    approx_df = find_approximate_neighbours(queries_df, corpus_df)
    assert_same_rows(rows(exact_df), expected)
    assert compute_recall(approx_df, exact_df) >= 0.9
    assert rows(approx_df.filter("query_id = 300")) == [
        row for row in expected if row[0] == 300
    ]


def test_recall_on_clustered_vectors_with_many_cells_and_skew(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 32))[rng.integers(400, size=24_000)]
    vectors[1::3] = vectors[1]
    vectors += 0.25 * rng.standard_normal(vectors.shape)
    corpus_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    approx_df = find_approximate_neighbours(
        corpus_df.filter("vec_id % 100 = 0"), corpus_df, cell_bits=11
    )
    expected = {
        (query, vec_id) for query, _, vec_id, _ in compute_expected_neighbours(vectors)
    }
    assert len(
        expected.intersection(rows(approx_df, "query_id", "vec_id"))
    ) >= 0.9 * len(expected)


def test_searches_per_dimensionality_with_invalid_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors = [(0, [1.0, 0.0]), (2, [4.0, 4.0]), (1, [4.0, -4.0]), (1, [4.0, -4.0])]
    vectors += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors += [(3, [1.0, 2.0, 2.0]), (20, [2.0, 4.0, 4.0])]
    vectors += [(4, [-1.0]), (21, [6.0]), (22, [1.0] * 9)]
    corpus_df = with_conflicting_columns(
        table(spark, vectors, SCHEMA), "score", "width", "rank", "code"
    )
    approx_df = find_approximate_neighbours(
        corpus_df.filter("vec_id = 0 OR vec_id >= 10"), corpus_df, sample_rows=2
    )
    assert rows(approx_df) == [
        (0, 1, 1, 5.0),
        (0, 2, 2, 5.0),
        (20, 1, 3, 3.0),
        (21, 1, 4, 7.0),
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_empty_or_single_vector_corpus_returns_no_neighbours(spark, vectors):
    corpus_df = table(spark, vectors, SCHEMA)
    assert rows(find_approximate_neighbours(corpus_df, corpus_df)) == []
