import random
from collections import defaultdict

import numpy as np
import pytest

from floorcast.llm import cube
from floorcast.llm.mixing import cyclic_weights, fixed_weights, plan_mix, apply_mix_plan
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import rows

SCHEMA = "doc_id long, text string, source string"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.integers(0, 500, 30))[::-1].astype(float)
    initial_probs = rng.random(30)
    final_probs = np.array(
        [
            cube.run_largest_first_flight_phase(
                cube.run_triple_flight_phase(initial_probs, sizes, 10, rng), sizes, rng
            )
            for _ in range(1000)
        ]
    )
    assert final_probs @ sizes == pytest.approx(initial_probs @ sizes)
    assert final_probs.sum(axis=1) == pytest.approx(initial_probs.sum())
    assert (
        max(len(cube.find_undecided(probs)) for probs in final_probs)
        <= cube.NUM_CONSTRAINTS
    )
    assert final_probs.mean(axis=0) == pytest.approx(initial_probs, abs=0.06)


@pytest.mark.parametrize("sizes", [[7] * 40, [0] * 40, [10**6] + [3] * 39])
def test_flight_phase_converges_with_equal_sizes(sizes):
    rng = np.random.default_rng(2)
    sizes = np.array(sizes, float)
    flight_probs = cube.run_triple_flight_phase(np.full(40, 0.25), sizes, 12, rng)
    selected = cube.run_landing_phase(
        cube.run_largest_first_flight_phase(flight_probs, sizes, rng), sizes
    )
    assert set(selected) == {0, 1} and abs(selected.sum() - 10) <= 1


def test_redistributes_excess_from_capped_sources(spark):
    source_sizes = {"B": 10, "a": 70, "b": 420, None: 500}
    documents = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(source_sizes.items())
    ]
    plan_df = plan_mix(table(spark, documents, SCHEMA), cyclic_weights((5, 2, 1)))
    # Source "B" is capped immediately; "a" exceeds its cap only after that excess is redistributed.
    # The remainder is split 1:5 between "b" and the null source.
    assert dict(rows(plan_df, "source", "target")) == pytest.approx(
        {"B": 30, "a": 210, "b": 760 / 6, None: 3800 / 6}
    )


def test_skewed_source_meets_target_over_multiple_rounds_regardless_of_partitioning(
    spark,
):
    rng = random.Random(3)
    documents = [
        (
            doc_id,
            "w " * int(rng.lognormvariate(3, 1)),
            rng.choice(["hot"] * 4 + ["b", "c"]),
        )
        for doc_id in range(1500)
    ]
    documents_df = table(spark, documents, SCHEMA)
    weights = fixed_weights({"hot": 1, "b": 1, "c": 0.3})
    plan_rows = plan_mix(documents_df, weights, block_documents=32).collect()

    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    assert sorted(row.doc_id for row in plan_rows) == list(range(1500))
    for source_rows in rows_by_source.values():
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        target_error = (
            sum(row.size * row.copies for row in source_rows) - source_rows[0].target
        )
        assert abs(target_error) <= max(row.size for row in source_rows) / 2
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 2
        )
        assert {row.copies for row in source_rows} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
    repartitioned_plan_df = plan_mix(
        documents_df.repartition(5, "source"), weights, block_documents=32
    )
    assert sorted(repartitioned_plan_df.collect()) == sorted(plan_rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents = [
        (1, None, "a"),
        (2, "", None),
        (3, "w " * 100_000, "b"),
        (4, "one two", "a"),
        (4, "one two", "a"),
        (None, "no id", "a"),
    ]
    documents_df = with_conflicting_columns(
        table(spark, documents, SCHEMA), "size", "copies", "document"
    )
    plan_df = plan_mix(documents_df, fixed_weights({"a": 1, "b": 1}))
    plan_rows = rows(plan_df, "doc_id", "size", "copies")
    assert plan_rows == [(1, 0, 3), (2, 0, 0), (3, 100_000, 1), (4, 2, 3)]
    mixed_df = apply_mix_plan(documents_df, plan_df)
    assert mixed_df.columns == documents_df.columns
    assert rows(mixed_df, "doc_id", "copies") == [
        (doc_id, "mine") for doc_id in (1, 1, 1, 3, 4, 4, 4)
    ]


def test_handles_empty_input(spark):
    assert plan_mix(table(spark, [], SCHEMA), cyclic_weights((5, 2, 1))).collect() == []
