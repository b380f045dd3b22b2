"""Test the generic operators against pandas on data with hot keys and many small partitions."""

import threading
from datetime import date, timedelta
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from floorcast.operators import execution, keyed
from floorcast.operators.correlation import pairwise_correlations
from floorcast.operators.frames import (
    evaluate_once,
    melt,
    create_small_dataframe,
    with_expressions,
)
from floorcast.operators.median import approximate_medians, grouped_medians
from floorcast.operators.ordering import forward_fill, add_row_numbers
from floorcast.operators.temporal import get_latest_sessions
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session that spreads even tiny shuffles over many partitions to mimic a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session


def as_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


def test_first_and_last_per_key_return_whole_row_including_nulls(scattered):
    data = [("hot", index, None if index in (0, 999) else "x") for index in range(1000)]
    df = create_small_dataframe(
        scattered, [*data, (None, 5, "y")], "k string, n int, v string"
    )
    assert rows(keyed.last_per_key(df, ["k"], ["n"])) == [
        ("hot", 999, None),
        (None, 5, "y"),
    ]
    first_df = keyed.first_per_key(df, ["k"], ["n"], copies="count(*)")
    assert rows(first_df) == [("hot", 0, None, 1000), (None, 5, "y", 1)]


def test_replace_by_keys_is_idempotent(spark):
    existing_df = create_small_dataframe(
        spark, [(1, "old"), (1, "older"), (2, "kept")], "k int, v string"
    )
    updates_df = create_small_dataframe(
        spark, [(1, None), (3, "new")], "k int, v string"
    )
    upserted_df = keyed.replace_by_keys(existing_df, updates_df, ["k"])
    assert rows(upserted_df) == [(1, None), (2, "kept"), (3, "new")]
    assert rows(keyed.replace_by_keys(upserted_df, updates_df, ["k"])) == rows(
        upserted_df
    )


def test_keys_are_broadcast_only_within_row_limit(spark):
    keys_df = create_small_dataframe(spark, [(2,), (5,)], "id bigint")
    assert rows(keyed.make_key_prefilter(keys_df)(spark.range(9))) == [(2,), (5,)]
    assert rows(keyed.make_key_prefilter(keys_df, max_rows=1)(spark.range(9))) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert keyed.broadcast_if_small(keys_df, max_rows=1) is keys_df
    assert keyed.broadcast_if_small(keys_df, max_rows=2) is not keys_df


def test_range_prefilter_keeps_per_key_range_or_superset(spark):
    bounds = [(0, 2, 2), (0, 4, 4), (1, 5, 7)]
    ranges_df = create_small_dataframe(spark, bounds, "odd long, low long, high long")
    numbers_df = spark.range(10).selectExpr("id", "id % 2 AS odd")
    filtered_df = keyed.make_range_prefilter(ranges_df, "odd", "id")(numbers_df)
    assert rows(filtered_df, "id") == [(2,), (4,), (5,), (7,)]
    assert (
        keyed.make_range_prefilter(ranges_df, "odd", "id", max_rows=2)(
            numbers_df
        ).count()
        == 6
    )


def test_join_lookup_salts_hot_keys_when_too_large_to_broadcast(scattered):
    df = scattered.range(900).selectExpr("array(0, id, NULL)[int(id % 3)] AS k", "id")
    lookup_df = scattered.range(0, 900, 2).selectExpr("id AS k", "-id AS v")
    expected = rows(df.join(lookup_df, "k", "left"))
    assert rows(keyed.join_lookup(df, lookup_df, ["k"])) == expected
    salted_df = keyed.join_lookup(df, lookup_df, ["k"], max_rows=20)
    assert rows(salted_df) == expected
    key_partitions = rows(salted_df, "k", "spark_partition_id()")
    assert all(
        len({partition for k, partition in key_partitions if k == hot_key}) > 4
        for hot_key in (0, None)
    )


def test_add_row_numbers_splits_hot_key_across_partitions(scattered):
    df = scattered.range(3000).selectExpr("if(id % 2 = 0, 7, id % 20) AS day", "id")
    numbered_df, total = add_row_numbers(
        df, ["day", "id"], where="nullif(id % 3, 2) = 0"
    )
    matching_rows = sorted(row for row in rows(df) if row[1] % 3 == 0)
    assert total == len(matching_rows) and numbered_df.count() == 3000
    assert rows(numbered_df.where("pos >= 0")) == [
        (*row, pos) for pos, row in enumerate(matching_rows)
    ]
    hot_key_df = numbered_df.selectExpr("day", "spark_partition_id() AS task").where(
        "day = 7"
    )
    assert hot_key_df.distinct().count() > 4


def test_add_row_numbers_handles_empty_input(spark):
    numbered_df, total = add_row_numbers(spark.range(0), ["id"])
    assert (numbered_df.columns, numbered_df.count(), total) == (["id", "pos"], 0, 0)


@pytest.mark.parametrize("block_rows", [10, 37, 10_000])
def test_forward_fill_matches_pandas_across_blocks(scattered, block_rows):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"n": range(500), "a": rng.random(500), "b": rng.random(500)})
    pdf.loc[rng.random(500) < 0.9, "a"] = np.nan
    pdf.loc[rng.random(500) < 0.3, "b"] = np.nan
    shuffled_rows = as_tuples(pdf.sample(frac=1, random_state=2))
    df = create_small_dataframe(scattered, shuffled_rows, "n int, a double, b double")
    filled_df = forward_fill(df, ["a", "b"], ["n"], 10, block_rows)
    assert rows(filled_df) == as_tuples(pdf.ffill(limit=10))


@pytest.mark.parametrize("skip", [0, 1])
def test_latest_sessions_match_brute_force(scattered, skip):
    days = [date(2023, 11, 20) + timedelta(offset) for offset in range(110)]
    sessions = [("busy", day) for day in days] + [("thin", day) for day in days[::17]]
    windows = [
        (s, day - timedelta(40), day)
        for s in ("busy", "thin", "none")
        for day in days[::9]
    ]
    result_df = get_latest_sessions(
        create_small_dataframe(
            scattered, windows, "s string, first_day date, last_day date"
        ),
        create_small_dataframe(scattered, sessions, "s string, trade_date date"),
        "s",
        ["s", "last_day"],
        count=10,
        skip=skip,
    )
    expected = []
    for series, first_day, last_day in windows:
        window_days = [
            day
            for key, day in sessions
            if key == series and first_day <= day <= last_day
        ]
        expected += [
            (series, last_day, day) for day in window_days[::-1][skip : skip + 10]
        ]
    matched_df = result_df.where("trade_date IS NOT NULL")
    assert rows(matched_df, "s", "last_day", "trade_date") == sorted(expected)
    assert result_df.select("s", "last_day").distinct().count() == len(windows)


@pytest.mark.parametrize("direct_rows", [0, 10**6], ids=["bracketed", "direct"])
def test_grouped_median_is_exact(scattered, direct_rows):
    rng = np.random.default_rng(3)
    groups = {
        f"size {size}": rng.lognormal(size=size)
        for size in (1, 2, 3, 4, 99, 500, 20_000)
    }
    groups["split evenly"] = np.repeat([0.0, 1.0], 3000)
    data = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_small_dataframe(
        scattered, [*data, ("size 2", None)], "g string, v double"
    )
    extra_aggs = {"n": "count(v)", "total": "sum(v)"}
    result_df = grouped_medians(
        df.repartition(7), ["g"], ["v"], 20_000, direct_rows, **extra_aggs
    )
    expected_medians = [
        (name, len(values), float(np.median(values))) for name, values in groups.items()
    ]
    assert rows(result_df, "g", "n", "medians[0]") == sorted(expected_medians)
    expected_totals = [(name, float(values.sum())) for name, values in groups.items()]
    assert_same_rows(rows(result_df, "g", "total"), expected_totals)


def test_approximate_medians_ignore_nulls(spark):
    values = [([1.0, None],), ([9.0, None],), ([None, None],), ([2.0, None],)]
    assert approximate_medians(
        create_small_dataframe(spark, values, "v array<double>"), "v"
    ) == [2, 0]


def test_correlations_match_pandas_on_pairwise_complete_rows(scattered):
    rng = np.random.default_rng(4)
    base = rng.normal(size=400)
    pdf = pd.DataFrame(
        {
            "plain": base,
            "far_from_zero": 1e5 + base + rng.normal(size=400),
            "gappy": np.where(base > 0, rng.normal(size=400), np.nan),
            "flat_where_shared": np.where(base > 0, 0.1, rng.normal(size=400)),
            "with_infinity": np.where(base > 1, np.inf, -base),
            "constant": 0.3,
            "absent": np.nan,
        }
    )
    columns = list(pdf.columns)
    df = create_small_dataframe(
        scattered, as_tuples(pdf), ", ".join(f"{n} double" for n in columns)
    )
    finite_pdf = pdf.replace(np.inf, np.nan)
    expected = []
    for index, a in enumerate(columns):
        for b in columns[index + 1 :]:
            pair_pdf = finite_pdf[[a, b]].dropna()
            r = (
                float(pair_pdf[a].corr(pair_pdf[b]))
                if pair_pdf.nunique().min() > 1
                else None
            )
            expected.append((a, b, len(pair_pdf), r))
    assert_same_rows(
        pairwise_correlations(df.repartition(5), columns).collect(), expected
    )
    assert rows(pairwise_correlations(df.where("false"), columns[:2])) == [
        (*columns[:2], 0, None)
    ]


def test_melt_and_column_expression_helpers(spark):
    df = create_small_dataframe(spark, [("k", 1, None)], "k string, a int, b double")
    assert rows(melt(df, ["k"], ["a", "b"], "name", "x")) == [
        ("k", "a", 1),
        ("k", "b", None),
    ]
    updated_df = evaluate_once(with_expressions(df, a="a + 1", c="a"), b="b + a")
    assert updated_df.first().asDict() == {"k": "k", "a": 2, "b": None, "c": 1}


def test_map_concurrently_preserves_order_and_job_group(spark):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(3, timeout=60)

    def run_job(item: int) -> tuple[int, str]:
        start_barrier.wait()
        return item, sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = execution.map_concurrently(spark, run_job, range(3))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(0, "nightly"), (1, "nightly"), (2, "nightly")]
    with pytest.raises(ZeroDivisionError):
        execution.map_concurrently(spark, lambda item: 1 / item, [1, 0, 2])


def test_checkpoint_dir_is_required_on_cluster():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        sc = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=id
        )
        return SimpleNamespace(sparkContext=sc, conf=conf)

    assert (
        execution.checkpoint_root(
            make_cluster_session({"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.checkpoint_root(make_cluster_session({}))
