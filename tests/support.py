"""Test helpers for building DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from inspect import signature
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from floorcast.modeling.boosting import MODEL_FAMILIES
from floorcast.modeling.budget import QUICK_BUDGET
from floorcast.operators.frames import create_small_dataframe
from floorcast.queries.definitions import render_sql
from floorcast.queries.directory import QUERIES
from floorcast.storage.table import Table

SMALL_FAMILIES = tuple(
    replace(family, trees=4, learning_rate=(0.1, 0.4)) for family in MODEL_FAMILIES
)
SMALL_MODELS = {
    "budget": QUICK_BUDGET,
    "selection_budget": QUICK_BUDGET,
    "families": SMALL_FAMILIES,
    "family": SMALL_FAMILIES[0],
}


def make_table_df(
    spark: SparkSession, table: Table, records: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the table's schema, filling missing columns with null."""
    values = [[record.get(name) for name in table.columns] for record in records]
    return create_small_dataframe(spark, values, table.schema)


def evaluate_scalar(
    spark: SparkSession, function: Callable[..., str], data_type: str, inputs: Sequence
) -> list:
    """Evaluate a scalar function on each input, given as a single argument or a tuple of arguments."""
    arguments = [value if isinstance(value, tuple) else (value,) for value in inputs]
    columns = [f"a{index}" for index in range(len(arguments[0]))]
    df = create_small_dataframe(
        spark, arguments, ", ".join(f"{name} {data_type}" for name in columns)
    )
    return [row[0] for row in df.selectExpr(function(*columns)).collect()]


def _sort_key(row: Sequence) -> tuple:
    return tuple((value is None, 0 if value is None else value) for value in row)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over a directory of Parquet tables and return the columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def run_reference_sql(data_dir: str, query_name: str) -> tuple[list[str], list[tuple]]:
    """Run the named query's reference SQL with `run_sql`."""
    return run_sql(data_dir, render_sql(query_name))


def run_queries(
    spark: SparkSession,
    data_dir: str,
    query_names: Iterable[str],
    options: dict = SMALL_MODELS,
) -> dict[str, Future[pa.Table]]:
    """Run queries in a thread pool. A failed query raises only when its result is requested."""

    def run_query(query: Callable[..., DataFrame]) -> pa.Table:
        supported_options = {
            name: options[name] for name in options.keys() & signature(query).parameters
        }
        return query(spark, data_dir, **supported_options).toArrow()

    with ThreadPoolExecutor(3) as pool:
        return {name: pool.submit(run_query, QUERIES[name]) for name in query_names}
