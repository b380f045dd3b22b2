"""Projections, unions and reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floorcast.functions.sql import array_of, literal, alias_exprs


def with_expressions(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Like `withColumns` for SQL strings: replace existing columns in place and append new ones."""
    existing = {f"`{name}`": f"`{name}`" for name in df.columns}
    updates = {f"`{name}`": expression for name, expression in expressions.items()}
    return df.selectExpr(*alias_exprs(**{**existing, **updates}))


def evaluate_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns, in order, so that downstream filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expression. It cannot
    push a filter below the generator that produces the column, so a single-element explode acts
    as a predicate pushdown barrier.
    """
    for column, expression in expressions.items():
        computed_df = with_expressions(df, **{column: expression})
        df = with_expressions(
            computed_df, **{column: f"explode_outer(array({column}))"}
        )
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot numeric columns into rows that hold the column name and its value as a double.

    `unpivot` generates code for every column; exploding a single array compiles much faster.
    """
    values_expr = array_of(f"double({column})" for column in value_columns)
    exploded_df = df.selectExpr(
        *id_columns, f"posexplode({values_expr}) AS (_column_no, {value_name})"
    )
    names_expr = array_of(map(literal, value_columns))
    return exploded_df.selectExpr(
        *id_columns, f"{names_expr}[_column_no] AS {var_name}", value_name
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
