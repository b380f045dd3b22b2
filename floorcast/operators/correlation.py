"""Pairwise Pearson correlations for columns with missing values."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floorcast.functions.numbers import clipped, finite
from floorcast.functions.sql import alias_agg_columns, array_of, literal, alias_exprs
from floorcast.operators.frames import create_small_dataframe, union_all
from floorcast.operators.median import approximate_medians

_SUM_COLUMNS = ("n", "sx", "sy", "sxx", "syy", "sxy")
_MIN_MAX_COLUMNS = ("min_x", "max_x", "min_y", "max_y")

Batches = Iterator[pa.RecordBatch]


def _make_moments_task(centres: Sequence[float]) -> Callable[[Batches], Batches]:
    """Build a `mapInArrow` function that emits one row of sums, minima and maxima per column pair.

    It is a closure so that it is pickled by value and executors do not need to import this package.
    """
    num_columns = len(centres)
    output_columns = ["i", "j", *_SUM_COLUMNS, *_MIN_MAX_COLUMNS]

    def reduce_batches(batches: Batches) -> Batches:
        # Entry [a, b] aggregates column a over the rows where column b is also non-null.
        counts, sums, squares, products = np.zeros((4, num_columns, num_columns))
        mins, maxs = np.full((2, num_columns, num_columns), np.nan)
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch]
            )
            not_null = ~np.isnan(values)
            weights = not_null.astype(float)
            centred = np.where(not_null, values - centres, 0.0)
            counts += weights.T @ weights
            sums += centred.T @ weights
            squares += np.square(centred).T @ weights
            products += centred.T @ centred
            for b in range(num_columns):
                rows = values[not_null[:, b]]
                mins[:, b] = np.fmin(mins[:, b], np.fmin.reduce(rows, initial=np.nan))
                maxs[:, b] = np.fmax(maxs[:, b], np.fmax.reduce(rows, initial=np.nan))
        i, j = np.triu_indices(num_columns, 1)
        matrices = (
            counts,
            sums,
            sums.T,
            squares,
            squares.T,
            products,
            mins,
            maxs,
            mins.T,
            maxs.T,
        )
        stats = [
            pa.array(matrix[i, j], mask=np.isnan(matrix[i, j])) for matrix in matrices
        ]
        yield pa.record_batch(
            [i.astype("int32"), j.astype("int32"), *stats], names=output_columns
        )

    return reduce_batches


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `pair_count` and `r` for each column pair, over the rows where both are finite.

    `earlier` and `later` hold the column names, in the order of `columns`. `r` is null if either
    column is constant on those rows. Each partition is pre-aggregated with four matrix products,
    so its shuffle output does not grow with its row count. Values are first centred on the column
    median to avoid catastrophic cancellation in the sums of squares.
    """
    values_df = df.selectExpr(
        *alias_exprs(**{column: finite(column) for column in columns})
    )
    # An all-null row affects no result, but ensures every pair is output even for empty input.
    null_row_df = create_small_dataframe(
        df.sparkSession, [(None,)], f"{columns[0]} double"
    )
    values_df = union_all([values_df, null_row_df])
    centres = approximate_medians(values_df, array_of(columns), accuracy=100)
    schema = "i int, j int, " + ", ".join(
        f"{name} double" for name in (*_SUM_COLUMNS, *_MIN_MAX_COLUMNS)
    )
    moments_df = (
        values_df.mapInArrow(_make_moments_task(centres), schema)
        .groupBy("i", "j")
        .agg(
            *alias_agg_columns(
                **{name: f"sum({name})" for name in _SUM_COLUMNS},
                both_vary="min(min_x) < max(max_x) AND min(min_y) < max(max_y)",
            )
        )
    )
    names_expr = array_of(map(literal, columns))
    r_expr = "try_divide(n * sxy - sx * sy, sqrt(n * sxx - sx * sx) * sqrt(n * syy - sy * sy))"
    return moments_df.selectExpr(
        *alias_exprs(
            earlier=f"{names_expr}[i]",
            later=f"{names_expr}[j]",
            pair_count="bigint(n)",
            r=f"if(both_vary, {clipped(finite(r_expr), 1)}, NULL)",
        )
    )
