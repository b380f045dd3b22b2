"""Approximate and exact medians for groups that may be too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns, array_of, literal
from floorcast.operators.execution import materialize
from floorcast.operators.frames import with_expressions
from floorcast.operators.keyed import MAX_BROADCAST_ROWS, broadcast_if_small

MAX_DIRECT_ROWS = 50_000


def approximate_medians(
    df: DataFrame, array_expr: str, accuracy: int = 1000
) -> list[float]:
    """Return the approximate median of each element of a fixed-length array, or 0 if all null."""
    medians_df = (
        df.selectExpr(f"posexplode({array_expr}) AS (element, value)")
        .groupBy("element")
        .agg(
            *alias_agg_columns(
                median=f"coalesce(percentile_approx(value, 0.5, {accuracy}), 0D)"
            )
        )
    )
    return [median for _, median in sorted(medians_df.collect())]


def grouped_medians(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    max_group_rows: int,
    max_direct_rows: int = MAX_DIRECT_ROWS,
    **extra_aggs: str,
) -> DataFrame:
    """Compute each column's exact median per group as a `medians` array, plus `extra_aggs`.

    Spark's `median` holds all distinct values of a group in memory, so it is used directly only
    if no group can exceed `max_direct_rows`. Otherwise a quantile sketch first gives lower and
    upper bounds for each median. Clamping values to those bounds preserves the median and leaves
    on the order of sqrt(`max_group_rows`) distinct values. Keys must not be null.
    """
    if max_group_rows > max_direct_rows:
        accuracy = max(math.isqrt(max_group_rows), 6)
        margin = 3 / accuracy
        quantiles = f"array({literal(0.5 - margin)}, {literal(0.5 + margin)})"
        bounds_expr = array_of(
            f"percentile_approx({name}, {quantiles}, {accuracy})" for name in columns
        )
        bounds_df = materialize(
            df.groupBy(*key).agg(*alias_agg_columns(_edges=bounds_expr))
        )
        joined_df = df.join(
            broadcast_if_small(bounds_df, MAX_BROADCAST_ROWS // len(columns)), list(key)
        )
        clamp_exprs = {
            f"_clamped_{i}": f"CASE WHEN {name} < _edges[{i}][0] THEN _edges[{i}][0] "
            f"WHEN {name} > _edges[{i}][1] THEN _edges[{i}][1] ELSE {name} END"
            for i, name in enumerate(columns)
        }
        df, columns = with_expressions(joined_df, **clamp_exprs), list(clamp_exprs)
    medians_expr = array_of(f"median({name})" for name in columns)
    return df.groupBy(*key).agg(*alias_agg_columns(**extra_aggs, medians=medians_expr))
