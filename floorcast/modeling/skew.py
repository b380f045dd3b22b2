"""Detection of columns that are skewed enough to need a transform."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from floorcast.columns import LABELS
from floorcast.functions.numbers import finite
from floorcast.functions.sql import alias_agg_columns, literal, is_in
from floorcast.operators.frames import melt, create_small_dataframe, with_expressions

SKEW_THRESHOLD = 0.75


def skew_profile(
    df: DataFrame, columns: Sequence[str], threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    """Compute count, min, max and bias-corrected sample skewness of each column's finite values.

    Binary (0/1) features are never flagged as `needs_transform`, regardless of their skewness.
    """
    values_df = with_expressions(
        melt(df, [], columns, "column_name", "x"), x=finite("x")
    )
    # Add one null per column so that every column has an output row even if the input is empty.
    placeholders_df = create_small_dataframe(
        df.sparkSession,
        [(name, None) for name in columns],
        "column_name string, x double",
    )
    n = "double(count(x))"
    profile_df = (
        values_df.unionByName(placeholders_df)
        .groupBy("column_name")
        .agg(
            *alias_agg_columns(
                value_count="count(x)",
                min_value="min(x)",
                max_value="max(x)",
                is_binary="count_if(x NOT IN (0, 1)) = 0",
                skew=f"""CASE WHEN {n} < 3 THEN NULL WHEN min(x) = max(x) THEN 0D
                         ELSE skewness(x) * sqrt({n} * ({n} - 1)) / ({n} - 2) END""",
            )
        )
    )
    is_eligible = f"(NOT is_binary OR {is_in('column_name', LABELS)})"
    return with_expressions(
        profile_df,
        needs_transform=f"(abs(skew) > {literal(threshold)} AND {is_eligible}) IS TRUE",
    )
