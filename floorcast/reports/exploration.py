"""Exploratory analysis of the feature table to identify drivers of auction outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floorcast.columns import FEATURES, AUCTION_KEY, LABELS
from floorcast.functions.dates import PERIOD_UNITS, month_number, period_label
from floorcast.functions.numbers import clipped, finite, is_finite
from floorcast.functions.sql import (
    alias_agg_columns,
    array_of,
    literal,
    lookup,
    alias_exprs,
)
from floorcast.functions.student_t import critical_t
from floorcast.operators.execution import materialize
from floorcast.operators.frames import melt, create_small_dataframe, with_expressions
from floorcast.operators.median import grouped_medians
from floorcast.reports.display_names import DISPLAY_NAMES

MEASURES = (*FEATURES, *LABELS)

MAX_BUBBLE_SIZE = 50
DEFAULT_BUBBLE_SIZE = 8


def get_anonymized_values(
    feature_table: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot `columns` by date and status, adding display names and omitting security IDs."""
    values = melt(
        feature_table, ["bid_start", "status"], columns, "column_name", "column_value"
    )
    display_name_expr = f"{lookup('column_name', DISPLAY_NAMES)} AS display_name"
    return values.selectExpr(
        "bid_start", "status", "column_name", display_name_expr, "column_value"
    )


def fit_trend_lines(
    feature_table: DataFrame,
    features: Sequence[str] = FEATURES,
    labels: Sequence[str] = LABELS,
    size: str = "revenue_growth",
    alpha: float = 0.05,
) -> DataFrame:
    """Fit a least-squares line for every feature-label pair in a single aggregation.

    The lines overlay a bubble chart, so only rows that also have a finite `size` are used.
    """
    group_keys = ["feature", "label_name"]
    feature_values = melt(
        feature_table.filter(is_finite(size)), labels, features, "feature", "x"
    )
    points = melt(
        feature_values.filter(is_finite("x")),
        ["feature", "x"],
        labels,
        "label_name",
        "y",
    )
    # Add a null placeholder per pair so that pairs with no data still get an output row.
    placeholders = create_small_dataframe(
        feature_table.sparkSession,
        [(feature, label, None, None) for feature in features for label in labels],
        "feature string, label_name string, x double, y double",
    )
    moments = (
        points.filter(is_finite("y"))
        .unionByName(placeholders)
        .groupBy(*group_keys)
        .agg(
            *alias_agg_columns(
                pair_count="count(x)",
                mean_x="avg(x)",
                mean_y="avg(y)",
                x_min="if(min(x) < max(x), min(x), NULL)",
                x_max="if(min(x) < max(x), max(x), NULL)",
                var_x="if(min(x) < max(x), var_pop(x), NULL)",
                var_y="if(min(y) < max(y), var_pop(y), NULL)",
                covariance="covar_pop(x, y)",
            )
        )
    )
    trend_lines = with_expressions(
        moments,
        slope="try_divide(covariance, var_x)",
        r=clipped("try_divide(covariance, sqrt(var_x) * sqrt(var_y))", 1),
        degrees="pair_count - 2",
    )
    # Equivalent to t > critical t with t = |r| * sqrt(degrees / (1 - r^2)), but safe for |r| = 1.
    significant_expr = (
        f"abs(r) * sqrt(degrees) > ({critical_t('degrees', alpha)}) * sqrt(1 - r * r)"
    )
    return trend_lines.selectExpr(
        *group_keys,
        "pair_count",
        "slope",
        "mean_y - slope * mean_x AS intercept",
        "r",
        *alias_exprs(r_squared="r * r", significant=significant_expr),
        "x_min",
        "x_max",
        *(
            f"mean_y + slope * (x_{bound} - mean_x) AS fit_at_{bound}"
            for bound in ("min", "max")
        ),
    )


def bubbles(feature_table: DataFrame, x: str, y: str, size: str) -> DataFrame:
    """Return bubble chart points scaled to the largest size, or no rows if fewer than two."""
    finite_rows = feature_table.filter(" AND ".join(map(is_finite, (x, y, size))))
    points = materialize(
        finite_rows.selectExpr(
            *AUCTION_KEY,
            *alias_exprs(
                x_value=f"double({x})",
                y_value=f"double({y})",
                size_value=f"double({size})",
            ),
        )
    )
    point_count, max_size = points.selectExpr("count(*)", "max(size_value)").first()
    if point_count and max_size > 0:
        display_size_expr = (
            f"greatest(size_value, 0) / {literal(max_size)} * {MAX_BUBBLE_SIZE}"
        )
    else:
        display_size_expr = f"double({DEFAULT_BUBBLE_SIZE})"
    scaled_points = with_expressions(points, display_size=display_size_expr)
    return scaled_points if point_count >= 2 else scaled_points.filter("false")


def _explode_periods(
    df: DataFrame, date_column: str, units: Sequence[str]
) -> DataFrame:
    periods_expr = array_of(
        f"named_struct('period_unit', '{unit}', 'period_label', {period_label(date_column, unit)})"
        for unit in units
    )
    return df.selectExpr("*", f"inline({periods_expr})").drop(date_column)


def _build_calendar(
    spark: SparkSession,
    start_date: date | None,
    end_date: date | None,
    units: Sequence[str],
) -> DataFrame:
    """Return one row per calendar period from `start_date` through `end_date`, inclusive."""
    date_range = create_small_dataframe(
        spark, [(start_date, end_date)], "first_day date, last_day date"
    )
    month_diff_expr = f"{month_number('last_day')} - {month_number('first_day')}"
    monthly_dates = date_range.selectExpr(
        f"explode(transform(sequence(0, {month_diff_expr}), i -> add_months(first_day, i))) AS day"
    )
    return _explode_periods(monthly_dates, "day", units).distinct()


def resample(
    feature_table: DataFrame,
    columns: Sequence[str] = MEASURES,
    units: Sequence[str] = PERIOD_UNITS,
) -> DataFrame:
    """Compute each column's count, mean, sum and exact median per period, including empty ones."""
    value_exprs = alias_exprs(**{name: finite(name) for name in columns})
    values = materialize(feature_table.selectExpr("bid_start", *value_exprs))
    row_count, start_date, end_date = values.selectExpr(
        "count(*)", "min(bid_start)", "max(bid_start)"
    ).first()
    period_keys = ["period_unit", "period_label"]
    summary = grouped_medians(
        _explode_periods(values, "bid_start", units),
        period_keys,
        columns,
        max_group_rows=row_count,
        counts=array_of(f"count({name})" for name in columns),
        sums=array_of(f"sum({name})" for name in columns),
    )
    return (
        _build_calendar(feature_table.sparkSession, start_date, end_date, units)
        .join(summary, period_keys, "left")
        .selectExpr(
            "*", f"posexplode({array_of(map(literal, columns))}) AS (i, column_name)"
        )
        .selectExpr(
            "column_name",
            *period_keys,
            *alias_exprs(
                value_count="coalesce(counts[i], 0)",
                mean_value="try_divide(sums[i], counts[i])",
                sum_value="coalesce(sums[i], 0)",
                median_value="medians[i]",
            ),
        )
    )
