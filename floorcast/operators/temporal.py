"""Date range joins, implemented as equi-joins on calendar month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.functions.dates import month_number
from floorcast.operators.frames import with_expressions


def join_within_dates(
    windows: DataFrame, sessions: DataFrame, series_col: str, how: str = "left"
) -> DataFrame:
    """Join each window to its series' sessions dated from `first_day` through `last_day`.

    `sessions` must have at most one row per series and `trade_date`. Each window is exploded to
    one row per month it spans, so a join key matches at most 31 sessions regardless of the size
    of the series. A left join yields a row of nulls for a month without sessions.
    """
    months_expr = f"sequence({month_number('first_day')}, {month_number('last_day')})"
    monthly_windows = with_expressions(windows, _month=f"explode({months_expr})")
    condition = F.expr(
        f"{series_col} = _series AND _month = {month_number('trade_date')} "
        "AND trade_date BETWEEN first_day AND last_day"
    )
    joined = monthly_windows.join(
        sessions.withColumnRenamed(series_col, "_series"), condition, how
    )
    return joined.drop("_month", "_series")


def get_latest_sessions(
    windows: DataFrame,
    sessions: DataFrame,
    series_col: str,
    window_key: Sequence[str],
    count: int,
    skip: str | int = 0,
) -> DataFrame:
    """Return each window's latest `count` sessions, after skipping the `skip` most recent.

    `session_no` is 1 for the latest session in the window. Every window is preserved: skipped or
    missing sessions may appear as rows with a null `trade_date`, which aggregates ignore.
    """
    window_spec = (
        f"(PARTITION BY {', '.join(window_key)} ORDER BY trade_date DESC NULLS LAST)"
    )
    ranked = with_expressions(
        join_within_dates(windows, sessions, series_col),
        session_no=f"row_number() OVER {window_spec}",
    )
    latest = ranked.filter(f"session_no <= {skip} + {count}")
    if skip == 0:
        return latest
    value_cols = [column for column in sessions.columns if column != series_col]
    return with_expressions(
        latest,
        **{column: f"if(session_no > {skip}, {column}, NULL)" for column in value_cols},
    )
