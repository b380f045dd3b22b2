"""Level, growth, volatility and trend features for revenue published before an auction."""

from itertools import pairwise

from pyspark.sql import DataFrame

from floorcast.functions.dates import month_start
from floorcast.functions.numbers import divide, rounded
from floorcast.functions.sql import (
    alias_agg_columns,
    any_null,
    count_true,
    literal,
    alias_exprs,
    sum_of,
)
from floorcast.operators.frames import with_expressions

LOOKBACK_MONTHS = 5

# Companies have until this day of the next month to publish a month's revenue.
PUBLICATION_DAY = 10


def published_month_expr(months_back: str | int, day: str = "asof_date") -> str:
    """Return the month `months_back` months before the latest one published as of `day`."""
    return month_start(
        day, f"if(day({day}) <= {PUBLICATION_DAY}, 2, 1) + {months_back}"
    )


def get_published_months(
    auctions: DataFrame, monthly_revenue: DataFrame, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Return exactly `months` rows per auction, with null values for unreported months."""
    exploded_df = with_expressions(
        auctions, months_back=f"explode(sequence(0, {months - 1}))"
    )
    lookback_df = with_expressions(
        exploded_df, revenue_month=published_month_expr("months_back")
    )
    revenue_df = monthly_revenue.selectExpr("code", "revenue_month", "revenue", "yoy")
    return lookback_df.join(revenue_df, ["code", "revenue_month"], "left")


def _mean(values: list[str]) -> str:
    return f"({sum_of(values)} / {len(values)})"


def _variance(values: list[str]) -> str:
    return _mean([f"pow({value} - {_mean(values)}, 2)" for value in values])


def _log_trend_r2(values: list[str]) -> str:
    """Return the R-squared of a linear regression of the log values on time."""
    times = [index - (len(values) - 1) / 2 for index in range(len(values))]
    time_variance = sum(time * time for time in times) / len(times)
    logs = [f"ln({value})" for value in values]
    covariance = _mean(
        [f"{literal(time)} * {log}" for time, log in zip(times, logs, strict=True)]
    )
    r2 = f"try_divide(pow({covariance}, 2), {literal(time_variance)} * {_variance(logs)})"
    min_value = f"least({', '.join(values)})"
    max_value = f"greatest({', '.join(values)})"
    return f"CASE WHEN {min_value} <= 0 THEN 0D WHEN {min_value} < {max_value} THEN {rounded(r2)} END"


def compute_revenue_features(
    auctions: DataFrame, monthly_revenue: DataFrame, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Compute the six revenue features for each auction.

    All are null if any month's revenue or the latest year-on-year change is missing. Months are
    pivoted into columns first, so the arithmetic does not depend on row order.
    """
    pivot_exprs = {
        f"revenue_{lag}": f"max(if(months_back = {lag}, revenue, NULL))"
        for lag in reversed(range(months))
    }
    pivoted_df = (
        get_published_months(auctions, monthly_revenue, months)
        .groupBy(*auctions.columns)
        .agg(
            *alias_agg_columns(
                **pivot_exprs, latest_yoy="max(if(months_back = 0, yoy, NULL))"
            )
        )
    )
    revenue_cols = list(pivot_exprs)
    *_, previous, latest = revenue_cols
    coeff_of_variation = divide(
        f"sqrt({_variance(revenue_cols)})", f"abs({_mean(revenue_cols)})"
    )
    increase_count = count_true(
        f"{later} > {earlier}" for earlier, later in pairwise(revenue_cols)
    )
    features = {
        "rev_latest": latest,
        "rev_yoy": "latest_yoy",
        "rev_mom": rounded(divide(f"{latest} - {previous}", f"abs({previous})")),
        "rev_trend_r2": _log_trend_r2(revenue_cols),
        "rev_cv": f"if({_mean(revenue_cols)} = 0, 0D, {rounded(coeff_of_variation)})",
        "rev_up_share": rounded(f"{increase_count} / {months - 1}"),
    }
    is_incomplete = any_null([*revenue_cols, "latest_yoy"])
    masked_features = {
        name: f"if({is_incomplete}, NULL, {expr})" for name, expr in features.items()
    }
    return pivoted_df.selectExpr(*auctions.columns, *alias_exprs(**masked_features))
