"""Reports on model performance over completed auctions and on the selected features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from floorcast.columns import CHRONOLOGICAL_ORDER, AUCTION_KEY, LABELS
from floorcast.functions.sql import (
    alias_agg_columns,
    array_of,
    count_true,
    literal,
    sum_of,
)
from floorcast.operators.frames import create_small_dataframe, with_expressions
from floorcast.operators.ordering import add_row_numbers
from floorcast.reports.auctions import PREDICTIONS

_UNPIVOT_LABELS_EXPR = "inline({})".format(
    array_of(
        f"named_struct('label_name', {literal(label)}, "
        f"'actual', actual_{label}, 'predicted', predicted_{label})"
        for label in LABELS
    )
)


def _mean_ignoring_nulls(columns: list[str]) -> str:
    sum_expr = sum_of(f"coalesce({column}, 0)" for column in columns)
    return f"try_divide({sum_expr}, {count_true(f'{column} IS NOT NULL' for column in columns)})"


def build_label_series(backtest: DataFrame) -> DataFrame:
    """Return each label's actual and predicted values with the auction's chronological position."""
    numbered = add_row_numbers(backtest, CHRONOLOGICAL_ORDER).frame
    unpivoted = numbered.selectExpr(*AUCTION_KEY, "pos", "split", _UNPIVOT_LABELS_EXPR)
    return unpivoted.selectExpr(
        "label_name", *AUCTION_KEY, "pos", "split", "actual", "predicted"
    )


def compute_mean_errors(backtest: DataFrame) -> DataFrame:
    """Compute each auction's mean label, prediction and error, plus the max absolute error."""
    means = with_expressions(
        backtest,
        mean_actual=_mean_ignoring_nulls([f"actual_{label}" for label in LABELS]),
        mean_predicted=_mean_ignoring_nulls(list(PREDICTIONS)),
    )
    errors = means.selectExpr(
        *AUCTION_KEY,
        *PREDICTIONS,
        "mean_actual",
        "mean_predicted",
        "mean_predicted - mean_actual AS mean_error",
    )
    return errors.withColumn(
        "max_abs_error", errors.selectExpr("max(abs(mean_error))").scalar()
    )


def accuracy(backtest: DataFrame) -> DataFrame:
    """Compute error metrics per label and split, with the RMSE of a training-mean baseline.

    Only the test split indicates expected performance on new auctions.
    """
    metrics = (
        backtest.selectExpr("split", _UNPIVOT_LABELS_EXPR)
        .groupBy("label_name", "split")
        .agg(
            *alias_agg_columns(
                auctions="count(*)",
                unscored="count_if(predicted IS NULL)",
                bias="avg(predicted - actual)",
                mae="avg(abs(predicted - actual))",
                rmse="sqrt(avg(pow(predicted - actual, 2)))",
                mean="avg(actual)",
                variance="var_pop(actual)",
            )
        )
    )
    train_mean_expr = (
        "max(if(split = 'train', mean, NULL)) OVER (PARTITION BY label_name)"
    )
    baseline_rmse_expr = f"sqrt(variance + pow(mean - {train_mean_expr}, 2))"
    return with_expressions(metrics, baseline_rmse=baseline_rmse_expr).drop(
        "mean", "variance"
    )


def get_top_features(selected_features: DataFrame, count: int = 5) -> DataFrame:
    """Pivot the top `count` selected features into one column per label, padded with 'N/A'."""
    ranks = create_small_dataframe(
        selected_features.sparkSession,
        [(rank,) for rank in range(1, count + 1)],
        "selection_rank int",
    )
    pivot_exprs = {
        f"{label}_feature": f"coalesce(max(if(label_name = '{label}', feature, NULL)), 'N/A')"
        for label in LABELS
    }
    padded = ranks.join(selected_features, "selection_rank", "left")
    return (
        padded.groupBy("selection_rank")
        .agg(*alias_agg_columns(**pivot_exprs))
        .orderBy("selection_rank")
    )
