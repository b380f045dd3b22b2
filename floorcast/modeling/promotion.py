"""Retraining triggers and champion/challenger promotion rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from floorcast.features.register import IS_COMPLETE
from floorcast.functions.numbers import is_finite
from floorcast.functions.sql import alias_agg_columns, literal, alias_exprs, is_in
from floorcast.operators.frames import union_all, with_expressions

RETRAIN_THRESHOLD = 20
"""Number of auctions that must complete between training runs."""

PROMOTION_RATIO = 0.95
"""A challenger's RMSE must be below this fraction of the champion's, to guard against noise."""


def should_promote(challenger_rmse: float | None, champion_rmse: float | None) -> bool:
    if challenger_rmse is None:
        return False
    return champion_rmse is None or challenger_rmse < PROMOTION_RATIO * champion_rmse


def _should_promote_expr(challenger: str, champion: str) -> str:
    return f"({champion} IS NULL OR {challenger} < {literal(PROMOTION_RATIO)} * {champion})"


def get_retraining_status(
    register_df: DataFrame, log_df: DataFrame, threshold: int = RETRAIN_THRESHOLD
) -> DataFrame:
    """Return one row with the completed counts now and at the last training, and a `due` flag."""
    current_df = register_df.selectExpr(f"count_if({IS_COMPLETE}) AS completed_count")
    last_training_df = log_df.selectExpr(
        "max_by(completed_count, struct(trained_at, attempt_id)) AS last_count"
    )
    counts_df = union_all([current_df, last_training_df]).selectExpr(
        *alias_exprs(
            completed_count="max(completed_count)",
            last_count="coalesce(max(last_count), 0)",
        )
    )
    new_count_expr = "completed_count - last_count"
    return with_expressions(
        counts_df, new_count=new_count_expr, due=f"{new_count_expr} >= {threshold}"
    )


def _promotion_history(log_df: DataFrame) -> DataFrame:
    """Return each label's promoted attempts in chronological order, as the array column `reigns`.

    Each promotion depends on all earlier ones, so this is a fold. A positive RMSE can be promoted
    only if it is a new running minimum, within its month and overall, so other rows are dropped
    first. The log gains three rows per training run, so it does not grow with the auction count.
    """
    candidates_df = log_df.filter(is_finite("recorded_rmse"))
    for partition_keys in (
        "label_name, trunc(date(trained_at), 'month')",
        "label_name",
    ):
        preceding_window = f"""(PARTITION BY {partition_keys} ORDER BY trained_at, attempt_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        candidates_df = with_expressions(
            candidates_df, to_undercut=f"min(recorded_rmse) OVER {preceding_window}"
        ).filter("to_undercut IS NULL OR recorded_rmse < greatest(to_undercut, 0)")
    attempts_expr = (
        "sort_array(collect_list(struct(trained_at, attempt_id, recorded_rmse)))"
    )
    promote_condition = _should_promote_expr(
        "attempt.recorded_rmse", "try_element_at(reigns, -1).recorded_rmse"
    )
    promotions_expr = f"""aggregate(attempts, slice(attempts, 1, 0),
        (reigns, attempt) -> if({promote_condition}, concat(reigns, array(attempt)), reigns))"""
    return (
        candidates_df.groupBy("label_name")
        .agg(*alias_agg_columns(attempts=attempts_expr))
        .selectExpr("label_name", f"{promotions_expr} AS reigns")
    )


def replay_promotions(log_df: DataFrame) -> DataFrame:
    """Return each logged attempt with a `promoted` flag and the champion RMSE before and after."""
    promotions_to_date_expr = """filter(reigns, reign -> reign.trained_at < trained_at
        OR (reign.trained_at = trained_at AND reign.attempt_id <= attempt_id))"""
    promoted_expr = "(try_element_at(begun, -1).attempt_id <=> attempt_id)"
    joined_df = log_df.join(_promotion_history(log_df), "label_name", "left")
    return with_expressions(joined_df, begun=promotions_to_date_expr).selectExpr(
        "attempt_id",
        "label_name",
        "trained_at",
        "recorded_rmse",
        *alias_exprs(
            champion_before=f"try_element_at(begun, if({promoted_expr}, -2, -1)).recorded_rmse",
            promoted=promoted_expr,
            champion_after="try_element_at(begun, -1).recorded_rmse",
        ),
    )


def get_champion_scores(log_df: DataFrame, labels: tuple[str, ...]) -> dict[str, float]:
    """Return the latest champion's RMSE for each of `labels` that has a champion."""
    champions_df = _promotion_history(
        log_df.filter(is_in("label_name", labels))
    ).selectExpr("label_name", "element_at(reigns, -1).recorded_rmse")
    return dict(champions_df.collect())
