"""Training stage: tune a challenger per label and promote those that clearly beat the champion."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame

from floorcast.columns import LABELS
from floorcast.features.register import IS_COMPLETE
from floorcast.functions.sql import is_in
from floorcast.modeling.boosting import MODEL_FAMILIES, Family
from floorcast.modeling.budget import Budget
from floorcast.modeling.preparation import Preparation
from floorcast.modeling.promotion import (
    RETRAIN_THRESHOLD,
    should_promote,
    get_champion_scores,
    get_retraining_status,
)
from floorcast.modeling.splits import Split
from floorcast.modeling.trials import TrialLog
from floorcast.modeling.tuning import Challenger, train_challengers
from floorcast.operators.execution import map_concurrently, run_concurrently
from floorcast.operators.frames import create_small_dataframe, union_all
from floorcast.plans.champions import Champion, get_champion, crown, set_champion
from floorcast.plans.process import load_training_sets
from floorcast.storage.catalog import (
    EVALUATION_RESULTS,
    REGISTER,
    TRAINING_LOG,
    TRAINING_REPORT,
)
from floorcast.storage.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)


def is_training_due(warehouse: Warehouse, after: int = RETRAIN_THRESHOLD) -> bool:
    snapshot = warehouse.snapshot()
    log_df = snapshot.read_or_empty(TRAINING_LOG)
    return get_retraining_status(snapshot.read(REGISTER), log_df, after).first().due


def import_training_log(log_df: DataFrame, warehouse: Warehouse) -> None:
    """Import a legacy training log so that challengers must beat its champions' scores."""
    with warehouse.transaction() as transaction:
        transaction.replace(TRAINING_LOG, log_df)
        for label, rmse in get_champion_scores(log_df, LABELS).items():
            set_champion(
                transaction,
                label,
                Champion(rmse, get_champion(transaction, label).folder),
            )


def train(
    warehouse: Warehouse,
    run_date: date,
    budget: Budget,
    families: Sequence[Family] = MODEL_FAMILIES,
) -> None:
    """Train on the stored training sets, resuming an interrupted search from its saved scores."""
    with warehouse.transaction() as transaction:
        completed = transaction.read(REGISTER).filter(IS_COMPLETE).count()
        training_sets = load_training_sets(transaction)
        challengers = train_challengers(
            training_sets, budget, families, TrialLog(warehouse)
        )
        hold_contests(transaction, challengers, completed, run_date)


def hold_contests(
    transaction: Transaction,
    challengers: Sequence[Challenger],
    completed: int,
    run_date: date,
) -> None:
    """Promote challengers that clearly beat the champion. Log the attempt even if none does."""
    to_beat = {label: get_champion(transaction, label).rmse for label in LABELS}
    winners = [c for c in challengers if should_promote(c.test_rmse, to_beat[c.label])]
    logger.info("promoted: %s", [winner.label for winner in winners] or "none")
    run_concurrently(
        transaction.spark,
        partial(_store_report, transaction, challengers, completed, to_beat),
        partial(_store_evaluations, transaction, winners),
        partial(_log_attempts, transaction, challengers, completed, run_date),
        *(
            partial(crown, transaction, winner.model, winner.test_rmse, run_date)
            for winner in winners
        ),
    )


def _store_report(
    transaction: Transaction,
    challengers: Sequence[Challenger],
    completed: int,
    to_beat: Mapping[str, float | None],
) -> None:
    report_rows = [
        (
            challenger.label,
            challenger.train_rows,
            challenger.test_rows,
            completed,
            challenger.family,
            challenger.cv_score,
            challenger.test_rmse,
            challenger.baseline_rmse,
            to_beat[challenger.label],
            should_promote(challenger.test_rmse, to_beat[challenger.label]),
        )
        for challenger in challengers
    ]
    transaction.replace(
        TRAINING_REPORT,
        create_small_dataframe(transaction.spark, report_rows, TRAINING_REPORT.schema),
    )


def _store_evaluations(transaction: Transaction, winners: Sequence[Challenger]) -> None:
    """Overwrite the test results of promoted labels, leaving other labels unchanged."""
    transaction.create(EVALUATION_RESULTS)
    if winners:
        is_promoted = is_in("label_name", [winner.label for winner in winners])
        unchanged_df = transaction.read(EVALUATION_RESULTS).filter(f"NOT {is_promoted}")
        results_df = union_all(
            [unchanged_df, *(winner.test_predictions for winner in winners)]
        )
        transaction.replace(EVALUATION_RESULTS, results_df)


def _log_attempts(
    transaction: Transaction,
    challengers: Sequence[Challenger],
    completed: int,
    run_date: date,
) -> None:
    """Log every label, including skipped ones, because the logged count gates retraining."""
    log_df = transaction.read_or_empty(TRAINING_LOG)
    last_id = log_df.selectExpr("coalesce(max(attempt_id), 0)").first()[0]
    family_by_label = {
        challenger.label: challenger.family for challenger in challengers
    }
    rmse_by_label = {
        challenger.label: challenger.test_rmse for challenger in challengers
    }
    trained_at = datetime.combine(run_date, time())
    attempts = [
        (
            attempt_id,
            trained_at,
            label,
            family_by_label.get(label),
            completed,
            rmse_by_label.get(label),
        )
        for attempt_id, label in enumerate(LABELS, start=last_id + 1)
    ]
    transaction.append(
        TRAINING_LOG,
        create_small_dataframe(transaction.spark, attempts, TRAINING_LOG.schema),
    )


def fit_missing_models(
    split: Split, warehouse: Warehouse, family: Family = MODEL_FAMILIES[0]
) -> None:
    """Fit an untuned model for each label without a saved model so that prediction can run."""
    with warehouse.transaction() as transaction:
        labels = [
            label for label in LABELS if not get_champion(transaction, label).folder
        ]
        if not labels or not split.train_rows:
            return
        models = Preparation(split, labels=labels).full_models(family.typical())
        map_concurrently(
            warehouse.spark, lambda model: crown(transaction, model, rmse=None), models
        )
