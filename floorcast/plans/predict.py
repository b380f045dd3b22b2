"""Prediction stage: score open auctions and backtest on completed ones."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from floorcast.columns import AUCTION_KEY, LABELS
from floorcast.functions.numbers import rounded
from floorcast.modeling.model import LabelModel
from floorcast.operators.frames import with_expressions
from floorcast.plans.champions import load_models
from floorcast.storage.catalog import ALL_FEATURES, BACKTEST, get_results_table
from floorcast.storage.table import Table
from floorcast.storage.warehouse import Snapshot, Warehouse

logger = logging.getLogger(__name__)

PREDICTION_DIGITS = 4


def _add_label_prediction(rows: DataFrame, model: LabelModel) -> DataFrame:
    prediction_expr = {
        f"predicted_{model.encoding.label}": rounded("predicted", PREDICTION_DIGITS)
    }
    return with_expressions(model.predict(rows), **prediction_expr).drop("predicted")


def with_predictions(rows: DataFrame, models: Mapping[str, LabelModel]) -> DataFrame:
    """Add a prediction column per label (null if it has no model) in one scan, without joins."""
    rows = with_expressions(
        rows, **{f"predicted_{label}": "double(NULL)" for label in LABELS}
    )
    return reduce(_add_label_prediction, models.values(), rows)


def backtest_rows(
    features_df: DataFrame, models: Mapping[str, LabelModel]
) -> DataFrame:
    """Return actual and predicted labels for all completed auctions, including training rows."""
    completed_df = features_df.filter("split != 'predict'")
    actuals_df = with_expressions(
        completed_df, **{f"actual_{label}": label for label in LABELS}
    )
    return BACKTEST.conform(with_predictions(actuals_df, models))


def predict(
    warehouse: Warehouse, open_auctions: bool = True, backtest: bool = True
) -> None:
    """Overwrite the results of each label with a model, and the backtest if all labels have one."""
    with warehouse.transaction() as transaction:
        models = load_models(transaction)
        if not models:
            logger.warning("no model has been trained yet, so nothing is predicted")
            return
        features_df = transaction.read(ALL_FEATURES)
        outputs: dict[Table, DataFrame] = {}
        if open_auctions:
            for label, model in models.items():
                outputs[get_results_table(label)] = _add_label_prediction(
                    features_df.filter("split = 'predict'"), model
                )
        if backtest and len(models) == len(LABELS):
            outputs[BACKTEST] = backtest_rows(features_df, models)
        transaction.replace_all(outputs)


def read_stored_predictions(snapshot: Snapshot) -> DataFrame:
    """Return the feature rows of incomplete auctions, joined with the three stored predictions."""
    df = snapshot.read(ALL_FEATURES).filter("split = 'predict'")
    for label in LABELS:
        results_table = get_results_table(label)
        if snapshot.has(results_table):
            df = df.join(snapshot.read(results_table), list(AUCTION_KEY), "left")
        else:
            df = with_expressions(df, **{f"predicted_{label}": "double(NULL)"})
    return df
