"""Predictions for open auctions and backtests on completed auctions.

All queries except the daily run use untuned, full-size models of the given `family`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floorcast.columns import AUCTION_KEY
from floorcast.dashboard import Dashboard
from floorcast.features.register import IS_OPEN
from floorcast.modeling.boosting import MODEL_FAMILIES, Family
from floorcast.modeling.budget import BRIEF_BUDGET, Budget
from floorcast.operators.execution import run_concurrently
from floorcast.plans.daily import run_daily
from floorcast.plans.predict import backtest_rows, predict, read_stored_predictions
from floorcast.plans.train import fit_missing_models
from floorcast.queries.inputs import RUN_DATE, build_full_split
from floorcast.reports import models
from floorcast.reports.auctions import PREDICTIONS, get_upcoming_codes, outlook, quotes
from floorcast.sources.landing import BID_INFO, Landing
from floorcast.storage.catalog import ALL_FEATURES, BACKTEST
from floorcast.storage.warehouse import Warehouse

# The constantly polled test security, and the distinct code left if its leading zeros are stripped.
SAMPLE_CODES = ("0000777", "777")


def _build_prediction_warehouse(
    landing: Landing, run_date: date, family: Family
) -> Warehouse:
    """Create a scratch warehouse with the feature table and a saved model per label."""
    warehouse = Warehouse.scratch(landing.spark)
    split = build_full_split(landing, run_date)
    run_concurrently(
        landing.spark,
        lambda: warehouse.replace({ALL_FEATURES: split.table}),
        lambda: fit_missing_models(split, warehouse, family),
    )
    return warehouse


def _predict_open_auctions(
    landing: Landing, run_date: date, family: Family
) -> DataFrame:
    warehouse = _build_prediction_warehouse(landing, run_date, family)
    predict(warehouse, backtest=False)
    return read_stored_predictions(warehouse.snapshot())


def score_open_auctions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    family: Family = MODEL_FAMILIES[0],
) -> DataFrame:
    """Return the stored markup predictions for every auction that is not yet complete."""
    predictions_df = _predict_open_auctions(Landing(spark, data_dir), run_date, family)
    return predictions_df.selectExpr(*AUCTION_KEY, "status", "gap_pct", *PREDICTIONS)


def price_quotes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    family: Family = MODEL_FAMILIES[0],
) -> DataFrame:
    """Estimate the lowest and average winning bid and the first close for each open auction."""
    return quotes(_predict_open_auctions(Landing(spark, data_dir), run_date, family))


def auction_outlook(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    family: Family = MODEL_FAMILIES[0],
) -> DataFrame:
    """Return the terms, price estimates and fundamentals for each open auction."""
    return outlook(_predict_open_auctions(Landing(spark, data_dir), run_date, family))


def security_lookup(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    family: Family = MODEL_FAMILIES[0],
    codes: Iterable[str] | None = None,
) -> DataFrame:
    """Look up estimates and fundamentals for `codes` (default: sample and next-auction codes)."""
    landing = Landing(spark, data_dir)
    if codes is None:
        codes = (*SAMPLE_CODES, *get_upcoming_codes(landing.read(BID_INFO), run_date))
    warehouse = _build_prediction_warehouse(landing, run_date, family)
    predict(warehouse, backtest=False)
    return Dashboard(warehouse.snapshot()).securities(codes)


def backtest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    family: Family = MODEL_FAMILIES[0],
) -> DataFrame:
    """Return the saved models' predictions and the actual values for each completed auction."""
    warehouse = _build_prediction_warehouse(Landing(spark, data_dir), run_date, family)
    predict(warehouse, open_auctions=False)
    snapshot = warehouse.snapshot()
    if not snapshot.has(BACKTEST):
        return backtest_rows(snapshot.read(ALL_FEATURES), models={})
    return snapshot.read(BACKTEST)


def backtest_series(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    family: Family = MODEL_FAMILIES[0],
) -> DataFrame:
    """Return the backtest as one time series per label, for charting."""
    return models.build_label_series(backtest(spark, data_dir, run_date, family))


def backtest_mean_error(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    family: Family = MODEL_FAMILIES[0],
) -> DataFrame:
    """Compute each completed auction's mean error across labels, along with the largest error."""
    return models.compute_mean_errors(backtest(spark, data_dir, run_date, family))


def backtest_accuracy(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    family: Family = MODEL_FAMILIES[0],
) -> DataFrame:
    """Compare each label's train and test errors with a baseline that predicts the mean."""
    return models.accuracy(backtest(spark, data_dir, run_date, family))


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    budget: Budget = BRIEF_BUDGET,
    families: Sequence[Family] = MODEL_FAMILIES,
) -> DataFrame:
    """Run all four stages on an empty warehouse and return the predictions for open auctions."""
    warehouse = Warehouse.scratch(spark)
    run_daily(
        Landing(spark, data_dir), warehouse, run_date, budget=budget, families=families
    )
    predictions_df = read_stored_predictions(warehouse.snapshot()).filter(IS_OPEN)
    return predictions_df.selectExpr(
        *AUCTION_KEY, "status", "floor_price", "gap_pct", *PREDICTIONS
    )
