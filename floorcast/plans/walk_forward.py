"""Walk-forward backtest: replay training and promotion to produce point-in-time forecasts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from floorcast.columns import AUCTION_KEY, LABELS
from floorcast.features.labels import GRACE_DAYS
from floorcast.features.register import IS_COMPLETE
from floorcast.functions.sql import literal, alias_exprs
from floorcast.modeling.boosting import MODEL_FAMILIES, Family
from floorcast.modeling.budget import Budget
from floorcast.modeling.preparation import Preparation
from floorcast.modeling.promotion import RETRAIN_THRESHOLD
from floorcast.modeling.splits import chronological_split
from floorcast.modeling.tuning import Challenger, train_challengers
from floorcast.operators.execution import map_concurrently
from floorcast.operators.frames import union_all
from floorcast.plans.champions import get_champion, load_models
from floorcast.plans.predict import with_predictions
from floorcast.plans.train import hold_contests
from floorcast.storage.catalog import WALK_FORWARD
from floorcast.storage.warehouse import Snapshot, Warehouse

_CONCURRENT_TRAININGS = 3


def filter_known_at(df: DataFrame, cutoff: date) -> DataFrame:
    """Return completed auctions whose first-session grace period ended before the cutoff."""
    grace_cutoff = f"date_sub({literal(cutoff)}, {GRACE_DAYS})"
    return df.filter(
        f"{IS_COMPLETE} AND bid_start < {grace_cutoff} AND listing_date < {grace_cutoff}"
    )


def _get_training_dates(
    completed_counts: Mapping[date, int], retrain_after: int
) -> list[date]:
    training_dates, last_count = [], 0
    for cutoff, count in completed_counts.items():
        if count - last_count >= retrain_after:
            training_dates.append(cutoff)
            last_count = count
    return training_dates


def _predict_with_champions(
    snapshot: Snapshot,
    auctions_df: DataFrame,
    challengers: Sequence[Challenger],
    **metadata: object,
) -> DataFrame:
    """Return champion predictions per auction and label, with `metadata` as literal columns."""
    scored_df = with_predictions(auctions_df, load_models(snapshot))
    rmse_by_label = {
        challenger.label: challenger.test_rmse for challenger in challengers
    }

    def select_label_predictions(label: str) -> DataFrame:
        champion = get_champion(snapshot, label)
        champion_info = {
            "champion_cutoff": champion.since,
            "champion_rmse": champion.rmse,
        }
        constants = {
            **metadata,
            **champion_info,
            "label_name": label,
            "challenger_rmse": rmse_by_label.get(label),
        }
        literal_exprs = {name: literal(value) for name, value in constants.items()}
        columns = alias_exprs(
            **literal_exprs, actual=label, predicted=f"predicted_{label}"
        )
        return scored_df.selectExpr(*AUCTION_KEY, *columns)

    return union_all(map(select_label_predictions, LABELS))


def walk_forward(
    register_df: DataFrame,
    features_df: DataFrame,
    warehouse: Warehouse,
    cutoffs: Iterable[date],
    budget: Budget,
    retrain_after: int = RETRAIN_THRESHOLD,
    families: Sequence[Family] = MODEL_FAMILIES,
) -> DataFrame:
    """Forecast each completed auction in a feature table with the champions active at the time.

    At each cutoff where training is due, challengers are trained on the data available then.
    Training runs are independent, so they execute concurrently; only promotion is applied in
    chronological order, in `warehouse`, which must be empty. The champions stored after a cutoff
    score the auctions that start between that cutoff (inclusive) and the next (exclusive).
    """
    spark = warehouse.spark
    cutoff_dates = sorted(set(cutoffs))
    counts = map_concurrently(
        spark, lambda cutoff: filter_known_at(register_df, cutoff).count(), cutoff_dates
    )
    completed_counts = dict(zip(cutoff_dates, counts, strict=True))

    def train_at(cutoff: date) -> list[Challenger]:
        preparation = Preparation(
            chronological_split(filter_known_at(features_df, cutoff))
        )
        return train_challengers(preparation.training_sets(budget), budget, families)

    due_dates = _get_training_dates(completed_counts, retrain_after)
    challengers = dict(
        zip(
            due_dates,
            map_concurrently(spark, train_at, due_dates, _CONCURRENT_TRAININGS),
            strict=True,
        )
    )
    with warehouse.transaction() as transaction:
        transaction.create(WALK_FORWARD)
    for cutoff, next_cutoff in pairwise([*cutoff_dates, date.max]):
        with warehouse.transaction() as transaction:
            if cutoff in challengers:
                hold_contests(
                    transaction, challengers[cutoff], completed_counts[cutoff], cutoff
                )
            period_filter = (
                f"bid_start >= {literal(cutoff)} AND bid_start < {literal(next_cutoff)}"
            )
            forecasts_df = _predict_with_champions(
                transaction,
                features_df.filter(IS_COMPLETE).filter(period_filter),
                challengers.get(cutoff, ()),
                cutoff=cutoff,
                completed_count=completed_counts[cutoff],
                trained=cutoff in challengers,
            )
            transaction.append(WALK_FORWARD, forecasts_df)
    return warehouse.read(WALK_FORWARD)
