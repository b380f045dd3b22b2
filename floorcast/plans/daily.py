"""Daily pipeline: collect, process, train when due, and predict."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from floorcast.modeling.boosting import MODEL_FAMILIES, Family
from floorcast.modeling.budget import FULL_BUDGET, Budget
from floorcast.modeling.promotion import RETRAIN_THRESHOLD
from floorcast.plans.collect import CollectionJob
from floorcast.plans.predict import predict
from floorcast.plans.process import process
from floorcast.plans.train import train, is_training_due
from floorcast.sources.landing import Landing
from floorcast.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGES = ("crawl", "process", "train", "predict")


def run_daily(
    landing: Landing,
    warehouse: Warehouse,
    run_date: date,
    stages: Iterable[str] = STAGES,
    budget: Budget = FULL_BUDGET,
    retrain_after: int = RETRAIN_THRESHOLD,
    families: Sequence[Family] = MODEL_FAMILIES,
) -> list[str]:
    """Run the requested stages in pipeline order and return the names of those that ran.

    Stages share state only through the warehouse, so each can be run or rerun independently. An
    error aborts the run without committing the failing step. Training is skipped until enough
    auctions have completed since the last training run, unless it is the only stage requested.
    """
    requested_stages = set(stages)
    if unknown_stages := requested_stages.difference(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    stage_runners = {
        "crawl": CollectionJob(landing, warehouse, run_date, backfill=True).run,
        "process": lambda: process(warehouse, budget),
        "train": lambda: train(warehouse, run_date, budget, families),
        "predict": lambda: predict(warehouse),
    }
    completed_stages = []
    for stage in sorted(requested_stages, key=STAGES.index):
        if (
            stage == "train"
            and len(requested_stages) > 1
            and not is_training_due(warehouse, retrain_after)
        ):
            logger.info("too few newly completed auctions; training is skipped")
            continue
        logger.info("running stage %s for %s", stage, run_date)
        stage_runners[stage]()
        completed_stages.append(stage)
    return completed_stages
