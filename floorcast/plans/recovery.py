"""Fault injection for collection and hyperparameter search, and audits of the stored results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame

from floorcast.columns import ALL_COMPLETE, AUCTION_KEY
from floorcast.features.groups import PER_AUCTION_TABLES
from floorcast.features.register import get_auction_terms
from floorcast.functions.sql import alias_agg_columns, literal
from floorcast.modeling.boosting import Family
from floorcast.modeling.budget import Budget
from floorcast.modeling.trials import TrialLog
from floorcast.modeling.tuning import cross_validate, explore
from floorcast.operators.frames import union_all, with_expressions
from floorcast.plans.collect import CollectionJob, advance_event, store_event
from floorcast.plans.process import load_training_sets
from floorcast.storage.catalog import MARKET, PRICES, REGISTER
from floorcast.storage.table import Table
from floorcast.storage.warehouse import Snapshot, Warehouse

FAILURE_POINTS = (
    {store_event(PRICES), store_event(MARKET)},
    {advance_event(ALL_COMPLETE)},
)
"""Fail with two of the four feature tables written, then with labels written but not statuses."""


class InjectedFailure(Exception):
    """Raised deliberately to simulate a job failure."""


def make_failure_injector(failure_events: set[str]) -> Callable[[str], None]:
    """Return a `CollectionJob.announce` callback that aborts the run before the given writes."""

    def on_event(event: str) -> None:
        if event in failure_events:
            raise InjectedFailure(event)

    return on_event


def _restart_job(job: CollectionJob) -> CollectionJob:
    """Return a copy of the job with only its persisted state, as after a process restart."""
    return replace(job, warehouse=job.warehouse.reopened())


def simulate_collection_recovery(job: CollectionJob) -> None:
    """Abort the job at each failure point, resume it to completion, then rerun it in full."""
    initial_manifest = job.warehouse.snapshot().manifest
    for failure_events in FAILURE_POINTS:
        with suppress(InjectedFailure):
            replace(
                _restart_job(job), announce=make_failure_injector(failure_events)
            ).run()
        if job.warehouse.snapshot().manifest != initial_manifest:
            raise RuntimeError(
                f"readers saw changes despite the stop before {sorted(failure_events)}"
            )
    _restart_job(job).run()
    _restart_job(job).run()


def simulate_search_recovery(
    warehouse: Warehouse, budget: Budget, families: Sequence[Family]
) -> DataFrame:
    """Abort a search on the stored training sets midway through a batch, resume it, then rerun it.

    Each run starts from persisted state only. Returns the `TrialLog.report` after the last run.
    """

    def fail_halfway(fit_number: int, total_fits: int) -> None:
        if 2 * fit_number > total_fits:
            raise InjectedFailure(f"before fit {fit_number} of {total_fits}")

    def run_search(**options) -> DataFrame:
        reopened = warehouse.reopened()
        training_sets = load_training_sets(reopened.snapshot())
        trial_log = TrialLog(reopened)
        candidates = explore(training_sets, budget, families, trial_log, **options)
        cross_validate(candidates, budget, trial_log, **options)
        return TrialLog(reopened).report(candidates)

    with suppress(InjectedFailure):
        run_search(announce=fail_halfway)
    run_search()
    return run_search()


def count_stored_rows(snapshot: Snapshot) -> DataFrame:
    """Count rows and distinct auctions by collection table and auction status."""

    def read_keys(table: Table, *extra_cols: str) -> DataFrame:
        return snapshot.read(table).selectExpr(
            f"{literal(table.name)} AS table_name", *AUCTION_KEY, *extra_cols
        )

    statuses = get_auction_terms(snapshot.read(REGISTER)).select(*AUCTION_KEY, "status")
    derived_rows = union_all(map(read_keys, PER_AUCTION_TABLES)).join(
        statuses, list(AUCTION_KEY), "left"
    )
    all_rows = read_keys(REGISTER, "status").unionByName(derived_rows)
    return (
        with_expressions(all_rows, status="coalesce(status, 'unknown')")
        .groupBy("table_name", "status")
        .agg(
            *alias_agg_columns(
                row_count="count(*)", auction_count="count(DISTINCT code, bid_start)"
            )
        )
    )
