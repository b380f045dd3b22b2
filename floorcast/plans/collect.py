"""Collection stage: refresh the register, compute due features and labels, and update statuses.

The stage runs in one transaction, so readers never see a status before the rows it refers to.
Each of its three steps is checkpointed, so a restart resumes from the first incomplete step.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from floorcast.columns import ALL_COMPLETE, FEATURES_COMPLETE, AUCTION_KEY
from floorcast.features import register as lifecycle
from floorcast.features.groups import FEATURE_GROUPS, PER_AUCTION_TABLES, prune_landing
from floorcast.features.labels import compute_auction_outcomes, filter_listed_auctions
from floorcast.operators.execution import map_concurrently, materialize
from floorcast.operators.keyed import anti_join
from floorcast.plans.register import refresh_register
from floorcast.sources.landing import AUCTION_PAYLOADS, LISTED_BARS, Landing
from floorcast.storage.catalog import MARKET, OUTCOMES, REGISTER
from floorcast.storage.table import Table
from floorcast.storage.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

_BACKFILLED_KEY = "collect/backfilled"


def store_event(table: Table) -> str:
    """Return the event message emitted before a table is written."""
    return f"storing {table.name}"


def advance_event(status: str) -> str:
    """Return the event message emitted before auctions are updated to `status`."""
    return f"advancing auctions to {status}"


@dataclass(frozen=True)
class CollectionJob:
    landing: Landing
    warehouse: Warehouse
    run_date: date
    backfill: bool = False
    """Also compute frozen auctions that have no stored rows, unless a backfill has already run."""
    feeds: Sequence[Table] = (AUCTION_PAYLOADS,)
    announce: Callable[[str], None] = logger.info
    """Callback invoked with an event message before each write."""

    def run(self) -> None:
        steps = (self._refresh_register, self._collect_features, self._collect_labels)
        job_id = f"{'backfill' if self.backfill else 'collect'}-{self.run_date}"
        with self.warehouse.transaction() as transaction:
            transaction.run_resumably(job_id, steps)

    def _refresh_register(self, transaction: Transaction) -> None:
        self.announce(store_event(REGISTER))
        refresh_register(self.landing, transaction, self.run_date, self.feeds)
        for table in PER_AUCTION_TABLES:
            transaction.create(table)

    def _collect_features(self, transaction: Transaction) -> None:
        register = transaction.read(REGISTER)
        # The feature tables are always committed together, so checking one of them is enough.
        due_keys = self._with_backfill(
            lifecycle.get_auctions_due_for_features(register), transaction, MARKET
        )
        auctions = materialize(lifecycle.add_asof_date(due_keys, self.run_date))
        sources = prune_landing(self.landing, auctions)

        def upsert_features(table: Table) -> None:
            self.announce(store_event(table))
            transaction.upsert(table, FEATURE_GROUPS[table](sources, auctions))

        map_concurrently(self.warehouse.spark, upsert_features, FEATURE_GROUPS)
        finalized_keys = lifecycle.get_auctions_with_final_features(
            register, self.run_date
        )
        self._advance(transaction, finalized_keys, FEATURES_COMPLETE)

    def _collect_labels(self, transaction: Transaction) -> None:
        register = transaction.read(REGISTER)
        due_keys = lifecycle.get_auctions_due_for_labels(register, self.run_date)
        target_keys = self._with_backfill(due_keys, transaction, OUTCOMES)
        pruned_register = transaction.read(
            REGISTER, transaction.partitions_of(REGISTER, target_keys)
        )
        terms = lifecycle.get_auction_terms(pruned_register).join(
            target_keys, list(AUCTION_KEY), "left_semi"
        )
        listed_auctions = materialize(filter_listed_auctions(terms, self.run_date))
        self.announce(store_event(OUTCOMES))
        transaction.upsert(
            OUTCOMES,
            compute_auction_outcomes(listed_auctions, self.landing.read(LISTED_BARS)),
        )
        self._advance(transaction, due_keys, ALL_COMPLETE)
        if self.backfill:
            transaction.set_note(_BACKFILLED_KEY, True)

    def _with_backfill(
        self, due_keys: DataFrame, transaction: Transaction, table: Table
    ) -> DataFrame:
        if not self.backfill or transaction.note(_BACKFILLED_KEY):
            return due_keys
        frozen_keys = lifecycle.get_auction_keys(
            transaction.read(REGISTER).filter(lifecycle.IS_FROZEN)
        )
        return due_keys.unionByName(
            anti_join(frozen_keys, transaction.read(table), AUCTION_KEY)
        )

    def _advance(
        self, transaction: Transaction, auctions: DataFrame, status: str
    ) -> None:
        self.announce(advance_event(status))
        transaction.merge(
            REGISTER, auctions, partial(lifecycle.set_status, status=status)
        )
