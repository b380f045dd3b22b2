"""Sync the stored register with the auction feed, either daily or per batch.

All update paths share a table of each auction's latest notice, including cancellations. Payloads
therefore never need reparsing, and a late-arriving older payload cannot overwrite newer data or
restore a cancelled auction.
"""

from __future__ import annotations

from collections.abc import Sequence, Set
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from floorcast.columns import AUCTION_KEY
from floorcast.features.groups import PER_AUCTION_TABLES
from floorcast.features.register import (
    IS_FROZEN,
    get_auction_keys,
    notices_to_register_rows,
    filter_superseding_notices,
    rebuild_register,
    apply_register_changes,
)
from floorcast.functions.sql import literal
from floorcast.operators.execution import (
    cached,
    map_concurrently,
    materialize,
    run_concurrently,
)
from floorcast.operators.frames import union_all, with_expressions
from floorcast.operators.keyed import anti_join
from floorcast.plans.intake import find_pending_fetches
from floorcast.sources.auction_feed import filter_active_ipos, parse_notice_entries
from floorcast.sources.fetches import accepted
from floorcast.sources.landing import AUCTION_PAYLOADS, AUCTION_POLLS, BID_INFO, Landing
from floorcast.storage.catalog import CURRENT_NOTICES, REGISTER, REJECTED_NOTICES
from floorcast.storage.table import Table
from floorcast.storage.warehouse import Transaction

# Ties on `fetched_at` are broken in favor of polls.
_NOTICE_RECENCY_ORDER = ("fetched_at", "polled", "payload_id", "-row_no")


def _parse_feed_entries(payloads: DataFrame, feed: Table) -> DataFrame:
    return with_expressions(
        parse_notice_entries(payloads), polled=literal(feed is AUCTION_POLLS)
    )


def _ingest_new_notices(
    landing: Landing, transaction: Transaction, run_date: date, feeds: Sequence[Table]
) -> set[str]:
    """Upsert notices from new feed files into the current notices; return changed partitions."""
    batches = [
        batch
        for feed in feeds
        if (batch := find_pending_fetches(landing, transaction, feed))
    ]
    if not batches:
        return set()
    with cached(
        union_all(
            _parse_feed_entries(pending.fetches, pending.source) for pending in batches
        )
    ) as entries:
        invalid_entries = entries.filter("reject_reason IS NOT NULL")
        rejects = with_expressions(invalid_entries, fetch_date="date(fetched_at)")
        return run_concurrently(
            landing.spark,
            partial(
                transaction.upsert_latest,
                CURRENT_NOTICES,
                accepted(entries),
                _NOTICE_RECENCY_ORDER,
            ),
            partial(transaction.upsert, REJECTED_NOTICES, rejects),
            *(partial(batch.record, transaction, run_date) for batch in batches),
        )[0]


def _store(transaction: Transaction, partitions: Set[str], df: DataFrame) -> None:
    """Overwrite the given register partitions and cascade deletes to the per-auction tables."""
    previous_keys = get_auction_keys(transaction.read(REGISTER, partitions))
    transaction.replace_partitions(REGISTER, partitions, df)
    if tables := [table for table in PER_AUCTION_TABLES if transaction.folders(table)]:
        deleted_keys = materialize(
            anti_join(
                previous_keys, transaction.read(REGISTER, partitions), AUCTION_KEY
            )
        )
        if not deleted_keys.isEmpty():
            map_concurrently(
                transaction.spark,
                lambda target: transaction.delete(target, deleted_keys),
                tables,
            )


def refresh_register(
    landing: Landing,
    transaction: Transaction,
    run_date: date,
    feeds: Sequence[Table] = (AUCTION_PAYLOADS,),
) -> None:
    """Rebuild all open auctions from the feeds and quarantine invalid feed entries.

    The first run imports the register from the landing zone. Later runs scan only new feed files,
    read only partitions with an open auction or a new notice, and never rewrite a partition that
    remains fully frozen.
    """
    changed_partitions = _ingest_new_notices(landing, transaction, run_date, feeds)
    if not transaction.has(REGISTER):
        notices = filter_active_ipos(transaction.read(CURRENT_NOTICES))
        transaction.replace(
            REGISTER, rebuild_register(landing.read(BID_INFO), notices, run_date)
        )
        return
    open_auctions = transaction.read(REGISTER).filter(f"NOT {IS_FROZEN}")
    partitions = transaction.partitions_of(REGISTER, open_auctions)
    frozen_auctions = transaction.read(
        REGISTER, partitions | changed_partitions
    ).filter(IS_FROZEN)
    notices = filter_active_ipos(
        transaction.read(CURRENT_NOTICES, partitions | changed_partitions)
    )
    open_notices = materialize(anti_join(notices, frozen_auctions, AUCTION_KEY))
    partitions |= transaction.partitions_of(REGISTER, open_notices)
    register = transaction.read(REGISTER, partitions)
    _store(transaction, partitions, rebuild_register(register, open_notices, run_date))


def _store_notice_batch(
    transaction: Transaction, payloads: DataFrame, feed: Table
) -> tuple[set[str], DataFrame]:
    """Upsert a batch's notices; return their partitions and the notices that are now the latest."""
    incoming_notices = accepted(_parse_feed_entries(payloads, feed))
    partitions = transaction.upsert_latest(
        CURRENT_NOTICES, incoming_notices, _NOTICE_RECENCY_ORDER
    )
    current_notices = transaction.read(CURRENT_NOTICES, partitions)
    feed_notices = current_notices.filter(f"polled = {literal(feed is AUCTION_POLLS)}")
    latest_notices = feed_notices.join(
        payloads.select("payload_id"), "payload_id", "left_semi"
    )
    return partitions, materialize(latest_notices)


def apply_payloads(
    transaction: Transaction, payloads: DataFrame, run_date: date
) -> None:
    """Update only the auctions whose latest notice comes from the given feed payloads."""
    partitions, changes = _store_notice_batch(transaction, payloads, AUCTION_PAYLOADS)
    register = transaction.read(REGISTER, partitions)
    _store(
        transaction,
        partitions,
        apply_register_changes(
            register, changes, filter_active_ipos(changes), run_date
        ),
    )


def apply_polls(transaction: Transaction, polls: DataFrame) -> None:
    """Upsert or delete the open auctions whose latest notice comes from the given polls.

    A later poll may revert a cancellation, so a deleted auction's feature rows are retained.
    """
    partitions, latest_notices = _store_notice_batch(transaction, polls, AUCTION_POLLS)
    superseding_notices = filter_superseding_notices(
        latest_notices, transaction.read(REGISTER, partitions)
    )

    def merge_notices(register: DataFrame, notices: DataFrame) -> DataFrame:
        new_rows = notices_to_register_rows(
            filter_active_ipos(notices), update_time="fetched_at"
        )
        return union_all([anti_join(register, notices, AUCTION_KEY), new_rows])

    transaction.merge(REGISTER, superseding_notices, merge_notices)
