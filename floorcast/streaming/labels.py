"""Streaming auction labels, set when the first trading session arrives and updated on correction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorcast.features.labels import (
    FIRST_BAR_ORDER,
    GRACE_DAYS,
    compute_auction_outcomes,
)
from floorcast.operators.execution import materialize
from floorcast.operators.frames import with_expressions
from floorcast.operators.keyed import make_key_prefilter, anti_join
from floorcast.sources.landing import LISTED_BARS, Landing
from floorcast.storage.catalog import OUTCOMES, WATCHED_LISTINGS
from floorcast.storage.warehouse import Transaction, Warehouse
from floorcast.streaming.runner import AuctionSource, AuctionTracker, start_stream


def _filter_recent_listings(listed: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Prefilter to auctions that the batch's trade dates can affect, to avoid shuffling the rest."""
    trade_dates_df = bars_df.select("trade_date").distinct()
    listing_dates_df = trade_dates_df.selectExpr(
        f"explode(sequence(date_sub(trade_date, {GRACE_DAYS}), trade_date)) AS listing_date"
    )
    return listed.transform(make_key_prefilter(materialize(listing_dates_df)))


def _backfill_labels(
    inbox: Landing, transaction: Transaction, listed: DataFrame
) -> None:
    """Label new and restated auctions from all inbox bars, as the stream may be past their bars."""
    listings_df = with_expressions(listed, terms="xxhash64(to_json(struct(*)))")
    if not transaction.has(WATCHED_LISTINGS):
        transaction.replace(WATCHED_LISTINGS, listings_df)
        return
    existing_df = transaction.read(WATCHED_LISTINGS)
    changed_df = materialize(anti_join(listings_df, existing_df, existing_df.columns))
    if not changed_df.isEmpty():
        outcomes_df = compute_auction_outcomes(changed_df, inbox.read(LISTED_BARS))
        transaction.upsert(OUTCOMES, outcomes_df.filter("bar_id IS NOT NULL"))
        transaction.upsert(WATCHED_LISTINGS, changed_df)


def start_label_stream(
    inbox: Landing,
    listed: AuctionSource,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that labels `listed` auctions when a new bar supersedes the stored first bar.

    Each label row references its source bar, so the bars need not be kept as state. An auction
    registered later is backfilled in the next batch, even if its bars arrived earlier.
    """
    tracker = AuctionTracker(listed, partial(_backfill_labels, inbox))
    with warehouse.transaction() as transaction:
        transaction.create(OUTCOMES)
        tracker.current(transaction)

    def process_batch(transaction: Transaction, bars_df: DataFrame) -> None:
        outcomes_df = compute_auction_outcomes(
            _filter_recent_listings(tracker.current(transaction), bars_df), bars_df
        )
        transaction.upsert_latest(
            OUTCOMES, outcomes_df.filter("bar_id IS NOT NULL"), FIRST_BAR_ORDER
        )

    return start_stream(
        inbox.stream(LISTED_BARS), warehouse, "labels", process_batch, interval
    )
