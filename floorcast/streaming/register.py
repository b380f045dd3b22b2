"""Incrementally update the register's open auctions from the auction feed and its polls."""

from __future__ import annotations

import threading
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorcast.features.register import IS_FROZEN
from floorcast.plans.register import apply_payloads, apply_polls
from floorcast.sources.landing import AUCTION_PAYLOADS, AUCTION_POLLS, Landing
from floorcast.storage.catalog import REGISTER
from floorcast.storage.warehouse import Warehouse
from floorcast.streaming.runner import start_stream

_REGISTER_WRITE_LOCK = threading.Lock()


def start_auction_feed_stream(
    inbox: Landing,
    register_df: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that applies new, restated and withdrawn notices to the stored register.

    If the warehouse has no register, it is seeded with the frozen rows of `register_df`. The latest
    notice per auction is retained, including cancellations, so a late-arriving older notice cannot
    overwrite or restore the auction. Auctions without a newer notice keep their rows and statuses.
    """
    with warehouse.transaction() as transaction:
        if not transaction.has(REGISTER):
            transaction.replace(REGISTER, register_df.filter(IS_FROZEN))

    payloads_df = inbox.stream(AUCTION_PAYLOADS)
    process_batch = partial(apply_payloads, run_date=run_date)
    return start_stream(
        payloads_df,
        warehouse,
        "register",
        process_batch,
        interval,
        _REGISTER_WRITE_LOCK,
    )


def start_poll_stream(
    inbox: Landing, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that applies polls of in-progress auctions to an existing register.

    An auction's latest notice either withdraws it or replaces its rows with a single row in the
    initial lifecycle status. Frozen auctions, auctions updated since their last poll, and all
    feature rows are unchanged. The result is independent of arrival order and batch boundaries.
    """
    polls_df = inbox.stream(AUCTION_POLLS)
    return start_stream(
        polls_df, warehouse, "polls", apply_polls, interval, _REGISTER_WRITE_LOCK
    )
