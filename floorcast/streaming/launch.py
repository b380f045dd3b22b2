"""Launch streams by name for the auctions in the warehouse's register."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorcast.features.labels import filter_listed_auctions
from floorcast.features.register import (
    add_asof_date,
    get_auction_keys,
    get_auction_terms,
)
from floorcast.sources.landing import Landing
from floorcast.storage.catalog import REGISTER
from floorcast.storage.warehouse import Snapshot, Warehouse
from floorcast.streaming.labels import start_label_stream
from floorcast.streaming.prices import start_price_stream
from floorcast.streaming.register import start_auction_feed_stream, start_poll_stream
from floorcast.streaming.revenue import start_revenue_stream
from floorcast.streaming.throttling import start_page_failure_stream

STREAM_NAMES = ("register", "polls", "prices", "labels", "revenue", "page_failures")


def launch_stream(
    name: str,
    inbox: Landing,
    warehouse: Warehouse,
    run_date: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream. Its run date stays fixed, but it picks up register changes."""

    def read_auctions(snapshot: Snapshot) -> DataFrame:
        return add_asof_date(get_auction_keys(snapshot.read(REGISTER)), run_date)

    def read_listed_auctions(snapshot: Snapshot) -> DataFrame:
        return filter_listed_auctions(
            get_auction_terms(snapshot.read(REGISTER)), run_date
        )

    match name:
        case "register":
            register_df = warehouse.read(REGISTER)
            return start_auction_feed_stream(
                inbox, register_df, warehouse, run_date, interval
            )
        case "polls":
            return start_poll_stream(inbox, warehouse, interval)
        case "prices":
            return start_price_stream(inbox, read_auctions, warehouse, interval)
        case "labels":
            return start_label_stream(inbox, read_listed_auctions, warehouse, interval)
        case "revenue":
            return start_revenue_stream(inbox, warehouse, interval)
        case "page_failures":
            return start_page_failure_stream(inbox, warehouse, interval)
    raise ValueError(f"unknown stream {name}; choose from {STREAM_NAMES}")
