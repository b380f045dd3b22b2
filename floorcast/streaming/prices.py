"""Incrementally update pre-bid price features as price payloads and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorcast.features.prices import compute_price_features, add_lookback_window
from floorcast.operators.execution import materialize, run_concurrently
from floorcast.operators.keyed import make_key_prefilter, anti_join
from floorcast.operators.temporal import join_within_dates
from floorcast.sources.landing import PRICE_PAYLOADS, Landing, get_fetch_order
from floorcast.sources.price_payloads import price_bars
from floorcast.storage.catalog import PRICE_BARS, PRICES
from floorcast.storage.warehouse import Transaction, Warehouse
from floorcast.streaming.runner import AuctionSource, AuctionTracker, start_stream


def _find_affected_auctions(bars_df: DataFrame, auctions: DataFrame) -> DataFrame:
    """Return the auctions whose lookback window contains at least one of the bars."""
    candidates_df = auctions.transform(
        make_key_prefilter(bars_df.select("code").distinct())
    )
    sessions_df = bars_df.select("code", "trade_date")
    affected_df = join_within_dates(
        add_lookback_window(candidates_df), sessions_df, "code", "left_semi"
    )
    return affected_df.select(*auctions.columns).distinct()


def _recompute_price_features(transaction: Transaction, auctions: DataFrame) -> None:
    """Recompute and upsert the auctions' features, reading only the required partitions."""
    bounds_expr = "explode(array(first_day, last_day)) AS trade_date"
    bounds_df = add_lookback_window(auctions).selectExpr("code", bounds_expr)
    if partitions := transaction.partitions_of(PRICE_BARS, bounds_df):
        filter_by_code = make_key_prefilter(auctions.select("code"))
        bars_df = filter_by_code(transaction.read(PRICE_BARS, partitions))
        transaction.upsert(PRICES, compute_price_features(auctions, bars_df))


def _backfill_price_features(transaction: Transaction, auctions: DataFrame) -> None:
    missing_df = anti_join(
        auctions, transaction.read(PRICES), ["code", "bid_start", "asof_date"]
    )
    _recompute_price_features(transaction, materialize(missing_df))


def start_price_stream(
    inbox: Landing,
    auctions: AuctionSource,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts incoming bars and recomputes features for affected auctions.

    An auction with no stored row for its `asof_date` is backfilled from the bars received so far,
    either at startup or in the first batch after it is registered.
    """
    tracker = AuctionTracker(auctions, _backfill_price_features)
    with warehouse.transaction() as transaction:
        transaction.create(PRICE_BARS)
        transaction.create(PRICES)
        tracker.current(transaction)

    def process_batch(transaction: Transaction, payloads_df: DataFrame) -> None:
        auctions_df = tracker.current(transaction)
        new_bars_df = materialize(price_bars(payloads_df))
        _, affected_df = run_concurrently(
            warehouse.spark,
            lambda: transaction.upsert_latest(
                PRICE_BARS, new_bars_df, get_fetch_order(PRICE_PAYLOADS)
            ),
            lambda: materialize(_find_affected_auctions(new_bars_df, auctions_df)),
        )
        _recompute_price_features(transaction, affected_df)

    return start_stream(
        inbox.stream(PRICE_PAYLOADS), warehouse, "prices", process_batch, interval
    )
