"""Incrementally refresh the feature table, rebuilding only the periods that may have changed.

An auction's row depends on its own rows in six tables and, through missing-value imputation, on
the market features of the ten preceding auctions. A period is therefore stale only if one of its
inputs was rewritten or its lookback window (the last ten auctions before it) changed.

Rewritten inputs are detected from the warehouse's folder names, without reading any rows. To
detect lookback changes, the warehouse metadata stores hashes of the market features of each
period's tail (its last ten auctions).
"""

from __future__ import annotations

import hashlib
from collections import defaultdict, deque
from collections.abc import Mapping, Set

from pyspark.sql import DataFrame

from floorcast.columns import CHRONOLOGICAL_ORDER, AUCTION_KEY, MARKET_FEATURES
from floorcast.features.groups import PER_AUCTION_TABLES, AuctionFrames
from floorcast.features.register import get_auction_keys, get_auction_terms
from floorcast.features.table import FILL_LOOKBACK_ROWS
from floorcast.functions.sql import alias_agg_columns, is_in, struct_of
from floorcast.operators.execution import materialize
from floorcast.operators.frames import with_expressions
from floorcast.storage.catalog import FEATURE_TABLE, MARKET, REGISTER
from floorcast.storage.warehouse import (
    UNDATED_PARTITION,
    Snapshot,
    Transaction,
    get_partition_period,
)

Tails = Mapping[str, list[int]]

_INPUTS = "feature_table/inputs"
_TAILS = "feature_table/tails"


def _compute_input_versions(snapshot: Snapshot) -> dict[str, str]:
    """Return a hash of the input folder names for each period."""
    folders_by_period = defaultdict(list)
    for table in (REGISTER, *PER_AUCTION_TABLES):
        for partition, folders in sorted(snapshot.folders(table).items()):
            folders_by_period[get_partition_period(partition)] += folders
    folders_by_period.pop(UNDATED_PARTITION, None)
    return {
        period: hashlib.sha256(" ".join(folders).encode()).hexdigest()[:32]
        for period, folders in folders_by_period.items()
    }


def _get_tail_auctions(snapshot: Snapshot, auctions: DataFrame) -> DataFrame:
    """Return each `period`'s last auctions, used to impute later periods, ranked by `from_end`.

    Each task applies the rank limit before the shuffle, so a large period does not cause skew.
    """
    period_expr = snapshot.period(FEATURE_TABLE)
    descending_order = ", ".join(f"{column} DESC" for column in CHRONOLOGICAL_ORDER)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {period_expr} ORDER BY {descending_order})"
    )
    ranked = with_expressions(auctions, period=period_expr, from_end=rank_expr)
    return ranked.filter(f"from_end <= {FILL_LOOKBACK_ROWS}")


def _collect_tails(snapshot: Snapshot, periods: Set[str]) -> Tails:
    tail_auctions = _get_tail_auctions(
        snapshot, get_auction_keys(snapshot.read(REGISTER, periods))
    )
    market_df = tail_auctions.join(
        snapshot.read(MARKET, periods), list(AUCTION_KEY), "left"
    )
    hash_expr = (
        f"struct(-from_end, xxhash64(to_json({struct_of(MARKET_FEATURES)})) AS hash)"
    )
    aggregates = alias_agg_columns(tail=f"sort_array(collect_list({hash_expr})).hash")
    return dict(market_df.groupBy("period").agg(*aggregates).collect())


def _get_lookback_auctions(tails: Tails) -> dict[str, list[tuple[str, int]]]:
    """Map each non-empty period to the (period, hash) of each auction in its lookback window."""
    lookbacks = {}
    window = deque(maxlen=FILL_LOOKBACK_ROWS)
    for period in sorted(tails):
        lookbacks[period] = list(window)
        window.extend((period, row_hash) for row_hash in tails[period])
    return lookbacks


def _rebuild_periods(
    snapshot: Snapshot, stale_periods: Set[str], lookback_periods: Set[str]
) -> DataFrame:
    """Recompute the stale periods. They need not be contiguous, as each one's lookback is read."""
    terms = get_auction_terms(snapshot.read(REGISTER, stale_periods))
    if lookback_periods:
        lookback_terms = _get_tail_auctions(
            snapshot, get_auction_terms(snapshot.read(REGISTER, lookback_periods))
        )
        terms = terms.unionByName(lookback_terms.select(*terms.columns))
    groups = {
        table: snapshot.read(table, stale_periods) for table in PER_AUCTION_TABLES
    }
    groups[MARKET] = snapshot.read(MARKET, stale_periods | lookback_periods)
    frames = AuctionFrames(materialize(terms), groups)
    return frames.widened(
        frames.spine().filter(is_in(snapshot.period(FEATURE_TABLE), stale_periods))
    )


def refresh_feature_table(transaction: Transaction) -> set[str]:
    """Update the feature table to match a full rebuild and return the rewritten periods."""
    transaction.create(FEATURE_TABLE)
    old_versions = transaction.note(_INPUTS, {})
    new_versions = _compute_input_versions(transaction)
    changed_periods = {
        period for period, _ in old_versions.items() ^ new_versions.items()
    }
    if not changed_periods:
        return changed_periods
    old_tails = transaction.note(_TAILS, {})
    unchanged_tails = {
        period: tail
        for period, tail in old_tails.items()
        if period not in changed_periods
    }
    new_tails = unchanged_tails | _collect_tails(transaction, changed_periods)
    old_lookbacks = _get_lookback_auctions(old_tails)
    new_lookbacks = _get_lookback_auctions(new_tails)
    stale_periods = changed_periods | {
        period
        for period in new_lookbacks
        if new_lookbacks[period] != old_lookbacks.get(period)
    }
    lookback_periods = {
        prior for period in stale_periods for prior, _ in new_lookbacks.get(period, ())
    } - stale_periods
    transaction.replace_partitions(
        FEATURE_TABLE,
        stale_periods,
        _rebuild_periods(transaction, stale_periods, lookback_periods),
    )
    transaction.set_note(_INPUTS, new_versions)
    transaction.set_note(_TAILS, new_tails)
    return stale_periods
