"""Test incremental feature table refreshes against a full rebuild after each successive change."""

from datetime import date

import pytest

from floorcast.columns import LABELS, MARKET_FEATURES
from floorcast.features.groups import PER_AUCTION_TABLES, AuctionFrames
from floorcast.features.register import get_auction_terms
from floorcast.plans.feature_upkeep import refresh_feature_table
from floorcast.storage.catalog import FEATURE_TABLE, MARKET, OUTCOMES, PRICES, REGISTER
from floorcast.storage.warehouse import get_partition_period
from tests.made_up import make_notice
from tests.support import make_table_df, rows

# January's last auction is the last one with market features before June, so it affects the next
# ten auctions, from February through May 3.
AUCTIONS_BY_MONTH = {1: 12, 2: 3, 4: 4, 5: 14, 6: 2}


def make_auction(month: int, day: int, **overrides) -> dict:
    terms = make_notice(f"{month}-{day}", date(2024, month, day), status="all_complete")
    return {
        **terms,
        **dict.fromkeys((*MARKET_FEATURES, *LABELS), day / 10),
        **overrides,
    }


@pytest.fixture
def change(spark, warehouse):
    """Apply a change, check the refresh against a full rebuild, and return the rewritten months."""

    def apply_change(table=None, *records: dict, action: str = "upsert") -> list[int]:
        partitions_before = warehouse.snapshot().folders(FEATURE_TABLE)
        with warehouse.transaction() as transaction:
            if table:
                getattr(transaction, action)(
                    table, make_table_df(spark, table, records)
                )
            stale_periods = refresh_feature_table(transaction)
        snapshot = warehouse.snapshot()
        group_dfs = {
            group_table: snapshot.read(group_table)
            for group_table in PER_AUCTION_TABLES
        }
        frames = AuctionFrames(get_auction_terms(snapshot.read(REGISTER)), group_dfs)
        assert rows(snapshot.read(FEATURE_TABLE)) == rows(
            frames.widened(frames.spine())
        )
        unchanged_partitions = {
            name: paths
            for name, paths in partitions_before.items()
            if get_partition_period(name) not in stale_periods
        }
        assert unchanged_partitions.items() <= snapshot.folders(FEATURE_TABLE).items()
        return sorted(int(period[-2:]) for period in stale_periods)

    return apply_change


def test_refresh_rewrites_only_affected_partitions(spark, warehouse, change):
    auctions = [
        make_auction(month, day + 1)
        for month, count in AUCTIONS_BY_MONTH.items()
        for day in range(count)
    ]
    records_by_table = dict.fromkeys(PER_AUCTION_TABLES, []) | {
        REGISTER: [*auctions, {**auctions[0], "bid_start": None}],
        OUTCOMES: auctions,
        MARKET: [
            auction for auction in auctions if auction["bid_start"].month in (1, 6)
        ],
    }
    warehouse.replace(
        {
            table: make_table_df(spark, table, records)
            for table, records in records_by_table.items()
        }
    )

    def count_may_rows() -> int:
        return warehouse.read(FEATURE_TABLE).filter("month(bid_start) = 5").count()

    assert change() == [1, 2, 4, 5, 6] and count_may_rows() == 3
    version = warehouse.snapshot().version
    with warehouse.transaction() as transaction:
        assert refresh_feature_table(transaction) == set()
    assert warehouse.snapshot().version == version

    assert change(
        PRICES, make_auction(2, 1, last_price=7.0), make_auction(5, 2, last_price=9.0)
    ) == [2, 5]
    assert change(MARKET, make_auction(1, 2, foreign_net=5.0)) == [1]
    assert change(MARKET, make_auction(1, 12, foreign_net=5.0)) == [1, 2, 4, 5]
    assert change(REGISTER, make_auction(3, 1)) == [3, 4, 5] and count_may_rows() == 2
    february_auctions = [make_auction(2, day) for day in (1, 2, 3)]
    assert (
        change(REGISTER, *february_auctions, action="delete") == [2, 3, 4, 5]
        and count_may_rows() == 5
    )
