"""Test the register, worklist and report queries on small synthetic inputs against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from floorcast.queries.directory import QUERIES
from floorcast.queries.inputs import RUN_DATE
from floorcast.sources import landing as landed
from tests import made_up
from tests.made_up import (
    THROTTLED_HTML,
    make_bar,
    make_feed_payload,
    hours_after_base,
    make_notice,
    make_price_payload,
)
from tests.support import rows

START = date(2024, 3, 20)
LISTING = START + timedelta(12)


@pytest.fixture
def answer(spark, landing_of):
    """Return a function that runs a named query on the given tables and collects the selected columns."""

    def run_query(name: str, tables: made_up.Tables, *columns: str) -> list[tuple]:
        return rows(QUERIES[name](spark, landing_of(tables).folder), *columns)

    return run_query


def test_new_auctions(answer):
    reauction = make_notice("a", START + timedelta(1))
    feed = [
        make_notice("a", START),
        reauction,
        make_notice("b", START),
        make_notice("c", START, cancelled="Y"),
    ]
    tables = {
        landed.BID_INFO: [make_notice("a", START)],
        landed.AUCTION_PAYLOADS: [make_feed_payload(*feed)],
    }
    actual = answer("new_auctions", tables, "code", "bid_start")
    assert actual == [("a", reauction["bid_start"]), ("b", START)]


def test_frozen_register_changes(answer):
    statuses = {"changed": "all_complete", "same": "all_complete", "open": "crawling"}
    register = [
        make_notice(code, START, status=s, min_win_price=None)
        for code, s in statuses.items()
    ]
    feed = [
        make_notice("changed", START, floor_price=51),
        make_notice("same", START, min_win_price=None),
        make_notice("open", START, floor_price=51),
    ]
    tables = {
        landed.BID_INFO: register,
        landed.AUCTION_PAYLOADS: [make_feed_payload(*feed)],
    }
    assert answer("frozen_register_changes", tables) == [
        ("changed", START, LISTING, LISTING, 50, 51, None, 60, 65, 65, 2)
    ]


def test_table_freshness(answer):
    tables = {
        landed.BID_INFO: [make_notice("a", START)] * 2,
        landed.FILING_PAGES: [{"fetched_at": hours_after_base(13)}, {}],
        landed.LISTED_BARS: [make_bar("a", date(2025, 12, 12), 1.0)],
    }
    actual = answer("table_freshness", tables)
    assert [row[1:] for row in actual].count((0, None, None)) == 8
    assert [row for row in actual if row[1]] == [
        ("bid_info", 2, None, None),
        ("filing_pages", 2, datetime(2025, 12, 2, 1), 13),
        ("listed_bars", 1, datetime(2025, 12, 12), 3),
    ]


def test_refetch_worklist(answer):
    filing_row = made_up.make_filing_row(
        "112 年 第四季", made_up.CONSOLIDATED, "113/03/01"
    )
    months = [made_up.months_before(START, offset) for offset in (1, 2, 3, 4)]
    tables = {
        landed.BID_INFO: [
            make_notice("a", START),
            make_notice("a", START + timedelta(1)),
        ],
        landed.PRICE_PAYLOADS: [
            make_price_payload("a", {START: 1}),
            *[make_price_payload("a", {months[0]: 1}, body="{")] * 2,
        ],
        landed.FILING_PAGES: [
            {
                "code": "a",
                "index_year": 2024,
                "html": made_up.make_html_table(filing_row),
            },
            {"code": "a", "index_year": 2023, "html": THROTTLED_HTML},
        ],
        landed.REVENUE_PAGES: [
            made_up.make_revenue_page("a", month, 1, html=made_up.NO_TABLE_HTML)
            for month in months
        ],
    }
    assert answer("refetch_worklist", tables) == [
        ("filing_pages", "a", "2023", 1, 2),
        ("price_payloads", "a", "2024-02", 2, 2),
        ("revenue_pages", "a", "2023-10", 0, 2),
        ("statement_pages", "a", "2023Q4C", 0, 2),
    ]


def test_incomplete_auctions(answer):
    market_tables = made_up.generate_market_tables(3)
    recent_start = date(2025, 12, 1)
    register = [
        make_notice("whole", recent_start, status="all_complete"),
        make_notice("no limit", recent_start, status="all_complete", max_bid_lots=None),
        make_notice("never traded", recent_start, status="all_complete"),
        make_notice("too early", START, status="all_complete"),
        make_notice("open", START, status="crawling", floor_price=None),
    ]
    tables = {table: market_tables[table] for table in landed.DAILY_TABLES} | {
        landed.BID_INFO: register,
        landed.LISTED_BARS: [
            make_bar(row["code"], row["listing_date"], 80.0)
            for row in (*register[:2], register[3])
        ],
    }
    flag_columns = ("missing_terms", "missing_market", "missing_labels")
    assert answer("incomplete_auctions", tables, "code", *flag_columns) == [
        ("never traded", False, False, True),
        ("no limit", True, False, False),
        ("too early", False, True, False),
    ]


def test_replace_provisional_features(answer):
    bid_start = date(2025, 12, 10)
    previous_run_date = date(2025, 12, 5)
    prices = {date(2025, 12, 4): 10, date(2025, 12, 9): 20, bid_start: 99}
    statuses = ("crawling", "features_complete")
    tables = {
        landed.BID_INFO: [
            make_notice(status, bid_start, status=status) for status in statuses
        ],
        landed.PRICE_PAYLOADS: [make_price_payload(code, prices) for code in statuses],
    }
    columns = ("code", "computed_on", "asof_date", "avg_price_10d")
    assert answer("replace_provisional_features", tables, *columns) == [
        ("crawling", RUN_DATE, bid_start, 15),
        ("features_complete", previous_run_date, previous_run_date, 10),
    ]


def test_pre_bid_price_gap(answer):
    prices = {START - timedelta(2): 25, START - timedelta(1): 75}
    tables = {
        landed.BID_INFO: [make_notice("a", START), make_notice("b", START)],
        landed.PRICE_PAYLOADS: [make_price_payload("a", prices)],
        landed.LISTED_BARS: [make_bar("a", LISTING, 80.0)],
    }
    columns = (
        "code",
        "session_count",
        "return_10d",
        "gap_pct",
        "market_heat",
        "profit_rate",
    )
    assert answer("pre_bid_price_gap", tables, *columns) == [
        ("a", 2, 2, 0.5, 1.5, 0.6),
        ("b", 0, None, None, None, None),
    ]


def test_query_stored_tables(answer):
    def make_completed_auction(**overrides) -> dict:
        return make_notice(
            "a", START, **{"status": "all_complete", "underwriter": "X", **overrides}
        )

    register = [
        make_completed_auction(offered_lots=1, avg_win_price=75.0),
        make_completed_auction(offered_lots=2, avg_win_price=100.0),
        make_completed_auction(floor_price=0.0),
        make_completed_auction(underwriter=None, avg_win_price=None),
        make_completed_auction(status="crawling"),
        make_completed_auction(listing_date=RUN_DATE + timedelta(1)),
    ]
    assert answer("query_stored_tables", {landed.BID_INFO: register}) == [
        ("X", 2024, 3, 3, 0.75),
        (None, 2024, 1, None, None),
    ]


def test_resume_refresh(answer):
    feed = [
        make_notice("a", bid_start)
        for bid_start in (START, RUN_DATE, RUN_DATE + timedelta(1))
    ]
    tables = {
        landed.BID_INFO: [make_notice("twice", START, status=None)] * 2,
        landed.AUCTION_PAYLOADS: [make_feed_payload(*feed)],
    }
    table_names = (
        "bid_info",
        "fin_stmts",
        "history_price_info",
        "revenue_info",
        "all_market_info",
    )
    statuses = ("all_complete", "features_complete", "crawling")
    expected = [(name, status, 1, 1) for name in table_names for status in statuses]
    expected += [
        ("bid_info", "unknown", 2, 1),
        ("target_variable", "all_complete", 1, 1),
    ]
    assert answer("resume_refresh", tables) == sorted(expected)
