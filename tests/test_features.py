"""Tests for features and labels, using synthetic auctions with hand-calculated expected values."""

import math
from datetime import date, timedelta

import pytest

from floorcast import columns as c
from floorcast.features import register, table
from floorcast.features.groups import FEATURE_GROUPS, prune_landing
from floorcast.queries import features
from floorcast.queries.inputs import RUN_DATE, load_all_auctions
from floorcast.sources import landing as landed
from floorcast.storage.catalog import ALL_FEATURES
from tests import made_up
from tests.made_up import (
    CONSOLIDATED,
    make_bar,
    make_filing_row,
    hours_after_base,
    make_html_table,
    make_notice,
    format_roc_date,
)
from tests.support import make_table_df, rows

START = date(2024, 3, 20)


def days_before(days: int) -> date:
    return START - timedelta(days)


def make_register_tables(*codes: str) -> made_up.Tables:
    return {landed.BID_INFO: [make_notice(code, START) for code in codes]}


@pytest.fixture
def run(spark, landing_of):
    return lambda query, tables, **options: query(
        spark, landing_of(tables).folder, **options
    )


def test_price_features(run):
    price_histories = {
        "rising": {
            days_before(3): 10,
            days_before(2): 11,
            days_before(1): 12,
            START: 99,
        },
        "idle first": {days_before(2): 0, days_before(1): 5},
        "long": {days_before(offset): offset for offset in range(1, 13)},
        "edge": {date(2024, 1, 31): 99, date(2024, 2, 1): 7},
    }
    payloads = [
        made_up.make_price_payload(code, prices)
        for code, prices in price_histories.items()
    ]
    tables = {
        **make_register_tables(*price_histories, "unknown"),
        landed.PRICE_PAYLOADS: payloads,
    }
    result_df = run(features.price_features, tables)
    assert rows(result_df, "code", "last_price", "avg_price_10d", "return_10d") == [
        ("edge", 7, 7, 0),
        ("idle first", 5, 2.5, 0),
        ("long", 1, 5.5, -0.9),
        ("rising", 12, 11, 0.2),
        ("unknown", None, None, None),
    ]
    provisional_df = run(features.price_features, tables, run_date=days_before(2))
    assert rows(
        provisional_df.filter("code = 'rising'"), "bid_start", "last_price"
    ) == [(START, 10)]


def test_monthly_revenue_is_available_from_11th_of_next_month(run):
    auctions = [
        make_notice("a", date(2024, 3, 10)),
        make_notice("a", date(2024, 3, 11)),
    ]
    months_df = run(features.revenue_months_asof, {landed.BID_INFO: auctions})
    assert rows(
        months_df.filter("months_back IN (0, 4)"), "day(bid_start)", "revenue_month"
    ) == [
        (10, date(2023, 9, 1)),
        (10, date(2024, 1, 1)),
        (11, date(2023, 10, 1)),
        (11, date(2024, 2, 1)),
    ]


def test_revenue_features(run):
    revenues_by_code = {
        "doubling": [100, 200, 400, 800, 1600],
        "flat": [1, 1, 1, 1, 1],
        "gap": [1, 2, "n/a", 4, 5],
        "nothing": [0, 0, 0, 0, 0],
        "start-up": [0, 0, 0, 0, 50],
    }
    pages = [
        made_up.make_revenue_page(
            code, made_up.months_before(START, 5 - index), revenue
        )
        for code, revenues in revenues_by_code.items()
        for index, revenue in enumerate(revenues)
    ]
    result_df = run(
        features.revenue_features,
        {**make_register_tables(*revenues_by_code), landed.REVENUE_PAGES: pages},
    )
    assert rows(result_df, "code", *c.REVENUE_FEATURES) == [
        ("doubling", 1600, 0.1, 1, 1, 0.88, 1),
        ("flat", 1, 0.1, 0, None, 0, 0),
        ("gap", *[None] * 6),
        ("nothing", 0, 0.1, None, 0, 0, 0),
        ("start-up", 50, 0.1, math.inf, 0, 2, 0.25),
    ]


def test_financial_features_use_latest_filing_before_bid_start(run):
    def make_filing_index_page(code: str, *uploads: tuple[int, date]) -> dict:
        filing_rows = [
            make_filing_row(
                f"{year} 年 第一季", CONSOLIDATED, format_roc_date(upload_date)
            )
            for year, upload_date in uploads
        ]
        return {"code": code, "index_year": 2024, "html": make_html_table(*filing_rows)}

    line_items = [
        ["收益", "1", "1"],
        ["營業收入合計", "300", "(200)"],
        ["本期淨利", "50", "10"],
        ["本期淨利", "9", "9"],
        ["基本每股盈餘合計", "-", "2"],
        ["基本每股盈餘", "5", "5"],
        ["權益總計", "0", "100"],
        ["普通股股本", "40", "50"],
    ]
    tables = {
        **make_register_tables("a", "no fallback"),
        landed.FILING_PAGES: [
            make_filing_index_page(
                "a", (113, START), (112, days_before(1)), (111, days_before(1))
            ),
            make_filing_index_page(
                "no fallback", (113, days_before(1)), (112, days_before(9))
            ),
        ],
        landed.STATEMENT_PAGES: [
            made_up.make_statement_page(code, *line_items, year=2023)
            for code in ("a", "no fallback")
        ],
    }
    matched, unmatched = (
        run(features.financial_features, tables).orderBy("code").collect()
    )
    assert set(unmatched[2:]) == {None}
    assert (
        matched.revenue,
        matched.revenue_growth,
        matched.net_income,
        matched.shares,
    ) == (300, 2.5, 50, 4000)
    assert (matched.eps, matched.eps_growth, matched.roa, matched.roa_growth) == (
        None,
        None,
        None,
        0,
    )
    assert (matched.roe, matched.prev_roe, matched.roe_growth) == (
        math.inf,
        0.1,
        math.inf,
    )
    assert (matched.bvps, matched.prev_bvps, matched.bvps_growth) == (0, 20, -1)


def test_each_market_indicator_uses_its_own_lookback_window(run):
    """Each input value is the number of days before bid start, so results show which days were used."""
    sessions = [
        {"trade_date": days_before(offset), "n": offset} for offset in range(15)
    ]
    quote_columns = ("close_price", "adj_close", "volume")
    tables = {
        **make_register_tables("a"),
        landed.INSTITUTIONAL_TOTALS: [
            {**session, "category": category, "buy": session["n"], "sell": 0}
            for session in sessions
            for category in ("Foreign_Investor", " Foreign_Investor\t", "Dealer_self")
        ],
        landed.MARGIN_TOTALS: [
            {
                **session,
                "category": category,
                "today_balance": session["n"],
                "yesterday_balance": 0,
            }
            for session in sessions
            for category in ("ShortSale", "ShortSale", "MarginPurchase ")
        ],
        landed.INDEX_BARS: [
            {**session, "ticker": ticker, **dict.fromkeys(quote_columns, session["n"])}
            for session in sessions
            for ticker in ("^DJI", "^TWII", "^TWII")
        ],
    }
    actual = run(features.market_features, tables).first().asDict()
    assert {
        name: actual[name] for name in c.MARKET_FEATURES if actual[name] is not None
    } == {
        "foreign_net": 13.0,
        "short_lots_chg": 6.5,
        "dji_ret_pct": -75.0,
        "taiex_ret_pct": -90.0,
        "taiex_avg_volume": 6.0,
    }


def test_labels(run):
    listing_date = START + timedelta(12)
    tables = make_register_tables(
        "plain", "last day", "too late", "twice", "twice", "blank bar"
    )
    tables[landed.BID_INFO] += [
        make_notice("free", START, floor_price=0.0),
        make_notice("unlisted", START, listing_date=RUN_DATE + timedelta(1)),
    ]
    tables[landed.LISTED_BARS] = [
        *(
            make_bar(code, listing_date, 80.0)
            for code in ("plain", "twice", "free", "blank bar")
        ),
        make_bar("plain", listing_date, 1.0, fetched_at=hours_after_base(-1)),
        make_bar("plain", listing_date - timedelta(1), 2.0),
        make_bar("plain", listing_date + timedelta(1), 3.0),
        make_bar("blank bar", listing_date, math.nan),
        make_bar("last day", listing_date + timedelta(7), 40.0),
        make_bar("too late", listing_date + timedelta(8), 40.0),
    ]
    assert rows(
        run(features.auction_labels, tables), "code", "close_price", *c.LABELS
    ) == [
        ("blank bar", None, 0.3, 0.2, None),
        ("free", 80, None, None, None),
        ("last day", 40, 0.3, 0.2, -0.2),
        ("plain", 80, 0.3, 0.2, 0.6),
        ("too late", None, None, None, None),
        ("twice", 80, None, None, None),
    ]


def test_features_do_not_leak_data_on_or_after_bid_start(landing_of):
    tables = made_up.generate_market_tables(12, days_apart=9)
    code = tables[landed.BID_INFO][5]["code"]
    bid_start = tables[landed.BID_INFO][5]["bid_start"]
    modified_tables = {source: list(records) for source, records in tables.items()}
    for source in (
        landed.INSTITUTIONAL_TOTALS,
        landed.MARGIN_TOTALS,
        landed.INDEX_BARS,
    ):
        modified_tables[source] = [
            row for row in tables[source] if row["trade_date"] < bid_start
        ]
    modified_tables[landed.PRICE_PAYLOADS].append(
        made_up.make_price_payload(code, {bid_start: 1e6})
    )
    modified_tables[landed.REVENUE_PAGES].append(
        made_up.make_revenue_page(code, bid_start.replace(day=1), 10**9)
    )
    late_filing = make_html_table(
        make_filing_row("100 年 第一季", CONSOLIDATED, format_roc_date(bid_start))
    )
    modified_tables[landed.FILING_PAGES].append(
        {"code": code, "index_year": 2024, "html": late_filing}
    )
    original_landing = landing_of(tables)
    modified_landing = landing_of(modified_tables)
    auction_df = load_all_auctions(original_landing, RUN_DATE).filter(
        f"code = '{code}'"
    )
    for compute_group in FEATURE_GROUPS.values():
        expected = rows(compute_group(original_landing, auction_df))
        assert rows(compute_group(modified_landing, auction_df)) == expected
        assert (
            rows(compute_group(prune_landing(original_landing, auction_df), auction_df))
            == expected
        )


def test_status_update_applies_to_all_rows_of_an_auction(spark):
    future_date = RUN_DATE + timedelta(1)
    records = [
        make_notice("old", START, status="crawling"),
        make_notice("old", START, status=None),
        make_notice("unlisted", START, status="crawling", listing_date=None),
        make_notice("future", future_date, status="crawling"),
        {
            **make_notice("undated", START, status="features_complete"),
            "bid_start": None,
        },
    ]
    updated_df = register.advance_statuses(
        make_table_df(spark, landed.BID_INFO, records), RUN_DATE
    )
    assert rows(updated_df, "code", "status") == [
        ("future", "crawling"),
        ("old", "all_complete"),
        ("old", "all_complete"),
        ("undated", "features_complete"),
        ("unlisted", "features_complete"),
    ]
    assert rows(register.advance_statuses(updated_df, RUN_DATE)) == rows(updated_df)


def test_cleaning_steps_are_applied_in_order(spark):
    def auction(code: str, status: str | None, **overrides) -> dict:
        defaults = dict.fromkeys((*c.FEATURES, *c.LABELS), 1)
        return {**make_notice(code, START, status=status), **defaults, **overrides}

    null_market_features = {"taiex_avg_volume": None, "sox_ret_pct": None}
    records = [
        auction(
            "a dropped",
            "all_complete",
            profit_rate=None,
            taiex_avg_volume=4,
            sox_ret_pct=30,
        ),
        auction(
            "b", "all_complete", **null_market_features, roe=math.inf, roe_growth=5
        ),
        auction(
            "c", None, profit_rate=None, eps=None, floor_price=0, security_name="x-ky"
        ),
    ]
    raw_df = make_table_df(spark, ALL_FEATURES, records)
    terms_df, market_df, labels_df, other_features_df = (
        raw_df.select(*c.AUCTION_KEY, *columns)
        for columns in (
            ("listing_date", "security_name", "status", *c.TERM_FEATURES),
            c.MARKET_FEATURES,
            c.LABELS,
            (*c.FINANCIAL_FEATURES, *c.REVENUE_FEATURES, *c.PRICE_FEATURES),
        )
    )
    cleaned_df = table.build_feature_table(
        table.build_spine(terms_df, market_df, labels_df), [other_features_df]
    )
    assert cleaned_df.columns == list(table.TABLE_COLUMNS)
    checked_columns = (
        "sox_ret_pct",
        "margin_ratio",
        "roe_quality",
        "fin_stmts_missing",
        "is_ky",
        "gap_pct",
    )
    assert rows(cleaned_df, "code", *checked_columns) == [
        ("b", 10, 0.25, 50, 0, 0, 0),
        ("c", 1, 1, 1, 1, 1, math.inf),
    ]
