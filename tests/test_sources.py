"""Parsing of payloads and pages. All of them, the corrupted ones too, are made up for the tests."""

import json
import random
from datetime import date

import pytest

from floorcast.plans import ingest
from floorcast.sources import auction_feed, fetches
from floorcast.sources import landing as landed
from floorcast.sources.json_bodies import read_members
from floorcast.sources.price_payloads import price_bars
from floorcast.sources.revenue_pages import monthly_revenue
from floorcast.storage import catalog
from tests import made_up
from tests.made_up import (
    CONSOLIDATED,
    INDIVIDUAL,
    NO_TABLE_HTML,
    THROTTLED_HTML,
    hours_after_base,
    make_html_table,
)
from tests.support import make_table_df, rows

DAY = date(2024, 3, 5)
MONTH = date(2024, 3, 1)


@pytest.fixture
def raw(spark):
    return lambda table, *records: make_table_df(
        spark, table, made_up.with_fetch_metadata(table, list(records))
    )


def make_raw_feed_payload(fields: object, data: object, year: int = 2024) -> dict:
    return {"feed_year": year, "body": json.dumps({"fields": fields, "data": data})}


def test_only_a_single_valid_json_object_is_complete(raw):
    truncated_or_trailing = [
        '{"data": [[1]',
        '{"data": [[1]]} x',
        '{"data": []}]',
        '{"data": []}, {}',
    ]
    not_json_objects = [
        "{'data': [[1]]}",
        '{"data": [[NaN]]}',
        '[{"data": []}]',
        "null",
        "",
        None,
    ]
    expected = {
        ' {"data": [["a", 1, 2.5, null], []]}\n': (True, [["a", "1", "2.5", None], []]),
        '{"data": [[12345678.5, 0.00001, "1E3"]]}': (
            True,
            [["12345678.5", "0.00001", "1E3"]],
        ),
        '{"data": [["a"], "b", {"c": 1}, null, ["d"]]}': (
            True,
            [["a"], None, None, None, ["d"]],
        ),
        **dict.fromkeys(["{}", '{"data": ""}', '{"data": {"a": [1]}}'], (True, None)),
        **dict.fromkeys(truncated_or_trailing + not_json_objects, (False, None)),
    }
    payloads_df = raw(landed.AUCTION_PAYLOADS, *({"body": body} for body in expected))
    parsed_rows = read_members(payloads_df, entries=fetches.FEED_ENTRIES).collect()
    assert {row.body: (row.complete, row.entries) for row in parsed_rows} == expected


@pytest.mark.parametrize("neighbour", ['["x"]', '["ACE"]', '"not an entry"', '"[1]"'])
def test_cells_are_parsed_verbatim_regardless_of_adjacent_entries(raw, neighbour):
    cells = r'[1e3, 1234.0, 1234.50, -0, "7, 8]", "\"9\\", "_x", "", true, null]'
    expected = [
        "1e3",
        "1234.0",
        "1234.50",
        "-0",
        "7, 8]",
        '"9\\',
        "_x",
        "",
        "true",
        None,
    ]
    bodies = [
        f'{{"data": [{cells}, {neighbour}]}}',
        f'{{"n": 1, "n": 2, "data": 0, "data": [{cells}, {neighbour}]}}',
    ]
    payloads_df = raw(landed.AUCTION_PAYLOADS, *({"body": body} for body in bodies))
    parsed_df = read_members(payloads_df, entries=fetches.FEED_ENTRIES).select(
        "complete", "entries"
    )
    expected_neighbour = json.loads(neighbour) if neighbour.startswith("[") else None
    assert parsed_df.collect() == [(True, [expected, expected_neighbour])] * 2


def test_forged_end_markers_and_invalid_number_tokens_are_malformed(raw):
    forged_markers = ['{"data": []},{"_end":true}', '{"data": []},{"_end":"0"}]}']
    invalid_numbers = [
        "{1: 2}",
        '{"data": [[01]]}',
        '{"data": [[1.]]}',
        '{"data": [[+1]]}',
        '{"a": -}',
    ]
    payloads_df = raw(
        landed.AUCTION_PAYLOADS,
        *({"body": body} for body in forged_markers + invalid_numbers),
    )
    classified_df = fetches.with_verdict(payloads_df, landed.AUCTION_PAYLOADS)
    assert rows(classified_df, "verdict") == [("malformed",)] * 7


def test_scientific_notation_is_not_parsed_as_decimal(raw):
    notice_body = (
        '{"fields": ["證券代號", "最低投標價格(元)"], "data": [[1234.0, 1e3]]}'
    )
    entries_df = auction_feed.parse_feed_entries(
        raw(landed.AUCTION_PAYLOADS, {"body": notice_body})
    )
    assert rows(entries_df, "code", "floor_price") == [("1234.0", None)]
    bar_body = '{"tables": [{"data": [["113/03/05", 1e3, 2, 3, 4, 5, 6]]}]}'
    bars_df = price_bars(raw(landed.PRICE_PAYLOADS, {"code": "a", "body": bar_body}))
    assert rows(bars_df, "shares", "amount") == [(0, 2)]


def test_parsing_of_fuzzed_bodies_matches_strict_json_parser(raw):
    rng = random.Random(9)
    valid_body = '{"stat": "ok", "tables": [{"data": [["a", 12, null], ["b\\n"], []], "n": 3}, {}]}'
    bodies = set()
    for _ in range(3000):
        start = rng.randrange(len(valid_body) + 1)
        replacement = rng.choice(["", "", *'[]{}",: 7', "[]", "{}", "null", '"x"'])
        bodies.add(
            valid_body[:start]
            + replacement
            + valid_body[start + rng.choice([0, 1, 2, 7, 15]) :]
        )

    def parse_strict(body: str) -> tuple[bool, list | None]:
        try:
            document = json.loads(body)
        except ValueError:
            return False, None
        match document:
            case {"tables": [{"data": [*entries]}, *_]}:
                return True, [
                    len(entry) if isinstance(entry, list) else None for entry in entries
                ]
        return isinstance(document, dict), None

    payloads_df = raw(landed.PRICE_PAYLOADS, *({"body": body} for body in bodies))
    parsed_df = read_members(payloads_df, entries=fetches.PRICE_ENTRIES)
    entry_sizes_df = parsed_df.selectExpr(
        "body", "complete", "transform(entries, entry -> array_size(entry))"
    )
    for body, *actual in entry_sizes_df.collect():
        assert tuple(actual) == parse_strict(body), body


def test_feed_entries_are_mapped_by_payload_headers(landing_of, warehouse):
    payloads = [
        make_raw_feed_payload(
            [
                "序號",
                " 證券代號\t",
                "最低每標單位(張)",
                "最低每標單投標數量(張)",
                "得標總金額(元)",
            ],
            [
                ["1", " 007 ", "5.0", "9", 12345678.5],
                ["short"],
                "text",
                [1, 42, "1.5", 2, None],
            ],
        ),
        make_raw_feed_payload(
            ["投標開始日", None, "證券代號", "證券代號"],
            [["2024/03/05 09:00", "", "N/A", "x"]],
        ),
        make_raw_feed_payload(["證券代號"], []),
        make_raw_feed_payload("證券代號", [["a"], ["b"]]),
        {"feed_year": 2024, "body": '{"fields": ["證券代號"], "data": [["cut'},
        {"feed_year": 2024, "body": None},
    ]
    ingest.store_auction_feed(
        landing_of({landed.AUCTION_PAYLOADS: payloads}), warehouse
    )
    columns = (
        "payload_id",
        "row_no",
        "code",
        "bid_start",
        "min_bid_lots",
        "total_awarded",
    )
    assert rows(warehouse.read(catalog.AUCTION_FEED), *columns) == [
        (1, 1, "007", None, 5, 12345678.5),
        (1, 4, "42", None, None, None),
        (2, 1, None, DAY, None, None),
    ]
    assert rows(warehouse.read(catalog.get_rejects_table(landed.AUCTION_PAYLOADS))) == [
        (1, 2, "cells do not match the headers"),
        (1, 3, "cells do not match the headers"),
        (4, None, "no fields or data"),
        (5, None, "not a JSON object"),
        (6, None, "not a JSON object"),
    ]


def test_latest_notice_determines_whether_auction_is_active_ipo(raw):
    def build_notice(code: str, **overrides) -> dict:
        return made_up.make_notice(code, DAY, **overrides)

    payloads_df = raw(
        landed.AUCTION_PAYLOADS,
        made_up.make_feed_payload(
            build_notice("withdrawn", cancelled="Y"),
            build_notice("restated", floor_price=2.0),
            build_notice("restated", floor_price=3.0),
            build_notice("undated later", result_date=None, floor_price=4.0),
            fetched_at=hours_after_base(1),
        ),
        made_up.make_feed_payload(
            build_notice("withdrawn"),
            build_notice("restated"),
            build_notice("undated later", cancelled="N"),
            build_notice("bond", issue_type="轉換公司債"),
            build_notice("old layout", market="外國企業初上櫃", issue_type=None),
        ),
    )
    assert rows(
        auction_feed.ipo_notices(payloads_df), "code", "issue_type", "floor_price"
    ) == [
        ("old layout", "初上櫃", 50),
        ("restated", "初上市", 2),
        ("undated later", "初上市", 50),
    ]


def test_header_usage_counts_each_payload_once(raw):
    payloads = [
        make_raw_feed_payload(["證券代號", "證券代號 ", None, "新"], None),
        make_raw_feed_payload([], []),
        make_raw_feed_payload(None, []),
    ]
    assert rows(
        auction_feed.summarize_header_usage(raw(landed.AUCTION_PAYLOADS, *payloads))
    ) == [
        (2024, "新", None, 1, 2),
        (2024, "證券代號", "code", 1, 2),
    ]


def test_price_entries_are_parsed_by_position(landing_of, warehouse):
    body = made_up.make_price_body(
        ["113/03/05", "1", "1", "1", "1", "1", "1"],
        [" 113/03/05", "2,000", 12345678.5, "-", None, "1e3", 7, "ignored"],
        ["113/03/06*", "1", "1", "1", "1", "1", "1"],
        ["113/03/07", "1"],
        None,
    )
    bodies = [body, '{"tables": []}', "<html>502</html>"]
    payloads = [{"code": "a", "price_month": MONTH, "body": text} for text in bodies]
    ingest.store_price_bars(landing_of({landed.PRICE_PAYLOADS: payloads}), warehouse)
    assert rows(warehouse.read(catalog.PRICE_BARS).drop("fetched_at")) == [
        ("a", DAY, 2000, 12345678.5, 0, 0, 0, 7, 1)
    ]
    assert rows(warehouse.read(catalog.get_rejects_table(landed.PRICE_PAYLOADS))) == [
        (1, 3, "bad date"),
        (1, 4, "too few cells"),
        (1, 5, "too few cells"),
        (2, None, "no price table"),
        (3, None, "not a JSON object"),
    ]


def test_duplicate_payloads_resolve_to_latest_fetch(raw):
    original = {DAY: 10.0}
    corrected = {DAY: 11.0, date(2024, 3, 6): 12.0}
    payloads = [
        made_up.make_price_payload("a", prices)
        for prices in (original, corrected, original)
    ]
    bars_df = price_bars(raw(landed.PRICE_PAYLOADS, *payloads))
    assert rows(bars_df, "avg_price", "payload_id") == [(10, 3), (12, 2)]


def test_consolidated_filings_take_precedence_over_individual_even_if_unparseable(
    landing_of, warehouse
):
    def build_page(code: str, *reports: tuple[str, str, str]) -> dict:
        html = make_html_table(
            *(made_up.make_filing_row(*report) for report in reports)
        )
        nested_html = f"<table><tr><td>{html}</td></tr></table>"
        return {"code": code, "index_year": 2024, "html": nested_html}

    individual_report = ("113 年 第一季", INDIVIDUAL, "113/03/05 10:00:00")
    pages = [
        build_page(
            "both",
            individual_report,
            (" 112&nbsp;年 第四季 ", CONSOLIDATED, "113/03/05"),
        ),
        build_page(
            "alone",
            ("113 年 第一季", "IFRSs英文版-合併財報", "113/03/05"),
            individual_report,
        ),
        build_page(
            "bad", individual_report, ("113 年 第二季", CONSOLIDATED, "113/02/30")
        ),
        build_page("worse", ("113 年 全年", CONSOLIDATED, "113/03/05")),
        {"code": "both", "index_year": 2024, "html": THROTTLED_HTML},
    ]
    ingest.store_filings(landing_of({landed.FILING_PAGES: pages}), warehouse)
    assert rows(warehouse.read(catalog.FILINGS)) == [
        ("alone", 2024, 3, 2024, 1, "A", DAY),
        ("both", 2024, 3, 2023, 4, "C", DAY),
    ]
    assert rows(warehouse.read(catalog.get_rejects_table(landed.FILING_PAGES))) == [
        (3, 3, "bad date"),
        (4, 2, "bad period"),
        (5, None, "throttled"),
    ]


def test_statement_lines_come_from_latest_successful_fetch(landing_of, warehouse):
    lines = [
        ["heading", "&nbsp;", "1"],
        ["<b> x</b>", "(1,234)", "12<br>附註6"],
        ["x", "-"],
    ]
    pages = [
        made_up.make_statement_page("a", ["stale", "1", "1"]),
        made_up.make_statement_page("a", *lines),
        made_up.make_statement_page(
            "a", html=make_html_table(["cut off", "1", "1"]) + THROTTLED_HTML
        ),
        made_up.make_statement_page("a", html=None),
    ]
    ingest.store_statement_lines(landing_of({landed.STATEMENT_PAGES: pages}), warehouse)
    stored_df = warehouse.read(catalog.STATEMENT_LINES)
    assert rows(stored_df, "row_no", "line_label", "current_value", "prior_value") == [
        (3, "x", -1234, 12),
        (4, "x", None, None),
    ]
    rejects_df = warehouse.read(catalog.get_rejects_table(landed.STATEMENT_PAGES))
    assert rows(rejects_df) == [(3, None, "throttled"), (4, None, "missing")]


def test_revenue_is_parsed_from_domestic_and_foreign_layouts(raw):
    foreign_rows = [
        ["新台幣"],
        ["now", "2,000"],
        ["before", "n/a"],
        ["change", "1"],
        ["%", "-12.36"],
    ]
    foreign_html = make_html_table(["新台幣"]) + make_html_table(
        *foreign_rows, css_class="hasBorder"
    )
    pages_df = raw(
        landed.REVENUE_PAGES,
        made_up.make_revenue_page("domestic", MONTH, "&nbsp; 1,000 ", percent=""),
        made_up.make_revenue_page("domestic", MONTH, 0, html=THROTTLED_HTML),
        made_up.make_revenue_page("foreign", MONTH, 0, html=foreign_html),
        made_up.make_revenue_page("silent", MONTH, 0, html=NO_TABLE_HTML),
        made_up.make_revenue_page("silent", MONTH, 0, html=None),
    )
    revenue_df = monthly_revenue(pages_df)
    assert rows(
        revenue_df, "code", "revenue", "revenue_year_ago", "yoy", "page_id"
    ) == [
        ("domestic", 1000, 900, None, 1),
        ("foreign", 2000, None, -0.124, 3),
        ("silent", None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("table", "verdicts"),
    [
        (
            landed.AUCTION_PAYLOADS,
            {
                None: "missing",
                THROTTLED_HTML: "throttled",
                "[]": "malformed",
                '{"data": [null]}': "ok",
            },
        ),
        (
            landed.AUCTION_PAYLOADS,
            {'{"data": []}': "empty", '{"data": {"0": 1}}': "empty"},
        ),
        (
            landed.PRICE_PAYLOADS,
            {made_up.make_price_body(): "empty", made_up.make_price_body([]): "ok"},
        ),
        (landed.FILING_PAGES, {NO_TABLE_HTML: "empty", make_html_table(): "ok"}),
        (
            landed.REVENUE_PAGES,
            {make_html_table(): "empty", make_html_table(css_class="hasBorder"): "ok"},
        ),
    ],
)
def test_fetches_are_classified_by_content(raw, table, verdicts):
    content_column = "html" if table in landed.PAGE_TABLES else "body"
    classified_df = fetches.with_verdict(
        raw(table, *({content_column: text} for text in verdicts)), table
    )
    assert dict(rows(classified_df, content_column, "verdict")) == verdicts


def test_failed_fetches_are_quarantined(landing_of, warehouse):
    pages = [
        made_up.make_statement_page("a"),
        made_up.make_statement_page("a", html=THROTTLED_HTML),
    ]
    verdicts_df = ingest.quarantine_failures(
        landing_of({landed.STATEMENT_PAGES: pages}), warehouse
    )
    assert verdicts_df.count() == 2
    assert rows(warehouse.read(catalog.QUARANTINE)) == [
        ("statement_pages", 2, "throttled")
    ]


def test_bar_upsert_handles_duplicate_and_late_batches(raw, warehouse):
    newer_df = raw(
        landed.LISTED_BARS,
        made_up.make_bar("a", DAY, None, fetched_at=hours_after_base(1)),
    )
    older_df = raw(
        landed.LISTED_BARS,
        made_up.make_bar("b", DAY, 5, bar_id=8),
        made_up.make_bar("a", DAY, 9),
    )
    for batch_df in (newer_df, older_df, older_df):
        ingest.upsert_bar_fetches(batch_df, warehouse)
    stored_df = warehouse.read(catalog.CURRENT_LISTED_BARS)
    assert rows(stored_df, "code", "bar_id", "close_price") == [
        ("a", 1, None),
        ("b", 8, 5),
    ]


def test_clean_register_is_partitioned_by_month_and_rejects_are_stored(raw, warehouse):
    register_df = raw(
        landed.BID_INFO,
        made_up.make_notice(" a ", DAY, security_name="N/A"),
        {**made_up.make_notice("b", DAY), "bid_start": None},
        made_up.make_notice("-", DAY),
    )
    ingest.store_clean_register(register_df, warehouse)
    ingest.store_clean_register(register_df, warehouse, append=True)
    snapshot = warehouse.snapshot()
    march_df = snapshot.read(catalog.CLEAN_REGISTER, {"2024-03"})
    assert rows(march_df, "code", "security_name") == [("a", None)] * 2
    assert snapshot.read(catalog.CLEAN_REGISTER).count() == 4
    assert rows(snapshot.read(catalog.REJECTED_REGISTER_ROWS), "row_id") == [(3,), (3,)]
