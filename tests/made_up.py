"""Builders for landing table rows. All companies, figures, pages and corrupt payloads are synthetic."""

import json
import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from floorcast.sources import landing as landed
from floorcast.sources.auction_feed import HEADER_COLUMNS
from floorcast.storage.table import Table

Tables = dict[Table, list[dict]]

BASE_TIME = datetime(2025, 12, 1, 12)
THROTTLED_HTML = "<html><body><h3>查詢過量</h3></body></html>"
NO_TABLE_HTML = "<html><body>nothing to show<br></body></html>"
CONSOLIDATED = "IFRSs合併財報"
INDIVIDUAL = "IFRSs個別財報"

# Auctions starting on or after this date list later, so many are still open on the run date.
_LISTINGS_POSTPONED_FROM = date(2025, 10, 25)

_HEADERS = {column: header for header, column in HEADER_COLUMNS.items()}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def hours_after_base(hours: int) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


def with_fetch_metadata(table: Table, records: list[dict]) -> list[dict]:
    """Add sequential keys (starting at 1) and a fetch timestamp to records that lack them."""
    return [
        {**dict.fromkeys(table.key, row_number), "fetched_at": BASE_TIME, **record}
        for row_number, record in enumerate(records, start=1)
    ]


def write_file(path: Path, table: Table, records: list[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(with_fetch_metadata(table, records), schema), path
    )


def write_landing_tables(landing_dir: Path, tables: Tables) -> str:
    for table in (*landed.ALL_TABLES, landed.AUCTION_POLLS):
        write_file(landing_dir / f"{table.name}.parquet", table, tables.get(table, []))
    return str(landing_dir)


def format_roc_date(day: date) -> str:
    return f"{day.year - 1911}/{day:%m/%d}"


def make_notice(code: str, bid_start: date, **terms) -> dict:
    """Build an IPO auction notice that by default lists twelve days after bidding starts."""
    return {
        "code": code,
        "bid_start": bid_start,
        "security_name": f"Firm {code}",
        "market": "集中交易",
        "issue_type": "初上市",
        "cancelled": None,
        "result_date": bid_start + timedelta(4),
        "listing_date": bid_start + timedelta(12),
        "max_bid_lots": 100,
        "floor_price": 50.0,
        "min_win_price": 60.0,
        "avg_win_price": 65.0,
        **terms,
    }


def make_feed_payload(*notices: dict, **overrides) -> dict:
    columns = [name for name in notices[0] if name in _HEADERS]
    data = [
        ["" if notice[name] is None else str(notice[name]) for name in columns]
        for notice in notices
    ]
    body = json.dumps({"fields": [_HEADERS[name] for name in columns], "data": data})
    return {"feed_year": 2025, "body": body, **overrides}


def make_price_body(*entries: object) -> str:
    return json.dumps({"tables": [{"data": entries}]})


def make_price_payload(code: str, prices: dict[date, float], **overrides) -> dict:
    entries = [
        [
            format_roc_date(day),
            "1,000",
            f"{price * 1000:,.0f}",
            *[f"{price:.2f}"] * 3,
            str(day.day),
        ]
        for day, price in prices.items()
    ]
    month = min(prices).replace(day=1)
    return {
        "code": code,
        "price_month": month,
        "body": make_price_body(*entries),
        **overrides,
    }


def make_html_table(*rows: list, css_class: str = "plain") -> str:
    cells = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    body = "".join(f"<tr>{row}</tr>" for row in cells)
    return f"<table class='{css_class}'><tr><th>heading</th></tr>{body}</table>"


def make_filing_row(period: str, report_type: str, uploaded_at: str) -> list[str]:
    return [
        "",
        period,
        "",
        "",
        "",
        report_type,
        "",
        "<a href='#'>file</a>",
        "",
        uploaded_at,
    ]


def make_statement_page(
    code: str, *line_items: list, year: int = 2024, **overrides
) -> dict:
    report = {"fiscal_year": year, "fiscal_quarter": 1, "report_kind": "C"}
    return {"code": code, **report, "html": make_html_table(*line_items), **overrides}


def make_revenue_page(
    code: str, month: date, revenue: object, percent: object = 10, **overrides
) -> dict:
    html = make_html_table(
        [revenue], ["900"], ["100"], [percent], css_class="hasBorder"
    )
    return {"code": code, "revenue_month": month, "html": html, **overrides}


def make_bar(code: str, trade_date: date, close: float | None, **overrides) -> dict:
    return {
        "code": code,
        "trade_date": trade_date,
        "close_price": close,
        "volume": 1000,
        **overrides,
    }


def months_before(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, 1)


def _add_market_day(tables: Tables, trade_date: date, rng: random.Random) -> None:
    def random_amounts(*columns: str) -> dict:
        return {
            "trade_date": trade_date,
            **{name: rng.randrange(10**6) for name in columns},
        }

    for category in (
        "Foreign_Investor",
        " Investment_Trust",
        "Dealer_self\t",
        "Dealer_Hedging",
    ):
        tables[landed.INSTITUTIONAL_TOTALS].append(
            {"category": category, **random_amounts("buy", "sell")}
        )
    for category in ("MarginPurchase", "ShortSale", "ShortSale", "MarginPurchaseMoney"):
        balances = random_amounts("today_balance", "yesterday_balance")
        tables[landed.MARGIN_TOTALS].append({"category": category, **balances})
    for ticker in ("^TWII", "^TWOII", "^DJI", "^GSPC", "^IXIC", "^SOX"):
        close = math.nan if rng.random() < 0.01 else rng.uniform(900, 1100)
        quote = {
            "ticker": ticker,
            "close_price": close,
            "adj_close": close,
            **random_amounts("volume"),
        }
        tables[landed.INDEX_BARS] += [quote] * rng.choice([1, 1, 2])


def _add_auction(
    tables: Tables, code: str, bid_start: date, rng: random.Random
) -> None:
    """Add an auction whose three labels correlate with the gap between its market and floor prices."""
    floor_price = round(rng.lognormvariate(4, 0.6), 2)
    gap = rng.lognormvariate(-1, 0.6)

    def sample_price(gap_fraction: float) -> float:
        return round(floor_price * (1 + gap_fraction * gap + rng.gauss(0, 0.01)), 2)

    terms = make_notice(
        code,
        bid_start,
        security_name=f"Firm {code}" + rng.choice(["", "", "", "-KY", "-ky"]),
        listing_date=bid_start
        + timedelta(12 if bid_start < _LISTINGS_POSTPONED_FROM else 60),
        max_bid_lots=rng.randrange(50, 900),
        floor_price=floor_price,
        min_win_price=sample_price(0.6),
        avg_win_price=sample_price(0.7),
    )
    status = "all_complete" if bid_start < date(2025, 10, 15) else "crawling"
    tables[landed.BID_INFO].append(
        {**terms, "status": status, "update_time": BASE_TIME}
    )
    tables[landed.AUCTION_PAYLOADS].append(make_feed_payload(terms))
    tables[landed.LISTED_BARS].append(
        make_bar(code, terms["listing_date"], sample_price(1.1))
    )
    if rng.random() < 0.97:
        history = {
            bid_start - timedelta(days_back): sample_price(1)
            for days_back in range(1, 25, 2)
        }
        tables[landed.PRICE_PAYLOADS].append(make_price_payload(code, history))
    for months_back in range(1, rng.choice([4, *[8] * 9])):
        revenue = f"{rng.choice([0, *[1] * 30]) * rng.randrange(10**6):,}"
        page = make_revenue_page(
            code,
            months_before(bid_start, months_back),
            revenue,
            rng.randrange(-90, 2000),
        )
        tables[landed.REVENUE_PAGES].append(page)
    filing_row = make_filing_row(
        f"{bid_start.year - 1911} 年 第一季",
        CONSOLIDATED,
        format_roc_date(bid_start - timedelta(40)),
    )
    tables[landed.FILING_PAGES].append(
        {
            "code": code,
            "index_year": bid_start.year,
            "html": make_html_table(filing_row),
        }
    )
    labels = (
        "收益合計",
        "本期淨利",
        "基本每股盈餘",
        "權益總計",
        "普通股股本",
        "負債總計",
        "資產總計",
    )
    number_formats = ["{:,}"] * 20 + ["({:,})", "0", "-"]
    line_items = [
        [
            label,
            *(
                rng.choice(number_formats).format(rng.randrange(10**5))
                for _ in range(2)
            ),
        ]
        for label in labels
    ]
    tables[landed.STATEMENT_PAGES].append(
        make_statement_page(code, *line_items, year=bid_start.year)
    )


def _add_edge_case_rows(tables: Tables) -> None:
    bid_info = tables[landed.BID_INFO]
    first, last = bid_info[0], bid_info[-1]
    bid_info += [
        {**first, "floor_price": 1.0},
        {**first, "bid_start": None},
        {**first, "code": ' 0,"7"\n', "status": None, "security_name": " nan "},
        {**first, "code": "N/A", "floor_price": math.nan},
        {**first, "code": "", "status": "features_complete", "listing_date": None},
        {**last, "bid_start": last["bid_start"] + timedelta(1), "floor_price": 0.0},
    ]
    tables[landed.AUCTION_PAYLOADS] += [
        make_feed_payload(
            {**bid_info[1], "floor_price": 9.0}, fetched_at=hours_after_base(1)
        ),
        make_feed_payload({**last, "cancelled": "Y"}, fetched_at=hours_after_base(1)),
        make_feed_payload(make_notice("9999", date(2025, 11, 3))),
    ]
    for table in landed.RAW_TABLES:
        content_column = "html" if table in landed.PAGE_TABLES else "body"
        for index, bad_content in enumerate(
            [None, THROTTLED_HTML, NO_TABLE_HTML, '{"tables": [{"da', "{}"]
        ):
            tables[table].append({**tables[table][index], content_column: bad_content})
        tables[table] += [tables[table][-6]] * 40
    tables[landed.LISTED_BARS].append(
        {**tables[landed.LISTED_BARS][2], "close_price": math.nan}
    )
    tables[landed.INSTITUTIONAL_TOTALS][40]["buy"] = None
    tables[landed.TRAINING_RUNS] = [
        {
            "trained_at": hours_after_base(-hours),
            "label_name": label,
            "recorded_rmse": rmse,
        }
        for label, rmse_values in {
            "avg_markup": [4.9, None, 5.0],
            "min_markup": [0.0, math.nan],
        }.items()
        for hours, rmse in enumerate(rmse_values)
    ]


def generate_market_tables(num_auctions: int, days_apart: int = 2) -> Tables:
    """Generate all landing tables for a series of auctions ending a few days after 2025-12-15."""
    rng = random.Random(num_auctions)
    tables: Tables = defaultdict(list)
    end_date = date(2025, 12, 21)
    for days_back in range(num_auctions * days_apart + 50, 5, -1):
        if (day := end_date - timedelta(days_back)).weekday() < 5:
            _add_market_day(tables, day, rng)
    for auction_number in range(1, num_auctions + 1):
        bid_start = end_date - timedelta((num_auctions - auction_number) * days_apart)
        _add_auction(tables, f"{auction_number:04d}", bid_start, rng)
    _add_edge_case_rows(tables)
    return tables
