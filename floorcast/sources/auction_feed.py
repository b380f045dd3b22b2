"""Parse the auction feed: JSON payloads of notices whose headers vary by year."""

from pyspark.sql import DataFrame

from floorcast.columns import AUCTION_KEY, NOTICE_TYPES
from floorcast.functions.dates import gregorian_date
from floorcast.functions.numbers import plain_decimal, whole_number
from floorcast.functions.sql import (
    alias_agg_columns,
    any_null,
    array_of,
    literal,
    lookup,
    alias_exprs,
)
from floorcast.functions.text import clean_text, trim_whitespace
from floorcast.operators.execution import spread
from floorcast.operators.frames import evaluate_once, with_expressions
from floorcast.operators.keyed import last_per_key
from floorcast.sources.fetches import FEED_ENTRIES, accepted, explode_entries
from floorcast.sources.json_bodies import TextArray, read_members

# Maps every known feed header to its register column.
HEADER_COLUMNS = {
    "證券代號": "code",
    "投標開始日": "bid_start",
    "證券名稱": "security_name",
    "發行市場": "market",
    "發行性質": "issue_type",
    "競拍方式": "auction_method",
    "主辦券商": "underwriter",
    "取消競價拍賣(流標或取消)": "cancelled",
    "開標日期": "result_date",
    "投標結束日": "bid_end",
    "撥券日期(上市、上櫃日期)": "listing_date",
    "競拍數量(張)": "offered_lots",
    "最低每標單投標數量(張)": "min_bid_lots",
    "最低每標單位(張)": "min_bid_lots",
    "最高投(得)標數量(張)": "max_bid_lots",
    "保證金成數(%)": "deposit_pct",
    "每一投標單投標處理費(元)": "bid_fee",
    "總合格件": "valid_bids",
    "合格投標數量(張)": "valid_lots",
    "最低投標價格(元)": "floor_price",
    "得標總金額(元)": "total_awarded",
    "得標手續費率(%)": "award_fee_pct",
    "最低得標價格(元)": "min_win_price",
    "最高得標價格(元)": "max_win_price",
    "得標加權平均價格(元)": "avg_win_price",
    "實際承銷價格(元)": "offer_price",
}

# Issue types for exchange and over-the-counter IPOs, in order of precedence.
IPO_ISSUE_TYPES = ("初上市", "初上櫃")

REQUIRED_NOTICE_COLUMNS = (*AUCTION_KEY, "result_date")

NOTICE_ORDER = ("fetched_at", "payload_id", "-row_no")
"""Deduplication order: the first notice in the latest payload sorts last and is kept."""

_PARSERS = {
    "string": clean_text,
    "date": gregorian_date,
    "bigint": whole_number,
    "double": plain_decimal,
}
_HEADERS = TextArray(("fields",))


def parse_feed_entries(payloads: DataFrame) -> DataFrame:
    """Parse each entry into a typed row with a `reject_reason`, using its payload's headers.

    An invalid payload yields a single row with a null `row_no`. Column positions are resolved once
    per payload, and columns of the same type are parsed in one loop, because the generated code for
    25 separate expressions would be too large for the JVM to compile.
    """
    source_columns = ("payload_id", "feed_year", "fetched_at")
    columns_by_type = {
        dtype: [c for c in NOTICE_TYPES if NOTICE_TYPES[c] == dtype]
        for dtype in _PARSERS
    }
    parsed_df = with_expressions(
        read_members(spread(payloads), headers=_HEADERS, entries=FEED_ENTRIES),
        layout=f"transform(headers, header -> {lookup(trim_whitespace('header'), HEADER_COLUMNS)})",
        entries="if(headers IS NULL, NULL, entries)",
    )
    position_exprs = {
        f"{dtype}_places": f"transform({array_of(map(literal, names))}, "
        "name -> int(array_position(layout, name)) - 1)"
        for dtype, names in columns_by_type.items()
    }
    exploded_df = explode_entries(
        with_expressions(parsed_df, width="array_size(headers)", **position_exprs),
        [*source_columns, "width", *position_exprs],
        absent="no fields or data",
    )
    parse_exprs = {
        f"{dtype}_values": f"transform({dtype}_places, place -> {parse('get(cells, place)')})"
        for dtype, parse in _PARSERS.items()
    }
    value_exprs = {
        name: f"{dtype}_values[{columns_by_type[dtype].index(name)}]"
        for name, dtype in NOTICE_TYPES.items()
    }
    mismatch_reason = (
        "if(array_size(cells) <=> width, NULL, 'cells do not match the headers')"
    )
    return evaluate_once(exploded_df, **parse_exprs).selectExpr(
        *source_columns,
        "row_no",
        *alias_exprs(
            **value_exprs, reject_reason=f"coalesce(payload_fault, {mismatch_reason})"
        ),
    )


def parse_notice_entries(payloads: DataFrame) -> DataFrame:
    """Run `parse_feed_entries` and also reject entries with a null in a required register column."""
    missing_value_reason = (
        f"if({any_null(REQUIRED_NOTICE_COLUMNS)}, 'a required value is missing', NULL)"
    )
    return with_expressions(
        parse_feed_entries(payloads),
        reject_reason=f"coalesce(reject_reason, {missing_value_reason})",
    )


def get_latest_notices(entries_df: DataFrame) -> DataFrame:
    """Return each auction's latest valid notice from `parse_notice_entries`, even if cancelled."""
    return last_per_key(accepted(entries_df), AUCTION_KEY, NOTICE_ORDER)


def filter_active_ipos(notices_df: DataFrame) -> DataFrame:
    """Filter the latest notices to IPOs that are not cancelled.

    Older feeds put the issue type in the market column, which takes precedence in that case.
    """
    market_cases = " ".join(
        f"WHEN contains(market, {ipo_type}) THEN {ipo_type}"
        for ipo_type in map(literal, IPO_ISSUE_TYPES)
    )
    is_ipo = " OR ".join(
        f"contains(issue_type, {literal(ipo_type)})" for ipo_type in IPO_ISSUE_TYPES
    )
    normalized_df = with_expressions(
        notices_df, issue_type=f"CASE {market_cases} ELSE issue_type END"
    )
    return normalized_df.filter(f"NOT cancelled <=> 'Y' AND ({is_ipo})")


def ipo_notices(payloads: DataFrame) -> DataFrame:
    """Parse raw payloads and return the latest notice for each active IPO auction."""
    return filter_active_ipos(get_latest_notices(parse_notice_entries(payloads)))


def summarize_header_usage(payloads: DataFrame) -> DataFrame:
    """Return the mapped register column and the payload count for each feed year and header."""
    # Add one null header to every payload that has headers, so its count is the yearly total.
    headers_expr = f"array_union(transform(headers, header -> {trim_whitespace('header')}), array(NULL))"
    counts_df = (
        read_members(spread(payloads), headers=_HEADERS)
        .selectExpr("feed_year", f"explode({headers_expr}) AS header_text")
        .groupBy("feed_year", "header_text")
        .agg(*alias_agg_columns(payload_count="count(*)"))
    )
    return counts_df.selectExpr(
        "feed_year",
        "header_text",
        f"{lookup('header_text', HEADER_COLUMNS)} AS column_name",
        "payload_count",
        "max(payload_count) OVER (PARTITION BY feed_year) AS year_payloads",
    ).filter("header_text IS NOT NULL")
