"""Completeness and freshness checks on landed data, and requests the collector should retry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from floorcast.columns import AUCTION_KEY
from floorcast.features.financials import get_latest_filings
from floorcast.features.register import IS_COMPLETE, LABEL_INPUTS
from floorcast.features.revenue import LOOKBACK_MONTHS, published_month_expr
from floorcast.functions.dates import month_start, period_label
from floorcast.functions.sql import (
    alias_agg_columns,
    array_of,
    count_true,
    literal,
    alias_exprs,
    is_in,
)
from floorcast.operators.frames import union_all, with_expressions
from floorcast.sources import landing as landed
from floorcast.sources.fetches import SUCCESS_VERDICTS, with_verdict
from floorcast.sources.filing_pages import filings
from floorcast.sources.landing import Landing

_TIME_COLUMNS = {
    landed.BID_INFO: "update_time",
    **dict.fromkeys(landed.RAW_TABLES, "fetched_at"),
    **dict.fromkeys(landed.DAILY_TABLES, "trade_date"),
    landed.TRAINING_RUNS: "trained_at",
}

_STATEMENT_PERIOD = "concat(fiscal_year, 'Q', fiscal_quarter, report_kind)"

# Per source: the period requested by a fetch, and the periods required by an auction.
_FETCHED_PERIOD = {
    landed.PRICE_PAYLOADS: period_label("price_month", "month"),
    landed.REVENUE_PAGES: period_label("revenue_month", "month"),
    landed.FILING_PAGES: "string(index_year)",
    landed.STATEMENT_PAGES: _STATEMENT_PERIOD,
}
_REQUIRED_PERIODS = {
    landed.PRICE_PAYLOADS: [
        period_label(month_start("asof_date", lag), "month") for lag in (0, 1)
    ],
    landed.REVENUE_PAGES: [
        period_label(published_month_expr(lag), "month")
        for lag in range(LOOKBACK_MONTHS)
    ],
    landed.FILING_PAGES: [f"string(year(asof_date) - {lag})" for lag in (0, 1)],
    landed.STATEMENT_PAGES: [_STATEMENT_PERIOD],
}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def count_fetches_by_verdict(verdicts: DataFrame) -> DataFrame:
    """Count fetches by source, year and verdict."""
    return (
        with_expressions(verdicts, fetch_year="year(fetched_at)")
        .groupBy("source_table", "fetch_year", "verdict")
        .agg(
            *alias_agg_columns(
                fetch_count="count(*)", last_fetched_at="max(fetched_at)"
            )
        )
    )


def compute_freshness(landing: Landing, run_date: date) -> DataFrame:
    """Return each landing table's row count, latest timestamp and lag in days from `run_date`."""
    table_stats = union_all(
        landing.read(table).selectExpr(
            *alias_exprs(
                table_name=literal(table.name),
                row_count="count(*)",
                latest_at=f"CAST(max({column}) AS timestamp_ntz)",
            )
        )
        for table, column in _TIME_COLUMNS.items()
    )
    return with_expressions(
        table_stats, days_behind=f"datediff({literal(run_date)}, date(latest_at))"
    )


def find_unfulfilled_requests(landing: Landing, auctions: DataFrame) -> DataFrame:
    """Return the requests required by auctions that have no successful fetch.

    Both sides are aggregated to one row per request before the join.
    """
    request_keys = ["source_table", "code", "request_period"]
    required_periods_expr = array_of(
        f"named_struct('source_table', {literal(table.name)}, 'request_period', {period})"
        for table, periods in _REQUIRED_PERIODS.items()
        for period in periods
    )
    required_requests = (
        get_latest_filings(auctions, filings(landing.read(landed.FILING_PAGES)))
        .selectExpr("code", f"inline({required_periods_expr})")
        .filter("request_period IS NOT NULL")
        .groupBy(*request_keys)
        .agg(*alias_agg_columns(auctions_waiting="count(*)"))
    )
    fetches = union_all(
        with_verdict(landing.read(table), table).selectExpr(
            "code",
            "verdict",
            *alias_exprs(source_table=literal(table.name), request_period=period),
        )
        for table, period in _FETCHED_PERIOD.items()
    )
    attempted_requests = fetches.groupBy(*request_keys).agg(
        *alias_agg_columns(
            fetches="count(*)",
            answered=f"bool_or({is_in('verdict', SUCCESS_VERDICTS)})",
        )
    )
    return (
        required_requests.join(attempted_requests, request_keys, "left")
        .filter("answered IS NOT TRUE")
        .selectExpr(
            *request_keys, "coalesce(fetches, 0) AS failed_fetches", "auctions_waiting"
        )
    )


def compute_source_coverage(landing: Landing) -> DataFrame:
    """Count fetches and approximate distinct securities by source and year, with 'all' totals.

    Each row is added to a single HLL sketch; the totals merge those few sketches.
    """
    fetches = union_all(
        landing.read(table).selectExpr(
            f"{literal(table.name)} AS source", "year(fetched_at) AS fetch_year", "code"
        )
        for table in landed.PER_SECURITY_TABLES
    )
    sketches = fetches.groupBy("source", "fetch_year").agg(
        *alias_agg_columns(
            fetches="count(*)", codes=f"hll_sketch_agg(xxhash64(code), {_SKETCH_BITS})"
        )
    )
    totals = sketches.cube("source", "fetch_year").agg(
        *alias_agg_columns(
            fetch_count="sum(fetches)",
            approx_codes="hll_sketch_estimate(hll_union_agg(codes))",
        )
    )
    return totals.selectExpr(
        *alias_exprs(
            source_table="coalesce(source, 'all')",
            period_label="coalesce(string(fetch_year), 'all')",
        ),
        "fetch_count",
        "approx_codes",
    )


def find_restated_completed_auctions(terms: DataFrame, notices: DataFrame) -> DataFrame:
    """Return completed auctions whose label inputs differ from the feed, with both versions."""

    def prefix_label_inputs(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *AUCTION_KEY, *(f"{name} AS {prefix}_{name}" for name in LABEL_INPUTS)
        )

    column_pairs = [(f"stored_{name}", f"feed_{name}") for name in LABEL_INPUTS]
    changed_count_expr = count_true(
        f"{stored} IS DISTINCT FROM {feed}" for stored, feed in column_pairs
    )
    return (
        prefix_label_inputs(terms.filter(IS_COMPLETE), "stored")
        .join(prefix_label_inputs(notices, "feed"), list(AUCTION_KEY))
        .selectExpr(
            *AUCTION_KEY,
            *(name for pair in column_pairs for name in pair),
            f"{changed_count_expr} AS changed_count",
        )
        .filter("changed_count > 0")
    )
