"""Build each feature group from its source tables in the landing zone."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from floorcast.columns import AUCTION_KEY
from floorcast.features.financials import (
    LABEL_TO_ITEM,
    compute_financial_features,
    get_latest_filings,
)
from floorcast.features.labels import compute_auction_outcomes, filter_listed_auctions
from floorcast.features.market import INDICATORS, compute_market_features
from floorcast.features.prices import compute_price_features
from floorcast.features.register import add_asof_date, get_auction_terms
from floorcast.features.revenue import (
    LOOKBACK_MONTHS,
    compute_revenue_features,
    published_month_expr,
)
from floorcast.features.table import assemble, build_spine, build_feature_table
from floorcast.functions.sql import literal
from floorcast.operators.execution import map_concurrently, materialize
from floorcast.operators.keyed import make_key_prefilter
from floorcast.sources.filing_pages import filings
from floorcast.sources.landing import (
    BID_INFO,
    FILING_PAGES,
    LISTED_BARS,
    PRICE_PAYLOADS,
    REVENUE_PAGES,
    STATEMENT_PAGES,
    Landing,
)
from floorcast.sources.price_payloads import price_bars
from floorcast.sources.revenue_pages import monthly_revenue
from floorcast.sources.statement_pages import statement_lines
from floorcast.storage.catalog import FINANCIALS, MARKET, OUTCOMES, PRICES, REVENUE
from floorcast.storage.table import Table


def _build_financials_group(landing: Landing, auctions: DataFrame) -> DataFrame:
    filings_df = materialize(
        get_latest_filings(auctions, filings(landing.read(FILING_PAGES)))
    )
    return compute_financial_features(
        filings_df, statement_lines(landing.read(STATEMENT_PAGES), LABEL_TO_ITEM)
    )


def _build_revenue_group(landing: Landing, auctions: DataFrame) -> DataFrame:
    return compute_revenue_features(
        auctions, monthly_revenue(landing.read(REVENUE_PAGES))
    )


def _build_prices_group(landing: Landing, auctions: DataFrame) -> DataFrame:
    return compute_price_features(auctions, price_bars(landing.read(PRICE_PAYLOADS)))


def _build_market_group(landing: Landing, auctions: DataFrame) -> DataFrame:
    sources = {indicator: landing.read(indicator.source) for indicator in INDICATORS}
    return compute_market_features(auctions, sources)


FEATURE_GROUPS: dict[Table, Callable[[Landing, DataFrame], DataFrame]] = {
    FINANCIALS: _build_financials_group,
    REVENUE: _build_revenue_group,
    PRICES: _build_prices_group,
    MARKET: _build_market_group,
}
"""Maps each feature table to the function that computes its rows for a set of auctions."""

PER_AUCTION_TABLES = (*FEATURE_GROUPS, OUTCOMES)


def prune_landing(landing: Landing, auctions: DataFrame) -> Landing:
    """Filter the landing zone so incremental runs avoid reading and parsing the full history.

    Securities not in `auctions` are filtered out during the scan, and periods before the earliest
    lookback window are pruned.
    """
    min_asof_date = literal(auctions.selectExpr("min(asof_date)").first()[0])
    code_filter = make_key_prefilter(auctions.select("code"))
    first_month = published_month_expr(LOOKBACK_MONTHS - 1, min_asof_date)
    filters = {
        PRICE_PAYLOADS: code_filter,
        FILING_PAGES: lambda df: code_filter(
            df.filter(f"index_year >= year({min_asof_date}) - 1")
        ),
        STATEMENT_PAGES: code_filter,
        REVENUE_PAGES: lambda df: code_filter(
            df.filter(f"revenue_month >= {first_month}")
        ),
    }
    return landing.filtered(filters)


@dataclass(frozen=True)
class AuctionFrames:
    """Terms for all auctions, plus their DataFrames for a subset of `PER_AUCTION_TABLES`."""

    terms: DataFrame
    groups: Mapping[Table, DataFrame]

    def assembled(self) -> DataFrame:
        return assemble(self.terms, self.groups.values())

    def spine(self) -> DataFrame:
        return build_spine(self.terms, self.groups[MARKET], self.groups[OUTCOMES])

    def widened(self, spine_df: DataFrame) -> DataFrame:
        return build_feature_table(
            spine_df, (self.groups[table] for table in (FINANCIALS, REVENUE, PRICES))
        )


def compute_group_rows(
    landing: Landing, terms_df: DataFrame, run_date: date, table: Table
) -> DataFrame:
    """Compute one of the `PER_AUCTION_TABLES` as of `run_date` for rows from `get_auction_terms`."""
    if table is OUTCOMES:
        return compute_auction_outcomes(
            filter_listed_auctions(terms_df, run_date), landing.read(LISTED_BARS)
        )
    return FEATURE_GROUPS[table](
        landing, add_asof_date(terms_df.select(*AUCTION_KEY), run_date)
    )


def build_frames_from_landing(
    landing: Landing, run_date: date, tables: Sequence[Table] = PER_AUCTION_TABLES
) -> AuctionFrames:
    """Compute the given groups for every registered auction without writing to the warehouse.

    The groups have no sources in common, so they run as concurrent Spark jobs.
    """
    terms_df = materialize(get_auction_terms(landing.read(BID_INFO)))

    def compute_group(table: Table) -> DataFrame:
        return materialize(compute_group_rows(landing, terms_df, run_date, table))

    return AuctionFrames(
        terms_df,
        dict(zip(tables, map_concurrently(landing.spark, compute_group, tables))),
    )
