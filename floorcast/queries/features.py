"""Point-in-time features and labels for every registered auction, and their source data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from floorcast import columns as c
from floorcast.features import financials, market
from floorcast.features.groups import FEATURE_GROUPS, prune_landing
from floorcast.features.labels import compute_auction_outcomes, filter_listed_auctions
from floorcast.features.prices import get_pre_bid_sessions
from floorcast.features.register import (
    add_asof_date,
    get_auction_terms,
    get_auctions_due_for_features,
)
from floorcast.features.revenue import get_published_months
from floorcast.operators.execution import materialize, new_scratch_path
from floorcast.queries.inputs import (
    RUN_DATE,
    load_all_auctions,
    load_all_outcomes,
    upsert_and_read,
)
from floorcast.reports.auctions import outcome_quantiles, compute_price_gaps
from floorcast.sources import landing as landed
from floorcast.sources.filing_pages import filings
from floorcast.sources.landing import Landing
from floorcast.sources.price_payloads import price_bars
from floorcast.sources.revenue_pages import monthly_revenue
from floorcast.sources.statement_pages import statement_lines
from floorcast.storage import catalog
from floorcast.storage.csv_snapshot import read_snapshot, write_snapshot
from floorcast.storage.table import Table
from floorcast.storage.warehouse import Warehouse


def _build_feature_group(
    spark: SparkSession, data_dir: str, run_date: date, table: Table
) -> DataFrame:
    landing = Landing(spark, data_dir)
    features_df = FEATURE_GROUPS[table](landing, load_all_auctions(landing, run_date))
    return upsert_and_read(table, features_df).drop("computed_on", "asof_date")


def _build_market_conditions(
    spark: SparkSession, data_dir: str, run_date: date, indicator: market.Indicator
) -> DataFrame:
    landing = Landing(spark, data_dir)
    sources = {indicator: landing.read(indicator.source)}
    return market.compute_market_conditions(
        load_all_auctions(landing, run_date), sources
    )


def trailing_sessions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the sessions used for each auction's price features (up to ten), latest first."""
    landing = Landing(spark, data_dir)
    bars_df = price_bars(landing.read(landed.PRICE_PAYLOADS))
    sessions_df = get_pre_bid_sessions(load_all_auctions(landing, run_date), bars_df)
    return sessions_df.filter("trade_date IS NOT NULL").selectExpr(
        *c.AUCTION_KEY, "session_no", "trade_date", "avg_price", "amount", "trades"
    )


def price_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each auction's stored price features, covering the ten sessions before bidding."""
    return _build_feature_group(spark, data_dir, run_date, catalog.PRICES).drop(
        "session_count"
    )


def replace_provisional_features(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days_between: int = 10,
) -> DataFrame:
    """Return price features after a full load and an upsert of auctions still collecting data."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    initial_df = load_all_auctions(landing, run_date - timedelta(days_between))
    due_df = materialize(
        add_asof_date(
            get_auctions_due_for_features(landing.read(landed.BID_INFO)), run_date
        )
    )
    for sources, auctions_df in (
        (landing, initial_df),
        (prune_landing(landing, due_df), due_df),
    ):
        with warehouse.transaction() as transaction:
            transaction.upsert(
                catalog.PRICES, FEATURE_GROUPS[catalog.PRICES](sources, auctions_df)
            )
    return warehouse.read(catalog.PRICES).drop("session_count")


def latest_filing_asof(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the latest financial report published before each auction's bidding began."""
    landing = Landing(spark, data_dir)
    filings_df = filings(landing.read(landed.FILING_PAGES))
    return financials.get_latest_filings(
        load_all_auctions(landing, run_date), filings_df
    ).drop("computed_on")


def statement_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract current and prior values of seven standard items per statement, normalizing labels."""
    pages_df = Landing(spark, data_dir).read(landed.STATEMENT_PAGES)
    return financials.extract_statement_items(
        statement_lines(pages_df, financials.LABEL_TO_ITEM)
    )


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profitability, book value, leverage and their growth rates for each statement."""
    ratios_df = financials.add_financial_ratios(statement_items(spark, data_dir))
    return ratios_df.selectExpr(*c.STATEMENT_KEY, *c.RATIO_COLUMNS)


def financial_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each auction's latest published financials, ratios and growth rates, as stored."""
    return _build_feature_group(spark, data_dir, run_date, catalog.FINANCIALS)


def revenue_months_asof(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the last five months of revenue published before each auction."""
    landing = Landing(spark, data_dir)
    revenue_df = monthly_revenue(landing.read(landed.REVENUE_PAGES))
    return get_published_months(
        load_all_auctions(landing, run_date), revenue_df
    ).selectExpr(*c.AUCTION_KEY, "months_back", "revenue_month", "revenue", "yoy")


def revenue_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each auction's stored revenue level, growth, volatility and trend features."""
    return _build_feature_group(spark, data_dir, run_date, catalog.REVENUE)


def csv_snapshot_round_trip(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export the revenue features to a CSV snapshot and read them back."""
    landing = Landing(spark, data_dir)
    snapshot_dir = new_scratch_path(spark, "snapshot")
    features_df = FEATURE_GROUPS[catalog.REVENUE](
        landing, load_all_auctions(landing, run_date)
    )
    write_snapshot(features_df, catalog.REVENUE_EXPORT, snapshot_dir)
    return read_snapshot(spark, catalog.REVENUE_EXPORT, snapshot_dir)


def institutional_flow(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute mean daily net buying by foreign investors, trusts and dealers per auction date."""
    return _build_market_conditions(
        spark, data_dir, run_date, market.INSTITUTIONAL_FLOW
    )


def margin_change(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the mean daily change in margin and short balances before each auction date."""
    return _build_market_conditions(spark, data_dir, run_date, market.MARGIN_CHANGE)


def us_index_returns(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the percent change of four US indices over ten sessions before each auction date."""
    return _build_market_conditions(spark, data_dir, run_date, market.US_INDEX_RETURNS)


def tw_index_stats(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute percent change and mean volume of both domestic indices before each auction date."""
    return _build_market_conditions(
        spark, data_dir, run_date, market.DOMESTIC_INDEX_STATS
    )


def market_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the 14 stored features describing market conditions before each auction."""
    return _build_feature_group(spark, data_dir, run_date, catalog.MARKET)


def auction_labels(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each listed auction's first trading session and three markup labels, as stored."""
    outcomes_df = load_all_outcomes(Landing(spark, data_dir), run_date)
    return upsert_and_read(catalog.OUTCOMES, outcomes_df).drop("bar_id", "fetched_at")


def pre_bid_price_gap(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each stock's pre-bid premium over the floor price with what bidders paid."""
    landing = Landing(spark, data_dir)
    terms_df = materialize(get_auction_terms(landing.read(landed.BID_INFO)))
    prices_df = FEATURE_GROUPS[catalog.PRICES](
        landing, add_asof_date(terms_df.select(*c.AUCTION_KEY), run_date)
    )
    outcomes_df = compute_auction_outcomes(
        filter_listed_auctions(terms_df, run_date), landing.read(landed.LISTED_BARS)
    )
    return compute_price_gaps(terms_df, prices_df, outcomes_df)


def approx_markup_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the approximate median and spread of each auction outcome per quarter."""
    return outcome_quantiles(load_all_outcomes(Landing(spark, data_dir), run_date))
