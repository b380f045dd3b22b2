"""Ingestion of raw payloads and pages into typed tables, and landing zone data quality checks."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floorcast.plans import ingest
from floorcast.queries.inputs import RUN_DATE, UPDATE_BUCKETS, load_all_auctions
from floorcast.reports import monitoring
from floorcast.sources.auction_feed import summarize_header_usage
from floorcast.sources.landing import AUCTION_PAYLOADS, LISTED_BARS, Landing
from floorcast.storage import catalog
from floorcast.storage.table import Table
from floorcast.storage.warehouse import Warehouse


def _run_and_read(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Landing, Warehouse], None],
    table: Table,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    job(Landing(spark, data_dir), warehouse)
    return warehouse.read(table)


def ingest_auction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest well-formed auction feed records, normalizing each year's headers to one schema."""
    return _run_and_read(
        spark, data_dir, ingest.store_auction_feed, catalog.AUCTION_FEED
    )


def ingest_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one pre-listing price bar per security and day, identifying its source payload."""
    bars_df = _run_and_read(
        spark, data_dir, ingest.store_price_bars, catalog.PRICE_BARS
    )
    return bars_df.drop("fetched_at")


def extract_filing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each company's filings and their upload times, preferring consolidated reports."""
    return _run_and_read(spark, data_dir, ingest.store_filings, catalog.FILINGS)


def extract_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every labelled financial statement line, parsing its two values as numbers."""
    return _run_and_read(
        spark, data_dir, ingest.store_statement_lines, catalog.STATEMENT_LINES
    )


def extract_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each company's monthly revenue and year-on-year change from either page layout."""
    return _run_and_read(
        spark, data_dir, ingest.store_monthly_revenue, catalog.MONTHLY_REVENUE
    )


def upsert_listed_bars(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert all fetches in batches and return the current bar per listed security and day."""
    warehouse = Warehouse.scratch(spark, UPDATE_BUCKETS)
    fetches_df = Landing(spark, data_dir).read(LISTED_BARS)
    for batch_df in ingest.split_into_batches(fetches_df, "bar_id", batches):
        ingest.upsert_bar_fetches(batch_df, warehouse)
    return warehouse.read(catalog.CURRENT_LISTED_BARS)


def validate_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed fetches and count all fetches by source, year and verdict."""
    verdicts_df = ingest.quarantine_failures(
        Landing(spark, data_dir), Warehouse.scratch(spark)
    )
    return monitoring.count_fetches_by_verdict(verdicts_df)


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's headers by year to detect schema drift (renamed or unknown headers)."""
    return summarize_header_usage(Landing(spark, data_dir).read(AUCTION_PAYLOADS))


def refetch_worklist(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List the requests the collector should retry, with the number of auctions awaiting each."""
    landing = Landing(spark, data_dir)
    return monitoring.find_unfulfilled_requests(
        landing, load_all_auctions(landing, run_date)
    )


def table_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the size and freshness of each landing table."""
    return monitoring.compute_freshness(Landing(spark, data_dir), run_date)


def approx_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct securities per source and year to detect collection gaps."""
    return monitoring.compute_source_coverage(Landing(spark, data_dir))
