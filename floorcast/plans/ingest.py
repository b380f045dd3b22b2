"""Ingestion jobs that write parsed sources to tables and quarantine unparseable records."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame

from floorcast.features.register import clean_register
from floorcast.operators.execution import cached, map_concurrently, materialize
from floorcast.operators.frames import union_all
from floorcast.sources import landing as landed
from floorcast.sources.auction_feed import parse_feed_entries
from floorcast.sources.fetches import (
    accepted,
    classify_fetches,
    get_rejected_entries,
    get_failed_page_rejects,
)
from floorcast.sources.filing_pages import parse_filing_entries
from floorcast.sources.landing import Landing
from floorcast.sources.price_payloads import current_bars, parse_price_entries
from floorcast.sources.revenue_pages import monthly_revenue
from floorcast.sources.statement_pages import statement_lines
from floorcast.storage import catalog
from floorcast.storage.table import Table
from floorcast.storage.warehouse import Warehouse


def _store_payloads(
    warehouse: Warehouse,
    source: Table,
    entries: DataFrame,
    target: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    with cached(entries):
        rejects = get_rejected_entries(entries, "payload_id")
        warehouse.replace(
            {target: transform(entries), catalog.get_rejects_table(source): rejects}
        )


def store_auction_feed(landing: Landing, warehouse: Warehouse) -> None:
    source = landed.AUCTION_PAYLOADS
    entries = parse_feed_entries(landing.read(source))
    _store_payloads(warehouse, source, entries, catalog.AUCTION_FEED, accepted)


def store_price_bars(landing: Landing, warehouse: Warehouse) -> None:
    source = landed.PRICE_PAYLOADS
    entries = parse_price_entries(landing.read(source))
    _store_payloads(warehouse, source, entries, catalog.PRICE_BARS, current_bars)


def store_filings(landing: Landing, warehouse: Warehouse) -> None:
    pages = landing.read(landed.FILING_PAGES)
    with cached(parse_filing_entries(pages)) as entries:
        rejects = union_all(
            [get_failed_page_rejects(pages), get_rejected_entries(entries, "page_id")]
        )
        warehouse.replace(
            {
                catalog.FILINGS: accepted(entries),
                catalog.get_rejects_table(landed.FILING_PAGES): rejects,
            }
        )


def store_statement_lines(landing: Landing, warehouse: Warehouse) -> None:
    pages = landing.read(landed.STATEMENT_PAGES)
    warehouse.replace(
        {
            catalog.STATEMENT_LINES: statement_lines(pages),
            catalog.get_rejects_table(landed.STATEMENT_PAGES): get_failed_page_rejects(
                pages
            ),
        }
    )


def store_monthly_revenue(landing: Landing, warehouse: Warehouse) -> None:
    revenue_df = monthly_revenue(landing.read(landed.REVENUE_PAGES))
    warehouse.replace({catalog.MONTHLY_REVENUE: revenue_df})


def store_clean_register(
    register: DataFrame, warehouse: Warehouse, append: bool = False
) -> None:
    """Write valid register rows partitioned by bid month, and rejected rows to a separate table."""
    cleaned = clean_register(register)
    with warehouse.transaction() as transaction:
        write = transaction.append if append else transaction.replace
        outputs = {
            catalog.CLEAN_REGISTER: accepted(cleaned),
            catalog.REJECTED_REGISTER_ROWS: cleaned.filter("reject_reason IS NOT NULL"),
        }
        map_concurrently(
            warehouse.spark, lambda table: write(table, outputs[table]), outputs
        )


def quarantine_failures(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Quarantine fetches whose `verdict` is not 'ok', and return all classified fetches."""
    classified = materialize(classify_fetches(landing))
    warehouse.replace({catalog.QUARANTINE: classified.filter("verdict != 'ok'")})
    return classified


def upsert_bar_fetches(fetches: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch of bar fetches. Duplicate and late-arriving batches are safe to apply."""
    with warehouse.transaction() as transaction:
        recency_order = landed.get_fetch_order(landed.LISTED_BARS)
        transaction.upsert_latest(catalog.CURRENT_LISTED_BARS, fetches, recency_order)


def split_into_batches(
    fetches: DataFrame, id_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split fetches into `num_batches` contiguous ID ranges, which allows predicate pushdown."""
    min_id, max_id = fetches.selectExpr(f"min({id_col})", f"max({id_col})").first()
    if min_id is None:
        yield fetches
        return
    boundaries = [
        min_id + (max_id - min_id + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    for start, end in pairwise(boundaries):
        yield fetches.filter(f"{id_col} BETWEEN {start} AND {end - 1}")
