"""Incrementally update monthly revenue and its restatements as revenue pages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorcast.operators.frames import with_expressions
from floorcast.operators.keyed import last_per_key
from floorcast.sources.fetches import HAS_REVENUE_TABLE
from floorcast.sources.landing import REVENUE_PAGES, Landing, get_fetch_order
from floorcast.sources.revenue_pages import MONTH_KEY, parse_revenue_reports
from floorcast.storage.catalog import REVENUE_VERSIONS, TRACKED_REVENUE
from floorcast.storage.warehouse import Transaction, Warehouse
from floorcast.streaming.runner import start_stream

_FETCH_ORDER = get_fetch_order(REVENUE_PAGES)


def _aggregate_revenue_versions(reports_df: DataFrame) -> DataFrame:
    """Deduplicate reports to one row per month key and revenue value, summing page counts."""
    return last_per_key(
        reports_df, [*MONTH_KEY, "revenue"], _FETCH_ORDER, page_count="sum(page_count)"
    )


def _process_batch(transaction: Transaction, pages: DataFrame) -> None:
    reports_df = parse_revenue_reports(pages.filter(HAS_REVENUE_TABLE))
    versions_df = _aggregate_revenue_versions(
        with_expressions(reports_df, page_count="1L")
    )
    partitions = transaction.merge(
        REVENUE_VERSIONS,
        versions_df,
        lambda old, new: _aggregate_revenue_versions(old.unionByName(new)),
    )
    monthly_df = last_per_key(
        transaction.read(REVENUE_VERSIONS, partitions),
        MONTH_KEY,
        _FETCH_ORDER,
        page_count="sum(page_count)",
        revenue_versions="count(revenue)",
    )
    transaction.replace_partitions(TRACKED_REVENUE, partitions, monthly_df)


def start_revenue_stream(
    inbox: Landing, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks each month's latest figures, page count and version count."""
    with warehouse.transaction() as transaction:
        transaction.create(TRACKED_REVENUE)
    return start_stream(
        inbox.stream(REVENUE_PAGES), warehouse, "revenue", _process_batch, interval
    )
