"""Daily throttling and failure metrics for the collector's page sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorcast.functions.sql import alias_agg_columns, literal, alias_exprs
from floorcast.operators.frames import union_all, with_expressions
from floorcast.sources.fetches import is_throttled
from floorcast.sources.landing import PAGE_TABLES, Landing
from floorcast.storage.catalog import PAGE_FAILURES
from floorcast.storage.warehouse import Transaction, Warehouse
from floorcast.streaming.runner import start_stream


def _process_batch(transaction: Transaction, changed_days: DataFrame) -> None:
    transaction.upsert_latest(PAGE_FAILURES, changed_days, ["fetch_count"])


def start_page_failure_stream(
    inbox: Landing, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts pages by source and fetch date, including all late data.

    This is a native streaming aggregation whose state grows by three rows per calendar day.
    """
    with warehouse.transaction() as transaction:
        transaction.create(PAGE_FAILURES)
    pages_df = union_all(
        inbox.stream(table).selectExpr(
            "html",
            *alias_exprs(
                source_table=literal(table.name), fetch_date="date(fetched_at)"
            ),
        )
        for table in PAGE_TABLES
    )
    counts_df = pages_df.groupBy(*PAGE_FAILURES.key).agg(
        *alias_agg_columns(
            fetch_count="count(*)",
            throttled_count=f"count_if({is_throttled('html')})",
            missing_count="count_if(html IS NULL)",
        )
    )
    daily_stats_df = with_expressions(
        counts_df, failure_share="(throttled_count + missing_count) / fetch_count"
    )
    return start_stream(
        daily_stats_df, warehouse, "page_failures", _process_batch, interval
    )
