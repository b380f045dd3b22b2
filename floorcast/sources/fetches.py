"""Classify fetches and separate valid records from rejected ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from floorcast.functions import html
from floorcast.functions.sql import literal, alias_exprs
from floorcast.operators.execution import spread
from floorcast.operators.frames import evaluate_once, union_all
from floorcast.operators.keyed import last_per_key
from floorcast.sources import landing
from floorcast.sources.json_bodies import TextArray, read_members
from floorcast.storage.table import Table

# The message a source returns instead of data when a request is rate limited.
THROTTLE_MESSAGE = "查詢過量"

# Location of the data in each response type.
FEED_ENTRIES = TextArray(("data",), nested=True)
PRICE_ENTRIES = TextArray(("tables", "data"), nested=True)
REVENUE_TABLE_CLASS = "hasBorder"
HAS_REVENUE_TABLE = html.has_table("html", REVENUE_TABLE_CLASS)

SUCCESS_VERDICTS = ("ok", "empty")
"""Verdicts that need no retry, since refetching would return no new data."""


def is_throttled(content_expr: str) -> str:
    return f"contains({content_expr}, {literal(THROTTLE_MESSAGE)})"


def _fetch_failure_expr(content_expr: str) -> str:
    throttled = is_throttled(content_expr)
    return f"CASE WHEN {content_expr} IS NULL THEN 'missing' WHEN {throttled} THEN 'throttled' END"


def with_verdict(fetches_df: DataFrame, table: Table) -> DataFrame:
    """Add a `verdict` column: missing, throttled, malformed or empty (first match), otherwise ok."""
    if table in landing.PAGE_TABLES:
        has_data = (
            HAS_REVENUE_TABLE
            if table is landing.REVENUE_PAGES
            else html.has_rows("html")
        )
        verdict_expr = (
            f"coalesce({_fetch_failure_expr('html')}, if({has_data}, 'ok', 'empty'))"
        )
    else:
        entries_member = (
            FEED_ENTRIES if table is landing.AUCTION_PAYLOADS else PRICE_ENTRIES
        )
        fetches_df = read_members(spread(fetches_df), entries=entries_member)
        verdict_expr = f"""coalesce({_fetch_failure_expr("body")}, CASE
            WHEN NOT complete THEN 'malformed'
            WHEN array_size(entries) > 0 THEN 'ok'
            ELSE 'empty' END)"""
    return evaluate_once(fetches_df, verdict=verdict_expr).drop("complete", "entries")


def classify_fetches(landing_zone: landing.Landing) -> DataFrame:
    """Return the verdict for every payload and page in the landing zone."""
    return union_all(
        with_verdict(landing_zone.read(table), table).selectExpr(
            *alias_exprs(source_table=literal(table.name), fetch_id=table.key[0]),
            "fetched_at",
            "verdict",
        )
        for table in landing.RAW_TABLES
    )


def explode_entries(
    payloads_df: DataFrame, keep_columns: Sequence[str], absent: str
) -> DataFrame:
    """Explode `entries` into one row of `cells` per element, numbered by `row_no`.

    A payload with null `entries` yields one row with a `payload_fault`, which is set to the
    `absent` message if the JSON itself was valid.
    """
    error_expr = f"""CASE WHEN NOT complete THEN 'not a JSON object'
                     WHEN entries IS NULL THEN {literal(absent)} END"""
    return (
        payloads_df.selectExpr(
            *keep_columns, "entries", f"{error_expr} AS payload_fault"
        )
        .selectExpr(
            *keep_columns,
            "payload_fault",
            "posexplode_outer(entries) AS (entry_index, cells)",
        )
        .filter("entry_index IS NOT NULL OR payload_fault IS NOT NULL")
        .selectExpr(
            *keep_columns, "payload_fault", "cells", "entry_index + 1 AS row_no"
        )
    )


def filter_successful_pages(pages_df: DataFrame) -> DataFrame:
    """Return the pages that are neither missing nor throttled, ready for parsing."""
    return spread(pages_df.filter(f"NOT {is_throttled('html')}"))


def extract_from_latest_pages(
    pages_df: DataFrame, request_key: Sequence[str], extract_expr: str
) -> DataFrame:
    """Return one row per struct in the `extract_expr` array, from the latest page per request.

    Extraction runs before deduplication, so raw HTML is never sorted or shuffled.
    """
    order_by = ["fetched_at", "page_id"]
    extracted_df = pages_df.selectExpr(
        *request_key, *order_by, f"{extract_expr} AS extract"
    )
    latest_df = last_per_key(extracted_df, request_key, order_by)
    return latest_df.selectExpr(*request_key, "page_id", "inline(extract)")


def get_failed_page_rejects(pages_df: DataFrame) -> DataFrame:
    """Return a reject record for each missing or throttled page."""
    failures_df = pages_df.selectExpr(
        *alias_exprs(fetch_id="page_id", reject_reason=_fetch_failure_expr("html"))
    )
    return failures_df.filter("reject_reason IS NOT NULL")


def accepted(entries: DataFrame) -> DataFrame:
    """Return the parsed entries that have no `reject_reason`."""
    return entries.filter("reject_reason IS NULL").drop("reject_reason")


def get_rejected_entries(entries: DataFrame, fetch_id_column: str) -> DataFrame:
    """Return the fetch ID, row number and `reject_reason` of each rejected entry."""
    rejected_df = entries.filter("reject_reason IS NOT NULL")
    return rejected_df.selectExpr(
        f"{fetch_id_column} AS fetch_id", "row_no", "reject_reason"
    )
