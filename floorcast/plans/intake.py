"""Incremental, file-based ingestion of landing tables: each run reads only unprocessed data.

A ledger records the files each run read. Files are identified by path, size and modification time,
never by the IDs or dates they contain, so late-arriving fetches are ingested like any others.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns, literal, is_in
from floorcast.operators.frames import union_all, with_expressions
from floorcast.sources.landing import FILE_COLUMNS, Landing
from floorcast.storage.catalog import get_ledger_table
from floorcast.storage.table import Table
from floorcast.storage.warehouse import Snapshot, Transaction


@dataclass(frozen=True)
class PendingFetches:
    """The `fetches` awaiting ingestion, and the `files` to record in the ledger afterwards."""

    source: Table
    fetches: DataFrame
    files: DataFrame

    def record(self, transaction: Transaction, run_date: date) -> None:
        """Mark the files as read. Call this in the same transaction that writes their output."""
        ledger = get_ledger_table(self.source)
        entries = with_expressions(self.files, taken_on=literal(run_date))
        transaction.replace(
            ledger, union_all([transaction.read_or_empty(ledger), entries])
        )


def _find_unread_files(
    landing: Landing, listing: DataFrame, ledger: DataFrame
) -> dict[date, list[str]]:
    """Return the files with unread fetches, grouped by the date to resume reading from.

    Collecting the paths is safe: they are a subset of the file listing that Spark already holds
    on the driver for any scan.
    """
    aggregates = alias_agg_columns(
        finished="bool_or(resume_on IS NULL)", resume_on="max(resume_on)"
    )
    progress = ledger.groupBy(*FILE_COLUMNS).agg(*aggregates)
    unread_files = listing.join(progress, list(FILE_COLUMNS), "left").filter(
        "finished IS NOT TRUE"
    )
    resume_dates = unread_files.selectExpr(
        "file", f"coalesce(resume_on, {literal(date.min)}) AS day"
    )
    files_by_date: dict[date, list[str]] = {}
    for path, resume_date in resume_dates.filter(landing.has_reached("day")).collect():
        files_by_date.setdefault(resume_date, []).append(path)
    return files_by_date


def find_pending_fetches(
    landing: Landing, snapshot: Snapshot, source: Table
) -> PendingFetches | None:
    """Return the fetches not yet ingested as of the snapshot, or None. Only their files are read.

    A rewritten or copied file counts as new, so consumers must tolerate duplicates. If the landing
    zone's cutoff date precedes a file's last fetch, a later run resumes partway through that file.
    """
    # List files before planning the scan, so the ledger never records a file the scan missed.
    listing = landing.files(source)
    fetches = landing.read_by_file(source)
    if snapshot.has(get_ledger_table(source)):
        unread_files = _find_unread_files(
            landing, listing, snapshot.read(get_ledger_table(source))
        )
        if not unread_files:
            return None
        file_filter = is_in(
            "file", (path for paths in unread_files.values() for path in paths)
        )
        resume_filter = " OR ".join(
            f"{is_in('file', paths)} AND date(fetched_at) >= {literal(resume_date)}"
            for resume_date, paths in unread_files.items()
        )
        listing = listing.filter(file_filter)
        fetches = fetches.filter(file_filter).filter(resume_filter)
    cutoff_filter = landing.has_reached("fetched_at")
    aggregates = alias_agg_columns(
        fetch_count=f"count(fetched_at) FILTER (WHERE {cutoff_filter})",
        resume_on=f"min(date(fetched_at)) FILTER (WHERE NOT {cutoff_filter})",
    )
    fetch_times = union_all([listing, fetches.select(*FILE_COLUMNS, "fetched_at")])
    file_stats = fetch_times.groupBy(*FILE_COLUMNS).agg(*aggregates)
    return PendingFetches(
        source, fetches.filter(cutoff_filter).drop(*FILE_COLUMNS), file_stats
    )
