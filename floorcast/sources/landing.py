"""Landing zone tables, their schemas and their readers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from floorcast.columns import NOTICE_TYPES
from floorcast.functions.numbers import nan_to_null
from floorcast.functions.sql import literal, alias_exprs
from floorcast.operators.frames import with_expressions
from floorcast.operators.keyed import Transform
from floorcast.storage import catalog
from floorcast.storage.table import Table, typed


def _define_fetch_table(name: str, fetch_id: str, **columns: str) -> Table:
    return Table(
        name,
        {fetch_id: "bigint", "fetched_at": "timestamp_ntz", **columns},
        (fetch_id,),
    )


BID_INFO = Table(
    "bid_info",
    {
        "row_id": "bigint",
        **NOTICE_TYPES,
        "update_time": "timestamp_ntz",
        "status": "string",
    },
    key=("row_id",),
)
AUCTION_PAYLOADS = _define_fetch_table(
    "auction_payloads", "payload_id", feed_year="int", body="string"
)
AUCTION_POLLS = _define_fetch_table(
    "auction_polls", "payload_id", feed_year="int", body="string"
)
"""Daily polls of in-progress auctions; an optional second feed with its own ID sequence."""
PRICE_PAYLOADS = _define_fetch_table(
    "price_payloads", "payload_id", code="string", price_month="date", body="string"
)
FILING_PAGES = _define_fetch_table(
    "filing_pages", "page_id", code="string", index_year="int", html="string"
)
STATEMENT_PAGES = _define_fetch_table(
    "statement_pages",
    "page_id",
    code="string",
    **typed("int", "fiscal_year", "fiscal_quarter"),
    **typed("string", "report_kind", "html"),
)
REVENUE_PAGES = _define_fetch_table(
    "revenue_pages", "page_id", code="string", revenue_month="date", html="string"
)
LISTED_BARS = Table("listed_bars", catalog.CURRENT_LISTED_BARS.columns, key=("bar_id",))
INSTITUTIONAL_TOTALS = Table(
    "institutional_totals",
    {"trade_date": "date", "category": "string", **typed("bigint", "buy", "sell")},
)
MARGIN_TOTALS = Table(
    "margin_totals",
    {
        "trade_date": "date",
        "category": "string",
        **typed("bigint", "today_balance", "yesterday_balance"),
    },
)
INDEX_BARS = Table(
    "index_bars",
    {
        "ticker": "string",
        "trade_date": "date",
        **typed("double", "close_price", "adj_close"),
        "volume": "bigint",
    },
)
TRAINING_RUNS = catalog.TRAINING_LOG

PAGE_TABLES = (FILING_PAGES, STATEMENT_PAGES, REVENUE_PAGES)
RAW_TABLES = (AUCTION_PAYLOADS, PRICE_PAYLOADS, *PAGE_TABLES)
PER_SECURITY_TABLES = (PRICE_PAYLOADS, *PAGE_TABLES, LISTED_BARS)
DAILY_TABLES = (LISTED_BARS, INSTITUTIONAL_TOTALS, MARGIN_TOTALS, INDEX_BARS)
ALL_TABLES = (BID_INFO, *RAW_TABLES, *DAILY_TABLES, TRAINING_RUNS)

FILE_COLUMNS = {
    "file": "_metadata.file_path",
    "file_bytes": "_metadata.file_size",
    "changed_micros": "unix_micros(_metadata.file_modification_time)",
}
"""Metadata columns that identify a landed file and the version of its content."""


def get_fetch_order(table: Table) -> tuple[str, ...]:
    """Return the sort columns that order a table's fetches from oldest to latest."""
    return ("fetched_at", *table.key)


@dataclass(frozen=True)
class Landing:
    """A read-only directory that stores each landed table as a `<name>.parquet` file or directory.

    NaN is converted to null on read, so downstream code handles only one kind of missing value.
    """

    spark: SparkSession
    folder: str
    filters: tuple[tuple[Table, Transform], ...] = ()
    """Per-table filters that `read` applies to skip rows irrelevant to the current job."""
    last_day: date | None = None
    """Optional inclusive cutoff date; rows fetched after it are treated as not yet landed."""

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def filtered(self, filters: Mapping[Table, Transform]) -> Landing:
        """Return a copy of this landing zone with additional filters."""
        return replace(self, filters=(*self.filters, *filters.items()))

    def at_end_of(self, cutoff_date: date) -> Landing:
        """Return a copy as of the end of `cutoff_date`. Tables without `fetched_at` are unaffected."""
        return replace(self, last_day=cutoff_date)

    def has_reached(self, time_expr: str) -> str:
        """Build a SQL predicate that checks a date or timestamp is on or before `last_day`."""
        if not self.last_day:
            return "true"
        return f"({time_expr} < CAST({literal(self.last_day + timedelta(1))} AS timestamp_ntz))"

    def files(self, table: Table) -> DataFrame:
        """List a table's files with their `FILE_COLUMNS`, without opening them."""
        files_df = self.spark.read.load(
            self.path(table), "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(*alias_exprs(**FILE_COLUMNS))

    def read_by_file(self, table: Table) -> DataFrame:
        """Read all rows with `FILE_COLUMNS`, ignoring `last_day`. Filtering on `file` prunes files."""
        return _replace_nan_with_null(
            self._scan(table).selectExpr("*", *alias_exprs(**FILE_COLUMNS)), table
        )

    def read(self, table: Table) -> DataFrame:
        df = self._scan(table)
        if self.last_day and "fetched_at" in table.columns:
            df = df.filter(self.has_reached("fetched_at"))
        for target_table, filter_fn in self.filters:
            if target_table is table:
                df = filter_fn(df)
        return _replace_nan_with_null(df, table)

    def stream(self, table: Table, max_files_per_batch: int = 1000) -> DataFrame:
        """Stream the files that arrive anywhere under a table's directory."""
        reader = self.spark.readStream.schema(table.schema).options(
            maxFilesPerTrigger=max_files_per_batch,
            recursiveFileLookup=True,
            # By default, Spark skips files more than a week older than the latest one it has seen.
            maxFileAge="36500d",
        )
        return _replace_nan_with_null(reader.parquet(self.path(table)), table)

    def _scan(self, table: Table) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        return reader.parquet(self.path(table), recursiveFileLookup=True)


def _replace_nan_with_null(df: DataFrame, table: Table) -> DataFrame:
    double_exprs = {name: nan_to_null(name) for name in table.columns_of_type("double")}
    return with_expressions(df, **double_exprs) if double_exprs else df
