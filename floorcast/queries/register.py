"""Queries over the auction register and the collection job that maintains it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from floorcast.columns import (
    ALL_COMPLETE,
    CHRONOLOGICAL_ORDER,
    AUCTION_KEY,
    LABELS,
    NOTICE_TYPES,
)
from floorcast.features.groups import PER_AUCTION_TABLES
from floorcast.features.register import (
    IS_OPEN,
    advance_statuses,
    get_auction_terms,
    get_due_tasks,
)
from floorcast.features.table import assemble
from floorcast.functions.dates import period_label
from floorcast.functions.sql import literal, alias_exprs
from floorcast.operators.execution import new_scratch_path
from floorcast.operators.frames import union_all, with_expressions
from floorcast.operators.keyed import anti_join
from floorcast.operators.ordering import add_row_numbers
from floorcast.plans import collect
from floorcast.plans import register as upkeep
from floorcast.plans.ingest import split_into_batches, store_clean_register
from floorcast.plans.recovery import simulate_collection_recovery, count_stored_rows
from floorcast.queries.inputs import RUN_DATE
from floorcast.reports.auctions import UNDERWRITER_RESULTS_SQL, get_open_auctions
from floorcast.reports.collection import summarize_collection_state
from floorcast.reports.monitoring import find_restated_completed_auctions
from floorcast.sources import auction_feed
from floorcast.sources.landing import AUCTION_PAYLOADS, AUCTION_POLLS, BID_INFO, Landing
from floorcast.storage.catalog import CLEAN_REGISTER, REGISTER, get_ledger_table
from floorcast.storage.warehouse import Warehouse

RUN_DATES = (date(2025, 11, 14), date(2025, 11, 25), date(2025, 12, 5), RUN_DATE)


def ipo_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest notice for each IPO auction that has not been cancelled."""
    payloads = Landing(spark, data_dir).read(AUCTION_PAYLOADS)
    return auction_feed.ipo_notices(payloads).selectExpr(*NOTICE_TYPES)


def new_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPO auctions in the feed that are not yet in the register."""
    register = Landing(spark, data_dir).read(BID_INFO)
    return anti_join(ipo_notices(spark, data_dir), register, AUCTION_KEY).selectExpr(
        *AUCTION_KEY,
        "security_name",
        "issue_type",
        "result_date",
        "listing_date",
        "floor_price",
    )


def frozen_register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed auctions whose prices or listing date were later restated in the feed."""
    terms = get_auction_terms(Landing(spark, data_dir).read(BID_INFO))
    return find_restated_completed_auctions(terms, ipo_notices(spark, data_dir))


def open_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open auctions with their floor price and dates."""
    return get_open_auctions(Landing(spark, data_dir).read(BID_INFO))


def due_auctions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the auctions due for features or labels on `run_date`, with their as-of dates."""
    return get_due_tasks(Landing(spark, data_dir).read(BID_INFO), run_date)


def dedupe_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the register to the first row per auction, numbered chronologically."""
    detail_columns = ("copies", "status", "floor_price", "listing_date")
    terms = get_auction_terms(Landing(spark, data_dir).read(BID_INFO))
    numbered = add_row_numbers(
        terms.selectExpr(*AUCTION_KEY, "row_id", *detail_columns), CHRONOLOGICAL_ORDER
    ).frame
    return numbered.selectExpr(*AUCTION_KEY, "row_id", "pos", *detail_columns)


def write_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the register's null markers, write it partitioned by bid month and read it back."""
    warehouse = Warehouse.scratch(spark)
    store_clean_register(Landing(spark, data_dir).read(BID_INFO), warehouse)
    return with_expressions(
        warehouse.read(CLEAN_REGISTER), bid_month=period_label("bid_start", "month")
    )


def refresh_register(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Replace open auctions with the feed's latest notices and return the stored register."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        upkeep.refresh_register(Landing(spark, data_dir), transaction, run_date)
    return warehouse.read(REGISTER).drop("row_id", "payload_id")


def refresh_register_by_file(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, days: int = 3
) -> DataFrame:
    """Return the open auctions and ingested payload count after each daily batch of feed files."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    staging = Landing(spark, new_scratch_path(spark, "inbox"))
    warehouse.replace({REGISTER: landing.read(BID_INFO)})
    batches = split_into_batches(landing.read(AUCTION_PAYLOADS), "payload_id", days)
    states = []
    output_columns = (
        *AUCTION_KEY,
        "listing_date",
        "floor_price",
        "avg_win_price",
        "payload_id",
    )
    for batch_number, payloads in enumerate(batches, start=1):
        day = run_date - timedelta(days - batch_number)
        payloads.write.parquet(f"{staging.path(AUCTION_PAYLOADS)}/{day}")
        with warehouse.transaction() as transaction:
            upkeep.refresh_register(staging, transaction, day)
        ledger_entries = warehouse.read(get_ledger_table(AUCTION_PAYLOADS)).filter(
            f"taken_on = {literal(day)}"
        )
        (payload_count,) = ledger_entries.selectExpr(
            "coalesce(sum(fetch_count), 0)"
        ).first()
        metadata_exprs = alias_exprs(
            run_date=literal(day), payloads_read=f"{payload_count}L"
        )
        states.append(
            warehouse.read(REGISTER)
            .filter(IS_OPEN)
            .selectExpr(*metadata_exprs, *output_columns)
        )
    return union_all(states)


def advance_status(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each register row's status before and after storing the two daily status updates."""
    register = Landing(spark, data_dir).read(BID_INFO)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace({REGISTER: advance_statuses(register, run_date)})
    before = register.selectExpr("row_id", *AUCTION_KEY, "status AS old_status")
    return before.join(warehouse.read(REGISTER).select("row_id", "status"), "row_id")


def query_stored_tables(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    status: str = ALL_COMPLETE,
) -> DataFrame:
    """Aggregate auctions and mean winning markup by underwriter and year with parameterised SQL."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace({REGISTER: Landing(spark, data_dir).read(BID_INFO)})
    return warehouse.snapshot().sql(
        UNDERWRITER_RESULTS_SQL, status=status, run_date=run_date
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the collection job and return the auctions it added, with a sample value per table."""
    warehouse = Warehouse.scratch(spark)
    collect.CollectionJob(Landing(spark, data_dir), warehouse, run_date).run()
    snapshot = warehouse.snapshot()
    feed_auctions = snapshot.read(REGISTER).filter("payload_id IS NOT NULL")
    return assemble(feed_auctions, map(snapshot.read, PER_AUCTION_TABLES)).selectExpr(
        *AUCTION_KEY,
        "status",
        "last_price",
        "eps",
        "rev_latest",
        "foreign_net",
        *LABELS,
    )


def multi_day_refresh(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Collect the feed and polls into one warehouse on each date; return its state per run."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        transaction.create(REGISTER)
    states = []
    feeds = (AUCTION_PAYLOADS, AUCTION_POLLS)
    for day in run_dates:
        before = warehouse.snapshot()
        collect.CollectionJob(landing.at_end_of(day), warehouse, day, feeds=feeds).run()
        state = summarize_collection_state(before, warehouse.snapshot())
        states.append(state.selectExpr(f"{literal(day)} AS run_date", "*"))
    return union_all(states)


def resume_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each table's row count after the collection job is aborted and restarted twice."""
    warehouse = Warehouse.scratch(spark)
    simulate_collection_recovery(
        collect.CollectionJob(Landing(spark, data_dir), warehouse, run_date)
    )
    return count_stored_rows(warehouse.snapshot())
