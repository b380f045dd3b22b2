"""Input loaders and setup helpers shared by multiple queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from floorcast.features.groups import build_frames_from_landing, compute_group_rows
from floorcast.features.labels import compute_auction_outcomes, filter_listed_auctions
from floorcast.features.register import (
    add_asof_date,
    get_auction_keys,
    get_auction_terms,
)
from floorcast.features.table import assemble, cap_growth
from floorcast.modeling.splits import Split
from floorcast.operators.execution import materialize, run_concurrently
from floorcast.plans.process import split_feature_table
from floorcast.sources.landing import BID_INFO, LISTED_BARS, Landing
from floorcast.storage.catalog import MARKET, OUTCOMES, REGISTER
from floorcast.storage.table import Table
from floorcast.storage.warehouse import Warehouse

RUN_DATE = date(2025, 12, 15)
"""Default run date. Queries never read the system clock, so their results are reproducible."""

UPDATE_BUCKETS = 4
"""Number of key buckets for scratch warehouses whose tables are updated after the initial load."""


def load_all_auctions(landing: Landing, run_date: date) -> DataFrame:
    """Load every registered auction with its `asof_date`."""
    return add_asof_date(get_auction_keys(landing.read(BID_INFO)), run_date)


def load_listed_auctions(landing: Landing, run_date: date) -> DataFrame:
    """Load the terms of every auction that has listed by the run date."""
    return materialize(
        filter_listed_auctions(get_auction_terms(landing.read(BID_INFO)), run_date)
    )


def load_all_outcomes(landing: Landing, run_date: date) -> DataFrame:
    return compute_auction_outcomes(
        load_listed_auctions(landing, run_date), landing.read(LISTED_BARS)
    )


def load_usable_auctions(
    landing: Landing, run_date: date, *extra_groups: Table
) -> DataFrame:
    """Load the feature table's rows with only terms, market features, labels and `extra_groups`."""
    frames = build_frames_from_landing(
        landing, run_date, (*extra_groups, MARKET, OUTCOMES)
    )
    return assemble(
        frames.spine(), (cap_growth(frames.groups[table]) for table in extra_groups)
    )


def build_full_table(landing: Landing, run_date: date) -> DataFrame:
    frames = build_frames_from_landing(landing, run_date)
    return frames.widened(frames.spine())


def build_full_split(landing: Landing, run_date: date) -> Split:
    return split_feature_table(build_frames_from_landing(landing, run_date))


def upsert_and_read(table: Table, df: DataFrame) -> DataFrame:
    """Upsert rows into a scratch warehouse and read the table back."""
    warehouse = Warehouse.scratch(df.sparkSession)
    with warehouse.transaction() as transaction:
        transaction.upsert(table, df)
    return warehouse.read(table)


def build_seeded_warehouse(
    landing: Landing, run_date: date, tables: Iterable[Table]
) -> Warehouse:
    """Create a scratch warehouse with the landed register and `tables` filled for all auctions."""
    warehouse = Warehouse.scratch(landing.spark, UPDATE_BUCKETS)
    register_df = landing.read(BID_INFO)
    terms_df = materialize(get_auction_terms(register_df))
    with warehouse.transaction() as transaction:

        def write_table(table: Table) -> None:
            transaction.replace(
                table, compute_group_rows(landing, terms_df, run_date, table)
            )

        write_tasks = (partial(write_table, table) for table in tables)
        run_concurrently(
            landing.spark,
            partial(transaction.replace, REGISTER, register_df),
            *write_tasks,
        )
    return warehouse
