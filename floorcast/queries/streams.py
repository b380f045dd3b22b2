"""Queries that run each stream to completion over a replay of the landing tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from floorcast.columns import AUCTION_KEY, LABELS
from floorcast.features.groups import FEATURE_GROUPS
from floorcast.features.register import IS_OPEN
from floorcast.operators.execution import materialize
from floorcast.queries.inputs import (
    RUN_DATE,
    load_all_auctions,
    load_listed_auctions,
    build_seeded_warehouse,
)
from floorcast.reports.collection import diff_register
from floorcast.sources import landing as landed
from floorcast.sources.landing import Landing
from floorcast.storage import catalog
from floorcast.storage.warehouse import Warehouse
from floorcast.streaming.labels import start_label_stream
from floorcast.streaming.prices import start_price_stream
from floorcast.streaming.register import start_auction_feed_stream, start_poll_stream
from floorcast.streaming.replay import replay
from floorcast.streaming.revenue import start_revenue_stream
from floorcast.streaming.throttling import start_page_failure_stream


def stream_register_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream all feed payloads and return the stored register's open auctions."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    register = landing.read(landed.BID_INFO)
    replay(
        landing,
        [landed.AUCTION_PAYLOADS],
        lambda source: start_auction_feed_stream(source, register, warehouse, run_date),
    )
    term_columns = ("security_name", "issue_type", "result_date", "listing_date")
    price_columns = ("floor_price", "min_win_price", "avg_win_price")
    open_auctions = warehouse.read(catalog.REGISTER).filter(IS_OPEN)
    return open_auctions.selectExpr(
        *AUCTION_KEY, *term_columns, *price_columns, "payload_id"
    )


def stream_live_register(
    spark: SparkSession, data_dir: str, stored_on: date = RUN_DATE - timedelta(10)
) -> DataFrame:
    """Stream all polls into a seeded warehouse and report whether each auction changed."""
    landing = Landing(spark, data_dir)
    warehouse = build_seeded_warehouse(landing, stored_on, FEATURE_GROUPS)
    before = warehouse.snapshot()
    replay(
        landing,
        [landed.AUCTION_POLLS],
        lambda source: start_poll_stream(source, warehouse),
    )
    return diff_register(before, warehouse.snapshot())


def stream_price_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream all price payloads and return each auction's stored price features."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    auctions = materialize(load_all_auctions(landing, run_date))
    replay(
        landing,
        [landed.PRICE_PAYLOADS],
        lambda source: start_price_stream(source, auctions, warehouse),
    )
    return warehouse.read(catalog.PRICES).drop("computed_on", "asof_date")


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all revenue pages and return each month's stored revenue and restatement count."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        landing,
        [landed.REVENUE_PAGES],
        lambda source: start_revenue_stream(source, warehouse),
    )
    return warehouse.read(catalog.TRACKED_REVENUE).drop("revenue_year_ago")


def stream_auction_labels(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream all price bars and return stored labels for auctions with a first trading session."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    listed_auctions = load_listed_auctions(landing, run_date)
    replay(
        landing,
        [landed.LISTED_BARS],
        lambda source: start_label_stream(source, listed_auctions, warehouse),
    )
    return warehouse.read(catalog.OUTCOMES).selectExpr(
        *AUCTION_KEY, "listing_date", "trade_date", "bar_id", "close_price", *LABELS
    )


def stream_throttle_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pages and return the daily rate of throttled and missing pages per source."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        landing,
        landed.PAGE_TABLES,
        lambda source: start_page_failure_stream(source, warehouse),
    )
    return warehouse.read(catalog.PAGE_FAILURES)
