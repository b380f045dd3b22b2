"""Lookups and chart data from the feature table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floorcast.queries.inputs import RUN_DATE, build_full_table, load_usable_auctions
from floorcast.reports import exploration
from floorcast.reports.auctions import get_latest_fundamentals, build_overview
from floorcast.sources.landing import BID_INFO, Landing
from floorcast.storage.catalog import FINANCIALS


def dashboard_summary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the modeling sample's size and date range, and the register's last update time."""
    landing = Landing(spark, data_dir)
    return build_overview(
        landing.read(BID_INFO), load_usable_auctions(landing, run_date)
    )


def fundamentals_lookup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each registered security's key fundamentals as of its latest auction."""
    landing = Landing(spark, data_dir)
    features_df = load_usable_auctions(landing, run_date, FINANCIALS)
    return get_latest_fundamentals(landing.read(BID_INFO), features_df)


def feature_view(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all feature and label values by date, with display names and no identifiers."""
    return exploration.get_anonymized_values(
        build_full_table(Landing(spark, data_dir), run_date)
    )


def pair_regression(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit a trend line for each feature-label pair, with its correlation and significance."""
    return exploration.fit_trend_lines(
        build_full_table(Landing(spark, data_dir), run_date)
    )


def bubble_points(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return bubble chart data for floor price against bid limit, sized by revenue growth."""
    features_df = load_usable_auctions(Landing(spark, data_dir), run_date, FINANCIALS)
    return exploration.bubbles(
        features_df, x="floor_price", y="max_bid_lots", size="revenue_growth"
    )


def calendar_resample(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the mean, sum and median of each feature and label by year, quarter and month."""
    return exploration.resample(build_full_table(Landing(spark, data_dir), run_date))
