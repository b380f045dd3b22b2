"""Tests for the physical plan properties that scalability depends on."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from floorcast.features.groups import FEATURE_GROUPS, prune_landing
from floorcast.operators import execution
from floorcast.queries.directory import QUERIES
from floorcast.queries.inputs import RUN_DATE, load_all_auctions, load_all_outcomes
from floorcast.reports.monitoring import count_fetches_by_verdict
from floorcast.sources import landing as landed
from floorcast.sources.auction_feed import ipo_notices
from floorcast.sources.fetches import classify_fetches
from floorcast.sources.filing_pages import filings
from floorcast.sources.landing import Landing
from floorcast.sources.price_payloads import price_bars
from floorcast.sources.revenue_pages import monthly_revenue
from floorcast.sources.statement_pages import statement_lines
from floorcast.storage.catalog import MARKET

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython"
)


@pytest.fixture(scope="module")
def landing(spark, made_up_market):
    """Return a landing zone with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return Landing(session, made_up_market)


@pytest.fixture
def plan_of(capsys, monkeypatch) -> Callable[..., str]:
    """Return a helper that captures a DataFrame's query plan.

    Size thresholds are patched so that plans are built as if every table had a file split per core.
    """
    monkeypatch.setattr(execution, "_PARSING_TASK_BYTES", 1)
    monkeypatch.setattr(execution, "_SMALLEST_SPLIT_BYTES", 1)

    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("table", FEATURE_GROUPS, ids=lambda table: table.name)
def test_features_use_equi_joins_and_broadcast_only_the_calendar(
    landing, plan_of, table
):
    plan = plan_of(FEATURE_GROUPS[table](landing, load_all_auctions(landing, RUN_DATE)))
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)
    assert plan.count("BroadcastExchange") == (1 if table is MARKET else 0)


@pytest.mark.parametrize("name", ["feature_table", "refetch_worklist"])
def test_queries_avoid_single_partition_bottlenecks(landing, plan_of, name):
    assert not UNSCALABLE_PLAN_PATTERN.search(
        plan_of(QUERIES[name](landing.spark, landing.folder))
    )


@pytest.mark.parametrize(
    ("parse", "table", "costly_step"),
    [
        (price_bars, landed.PRICE_PAYLOADS, "regexp_replace(body"),
        (ipo_notices, landed.AUCTION_PAYLOADS, "regexp_replace(body"),
        (filings, landed.FILING_PAGES, "<tr"),
        (statement_lines, landed.STATEMENT_PAGES, "<tr"),
        (monthly_revenue, landed.REVENUE_PAGES, "<tr"),
    ],
)
def test_fetches_are_parsed_once_and_reduced_map_side(
    landing, plan_of, parse, table, costly_step
):
    plan = plan_of(parse(landing.read(table)))
    assert (
        plan.count(costly_step)
        == plan.count("Exchange")
        == plan.count("partial_max_by")
        == 1
    )


def test_no_raw_content_is_sorted_or_shuffled(landing, plan_of):
    auctions_df = load_all_auctions(landing, RUN_DATE)
    dfs = [compute(landing, auctions_df) for compute in FEATURE_GROUPS.values()] + [
        ipo_notices(landing.read(landed.AUCTION_PAYLOADS)),
        filings(landing.read(landed.FILING_PAGES)),
        count_fetches_by_verdict(classify_fetches(landing)),
    ]
    for df in dfs:
        plan = plan_of(df, "formatted")
        shuffle_and_sort_inputs = re.findall(
            r"^\(\d+\) (?:Exchange|Sort)\w*\nInput (.*)", plan, re.MULTILINE
        )
        assert shuffle_and_sort_inputs and not re.search(
            "html#|body#|json#|markup#", " ".join(shuffle_and_sort_inputs)
        )


def test_daily_run_pushes_date_filters_down_to_scan(landing, plan_of):
    recent_auctions_df = load_all_auctions(landing, RUN_DATE).filter(
        "bid_start >= '2025-12-11'"
    )
    pages_df = prune_landing(landing, recent_auctions_df).read(landed.REVENUE_PAGES)
    assert "GreaterThanOrEqual(revenue_month,2025-07-01)" in plan_of(pages_df)
    assert "GreaterThanOrEqual(trade_date," in plan_of(
        load_all_outcomes(landing, RUN_DATE)
    )


@pytest.mark.parametrize("name", ["table_freshness", "approx_source_coverage"])
def test_monitoring_reads_no_page_content(landing, plan_of, name):
    assert not re.search(
        "html|body", plan_of(QUERIES[name](landing.spark, landing.folder))
    )
