"""Compare the multi-day refresh on the supplied tables with the single-day SQL run for each day."""

from collections.abc import Iterator
from pathlib import Path

import duckdb

from floorcast.queries.definitions import render_sql
from floorcast.queries.register import RUN_DATES, multi_day_refresh
from floorcast.sources.landing import ALL_TABLES, AUCTION_PAYLOADS, BID_INFO
from tests.support import assert_same_rows, rows

STATE_COLUMNS_SQL = """code, bid_start, status, floor_price, least(bid_start, $day),
    if(status = 'all_complete', 5, 4), last_price, eps, rev_latest, foreign_net,
    if(status = 'all_complete', COLUMNS('_markup$|^profit_rate$'), NULL)"""


def compute_full_refresh_rows(data_dir: Path, run_date) -> list[tuple]:
    """Return the rows a run writes to an empty register, using data fetched through `run_date`."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            source_sql = f"FROM '{data_dir}/{table.name}.parquet'"
            if table is AUCTION_PAYLOADS:
                source_sql += f""" UNION ALL SELECT * REPLACE (payload_id + 1e12::BIGINT AS payload_id)
                               FROM '{data_dir}/auction_polls.parquet'"""
            cutoff_filter = (
                f"fetched_at::DATE <= '{run_date}'"
                if "fetched_at" in table.columns
                else "true"
            )
            view_sql = (
                f"FROM ({source_sql}) WHERE {cutoff_filter} AND {table is not BID_INFO}"
            )
            connection.sql(f"CREATE VIEW {table.name} AS {view_sql}")
        daily_sql = render_sql("collected_auctions", run_date.isoformat())
        return connection.execute(
            f"SELECT {STATE_COLUMNS_SQL} FROM ({daily_sql})", {"day": run_date}
        ).fetchall()


def compute_expected_states(data_dir: Path) -> Iterator[tuple]:
    state = {}
    for run_date in RUN_DATES:
        completed = {key: row for key, row in state.items() if row[2] == "all_complete"}
        next_state = {
            row[:2]: row for row in compute_full_refresh_rows(data_dir, run_date)
        } | completed
        for key in state.keys() - next_state.keys():
            yield run_date, *key, "withdrawn", None, None, 0, *[None] * 7
        yield from ((run_date, *row) for row in next_state.values())
        state = next_state


def test_daily_register_state_matches_sql_reference(spark, data_root):
    expected = list(compute_expected_states(data_root / "sf0.01"))
    assert len({row[3] for row in expected}) == 4
    assert_same_rows(
        rows(multi_day_refresh(spark, str(data_root / "sf0.01"))), expected
    )
