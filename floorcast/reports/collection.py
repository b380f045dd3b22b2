"""Change reports that compare warehouse snapshots from before and after a run or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from floorcast.columns import AUCTION_KEY, LABELS
from floorcast.features.register import IS_FROZEN, get_auction_keys, get_auction_terms
from floorcast.functions.sql import alias_agg_columns, alias_exprs
from floorcast.operators.frames import union_all
from floorcast.operators.keyed import first_per_key
from floorcast.storage.catalog import (
    FINANCIALS,
    MARKET,
    OUTCOMES,
    PRICES,
    REGISTER,
    REVENUE,
)
from floorcast.storage.table import Table
from floorcast.storage.warehouse import Snapshot

_SAMPLE_COLUMNS = {
    PRICES: ("last_price",),
    FINANCIALS: ("eps",),
    REVENUE: ("rev_latest",),
    MARKET: ("foreign_net", "asof_date"),
    OUTCOMES: LABELS,
}


def summarize_collection_state(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the post-run status, row count and sample values of each auction in either snapshot.

    Auctions removed by the run are 'withdrawn'. Their rows are still counted, to verify that no
    orphaned rows remain.
    """
    dfs = [
        get_auction_keys(before.read(REGISTER)).selectExpr(
            *AUCTION_KEY, "false AS remains"
        ),
        get_auction_terms(after.read(REGISTER)).selectExpr(
            *AUCTION_KEY, "status", "floor_price", "true AS remains"
        ),
        *(
            after.read(table).selectExpr(*AUCTION_KEY, *columns)
            for table, columns in _SAMPLE_COLUMNS.items()
        ),
    ]
    agg_exprs = {
        "status": "if(max(remains), max(status), 'withdrawn')",
        "floor_price": "max(floor_price)",
        "asof_date": "max(asof_date)",
        "stored_rows": "int(count_if(remains IS NULL))",
    } | {
        name: f"max({name})" for columns in _SAMPLE_COLUMNS.values() for name in columns
    }
    merged = (
        union_all(dfs)
        .groupBy(*AUCTION_KEY)
        .agg(*alias_agg_columns(**agg_exprs, known="count(remains) > 0"))
    )
    return merged.filter("known").drop("known")


def diff_register(before: Snapshot, after: Snapshot) -> DataFrame:
    """Classify each auction's change, with its first register row and sample features in `after`.

    The `outcome` is 'frozen', 'kept', 'withdrawn', 'replaced' or 'added'.
    """
    output_columns = (
        "status",
        "update_time",
        "listing_date",
        "floor_price",
        "avg_win_price",
    )

    def read_auctions(snapshot: Snapshot, **agg_exprs: str) -> DataFrame:
        dated_rows = snapshot.read(REGISTER).filter("bid_start IS NOT NULL")
        origin_expr = "struct(row_id, payload_id, update_time) AS origin"
        return first_per_key(
            dated_rows.selectExpr(*AUCTION_KEY, *output_columns, origin_expr),
            AUCTION_KEY,
            ["origin"],
            **agg_exprs,
        )

    old_auctions = read_auctions(before, frozen=f"bool_or({IS_FROZEN})")
    joined = old_auctions.selectExpr(
        *AUCTION_KEY, "frozen", "origin AS old_origin"
    ).join(read_auctions(after, register_rows="count(*)"), list(AUCTION_KEY), "full")
    feature_by_table = {
        table: _SAMPLE_COLUMNS[table][0]
        for table in (PRICES, FINANCIALS, REVENUE, MARKET)
    }
    for table, name in feature_by_table.items():
        joined = joined.join(
            after.read(table).select(*AUCTION_KEY, name), list(AUCTION_KEY), "left"
        )
    outcome_expr = """CASE WHEN origin IS NULL THEN 'withdrawn'
                      WHEN old_origin IS NULL THEN 'added'
                      WHEN NOT origin <=> old_origin THEN 'replaced'
                      WHEN frozen THEN 'frozen' ELSE 'kept' END"""
    return joined.selectExpr(
        *AUCTION_KEY,
        *alias_exprs(outcome=outcome_expr, register_rows="coalesce(register_rows, 0)"),
        *output_columns,
        *(
            f"if(origin IS NULL, NULL, {name}) AS {name}"
            for name in feature_by_table.values()
        ),
    )


def diff_table_rows(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Return the table's rows in `after` with a `change` of 'added', 'revised' or 'unchanged'.

    Only rewritten partitions are compared.
    """
    old_folders = before.folders(table)
    new_folders = after.folders(table)
    rewritten_partitions = {
        partition
        for partition in new_folders
        if new_folders[partition] != old_folders.get(partition)
    }
    old_rows = before.read(table, rewritten_partitions).selectExpr(
        *table.key, "struct(*) AS earlier"
    )
    new_rows = after.read(table, rewritten_partitions).selectExpr(
        *table.key, "struct(*) AS later"
    )
    change_expr = "if(earlier IS NULL, 'added', if(earlier <=> later, 'unchanged', 'revised')) AS change"
    compared_rows = new_rows.join(old_rows, list(table.key), "left").selectExpr(
        "later.*", change_expr
    )
    unchanged_rows = after.read(table, new_folders.keys() - rewritten_partitions)
    return compared_rows.union(unchanged_rows.selectExpr("*", "'unchanged'"))
