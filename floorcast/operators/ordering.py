"""Operators that use a global sort order without moving all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from floorcast.functions.sql import array_of
from floorcast.operators.execution import materialize
from floorcast.operators.frames import with_expressions

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    frame: DataFrame
    total: int


def add_row_numbers(
    df: DataFrame, order: Sequence[str], where: str = "true"
) -> NumberedRows:
    """Add `pos`, a consecutive zero-based row number by `order`; null for rows that fail `where`.

    The `order` columns must uniquely identify a row. Rows are range-partitioned on all of them, so
    a skewed leading value is split across partitions. Only one count per partition is collected
    to the driver.
    """
    sort_key = ["_skipped", *order]
    flagged_df = with_expressions(df, _skipped=f"({where}) IS NOT TRUE")
    sorted_df = flagged_df.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    indexed_df = materialize(
        with_expressions(sorted_df, _id="monotonically_increasing_id()")
    )

    partition_expr = f"int(shiftright(_id, {_ROW_BITS}))"
    grouped = (
        indexed_df.filter("NOT _skipped")
        .selectExpr(f"{partition_expr} AS part")
        .groupBy("part")
    )
    partition_sizes = dict(grouped.count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset_expr = (
        f"get({array_of(f'{offset}L' for offset in offsets)}, {partition_expr})"
    )
    pos_expr = f"if(_skipped, NULL, {offset_expr} + (_id & {(1 << _ROW_BITS) - 1}))"
    return NumberedRows(
        with_expressions(indexed_df, pos=pos_expr).drop("_skipped", "_id"), offsets[-1]
    )


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    limit: int,
    block_rows: int = 1_000,
) -> DataFrame:
    """Fill nulls with the column's last non-null value, looking back at most `limit` rows.

    The sorted rows are split into fixed-size blocks that are filled independently. Each block is
    prefixed with a copy of the last `limit` rows of the previous block.
    """
    if block_rows < limit:
        raise ValueError(
            "a block must hold at least as many rows as the fill reaches back"
        )
    block_expr = f"(pos DIV {block_rows})"
    blocks_df = with_expressions(
        add_row_numbers(df, order).frame,
        _block=f"explode(sequence({block_expr}, (pos + {limit}) DIV {block_rows}))",
    )
    window = f"(PARTITION BY _block ORDER BY pos ROWS {limit} PRECEDING)"
    filled_df = with_expressions(
        blocks_df,
        **{column: f"last({column}, true) OVER {window}" for column in columns},
    )
    return filled_df.filter(f"_block = {block_expr}").drop("_block", "pos")
