"""Chronological splits and cross-validation folds that prevent leakage from later auctions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from floorcast.columns import CHRONOLOGICAL_ORDER
from floorcast.features.register import IS_COMPLETE
from floorcast.functions.sql import array_of
from floorcast.operators.execution import materialize
from floorcast.operators.frames import with_expressions
from floorcast.operators.ordering import add_row_numbers

TRAIN_SHARE = Fraction(4, 5)
NUM_FOLDS = 5

# Boosting makes thousands of passes, so small datasets use few partitions to limit task overhead.
# The partition count grows with the square root of the row count, until tasks reach the row limit.
_FEWEST_TASK_ROWS = 2_500
_MAX_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Split:
    """A table with `split` ('train', 'test' or 'predict') and, for completed auctions, `pos`."""

    table: DataFrame
    train_rows: int
    test_rows: int

    def rows(self, part: str) -> DataFrame:
        return self.table.filter(f"split = '{part}'")


@dataclass(frozen=True)
class Fold:
    """A fold that trains on the first `train_rows` rows and validates on the next block of rows."""

    number: int
    train_rows: int
    validation_rows: int

    @property
    def trains_on(self) -> str:
        return f"pos < {self.train_rows}"

    @property
    def validates_on(self) -> str:
        return f"pos >= {self.train_rows} AND pos < {self.train_rows + self.validation_rows}"


def chronological_split(
    table: DataFrame, train_fraction: Fraction = TRAIN_SHARE
) -> Split:
    """Split completed auctions by time into 'train' and 'test', and mark the rest as 'predict'."""
    numbered_df, completed_rows = add_row_numbers(
        table, CHRONOLOGICAL_ORDER, where=IS_COMPLETE
    )
    train_rows = math.floor(completed_rows * train_fraction)
    split_expr = f"if(pos IS NULL, 'predict', if(pos < {train_rows}, 'train', 'test'))"
    return Split(
        with_expressions(numbered_df, split=split_expr),
        train_rows,
        completed_rows - train_rows,
    )


def expanding_folds(train_rows: int, latest: int = NUM_FOLDS) -> list[Fold]:
    """Return the last `latest` of `NUM_FOLDS` expanding-window folds with equal validation sizes.

    The result is empty if there are too few rows to give every fold a validation set.
    """
    validation_rows = train_rows // (NUM_FOLDS + 1)
    if not validation_rows:
        return []
    return [
        Fold(
            number, train_rows - (NUM_FOLDS - number) * validation_rows, validation_rows
        )
        for number in range(NUM_FOLDS - latest, NUM_FOLDS)
    ]


def assign_fold_roles(split: Split) -> DataFrame:
    """Return one row per training auction and fold it belongs to, with its `fold_role`."""
    roles_expr = array_of(
        f"CASE WHEN {fold.trains_on} THEN 'train' WHEN {fold.validates_on} THEN 'validate' END"
        for fold in expanding_folds(split.train_rows)
    )
    explode_expr = (
        f"posexplode(CAST({roles_expr} AS array<string>)) AS (fold, fold_role)"
    )
    return (
        split.rows("train")
        .selectExpr("*", explode_expr)
        .filter("fold_role IS NOT NULL")
    )


def choose_partition_count(rows: int) -> int:
    """Return the number of partitions for a dataset that will be scanned repeatedly."""
    return math.ceil(
        max(math.sqrt(rows / _FEWEST_TASK_ROWS), rows / _MAX_ROWS_PER_TASK, 1)
    )


def repartition_and_checkpoint(train: DataFrame, train_rows: int) -> DataFrame:
    """Repartition, sort and checkpoint the training rows for repeated passes.

    Hash partitioning on `pos` distributes every fold across all partitions. Together with the sort
    it also makes row order deterministic, which row sampling in the trees depends on. The layout
    depends only on the row count, so a seed reproduces a model on a cluster of any size.
    """
    return materialize(
        train.repartition(
            choose_partition_count(train_rows), "pos"
        ).sortWithinPartitions("pos")
    )
