"""Test that the processing stage skips refitting when the training data is unchanged. All data is synthetic."""

from dataclasses import replace

import pytest

from floorcast.columns import FEATURES, LABELS
from floorcast.modeling.budget import Budget
from floorcast.modeling.splits import Split, chronological_split
from floorcast.operators.execution import materialize
from floorcast.plans import process
from floorcast.plans.recovery import InjectedFailure
from floorcast.storage import catalog
from tests.support import rows

BUDGET = Budget(folds=1, shuffles=1, probe_trees=1)
COMPLETED_AUCTION_COUNT = 60


def make_split(spark, open_auctions: int, **overrides: str) -> Split:
    column_exprs = {
        "code": "lpad(id, 4, '0')",
        "status": f"if(id < {COMPLETED_AUCTION_COUNT}, 'all_complete', 'crawling')",
        FEATURES[-1]: "exp(id % 7)",
        **{
            label: f"if(id < {COMPLETED_AUCTION_COUNT}, id % 7, NULL)"
            for label in LABELS
        },
    } | overrides

    def build_column_expr(name: str, data_type: str) -> str:
        default_expr = (
            "date '2024-01-01' + int(id)"
            if data_type == "date"
            else f"hash(id, '{name}') % 5"
        )
        return f"CAST({column_exprs.get(name, default_expr)} AS {data_type}) AS {name}"

    select_exprs = [
        build_column_expr(*column) for column in catalog.FEATURE_TABLE.columns.items()
    ]
    auctions_df = spark.range(COMPLETED_AUCTION_COUNT + open_auctions, numPartitions=1)
    return chronological_split(materialize(auctions_df.selectExpr(*select_exprs)))


def test_feature_selection_reruns_only_when_training_data_or_budget_changes(
    spark, warehouse, monkeypatch
):
    def fail_on_refit(split: Split) -> None:
        raise InjectedFailure

    examples_table = catalog.get_examples_table(LABELS[0], "test")
    fitted_tables = (catalog.POWER_FITS, catalog.SELECTED_FEATURES, examples_table)
    process.store_training_sets(make_split(spark, 2), warehouse, BUDGET)
    before = warehouse.snapshot()
    monkeypatch.setattr(process, "Preparation", fail_on_refit)

    next_day_split = make_split(spark, 3)
    process.store_training_sets(
        next_day_split, warehouse.reopened(), replace(BUDGET, trials=7)
    )
    assert all(
        rows(warehouse.read(table)) == rows(before.read(table)) != []
        for table in fitted_tables
    )
    *existing_rows, _ = rows(warehouse.read(catalog.PREDICT_TABLE))
    assert len(existing_rows) == 2 and existing_rows == rows(
        before.read(catalog.PREDICT_TABLE)
    )

    with pytest.raises(InjectedFailure):
        process.store_training_sets(
            next_day_split, warehouse, replace(BUDGET, shuffles=2)
        )
    restated_split = make_split(
        spark, 3, **{FEATURES[-1]: "if(id = 5, NULL, exp(id % 7))"}
    )
    with pytest.raises(InjectedFailure):
        process.store_training_sets(restated_split, warehouse, BUDGET)
