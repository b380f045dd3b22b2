"""Table definition: schema, key and partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from floorcast.functions.sql import literal, alias_exprs


@dataclass(frozen=True, eq=False)
class Table:
    name: str
    columns: Mapping[str, str]
    """Column names and Spark SQL types, in storage order."""
    key: tuple[str, ...] = ()
    """Columns that identify a row, or the group of rows an upsert replaces. Also the file sort key."""
    required: tuple[str, ...] = ()
    dated_by: str | None = None
    """The date column used to partition the table by month or year, or None if unpartitioned.

    Each period is further split into buckets by a hash of the first key column.
    """
    partition_unit: str | None = None
    """Partition granularity, 'month' or 'year'. If None, the warehouse default applies."""

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def key_schema(self) -> str:
        return ", ".join(f"{name} {self.columns[name]}" for name in self.key)

    def columns_of_type(self, data_type: str) -> list[str]:
        return [
            name
            for name, column_type in self.columns.items()
            if column_type == data_type
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast columns to the schema, drop extra ones and add missing ones as null.

        A null in a required column fails the job that evaluates the result.
        """
        input_columns = set(df.columns)
        column_exprs = {
            name: f"CAST({name if name in input_columns else 'NULL'} AS {data_type})"
            for name, data_type in self.columns.items()
        }
        for name in self.required:
            error_message = literal(f"{self.name}.{name} must not be null")
            column_exprs[name] = (
                f"coalesce({column_exprs[name]}, raise_error({error_message}))"
            )
        return df.selectExpr(*alias_exprs(**column_exprs))


def typed(data_type: str, *names: str) -> dict[str, str]:
    """Map each column name to the same data type."""
    return dict.fromkeys(names, data_type)
