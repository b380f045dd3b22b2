"""Helpers for running vectorised Python in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floorcast.llm.arrays import lengths_to_offsets

Columns = dict[str, np.ndarray | pa.Array | list]

# Word-level arrays built from a slice use tens of times its size in memory.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096


def expose_package(spark: SparkSession) -> None:
    """Add this library to a local session's worker PYTHONPATH so it imports from a source checkout.

    On a cluster, install the library on the executors or pass it with `--py-files`.
    """
    sc = spark.sparkContext
    repo_root = str(Path(__file__).resolve().parents[2])
    python_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.partition("[")[0] == "local" and repo_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, repo_root])
        )


def slice_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, max_size: int, max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose `sizes` sum to about `max_size`. Rows are never split."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < batch.num_rows:
        stop = min(
            int(offsets.searchsorted(offsets[start] + max_size)), start + max_rows
        )
        yield batch.slice(start, stop - start)
        start = stop


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about one megabyte of `text`."""
    for batch in batches:
        yield from slice_by_size(
            batch, pc.binary_length(batch["text"]), SLICE_BYTES, max_rows
        )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns, which are cast to `schema`."""
    expose_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame, key: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run `applyInArrow` with a function returning a dict of columns. Callers must bound group size."""
    expose_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*key).applyInArrow(apply, schema)


def map_groups_streaming(
    df: DataFrame,
    key: list[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but stream each group in batches so that it need not fit in memory."""
    expose_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(group))

    return df.groupBy(*key).applyInArrow(apply, schema)


def with_text_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the columns that `func` derives from `text`, replacing any with the same name."""
    added_schema = StructType.fromDDL(schema)
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in added_schema.names
    ]

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(batches, max_rows=max_rows):
            yield {
                field.name: batch[field.name] for field in passthrough_fields
            } | func(batch["text"])

    return map_batches(
        df, add_columns, StructType([*passthrough_fields, *added_schema])
    )
