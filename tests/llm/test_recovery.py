"""Test that results are unchanged after task failures and the loss of all executor data."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import get_type_hints

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from floorcast.llm import queries
from floorcast.llm.chat import format_conversations
from floorcast.llm.token_store import read_tokens, write_tokens
from tests.llm.corpora import make_corpus_df
from tests.support import assert_same_rows, rows


def simulate_executor_data_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks, leaving only data in shared storage."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def unreliable_executors(spark: SparkSession, log: Path) -> Iterator[None]:
    """Fail each Python task once after its work, and drop executor data after each checkpoint."""
    map_in_arrow = DataFrame.mapInArrow
    apply_in_arrow = GroupedData.applyInArrow
    checkpoint = DataFrame.checkpoint

    def fail_first_attempt() -> None:
        if TaskContext.get().attemptNumber() == 0:
            (log / f"{uuid.uuid4().hex}.died").touch()
            raise OSError("a failure made up for the test")

    def flaky_map_in_arrow(df, func, schema):
        def map_batches(batches):
            yield from func(batches)
            fail_first_attempt()

        return map_in_arrow(df, map_batches, schema)

    def flaky_apply_in_arrow(grouped_data, func, schema):
        def apply_to_table(group):
            result = func(group)
            fail_first_attempt()
            return result

        def apply_to_batches(
            group: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from func(group)
            fail_first_attempt()

        # Spark uses type hints to decide whether to pass a group as a table or a batch iterator.
        is_iterator_udf = get_type_hints(func).get("return") == Iterator[pa.RecordBatch]
        return apply_in_arrow(
            grouped_data,
            apply_to_batches if is_iterator_udf else apply_to_table,
            schema,
        )

    def checkpoint_with_data_loss(df):
        checkpointed_df = checkpoint(df)
        simulate_executor_data_loss(spark)
        return checkpointed_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
        patch.setattr(GroupedData, "applyInArrow", flaky_apply_in_arrow)
        patch.setattr(DataFrame, "checkpoint", checkpoint_with_data_loss)
        yield
    assert any(log.glob("*.died"))


def conversations_in_parts(spark: SparkSession, folder: str) -> DataFrame:
    turns_df = queries.read_table(spark, folder, "conversations")
    path = queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    return format_conversations(turns_df, path, part_turns=2)


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.near_copy_classes,
        queries.token_alignments,
        conversations_in_parts,
    ],
)
def test_multi_pass_jobs_recover_from_failures(spark, data_root, tmp_path, query):
    folder = str(data_root / "sf0.001")
    expected = rows(query(spark, folder))
    with unreliable_executors(spark, tmp_path):
        assert expected and rows(query(spark, folder)) == expected


def test_retried_task_is_not_double_counted_in_covariance(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    expected = rows(queries.whitened_components(spark, folder))
    with unreliable_executors(spark, tmp_path):
        assert_same_rows(rows(queries.whitened_components(spark, folder)), expected)


def test_token_index_excludes_files_from_failed_attempts(
    spark, tmp_path, vocabulary, ids_of
):
    texts = [f"text number {n}" for n in range(20)]
    store_path = tmp_path / "tokens"
    with unreliable_executors(spark, tmp_path):
        write_tokens(
            make_corpus_df(spark, texts), str(store_path), vocabulary, shards=2
        )
        stored_rows = rows(read_tokens(spark, str(store_path)), "start", "ids")
    assert [memoryview(ids).cast("I").tolist() for _, ids in stored_rows] == list(
        map(ids_of, texts)
    )
    indexed_files = set(rows(spark.read.parquet(f"{store_path}/documents"), "file"))
    assert (
        len(indexed_files) == 2 and len(list(store_path.glob("shards/*.planes"))) == 4
    )
