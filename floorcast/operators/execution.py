"""Execution helpers: checkpointing, caching, repartitioning and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager
from itertools import islice
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark's minimum file split is 4 MB, but 100 kB of compressed pages justifies a parsing task.
_SMALLEST_SPLIT_BYTES = 4 << 20
_PARSING_TASK_BYTES = 100 << 10


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, from `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder. On a cluster such a folder would
    be invisible to other machines, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="floorcast-")
    if not current_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique directory path under `parent`, which defaults to the checkpoint root."""
    return f"{parent or checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it survives executor loss."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lost partitions are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def spread(frame: DataFrame) -> DataFrame:
    """Repartition small input to increase parallelism before expensive per-row parsing.

    Input that is large enough for one file split per core is returned unchanged, with no shuffle.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_partitions = min(num_cores, size_bytes // _PARSING_TASK_BYTES)
    return (
        frame.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _SMALLEST_SPLIT_BYTES
        else frame
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Run an independent Spark action per item in a thread pool and return the results in order.

    On failure, pending items are cancelled and the error is raised once the running ones finish.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result], threads: int = 8
) -> list[Result]:
    """Run zero-argument jobs with `map_concurrently` and return the results in order."""
    return map_concurrently(spark, lambda job: job(), jobs, threads)


def iter_completed(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], threads: int = 8
) -> Iterator[list[Result]]:
    """Run jobs concurrently and yield their results in batches as they complete.

    At most `2 * threads` jobs are in flight, which bounds the results buffered in memory. After a
    failure no more jobs are submitted, and the error is raised once the results of all other
    submitted jobs have been yielded.
    """
    jobs, pending, failures = iter(jobs), set(), []
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(threads) as pool:
        while True:
            for job in islice(jobs, 0 if failures else 2 * threads - len(pending)):
                pending.add(pool.submit(wrap_target(lambda job: job()), job))
            if not pending:
                break
            done, pending = wait(pending, return_when=FIRST_COMPLETED)
            failures += filter(None, (future.exception() for future in done))
            if results := [
                future.result() for future in done if not future.exception()
            ]:
                yield results
    if failures:
        raise failures[0]
