"""Replay landing tables through a stream to rebuild or test its output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql.streaming import StreamingQuery

from floorcast.operators.execution import map_concurrently, new_scratch_path
from floorcast.sources.landing import Landing
from floorcast.storage.files import FileSystemClient
from floorcast.storage.table import Table


def replay(
    landing: Landing,
    tables: Sequence[Table],
    start_query: Callable[[Landing], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay all rows of `tables`, unchanged, through a scratch inbox in `num_batches` batches.

    Rows are assigned to batches by a hash of their key, so fetches arrive out of order. The stream
    is started after each batch lands and stops once it has processed the available data, so it
    resumes from its checkpoint every time.
    """
    spark = landing.spark
    root = new_scratch_path(spark, "replay")
    fs = FileSystemClient(spark, root)
    inbox = Landing(spark, f"{root}/inbox")

    def stage_table(table: Table) -> None:
        batch_expr = (
            f"pmod(xxhash64({', '.join(table.key)}), {num_batches}) AS delivery"
        )
        batched_df = landing.read(table).selectExpr("*", batch_expr)
        batched_df.write.partitionBy("delivery").parquet(f"{root}/staged/{table.name}")
        fs.make_folder(inbox.path(table))

    map_concurrently(spark, stage_table, tables)
    for batch_index in range(num_batches):
        for table in tables:
            staged_path = f"{root}/staged/{table.name}/delivery={batch_index}"
            if fs.exists(staged_path):
                fs.move(staged_path, f"{inbox.path(table)}/delivery-{batch_index}")
        start_query(inbox).awaitTermination()
