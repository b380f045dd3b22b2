"""Run streams that commit each micro-batch as a warehouse transaction."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorcast.operators.execution import materialize
from floorcast.storage.catalog import REGISTER
from floorcast.storage.warehouse import Snapshot, Transaction, Warehouse

BatchHandler = Callable[[Transaction, DataFrame], None]

AuctionSource = DataFrame | Callable[[Snapshot], DataFrame]
"""A stream's auctions: a static DataFrame, or a function that reads them from the register."""


class AuctionTracker:
    """Caches a stream's auctions, loading them at startup and whenever the register changes.

    After each load, `backfill` is called with the auctions to process any newly added ones.
    """

    def __init__(self, auctions: AuctionSource, backfill: BatchHandler) -> None:
        self._source, self._catch_up = auctions, backfill
        self._register = self._auctions = None

    def current(self, transaction: Transaction) -> DataFrame:
        register_folders = transaction.folders(REGISTER)
        if register_folders != self._register:
            source = self._source
            self._auctions = (
                materialize(source(transaction)) if callable(source) else source
            )
            self._catch_up(transaction, self._auctions)
            self._register = register_folders
        return self._auctions


def make_idempotent_batch_writer(
    warehouse: Warehouse, name: str, handler: BatchHandler, lock: AbstractContextManager
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that commits each batch atomically with its batch ID.

    Spark may replay the last batch after a crash; the stored ID prevents applying it twice.
    """
    batch_id_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with lock, warehouse.transaction() as transaction:
            if batch_id > transaction.note(batch_id_key, -1):
                handler(transaction, batch_df)
                transaction.set_note(batch_id_key, batch_id)
            else:
                # Spark commits aggregation state only when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    return commit_batch


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    interval: str | None,
    lock: AbstractContextManager = nullcontext(),
) -> StreamingQuery:
    """Start or resume a stream, triggered every `interval` or with `availableNow` if it is unset.

    Streams that write to the same table must share a `lock`.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            make_idempotent_batch_writer(warehouse, name, handler, lock)
        )
        .outputMode("update")
        .option("checkpointLocation", warehouse.path(f"streams/{name}"))
        .trigger(**trigger)
        .start()
    )
