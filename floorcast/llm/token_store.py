"""Read and write a tokenised corpus on shared storage: compressed shards plus a document index."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from floorcast.functions.sql import array_of
from floorcast.llm.arrays import lengths_to_offsets, find_run_offsets, to_binaries
from floorcast.llm.planes import PlaneReader, PlaneWriter
from floorcast.llm.tasks import Columns, map_batches, slice_by_text_bytes
from floorcast.llm.tokens import Vocabulary
from floorcast.operators.execution import materialize
from floorcast.storage.files import FileSystemClient

_IDS_PER_READ = 1 << 21


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified path to an Arrow filesystem and a path within it.

    Hadoop leaves local paths unescaped, so they skip URI parsing. Its S3 schemes are mapped to `s3`.
    """
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def write_tokens(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
    shards: int | None = None,
) -> None:
    """Tokenise each text and write the ids to the new directory `path`, in ascending `doc_id` order.

    Each `doc_id` range partition is streamed by one task to one file in `shards/` (see `planes`);
    `shards` defaults to the session's shuffle partitions. `plane_bits` is 8 for byte planes or 1
    for bit planes. The Parquet index `documents/` records each document's location. It is written
    last and references only files from successful task attempts, so a lost executor leaves at
    worst an orphaned file.

    Null or empty text is stored as just the end id, and long texts span blocks. Rows are not
    deduplicated; null ids sort first, and ties on id are broken by a hash of the text.
    Other columns are ignored. Empty input gives an empty index and no shard files.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ValueError("planes take 1 or 8 bits, and a block at least one id")
    fs_client = FileSystemClient(documents.sparkSession, path)
    if fs_client.exists(path):
        raise FileExistsError(path)
    # Qualify the path here, as only the session knows the default filesystem for scheme-less paths.
    shards_uri = fs_client.qualified(f"{path}/shards")
    fs_client.make_folder(shards_uri)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = slice_by_text_bytes(batches)
        if (first_slice := next(slices, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"{shard_id:06d}-{uuid.uuid4().hex[:12]}.planes"
        filesystem, shards_dir = _resolve_filesystem(shards_uri)
        with filesystem.open_output_stream(f"{shards_dir}/{file_name}") as sink:
            writer = PlaneWriter(sink, vocabulary.id_bits(), block_ids, plane_bits)
            for batch in chain([first_slice], slices):
                ids, offsets = vocabulary.encode(batch["text"])
                yield {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "shard": np.full(batch.num_rows, shard_id),
                    "file": pa.repeat(file_name, batch.num_rows),
                    "position": writer.count + offsets[:-1],
                }
                writer.append(ids)
            writer.finish()

    sort_cols = ["doc_id", "tie"]
    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS tie"
    )
    partitioned_df = texts_df.repartitionByRange(
        *([shards, *sort_cols] if shards else sort_cols)
    )
    written_df = materialize(
        map_batches(
            partitioned_df.sortWithinPartitions(*sort_cols),
            write_shard,
            "doc_id long, n_tokens long, shard int, file string, position long",
        )
    )
    shard_sizes = dict(written_df.groupBy("shard").sum("n_tokens").collect())
    shard_offsets = accumulate(
        (
            shard_sizes.get(shard_id, 0)
            for shard_id in range(max(shard_sizes, default=0))
        ),
        initial=0,
    )
    start_expr = f"{array_of(f'{offset}L' for offset in shard_offsets)}[shard] + position AS start"
    index_df = written_df.selectExpr(
        "doc_id", start_expr, "n_tokens", "file", "position"
    )
    index_df.write.parquet(f"{path}/documents")


def read_tokens(spark: SparkSession, path: str, where: str = "true") -> DataFrame:
    """Read stored documents as `doc_id`, `start` (corpus-wide token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. `where` is a predicate on the first three
    columns; it is pushed down to the index, so only the blocks of matching documents are fetched.
    """
    shards_uri = FileSystemClient(spark, path).qualified(f"{path}/shards")

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filesystem, shards_dir = _resolve_filesystem(shards_uri)
        for batch in batches:
            file_names = batch["file"].to_numpy(zero_copy_only=False)
            chunk_ids = np.cumsum(batch["n_tokens"].to_numpy()) // _IDS_PER_READ
            for start, stop in pairwise(find_run_offsets(file_names, chunk_ids)):
                chunk = batch.slice(start, stop - start)
                token_counts = chunk["n_tokens"].to_pylist()
                with filesystem.open_input_file(
                    f"{shards_dir}/{file_names[start]}"
                ) as source:
                    ids = list(
                        map(
                            PlaneReader(source).read,
                            chunk["position"].to_pylist(),
                            token_counts,
                        )
                    )
                index_columns = {
                    name: chunk[name] for name in ("doc_id", "start", "n_tokens")
                }
                yield index_columns | {
                    "ids": to_binaries(
                        np.concatenate(ids), lengths_to_offsets(token_counts)
                    )
                }

    index_df = spark.read.parquet(f"{path}/documents").filter(where)
    return map_batches(
        index_df, read_documents, "doc_id long, start long, n_tokens long, ids binary"
    )
