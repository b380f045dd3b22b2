import io
import random
from itertools import accumulate
from unittest import mock

import numpy as np
import pytest
import zstandard

from floorcast.llm import token_store
from floorcast.llm.planes import PlaneReader, PlaneWriter
from floorcast.llm.token_store import read_tokens, write_tokens
from tests.llm.corpora import generate_prose, table, with_conflicting_columns
from tests.support import rows


def serialize_token_ids(
    ids: np.ndarray, id_bits: int, plane_bits: int, block_ids: int = 1001
) -> bytes:
    sink = io.BytesIO()
    writer = PlaneWriter(sink, id_bits, block_ids, plane_bits)
    for chunk in np.array_split(ids.astype("<u4"), 7):
        writer.append(chunk)
    writer.finish()
    return sink.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(
    ("id_bits", "count"), [(16, 0), (16, 1001), (17, 5000), (32, 2002)]
)
def test_range_reads_return_written_ids(plane_bits, id_bits, count):
    ids = np.random.default_rng(1).integers(1 << id_bits, size=count)
    reader = PlaneReader(io.BytesIO(serialize_token_ids(ids, id_bits, plane_bits)))
    for start, length in [(count // 2, count // 3), (0, count), (count, 0)]:
        assert np.array_equal(reader.read(start, length), ids[start : start + length])
    with pytest.raises(IndexError):
        reader.read(count, 1)


def test_byte_planes_compress_better_than_interleaved_ids():
    ids = np.random.default_rng(2).integers(600, size=60_000)
    interleaved_size = len(zstandard.compress(ids.astype("<u2").tobytes()))
    assert (
        len(serialize_token_ids(ids, 16, 8, block_ids=1 << 16)) < 0.9 * interleaved_size
    )


def test_detects_truncated_and_corrupted_files():
    # The file is corrupted on purpose.
    content = bytearray(
        serialize_token_ids(np.random.default_rng(3).integers(1 << 16, size=900), 16, 8)
    )
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(io.BytesIO(content[:-5]))
    content[100] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(content)).read(0, 1)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_corpus_round_trips_in_doc_id_order(
    spark, tmp_path, vocabulary, ids_of, plane_bits
):
    rng = random.Random(4)
    documents = [(None, "no id"), (-5, None), (-4, ""), (-3, "twice"), (-3, "twice")]
    documents += [
        (-1, generate_prose(rng, 3000)),
        *((7 * n, generate_prose(rng, 2)) for n in range(150)),
    ]
    df = with_conflicting_columns(table(spark, documents[::-1]), "start", "tie", "file")
    store_path = str(tmp_path / "a store")
    write_tokens(
        df, store_path, vocabulary, block_ids=512, plane_bits=plane_bits, shards=4
    )

    ids = [np.array(ids_of(text), "<u4") for _, text in documents]
    expected = [
        (start, doc_id, len(token_ids), token_ids.tobytes())
        for start, (doc_id, _), token_ids in zip(
            accumulate(map(len, ids), initial=0), documents, ids
        )
    ]
    columns = ("start", "doc_id", "n_tokens", "ids")
    assert rows(read_tokens(spark, store_path), *columns) == expected
    assert (
        rows(read_tokens(spark, store_path, "doc_id = 1043"), *columns) == expected[-1:]
    )

    shard_files = sorted((tmp_path / "a store" / "shards").iterdir())
    readers = [PlaneReader(io.BytesIO(file.read_bytes())) for file in shard_files]
    token_stream = np.concatenate([reader.read(0, reader.count) for reader in readers])
    assert len(shard_files) == 4 and np.array_equal(token_stream, np.concatenate(ids))


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path, vocabulary):
    write_tokens(table(spark, []), str(tmp_path / "store"), vocabulary)
    assert rows(read_tokens(spark, str(tmp_path / "store"))) == []
    with pytest.raises(FileExistsError):
        write_tokens(table(spark, [(1, "a")]), str(tmp_path / "store"), vocabulary)


@pytest.mark.parametrize(
    ("hadoop", "arrow"), [("s3a", "s3"), ("s3", "s3"), ("hdfs", "hdfs")]
)
def test_hadoop_schemes_are_translated_for_arrow(hadoop, arrow):
    with mock.patch.object(token_store, "fs") as mock_fs:
        token_store._resolve_filesystem(f"{hadoop}://made-up/tokens")
    mock_fs.FileSystem.from_uri.assert_called_once_with(f"{arrow}://made-up/tokens")
