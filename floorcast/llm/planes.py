"""The token file format: fixed-size blocks of ids, stored as separately compressed planes.

A plane holds the same byte, or the same bit, of every id in a block. The high-order planes are
nearly constant, so Zstandard compresses them far better than it does interleaved ids.

    magic | planes of block 0 | planes of block 1 | ... | chunk index | trailer

The chunk index stores the compressed size of every plane, in block order, as little-endian uint32.
The trailer holds the number of ids (uint64), the ids per block (uint32), the bits per plane and the
planes per block (one byte each), and the magic bytes again. Every plane has a Zstandard checksum.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from floorcast.llm.arrays import lengths_to_offsets
from floorcast.llm.tokens import ID_TYPE

MAGIC = b"PLN1"
_TRAILER = struct.Struct("<QIBB4s")
_SIZE_TYPE = np.dtype("<u4")


def split_planes(ids: np.ndarray, plane_bits: int, num_planes: int) -> list[bytes]:
    """Transpose a block into its planes, least significant first."""
    shifted = (
        (ids >> plane_index * plane_bits).astype(np.uint8)
        for plane_index in range(num_planes)
    )
    return [
        (np.packbits(low_bytes & 1) if plane_bits == 1 else low_bytes).tobytes()
        for low_bytes in shifted
    ]


def join_planes(planes: list[bytes], plane_bits: int, count: int) -> np.ndarray:
    """Reassemble a block of `count` ids from its planes. This is the inverse of `split_planes`."""
    ids = np.zeros(count, ID_TYPE)
    for plane_index, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        if plane_bits == 1:
            values = np.unpackbits(values, count=count)
        ids |= values.astype(ID_TYPE) << plane_index * plane_bits
    return ids


class PlaneWriter:
    """Streaming writer for token files that buffers less than one block between appends."""

    def __init__(
        self, sink: BinaryIO, id_bits: int, block_ids: int, plane_bits: int
    ) -> None:
        self._sink = sink
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._planes = -(-id_bits // plane_bits)
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._sizes: list[int] = []
        self.count = 0
        sink.write(MAGIC)

    def append(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush any partial block, then write the chunk index and the trailer."""
        if len(self._pending):
            self._write_block()
        self._sink.write(np.array(self._sizes, _SIZE_TYPE).tobytes())
        layout = (self._block_ids, self._plane_bits, self._planes)
        self._sink.write(_TRAILER.pack(self.count, *layout, MAGIC))

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        for plane in split_planes(block, self._plane_bits, self._planes):
            compressed = self._compressor.compress(plane)
            self._sink.write(compressed)
            self._sizes.append(len(compressed))


class PlaneReader:
    """Random-access reader for token files that fetches only the requested blocks."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        trailer_offset = source.seek(-_TRAILER.size, 2)
        trailer = _TRAILER.unpack(source.read(_TRAILER.size))
        self.count, self._block_ids, self._plane_bits, num_planes, magic = trailer
        if magic != MAGIC:
            raise ValueError("not a complete token file")
        index_bytes = (
            -(-self.count // self._block_ids) * num_planes * _SIZE_TYPE.itemsize
        )
        source.seek(trailer_offset - index_bytes)
        self._sizes = np.frombuffer(source.read(index_bytes), _SIZE_TYPE).reshape(
            -1, num_planes
        )
        self._block_at = len(MAGIC) + lengths_to_offsets(
            self._sizes.sum(axis=1, dtype=np.int64)
        )
        self._current: tuple[int, np.ndarray] | None = None

    def read(self, start: int, count: int) -> np.ndarray:
        """Read `count` ids starting at position `start`."""
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(f"ids {start} to {start + count} lie outside the file")
        parts = [np.empty(0, ID_TYPE)]
        while count:
            block_index, offset = divmod(start, self._block_ids)
            parts.append(self._block(block_index)[offset : offset + count])
            start = start + len(parts[-1])
            count = count - len(parts[-1])
        return np.concatenate(parts)

    def _block(self, block_index: int) -> np.ndarray:
        if self._current is None or self._current[0] != block_index:
            self._source.seek(int(self._block_at[block_index]))
            sizes = self._sizes[block_index].tolist()
            planes = [zstandard.decompress(self._source.read(size)) for size in sizes]
            count = min(self._block_ids, self.count - block_index * self._block_ids)
            self._current = block_index, join_planes(planes, self._plane_bits, count)
        return self._current[1]
