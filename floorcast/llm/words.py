"""Word splitting on ASCII whitespace: space, tab, LF, VT, FF and CR."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from floorcast.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binaries,
    window_hashes,
)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_MAX_VECTORISED_BYTES = 8 * _LANE_BYTES


def word_count(text_expr: str) -> str:
    """Return a SQL expression that counts the words in a text, or gives 0 for null."""
    return rf"bigint(coalesce(regexp_count({text_expr}, r'[^\x20\x09-\x0D]+'), 0))"


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' UTF-8 bytes and offsets as a ragged array, treating nulls as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[binary.offset :][
        : len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of `texts_to_bytes`."""
    return to_binaries(data, offsets).view(pa.large_string())


@dataclass(frozen=True)
class Words:
    """The word spans of a batch of texts. Word i is `data[starts[i]:stops[i]]`.

    `bounds` holds the byte offsets of each text, and `offsets` holds its word offsets.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        boundary_fn: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Words:
        """Split texts on whitespace, and also between adjacent bytes flagged by `boundary_fn`."""
        data, bounds = texts_to_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        if boundary_fn:
            continues_word[1:-1] &= ~boundary_fn(data)
        continues_word[bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, bounds, starts, stops, starts.searchsorted(bounds))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, vectorised across words in eight-byte lanes."""
        padded = np.concatenate([self.data, np.zeros(_LANE_BYTES, np.uint8)])
        lanes = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.stops - self.starts

        def read_lane(word_indices: np.ndarray | slice, byte_offset: int) -> np.ndarray:
            num_bytes = np.minimum(lengths[word_indices] - byte_offset, _LANE_BYTES)
            return (
                lanes[self.starts[word_indices] + byte_offset] & _LANE_MASKS[num_bytes]
            )

        hashes = combine_hashes(lengths.view(np.uint64), read_lane(slice(None), 0))
        pending = np.flatnonzero(lengths > _LANE_BYTES)
        for byte_offset in range(_LANE_BYTES, _MAX_VECTORISED_BYTES, _LANE_BYTES):
            hashes[pending] = combine_hashes(
                hashes[pending], read_lane(pending, byte_offset)
            )
            pending = pending[lengths[pending] > byte_offset + _LANE_BYTES]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.stops[i]]
            )
        return hashes

    def spelled(self, word_indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        lengths = self.stops[word_indices] - self.starts[word_indices]
        texts = bytes_to_texts(
            self.data[concat_ranges(self.starts[word_indices], lengths)],
            lengths_to_offsets(lengths),
        )
        return texts.to_numpy(zero_copy_only=False).tolist()

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of `width` words within a single text."""
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return starts, window_hashes(self.hashes, width)[starts]
