"""Shingle sets and their pigeonhole signatures (Deng, Li, Wen and Feng, 2015).

Shingles are hash-partitioned into segments. If two sets differ in at most H shingles, then for any
allocation of H + 1 units to segments, at most two each, either a segment with one unit is equal in
both sets, or a segment with two units differs by at most one shingle. Each set therefore emits a
key per segment, plus a deletion key for each segment with any one shingle removed.

The segment count depends on set size, so sizes are bucketed into power-of-two bands. A pair is
found in the home band of its smaller set, so each set also probes the lower bands it could match.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorcast.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_offsets,
    window_hashes,
)
from floorcast.llm.words import Words

# Segments per unit required by a band's largest set. The surplus lets allocation skip hot keys.
_SEGMENT_COUNT_FACTOR = 1.25


class Segments(NamedTuple):
    """Segments for a batch of sets, one entry per (set, band); `offsets` indexes into `keys`."""

    owner: np.ndarray
    band: np.ndarray
    home: np.ndarray
    units: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    filled: np.ndarray
    shingles: np.ndarray
    segment_of: np.ndarray

    def spare(self) -> np.ndarray:
        """Return how many non-empty segments each entry can share while still ruling out a match."""
        return row_sums(self.filled, self.offsets) - self.units

    def deletion_keys(self) -> np.ndarray:
        """Return, for each of `shingles`, its segment's key with that shingle removed."""
        return self.keys[self.segment_of] - self.shingles


@dataclass(frozen=True)
class SignatureScheme:
    """Signature generation for shingles of `width` words and a Jaccard similarity `threshold`."""

    width: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles take a word or more; the threshold is above 0, at most 1"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and their offsets, lowercasing ASCII.

        A text shorter than `width` words yields a single shingle; a text with no words yields none.
        """
        width = self.width
        words = Words.of(pc.ascii_lower(texts))
        offsets = lengths_to_offsets(
            np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        )
        hashes = np.zeros(offsets[-1], np.uint64)
        row_indices = offsets_to_row_indices(offsets)
        hashes[words.counts[row_indices] >= width] = words.windows(width)[1]
        for word_count in range(1, width):
            short_rows = np.flatnonzero(words.counts == word_count)
            sequences = words.hashes[
                words.offsets[short_rows] + np.arange(word_count)[:, None]
            ]
            hashes[offsets[short_rows]] = combine_hashes(
                window_hashes(sequences, word_count)[0], word_count
            )
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        distinct_indices = find_run_offsets(hashes, row_indices)[:-1]
        return hashes[distinct_indices], distinct_indices.searchsorted(offsets)

    def max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between similar sets of the given sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (sizes + other_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    @property
    def slack_per_shingle(self) -> int:
        return sum(self.threshold.as_integer_ratio())

    def slack(self, sizes: np.ndarray, private_counts: np.ndarray) -> np.ndarray:
        """Return each set's share of `max_difference` minus `private_counts`, scaled to an integer."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            sizes * (denominator - numerator) - private_counts * self.slack_per_shingle
        )

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def segments(self, shingles: np.ndarray, offsets: np.ndarray) -> Segments:
        """Partition each non-empty set into segments for every band where it could have a match.

        `units` is the allocation an entry needs to find every match in that band. A key is the sum
        of the segment's shingles and a hash of its position, so deleting a shingle is a subtraction.
        """
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        sizes = np.diff(offsets)[non_empty_rows]
        home_band, min_band = _size_band(sizes), _size_band(
            self.smallest_partner(sizes)
        )
        band = concat_ranges(min_band, home_band - min_band + 1)
        row_indices, sizes, home_band = (
            np.repeat(arr, home_band - min_band + 1)
            for arr in (non_empty_rows, sizes, home_band)
        )

        band_max_size = (1 << band) - 1
        max_match_size = np.where(
            band == home_band, self.largest_partner(sizes), band_max_size
        )
        max_units = (
            self.max_difference(band_max_size, self.largest_partner(band_max_size)) + 1
        )
        segment_counts = np.ceil(_SEGMENT_COUNT_FACTOR * max_units).astype(np.int64)
        key_offsets = lengths_to_offsets(segment_counts)

        entry_shingles = shingles[concat_ranges(offsets[row_indices], sizes)]
        high_bits = (entry_shingles >> np.uint64(32)).view(np.int64)
        segment_ids = np.repeat(key_offsets[:-1], sizes) + (
            high_bits * np.repeat(segment_counts, sizes) >> 32
        )
        keys = combine_hashes(
            concat_ranges(band << 32, segment_counts).view(np.uint64), 0
        )
        np.add.at(keys, segment_ids, entry_shingles)
        units = self.max_difference(sizes, max_match_size) + 1
        is_filled = np.bincount(segment_ids, minlength=len(keys)) > 0
        return Segments(
            row_indices,
            band,
            band == home_band,
            units,
            key_offsets,
            keys,
            is_filled,
            entry_shingles,
            segment_ids,
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers 2^(b-1) to 2^b - 1."""
    return np.frexp(sizes)[1].astype(np.int64)
