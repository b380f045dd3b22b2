"""Binary vector quantisation and exact Hamming search using multi-index hashing.

Each code is split into m substrings, with one hash table per substring (Norouzi, Punjani and
Fleet, 2012). Search step s probes table s mod m for substrings that differ from the query's in
s div m bits. By the pigeonhole principle, steps 0 to r find every code within Hamming distance r.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from floorcast.llm.arrays import batch_by_size, lengths_to_offsets, concat_ranges

_MIN_SUBSTRING_BITS = 8
_LOOKUP_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser: bit i is the sign of the centred vector's projection onto `axes[:, i]`."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, bits: int, seed: int = 0, steps: int = 20
    ) -> Quantiser:
        """Fit a quantiser using iterative quantisation (Gong and Lazebnik, 2011).

        Rotates the leading principal components so that the sample lies near the vertices of the
        binary hypercube. If `bits` exceeds the vector dimension, several independently initialised
        rotations are concatenated.
        """
        if bits < 1 or bits % 64:
            raise ValueError("a code takes a multiple of 64 bits")
        rng = np.random.default_rng(seed)
        centre = np.median(sample, axis=0)
        centred = sample - centre
        centred /= np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-300)
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -bits:]
        projected = centred @ components
        n_components = components.shape[1]
        axes = []
        for _ in range(-(-bits // n_components)):
            rotation = np.linalg.qr(rng.standard_normal((n_components, n_components))).Q
            for _ in range(steps):
                cross_covariance = (
                    projected.T @ np.sign(projected @ rotation) + 1e-6 * rotation
                )
                u, _, vt = np.linalg.svd(cross_covariance)
                rotation = u @ vt
            axes.append(components @ rotation)
        return cls(centre, np.hstack(axes)[:, :bits])

    @classmethod
    def unlearned(cls, dim: int, bits: int) -> Quantiser:
        """Create an untrained quantiser from deterministic random projections through the origin."""
        return cls(
            np.zeros(dim), np.random.default_rng(dim).standard_normal((dim, bits))
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of packed 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.axes > 0, axis=1).view(
            np.uint64
        )


@cache
def _masks_by_weight(bits: int) -> tuple[np.ndarray, np.ndarray]:
    weights = np.bitwise_count(np.arange(1 << bits))
    return np.argsort(weights, kind="stable"), lengths_to_offsets(np.bincount(weights))


def _enumerate_bit_flips(
    values: np.ndarray, bits: int, max_flips: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (value indices, variants) for every way to flip up to `max_flips` bits."""
    masks, offsets = _masks_by_weight(bits)
    n_variants = offsets[np.clip(max_flips + 1, 0, bits + 1)]
    for batch in batch_by_size(n_variants, _LOOKUP_BATCH_SIZE):
        indices = np.repeat(batch, n_variants[batch])
        yield indices, values[indices] ^ masks[
            concat_ranges(np.zeros_like(batch), n_variants[batch])
        ]


@dataclass(frozen=True)
class SubstringLayout:
    """Layout that splits codes into one substring for each of `tables` hash tables.

    Each table is partitioned into cells by prefix: all but the low `cell_bits` bits of a substring.
    """

    bits: int
    tables: int
    cell_bits: int

    @classmethod
    def suiting(cls, codes: int, bits: int, cell_bits: int) -> SubstringLayout:
        """Choose a layout with about one code per bucket for an index of `codes` entries."""
        return cls(
            bits, -(-bits // max(codes.bit_length(), _MIN_SUBSTRING_BITS)), cell_bits
        )

    def _span(self, table: int) -> range:
        return range(
            table * self.bits // self.tables, (table + 1) * self.bits // self.tables
        )

    def suffix_bits(self, table: int) -> int:
        return min(len(self._span(table)), self.cell_bits)

    def of(self, codes: np.ndarray, table: int) -> np.ndarray:
        span = self._span(table)
        word, shift = divmod(span.start, 64)
        values = codes[:, word] >> np.uint64(shift)
        if shift + len(span) > 64:
            values |= codes[:, word + 1] << np.uint64(64 - shift)
        return values.view(np.int64) & ((1 << len(span)) - 1)

    def prefixes(self, codes: np.ndarray, table: int) -> np.ndarray:
        return self.of(codes, table) >> self.suffix_bits(table)

    def flips(self, table: int, max_step: np.ndarray) -> np.ndarray:
        """Return the maximum bit flips in `table` up to `max_step`, or -1 if no step probes it."""
        return (max_step - table) // self.tables

    def cells_within(
        self, codes: np.ndarray, table: int, max_step: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (code indices, prefixes) for the cells to probe in `table`."""
        prefix_bits = len(self._span(table)) - self.suffix_bits(table)
        return _enumerate_bit_flips(
            self.prefixes(codes, table), prefix_bits, self.flips(table, max_step)
        )

    def first_table(self, differences: np.ndarray) -> np.ndarray:
        """Return the table where a search first finds each code, given its XOR with the query."""
        weights = [
            np.bitwise_count(self.of(differences, table))
            for table in range(self.tables)
        ]
        return np.argmin(weights, axis=0)


class IndexCell:
    """A hash table partition holding codes that share a substring prefix, bucketed by suffix."""

    def __init__(
        self, layout: SubstringLayout, table: int, prefix: int, codes: np.ndarray
    ) -> None:
        self._layout = layout
        self._table = table
        self._prefix = prefix
        self._bits = layout.suffix_bits(table)
        suffixes = self._suffixes(codes)
        self._sizes = np.bincount(suffixes, minlength=1 << self._bits)
        self._starts = lengths_to_offsets(self._sizes)
        self._members = np.argsort(suffixes, kind="stable")
        self._codes = codes[self._members]

    def __len__(self) -> int:
        return len(self._codes)

    def _suffixes(self, codes: np.ndarray) -> np.ndarray:
        return self._layout.of(codes, self._table) & ((1 << self._bits) - 1)

    def _met(
        self, queries: np.ndarray, max_step: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        prefix_flips = np.bitwise_count(
            self._layout.prefixes(queries, self._table) ^ self._prefix
        )
        suffix_flips = self._layout.flips(self._table, max_step) - prefix_flips
        for query_idx, buckets in _enumerate_bit_flips(
            self._suffixes(queries), self._bits, suffix_flips
        ):
            starts = self._starts[buckets]
            sizes = self._sizes[buckets]
            for batch in batch_by_size(sizes, _LOOKUP_BATCH_SIZE):
                yield np.repeat(query_idx[batch], sizes[batch]), concat_ranges(
                    starts[batch], sizes[batch]
                )

    def probe(
        self,
        queries: np.ndarray,
        max_step: np.ndarray,
        radius: np.ndarray,
        max_hits: np.ndarray,
    ) -> np.ndarray:
        """Return the hits up to `max_step` as three rows: query index, code index, Hamming distance.

        Each query gets at most its `max_hits` nearest codes within `radius`. A pair is reported
        only by the first table that finds it, so there are no duplicates across the index's cells.
        """
        hit_batches = []
        for query_idx, code_idx in self._met(queries, max_step):
            differences = queries.take(query_idx, axis=0) ^ self._codes.take(
                code_idx, axis=0
            )
            distances = sum(np.bitwise_count(differences).T.astype(np.int32))
            in_radius = np.flatnonzero(distances <= radius[query_idx])
            first_seen = in_radius[
                self._layout.first_table(differences[in_radius]) == self._table
            ]
            hits = np.stack(
                [
                    query_idx[first_seen],
                    self._members[code_idx[first_seen]],
                    distances[first_seen],
                ]
            )
            hit_batches.append(_keep_nearest_hits(hits, max_hits))
        return _keep_nearest_hits(np.hstack(hit_batches), max_hits)


def _keep_nearest_hits(hits: np.ndarray, max_hits: np.ndarray) -> np.ndarray:
    hits = hits[:, np.lexsort((hits[2], hits[0]))]
    ranks = np.arange(hits.shape[1]) - hits[0].searchsorted(hits[0])
    return hits[:, ranks < max_hits[hits[0]]]
