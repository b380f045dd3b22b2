"""Exact similarity join within one bounded block of sets, using an inverted index of signatures."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from floorcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from floorcast.llm.signatures import SignatureScheme


class SegmentIndex:
    """An inverted index of whole segments and their deletions, with each set's cheapest probes.

    A segment's first probe unit looks it up among whole segments. The second also looks it up among
    deletions, and looks up its own deletions among whole segments. A unit's cost is the cumulative
    length of the posting lists read for its segment, and each set allocates its cheapest units.
    """

    def __init__(
        self, scheme: SignatureScheme, shingles: np.ndarray, offsets: np.ndarray
    ) -> None:
        segments = scheme.segments(shingles, offsets)
        n_segments = len(segments.keys)
        entry_indices = offsets_to_row_indices(segments.offsets)
        keys = np.append(segments.keys, segments.deletion_keys())
        key_ids = np.unique(keys, return_inverse=True)[1]
        segment_ids = np.append(np.arange(n_segments), segments.segment_of)

        # Posting list 2k holds the sets with key k as a whole segment, and list 2k + 1 as a deletion.
        is_indexed = segments.home[entry_indices[segment_ids]]
        list_ids = (2 * key_ids + (np.arange(len(keys)) >= n_segments))[is_indexed]
        self._lengths = np.bincount(list_ids, minlength=2 * len(keys))
        self._starts = lengths_to_offsets(self._lengths)
        self._holders = segments.owner[entry_indices[segment_ids[is_indexed]]][
            np.argsort(list_ids)
        ]

        lookups = np.append(2 * key_ids, 2 * key_ids[:n_segments] + 1)
        unit_ids = 2 * np.append(segment_ids, np.arange(n_segments)) + (
            np.arange(len(lookups)) >= n_segments
        )
        costs = (
            np.bincount(unit_ids, self._lengths[lookups]).reshape(-1, 2).cumsum(axis=1)
        )
        cost_order = np.lexsort((costs.ravel(), entry_indices.repeat(2)))
        sizes = np.diff(offsets)[segments.owner]
        required_units = (
            scheme.max_difference(sizes, np.minimum(sizes, (1 << segments.band) - 1))
            + 1
        )
        is_allocated = np.isin(
            unit_ids,
            cost_order[concat_ranges(2 * segments.offsets[:-1], required_units)],
        )

        probing_sets = segments.owner[entry_indices[unit_ids[is_allocated] // 2]]
        probe_offsets = lengths_to_offsets(
            np.bincount(probing_sets, minlength=len(offsets) - 1)
        )
        self._probes = np.split(
            lookups[is_allocated][np.argsort(probing_sets)], probe_offsets[1:-1]
        )

    def candidates(self, set_index: int) -> np.ndarray:
        """Return candidate set indices, which include every similar set of equal or smaller size."""
        list_ids = self._probes[set_index]
        postings = self._holders[
            concat_ranges(self._starts[list_ids], self._lengths[list_ids])
        ]
        return np.flatnonzero(np.bincount(postings))


def _find_similar_sets(
    scheme: SignatureScheme,
    shingles: np.ndarray,
    offsets: np.ndarray,
    should_verify: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set, largest first, with the later sets that pass exact similarity verification.

    `should_verify` returns a mask of the candidates to verify. Sets with none are skipped.
    """
    index = SegmentIndex(scheme, shingles, offsets)
    sizes = np.diff(offsets)
    tokens = np.unique(shingles, return_inverse=True)[1]
    last_set_by_token = np.full(len(tokens), -1)
    order = np.argsort(-sizes)
    rank = np.argsort(order)
    for set_index in order.tolist():
        candidates = index.candidates(set_index)
        candidates = candidates[
            should_verify(set_index, candidates) & (rank[candidates] > rank[set_index])
        ]
        if not len(candidates):
            continue
        last_set_by_token[tokens[offsets[set_index] : offsets[set_index + 1]]] = (
            set_index
        )
        is_shared = (
            last_set_by_token[
                tokens[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == set_index
        )
        difference = (
            sizes[set_index]
            + sizes[candidates]
            - 2 * row_sums(is_shared, lengths_to_offsets(sizes[candidates]))
        )
        yield set_index, candidates[
            difference <= scheme.max_difference(sizes[set_index], sizes[candidates])
        ]


def cluster_block(
    scheme: SignatureScheme,
    shingles: np.ndarray,
    offsets: np.ndarray,
    roots: np.ndarray,
    group_ids: np.ndarray,
) -> np.ndarray:
    """Merge similar sets into connected components and return the minimum root of each set's component.

    Candidate pairs are skipped if they already share a root, or if they have the same value in
    `group_ids`, which means they were compared earlier.
    """
    roots = roots.copy()

    def should_verify(set_index: int, candidates: np.ndarray) -> np.ndarray:
        return (roots[candidates] != roots[set_index]) & (
            group_ids[candidates] != group_ids[set_index]
        )

    for set_index, matches in _find_similar_sets(
        scheme, shingles, offsets, should_verify
    ):
        linked_roots = roots[np.append(matches, set_index)]
        roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return roots


def count_similar_in_block(
    scheme: SignatureScheme,
    shingles: np.ndarray,
    offsets: np.ndarray,
    copy_counts: np.ndarray,
    group_ids: np.ndarray,
) -> np.ndarray:
    """Return, for each set, the sum of `copy_counts` over the sets that are similar to it.

    `group_ids` has one row per set. Pairs that match in any of its columns are counted elsewhere
    and skipped here.
    """
    match_counts = np.zeros(len(copy_counts), np.int64)

    def should_verify(set_index: int, candidates: np.ndarray) -> np.ndarray:
        return (group_ids[candidates] != group_ids[set_index]).all(axis=1)

    for set_index, matches in _find_similar_sets(
        scheme, shingles, offsets, should_verify
    ):
        match_counts[set_index] += copy_counts[matches].sum()
        match_counts[matches] += copy_counts[set_index]
    return match_counts
