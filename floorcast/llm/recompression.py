"""Recompression (Jeż, 2015) of word sequences, used to select anchors for sliding windows.

Each round has two steps. Run compression replaces every run of one symbol with a new symbol, and
pair compression does the same for every "left" symbol followed by a "right" one. A new symbol's id
is a hash of its children, and one bit of that id determines its side. Ids are therefore globally
consistent without a shared dictionary: identical text produces identical symbols in any task,
except near its boundaries, where it may merge with adjacent text.

Each symbol tracks its context: the span of words that were read to build it. The symbol occurs
wherever those words do. A symbol is interior to a window if its context lies inside that window,
and the window's anchor is its highest-ranked interior symbol. Identical windows therefore always
have the same anchor, and one anchor is shared by many consecutive windows.

The highest-level interior symbols of a span tile it, with long symbols in the middle, shorter ones
further out, and single words only at the ends. Two spans are equal if and only if their tilings are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from floorcast.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_run_offsets,
)

ROUNDS = 8

# Up to this length, longer symbols make better anchors because they are less likely to match by chance.
_RUN_LOOKAHEAD_WORDS = 7
_SYMBOL_HASH_BITS = np.uint64(60)
_SPANS_PER_STEP = 1 << 14


class Level(NamedTuple):
    """The symbol sequence at one compression level.

    Symbol i has id `names[i]` and covers the words in `[cuts[i], cuts[i + 1])`. Its context is the
    words in `[low[i], high[i])`; both bounds are non-decreasing in i. `new` holds the indices of
    the symbols created by the last step.
    """

    names: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    new: np.ndarray


def build_word_level(words: np.ndarray) -> Level:
    boundaries = np.arange(len(words) + 1, dtype=np.int32)
    return Level(words, boundaries, boundaries[:-1], boundaries[1:], boundaries[:-1])


def _extended_context_bounds(level: Level) -> tuple[np.ndarray, np.ndarray]:
    """Return the context bounds extended to include the previous and the next symbol."""
    end_sentinel = np.int32(level.cuts[-1] + 1)
    return np.append(np.int32(-1), level.low[:-1]), np.append(
        level.high[1:], end_sentinel
    )


def compress_runs(level: Level, words: np.ndarray) -> Level:
    """Replace each maximal run of one symbol with a single symbol.

    If the next word differs from the symbol's first word, that is enough to end the run. Only
    otherwise does the context extend over the whole next symbol. The left side is symmetric.
    """
    prev_low, next_high = _extended_context_bounds(level)
    first_words = words[level.cuts[:-1]]
    last_words = words[level.cuts[1:] - 1]
    low = np.minimum(level.low, level.cuts[:-1] - 1)
    high = np.maximum(level.high, level.cuts[1:] + 1)
    np.copyto(low[1:], prev_low[1:], where=last_words[1:] == last_words[:-1])
    np.copyto(high[:-1], next_high[:-1], where=first_words[1:] == first_words[:-1])

    run_offsets = find_run_offsets(level.names)
    symbol_ids = level.names[run_offsets[:-1]]
    run_lengths = np.diff(run_offsets)
    new_indices = np.flatnonzero(run_lengths > 1)
    symbol_ids[new_indices] = combine_hashes(
        symbol_ids[new_indices], run_lengths[new_indices]
    )
    return Level(
        symbol_ids,
        level.cuts[run_offsets],
        low[run_offsets[:-1]],
        high[run_offsets[1:] - 1],
        new_indices,
    )


def compress_pairs(level: Level, round_index: int) -> Level:
    """Merge each left-right pair of symbols. Each round uses a different hash bit to assign sides."""
    prev_low, next_high = _extended_context_bounds(level)
    is_left = (level.names & np.uint64(1 << (32 + round_index))) != 0
    low = np.where(is_left, level.low, prev_low)
    high = np.where(is_left, next_high, level.high)

    is_boundary = np.ones(len(is_left) + 1, bool)
    is_boundary[1:-1] = is_left[1:] | ~is_left[:-1]
    offsets = np.flatnonzero(is_boundary)
    symbol_ids = level.names[offsets[:-1]]
    new_indices = np.flatnonzero(np.diff(offsets) > 1)
    symbol_ids[new_indices] = combine_hashes(
        symbol_ids[new_indices], level.names[offsets[new_indices] + 1]
    )
    return Level(
        symbol_ids,
        level.cuts[offsets],
        low[offsets[:-1]],
        high[offsets[1:] - 1],
        new_indices,
    )


def recompress(words: np.ndarray) -> list[Level]:
    """Return the base level of word hashes, followed by the run and pair levels of each round."""
    levels = [build_word_level(words)]
    for round_index in range(ROUNDS if len(words) else 0):
        levels.append(compress_runs(levels[-1], words))
        levels.append(compress_pairs(levels[-1], round_index))
    return levels


def tile_spans(
    levels: list[Level], starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[Level, np.ndarray, np.ndarray]]:
    """Tile word spans top-down, yielding a level with each span's first symbol index and symbol count.

    Each round extends the range covered by the higher rounds to the left and to the right.
    """
    starts = starts.astype(np.int32)
    stops = stops.astype(np.int32)
    covered = stops, stops
    for level in levels[::-2]:
        first = level.low.searchsorted(starts)
        stop = np.maximum(level.high.searchsorted(stops, "right"), first)
        left, right = (
            level.cuts.searchsorted(bound).clip(first, stop) for bound in covered
        )
        yield level, first, left - first
        yield level, right, stop - right
        covered = level.cuts[first], level.cuts[stop]


def hash_spans(
    levels: list[Level], starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each word span from the symbols in its tiling and their positions within the span."""
    span_hashes = np.zeros(len(starts), np.int64)
    for batch_start in range(0, len(starts), _SPANS_PER_STEP):
        batch = slice(batch_start, batch_start + _SPANS_PER_STEP)
        for level, first, counts in tile_spans(levels, starts[batch], stops[batch]):
            symbol_indices = concat_ranges(first, counts)
            positions = level.cuts[symbol_indices] - starts[batch].repeat(counts)
            positional_hashes = combine_hashes(
                level.names[symbol_indices], positions
            ).view(np.int64)
            span_hashes[batch] += row_sums(
                positional_hashes, lengths_to_offsets(counts)
            )
    return span_hashes


def find_window_anchors(levels: list[Level], width: int) -> np.ndarray:
    """Return the anchor of every window of `width` words, which depends only on that window's words.

    Each symbol is interior to a contiguous range of windows. The range is written to a sparse table
    as two ranges of power-of-two length, and the maximum ranks are then pushed down to individual
    windows.
    """
    words = levels[0].names
    n_windows = len(words) - width + 1
    if n_windows < 1:
        return np.empty(0, np.uint64)
    table = np.zeros((width.bit_length(), len(words) + width), np.uint64)
    for level in levels[1:]:
        window_counts = width + 1 - (level.high[level.new] - level.low[level.new])
        is_interior = (
            (window_counts > 0)
            & (level.high[level.new] <= len(words))
            & (level.low[level.new] >= 0)
        )
        indices = level.new[is_interior]
        window_counts = window_counts[is_interior]
        length = np.minimum(
            level.cuts[indices + 1] - level.cuts[indices], _RUN_LOOKAHEAD_WORDS
        ).astype(np.uint64)
        rank = (
            length << _SYMBOL_HASH_BITS
            | level.names[indices] >> np.uint64(64) - _SYMBOL_HASH_BITS
        )
        power = np.frexp(window_counts)[1].astype(np.int64) - 1
        flat_start = power * table.shape[1] + level.high[indices]
        np.maximum.at(table.reshape(-1), flat_start, rank)
        np.maximum.at(
            table.reshape(-1), flat_start + window_counts - (1 << power), rank
        )
    for power in range(len(table) - 1, 0, -1):
        half, lower_row = 1 << power - 1, table[power - 1]
        np.maximum(lower_row, table[power], out=lower_row)
        np.maximum(lower_row[half:], table[power, :-half], out=lower_row[half:])
    # A window inside a long run has no interior compound symbol, so fall back to its first word.
    max_ranks = table[0, width : width + n_windows]
    return np.where(
        max_ranks > 0, max_ranks, words[:n_windows] >> np.uint64(64) - _SYMBOL_HASH_BITS
    )
