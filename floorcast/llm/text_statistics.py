"""Per-text character, word and repetition statistics for quality scoring."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorcast.llm.arrays import (
    combine_hashes,
    coverage_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from floorcast.llm.words import Words

# Character classes for counting UTF-8 bytes. Unlisted bytes fall into "other".
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "stop": b".?",
    "exclamation": b"!",
    "comma": b",;:",
    "space": b" \t\n\v\f\r",
    "non_ascii": bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
    "other": b"",
}
_BYTE_TO_CLASS = np.array(
    [
        next(
            i
            for i, class_bytes in enumerate(_CHAR_CLASSES.values())
            if byte in class_bytes or not class_bytes
        )
        for byte in range(256)
    ],
    np.uint8,
)
REPEAT_WINDOW = 5
_DISTINCT_WINDOW_WORDS = 100


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide two counts, treating a zero denominator as 1 so that 0 / 0 is 0."""
    return numerator / np.maximum(denominator, 1)


def count_characters(words: Words) -> dict[str, np.ndarray]:
    """Count each text's characters by class, plus its non-whitespace code points as `word_chars`."""
    n_texts = len(words.counts)
    n_classes = len(_CHAR_CLASSES)
    bin_indices = np.repeat(np.arange(n_texts) * n_classes, np.diff(words.bounds))
    bin_indices += _BYTE_TO_CLASS.take(words.data)
    histogram = np.bincount(bin_indices, minlength=n_texts * n_classes).reshape(
        -1, n_classes
    )
    counts = dict(zip(_CHAR_CLASSES, histogram.T))
    return counts | {
        "word_chars": np.diff(words.bounds) - counts["space"] - counts["continuation"]
    }


def count_distinct_words(words: Words) -> np.ndarray:
    """Sum each text's distinct word counts over 100-word windows, to avoid penalising long texts."""
    window_ids = (
        np.arange(len(words.starts)) - words.offsets[words.owners]
    ) // _DISTINCT_WINDOW_WORDS
    hashes = combine_hashes(words.hashes, window_ids)
    row_bits = np.uint64(len(words.counts).bit_length())
    keys = np.sort(hashes >> row_bits | words.owners.view(np.uint64) << 64 - row_bits)
    return row_sums(np.append(True, keys[1:] != keys[:-1]), words.offsets)


def count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by a 5-gram that occurs more than once in that text."""
    starts, hashes = words.windows(REPEAT_WINDOW)
    keys = combine_hashes(hashes, words.owners[starts])
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    return row_sums(
        coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)),
        words.offsets,
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on line feeds and return the non-blank lines with their per-text offsets."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    is_non_blank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    line_offsets = lengths_to_offsets(pc.list_value_length(line_lists).to_numpy())
    return (
        lines.filter(is_non_blank),
        lengths_to_offsets(is_non_blank.to_numpy(zero_copy_only=False))[line_offsets],
    )


def flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same text."""
    keys = (
        offsets_to_row_indices(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate
