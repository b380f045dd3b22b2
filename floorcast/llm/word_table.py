"""Word-level token caching, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Sequence

import numpy as np

from floorcast.llm.arrays import lengths_to_offsets, concat_ranges
from floorcast.llm.words import Words

_IDS_PER_SLOT = 4


class WordTokenCache:
    """A direct-mapped cache of token IDs, with 2^`slot_bits` slots indexed by word hash."""

    def __init__(
        self, tokenize: Callable[[str], Sequence[int]], slot_bits: int
    ) -> None:
        self._ids_of = tokenize
        self._slot_bits = slot_bits
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(1 << self._slot_bits, np.uint64)
        self._places = np.zeros((1 << self._slot_bits, 2), np.int32)
        self._ids = array("I")

    def _remember(self, words: list[str]) -> np.ndarray:
        """Tokenise the words into the ID buffer and return each word's (offset, length) span."""
        offsets = [len(self._ids)]
        for word in words:
            self._ids.extend(self._ids_of(word))
            offsets.append(len(self._ids))
        return np.column_stack([offsets[:-1], np.diff(offsets)])

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all words and the offsets of each text."""
        if len(self._ids) > _IDS_PER_SLOT << self._slot_bits:
            self._forget()
        slots = (words.hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
        spans = self._places.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes[slots] != words.hashes)
        _, first_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans[misses] = self._remember(words.spelled(unique_misses))[inverse]
        self._hashes[slots[unique_misses]], self._places[slots[unique_misses]] = (
            words.hashes[unique_misses],
            spans[unique_misses],
        )
        token_ids = np.frombuffer(self._ids, np.uint32)[concat_ranges(*spans.T)]
        return token_ids, lengths_to_offsets(spans[:, 1])[words.offsets]
