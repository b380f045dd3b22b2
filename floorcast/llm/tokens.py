"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from floorcast.llm.arrays import lengths_to_offsets
from floorcast.llm.word_table import WordTokenCache
from floorcast.llm.words import Words

ID_TYPE = np.dtype("<u4")

# Normalizer and pre-tokenizer settings of word-level BPE files. With these, no token crosses
# whitespace or the end of a run of letters.
_WORD_LEVEL_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_LATIN_1_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SLOT_BITS = 22


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file path, which every executor must be able to read, and the end-of-text id."""

    path: str
    end_id: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending `end_id` to each text. Nulls count as empty."""
        ids, offsets = _get_encoder(self.path).encode(texts.fill_null(""))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def id_bits(self) -> int:
        """Return the bit width of the largest token id."""
        return max(_get_encoder(self.path).largest_id, self.end_id).bit_length()


class _TextEncoder:
    """Encoder that passes each text to the tokenizer unchanged."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self.largest_id = max(tokenizer.get_vocab().values())

    def ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(self.ids_of(text), ID_TYPE) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


def punctuation_after_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of adjacent byte pairs where an ASCII letter is followed by a byte below "0"."""
    lowercased = data[:-1] | 0x20
    return (lowercased >= ord("a")) & (lowercased <= ord("z")) & (data[1:] < ord("0"))


class _CachingWordEncoder(_TextEncoder):
    """Encoder that gives the same ids as `_TextEncoder`, using a fixed-size per-word cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._spelling = {
            code_point: tokenizer.pre_tokenizer.pre_tokenize_str(
                chr(code_point).lower()
            )[0][0]
            for code_point in range(256)
            if _LATIN_1_LETTERS.fullmatch(chr(code_point))
        }
        self._table = WordTokenCache(self.ids_of, _SLOT_BITS)

    def ids_of(self, text: str) -> list[int]:
        """Tokenise `text`. A run of Latin-1 letters is one pre-token, so it goes straight to BPE."""
        if not _LATIN_1_LETTERS.fullmatch(text):
            return super().ids_of(text)
        tokens = self._tokenizer.model.tokenize(text.translate(self._spelling))
        return [token.id for token in tokens]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = self._table.encode(Words.of(texts, punctuation_after_letter))
        return ids.astype(ID_TYPE, copy=False), offsets


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _TextEncoder:
    """Load one encoder per worker process, so that its word cache is reused across tasks."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    is_word_level = all(
        config[step] == value for step, value in _WORD_LEVEL_TOKENIZER_CONFIG.items()
    )
    special_tokens = [token["content"] for token in config["added_tokens"]]
    specials_are_single_words = all(
        re.fullmatch(r"<\|\w+\|>", token) for token in special_tokens
    )
    return (
        _CachingWordEncoder(tokenizer)
        if is_word_level and specials_are_single_words
        else _TextEncoder(tokenizer)
    )
