"""Tokenizers that map every token to a known byte sequence, so that ids can be decoded."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from floorcast.llm.arrays import to_binaries
from floorcast.llm.tokens import punctuation_after_letter
from floorcast.llm.word_table import WordTokenCache
from floorcast.llm.words import Words, texts_to_bytes

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(0x100)).difference(_PRINTABLE_BYTES))
_CODEPOINT_TO_BYTE = dict(enumerate(_OTHER_BYTES, start=0x100))
_BYTE_TO_CODEPOINT = {byte: codepoint for codepoint, byte in _CODEPOINT_TO_BYTE.items()}

_SENTENCEPIECE_SPACE = "\u2581"
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_CROSS_CHUNK_PATTERN = re.compile(rb"[^\x00-\x20][ \n]|[A-Za-z][\x00-\x2f]")
_SLOT_BITS = 21


def _pretokenise(texts: pa.Array, wordwise: bool) -> Words:
    """Split the texts into chunks that cover every byte and can be tokenised independently.

    With `wordwise`, a chunk ends after a run of ASCII letters followed by punctuation, or after any
    visible character followed by a space or line feed. Characters in the Unicode blocks that
    contain other whitespace do not count as visible.
    """
    data, text_offsets = texts_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if wordwise:
        visible = data > 0x20
        visible[1:] &= data[:-1] != 0xC2
        visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        space_follows = (data[1:] == 0x20) | (data[1:] == 0x0A)
        is_boundary[1:-1] = visible[:-1] & space_follows | punctuation_after_letter(
            data
        )
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Words(
        data, text_offsets, bounds[:-1], bounds[1:], bounds.searchsorted(text_offsets)
    )


def decode_ids(token_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Decode each row of a ragged id array by concatenating its entries in `token_bytes`."""
    data, byte_offsets = texts_to_bytes(token_bytes.take(ids))
    return to_binaries(data, byte_offsets[offsets])


class ByteTokenizer:
    """A tokenizer that exposes each token's bytes as `spellings` and byte count as `lengths`.

    If `wordwise` is set, a text's ids are the concatenated ids of its `_pretokenise` chunks.
    """

    def __init__(
        self,
        token_bytes: Sequence[bytes],
        encode_text: Callable[[str], list[int]],
        wordwise: bool,
    ) -> None:
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.array([len(token) for token in token_bytes], np.int32)
        self.wordwise = wordwise
        self._table = WordTokenCache(encode_text, _SLOT_BITS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts verbatim and return token ids and row offsets. Nulls count as empty.

        No prefix or suffix is added, and special token strings are encoded as plain text.
        """
        ids, offsets = self._table.encode(_pretokenise(texts, self.wordwise))
        return ids.view(np.int32), offsets


def _load_byte_level_tokenizer(path: str) -> ByteTokenizer:
    tokenizer = Tokenizer.from_file(path)
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    if pre_tokenizer.get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level vocabulary")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    tokenizer.pre_tokenizer.add_prefix_space = False
    only_special = all(added["special"] for added in config["added_tokens"])
    wordwise = pre_tokenizer["use_regex"] and only_special and not config["normalizer"]
    tokenize_word = tokenizer.model.tokenize

    def encode_text(text: str) -> list[int]:
        if wordwise and _PLAIN_WORD.fullmatch(text):
            byte_level_text = (
                text.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            return [token.id for token in tokenize_word(byte_level_text)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    bytes_by_id = {
        token_id: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    } | {added["id"]: added["content"].encode() for added in config["added_tokens"]}
    token_bytes = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
    ]
    return ByteTokenizer(token_bytes, encode_text, wordwise)


def _load_sentencepiece_tokenizer(path: str) -> ByteTokenizer:
    processor = SentencePieceProcessor(model_file=path)
    # SentencePiece prepends a space to every text. For a text with no leading space, prepend a line
    # feed, which never merges with adjacent characters, and then drop the prefix tokens.
    prefix_length = len(processor.encode("\n"))

    def encode_text(text: str) -> list[int]:
        if len(text) > 1 and text[0] == " ":
            return processor.encode(text[1:])
        return processor.encode(f"\n{text}")[prefix_length:]

    def decode_token(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()

    token_bytes = [
        decode_token(token_id) for token_id in range(processor.get_piece_size())
    ]
    merges_line_feed = any(b"\n" in piece and len(piece) > 1 for piece in token_bytes)
    wordwise = not merges_line_feed and not any(
        map(_CROSS_CHUNK_PATTERN.search, token_bytes)
    )
    return ByteTokenizer(token_bytes, encode_text, wordwise)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteTokenizer:
    """Load a byte-level `tokenizers` `.json` file or a SentencePiece model.

    Each worker process caches two tokenizers so that their word caches are reused across tasks.
    """
    return (
        _load_byte_level_tokenizer(path)
        if path.endswith(".json")
        else _load_sentencepiece_tokenizer(path)
    )
