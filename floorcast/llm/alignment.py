"""Align two tokenizations of the same texts for cross-vocabulary distillation.

A text is split into groups at the byte offsets where tokenizers A and B share a token boundary.
The groups are the connected components of the token overlap graph and are labeled by pointer
jumping (Wyllie, 1979). A group's link is the pair of its last A token and its last B token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns
from floorcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
    to_lists,
)
from floorcast.llm.byte_tokens import ByteTokenizer, load_tokenizer, decode_ids
from floorcast.llm.tasks import SLICE_BYTES, Columns, map_batches, slice_by_text_bytes
from floorcast.operators.execution import materialize, new_scratch_path
from floorcast.operators.keyed import broadcast_if_small

OUTPUT_TYPES = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_groups": "array<int>",
    "b_groups": "array<int>",
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, times: int>>",
}
"""The output columns supported by `align_tokens` and their Spark types."""

_PAIR_KEY = ["a_id", "b_id"]
_SCORE_EXPRS = {
    "n_links": "coalesce(sum(times), 0)",
    "n_best": "coalesce(sum(times) FILTER (WHERE best), 0)",
    "count_sum": "coalesce(sum(times * count), 0)",
}
# Separator after each id in `groups`: within a side, end of side A, end of group, end of text.
_SEPARATORS = (",", "|", ";", "")
# A non-trailing space that is a token boundary for every `wordwise` tokenizer.
_WORD_GAP = re.compile(rb"(?<=[!-~]) (?=.)", re.DOTALL)


def assign_token_groups(
    a_lengths: np.ndarray, b_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based group index of each token in two sequences covering the same bytes.

    Each token points to the rightmost overlapping token on the other side, the one containing its
    last byte. Two tokens ending at the same offset would form a cycle, so the A token points to
    itself instead. Each pointer-jumping step doubles the distance covered, so all tokens point to
    their group's terminal token after O(log n) steps, where n is the size of the largest group.
    """
    tokens = np.arange(len(a_lengths) + len(b_lengths), dtype=np.int32)
    a_tokens, b_tokens = np.split(tokens, [len(a_lengths)])
    a_successors = np.repeat(b_tokens, b_lengths).take(np.cumsum(a_lengths) - 1)
    b_successors = np.repeat(a_tokens, a_lengths).take(np.cumsum(b_lengths) - 1)
    successors = np.concatenate([a_successors, b_successors])
    is_terminal = successors.take(a_successors) == a_tokens
    np.copyto(successors[: len(a_tokens)], a_tokens, where=is_terminal)
    while not np.array_equal(
        next_successors := successors.take(successors), successors
    ):
        successors = next_successors
    labels = (np.cumsum(is_terminal, dtype=np.int32) - 1).take(successors)
    return labels[: len(a_tokens)], labels[len(a_tokens) :]


class _Tokenisation(NamedTuple):
    """One tokenization of a batch, with text boundaries (`offsets`) and group boundaries (`cuts`)."""

    ids: np.ndarray
    offsets: np.ndarray
    groups: np.ndarray
    cuts: np.ndarray


@lru_cache(maxsize=1)
def _format_ids(ids: int) -> pa.Array:
    formatted = [
        f"{token_id}{separator}" for token_id in range(ids) for separator in _SEPARATORS
    ]
    return pa.array(formatted, pa.large_string())


def _tokenise_texts(
    texts: pa.Array, *tokenizers: ByteTokenizer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tokenizer's ids and offsets; a text that fails any round trip gets no ids."""
    prefixed_texts = pc.binary_replace_slice(
        texts.fill_null("").cast(pa.large_binary()), 0, 0, " "
    )
    encodings = [tokenizer.encode(prefixed_texts) for tokenizer in tokenizers]
    is_valid = pc.binary_length(prefixed_texts).to_numpy() > 1
    for tokenizer, encoding in zip(tokenizers, encodings, strict=True):
        is_valid &= pc.equal(
            decode_ids(tokenizer.spellings, *encoding), prefixed_texts
        ).to_numpy(False)
    for ids, offsets in encodings:
        token_counts = np.diff(offsets)
        yield ids[np.repeat(is_valid, token_counts)], lengths_to_offsets(
            token_counts * is_valid
        )


class Alignment:
    """Token alignment for a batch of texts, with one property per column in `OUTPUT_TYPES`.

    The texts are aligned as one concatenated sequence, since every text ends on a group boundary.
    """

    def __init__(self, texts: pa.Array, a: ByteTokenizer, b: ByteTokenizer) -> None:
        (a_ids, a_offsets), (b_ids, b_offsets) = _tokenise_texts(texts, a, b)
        a_groups, b_groups = assign_token_groups(
            a.lengths.take(a_ids), b.lengths.take(b_ids)
        )
        self._a = _Tokenisation(a_ids, a_offsets, a_groups, find_run_offsets(a_groups))
        self._b = _Tokenisation(b_ids, b_offsets, b_groups, find_run_offsets(b_groups))
        self._ids = max(len(a.lengths), len(b.lengths))

    @cached_property
    def _first_group(self) -> np.ndarray:
        return self._a.cuts.searchsorted(self._a.offsets)

    def _groups_within_texts(self, side: _Tokenisation) -> pa.Array:
        group_offsets = np.repeat(
            self._first_group[:-1].astype(np.int32), np.diff(side.offsets)
        )
        return to_lists(side.groups - group_offsets, side.offsets)

    @property
    def n_a(self) -> np.ndarray:
        return np.diff(self._a.offsets)

    @property
    def n_b(self) -> np.ndarray:
        return np.diff(self._b.offsets)

    @property
    def n_groups(self) -> np.ndarray:
        return np.diff(self._first_group)

    @property
    def a_ids(self) -> pa.Array:
        return to_lists(self._a.ids, self._a.offsets)

    @property
    def b_ids(self) -> pa.Array:
        return to_lists(self._b.ids, self._b.offsets)

    @property
    def a_groups(self) -> pa.Array:
        return self._groups_within_texts(self._a)

    @property
    def b_groups(self) -> pa.Array:
        return self._groups_within_texts(self._b)

    @property
    def groups(self) -> pa.Array:
        a, b = self._a, self._b
        entries = np.empty(len(a.ids) + len(b.ids), np.int32)
        entries[np.arange(len(a.ids)) + b.cuts.take(a.groups)] = a.ids
        entries[np.arange(len(b.ids)) + a.cuts[1:].take(b.groups)] = b.ids
        entries *= len(_SEPARATORS)
        entries[a.cuts[1:] + b.cuts[:-1] - 1] += _SEPARATORS.index("|")
        entries[a.cuts[1:] + b.cuts[1:] - 1] += _SEPARATORS.index(";")
        offsets = a.offsets + b.offsets
        entries[offsets[1:][self.n_a > 0] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        return decode_ids(_format_ids(self._ids), entries, offsets).view(
            pa.large_string()
        )

    @property
    def links(self) -> pa.Array:
        shape = (len(self.n_a), self._ids, self._ids)
        terminal_ids = (side.ids.take(side.cuts[1:] - 1) for side in (self._a, self._b))
        keys = np.sort(
            np.ravel_multi_index(
                (offsets_to_row_indices(self._first_group), *terminal_ids), shape
            )
        )
        run_offsets = find_run_offsets(keys)
        row_indices, *pair_ids = np.unravel_index(keys[run_offsets[:-1]], shape)
        fields = [field.astype(np.int32) for field in (*pair_ids, np.diff(run_offsets))]
        entries = pa.StructArray.from_arrays(fields, [*_PAIR_KEY, "times"])
        return to_lists(entries, row_indices.searchsorted(np.arange(shape[0] + 1)))


def _split_text(text: bytes, segment_bytes: int) -> Iterator[bytes]:
    """Split a text at the first word boundary after every `segment_bytes` bytes.

    The separating spaces are dropped; alignment restores them by prefixing each segment with one.
    """
    start = 0
    while boundary := _WORD_GAP.search(text, start + segment_bytes):
        yield text[start : boundary.start()]
        start = boundary.end()
    yield text[start:]


def _to_single_row_list(values: np.ndarray | pa.Array) -> pa.Array:
    return to_lists(values, np.array([0, len(values)]))


def _merge_segment_outputs(
    name: str, segment_outputs: list, group_counts: list[int]
) -> np.ndarray | pa.Array:
    """Merge one output column across a text's segments, given each segment's group count."""
    if OUTPUT_TYPES[name] == "long":
        return np.sum(segment_outputs, axis=0)
    if name == "groups":
        return pc.binary_join_element_wise(
            *segment_outputs, pa.scalar(";", pa.large_string())
        )
    values = [output.flatten() for output in segment_outputs]
    if name in ("a_groups", "b_groups"):
        values = list(
            map(pc.add, values, lengths_to_offsets(group_counts).astype(np.int32))
        )
    if name != "links":
        return _to_single_row_list(pa.concat_arrays(values))
    grouped_pairs = pa.Table.from_struct_array(pa.chunked_array(values)).group_by(
        _PAIR_KEY, use_threads=False
    )
    links = grouped_pairs.aggregate([("times", "sum")]).rename_columns(
        {"times_sum": "times"}
    )
    sorted_links = links.sort_by([(column, "ascending") for column in _PAIR_KEY])
    return _to_single_row_list(
        sorted_links.to_struct_array().combine_chunks().cast(values[0].type)
    )


def _align_texts(
    texts: pa.Array, a: ByteTokenizer, b: ByteTokenizer, outputs: Sequence[str]
) -> Columns:
    alignment = Alignment(texts, a, b)
    return {name: getattr(alignment, name) for name in outputs}


def align_long_text(
    text: bytes,
    a: ByteTokenizer,
    b: ByteTokenizer,
    outputs: Sequence[str],
    stretch_bytes: int,
) -> Columns:
    """Compute `outputs` for a single text, one segment at a time to limit memory use.

    Groups only span word boundaries if a tokenizer's tokens do, in which case the text is not split.
    """
    results = []
    for segment in (
        _split_text(text, stretch_bytes) if a.wordwise and b.wordwise else [text]
    ):
        results.append(
            _align_texts(
                pa.array([segment]).view(pa.string()), a, b, [*outputs, "n_groups"]
            )
        )
        if not results[-1]["n_groups"].any():
            return {name: results[-1][name] for name in outputs}
    group_counts = [result["n_groups"].item() for result in results]
    return {
        name: _merge_segment_outputs(
            name, [result.pop(name) for result in results], group_counts
        )
        for name in outputs
    }


def align_tokens(
    documents: DataFrame,
    a_path: str,
    b_path: str,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
    stretch_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Tokenize each space-prefixed text with tokenizers A and B and align them, without a shuffle.

    Return `doc_id` and the requested `outputs`:

    - `n_a`, `n_b`, `n_groups`: the token and group counts.
    - `a_ids`, `b_ids`, `a_groups`, `b_groups`: each token's id and zero-based group index.
    - `groups`: the same alignment serialized as `a1,a2|b1;a3|b2,b3`.
    - `links`: each linked pair of ids in the text, with its occurrence count as `times`.

    A text has no tokens if it is null or empty, or does not round-trip through both tokenizers.
    Rows are aligned independently, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces empty output.

    Alignment needs about 40 times a text's size in memory. Texts longer than `stretch_bytes` are
    therefore processed in segments, with the same result, and only the text and its outputs are
    held in memory in full.
    """
    if stretch_bytes < 1:
        raise ValueError("a stretch holds at least one byte")

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(batches):
            align_args = load_tokenizer(a_path), load_tokenizer(b_path), outputs
            is_long = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy() > stretch_bytes
            )
            if len(short_docs := batch.filter(~is_long)):
                yield {"doc_id": short_docs["doc_id"]} | _align_texts(
                    short_docs["text"], *align_args
                )
            for row_index in np.flatnonzero(is_long):
                text = batch["text"][row_index].as_buffer()
                doc_id = batch["doc_id"].slice(row_index, 1)
                yield {"doc_id": doc_id} | align_long_text(
                    bytes(text), *align_args, stretch_bytes
                )

    schema = ", ".join(
        ["doc_id long", *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    return map_batches(documents.select("doc_id", "text"), align_batches, schema)


def count_token_links(aligned_df: DataFrame) -> DataFrame:
    """Count links per (`a_id`, `b_id`) and flag the most frequent `a_id` per `b_id` as `best`.

    Ties are all flagged. One token of a linked pair is always a suffix of the other, so the row
    count is bounded by the total token length of the vocabularies, regardless of corpus size.
    """
    links_df = aligned_df.selectExpr("inline(links)")
    counts_df = links_df.groupBy(*_PAIR_KEY).agg(*alias_agg_columns(count="sum(times)"))
    return counts_df.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY b_id) AS best"
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace each row's `links` with scores measuring their agreement with the whole corpus.

    `n_links` is the number of links, `n_best` the number flagged `best` by `count_token_links`, and
    `count_sum` the sum of their corpus counts; all are 0 for a row without links. Duplicate rows
    are counted and kept. Other columns pass through unless they share a name with a score column.

    The input is read twice, so it is first staged as Parquet, which stores the ids compactly.
    """
    spark = aligned_df.sparkSession
    scratch_path = new_scratch_path(spark, "links")
    indexed_df = aligned_df.drop(*_SCORE_EXPRS).selectExpr(
        "monotonically_increasing_id() AS row_no",
        "struct(* EXCEPT (links)) AS others",
        "links",
    )
    indexed_df.write.parquet(scratch_path)
    staged_df = spark.read.schema(indexed_df.schema).parquet(scratch_path)
    counts_df = broadcast_if_small(materialize(count_token_links(staged_df)))
    joined_df = staged_df.selectExpr("row_no", "inline_outer(links)").join(
        counts_df, _PAIR_KEY, "left"
    )
    scores_df = joined_df.groupBy("row_no").agg(*alias_agg_columns(**_SCORE_EXPRS))
    return staged_df.join(scores_df, "row_no").select("others.*", *_SCORE_EXPRS)
