"""Encode conversations as token ids with a loss mask for supervised fine-tuning.

Sequences are assembled from tokens rather than by tokenising a rendered string. Each text is
encoded separately, and template markers are inserted as reserved ids that no text can produce. As a
result, no token crosses a mask boundary, and message content cannot inject a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.functions.sql import alias_agg_columns, alias_exprs, struct_of
from floorcast.llm.arrays import (
    coverage_mask,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
    to_lists,
)
from floorcast.llm.byte_tokens import load_tokenizer, decode_ids
from floorcast.llm.chat_template import ChatTemplate
from floorcast.llm.tasks import (
    SLICE_BYTES,
    SLICE_ROWS,
    Columns,
    map_batches,
    slice_by_size,
)
from floorcast.operators.execution import materialize
from floorcast.operators.frames import with_expressions
from floorcast.operators.keyed import broadcast_if_small
from floorcast.operators.ordering import add_row_numbers

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_PART_COLUMNS = ("conv_id", "part", "n_parts")
_PART_SCHEMA = "conv_id long, part long, n_parts long"
_TURN_BYTES = "octet_length(role) + octet_length(text) + 1L"
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


class _ChatTokenizer:
    """A tokenizer whose vocabulary is extended with the markers of a chat template."""

    def __init__(self, tokenizer_path: str, template: ChatTemplate) -> None:
        self._tokenizer = load_tokenizer(tokenizer_path)
        self._template = template
        self._first_marker = len(self._tokenizer.spellings)
        markers = pa.array(template.markers, pa.large_binary())
        self._spellings = pa.concat_arrays([self._tokenizer.spellings, markers])
        self._roles = pa.array(list(template.roles), pa.large_string())
        self._begin, self._naming = self._ids_of([template.begin, template.naming])
        self._openings, self._closings = map(
            self._ids_of, (template.openings, template.closings)
        )

    def _ids_of(self, markers: list[str]) -> np.ndarray:
        return self._first_marker + np.array(
            [self._template.markers.index(m) for m in markers]
        )

    def _spelled(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return decode_ids(self._spellings, ids, offsets).cast(pa.large_string())

    def _texts(
        self, ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Array:
        """Decode and unescape the given ranges of token ids."""
        decoded = self._spelled(
            ids[concat_ranges(starts, stops - starts)],
            lengths_to_offsets(stops - starts),
        )
        return self._template.unescape(decoded)

    def assemble(self, parts: pa.RecordBatch) -> Columns:
        """Build the token ids and loss mask for each part.

        Each turn has six slots, some of them empty. A prefix sum of their sizes gives their offsets.
        """
        turns = parts["turns"].flatten()
        roles, texts = (field.cast(pa.large_string()) for field in turns.flatten())
        turn_offsets = lengths_to_offsets(
            pc.list_value_length(parts["turns"]).to_numpy()
        )
        role_index = (
            pc.index_in(roles, self._roles).fill_null(len(self._roles)).to_numpy()
        )
        is_custom = role_index == len(self._roles)
        is_first = np.zeros(len(role_index), bool)
        is_first[turn_offsets[:-1]] = parts["part"].to_numpy() == 0

        escape = self._template.escape
        encode = self._tokenizer.encode
        name_ids, name_offsets = encode(escape(pc.if_else(is_custom, roles, "")))
        text_ids, text_offsets = encode(escape(texts))
        name_sizes = np.diff(name_offsets)
        text_sizes = np.diff(text_offsets)
        slots = (is_first, is_custom, name_sizes, 1, text_sizes, 1)
        sizes = np.column_stack(np.broadcast_arrays(*slots))
        slot_offsets = lengths_to_offsets(sizes.ravel())
        begin, name_marker, name, opening, text, closing = (
            slot_offsets[:-1].reshape(sizes.shape).T
        )

        ids = np.empty(slot_offsets[-1], np.int32)
        ids[begin[is_first]], ids[name_marker[is_custom]] = self._begin, self._naming
        ids[opening], ids[closing] = (
            self._openings[role_index],
            self._closings[role_index],
        )
        ids[concat_ranges(name, name_sizes)], ids[concat_ranges(text, text_sizes)] = (
            name_ids,
            text_ids,
        )

        loss_roles = pa.array(self._template.learned_roles, pa.large_string())
        in_loss = pc.is_in(roles, loss_roles).to_numpy(zero_copy_only=False)
        mask = coverage_mask(
            text[in_loss], closing[in_loss] + self._template.learn_closing, len(ids)
        )
        offsets = slot_offsets[turn_offsets * sizes.shape[1]]
        return {"ids": to_lists(ids, offsets), "loss_mask": to_lists(mask, offsets)}

    def take_apart(self, parts: pa.RecordBatch) -> Columns:
        (ids, offsets), (mask, _) = from_lists(parts["ids"]), from_lists(
            parts["loss_mask"]
        )
        marker_pos = np.flatnonzero(ids >= self._first_marker)
        marker_index, role_index = np.nonzero(ids[marker_pos, None] == self._openings)
        opening = marker_pos[marker_index]
        is_custom = role_index == len(self._roles)
        names = self._texts(
            ids, np.where(is_custom, marker_pos[marker_index - 1] + 1, opening), opening
        )
        roles = pc.coalesce(
            self._roles.take(pa.array(role_index, mask=is_custom)), names
        )
        texts = self._texts(ids, opening + 1, marker_pos[marker_index + 1])
        turns = pa.StructArray.from_arrays([roles, texts], ["role", "text"])

        runs = find_run_offsets(mask, offsets_to_row_indices(offsets))
        starts = runs[:-1][mask[runs[:-1]]]
        stops = runs[1:][mask[runs[:-1]]]
        loss_texts = to_lists(
            self._texts(ids, starts, stops), starts.searchsorted(offsets)
        )
        return {
            "formatted": self._spelled(ids, offsets),
            "turns": to_lists(turns, opening.searchsorted(offsets)),
            "learned": pc.binary_join(loss_texts, pa.scalar("", pa.large_string())),
        }


def _assign_parts(turns: DataFrame, part_turns: int, part_bytes: int) -> DataFrame:
    """Add `part` and `n_parts` columns, using a distributed sort to split long conversations."""

    def join_summaries(df: DataFrame, by_conversation: DataFrame) -> DataFrame:
        summaries = broadcast_if_small(
            by_conversation.withColumnRenamed("conv_id", "own")
        )
        return df.join(summaries, F.expr("conv_id <=> own"), "left").drop("own")

    max_turns = f"least({part_turns}, greatest(1, {part_bytes} DIV max({_TURN_BYTES})))"
    per_part = f"if(sum({_TURN_BYTES}) > {part_bytes}, {max_turns}, {part_turns})"
    part_aggs = alias_agg_columns(
        per_part=per_part, n_parts=f"(count(*) - 1) DIV {per_part} + 1"
    )
    long_conversations = materialize(
        turns.groupBy("conv_id").agg(*part_aggs).filter("n_parts > 1")
    )
    if long_conversations.isEmpty():
        return with_expressions(turns, part="0L", n_parts="1L")
    joined = join_summaries(turns, long_conversations)
    single_part = with_expressions(
        joined.filter("n_parts IS NULL"), part="0L", n_parts="1L"
    )
    with_tiebreaker = with_expressions(
        joined.filter("n_parts > 1"), copy="monotonically_increasing_id()"
    )
    numbered = add_row_numbers(
        materialize(with_tiebreaker), ["conv_id", *_TURN_ORDER, "copy"]
    ).frame
    first_positions = materialize(
        numbered.groupBy("conv_id").agg(*alias_agg_columns(first="min(pos)"))
    )
    multi_part = with_expressions(
        join_summaries(numbered, first_positions), part="(pos - first) DIV per_part"
    )
    return single_part.unionByName(multi_part.select(*single_part.columns))


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 256,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Encode rows of `conv_id`, `turn`, `role` and `text` as token `ids` and a `loss_mask`.

    Each conversation yields one row per `part_turns` turns, with `part` from 0 to `n_parts - 1`;
    concatenating the parts gives the full sequence. If a conversation exceeds `part_bytes`, the
    turns per part are capped at the number of times its longest turn fits in that limit, with a
    minimum of one. Turns are never split. A task holds at most one part of a conversation at a
    time, which needs about 30 times the size of its texts in memory. Texts are shuffled once,
    except in multi-part conversations. The tokenizer must be supported by `load_tokenizer`.

    Turns are ordered by `turn` (nulls last), then by role and text; duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    if part_turns < 1:
        raise ValueError("a part holds at least one turn")
    cleaned = turns.selectExpr(
        *alias_exprs(conv_id="bigint(conv_id)", unnumbered="turn IS NULL", turn="turn"),
        *alias_exprs(role="coalesce(role, '')", text="coalesce(text, '')"),
    )
    sorted_turns = f"sort_array(collect_list({struct_of(_TURN_ORDER)}))"
    turn_aggs = alias_agg_columns(
        turns=f"transform({sorted_turns}, said -> struct(said.role, said.text))",
        size=f"sum({_TURN_BYTES})",
    )
    parts = (
        _assign_parts(cleaned, part_turns, part_bytes)
        .groupBy(*_PART_COLUMNS)
        .agg(*turn_aggs)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            codec = _ChatTokenizer(tokenizer_path, template)
            for chunk in slice_by_size(batch, batch["size"], SLICE_BYTES):
                yield {name: chunk[name] for name in _PART_COLUMNS} | codec.assemble(
                    chunk
                )

    return map_batches(
        parts,
        encode_batches,
        f"{_PART_SCHEMA}, ids array<int>, loss_mask array<boolean>",
    )


def decode_conversations(
    formatted: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Invert `format_conversations` per part, using only the ids and mask, without a shuffle.

    Returns the decoded text as `formatted`, the `role` and `text` of each turn as `turns`, and the
    text covered by the loss mask as `learned`. The last two are unescaped.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            codec = _ChatTokenizer(tokenizer_path, template)
            for chunk in slice_by_size(
                batch, pc.list_value_length(batch["ids"]), SLICE_BYTES // 2
            ):
                yield {name: chunk[name] for name in _PART_COLUMNS} | codec.take_apart(
                    chunk
                )

    decoded_schema = "formatted string, turns array<struct<role: string, text: string>>, learned string"
    parts = formatted.select(*_PART_COLUMNS, "ids", "loss_mask")
    return map_batches(parts, decode_batches, f"{_PART_SCHEMA}, {decoded_schema}")


def _fingerprint_parts(parts: Iterator[dict]) -> dict:
    """Compute the fingerprint of one conversation from its ordered parts."""
    result = next(parts)
    if result["n_parts"] == 1:
        return result
    hashers = {name: hashlib.sha256(result[name].encode()) for name in _DIGEST_COLUMNS}
    for part in parts:
        result |= {name: result[name] + part[name] for name in _COUNT_COLUMNS}
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return result | {name: hasher.hexdigest() for name, hasher in hashers.items()}


def compute_fingerprints(decoded: DataFrame) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of the `decode_conversations` output.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. Single-part
    conversations are hashed before the shuffle. SHA-256 cannot be parallelised, so the parts of a
    longer conversation are streamed through one task, which holds only one batch at a time.
    """

    def hash_if_single_part(expr: str) -> str:
        return f"if(n_parts = 1, sha2({expr}, 256), {expr})"

    lines = r"transform(turns, said -> concat(said.role, '\n', said.text, '\n'))"
    parts = decoded.selectExpr(
        *_PART_COLUMNS,
        *alias_exprs(
            n_turns="size(turns)",
            turns_sha256=hash_if_single_part(f"array_join({lines}, '')"),
            loss_chars="length(learned)",
            loss_sha256=hash_if_single_part("learned"),
            formatted_chars="length(formatted)",
        ),
    )

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = (
            _fingerprint_parts(group)
            for _, group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(conversations, SLICE_ROWS):
            yield {name: [record[name] for record in chunk] for name in chunk[0]}

    schema = """conv_id long, n_turns long, turns_sha256 string, loss_chars long,
        loss_sha256 string, formatted_chars long"""
    return map_batches(
        parts.repartition("conv_id").sortWithinPartitions(*_PART_COLUMNS),
        merge_parts,
        schema,
    )
