"""Substring deduplication: remove long passages that already appear in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns
from floorcast.llm import recompression
from floorcast.llm.arrays import (
    coverage_mask,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_offsets,
    to_lists,
)
from floorcast.llm.documents import deduplicate_by_id
from floorcast.llm.tasks import Columns, map_batches, slice_by_text_bytes
from floorcast.llm.words import Words, bytes_to_texts
from floorcast.operators.execution import materialize, new_scratch_path

_WINDOW_RANGE_SCHEMA = "name long, doc_id long, start int, windows int"
_SEGMENT_SCHEMA = f"anchor long, {_WINDOW_RANGE_SCHEMA}"
_CLEANED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed array<struct<start: long, stop: long>>"
)


def _extract_anchor_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit one row per run of windows sharing an anchor, with the run's content hash as `name`."""
    for batch in slice_by_text_bytes(batches):
        words = Words.of(batch["text"])
        levels = recompression.recompress(words.hashes)
        starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - width + 1, 0)
        )
        anchors = recompression.find_window_anchors(levels, width)[starts]
        row_indices = words.owners[starts]
        run_offsets = find_run_offsets(anchors, row_indices)
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        yield {
            "anchor": anchors[first].view(np.int64),
            "name": recompression.hash_spans(
                levels, starts[first], starts[last] + width
            ),
            "doc_id": batch["doc_id"].take(row_indices[first]),
            "start": starts[first] - words.offsets[row_indices[first]],
            "windows": np.diff(run_offsets),
        }


def _get_attached_ranges(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-level start word index and window count of each range attached to a text."""
    starts, offsets = from_lists(batch["starts"])
    return (
        starts + words.offsets[offsets_to_row_indices(offsets)],
        from_lists(batch["windows"])[0],
    )


def _explode_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Explode the attached ranges into one row per window, merging identical adjacent windows."""
    for batch in slice_by_text_bytes(batches):
        words = Words.of(batch["text"])
        starts = np.sort(concat_ranges(*_get_attached_ranges(batch, words)))
        # A span's hash depends only on its own words, so words outside the windows can be skipped.
        covered_words = np.flatnonzero(
            coverage_mask(starts, starts + width, len(words.starts))
        )
        levels = recompression.recompress(words.hashes[covered_words])
        remapped_starts = covered_words.searchsorted(starts)
        hashes = recompression.hash_spans(
            levels, remapped_starts, remapped_starts + width
        )
        row_indices = words.owners[starts]
        run_offsets = find_run_offsets(
            hashes, row_indices, starts - np.arange(len(starts))
        )
        first = run_offsets[:-1]
        yield {
            "name": hashes[first],
            "doc_id": batch["doc_id"].take(row_indices[first]),
            "start": starts[first] - words.offsets[row_indices[first]],
            "windows": np.diff(run_offsets),
        }


def _remove_ranges(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Remove the words covered by the attached ranges, along with their trailing whitespace."""
    for batch in slice_by_text_bytes(batches):
        words = Words.of(batch["text"])
        starts, window_counts = _get_attached_ranges(batch, words)
        is_removed = coverage_mask(
            starts, starts + window_counts + width - 1, len(words.starts)
        )
        run_offsets = find_run_offsets(is_removed, words.owners)
        span_starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
        span_stops = run_offsets[1:][is_removed[run_offsets[:-1]]]
        row_indices = words.owners[span_starts]

        next_word_starts = np.append(words.starts, len(words.data))[span_stops]
        byte_starts = words.starts[span_starts]
        byte_stops = np.minimum(next_word_starts, words.bounds[row_indices + 1])
        span_offsets = row_indices.searchsorted(np.arange(batch.num_rows + 1))
        remaining_bytes = np.delete(
            words.data, concat_ranges(byte_starts, byte_stops - byte_starts)
        )
        spans = [
            span_starts - words.offsets[row_indices],
            span_stops - words.offsets[row_indices],
        ]
        yield {
            "doc_id": batch["doc_id"],
            "text": bytes_to_texts(
                remaining_bytes,
                words.bounds
                - lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
            ),
            "n_words": words.counts,
            "n_removed": row_sums(span_stops - span_starts, span_offsets),
            "removed": to_lists(
                pa.StructArray.from_arrays(spans, ["start", "stop"]), span_offsets
            ),
        }


def _filter_shared_keys(df: DataFrame, key: str, **extra_aggs: str) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding the lowest id as `first_doc`.

    Keys are aggregated map-side. The rebalance hint separates the aggregation from the join, so
    that adaptive query execution can split a skewed key across many tasks.
    """
    aggs = alias_agg_columns(
        first_doc="min(doc_id)", last_doc="max(doc_id)", **extra_aggs
    )
    shared_keys_df = (
        df.groupBy(key).agg(*aggs).filter("first_doc < last_doc").drop("last_doc")
    )
    return df.join(shared_keys_df.hint("rebalance"), key)


def _materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize to Parquet, which stores narrow rows far more compactly than a checkpoint."""
    scratch_path = new_scratch_path(df.sparkSession, "windows")
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def _attach_ranges(texts_df: DataFrame, ranges_df: DataFrame, how: str) -> DataFrame:
    aggs = alias_agg_columns(held="collect_list(struct(start, windows))")
    grouped_df = ranges_df.groupBy("doc_id").agg(*aggs)
    doc_ranges_df = grouped_df.selectExpr(
        "doc_id", "held.start AS starts", "held.windows AS windows"
    )
    return texts_df.join(doc_ranges_df.hint("shuffle_hash"), "doc_id", how)


def remove_duplicate_substrings(documents: DataFrame, width: int = 50) -> DataFrame:
    """Remove every window of `width` words that also appears in a document with a smaller id.

    Recompression assigns each window an anchor symbol shared by identical windows, and only one row
    per segment (a run of windows with the same anchor) is shuffled. Three aggregation passes then
    narrow down the candidates without comparing documents pairwise:

    1. If an anchor occurs in only one document, none of its windows are duplicates.
    2. If a segment's content hash occurs in an earlier document, the whole segment is a duplicate.
    3. That leaves the first occurrence of each hash for anchors with several hashes. These segments
       lie at the edges of duplicate passages, and their windows are compared individually by hash.

    Duplicates are detected on the original input, and repeats within one document are kept. There
    are no false negatives; a false positive requires a 64-bit hash collision. The texts are
    shuffled twice.

    Returns `doc_id`, the remaining `text`, `n_words`, `n_removed` and the `removed` word spans.
    Null text is treated as empty; texts shorter than a window are unchanged. Ids are handled as in
    `deduplicate_by_id`. Other columns are ignored, and empty input gives empty output.
    A task loads each text in full and needs about 40 times its size in memory.
    """
    if width < 1:
        raise ValueError("a window holds at least one word")
    texts_df = deduplicate_by_id(documents).selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    segments_df = materialize(
        map_batches(texts_df, partial(_extract_anchor_segments, width), _SEGMENT_SCHEMA)
    )
    shared_anchors_df = _filter_shared_keys(
        segments_df, "anchor", alike="min(name) = max(name)"
    )
    candidates_df = materialize(shared_anchors_df.drop("anchor"))

    multi_hash_df = candidates_df.filter("NOT alike").drop("first_doc")
    first_docs_df = (
        multi_hash_df.groupBy("name")
        .agg(*alias_agg_columns(first_doc="min(doc_id)"))
        .hint("rebalance")
    )
    with_first_doc_df = materialize(multi_hash_df.join(first_docs_df, "name"))
    unresolved_df = _attach_ranges(
        texts_df, with_first_doc_df.filter("doc_id = first_doc"), "inner"
    )
    windows_df = _materialize_to_parquet(
        map_batches(
            unresolved_df, partial(_explode_windows, width), _WINDOW_RANGE_SCHEMA
        )
    )
    shared_windows_df = _filter_shared_keys(windows_df, "name")

    occurrences_df = (
        candidates_df.filter("alike")
        .unionByName(with_first_doc_df)
        .drop("alike")
        .unionByName(shared_windows_df)
    )
    with_duplicates_df = _attach_ranges(
        texts_df, occurrences_df.filter("doc_id > first_doc"), "left"
    )
    return map_batches(
        with_duplicates_df, partial(_remove_ranges, width), _CLEANED_SCHEMA
    )
