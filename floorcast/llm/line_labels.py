"""Document quality rules, with a sequence model that classifies lines as content or boilerplate.

There is no phrase blocklist. Lines that recur across unrelated documents are labelled as
boilerplate for training. Recurrence is not a feature, so the model has to learn their wording.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns
from floorcast.llm import text_statistics
from floorcast.llm.arrays import (
    combine_hashes,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    to_lists,
)
from floorcast.llm.crf import UNLABELLED, LinearChainCRF
from floorcast.llm.documents import hash_fraction
from floorcast.llm.tasks import (
    Columns,
    map_batches,
    slice_by_text_bytes,
    with_text_columns,
)
from floorcast.llm.text_statistics import safe_ratio
from floorcast.llm.words import Words

CONTENT, BOILERPLATE = 0, 1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_LINES_PER_SEQUENCE = 32
_BIGRAM_BUCKETS = 1 << 18
# Shorter lines recur by chance. Longer lines are paragraphs, whose wording is not modelled.
_PHRASE_WORDS = range(3, 65)
_MIN_DOC_FREQUENCY = 5
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, content string"
)


def compute_line_shape_features(
    lines: pa.Array, words: Words, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the shape features of each line. `offsets` delimits the lines of each text."""
    char_counts = text_statistics.count_characters(words)
    symbol_counts = char_counts["symbol"] + char_counts["exclamation"]
    ends_sentence = pc.match_substring_regex(lines, r"[.?。][\"”')]?\s*$")
    return {
        "bias": np.ones(len(lines)),
        "length": np.minimum(np.log1p(words.counts) / np.log(50), 1),
        "marks": np.minimum(safe_ratio(2 * symbol_counts, words.counts), 1),
        "upper": safe_ratio(char_counts["upper"], char_counts["word_chars"]),
        "digits": safe_ratio(char_counts["digit"], char_counts["word_chars"]),
        "monotony": 1
        - safe_ratio(text_statistics.count_distinct_words(words), words.counts),
        "sentence": ends_sentence.to_numpy(zero_copy_only=False),
        "repeated": text_statistics.flag_duplicate_lines(lines, offsets),
        "at_edge": np.isin(np.arange(len(lines)), np.append(offsets, offsets - 1)),
    }


def _is_phrase(words: Words) -> np.ndarray:
    return (words.counts >= _PHRASE_WORDS.start) & (words.counts < _PHRASE_WORDS.stop)


@dataclass(frozen=True)
class LineFeatures:
    """Feature matrix with one row per line: dense `shapes`, then sparse word bigrams (`pairs`)."""

    shapes: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    # Make NumPy defer `vector @ features` to `__rmatmul__`.
    __array_ufunc__ = None

    @classmethod
    def of(cls, shape_features: dict[str, np.ndarray], words: Words) -> LineFeatures:
        next_hashes = np.roll(words.hashes, -1)
        next_hashes[words.offsets[1:] - 1] = 0
        is_phrase = _is_phrase(words)
        bigrams = combine_hashes(words.hashes, next_hashes)[
            is_phrase[words.owners]
        ] % np.uint64(_BIGRAM_BUCKETS)
        matrix = np.column_stack(list(shape_features.values()))
        return cls(matrix, bigrams.astype(np.int32), words.counts * is_phrase)

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.shapes), self.shapes.shape[1] + _BIGRAM_BUCKETS

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        shape_weights, bigram_weights = np.split(weights, [-_BIGRAM_BUCKETS])
        line_idx = offsets_to_row_indices(lengths_to_offsets(self.pair_counts))
        bigram_scores = np.bincount(
            line_idx, bigram_weights.take(self.pairs), len(self.shapes)
        )
        return self.shapes @ shape_weights + safe_ratio(
            bigram_scores, np.sqrt(self.pair_counts)
        )

    def __rmatmul__(self, line_values: np.ndarray) -> np.ndarray:
        bigram_values = np.repeat(
            safe_ratio(line_values, np.sqrt(self.pair_counts)), self.pair_counts
        )
        return np.append(
            line_values @ self.shapes,
            np.bincount(self.pairs, bigram_values, _BIGRAM_BUCKETS),
        )


def assign_weak_labels(shape_features: dict[str, np.ndarray]) -> np.ndarray:
    """Label obvious prose and obvious junk. Other lines are left to be inferred from neighbours."""
    is_long = shape_features["length"] > 0.55
    is_junk = (
        (shape_features["marks"] > 0.8)
        | (shape_features["upper"] > 0.6)
        | (shape_features["monotony"] > 0.8)
    )
    is_prose = (
        shape_features["sentence"]
        & (shape_features["marks"] < 0.2)
        & ~shape_features["repeated"]
    )
    return np.select(
        [is_long & is_junk, is_long & is_prose], [BOILERPLATE, CONTENT], UNLABELLED
    )


def _hash_lines(words: Words) -> np.ndarray:
    positions = np.arange(len(words.starts)) - words.offsets[words.owners]
    return row_sums(
        combine_hashes(words.hashes, positions).view(np.int64), words.offsets
    )


def find_recurring_lines(
    documents: DataFrame, hashes: np.ndarray, min_doc_frequency: float
) -> np.ndarray:
    """Return the line `hashes` that occur in at least `min_doc_frequency` unrelated documents.

    Documents are related if they have the same MinHash over five-word shingles. Most duplicates and
    near-duplicates share this value, so a line is excluded if most of its occurrences have the same
    MinHash.
    """
    candidate_hashes = pa.array(hashes)

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(batches):
            lines, offsets = text_statistics.split_lines(batch["text"])
            words = Words.of(lines)
            doc_idx = offsets_to_row_indices(offsets)
            starts, shingles = words.windows(text_statistics.REPEAT_WINDOW)
            min_hashes = np.full(batch.num_rows, np.iinfo(np.int64).max)
            np.minimum.at(
                min_hashes, doc_idx[words.owners[starts]], shingles.view(np.int64)
            )
            line_hashes = _hash_lines(words)
            is_candidate = _is_phrase(words) & pc.is_in(
                line_hashes, candidate_hashes
            ).to_numpy(zero_copy_only=False)
            yield {
                "line": line_hashes[is_candidate],
                "kin": min_hashes[doc_idx[is_candidate]],
            }

    occurrences = map_batches(
        documents.select("text"), find_occurrences, "line long, kin long"
    )
    aggs = alias_agg_columns(
        recurs=f"count(*) >= {min_doc_frequency} AND 2 * max(count) <= sum(count)"
    )
    line_stats = occurrences.groupBy("line", "kin").count().groupBy("line").agg(*aggs)
    return line_stats.filter("recurs").toArrow()["line"].to_numpy()


def _build_training_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_by_text_bytes(batches):
        lines, offsets = text_statistics.split_lines(batch["text"])
        words = Words.of(lines)
        doc_idx = offsets_to_row_indices(offsets)
        shape_features = compute_line_shape_features(lines, words, offsets)
        features = LineFeatures.of(shape_features, words)
        seq_offsets = find_run_offsets(
            doc_idx, (np.arange(len(lines)) - offsets[doc_idx]) // _LINES_PER_SEQUENCE
        )
        yield {
            "shapes": to_lists(
                features.shapes.ravel(), seq_offsets * len(shape_features)
            ),
            "pairs": to_lists(
                features.pairs, lengths_to_offsets(features.pair_counts)[seq_offsets]
            ),
            "pair_counts": to_lists(features.pair_counts, seq_offsets),
            "hashes": to_lists(_hash_lines(words), seq_offsets),
            "labels": to_lists(assign_weak_labels(shape_features), seq_offsets),
        }


def fit_line_model(
    documents: DataFrame, max_sequences: int = 3000, min_doc_fraction: float = 0.001
) -> LinearChainCRF:
    """Train the line model on a corpus using weak supervision, with no hand-labelled lines.

    Samples at most `max_sequences` sequences of up to 32 lines by hash. A sampled line is labelled
    boilerplate if it occurs in at least `min_doc_fraction` of all documents, and at least five,
    that are not duplicates of each other. Other lines are labelled by `assign_weak_labels`.

    A null text has no lines, and a duplicate row may be sampled twice. A corpus with no lines
    produces a model that classifies everything as content.
    """
    n_docs = documents.count()
    sampled_docs = documents.filter(
        f"{hash_fraction('doc_id')} < {max_sequences / max(n_docs, 1)}"
    ).select("text")
    schema = """shapes array<double>, pairs array<int>, pair_counts array<int>, hashes array<long>,
        labels array<int>"""
    sequences = map_batches(sampled_docs, _build_training_sequences, schema).selectExpr(
        "*", "xxhash64(hashes) AS lot"
    )
    sample = sequences.orderBy("lot").limit(max_sequences).drop("lot").toArrow()
    (shape_features, _), (bigrams, _), (counts, _), (hashes, _), (labels, offsets) = (
        map(from_lists, sample)
    )

    recurring = find_recurring_lines(
        documents, hashes, max(_MIN_DOC_FREQUENCY, min_doc_fraction * n_docs)
    )
    labels = np.where(np.isin(hashes, recurring), BOILERPLATE, labels)
    no_lines = pa.array([], pa.string())
    n_features = len(
        compute_line_shape_features(no_lines, Words.of(no_lines), offsets[:1])
    )
    return LinearChainCRF.fit(
        LineFeatures(shape_features.reshape(-1, n_features), bigrams, counts),
        labels,
        offsets,
    )


def _evaluate_texts(
    model: LinearChainCRF, min_content_share: float, texts: pa.Array
) -> Columns:
    words = Words.of(texts)
    char_counts = text_statistics.count_characters(words)
    repeat_counts = text_statistics.count_repeated_words(words)
    base_failed = (words.counts < MIN_WORDS) | (
        100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
    )

    lines, offsets = text_statistics.split_lines(texts)
    line_words = Words.of(lines)
    shape_features = compute_line_shape_features(lines, line_words, offsets)
    is_content = (
        model.decode(LineFeatures.of(shape_features, line_words), offsets) == CONTENT
    )
    lengths = pc.utf8_length(lines).to_numpy()
    content_share = safe_ratio(
        row_sums(lengths * is_content, offsets), row_sums(lengths, offsets)
    )
    content_lines = to_lists(
        lines.filter(is_content), lengths_to_offsets(is_content)[offsets]
    )
    return {
        "n_words": words.counts,
        "word_chars": char_counts["word_chars"],
        "n_symbols": char_counts["symbol"],
        "n_dup_lines": row_sums(shape_features["repeated"], offsets),
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "content": pc.binary_join(content_lines, pa.scalar("\n", lines.type)),
    }


def evaluate_documents(
    documents: DataFrame, model: LinearChainCRF, min_content_share: float = 0.5
) -> DataFrame:
    """Add quality metrics, the extracted `content` lines and a `kept` flag, without a shuffle.

    `base_failed` is true if a text has fewer than 10 words, or if more than 20% of them fall in
    repeated five-word windows. Otherwise the text is kept if the lines that Viterbi decoding labels
    as content account for at least `min_content_share` of the characters in all its lines.

    A null text is treated as empty: all counts are 0 and it fails. Each row is evaluated
    independently on its full text, including duplicates. Existing columns with the output names are
    replaced, and empty input produces empty output.
    """
    return with_text_columns(
        documents, partial(_evaluate_texts, model, min_content_share), _QUALITY_SCHEMA
    )
