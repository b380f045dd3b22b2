"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. For each bit, a logistic classifier over character n-grams
separates the languages coded 1 from those coded -1. The correct codeword remains the nearest even
if a few bits are misclassified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.functions.sql import lookup
from floorcast.llm.arrays import from_lists, lengths_to_offsets, concat_ranges, to_lists
from floorcast.llm.descent import Adam
from floorcast.llm.documents import hash_fraction
from floorcast.llm.tasks import (
    Columns,
    map_batches,
    slice_by_text_bytes,
    with_text_columns,
)
from floorcast.llm.words import Words, texts_to_bytes, bytes_to_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BUCKET_BITS = 13
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_ORDER = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_SLICE = 128
_MAX_EXHAUSTIVE_LANGUAGES = 6
_EXCERPT_WORDS = (1, 3, 10)
_MAX_MARGIN = 4.0


def compute_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the square-rooted frequencies of each text's hashed 1- to 4-grams of UTF-8 bytes.

    Text is lowercased, and ASCII digits and punctuation are treated as spaces.
    """
    padding = pa.scalar(" " * (_MAX_NGRAM_ORDER - 1), texts.type)
    lowercased = pc.utf8_lower(texts.fill_null(""))
    data, offsets = texts_to_bytes(
        pc.binary_join_element_wise(padding, padding, lowercased)
    )
    is_letter = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
    byte_values = np.where(is_letter, data, ord(" ")).astype(np.uint32)
    row_starts = np.repeat(
        np.arange(len(texts), dtype=np.uint32) * _NUM_BUCKETS, np.diff(offsets)
    )

    counts = np.zeros(len(texts) * _NUM_BUCKETS, np.float32)
    hashes = np.zeros_like(byte_values)
    has_letter = np.zeros_like(is_letter)
    for lag in range(_MAX_NGRAM_ORDER):
        hashes[lag:] = (
            hashes[lag:] + byte_values[: len(byte_values) - lag]
        ) * _HASH_MULTIPLIER
        if lag < 2:
            has_letter[lag:] |= is_letter[: len(is_letter) - lag]
        flat_indices = row_starts + (hashes >> np.uint32(32 - _BUCKET_BITS))
        counts += np.bincount(flat_indices[has_letter], minlength=len(counts))
    counts = counts.reshape(-1, _NUM_BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def generate_codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Generate a code matrix with one row of 1 and -1 values per language.

    Uses an exhaustive code for a few languages, and a well-separated random code otherwise.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    balanced_code = np.resize([1, -1], n_languages)[:, None].repeat(
        10 * n_languages.bit_length(), axis=1
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(32))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Codewords, one linear classifier per bit, and per-language bit reliabilities (`trust`)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the loss-weighted distance to each codeword (Escalera, Pujol and Radeva, 2010).

        The distance is the sum of the per-bit logistic losses, weighted by `trust`. Margins are
        clipped so that one confidently wrong bit cannot dominate the others.
        """
        margins = np.clip(margins, -_MAX_MARGIN, _MAX_MARGIN)
        pos_weights = self.trust * (self.code > 0)
        neg_weights = self.trust * (self.code < 0)
        return (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )

    def _predict(self, min_score_gap: float, texts: pa.Array) -> Columns:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        probs = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            # Two codewords differ in half their bits, so doubling the distance gives mean log odds.
            likelihood = np.exp(
                -2 * self.losses(compute_ngram_profiles(texts) @ self.weights)
            )
            probs[is_scorable, 2:] = (
                likelihood / likelihood.sum(axis=1, keepdims=True)
            )[is_scorable]
        second_best, best = np.sort(probs)[:, -2:].T
        return {
            "lang_pred": pa.array([UNDETERMINED] * 2 + self.languages).take(
                probs.argmax(axis=1)
            ),
            "score": best,
            "ambiguous": best - second_best < min_score_gap,
        }

    def predict(self, documents: DataFrame, min_score_gap: float = 0.3) -> DataFrame:
        """Add the columns `lang_pred`, `score` (0 to 1) and `ambiguous`.

        A prediction is ambiguous if the top two scores differ by less than `min_score_gap`. Ties go
        to the first language in code point order. The result is `und` with score 0 if the text is
        null or has no letters, or if the model has no languages. Each row is scored independently
        on its full text, including duplicates. Existing columns with these names are replaced, and
        empty input produces empty output.
        A task loads each text in full and needs about 25 times its size in memory.
        """
        schema = "lang_pred string, score double, ambiguous boolean"
        return with_text_columns(
            documents,
            lambda texts: self._predict(min_score_gap, texts),
            schema,
            _TEXTS_PER_SLICE,
        )


def _extract_excerpts(words: Words, max_words: int) -> pa.Array:
    """Extract up to `max_words` words from the middle of each text. Every text must have a word."""
    first_word = words.offsets[:-1] + words.counts // 2
    sizes = (
        words.stops[np.minimum(first_word + max_words, words.offsets[1:]) - 1]
        - words.starts[first_word]
    )
    return bytes_to_texts(
        words.data[concat_ranges(words.starts[first_word], sizes)],
        lengths_to_offsets(sizes),
    )


def _build_training_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield sparse n-gram profiles of each text, plus excerpts to train the model on short texts."""
    for batch in slice_by_text_bytes(batches, _TEXTS_PER_SLICE):
        words = Words.of(batch["text"])
        views = [
            batch["text"],
            *(_extract_excerpts(words, max_words) for max_words in _EXCERPT_WORDS),
        ]
        for view_idx, texts in enumerate(views):
            profiles = compute_ngram_profiles(texts)
            rows, buckets = np.nonzero(profiles)
            offsets = rows.searchsorted(np.arange(batch.num_rows + 1))
            yield {
                "lang": batch["lang"],
                "rank": batch["rank"].to_numpy() * len(views) + view_idx,
                "buckets": to_lists(buckets, offsets),
                "values": to_lists(profiles[rows, buckets], offsets),
            }


def _fit_bit_classifiers(
    sample: pa.Table, languages: list[str], epochs: int, seed: int
) -> LanguageModel:
    rng = np.random.default_rng(seed)
    code = generate_codewords(len(languages), rng)
    labels = pc.index_in(sample["lang"], pa.array(languages, pa.string())).to_numpy()
    (buckets, offsets), (values, _) = from_lists(sample["buckets"]), from_lists(
        sample["values"]
    )

    def iter_minibatches(order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, stop in pairwise(
            range(0, len(order) + _TEXTS_PER_SLICE, _TEXTS_PER_SLICE)
        ):
            rows = order[start:stop]
            sizes = offsets[rows + 1] - offsets[rows]
            indices = concat_ranges(offsets[rows], sizes)
            profiles = np.zeros((len(rows), _NUM_BUCKETS), np.float32)
            profiles[np.repeat(np.arange(len(rows)), sizes), buckets[indices]] = values[
                indices
            ]
            yield profiles, labels[rows]

    optimiser = Adam(np.zeros((_NUM_BUCKETS, code.shape[1]), np.float32), rate=0.1)
    for _ in range(epochs):
        for profiles, batch_labels in iter_minibatches(rng.permutation(len(labels))):
            errors = (np.tanh(profiles @ optimiser.values / 2) - code[batch_labels]) / 2
            optimiser.step(profiles.T @ errors.astype(np.float32) / len(batch_labels))

    n_correct = np.ones(code.shape)
    for profiles, batch_labels in iter_minibatches(np.arange(len(labels))):
        np.add.at(
            n_correct,
            batch_labels,
            profiles @ optimiser.values * code[batch_labels] > 0,
        )
    return LanguageModel(
        languages,
        code,
        optimiser.values,
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def fit_language_model(
    documents: DataFrame, max_documents: int = 3000, epochs: int = 4, seed: int = 0
) -> LanguageModel:
    """Train a model on up to `max_documents` texts, with an equal quota for each `lang`.

    Documents are sampled by hash, and only their bounded-size profiles are collected to the driver.
    Rows with a null language or no letters are ignored, and duplicate texts count once. Raises
    `ValueError` if the number of languages exceeds 1,000 or `max_documents`.
    """
    labelled = documents.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    max_languages = min(MAX_LANGUAGES, max_documents)
    lang_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    quota = max_documents // max(len(lang_counts), 1)
    rate = lookup(
        "lang",
        {lang: 1.25 * quota / count for lang, count in lang_counts.items()}
        or {"": 0.0},
    )
    candidates = (
        labelled.filter(f"{hash_fraction('doc_id', str(seed))} < {rate}")
        .select("lang", "text")
        .distinct()
    )
    rank = F.expr(
        f"row_number() OVER (PARTITION BY lang ORDER BY xxhash64(text, {seed}))"
    )
    training_docs = candidates.withColumn("rank", rank).filter(f"rank <= {quota}")
    schema = "lang string, rank long, buckets array<smallint>, values array<float>"
    sample = map_batches(training_docs, _build_training_examples, schema).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("rank", "ascending")])
    return _fit_bit_classifiers(
        sample, pc.unique(sample["lang"]).to_pylist(), epochs, seed
    )
