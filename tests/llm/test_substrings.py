import random

import numpy as np
import pytest

from floorcast.llm import recompression
from floorcast.llm.arrays import find_run_offsets
from floorcast.llm.recompression import recompress, hash_spans, tile_spans
from floorcast.llm.substrings import remove_duplicate_substrings
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    generate_words,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows


def compute_expected_kept_words(texts: list[str | None], width: int) -> list[list[str]]:
    seen, kept_words = set(), []
    for words in map(words_of, texts):
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed_positions = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        kept_words.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
        seen.update(windows)
    return kept_words


def generate_repetitive_words(alphabet_size: int) -> np.ndarray:
    rng = np.random.default_rng(alphabet_size)
    word_hashes = rng.integers(1 << 64, size=alphabet_size, dtype=np.uint64)
    motifs = (rng.choice(word_hashes, rng.integers(1, 9)) for _ in range(40))
    return np.concatenate(
        [np.tile(motif, rng.choice([1, 1, 2, 12])) for motif in motifs]
    )


@pytest.mark.parametrize("width", [1, 2, 9, 50])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
def test_anchor_depends_only_on_its_window(alphabet, width):
    words = generate_repetitive_words(alphabet)
    anchors = recompression.find_window_anchors(recompress(words), width)
    assert len(anchors) == len(words) - width + 1
    for i in range(0, len(anchors), 3):
        assert (
            anchors[i]
            == recompression.find_window_anchors(
                recompress(words[i : i + width]), width
            )[0]
        )


@pytest.mark.parametrize("width", [1, 2, 9, 50, 130])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
def test_span_hashes_match_iff_spans_are_equal(alphabet, width, monkeypatch):
    monkeypatch.setattr(recompression, "_SPANS_PER_STEP", 500)
    words = generate_repetitive_words(alphabet)
    words = np.concatenate([words, words[7:300], words[::-1], words[90:]])
    starts = np.arange(len(words) - width + 1)
    hashes = hash_spans(recompress(words), starts, starts + width).tolist()
    spans = [words[i : i + width].tobytes() for i in starts]
    assert (
        len(set(hashes)) == len(set(spans)) == len(set(zip(hashes, spans, strict=True)))
    )
    for i in starts[::23]:
        span_levels = recompress(words[i : i + width])
        assert hash_spans(span_levels, starts[:1], starts[:1] + width).tolist() == [
            hashes[i]
        ]


def test_long_span_is_tiled_by_few_symbols_with_terminals_only_near_boundaries():
    levels = recompress(
        np.random.default_rng(2).integers(1 << 64, size=3000, dtype=np.uint64)
    )
    tiles = sorted(
        (level.cuts[symbol], level.cuts[symbol + 1], level is levels[0])
        for level, [first], [count] in tile_spans(
            levels, np.array([500]), np.array([2500])
        )
        for symbol in range(first, first + count)
    )
    starts, stops, is_terminal = map(np.array, zip(*tiles, strict=True))
    assert [*starts, 2500] == [500, *stops] and len(tiles) < 300
    assert not is_terminal[(starts > 510) & (stops < 2490)].any()


def test_consecutive_windows_share_anchors():
    words = np.random.default_rng(1).integers(1 << 64, size=50_000, dtype=np.uint64)
    assert (
        len(find_run_offsets(recompression.find_window_anchors(recompress(words), 50)))
        < len(words) / 12
    )


@pytest.mark.parametrize("width", [7, 50])
def test_substring_deduplication_matches_brute_force(spark, width):
    rng = random.Random(width)
    passage = generate_words(rng, 70)
    documents = [generate_words(rng, rng.randint(0, 400)) for _ in range(30)]
    for _ in range(250):
        source, other = rng.choices(documents, k=2)
        offset = rng.randint(0, len(source))
        variants = [
            source,
            apply_random_edits(rng, source, rng.randint(1, 6)),
            other[:40]
            + source[offset : offset + width + rng.randint(-1, 1)]
            + other[-40:],
            generate_words(rng, 20)
            + passage[rng.randint(0, 25) :]
            + generate_words(rng, 20),
            rng.choice([["a"], ["a", "b"], ["a", "a", "b"]]) * rng.randint(10, 90),
            rng.choices("ab", [9, 1], k=150),
        ]
        documents.append(rng.choice(variants))
    rng.shuffle(documents)
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in documents]

    deduplicated = sorted(
        remove_duplicate_substrings(make_corpus_df(spark, texts), width).collect()
    )
    assert [words_of(row.text) for row in deduplicated] == compute_expected_kept_words(
        texts, width
    )
    for row, words in zip(deduplicated, documents, strict=True):
        assert row.n_words == len(words) == row.n_removed + len(words_of(row.text))
        assert row.n_removed == sum(span.stop - span.start for span in row.removed)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = " ".join(f"w{n}" for n in range(200_000))
    documents = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (None, long_text),
        (4, f" é\n{long_text}\nend\n"),
    ]
    deduplicated_df = remove_duplicate_substrings(
        with_conflicting_columns(table(spark, documents), "start", "name", "n_words")
    )
    assert rows(deduplicated_df, "doc_id", "text", "n_removed", "string(removed)") == [
        (1, "", 0, "[]"),
        (2, "", 0, "[]"),
        (3, long_text, 0, "[]"),
        (4, " é\nend\n", 200_000, "[{1, 200001}]"),
    ]
    assert rows(remove_duplicate_substrings(table(spark, []))) == []
