import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from floorcast.llm.crf import LinearChainCRF, forward_backward
from floorcast.llm.line_labels import fit_line_model, evaluate_documents
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    generate_words,
    generate_junk_text,
    generate_prose,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Synthetic footers written for these tests.
FOOTERS = (
    "Brought to you by friends of the valley.",
    "See our terms of use and cookie policy.",
)
ARTICLE = generate_prose(random.Random(0), 10)


def plain_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def compute_path_scores(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: scores @ path
        + sum(transitions[state_pair] for state_pair in pairwise(path))
        for path in product((0, 1), repeat=len(scores))
    }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=9)
    transitions = rng.normal(size=(2, 2))
    crf = LinearChainCRF(np.ones(1), transitions)
    path_scores = [
        compute_path_scores(scores[:1], transitions),
        compute_path_scores(scores[1:], transitions),
    ]
    best_states = [
        state for paths in path_scores for state in max(paths, key=paths.get)
    ]
    assert crf.decode(scores[:, None], np.array([0, 1, 1, 9])).tolist() == best_states

    path_probs = (
        np.exp(list(path_scores[1].values()))
        / np.exp(list(path_scores[1].values())).sum()
    )
    padded_scores = np.append(scores[1:], 5.0)
    emissions = np.exp(np.stack([np.zeros(9), padded_scores], axis=-1))[:, None]
    marginals, transition_counts = forward_backward(
        emissions, np.arange(9)[:, None] < 8, transitions
    )
    assert marginals[:8, 0, 1] == pytest.approx(path_probs @ list(path_scores[1]))
    zero_to_one_counts = [list(pairwise(path)).count((0, 1)) for path in path_scores[1]]
    assert (transition_counts[0, 1], transition_counts.sum()) == pytest.approx(
        (path_probs @ zero_to_one_counts, 7)
    )


@pytest.fixture(scope="module")
def model(spark) -> LinearChainCRF:
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 6) + "\nAll rights reserved." * (i % 4 == 0)
        for i in range(200)
    ]
    texts += ["\n".join(generate_junk_text(rng) for _ in range(4)) for _ in range(40)]
    texts += [
        f"{generate_prose(rng, 5)}\n{footer}" for footer in FOOTERS for _ in range(8)
    ]
    texts += [
        " ".join(apply_random_edits(rng, ARTICLE.split(" "), 2)) for _ in range(60)
    ]
    return fit_line_model(
        make_corpus_df(spark, [*texts, None, "", generate_prose(rng, 100)])
    )


def test_counts_match_brute_force(spark, model):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b\n", "é😀 ", "\n", " \n", "\r\n", "#<", "\xa0", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(400)]
    texts += [None, generate_prose(rng, 8000)]
    actual = rows(
        evaluate_documents(make_corpus_df(spark, texts), model),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert [row[1:] for row in actual] == list(map(plain_counts, texts))


def test_content_share_determines_whether_document_is_kept(spark, model):
    rng = random.Random(3)
    body = generate_prose(rng, 4)
    menu = " | ".join(generate_words(rng, 12))
    menus = "\n".join(" | ".join(generate_words(rng, 30)) for _ in range(8))
    texts = [
        body,
        f"{menu}\n{body}\nCopyright 2020. All rights reserved.",
        f"{body}\n{menus}",
    ]
    columns = ("doc_id", "base_failed", "kept", "content")
    actual = rows(evaluate_documents(make_corpus_df(spark, texts), model), *columns)
    assert actual == [
        (0, False, True, body),
        (1, False, True, body),
        (2, False, False, body),
    ]


def test_detects_boilerplate_by_repetition_across_unrelated_documents_not_keywords(
    spark, model
):
    sentences = [
        "In terms of rainfall the valley was far wetter this spring than anyone had expected.",
        "She baked one large cookie for each of the children before they left for school.",
    ]
    body = generate_prose(random.Random(6), 3)
    texts = [*sentences, ARTICLE, *(f"{body}\n{footer}" for footer in FOOTERS)]
    actual = rows(
        evaluate_documents(make_corpus_df(spark, texts), model),
        "doc_id",
        "kept",
        "content",
    )
    assert [row[1:] for row in actual] == [
        (True, text) for text in (*texts[:3], body, body)
    ]


def test_adjacent_lines_determine_label_of_ambiguous_line(spark, model):
    rng = random.Random(4)
    menu = " | ".join(generate_words(rng, 20))
    texts = [
        f"{generate_prose(rng, 2)}\nMore soon\n{generate_prose(rng, 2)}",
        f"{menu}\nMore soon\n{menu} |",
    ]
    evaluated_df = evaluate_documents(make_corpus_df(spark, texts), model)
    assert rows(evaluated_df, "doc_id", "contains(content, 'More soon')") == [
        (0, True),
        (1, False),
    ]


def test_handles_edge_case_rows_conflicting_columns_and_empty_corpus(spark):
    untrained_model = fit_line_model(table(spark, []))
    text = generate_prose(random.Random(5), 3)
    documents = [(1, None), (2, ""), (None, text), (None, text)]
    documents_df = with_conflicting_columns(table(spark, documents), "kept", "lot")
    assert rows(
        evaluate_documents(documents_df, untrained_model),
        "doc_id",
        "kept",
        "content_share",
        "lot",
    ) == [
        (1, False, 0, "mine"),
        (2, False, 0, "mine"),
        *[(None, True, 1, "mine")] * 2,
    ]
    assert rows(evaluate_documents(table(spark, []), untrained_model)) == []
