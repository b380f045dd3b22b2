import math
import operator
import random
import re
from collections import Counter

import numpy as np
import pytest

from floorcast.llm.quality import RuleEnsemble, fit_rule_ensemble, add_text_statistics
from floorcast.llm.rulefit import Rule, generate_rules, fit_lasso_logistic
from tests.llm.corpora import (
    make_corpus_df,
    generate_junk_text,
    generate_prose,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"


def generate_labelled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.7) for _ in range(count)]
    texts = [
        generate_prose(rng, rng.randint(1, 9)) if label else generate_junk_text(rng)
        for label in labels
    ]
    return texts, labels


@pytest.fixture(scope="module")
def model(spark) -> RuleEnsemble:
    texts, labels = generate_labelled_texts(1, 500)
    label_rows = [*enumerate(labels), (0, labels[0]), (None, 1), (500, None), (999, 0)]
    return fit_rule_ensemble(
        make_corpus_df(spark, [*texts, None]),
        table(spark, label_rows, LABEL_SCHEMA),
        max_examples=400,
    )


def test_classifies_unseen_texts_using_weighted_rule_sum(spark, model):
    texts, labels = generate_labelled_texts(2, 300)
    scored = sorted(
        add_text_statistics(model.score(make_corpus_df(spark, texts))).collect()
    )
    assert (
        sum(
            (row.score >= 0.3) == label
            for row, label in zip(scored, labels, strict=True)
        )
        >= 294
    )

    comparators = {"<=": operator.le, ">": operator.gt}
    for row in scored:
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                comparators[op](row.statistics[name], threshold)
                for name, op, threshold in rule.conditions
            )
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_lasso_selects_only_the_ground_truth_rule():
    rng = np.random.default_rng(1)
    features = {name: rng.integers(10, size=2000).astype(float) for name in "abcd"}
    true_rule = Rule((("a", ">", 3.5), ("c", "<=", 6.5)))
    labels = (true_rule.holds(features) ^ (rng.random(2000) < 0.03)).astype(float)
    rules = generate_rules(features, labels, trees=20, depth=3, seed=0)
    rule_matrix = np.column_stack([rule.holds(features) for rule in rules])
    intercept, weights = fit_lasso_logistic(rule_matrix, labels, penalty=0.02)
    assert len(rules) > 50 and [rules[n] for n in np.flatnonzero(weights)] == [
        true_rule
    ]

    # At the optimum, no rule's gradient exceeds the L1 penalty in magnitude.
    gradient = (
        (1 / (1 + np.exp(-intercept - rule_matrix @ weights)) - labels)
        @ rule_matrix
        / 2000
    )
    assert np.abs(gradient).max() == pytest.approx(0.02, rel=0.01)


def compute_expected_ratios(text: str) -> dict[str, float]:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    characters = "".join(words)
    word_count = len(words)
    ngrams = [tuple(words[i : i + 5]) for i in range(word_count - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    distinct_count = sum(
        len(set(words[i : i + 100])) for i in range(0, word_count, 100)
    )
    char_classes = {"upper": "A-Z", "digit": "0-9", "symbol": "#*$%&|<>", "stop": ".?"}
    char_classes |= {"exclamation": "!", "comma": ",;:"}
    char_classes["other"] = f"^a-z\x80-\U0010ffff{''.join(char_classes.values())}"
    ratios = {
        "n_words": (word_count, 1),
        "word_length": (len(characters), word_count),
        "line_length": (word_count, len(lines)),
        "distinct_word_share": (distinct_count, word_count),
        "repeated_word_share": (len(repeated_positions), word_count),
        "repeated_line_share": (len(lines) - len(set(lines)), len(lines)),
    } | {
        f"{name}_share": (
            len(re.findall(f"[{char_class}]", characters)),
            len(characters),
        )
        for name, char_class in char_classes.items()
    }
    return {
        name: numerator / max(denominator, 1)
        for name, (numerator, denominator) in ratios.items()
    }


def test_statistics_match_brute_force(spark):
    rng = random.Random(4)
    texts = generate_labelled_texts(4, 60)[0] + [
        "",
        " \n",
        "\n".join([generate_prose(rng, 3)] * 3),
    ]
    texts += [
        "".join(rng.choices("aZ7é字😀#.!,(\xa0 \t\n\r", k=size)) for size in range(200)
    ]
    for row in add_text_statistics(make_corpus_df(spark, texts)).collect():
        assert row.statistics.asDict() == pytest.approx(
            compute_expected_ratios(row.text)
        )


def test_statistics_of_a_known_text(spark):
    [row] = add_text_statistics(make_corpus_df(spark, ["Ab é#\n\nAb é#"])).collect()
    assert row.statistics.asDict() == dict.fromkeys(row.statistics.asDict(), 0) | {
        "n_words": 4,
        "word_length": 2,
        "line_length": 2,
        "distinct_word_share": 0.5,
        "repeated_line_share": 0.5,
        "upper_share": 0.25,
        "symbol_share": 0.25,
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rng = random.Random(3)
    good_text, spam_text = (
        generate_prose(rng, 5),
        generate_prose(rng, 50) + " BUY!! ###" * 100_000,
    )
    documents = [
        (1, None),
        (2, ""),
        (3, spam_text),
        (None, good_text),
        (None, good_text),
    ]
    df = with_conflicting_columns(
        table(spark, documents), "score", "statistics", "n_words"
    )
    scores = [score for _, score in rows(model.score(df), "doc_id", "score")]
    assert 0 < scores[0] == scores[1] < 1 and scores[2] < 0.3 < scores[3] == scores[4]
    filtered_df = model.keep_good(df.filter("length(text) > 0"))
    assert rows(filtered_df) == [(None, good_text, "mine", "mine", "mine")] * 2
    assert model.score(table(spark, [])).collect() == []


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_empty_or_single_class_labels_yield_smoothed_prior(spark, marks, score):
    documents_df = make_corpus_df(spark, ["one", "two"])
    scored_df = fit_rule_ensemble(
        documents_df, table(spark, marks, LABEL_SCHEMA)
    ).score(documents_df)
    assert [row.score for row in scored_df.collect()] == pytest.approx([score, score])
