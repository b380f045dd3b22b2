import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from floorcast.llm.language import (
    LanguageModel,
    generate_codewords,
    fit_language_model,
    compute_ngram_profiles,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_corpus_df,
    generate_words,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(1)
    labels = ["aa"] * 200 + ["bb", "cc", "dd"] * 40
    documents = [
        (doc_id, generate_prose(rng, 3, lang), lang)
        for doc_id, lang in enumerate(labels)
    ]
    edge_cases = [
        (900, None, "zz"),
        (901, "123", "zz"),
        (902, "unlabelled", None),
        documents[0],
    ]
    return fit_language_model(
        table(spark, documents + edge_cases, SCHEMA), max_documents=200
    )


def test_predicts_language_of_unseen_texts_of_any_length(spark, model):
    rng = random.Random(2)
    cases = [
        (lang, num_words) for lang in SYLLABLES for num_words in (4, 4, 30, 300, 40_000)
    ]
    texts = [
        " ".join(generate_words(rng, num_words, lang)) for lang, num_words in cases
    ]
    predictions = rows(
        model.predict(make_corpus_df(spark, texts)), "doc_id", "lang_pred", "score"
    )
    assert model.languages == list(SYLLABLES)
    assert [lang for _, lang, _ in predictions] == [lang for lang, _ in cases]
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_long_text_is_not_truncated_and_unseen_script_is_ambiguous(spark, model):
    rng = random.Random(3)
    texts = [
        generate_prose(rng, 100, "aa") + generate_prose(rng, 2000, "bb"),
        "这是一个句子",
    ]
    predictions = rows(
        model.predict(make_corpus_df(spark, texts)), "doc_id", "lang_pred", "ambiguous"
    )
    assert predictions[0] == (0, "bb", False)
    assert predictions[1][2]


@pytest.mark.parametrize("languages", [4, 6, 30])
def test_decoding_corrects_bit_errors(languages):
    codewords = generate_codewords(languages, np.random.default_rng(0))
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    num_errors = (hamming_distances.min() - 1) // 2
    model = LanguageModel(
        [], codewords, np.empty(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    margins = 4.0 * codewords
    margins[:, :num_errors] *= -100
    assert num_errors >= 1
    assert model.losses(margins).argmin(axis=1).tolist() == list(range(languages))


def compute_expected_probabilities(model: LanguageModel, text: str) -> list[float]:
    normalized = re.sub(rb"[^a-z\x80-\xff]", b" ", f"   {text.lower()}   ".encode())
    bucket_counts = Counter()
    for stop in range(4, len(normalized) + 1):
        ngram_hash = 0
        for ngram in (normalized[stop - order : stop] for order in range(1, 5)):
            ngram_hash = (ngram_hash + ngram[0]) * 0x9E3779B1 % 2**32
            if ngram[-2:].strip():
                bucket_counts[ngram_hash * len(model.weights) >> 32] += 1
    margins = sum(
        math.sqrt(count / bucket_counts.total()) * model.weights[bucket]
        for bucket, count in bucket_counts.items()
    )
    likelihoods = [
        math.prod(
            (1 + math.exp(-bit * min(max(margin, -4), 4))) ** (-2 * weight)
            for bit, margin, weight in zip(codeword, margins, bit_weights, strict=True)
        )
        for codeword, bit_weights in zip(model.code, model.trust, strict=True)
    ]
    return [likelihood / sum(likelihoods) for likelihood in likelihoods]


def test_predictions_match_brute_force(spark, model):
    rng = random.Random(5)
    words = [word for lang in SYLLABLES for word in generate_words(rng, 30, lang)] + [
        "É1,X!"
    ] * 9
    texts = [" ".join(rng.choices(words, k=num_words)) for num_words in range(1, 60)]
    for row in model.predict(make_corpus_df(spark, texts)).collect():
        ranked = sorted(
            zip(
                compute_expected_probabilities(model, row.text),
                model.languages,
                strict=True,
            )
        )
        (second_prob, _), (best_prob, language) = ranked[-2:]
        assert (row.lang_pred, row.ambiguous) == (
            language,
            best_prob - second_prob < 0.3,
        )
        assert row.score == pytest.approx(best_prob, abs=1e-4)


def test_tie_resolves_to_first_language(spark, model):
    zero_weight_model = replace(model, weights=model.weights * 0, trust=model.trust * 0)
    predictions_df = zero_weight_model.predict(make_corpus_df(spark, ["даноск"]))
    assert rows(predictions_df, "lang_pred", "score", "ambiguous") == [
        ("aa", 0.25, True)
    ]


def test_ngram_profile_is_independent_of_other_texts_in_batch():
    single = compute_ngram_profiles(pa.array(["ab"]))
    batched = compute_ngram_profiles(pa.array(["xyz", "ab", "q"]))
    assert np.array_equal(single[0], batched[1])


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    documents = [
        (1, None),
        (2, ""),
        (3, "12 + 34"),
        (None, "даноск ов"),
        (None, "даноск ов"),
    ]
    predictions_df = model.predict(
        with_conflicting_columns(table(spark, documents), "score", "rank")
    )
    assert rows(predictions_df, "doc_id", "lang_pred", "score > 0", "rank") == [
        *((doc_id, "und", False, "mine") for doc_id in (1, 2, 3)),
        *[(None, "dd", True, "mine")] * 2,
    ]
    assert model.predict(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0)), ([(1, "ab", "aa")], ("aa", 1))]
)
def test_handles_fewer_than_two_languages(spark, known, expected):
    model = fit_language_model(table(spark, known, SCHEMA))
    assert rows(
        model.predict(make_corpus_df(spark, ["any words"])), "lang_pred", "score"
    ) == [expected]
