"""Tests for PII redaction. All addresses, numbers and names are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

from floorcast.llm import pii, queries, tasks
from floorcast.llm.pii import RedactionPolicy, sanitise
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    table,
    with_conflicting_columns,
)
from tests.support import rows


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def run_sanitiser(
    spark, texts, policy=RedactionPolicy()
) -> list[tuple[str, list[tuple]]]:
    result = sorted(
        sanitise(make_corpus_df(spark, texts), policy, spans="spans").collect()
    )
    return [(row.text, list(map(tuple, row.spans))) for row in result]


def test_detected_identifiers_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"a_@.-+ (\n😀é",
        "0",
        "25",
        "256",
        "b@c.d",
        "1.2.3",
        "4111 1111",
        "0000",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1500)]
    expected = list(map(plain_spans, texts))
    result = run_sanitiser(spark, texts, RedactionPolicy(min_support=10**6))
    assert [
        [span for span in spans if span[0] != "number"] for _, spans in result
    ] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(RULES)


def test_masking_handles_overlaps_long_runs_and_many_spans(spark):
    many_emails = " 😀 ".join(f"u{n}@example.com" for n in range(3000))
    long_runs = "7" * 50_000 + " @ " + "x" * 50_000 + " a@b" + ".c" * 20_000
    texts = ["Call +4222222222222 or 10.0.0.1, not 10.0.0.256.", many_emails, long_runs]
    result = run_sanitiser(spark, texts)
    assert result[0] == (
        "Call [PHONE] or [IP], not 10.0.0.256.",
        [("phone", 5, 19), ("card", 6, 19), ("ip", 23, 31)],
    )
    assert result[1] == (" 😀 ".join(["[EMAIL]"] * 3000), plain_spans(many_emails))
    assert result[2][0] == long_runs[:100_004] + "[EMAIL]"


def test_masks_card_number_adjacent_to_other_digits(spark):
    texts = [
        "10.0.0.17 4111111111111111",
        "4111111111111111 12-2030",
        "4111111111111111",
    ]
    masked = [
        text for text, _ in run_sanitiser(spark, texts, RedactionPolicy(min_support=9))
    ]
    assert masked == ["[IP] [NUMBER]", "[NUMBER] 12-2030", "[CARD]"]


def test_generalises_or_removes_quasi_identifiers_and_preserves_clean_texts(spark):
    clean_texts = [f"the market report {n}" for n in range(40)]
    texts = [
        "the Marlowe office, Zyx: ann@example.com",
        "ANN@example.com is the marlowe zyx contact",
        "the lone mention of bob@example.com",
        *["a copied note by cy@example.com"] * 3,
        *clean_texts,
    ]
    result = run_sanitiser(spark, texts)
    assert [text for text, _ in result] == [
        "the Ma* office, [REMOVED]: [EMAIL]",
        "[EMAIL] is the ma* [REMOVED] contact",
        "the lone mention of [EMAIL]",
        *["a copied note by [EMAIL]"] * 3,
        *clean_texts,
    ]
    assert result[0][1] == [("term", 4, 11), ("term", 20, 23), ("email", 25, 40)]


def test_disclosure_matches_reference_pointwise_mutual_information(spark):
    rng = random.Random(2)
    protected, threshold = {"w3", "w17", "w40"}, 0.3
    vocabulary = [f"w{n}" for n in range(120)]
    weights = [1 / (n + 1) for n in range(120)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=8)) for _ in range(300)]
    texts += texts[:30]

    doc_freq = Counter()
    pair_counts = Counter()
    support = defaultdict(set)
    for text in texts:
        doc_freq.update(terms := set(text.split()))
        for pair in (
            (entity, term) for entity in terms & protected for term in terms - protected
        ):
            pair_counts[pair] += 1
            support[pair].add(text)
    disclosing_pairs = {
        (entity, term)
        for (entity, term), count in pair_counts.items()
        if len(support[entity, term]) >= 2
        and math.log(count * len(texts) / doc_freq[entity] / doc_freq[term])
        >= threshold * math.log(len(texts) / doc_freq[entity])
    }

    result = run_sanitiser(
        spark,
        texts,
        RedactionPolicy(max_disclosure=threshold, protected_terms=list(protected)),
    )
    assert len(disclosing_pairs) > 5
    for text, (_, spans) in zip(texts, result, strict=True):
        terms = set(text.split())
        expected = {
            term for entity, term in disclosing_pairs if {entity, term} <= terms
        }
        assert {
            text[start:stop] for _, start, stop in spans
        } == expected | terms & protected


def test_near_duplicates_count_once_towards_min_support(spark, tmp_path):
    rng = random.Random(3)
    words = [f"rare{n}" for n in range(20_000)]
    near_duplicates = [
        f"Marlowe ann@example.com {' '.join(apply_random_edits(rng, words, 200))}"
        for _ in range(3)
    ]
    texts = [
        *near_duplicates,
        "ask ann@example.com for Marlowe",
        *(f"ask for item {n}" for n in range(50)),
    ]
    make_corpus_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(queries.personal_data(spark, str(tmp_path)), "doc_id", "spans") == list(
        enumerate([*["term:0:7,email:8:23"] * 3, "email:4:19,term:24:31", *[""] * 50])
    )


def test_contact_list_does_not_cause_entity_term_cross_join(spark, monkeypatch):
    entries = [f"person{n} u{n}@example.com" for n in range(2000)]
    texts = ["\n".join(entries), *(f"greetings to {entry}" for entry in entries)]
    original_fn, captured_dfs = pii._sightings, []
    monkeypatch.setattr(
        pii,
        "_sightings",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    masked = [text for text, _ in run_sanitiser(spark, texts)]
    assert masked[0].split("\n") == ["[REMOVED] [EMAIL]"] * 2000
    assert set(masked[1:]) == {"greetings to [REMOVED] [EMAIL]"}
    assert captured_dfs[0].count() == 2 * len(entries)


def test_handles_edge_case_rows_and_conflicting_columns_without_python_workers(
    spark, monkeypatch
):
    monkeypatch.delattr(tasks, "expose_package")
    documents = [(1, None), (2, ""), (None, "a@b.c"), (None, "a@b.c")]
    df = with_conflicting_columns(
        table(spark, documents), "spans", "content", "document", "verdicts"
    )
    result_df = sanitise(df)
    assert result_df.columns == df.columns
    assert rows(result_df, "doc_id", "text", "spans") == [
        (1, None, "mine"),
        (2, "", "mine"),
        *[(None, "[EMAIL]", "mine")] * 2,
    ]
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert sanitise(table(spark, [])).collect() == []
