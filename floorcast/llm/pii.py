"""Information-theoretic sanitisation (Sánchez and Batet, 2016), implemented in pure Spark SQL.

Masking an identifier is not enough if it can be inferred from the surrounding words. An entity c
mentioned in a fraction p(c) of all documents carries -log p(c) bits of information. A term t reveals
log p(c | t) - log p(c) of those bits, its pointwise mutual information (PMI) with c. The ratio of the
two is the term's disclosure: 0 if it is independent of the entity, and 1 if it never occurs without it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns, literal, alias_exprs, is_in
from floorcast.llm.identifiers import (
    matches_to_spans,
    find_identifiers,
    may_contain_identifier,
)
from floorcast.llm.spans import let, find_matches, replace_spans
from floorcast.operators.execution import materialize
from floorcast.operators.frames import evaluate_once, with_expressions

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_TERM = f"[{_TERM_CHARACTERS}]+"

# Each text gets a bottom-k MinHash sketch of its five-word shingles. Texts are compared if they share
# one of the first few hashes, and are near-duplicates (counted once towards support) if they share a
# third of their sketches. At a similarity of 0.75 or more, both conditions nearly always hold.
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 32
_SKETCH_KEYS = 8


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for which entities to protect and how much a term may disclose about them.

    A term is sanitised if its disclosure is at least `max_disclosure` and it co-occurs with the
    entity in at least `min_support` texts that are not near-duplicates of each other. It is
    generalised to its first `stem_length` characters if that stem is common enough to stay below
    the same threshold, and is removed otherwise. The single words in `protected_terms` are treated
    as entities, in addition to the identifiers found by pattern matching.
    """

    max_disclosure: float = 0.9
    min_support: int = 2
    stem_length: int = 2
    protected_terms: Sequence[str] = ()


def _add_entity_spans(rows: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Add the `entities` spans and `blanked`, the text with equal-length spaces in their place."""
    entities = find_identifiers("text")
    if policy.protected_terms:
        is_protected = is_in(
            "lower(value)", (term.lower() for term in policy.protected_terms)
        )
        protected_spans = matches_to_spans(
            find_matches("coalesce(text, '')", _TERM, is_protected),
            "protected",
            "lower(value)",
        )
        entities = f"sort_array(concat({entities}, {protected_spans}))"
    blanked = replace_spans(
        "text", "entities", "space(stop - greatest(span.start, reached))"
    )
    return with_expressions(evaluate_once(rows, entities=entities), blanked=blanked)


def _words_expr(text: str) -> str:
    """Build a SQL expression that splits a text into lowercase terms, possibly with empty strings."""
    return f"split(lower({text}), {literal(f'[^{_TERM_CHARACTERS}]+')})"


def _distinct_terms_expr(text: str) -> str:
    return f"array_distinct({_words_expr(text)})"


def _add_document_frequencies(
    terms: DataFrame, rows: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Add each `term`'s document frequency across `rows`, and a lower bound on that of its stem.

    Terms too rare to reach the minimum support are dropped.
    """
    term_counts = materialize(
        rows.selectExpr(f"explode({_distinct_terms_expr('blanked')}) AS word")
        .filter("word != ''")
        .selectExpr(
            "xxhash64(word) AS term", f"hash(left(word, {policy.stem_length})) AS stem"
        )
        .groupBy("term", "stem")
        .agg(*alias_agg_columns(n_term="count(*)"))
        .filter(f"n_term >= {policy.min_support}")
    )
    stem_counts = term_counts.groupBy("stem").agg(
        *alias_agg_columns(n_stem="max(n_term)")
    )
    return terms.join(
        term_counts.join(stem_counts.hint("rebalance"), "stem").drop("stem"), "term"
    )


def _get_texts_with_entities(rows: DataFrame) -> DataFrame:
    """Return the `content` hash, `copies`, `names` and `blanked` of each distinct text with an entity."""
    with_entities = rows.filter("size(entities) > 0").selectExpr(
        "xxhash64(text) AS content",
        "array_distinct(transform(entities, span -> xxhash64(span.kind, span.value))) AS names",
        "blanked",
    )
    dedup_aggs = alias_agg_columns(
        copies="count(*)", names="first(names)", blanked="first(blanked)"
    )
    return materialize(with_entities.groupBy("content").agg(*dedup_aggs))


def _assign_near_duplicate_keys(texts: DataFrame) -> DataFrame:
    """Return each `content` hash with its `size` and its near-duplicate cluster key, `witness`.

    Each text's parent is the similar text with the smallest hash. That is nearly always the root of
    the cluster, and otherwise a text that points to the root.
    """
    starts = f"sequence(1, greatest(size(words_) - {_SHINGLE_WORDS - 1}, 1))"
    shingles = (
        f"transform({starts}, at_ -> xxhash64(slice(words_, at_, {_SHINGLE_WORDS})))"
    )
    min_hashes = f"slice(sort_array(array_distinct({shingles})), 1, {_SKETCH_SIZE})"
    sketch = let(min_hashes, words_=f"array_remove({_words_expr('blanked')}, '')")
    sketches = materialize(
        texts.selectExpr("content", *alias_exprs(size="length(blanked)", own=sketch))
    )
    keyed = with_expressions(sketches, key=f"explode(slice(own, 1, {_SKETCH_KEYS}))")
    representative_aggs = alias_agg_columns(
        first="min(content)", other="min_by(own, content)"
    )
    representatives = keyed.groupBy("key").agg(*representative_aggs)
    is_similar = "3 * size(array_intersect(own, other)) >= size(own)"
    parent_aggs = alias_agg_columns(
        size="max(size)", parent=f"min(if({is_similar}, first, content))"
    )
    candidate_pairs = keyed.join(representatives.hint("rebalance"), "key")
    parents = materialize(candidate_pairs.groupBy("content").agg(*parent_aggs))
    grandparents = parents.selectExpr("content AS parent", "parent AS witness")
    return parents.join(grandparents, "parent").drop("parent")


def _get_entity_mentions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per text and `entity`, for entities that meet the minimum support.

    Support is the number of near-duplicate clusters that mention the entity, and `bulkiest` is the
    cluster with the longest text. Entities that occur in exactly the same texts share one key, so a
    repeated list of thousands of addresses costs no more than a single address.
    """
    exploded = texts.selectExpr("content", "copies", "explode(names) AS name")
    entity_aggs = alias_agg_columns(
        n_entity="sum(copies)", texts="count(*)", entity="bit_xor(content)"
    )
    entities = (
        exploded.groupBy("name")
        .agg(*entity_aggs)
        .filter(f"texts >= {policy.min_support}")
    )
    merged = exploded.join(entities.hint("rebalance"), "name").drop("name", "texts")
    mentions = materialize(merged.distinct())
    clusters = _assign_near_duplicate_keys(texts.join(mentions, "content", "left_semi"))
    clustered = materialize(mentions.join(clusters, "content"))
    support_aggs = alias_agg_columns(
        support="count(DISTINCT witness)",
        bulkiest="max_by(witness, struct(size, witness))",
    )
    supported = (
        clustered.groupBy("entity")
        .agg(*support_aggs)
        .filter(f"support >= {policy.min_support}")
    )
    return materialize(
        clustered.join(supported.drop("support").hint("rebalance"), "entity")
    )


def _sightings(
    mentions: DataFrame, terms: DataFrame, possible: str, policy: RedactionPolicy
) -> DataFrame:
    """Return one row per text and entity-term pair that satisfies `possible` and may have support.

    A pair found in two clusters must occur outside the entity's `bulkiest` cluster. Pairs are
    therefore generated only from the other clusters and then looked up in that one, which may be a
    directory listing every entity and term.
    """
    is_lookup_only = "witness = bulkiest" if policy.min_support > 1 else "false"
    pairs = materialize(
        mentions.filter(f"NOT {is_lookup_only}").join(terms, "content").filter(possible)
    )
    lookups = (
        pairs.select("entity", "term")
        .distinct()
        .join(mentions.filter(is_lookup_only), "entity")
    )
    return materialize(pairs.unionByName(lookups.join(terms, ["content", "term"])))


def find_revealing_terms(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Find the terms that reveal an entity in each text, as `hits` per `content` (the text's hash).

    Each hit has a `start`, a `stop` and a replacement `value`. All counts cover the whole corpus.
    """
    num_documents = float(documents.count())

    def disclosure_predicate(joint_count: str, term_count: str) -> str:
        threshold = f"{literal(float(policy.max_disclosure))} * log({literal(num_documents)} / n_entity)"
        pmi = f"log({joint_count} * {literal(num_documents)} / {term_count} / n_entity)"
        return f"({pmi} > 1e-9 AND {pmi} >= {threshold} - 1e-9)"

    rows = _add_entity_spans(documents.select("text"), policy)
    texts = _get_texts_with_entities(rows)
    mentions = _get_entity_mentions(texts, policy)
    term_hashes = f"explode(transform({_distinct_terms_expr('blanked')}, word -> xxhash64(word))) AS term"
    text_terms = texts.join(mentions, "content", "left_semi").selectExpr(
        "content", term_hashes
    )
    terms = materialize(_add_document_frequencies(text_terms, rows, policy))
    cooccurrences = _sightings(
        mentions,
        terms,
        disclosure_predicate("least(n_entity, n_term)", "n_term"),
        policy,
    )
    is_stem_safe = (
        f"NOT {disclosure_predicate('least(n_entity, n_stem)', 'n_stem')} AS vague"
    )
    revealing_pairs = (
        cooccurrences.groupBy("entity", "n_entity", "term", "n_term", "n_stem")
        .agg(
            *alias_agg_columns(n_both="sum(copies)", support="count(DISTINCT witness)")
        )
        .filter(
            f"support >= {policy.min_support} AND {disclosure_predicate('n_both', 'n_term')}"
        )
        .selectExpr("entity", "term", is_stem_safe)
    )
    by_text = cooccurrences.join(
        materialize(revealing_pairs), ["entity", "term"]
    ).groupBy("content", "term")
    terms_to_redact = materialize(by_text.agg(*alias_agg_columns(vague="every(vague)")))

    term_matches = texts.join(terms_to_redact, "content", "left_semi").selectExpr(
        "content", f"inline_outer({find_matches('blanked', _TERM)})"
    )
    replacement = (
        f"if(vague, concat(left(value, {policy.stem_length}), '*'), '[REMOVED]')"
    )
    return materialize(
        with_expressions(term_matches, term="xxhash64(lower(value))")
        .join(terms_to_redact, ["content", "term"])
        .groupBy("content")
        .agg(
            *alias_agg_columns(
                hits=f"collect_list(struct(start, stop, {replacement} AS value))"
            )
        )
    )


def _apply_redactions(
    rows: DataFrame, revealing_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Redact the `text` column and add the `spans` that were changed."""
    keyed = with_expressions(rows, content="xxhash64(text)")
    annotated = _add_entity_spans(
        keyed.join(revealing_terms, "content", "left"), policy
    )
    spans = f"if(hits IS NULL, entities, sort_array(concat(entities, {matches_to_spans('hits', 'term')})))"
    replacement = """CASE
        WHEN span.start < reached THEN ''
        WHEN span.kind = 'term' THEN span.value
        ELSE concat('[', upper(span.kind), ']') END"""
    return with_expressions(
        evaluate_once(annotated, spans=spans),
        text=replace_spans("text", "spans", replacement),
        spans="transform(spans, span -> struct(span.kind, span.start, span.stop))",
    ).select(*rows.columns, "spans")


def sanitise(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    spans: str | None = None,
) -> DataFrame:
    """Mask the entities in each document, and generalise or remove the terms that reveal them.

    An entity is replaced with its kind, such as `[EMAIL]`; overlapping entities use the kind of the
    first. In documents that mention the entity, a revealing term is replaced with its stem plus `*`,
    or with `[REMOVED]`. Documents without entities are never changed. If `spans` is given, a column
    of that name holds the `kind`, `start` and `stop` of every change, in code points of the original
    text, and replaces any existing column with that name.

    A null text stays null and has no spans. All rows and other columns are preserved. Exact and
    near-duplicates count towards frequencies but not support. Each text is rewritten in full, which
    needs tens of times its size in memory. Empty input produces empty output.
    """
    documents = documents.drop(spans) if spans else documents
    # Rename the other columns by position so that they cannot collide with intermediate columns.
    column_names = documents.columns
    rows = documents.toDF(
        *(name if name == "text" else f"_{i}" for i, name in enumerate(column_names))
    )
    # Only texts that may contain an entity are shuffled for the join with the revealing terms.
    is_candidate = "true" if policy.protected_terms else may_contain_identifier("text")
    redacted = _apply_redactions(
        rows.filter(is_candidate), find_revealing_terms(rows, policy), policy
    )
    result = redacted.union(
        rows.filter(f"NOT {is_candidate}").selectExpr("*", "array()")
    )
    return (
        result.toDF(*column_names, spans)
        if spans
        else result.drop("spans").toDF(*column_names)
    )
