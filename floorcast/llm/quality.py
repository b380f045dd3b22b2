"""A text quality classifier based on a weighted rule ensemble over text statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorcast.functions.sql import literal, sum_of
from floorcast.llm import text_statistics
from floorcast.llm.arrays import row_sums
from floorcast.llm.rulefit import Rule, generate_rules, fit_lasso_logistic
from floorcast.llm.tasks import Columns, with_text_columns
from floorcast.llm.text_statistics import safe_ratio
from floorcast.llm.words import Words

_CHARACTER_CLASS_NAMES = (
    "upper",
    "digit",
    "symbol",
    "stop",
    "exclamation",
    "comma",
    "other",
)
STATISTICS = (
    "n_words",
    "word_length",
    "line_length",
    "distinct_word_share",
    "repeated_word_share",
    "repeated_line_share",
    *(f"{name}_share" for name in _CHARACTER_CLASS_NAMES),
)
KEEP_THRESHOLD = 0.3


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    char_counts = text_statistics.count_characters(words)
    lines, offsets = text_statistics.split_lines(texts)
    duplicate_line_counts = row_sums(
        text_statistics.flag_duplicate_lines(lines, offsets), offsets
    )
    return {
        "n_words": words.counts.astype(float),
        "word_length": safe_ratio(char_counts["word_chars"], words.counts),
        "line_length": safe_ratio(words.counts, np.diff(offsets)),
        "distinct_word_share": safe_ratio(
            text_statistics.count_distinct_words(words), words.counts
        ),
        "repeated_word_share": safe_ratio(
            text_statistics.count_repeated_words(words), words.counts
        ),
        "repeated_line_share": safe_ratio(duplicate_line_counts, np.diff(offsets)),
    } | {
        f"{name}_share": safe_ratio(char_counts[name], char_counts["word_chars"])
        for name in _CHARACTER_CLASS_NAMES
    }


def add_text_statistics(
    documents: DataFrame, output_col: str = "statistics"
) -> DataFrame:
    """Add a struct column with the `STATISTICS` of each full text (all 0 for null or empty text)."""

    def compute_columns(texts: pa.Array) -> Columns:
        return {
            output_col: pa.record_batch(_compute_statistics(texts)).to_struct_array()
        }

    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    return with_text_columns(
        documents, compute_columns, f"{output_col} struct<{fields}>"
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of good quality are the intercept plus matching rule weights."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, stats_col: str = "statistics") -> Column:
        """Return the predicted probability as a single column expression over a statistics struct."""
        terms = [
            f"if({rule.sql(stats_col)}, {literal(weight)}, 0D)"
            for rule, weight in self.weights.items()
        ]
        return F.expr(f"1 / (1 + exp(-{sum_of([literal(self.intercept), *terms])}))")

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace a `score` column in [0, 1] on every row, including duplicates.

        The score depends only on the text, and null text is treated as empty. Empty input gives
        empty output. A task loads each text in full and needs about 20 times its size in memory.
        """
        stats_col = _unique_column_name(documents)
        scored_df = add_text_statistics(documents, stats_col).withColumn(
            "score", self.probability(stats_col)
        )
        return scored_df.drop(stats_col)

    def keep_good(
        self, documents: DataFrame, min_score: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least `min_score`, with their columns unchanged."""
        stats_col = _unique_column_name(documents)
        filtered_df = add_text_statistics(documents, stats_col).filter(
            self.probability(stats_col) >= min_score
        )
        return filtered_df.drop(stats_col)


def _unique_column_name(df: DataFrame) -> str:
    return "statistics".ljust(1 + max(map(len, df.columns)), "_")


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 20,
    max_depth: int = 3,
    penalty: float = 0.0002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Each path in a set of shallow trees becomes a candidate rule. A logistic regression with the
    lasso `penalty` then fits the rule weights, most of which end up zero. Both steps use only the
    statistics of at most `max_examples` documents, sampled by hash, so the model does not depend
    on cluster size.

    Null ids and labels are ignored, and rows are deduplicated. Unless both classes are present,
    the model has no rules and predicts the smoothed positive rate for every text.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .selectExpr(
            "doc_id", "double(quality) AS label", f"xxhash64(doc_id, {seed}) AS lot"
        )
        .distinct()
        .orderBy("lot", "label")
        .limit(max_examples)
    )
    labelled_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples_df = (
        add_text_statistics(labelled_df).select("lot", "label", "statistics").distinct()
    )
    examples_table = (
        examples_df.orderBy(*examples_df.columns)
        .limit(max_examples)
        .toArrow()
        .flatten()
    )
    sample = {
        name: examples_table[f"statistics.{name}"].to_numpy() for name in STATISTICS
    }
    targets = examples_table["label"].to_numpy()

    n_positive = targets.sum()
    n_negative = len(targets) - targets.sum()
    rules = (
        generate_rules(sample, targets, num_trees, max_depth, seed)
        if n_positive and n_negative
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
    rule_matrix = np.column_stack([rule.holds(sample) for rule in rules])
    intercept, weights = fit_lasso_logistic(rule_matrix, targets, penalty)
    return RuleEnsemble(
        intercept, {rules[i]: float(weights[i]) for i in np.flatnonzero(weights)}
    )
