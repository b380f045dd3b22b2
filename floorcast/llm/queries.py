"""Queries that run each operator with production settings on the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from floorcast.functions.sql import array_of, literal, alias_exprs, is_in
from floorcast.llm import (
    alignment,
    chat,
    jaccard,
    language,
    line_labels,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    substrings,
    token_store,
    whitening,
)
from floorcast.llm.chat_template import ChatTemplate
from floorcast.llm.identifiers import IDENTIFIER_KINDS
from floorcast.llm.tokens import Vocabulary
from floorcast.operators.execution import materialize, new_scratch_path
from floorcast.operators.frames import evaluate_once

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
END_ID = 1
QUERY_ID_INTERVAL = 100
GRID_STEPS = 256
WHITENED_COMPONENTS = 4
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the vocabulary used to pack and store the corpus."""
    return Vocabulary(tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_ID)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    documents = read_table(spark, folder, "documents")
    plan = mixing.plan_mix(documents, mixing.cyclic_weights(SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    documents = read_table(spark, folder, "documents")
    model = language.fit_language_model(documents.filter(f"NOT ({HOLDOUT_CONDITION})"))
    predictions = model.predict(documents.select("doc_id", "text"))
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "* EXCEPT (doc_id, text)"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII identifier counts and all spans changed by sanitisation."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    identifier_spans = f"filter(spans, s -> {is_in('s.kind', IDENTIFIER_KINDS)})"
    return pii.sanitise(documents, spans="spans").selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in IDENTIFIER_KINDS
        ),
        f"sha2({format_spans(identifier_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def fit_quality_model(spark: SparkSession, folder: str) -> quality.RuleEnsemble:
    """Fit the quality model on the labelled documents outside the 20% holdout set."""
    labels = read_table(spark, folder, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")
    return quality.fit_rule_ensemble(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the keep threshold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored_df = fit_quality_model(spark, folder).score(documents)
    prediction_expr = f"int(score >= {quality.KEEP_THRESHOLD}D) AS predicted"
    return scored_df.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", prediction_expr
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packed position of each document piece, with a checksum instead of its token ids."""
    documents = read_table(spark, folder, "documents")
    pieces = packing.split_into_pieces(documents, corpus_vocabulary(), SEQUENCE_TOKENS)
    checksums_df = pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    return packing.pack(checksums_df, SEQUENCE_TOKENS).selectExpr(
        "* EXCEPT (copy)", "copy"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    query_vectors = embeddings.filter(f"vec_id % {QUERY_ID_INTERVAL} = 0")
    return neighbours.find_approximate_neighbours(query_vectors, embeddings)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    token_store.write_tokens(
        read_table(spark, folder, "documents"), store_path, corpus_vocabulary()
    )
    tokens_df = token_store.read_tokens(spark, store_path)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings and return each document's removed word count and a hash of the rest."""
    deduplicated_df = substrings.remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    )
    normalized_text = (
        r"trim(regexp_replace(text, r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    )
    digest_expr = f"sha2({normalized_text}, 256) AS kept_sha256"
    return deduplicated_df.selectExpr("doc_id", "n_words", "n_removed", digest_expr)


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.cluster_near_duplicates(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    evaluated_df = line_labels.evaluate_documents(
        documents, line_labels.fit_line_model(documents)
    )
    return evaluated_df.drop("text", "content")


def conversation_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations for fine-tuning, decode their ids and masks, and fingerprint the result.

    The loss mask covers exactly the text of the assistant's messages.
    """
    format_args = tokenizer_path(BYTE_TOKENIZER_FILE), ChatTemplate(learn_closing=False)
    formatted_df = chat.format_conversations(turns, *format_args)
    return chat.compute_fingerprints(
        chat.decode_conversations(formatted_df, *format_args)
    )


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's top four whitened components and their explained variance ratios.

    Embeddings are quantized to steps of 1/256 and deduplicated before fitting, so that duplicates
    do not bias the whitening. `deviation` is n^2 times a point's squared distance from the mean
    of the n distinct points. It is exact, or null if it overflows a long.
    """
    embeddings = read_table(spark, folder, "embeddings").filter(
        whitening.is_finite_vector("embedding")
    )
    quantize_expr = f"transform(embedding, entry -> floor({GRID_STEPS} * double(entry))) AS embedding"
    points = embeddings.selectExpr("vec_id", quantize_expr)
    distinct_points = materialize(points.select("embedding").distinct())
    model = whitening.fit_whitening(distinct_points, WHITENED_COMPONENTS)

    n = f"{model.fitted_on.count}L"
    sums = array_of(f"try_cast({total} AS bigint)" for total in model.fitted_on.sums)
    delta = f"try_subtract(try_multiply({n}, coalesce(entry, 0)), total)"
    deltas = (
        f"zip_with(embedding, CAST({sums} AS array<bigint>), (entry, total) -> {delta})"
    )
    sum_of_squares = f"aggregate({deltas}, 0L, (sum, each) -> try_add(sum, try_multiply(each, each)))"
    variance_ratios = (
        f"CAST({array_of(map(literal, model.explained.tolist()))} AS array<double>)"
    )
    whitened_df = model.apply(
        evaluate_once(points, deviation=sum_of_squares), output="embedding"
    )
    return whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode(embedding)"
    ).selectExpr(
        "vec_id",
        *alias_exprs(component="pos + 1", n=n, deviation="deviation", whitened="col"),
        f"{variance_ratios}[pos] AS explained",
        f"{literal(whitening.identity_error(model.apply(distinct_points)))} AS identity_error",
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score how typical the result is."""
    tokenizer_paths = map(tokenizer_path, (BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE))
    count_cols = ("n_a", "n_b", "n_groups")
    documents = read_table(spark, folder, "documents")
    aligned_df = alignment.align_tokens(
        documents, *tokenizer_paths, outputs=(*count_cols, "groups", "links")
    )
    digest_expr = "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    scored_df = alignment.score_links(
        aligned_df.selectExpr("doc_id", *count_cols, "links", digest_expr)
    )
    return scored_df.selectExpr("* EXCEPT (groups_sha256)", "groups_sha256")
