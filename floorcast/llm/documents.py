"""Deduplication, duplicate numbering and deterministic sampling of corpus rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns

_COPIES_PER_STEP = 100_000


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that use it as a unique key.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    The uniqueness check reads only the ids; if they are unique, no text is shuffled.
    """
    valid_documents = documents.filter("doc_id IS NOT NULL")
    [ids_are_unique] = valid_documents.selectExpr(
        "count(*) = count(DISTINCT doc_id)"
    ).first()
    if ids_are_unique:
        return valid_documents
    dedup_agg = alias_agg_columns(
        document="max_by(document, struct(document.text, to_json(document)))"
    )
    rows = valid_documents.selectExpr("doc_id", "struct(*) AS document")
    return rows.groupBy("doc_id").agg(*dedup_agg).select("document.*")


def add_copy_number(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and a zero-based `copy` index among rows with the same id and text.

    The uniqueness check reads only the ids; if they are unique, no text is shuffled.
    """
    [ids_are_unique] = documents.selectExpr("count(*) = count(DISTINCT doc_id)").first()
    if ids_are_unique:
        return documents.selectExpr("doc_id", "text", "0L AS copy")
    # Explode in two steps so that a very large count does not create one very large array.
    chunk_start_expr = f"explode(sequence(0L, count - 1, {_COPIES_PER_STEP})) AS first"
    copy_expr = f"explode(sequence(first, least(first + {_COPIES_PER_STEP}, count) - 1)) AS copy"
    counts = documents.groupBy("doc_id", "text").count()
    return counts.selectExpr("*", chunk_start_expr).selectExpr(
        "doc_id", "text", copy_expr
    )


def hash_fraction(*columns: str) -> str:
    """Return a SQL expression that deterministically hashes the columns to a value in [0, 1)."""
    return f"(pmod(xxhash64({', '.join(columns)}), {1 << 53}) / {1 << 53})"
