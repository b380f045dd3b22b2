"""End-to-end pipeline tests on a synthetic corpus with duplicates, junk and email addresses."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    apply_random_edits,
    generate_junk_text,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import reconstruct_documents, compute_expected_copies
from tests.support import rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_documents(spark, input_dir, texts: list[tuple], labels: list[tuple]) -> str:
    sources = ["hot", "hot", "other", None]
    documents = [(*row, None, sources[i % 4], None) for i, row in enumerate(texts)]
    documents_df = with_conflicting_columns(
        table(spark, documents, SCHEMA), "score", "copies", "document"
    )
    documents_df.write.parquet(f"{input_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_applies_all_stages_and_resumes_from_checkpoints(
    spark, tmp_path, ids_of, monkeypatch
):
    rng = random.Random(1)
    clean_docs = dict(
        enumerate(
            [
                None,
                "",
                generate_prose(rng, 1000),
                *(generate_prose(rng, 9) for _ in range(97)),
            ]
        )
    )
    pii_docs = {100: f"{generate_prose(rng, 9)} Write to ann@example.com today."}
    duplicate_docs = {
        101: clean_docs[3],
        102: " ".join(apply_random_edits(rng, clean_docs[4].split(" "), 1)),
        None: clean_docs[5],
    }
    junk_docs = {doc_id: generate_junk_text(rng) for doc_id in range(200, 260)}
    texts = [
        *(clean_docs | pii_docs | duplicate_docs | junk_docs).items(),
        (6, clean_docs[6]),
    ]
    labels = [(doc_id, int(doc_id not in junk_docs)) for doc_id, _ in texts]
    input_dir = write_documents(spark, tmp_path / "in", texts, labels)
    output_dir = str(tmp_path / "out")

    packed = corpus_pipeline.run(spark, input_dir, output_dir).collect()
    checkpoint_dir = (
        f"{output_dir}/{corpus_pipeline.compute_input_fingerprint(spark, input_dir)}"
    )
    stage_dfs = [
        spark.read.parquet(f"{checkpoint_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered, deduplicated, redacted, mixed = (
        rows(stage_df, "doc_id", "text") for stage_df in stage_dfs
    )
    input_dtypes = spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
    assert [stage_df.dtypes for stage_df in stage_dfs] == [input_dtypes] * 4
    assert Counter(filtered) == Counter(row for row in texts if row[0] not in junk_docs)
    assert deduplicated == list((clean_docs | pii_docs).items())
    assert dict(redacted) == clean_docs | {
        100: pii_docs[100].replace("ann@example.com", "[EMAIL]")
    }
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) <= 3
    assert reconstruct_documents(packed, 4096) == compute_expected_copies(
        mixed, ids_of
    ) and len(packed) < len(mixed)

    stub_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    assert sorted(
        corpus_pipeline.run(spark, input_dir, output_dir).collect()
    ) == sorted(packed)


def test_changed_input_invalidates_checkpoints(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, df, input_dir: df)]
    )
    input_dir = write_documents(spark, tmp_path / "in", [(1, "one")], [])
    output_dir = str(tmp_path / "out")
    first_run_df = corpus_pipeline.run(spark, input_dir, output_dir)
    first_run_df.write.mode("append").parquet(f"{input_dir}/documents.parquet")
    assert (
        first_run_df.count(),
        corpus_pipeline.run(spark, input_dir, output_dir).count(),
    ) == (1, 2)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [1, 2, 3, 3, 4, None]),
        ("near_copies", [1, 2, 3]),
        ("personal_data", [1, 2, 3, 3, 4, None]),
        ("mix", [1, 2, 3, 4]),
        ("pack", [1, 2, 3, 3, 4, None]),
    ],
)
@pytest.mark.usefixtures("vocabulary")
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, expected):
    texts = [
        (1, None),
        (2, ""),
        (3, "Said twice."),
        (3, "Said twice."),
        (4, "Said twice."),
    ]
    input_dir = write_documents(
        spark, tmp_path, [*texts, (None, "No id.")], [(1, 1), (3, 1)]
    )
    documents_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    single_source_df = documents_df.selectExpr(
        "* EXCEPT (source)", "string(NULL) AS source"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, single_source_df, input_dir)
    id_expr = "explode(pieces.doc_id)" if name == "pack" else "doc_id"
    assert [doc_id for (doc_id,) in rows(result_df, id_expr)] == expected
    assert name == "pack" or result_df.dtypes == single_source_df.dtypes


@pytest.mark.usefixtures("vocabulary")
def test_handles_empty_input(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_documents(spark, tmp_path, [], []))) == []
    )
