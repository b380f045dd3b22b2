"""Test each operator with its production settings against the supplied tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest

from floorcast.llm import definitions, queries
from tests.llm.corpora import words_of
from tests.llm.test_alignment import compute_expected_summaries
from tests.llm.test_chat import compute_expected_fingerprints
from tests.llm.test_line_labels import COUNT_COLUMNS, plain_counts
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_pii import RULES, plain_spans
from tests.llm.test_whitening import assert_components_match_reference
from tests.support import assert_same_rows, rows, run_sql


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def documents(folder) -> pd.DataFrame:
    texts_pdf = pd.read_parquet(f"{folder}/documents.parquet")
    labels_pdf = pd.read_parquet(f"{folder}/labels.parquet")
    return texts_pdf.merge(labels_pdf, how="left").sort_values("doc_id")


@pytest.fixture
def per_document(spark, folder, documents):
    """Return a query runner that asserts one row per document and joins the result to them."""

    def run_query(query) -> pd.DataFrame:
        result_pdf = query(spark, folder).toPandas()
        assert sorted(result_pdf.doc_id) == documents.doc_id.tolist()
        return documents.merge(result_pdf)

    return run_query


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_source_mix(per_document):
    mix_pdf = per_document(queries.source_mix)
    assert mix_pdf["size"].tolist() == [len(words_of(text)) for text in mix_pdf.text]
    assert (
        mix_pdf.source_size.tolist()
        == mix_pdf.groupby("source")["size"].transform("sum").tolist()
    )
    assert set(mix_pdf.taken / mix_pdf["size"]) <= {0, 1, 2, 3}
    sources_pdf = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    weights = np.resize([5, 2, 1], len(sources_pdf))
    assert sources_pdf.target.tolist() == pytest.approx(
        weights / weights.sum() * mix_pdf["size"].sum()
    )
    assert sources_pdf.taken.tolist() == pytest.approx(
        sources_pdf.target.tolist(), rel=0.05
    )


def test_predicted_languages(per_document):
    predictions_pdf = per_document(queries.predicted_languages)
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert held_out_pdf.doc_id.tolist() == [
        n for n in predictions_pdf.doc_id if zlib.crc32(b"%d" % n) % 5 == 0
    ]
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.99


@pytest.mark.parametrize("query", [queries.predicted_languages, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path, query):
    folder = data_root / "sf0.001"
    corruptions = [
        ("documents", "lang", str.upper),
        ("labels", "quality", lambda label: 1 - label),
    ]
    for table_name, column, corrupt in corruptions:
        pdf = pd.read_parquet(folder / f"{table_name}.parquet")
        is_held_out = pdf.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0)
        pdf[column] = pdf[column].mask(is_held_out, pdf[column].map(corrupt))
        pdf.to_parquet(tmp_path / f"{table_name}.parquet")
    assert_same_rows(rows(query(spark, str(tmp_path))), rows(query(spark, str(folder))))


def test_personal_data(per_document):
    for row in per_document(queries.personal_data).itertuples():
        expected_spans = [":".join(map(str, span)) for span in plain_spans(row.text)]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(tuple(RULES))
        ] == expected_spans
        assert [getattr(row, f"n_{kind}") for kind in RULES] == list(
            map(row.spans.count, RULES)
        )
        assert expected_spans or not row.spans


def test_quality_scores(per_document):
    held_out_pdf = (
        per_document(queries.quality_scores).query("held_out").dropna(subset="quality")
    )
    assert (
        held_out_pdf.quality.nunique() == 2
        and (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.97
    )


def test_packed_pieces(spark, folder, documents, ids_of):
    packed = queries.packed_pieces(spark, folder).collect()
    assert sorted(row[:5] for row in packed) == [
        (
            doc_id,
            piece,
            start,
            len(ids[start : start + 4096]),
            checksum(ids[start : start + 4096]),
        )
        for doc_id, ids in zip(documents.doc_id, map(ids_of, documents.text))
        for piece, start in enumerate(range(0, len(ids), 4096))
    ]
    assert (
        count_gapless_sequences(packed, 4096)
        <= sum(row.length for row in packed) // 4096 + 2
    )


def test_nearest_vectors(spark, data_root):
    folder = str(data_root / "sf0.1")
    embeddings = (
        pd.read_parquet(f"{folder}/embeddings.parquet").set_index("vec_id").embedding
    )
    vectors = pd.DataFrame(np.stack(embeddings).astype(float), embeddings.index)
    result_pdf = queries.nearest_vectors(spark, folder).toPandas().sort_values("rank")
    hits = []
    for query_id in vectors.index[vectors.index % 100 == 0]:
        distances = ((vectors - vectors.loc[query_id]) ** 2).sum(axis=1).drop(
            query_id
        ) ** 0.5
        neighbours_pdf = result_pdf[result_pdf.query_id == query_id]
        assert neighbours_pdf.score.tolist() == pytest.approx(
            sorted(distances[neighbours_pdf.vec_id]), rel=1e-12
        )
        hits += distances.nsmallest(10).index.isin(neighbours_pdf.vec_id).tolist()
    assert np.mean(hits) >= 0.9


def test_stored_tokens(per_document, ids_of):
    stored_pdf = per_document(queries.stored_tokens)
    ids = stored_pdf.text.map(ids_of)
    assert stored_pdf.ids_crc32.tolist() == ids.map(checksum).tolist()
    assert (stored_pdf.start + stored_pdf.n_tokens).tolist() == ids.map(
        len
    ).cumsum().tolist()


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.repeated_passages, definitions.REPEATED_PASSAGES_SQL),
        (queries.near_copy_classes, definitions.NEAR_DUPLICATE_CLUSTERS_SQL),
    ],
    ids=["repeated_passages", "near_copy_classes"],
)
def test_query_matches_reference_sql(spark, folder, query, definition):
    result_df, (columns, expected) = query(spark, folder), run_sql(folder, definition)
    assert result_df.columns == columns
    assert_same_rows(rows(result_df), expected)


def test_rule_verdicts(per_document):
    result_pdf = per_document(queries.rule_verdicts)
    counts = result_pdf[list(COUNT_COLUMNS)].itertuples(index=False)
    assert list(counts) == list(map(plain_counts, result_pdf.text))
    assert not result_pdf.kept[result_pdf.base_failed].any()
    pass_rates = result_pdf[~result_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.99


def test_conversation_round_trip(spark, folder):
    turns_df = queries.read_table(spark, folder, "conversations")
    actual = {
        row.conv_id: row[1:5]
        for row in queries.conversation_round_trip(turns_df).collect()
    }
    assert actual == compute_expected_fingerprints(turns_df.collect())


def test_whitened_components(spark, folder):
    embeddings = (
        pd.read_parquet(f"{folder}/embeddings.parquet").set_index("vec_id").embedding
    )
    assert_components_match_reference(
        queries.whitened_components(spark, folder).toPandas(), dict(embeddings)
    )


def test_token_alignments(spark, folder, documents):
    expected = compute_expected_summaries(list(zip(documents.doc_id, documents.text)))
    assert rows(queries.token_alignments(spark, folder)) == expected
