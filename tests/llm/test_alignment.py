"""Test token alignment against both tokenizer libraries and a reference loop on synthetic text."""

import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from floorcast.llm import queries
from floorcast.llm.alignment import (
    align_long_text,
    align_tokens,
    assign_token_groups,
    count_token_links,
    score_links,
)
from floorcast.llm.byte_tokens import load_tokenizer, decode_ids
from tests.llm.corpora import (
    make_corpus_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows

TEXT_FRAGMENTS = [
    *"ab Z9'.,;-\n\r\t\x00\x1cé×中😀\u00a0\u0085\u2003\u3000\u0301",
    "  ",
    "'s",
    "'ll",
    " the",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>", "<unk>", "<0x0A>", "\r\n", ");"]


def get_tokenizer_paths() -> list[str]:
    filenames = (queries.BYTE_TOKENIZER_FILE, queries.PIECE_TOKENIZER_FILE)
    return list(map(queries.tokenizer_path, filenames))


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(get_tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=get_tokenizer_paths()[1])


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count)
    ]


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Return each group's token IDs by splitting both tokenizations at shared end offsets."""
    if not text or "\u2581" in text:
        return []
    tokenizer_a, tokenizer_b = libraries()
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    b_sizes = [
        (
            1
            if tokenizer_b.is_byte(b_id)
            else len(tokenizer_b.id_to_piece(b_id).replace("\u2581", " ").encode())
        )
        for b_id in b_ids
    ]
    a_id_by_end = dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))
    b_id_by_end = dict(zip(accumulate(b_sizes), b_ids))
    groups = [([], [])]
    for end in sorted(a_id_by_end | b_id_by_end):
        for side, id_by_end in zip(groups[-1], (a_id_by_end, b_id_by_end)):
            side += [id_by_end[end]] if end in id_by_end else []
        if end in a_id_by_end and end in b_id_by_end:
            groups.append(([], []))
    return groups[:-1]


def format_groups(groups: list[tuple[list[int], list[int]]]) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def compute_expected_summaries(documents: list[tuple[int, str | None]]) -> list[tuple]:
    aligned = [(doc_id, plain_groups(text)) for doc_id, text in documents]
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            sum(link_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(link_counts[a[-1], b[-1]] for a, b in groups),
            (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups in aligned
    ]


def test_chunked_tokenization_matches_library_token_ids():
    texts, (tokenizer_a, tokenizer_b) = generate_edge_case_texts(6000), libraries()
    prefixed_texts = [f" {text}" for text in texts]
    expected = [
        [tokenizer_a.encode(text).ids for text in prefixed_texts],
        list(map(tokenizer_b.encode, texts)),
    ]
    for path, expected_ids in zip(get_tokenizer_paths(), expected, strict=True):
        tokenizer = load_tokenizer(path)
        ids, offsets = tokenizer.encode(pa.array(prefixed_texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected_ids
        assert (
            decode_ids(tokenizer.spellings, ids, offsets).cast(pa.string()).to_pylist()
            == prefixed_texts
        )


def test_rejects_non_byte_level_vocabulary(vocabulary):
    with pytest.raises(ValueError, match="not a byte-level"):
        load_tokenizer(vocabulary.path)


def test_assign_token_groups_handles_very_long_groups():
    a_groups, b_groups = assign_token_groups(
        np.array([3, *[2] * 5000, 1, 4]), np.array([4, *[2] * 5002])
    )
    assert a_groups.tolist() == [0] * 5002 + [1]
    assert b_groups.tolist() == [0] * 5001 + [1, 1]


def test_alignment_outputs_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        *generate_edge_case_texts(300),
        generate_prose(rng, 40, "dd"),
        generate_prose(rng, 12_000),
        None,
        "",
        "a\u2581b",
    ]
    assert len(texts[301]) > 1 << 20
    aligned_rows = (
        align_tokens(make_corpus_df(spark, texts), *get_tokenizer_paths())
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    for row, groups in zip(aligned_rows, map(plain_groups, texts), strict=True):
        for side, name in enumerate("ab"):
            expected_tokens = [
                (group_id, token)
                for group_id, group in enumerate(groups)
                for token in group[side]
            ]
            assert (
                list(zip(row[f"{name}_groups"], row[f"{name}_ids"], strict=True))
                == expected_tokens
            )
            assert row[f"n_{name}"] == len(expected_tokens)
        assert (row["n_groups"], row["groups"]) == (len(groups), format_groups(groups))
        link_counts = {
            (link["a_id"], link["b_id"]): link["times"] for link in row["links"]
        }
        assert link_counts == Counter((a[-1], b[-1]) for a, b in groups)


def test_all_tied_pairs_are_marked_best(spark):
    links = [(1, [(7, 1, 2), (8, 1, 1), (9, 1, 1)]), (2, [(8, 1, 1), (7, 2, 1)])]
    links += [(3, []), (4, None)]
    schema = "doc_id long, links array<struct<a_id: int, b_id: int, times: int>>"
    aligned_df = with_conflicting_columns(
        table(spark, links, schema), "n_best", "row_no", "count"
    )
    assert rows(count_token_links(aligned_df)) == [
        (7, 1, 2, True),
        (7, 2, 1, True),
        (8, 1, 2, True),
        (9, 1, 1, False),
    ]
    assert rows(
        score_links(aligned_df), "doc_id", "n_links", "n_best", "count_sum", "row_no"
    ) == [
        (1, 4, 3, 7, "mine"),
        (2, 2, 2, 3, "mine"),
        (3, 0, 0, 0, "mine"),
        (4, 0, 0, 0, "mine"),
    ]


@pytest.mark.parametrize(
    "documents",
    [
        [],
        [(1, None), (2, "")],
        [(1, "a\u2581"), (2, " "), *[(3, "Once more")] * 2, (None, "Once")],
    ],
    ids=["no rows", "no tokens", "odd rows"],
)
def test_handles_edge_case_tables_with_conflicting_columns(spark, tmp_path, documents):
    documents_df = with_conflicting_columns(
        table(spark, documents), "links", "groups", "n_a"
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(
        queries.token_alignments(spark, str(tmp_path))
    ) == compute_expected_summaries(documents)


@pytest.mark.parametrize("stretch_bytes", [1, 30])
def test_chunked_alignment_matches_whole_text_alignment(spark, stretch_bytes):
    prose = generate_prose(random.Random(4), 5)
    trailing_metaspace = f"{prose} \u2581"
    no_whitespace = "x" * 500
    irregular_whitespace = " a  b \n c "
    texts = [
        None,
        "",
        " ",
        prose,
        trailing_metaspace,
        no_whitespace,
        irregular_whitespace,
        " ".join(generate_edge_case_texts(30)),
    ]
    documents_df = make_corpus_df(spark, [*texts, *generate_edge_case_texts(200)])
    chunked_rows = rows(
        align_tokens(documents_df, *get_tokenizer_paths(), stretch_bytes=stretch_bytes)
    )
    assert chunked_rows == rows(align_tokens(documents_df, *get_tokenizer_paths()))
    assert [row[-2] for row in chunked_rows[:8]] == [
        format_groups(plain_groups(text)) for text in texts
    ]


def test_peak_memory_does_not_grow_with_text_length():
    tokenizers = list(map(load_tokenizer, get_tokenizer_paths()))
    page = generate_prose(random.Random(5), 200).encode()

    def measure_peak_memory(num_pages: int) -> int:
        text = b" ".join([page] * num_pages)
        tracemalloc.start()
        try:
            align_long_text(text, *tokenizers, ["n_groups"], stretch_bytes=20_000)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    _, short_text_peak, long_text_peak = map(measure_peak_memory, (2, 2, 40))
    assert long_text_peak < 2 * short_text_peak
