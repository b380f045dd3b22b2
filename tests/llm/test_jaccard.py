import random
import re
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest

from floorcast.llm import jaccard, screening, templates
from floorcast.llm.arrays import lengths_to_offsets
from floorcast.llm.components import find_connected_components
from floorcast.llm.jaccard import (
    drop_near_duplicates,
    count_similarity_links,
    cluster_near_duplicates,
)
from floorcast.llm.segment_index import SegmentIndex, cluster_block
from floorcast.llm.signatures import SignatureScheme
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    generate_words,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows


def find_component_roots(num_nodes: int, edges) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def build_shingle_sets_and_edges(
    texts: list[str | None], threshold: float, width: int
) -> tuple[list, list]:
    shingle_sets, (numerator, denominator) = (
        [],
        Fraction(str(threshold)).as_integer_ratio(),
    )
    for text in texts:
        words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append(
            {" ".join(words[start : start + width]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and denominator * overlap >= numerator * (len(a) + len(b) - overlap)
    ]
    return shingle_sets, edges


def cluster_by_brute_force(
    texts: list[str | None], threshold: float, width: int
) -> list[tuple]:
    shingle_sets, edges = build_shingle_sets_and_edges(texts, threshold, width)
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            find_component_roots(len(shingle_sets), edges),
        )
    )


def generate_borderline_texts(seed: int) -> list[str]:
    """Generate groups of texts with similarities near the threshold, spanning many size bands."""
    rng = random.Random(seed)
    common_passage, documents = generate_words(rng, 45), []
    for _ in range(150):
        words = generate_words(rng, int(2 ** rng.uniform(0, 8.5)))
        documents.append(words)
        for _ in range(rng.randint(0, 3)):
            edited_words = apply_random_edits(
                rng, words, round(len(words) * rng.uniform(0.02, 0.07))
            )
            words = rng.choice(
                [edited_words, words[: round(len(words) * rng.uniform(0.7, 0.85))]]
            )
            documents.append(words)
    documents += [
        common_passage + generate_words(rng, rng.randint(6, 25)) for _ in range(40)
    ]
    documents += [documents[0]] * 30 + [[word.upper() for word in documents[1]]]
    rng.shuffle(documents)
    return list(map(" ".join, documents))


@pytest.mark.parametrize(
    ("threshold", "width"), [(0.75, 5), (0.4, 3), (0.9, 2), (1.0, 1)]
)
def test_single_block_clustering_matches_brute_force(threshold, width):
    texts = generate_borderline_texts(width)
    scheme = SignatureScheme(width, Fraction(str(threshold)))
    ids = np.arange(len(texts))
    roots = cluster_block(scheme, *scheme.shingle_sets(pa.array(texts)), ids, ids)
    assert roots.tolist() == [
        root for *_, root in cluster_by_brute_force(texts, threshold, width)
    ]


def test_allocation_avoids_segments_from_common_passage():
    rng = random.Random(6)
    scheme = SignatureScheme(5, Fraction(3, 4))
    common_passage = generate_words(rng, 110)
    texts = [" ".join(common_passage + generate_words(rng, 90)) for _ in range(200)]
    index = SegmentIndex(scheme, *scheme.shingle_sets(pa.array(texts)))
    assert all(set(index.candidates(i)) <= {i} for i in range(200))


@pytest.mark.parametrize(
    ("threshold", "block_shingles"), [(0.75, 100_000), (0.75, 50), (0.4, 400)]
)
def test_clusters_match_brute_force_at_any_block_size(spark, threshold, block_shingles):
    texts = generate_borderline_texts(block_shingles)
    clusters_df = cluster_near_duplicates(
        make_corpus_df(spark, texts), threshold, block_shingles=block_shingles
    )
    assert rows(clusters_df) == cluster_by_brute_force(texts, threshold, 5)


@pytest.mark.parametrize(
    ("threshold", "block_shingles"), [(0.75, 100_000), (0.75, 300), (0.4, 900)]
)
def test_link_counts_match_brute_force_at_any_block_size(
    spark, threshold, block_shingles
):
    rng = random.Random(7)
    words = generate_words(rng, 90)
    near_duplicates = [
        " ".join(apply_random_edits(rng, words, rng.randint(1, 3))) for _ in range(60)
    ]
    texts = [
        *generate_borderline_texts(block_shingles),
        *near_duplicates,
        *near_duplicates[:9],
        None,
        None,
        "",
        "",
    ]
    shingle_sets, edges = build_shingle_sets_and_edges(texts, threshold, 5)
    degrees = Counter(chain.from_iterable(edges))
    link_counts_df = count_similarity_links(
        make_corpus_df(spark, texts), threshold, block_shingles=block_shingles
    )
    assert rows(link_counts_df) == [
        (doc_id, len(shingles), degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_link_counts_handle_edge_case_rows(spark):
    documents = [(1, "a b"), (1, "a b"), (2, "A  b"), (None, "a b"), (3, "c")]
    documents_df = with_conflicting_columns(
        table(spark, documents), "n_links", "copies", "party"
    )
    assert rows(count_similarity_links(documents_df)) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 0),
    ]
    assert rows(count_similarity_links(table(spark, []))) == []


def test_splits_large_near_duplicate_group_without_all_pairs_join(spark, monkeypatch):
    rng = random.Random(8)
    join_cells = jaccard._join_cells
    cell_sizes = []

    def spy_join_cells(sets_df, assignments_df, scheme):
        cell_sizes.extend(
            count for _, count in assignments_df.groupBy("cell").count().collect()
        )
        return join_cells(sets_df, assignments_df, scheme)

    monkeypatch.setattr(jaccard, "_join_cells", spy_join_cells)
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_BUCKET", 20_000)
    words = generate_words(rng, 150)
    texts = [
        " ".join(apply_random_edits(rng, words, rng.randint(1, 3))) for _ in range(1000)
    ]
    clusters_df = cluster_near_duplicates(
        make_corpus_df(spark, texts), block_shingles=15_000
    )
    assert set(rows(clusters_df, "component_id")) == {(0,)}
    assert sum(cell_sizes) < 10 * len(texts) and max(cell_sizes) < len(texts) / 2


def test_shared_segment_counts_are_independent_of_chunk_size(spark, monkeypatch):
    documents_df = make_corpus_df(spark, generate_borderline_texts(5)).repartition(8)

    def collect_counts() -> list[tuple]:
        shared_df = screening.count_shared_segments(
            documents_df, SignatureScheme(5, Fraction(3, 4)), buckets=2
        )
        return rows(shared_df.selectExpr("doc_id", "explode(shared)").filter("key > 0"))

    unchunked_counts = collect_counts()
    monkeypatch.setattr(screening, "_POSTINGS_PER_CHUNK", 1)
    assert len(unchunked_counts) > 200 and collect_counts() == unchunked_counts


def generate_templated_pages(
    seed: int, num_pages: int, num_words: int, edit_counts: range
) -> list[str]:
    """Generate pages by replacing a few words of one template; only some replacements recur."""
    rng = random.Random(seed)
    template = generate_words(rng, num_words)
    pages = []
    for _ in range(num_pages):
        page = list(template)
        for position in rng.sample(range(num_words), rng.choice(edit_counts)):
            [page[position]] = generate_words(rng, 1)
        pages.append(" ".join(page))
    return pages


def test_deviation_index_finds_all_sets_within_max_distance_and_prunes_candidates():
    rng = np.random.default_rng(3)
    universe = rng.integers(-1 << 63, 1 << 63, size=24)
    sets = [set(rng.choice(universe, rng.integers(0, 14)).tolist()) for _ in range(300)]
    max_distances = rng.integers(0, 7, size=len(sets))
    flat_values = np.array(list(chain.from_iterable(sets)))
    index = templates.DeviationIndex(
        flat_values, lengths_to_offsets(list(map(len, sets))), max_distances
    )
    candidates = [set(index.candidates(i)) for i in range(len(sets))]
    pairs = list(combinations(range(len(sets)), 2))
    close_pairs = [
        (i, j) for i, j in pairs if len(sets[i] ^ sets[j]) <= max_distances[i]
    ]
    assert len(close_pairs) > 1000 and all(j in candidates[i] for i, j in close_pairs)
    assert sum(map(len, candidates)) < len(pairs) * 0.6


@pytest.mark.parametrize(
    ("threshold", "block_shingles"), [(0.75, 9000), (0.75, 700), (0.6, 2000)]
)
def test_templated_page_clusters_match_brute_force(spark, threshold, block_shingles):
    rng = random.Random(block_shingles)
    pages = generate_templated_pages(
        1, 400, 120, range(3, 8)
    ) + generate_templated_pages(2, 150, 66, range(2, 5))
    extended_pages = [
        " ".join([page, *suffix[:count]])
        for page in pages[:12]
        for suffix in [generate_words(rng, 150)]
        for count in (30, 75, 135)
    ]
    texts = [*pages, *extended_pages, *pages[:5], None]
    rng.shuffle(texts)
    expected = cluster_by_brute_force(texts, threshold, 5)
    assert 10 < len({root for *_, root in expected}) < len(pages) - 10
    clusters_df = cluster_near_duplicates(
        make_corpus_df(spark, texts), threshold, block_shingles=block_shingles
    )
    assert rows(clusters_df) == expected


def test_templated_pages_are_shuffled_as_deviations_and_skip_cross_block_join(
    spark, monkeypatch
):
    seat_variants = templates.seat_variants
    seat_strangers = jaccard.seat_strangers
    deviation_counts, assignment_counts = [], []

    def spy_seat_variants(*args):
        assignments_df = seat_variants(*args)
        deviation_counts.extend(
            assignments_df.selectExpr("sum(size(deviations))").first()
        )
        return assignments_df

    def spy_seat_strangers(*args):
        assignments_df = seat_strangers(*args)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(templates, "seat_variants", spy_seat_variants)
    monkeypatch.setattr(jaccard, "seat_strangers", spy_seat_strangers)
    for num_pages in (2000, 4000):
        cluster_near_duplicates(
            make_corpus_df(
                spark, generate_templated_pages(4, num_pages, 200, range(5, 6))
            )
        )
    assert (
        assignment_counts == [0, 0]
        and deviation_counts[1] < 2.5 * deviation_counts[0]
        and deviation_counts[1] < 4000 * 196 / 2
    )


def test_joins_documents_to_roots_once_regardless_of_merge_steps(spark, capsys):
    texts = generate_templated_pages(3, 120, 200, range(1, 7))
    clusters_df = cluster_near_duplicates(
        make_corpus_df(spark, texts), block_shingles=2_000
    )
    clusters_df.explain()
    assert capsys.readouterr().out.count("Join") == 1
    assert rows(clusters_df) == cluster_by_brute_force(texts, 0.75, 5)


def test_compose_roots_applies_merges_transitively(spark):
    merges = [(9, 7), (8, 2)], [(7, 5), (6, 5)], [(5, 1)]
    first_df, second_df, third_df = (
        spark.createDataFrame(merge, "node long, root long") for merge in merges
    )
    roots_df = jaccard._compose_roots(
        jaccard._compose_roots(first_df, second_df), third_df
    )
    assert rows(roots_df) == [(5, 1), (6, 1), (7, 1), (8, 2), (9, 1)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    words = [f"w{i}" for i in range(40_004)]
    documents = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "É b"),
        (5, "é b"),
        (6, "É\nB"),
        (6, "É\nB"),
    ]
    documents += [(None, "é b"), (7, " ".join(words)), (8, " ".join(words[:30_004]))]
    documents += [(9, " ".join(words[10_001:]))]
    documents_df = with_conflicting_columns(
        table(spark, documents), "component_id", "name", "shingles"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    # Document 8 is exactly at the similarity threshold; document 9 is one shingle below it.
    assert rows(deduplicated_df, "doc_id") == [(1,), (2,), (3,), (4,), (5,), (7,), (9,)]
    assert rows(cluster_near_duplicates(table(spark, []))) == []


@pytest.mark.parametrize("block_links", [1000, 60])
def test_finds_connected_components_of_path_and_star_graphs(spark, block_links):
    nodes = list(range(200))
    random.Random(9).shuffle(nodes)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[50:180]),
    ] * 2
    components_df = find_connected_components(
        table(spark, edges, "one long, other long"), block_links
    )
    assert rows(components_df) == [
        pair
        for pair in enumerate(find_component_roots(200, edges))
        if pair[0] != pair[1]
    ]
