"""Exact Jaccard similarity self-join on word shingles, producing clusters or link counts."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns
from floorcast.llm.arrays import combine_hashes, from_lists, row_sums, to_lists
from floorcast.llm.components import find_connected_components
from floorcast.llm.documents import deduplicate_by_id
from floorcast.llm.screening import count_shared_segments
from floorcast.llm.segment_index import count_similar_in_block, cluster_block
from floorcast.llm.set_blocks import assign_family_blocks, seat_strangers
from floorcast.llm.signatures import SignatureScheme
from floorcast.llm.tasks import Columns, map_batches, map_groups, slice_by_text_bytes
from floorcast.llm.templates import (
    encode_as_variants,
    link_variants,
    find_unresolved_families,
)
from floorcast.operators.execution import materialize
from floorcast.operators.frames import with_expressions
from floorcast.operators.keyed import broadcast_if_small

_SHINGLES_PER_BUCKET = 1_000_000
_DIGEST_SCHEMA = (
    "doc_id long, n_shingles long, name long, surname long, filled long, bands array<int>,"
    " spares array<int>"
)


def _compute_digests(
    scheme: SignatureScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compute a digest of each document's shingle set.

    It holds the set size, a 128-bit fingerprint (`name`, `surname`), the number of non-empty
    segments, and the number of spare segments in each band.
    """
    for batch in slice_by_text_bytes(batches):
        shingles, offsets = scheme.shingle_sets(batch["text"])
        segments = scheme.segments(shingles, offsets)
        band_offsets = segments.owner.searchsorted(np.arange(batch.num_rows + 1))
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "name": row_sums(shingles.view(np.int64), offsets),
            "surname": row_sums(combine_hashes(shingles, 1).view(np.int64), offsets),
            "filled": row_sums(segments.filled, segments.offsets[band_offsets]),
            "bands": to_lists(segments.band, band_offsets),
            "spares": to_lists(segments.spare(), band_offsets),
        }


def _cluster_exact_duplicates(texts: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return digests with `component_id`, the smallest id with the same non-empty shingle set."""
    digests = materialize(
        map_batches(texts, partial(_compute_digests, scheme), _DIGEST_SCHEMA)
    )
    hash_cols = ["name", "surname"]
    aggs = alias_agg_columns(original="min(doc_id)", copies="count(*)")
    duplicates = (
        digests.filter("n_shingles > 0")
        .groupBy(*hash_cols)
        .agg(*aggs)
        .filter("copies > 1")
    )
    joined = digests.join(duplicates.hint("rebalance"), hash_cols, "left")
    clusters = with_expressions(joined, component_id="coalesce(original, doc_id)")
    return materialize(clusters.drop(*duplicates.columns))


def _remap_to_roots(
    df: DataFrame, roots: DataFrame, column: str = "component_id"
) -> DataFrame:
    """Replace each id in `column` with its component root, leaving unmapped ids unchanged."""
    joined = df.join(
        broadcast_if_small(roots.withColumnRenamed("node", column)), column, "left"
    )
    return with_expressions(joined, **{column: f"coalesce(root, {column})"}).drop(
        "root"
    )


def _compose_roots(roots: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two node-to-root mappings, where `later` merges components produced by `roots`."""
    remapped = _remap_to_roots(
        roots.selectExpr("node AS origin", "root AS reached"), later, "reached"
    )
    return materialize(
        remapped.selectExpr("origin AS node", "reached AS root").unionByName(later)
    )


def _find_candidates(
    texts: DataFrame, clusters: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Return the distinct sets that may have a match, each assigned to a `family` of similar sets.

    `merit` measures how common a set's segments are, and is highest for a family's central members.
    """
    [total_shingles] = clusters.selectExpr("coalesce(sum(n_shingles), 0)").first()
    shared = materialize(
        count_shared_segments(texts, scheme, 1 + total_shingles // _SHINGLES_PER_BUCKET)
    )
    families = find_connected_components(
        shared.filter("partner IS NOT NULL").select("doc_id", "partner")
    )
    candidates = (
        clusters.filter("doc_id = component_id")
        .join(shared, "doc_id", "left")
        .filter(
            "exists(arrays_zip(bands, spares), b -> coalesce(shared[b.bands], 0) > b.spares)"
        )
        .selectExpr(
            "doc_id",
            "n_shingles",
            "doc_id AS family",
            "nvl(common, 0) / filled AS merit",
        )
    )
    return materialize(_remap_to_roots(candidates, families, "family"))


def _build_shingle_sets(
    texts: DataFrame, seats: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(batches):
            shingles, offsets = scheme.shingle_sets(batch["text"])
            shingle_lists = to_lists(shingles.view(np.int64), offsets)
            passthrough = {name: batch[name] for name in ("doc_id", "family")}
            yield passthrough | {"block": batch["cell"], "shingles": shingle_lists}

    primary_assignments = broadcast_if_small(
        seats.filter("resident").select("doc_id", "family", "cell")
    )
    schema = "doc_id long, family long, block long, shingles array<long>"
    sets = materialize(
        map_batches(texts.join(primary_assignments, "doc_id"), compute_shingles, schema)
    )
    return with_expressions(sets, component_id="doc_id", circle="block")


def _join_cells(
    sets: DataFrame, seats: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Run the similarity join within each cell and return the new root of each merged component."""

    def cluster_cell(cell: pa.Table) -> Columns:
        shingles, offsets = from_lists(cell["shingles"])
        old_ids = cell["component_id"].to_numpy()
        compared_groups = cell["met"].to_numpy()
        new_ids = cluster_block(
            scheme, shingles.view(np.uint64), offsets, old_ids, compared_groups
        )
        return {
            "before": old_ids[old_ids != new_ids],
            "after": new_ids[old_ids != new_ids],
        }

    assigned = sets.join(
        broadcast_if_small(seats.select("doc_id", "cell", "met")), "doc_id"
    )
    return find_connected_components(
        map_groups(assigned, ["cell"], cluster_cell, "before long, after long")
    )


def _merge_template_variants(
    sets: DataFrame, roots: DataFrame, scheme: SignatureScheme, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Run the similarity join on each template's variants and assign them a shared `circle` id.

    `roots` is the node-to-root mapping so far. Returns the sets with updated component ids, and
    the updated mapping.
    """
    merged = _remap_to_roots(sets, roots)
    families = materialize(find_unresolved_families(merged, block_shingles))
    if families.isEmpty():
        return merged, roots
    members = merged.join(broadcast_if_small(families), "family")
    with_sizes = with_expressions(members, n_shingles="bigint(size(shingles))")
    variants = materialize(encode_as_variants(with_sizes, scheme))
    roots = _compose_roots(
        roots,
        find_connected_components(link_variants(variants, scheme, block_shingles)),
    )
    group_ids = variants.selectExpr("doc_id", "xxhash64(family) AS wider")
    regrouped = _remap_to_roots(sets, roots).join(
        broadcast_if_small(group_ids), "doc_id", "left"
    )
    return (
        with_expressions(regrouped, circle="coalesce(wider, circle)").drop("wider"),
        roots,
    )


def _count_links_per_cell(
    sets: DataFrame, seats: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Count each set's links within each cell, weighting linked sets by their `copies`."""

    def count_links(cell: pa.Table) -> Columns:
        shingles, offsets = from_lists(cell["shingles"])
        copies = cell["copies"].to_numpy()
        compared_groups = np.column_stack(
            [cell["met"].to_numpy(), cell["party"].to_numpy()]
        )
        links = count_similar_in_block(
            scheme, shingles.view(np.uint64), offsets, copies, compared_groups
        )
        return {
            "doc_id": cell["doc_id"].to_numpy()[links > 0],
            "links": links[links > 0],
        }

    return map_groups(
        sets.join(seats, "doc_id"), ["cell"], count_links, "doc_id long, links long"
    )


def _build_scheme(threshold: float, width: int) -> SignatureScheme:
    return SignatureScheme(width, Fraction(threshold).limit_denominator(10_000))


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_shingles: int = 100_000,
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest id in its cluster.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at
    least `threshold`. Clusters are the connected components, and are exact barring 64-bit shingle
    hash collisions. Every step relies on the pigeonhole filter in `signatures`:

    1. Identical sets are merged, and `screening` prunes those that cannot have a match.
    2. The rest are grouped by shared segments into blocks of about `block_shingles` shingles, and
       each block is self-joined using its `segment_index`.
    3. Large families that still span several components are joined on their differences from a
       template (see `templates`).
    4. Sets that share segments with a not yet compared set in another component are replicated to
       that set's block.

    The block size affects only performance. The cost of a group of duplicates or near-duplicates
    is linear in its size. Pages from one template that fall just below the threshold are shuffled
    once more for every three blocks that their differences fill, and the number of posting list
    entries they read grows quadratically.

    Null texts and texts without words have no shingles and no links. Ids are handled as in
    `deduplicate_by_id`. Other columns are ignored, and empty input produces empty output.
    A task loads each text in full and needs about 12 times its size in memory.
    """
    scheme = _build_scheme(threshold, width)
    texts = deduplicate_by_id(documents).selectExpr("bigint(doc_id) AS doc_id", "text")
    clusters = _cluster_exact_duplicates(texts, scheme)
    assignments = materialize(
        assign_family_blocks(_find_candidates(texts, clusters, scheme), block_shingles)
    )
    sets = _build_shingle_sets(texts, assignments, scheme)
    block_roots = _join_cells(sets, assignments, scheme)

    sets, roots = _merge_template_variants(sets, block_roots, scheme, block_shingles)
    assignments = materialize(seat_strangers(sets, scheme, block_shingles))
    roots = _compose_roots(roots, _join_cells(sets, assignments, scheme))
    return _remap_to_roots(clusters, roots).select(
        "doc_id", "n_shingles", "component_id"
    )


def count_similarity_links(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_shingles: int = 100_000,
) -> DataFrame:
    """Return each document's `n_shingles` and `n_links`, its number of directly linked documents.

    Links and edge cases are handled as in `cluster_near_duplicates`; a text without words has 0
    links. The counts distinguish a dense group of duplicates from a chain of diverging texts.

    Identical sets are joined once and weighted by their count. Each link between distinct sets is
    verified and counted in exactly one bounded task, which emits sums rather than pairs. Unlike in
    clustering, no link can be skipped, so a group of near-duplicates has quadratic cost.
    """
    scheme = _build_scheme(threshold, width)
    texts = deduplicate_by_id(documents).selectExpr("bigint(doc_id) AS doc_id", "text")
    clusters = _cluster_exact_duplicates(texts, scheme)
    primary = assign_family_blocks(
        _find_candidates(texts, clusters, scheme), block_shingles
    ).filter("resident")
    sets = _build_shingle_sets(texts, materialize(primary), scheme)
    within_block = sets.selectExpr(
        "doc_id", "block AS cell", "doc_id AS met", "doc_id AS party"
    )
    assignments = within_block.unionByName(seat_strangers(sets, scheme, block_shingles))

    canonical_ids = clusters.selectExpr("component_id AS doc_id")
    copy_counts = canonical_ids.groupBy("doc_id").agg(
        *alias_agg_columns(copies="count(*)")
    )
    cross_set_links = _count_links_per_cell(
        sets, assignments.join(copy_counts, "doc_id"), scheme
    )
    links = cross_set_links.union(copy_counts.selectExpr("doc_id", "copies - 1")).toDF(
        "component_id", "links"
    )
    totals = links.groupBy("component_id").agg(*alias_agg_columns(n_links="sum(links)"))
    with_counts = clusters.join(totals.hint("rebalance"), "component_id")
    return with_counts.select("doc_id", "n_shingles", "n_links")


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    unique_docs = deduplicate_by_id(documents)
    duplicates = cluster_near_duplicates(unique_docs, threshold, width).filter(
        "component_id < doc_id"
    )
    duplicate_ids = broadcast_if_small(materialize(duplicates.select("doc_id")))
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
