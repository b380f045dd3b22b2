"""Blocking for the similarity join: group candidate sets into blocks small enough for one task.

Both public functions return assignments of a `doc_id` to a `cell`, the block in which it is joined.
Sets with the same `met` value have already been compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns
from floorcast.llm.arrays import from_lists, offsets_to_row_indices
from floorcast.llm.signatures import SignatureScheme
from floorcast.llm.tasks import Columns, map_batches, slice_by_size
from floorcast.operators.execution import materialize
from floorcast.operators.frames import with_expressions
from floorcast.operators.keyed import broadcast_if_small

# A set's contribution to block size. The minimum cost limits sets per block as well as shingles.
_ROW_COST_EXPR = "greatest(n_shingles, 50)"
_SHINGLES_PER_SLICE = 100_000
_SET_COLUMNS = ("doc_id", "block", "circle", "component_id")
_SEGMENT_SCHEMA = (
    "doc_id long, block long, circle long, component_id long, n_shingles long, band int,"
    " spare int, key long"
)


def assign_family_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set to one primary block based on its `family`, flagged with `resident`.

    Small families share a block. A large family is hash-partitioned across several blocks, and its
    member with the highest `merit` is replicated to each of them, so that all near duplicates of
    that member end up in one connected component.
    """
    family_aggs = alias_agg_columns(
        load=f"sum({_ROW_COST_EXPR})", centre="max_by(doc_id, merit)"
    )
    families = materialize(members.groupBy("family").agg(*family_aggs))
    [n_blocks] = families.selectExpr(
        f"1 + coalesce(sum(load), 0) DIV {block_shingles}"
    ).first()
    families = with_expressions(families, parts=f"ceil(load / {block_shingles})")
    primary_df = members.join(families, "family").selectExpr(
        "doc_id", "family", "pmod(xxhash64(doc_id), parts) AS part", "true AS resident"
    )
    replicas_df = families.filter("parts > 1").selectExpr(
        "centre", "family", "explode(sequence(0L, parts - 1))", "false"
    )
    cell_expr = f"pmod(xxhash64(family, part), {n_blocks}) AS cell"
    assignments = primary_df.union(replicas_df)
    return assignments.selectExpr(
        "doc_id", "family", cell_expr, "doc_id AS met", "resident"
    )


def _explode_segments(
    scheme: SignatureScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one row per segment of each set. `spare` is how many segments the set can skip probing."""
    for batch in batches:
        lengths = pc.list_value_length(batch["shingles"])
        for part in slice_by_size(batch, lengths, _SHINGLES_PER_SLICE):
            shingles, offsets = from_lists(part["shingles"])
            segments = scheme.segments(shingles.view(np.uint64), offsets)
            entry_indices = offsets_to_row_indices(segments.offsets)
            yield {
                name: part[name].take(segments.owner[entry_indices])
                for name in _SET_COLUMNS
            } | {
                "n_shingles": np.diff(offsets)[segments.owner[entry_indices]],
                "band": segments.band[entry_indices],
                "spare": (np.diff(segments.offsets) - segments.units)[entry_indices],
                "key": segments.keys.view(np.int64),
            }


def _find_cross_component_segments(
    sets: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Return segments shared across `circle` and `component_id`, for sets that cannot skip them all."""
    segments = map_batches(sets, partial(_explode_segments, scheme), _SEGMENT_SCHEMA)
    mixed_agg = alias_agg_columns(
        mixed="min(circle) < max(circle) AND min(component_id) < max(component_id)"
    )
    shared_keys = materialize(
        segments.groupBy("key").agg(*mixed_agg).filter("mixed").select("key")
    )
    probe_count_expr = "count(*) OVER (PARTITION BY doc_id, band) - spare"
    counted_df = with_expressions(
        segments.join(broadcast_if_small(shared_keys), "key"), probes=probe_count_expr
    )
    return materialize(counted_df.filter("probes > 0"))


def _find_probe_targets(shared_segments: DataFrame) -> DataFrame:
    """Pair each set with every block (`host`) its probes match that has a lower id than its `home`.

    A set probes the segments that occur in the fewest hosts, deduplicating those that match exactly
    the same hosts. Probes join against hosts rather than individual sets, and skip any host where
    the segment occurs only in the probing set's own component, or only in its own `circle`.
    """
    single_value_aggs = alias_agg_columns(
        sole="if(min(component_id) = max(component_id), min(component_id), NULL)",
        sole_circle="if(min(circle) = max(circle), min(circle), NULL)",
    )
    hosts = materialize(
        shared_segments.groupBy("key", shared_segments["home"].alias("host")).agg(
            *single_value_aggs
        )
    )
    cost_aggs = alias_agg_columns(
        cost="count(*)", route="bit_xor(xxhash64(sole, host, sole_circle))"
    )
    segment_costs = shared_segments.join(
        hosts.groupBy("key").agg(*cost_aggs).hint("rebalance"), "key"
    )
    cost_rank_expr = (
        "row_number() OVER (PARTITION BY doc_id, band ORDER BY cost, route, key)"
    )
    return (
        with_expressions(segment_costs, cheapest=cost_rank_expr)
        .filter("cheapest <= probes")
        .dropDuplicates(["doc_id", "band", "route"])
        .join(hosts, "key")
        .filter(
            "host < home AND NOT sole <=> component_id AND NOT sole_circle <=> circle"
        )
        .select("doc_id", "n_shingles", "circle", "host")
        .distinct()
    )


def seat_strangers(
    sets: DataFrame, scheme: SignatureScheme, block_shingles: int
) -> DataFrame:
    """Co-locate all potentially similar sets that differ in both `circle` and `component_id`.

    Sets in the same `circle` have already been compared, either within their `block` or as variants
    of one template.

    Few sets have cross-component segments, so the original blocks are nearly empty and are first
    coalesced into as many `host` blocks as needed. A host probed by many sets is salted: the probe
    side is split by `sitting`, and the host's own sets (the build side) are replicated to each split.

    Two sets may share several cells, but if they are similar, their `party` differs in exactly one.
    All probe-side rows share one `party`, and so do the build-side rows outside the first split.
    """
    shared_segments = _find_cross_component_segments(sets, scheme)
    candidate_sets = materialize(
        shared_segments.select("doc_id", "n_shingles", "block", "circle").distinct()
    )
    [n_hosts] = candidate_sets.selectExpr(
        f"1 + coalesce(sum({_ROW_COST_EXPR}), 0) DIV {block_shingles}"
    ).first()
    home_expr = f"block % {n_hosts}"
    probe_targets = materialize(
        _find_probe_targets(with_expressions(shared_segments, home=home_expr))
    )
    salt_count_agg = alias_agg_columns(
        sittings=f"ceil(sum({_ROW_COST_EXPR}) / {block_shingles})"
    )
    salt_counts = probe_targets.groupBy("host").agg(*salt_count_agg).hint("rebalance")

    def assign_cells(df: DataFrame, salt_expr: str, party_expr: str) -> DataFrame:
        joined_df = df.join(salt_counts, "host", "left").fillna({"sittings": 1})
        return with_expressions(joined_df, sitting=salt_expr).selectExpr(
            "doc_id",
            "xxhash64(host, sitting) AS cell",
            "circle AS met",
            f"{party_expr} AS party",
        )

    build_side = assign_cells(
        with_expressions(candidate_sets, host=home_expr),
        salt_expr="explode(sequence(0, sittings - 1))",
        party_expr="xxhash64('resident', if(sitting = 0, doc_id, NULL))",
    )
    probe_side = assign_cells(
        probe_targets, "pmod(xxhash64(doc_id), sittings)", "xxhash64('visitor')"
    )
    return build_side.union(probe_side)
