"""Jaccard similarity join within large families whose members are variants of one template.

The symmetric difference of two sets equals that of their deviations from any third set. Each
variant is therefore delta-encoded as its few deviations from the family's template, and deviations
unique to one member are reduced to a count. That count is subtracted up front from the difference
allowed for a match, so the pigeonhole filter needs only a few units for the remainder.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns
from floorcast.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_offsets,
)
from floorcast.llm.signatures import SignatureScheme
from floorcast.llm.tasks import Columns, map_groups
from floorcast.operators.execution import materialize
from floorcast.operators.frames import with_expressions

# A variant's cost within its group. The minimum bounds the row count as well as the deviation count.
_ROW_COST_EXPR = "greatest(size(deviations), 20)"
# Empty segments are not indexed, so a task can hold this many blocks' worth of deviations.
_BLOCKS_PER_GROUP = 3
# Each unit beyond the minimum requires a candidate to match on one more segment.
_EXTRA_UNITS = 8
_VARIANT_COLUMNS = ("doc_id", "family", "component_id", "n_shingles")


class DeviationIndex:
    """Inverted index over the non-empty segments of deviation sets.

    Two sets within distance `reach` differ in at most that many of any chosen segments. Each set
    probes the segments whose posting lists contain the fewest later sets.
    """

    def __init__(
        self, deviations: np.ndarray, offsets: np.ndarray, reach: np.ndarray
    ) -> None:
        row_indices = offsets_to_row_indices(offsets)
        segment_ids = deviations % (2 * reach.max(initial=0) + _EXTRA_UNITS)
        order = np.lexsort((segment_ids, row_indices))
        segment_offsets = find_run_offsets(row_indices, segment_ids[order])
        keys = row_sums(deviations[order], segment_offsets)
        row_indices = row_indices[segment_offsets[:-1]]

        key_order = np.argsort(keys, kind="stable")
        posting_offsets = find_run_offsets(keys[key_order])
        self._reach = reach
        self._holders = row_indices[key_order]
        self._later = (
            posting_offsets[1:].repeat(np.diff(posting_offsets))
            - np.arange(len(keys))
            - 1
        )
        self._cheapest = np.lexsort((self._later, self._holders))
        self._offsets = lengths_to_offsets(
            np.bincount(row_indices, minlength=len(reach))
        )

    def candidates(self, number: int) -> np.ndarray:
        """Return candidate sets after index `number`, including all those within its `reach`."""
        postings = self._cheapest[self._offsets[number] : self._offsets[number + 1]]
        reach = self._reach[number]
        if len(postings) <= reach:
            return np.arange(number + 1, len(self._reach))
        probes = postings[: reach + 1 + _EXTRA_UNITS]
        match_counts = np.bincount(
            self._holders[concat_ranges(probes + 1, self._later[probes])]
        )
        return np.flatnonzero(match_counts >= len(probes) - reach)


def join_cell(scheme: SignatureScheme, cell: pa.Table) -> Columns:
    """Return the component merges from similar variants in a cell, skipping pairs with equal `met`.

    A pair's allowed difference is the sum of its slacks, so the variant with more slack probes.
    """
    slack = scheme.slack(cell["n_shingles"].to_numpy(), cell["n_private"].to_numpy())
    order = np.argsort(-slack)
    cell, slack = cell.take(order), slack[order]
    (deviations, offsets), exclusion_keys = (
        from_lists(cell["deviations"]),
        cell["met"].to_numpy(),
    )
    reach = 2 * slack // scheme.slack_per_shingle
    lengths = np.diff(offsets)
    index = DeviationIndex(deviations, offsets, reach)
    tokens = np.unique(deviations, return_inverse=True)[1]
    last_seen_row = np.full(len(tokens), -1)
    initial_roots = cell["component_id"].to_numpy()
    roots = initial_roots.copy()
    for row in np.flatnonzero(reach >= 0).tolist():
        candidates = index.candidates(row)
        candidates = candidates[
            (roots[candidates] != roots[row])
            & (exclusion_keys[candidates] != exclusion_keys[row])
        ]
        if not len(candidates):
            continue
        last_seen_row[tokens[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                tokens[concat_ranges(offsets[candidates], lengths[candidates])]
            ]
            == row
        )
        distances = (
            lengths[row]
            + lengths[candidates]
            - 2 * row_sums(is_shared, lengths_to_offsets(lengths[candidates]))
        )
        matches = candidates[
            distances * scheme.slack_per_shingle <= slack[row] + slack[candidates]
        ]
        if len(matches):
            linked_roots = roots[np.append(matches, row)]
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    merges = np.unique(
        np.stack([initial_roots, roots])[:, initial_roots != roots], axis=1
    )
    return {"before": merges[0], "after": merges[1]}


def find_unresolved_families(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the families that exceed one block even without their largest (`main`) component.

    Below that size, each member needs only a bounded number of comparisons, so no template is used.
    """
    component_aggs = alias_agg_columns(members="count(*)", load="sum(size(shingles))")
    family_aggs = alias_agg_columns(
        members="sum(members)",
        main="max(struct(load, component_id)).component_id",
        unsettled=f"sum(load) - max(load) > {block_shingles}",
    )
    components_df = members.groupBy("family", "component_id").agg(*component_aggs)
    return (
        components_df.groupBy("family")
        .agg(*family_aggs)
        .filter("unsettled")
        .drop("unsettled")
    )


def encode_as_variants(sets_df: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Encode the sets near their family's template as `deviations` and an `n_private` count.

    The template contains the shingles found in a majority of `members`, so it is under twice their
    mean size. Sets more than twice the match distance from it are dropped, as they have enough rare
    segments not to need a template.
    """
    exploded_df = sets_df.selectExpr(
        "family", "members", "doc_id", "explode(shingles) AS shingle"
    )
    frequency_aggs = alias_agg_columns(holders="count(*)", doc_id="min(doc_id)")
    frequencies_df = exploded_df.groupBy("family", "members", "shingle").agg(
        *frequency_aggs
    )
    unique_or_majority_df = frequencies_df.filter(
        "holders = 1 OR 2 * holders > members"
    ).selectExpr("family", "if(holders = 1, doc_id, NULL) AS doc_id", "shingle")
    list_aggs = alias_agg_columns(shingles="collect_list(shingle)")
    shingle_lists_df = materialize(
        unique_or_majority_df.groupBy("family", "doc_id").agg(*list_aggs)
    )
    templates_df = shingle_lists_df.filter("doc_id IS NULL").selectExpr(
        "family", "shingles AS template"
    )
    private_df = shingle_lists_df.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "shingles AS private"
    )

    deviations_expr = (
        "concat(array_except(shingles, template), array_except(template, shingles))"
    )
    numerator, denominator = scheme.threshold.as_integer_ratio()
    is_near_template = f"{denominator + numerator}L * size(deviations) <= {4 * (denominator - numerator)} * n_shingles"
    # Replicate the template per block so that the join never sends a whole family to one task.
    block_templates_df = (
        sets_df.select("family", "block").distinct().join(templates_df, "family")
    )
    return (
        sets_df.join(block_templates_df, ["family", "block"])
        .selectExpr(
            *_VARIANT_COLUMNS,
            "component_id = main AS in_main",
            f"{deviations_expr} AS deviations",
        )
        .filter(is_near_template)
        .join(private_df, "doc_id", "left")
        .selectExpr(
            *_VARIANT_COLUMNS,
            "in_main",
            "array_except(deviations, coalesce(private, array())) AS deviations",
            "bigint(coalesce(array_size(private), 0)) AS n_private",
        )
    )


def seat_variants(variants: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each family into bounded groups, and pair the groups in (`low`, `high`) cells.

    The main component gets its own groups, which do not need to be compared with each other.
    """

    def group_count_expr(condition: str) -> str:
        return f"ceil(sum(if({condition}, {_ROW_COST_EXPR}, 0)) / {_BLOCKS_PER_GROUP * block_shingles})"

    aggs = alias_agg_columns(
        loose=group_count_expr("NOT in_main"), firm=group_count_expr("in_main")
    )
    group_counts_df = (
        variants.groupBy("family").agg(*aggs).filter("loose > 0").hint("rebalance")
    )
    group_expr = "if(in_main, loose + pmod(xxhash64(doc_id), firm), pmod(xxhash64(doc_id), loose))"
    assigned_df = with_expressions(
        variants.join(group_counts_df, "family"), party=group_expr
    )
    other_groups_expr = "explode(sequence(0, if(in_main, loose, loose + firm) - 1))"
    return with_expressions(assigned_df, other=other_groups_expr).selectExpr(
        *_VARIANT_COLUMNS,
        "deviations",
        "n_private",
        "least(party, other) AS low",
        "greatest(party, other) AS high",
        "if(party = other, doc_id, party) AS met",
    )


def link_variants(
    variants: DataFrame, scheme: SignatureScheme, block_shingles: int
) -> DataFrame:
    """Return component edges with the same connectivity as all similar pairs within each family."""
    cells_df = seat_variants(variants, block_shingles)
    cell_key = ["family", "low", "high"]
    return map_groups(
        cells_df, cell_key, partial(join_cell, scheme), "before long, after long"
    )
