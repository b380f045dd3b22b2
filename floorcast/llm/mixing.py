"""Mix the sources of a corpus to target weights using balanced sampling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns, array_of, literal
from floorcast.llm import cube
from floorcast.llm.documents import deduplicate_by_id
from floorcast.llm.tasks import Columns, map_groups
from floorcast.llm.words import word_count
from floorcast.operators.execution import materialize
from floorcast.operators.frames import union_all, with_expressions
from floorcast.operators.keyed import join_lookup
from floorcast.operators.ordering import add_row_numbers

WeightFunction = Callable[[DataFrame], DataFrame]
"""A function that adds a `weight` column to a DataFrame with one row per `source`."""

# Each block leaves about 1 / _POOLING_FACTOR of its documents undecided for the next round.
_POOLING_FACTOR = 32
_SAMPLING_UNIT_SCHEMA = (
    "doc_id long, source string, stratum long, size long, source_size long, target double,"
    " whole long, chance double, blocks long"
)


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name. The key None matches a null source."""
    cases = [
        f"if(source <=> {literal(name)}, {literal(float(weight))}, NULL)"
        for name, weight in weights.items()
    ]
    weight = f"coalesce({', '.join([*cases, literal(float(default))])})"
    return lambda sources: with_expressions(sources, weight=weight)


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that cycles weights over the sources in code point order, nulls last."""
    weight = f"{array_of(literal(float(w)) for w in cycle)}[pos % {len(cycle)}]"

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = with_expressions(sources, unnamed="source IS NULL")
        numbered = add_row_numbers(flagged, ["unnamed", "source"]).frame
        return with_expressions(numbered, weight=weight).drop("unnamed", "pos")

    return assign_weights


def add_source_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add a `target` column proportional to `weight`, capped at `max_repeats` times `source_size`.

    The excess of capped sources is redistributed among the others until no new source hits its cap.
    """
    cap = f"double({max_repeats} * source_size)"
    budget = f"{literal(float(budget_share))} * sum(source_size)"
    scale = 0.0
    while True:
        is_capped = f"weight > 0 AND weight * {literal(scale)} >= {cap}"
        remaining = f"{budget} - sum(if({is_capped}, {cap}, 0))"
        [next_scale] = sources.selectExpr(
            f"try_divide({remaining}, sum(if({is_capped}, 0, weight)))"
        ).first()
        if next_scale is None or next_scale <= scale:
            target = f"least(weight * {literal(scale)}, {cap})"
            return with_expressions(sources, target=target)
        scale = next_scale


def _balance_block(leave: int, seed: Sequence[int], block: pa.Table) -> Columns:
    """Run the cube method's flight phase on one block.

    If it is the only remaining block of its source, finish the flight phase and run the landing
    phase as well.
    """
    block = block.sort_by([("size", "descending"), ("doc_id", "ascending")])
    block_key = [block[name][0].as_py() % (1 << 64) for name in ("stratum", "block")]
    rng = np.random.default_rng([*seed, *block_key])
    sizes = block["size"].to_numpy().astype(float)
    probs = cube.run_triple_flight_phase(block["chance"].to_numpy(), sizes, leave, rng)
    if block["blocks"][0].as_py() == 1:
        probs = cube.run_landing_phase(
            cube.run_largest_first_flight_phase(probs, sizes, rng), sizes
        )
    return {name: block[name].combine_chunks() for name in block.column_names} | {
        "chance": probs
    }


def plan_mix(
    documents: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_documents: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document so that every source meets its target word count.

    The total budget is `budget_share` of the corpus word count. A source with a sampling rate of
    1.3 contributes every document once, plus an extra copy with probability 0.3. The cube method
    samples the extra copies so that both their word count and their number match the expected
    values. It runs in blocks of about `block_documents` regardless of source size, and the few
    documents each block leaves undecided are pooled for the next round. At most two documents per
    source are rounded at the end, so a source misses its target by at most half the size of one
    document.

    Returns `doc_id`, `source`, `size`, `source_size`, `target` and `copies`. The result, including
    tie-breaking, depends on the rows and the seed but not on partitioning. A null text has size 0,
    long texts are only word-counted, and null is treated as a separate source. Ids are handled as
    in `deduplicate_by_id`. Other columns are ignored, and empty input produces empty output.
    """
    if block_documents < 4 * cube.NUM_CONSTRAINTS:
        raise ValueError("blocks this small would not shrink the problem")
    leave = max(block_documents // _POOLING_FACTOR, cube.NUM_CONSTRAINTS)
    doc_sizes = materialize(
        deduplicate_by_id(documents).selectExpr(
            "bigint(doc_id) AS doc_id",
            "source",
            "xxhash64(source IS NULL, source) AS stratum",
            f"{word_count('text')} AS size",
        )
    )
    source_aggs = alias_agg_columns(source_size="sum(size)", documents="count(*)")
    sources = materialize(
        weights(materialize(doc_sizes.groupBy("source", "stratum").agg(*source_aggs)))
    )
    rate = "coalesce(try_divide(target, source_size), 0)"
    rates = add_source_targets(sources, budget_share, max_repeats).selectExpr(
        "stratum",
        "source_size",
        "target",
        f"floor({rate}) AS whole",
        f"{rate} - floor({rate}) AS chance",
        f"ceil(documents / {block_documents}) AS blocks",
    )
    pool = join_lookup(doc_sizes, rates, ["stratum"])

    [max_blocks] = rates.selectExpr("coalesce(max(blocks), 1)").first()
    shrink_factor = block_documents // leave
    decided = []
    while True:
        round_no = len(decided)
        bucketed = with_expressions(
            pool, block=f"pmod(xxhash64(doc_id, {round_no}), blocks)"
        )
        balance_fn = partial(_balance_block, leave, (seed, round_no))
        balanced = map_groups(
            bucketed, ["stratum", "block"], balance_fn, _SAMPLING_UNIT_SCHEMA
        )
        if max_blocks == 1:
            break
        balanced = materialize(balanced)
        decided.append(balanced.filter("chance IN (0, 1)"))
        undecided = balanced.filter("chance NOT IN (0, 1)")
        pool = with_expressions(undecided, blocks=f"ceil(blocks / {shrink_factor})")
        max_blocks = -(-max_blocks // shrink_factor)
    return union_all([*decided, balanced]).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "whole + bigint(chance) AS copies",
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document according to the plan's `copies`, preserving all of its columns."""
    rows = deduplicate_by_id(documents).selectExpr("doc_id", "struct(*) AS document")
    selected = rows.join(plan.filter("copies > 0").select("doc_id", "copies"), "doc_id")
    return selected.selectExpr("inline(array_repeat(document, int(copies)))")
