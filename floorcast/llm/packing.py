"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns, struct_of
from floorcast.llm.arrays import lengths_to_offsets, offsets_to_row_indices, to_binaries
from floorcast.llm.bin_evolution import Island
from floorcast.llm.documents import add_copy_number
from floorcast.llm.tasks import Columns, map_batches, map_groups, slice_by_text_bytes
from floorcast.llm.tokens import Vocabulary
from floorcast.operators.execution import materialize
from floorcast.operators.frames import with_expressions
from floorcast.operators.keyed import broadcast_if_small

_ISLAND_SCHEMA = (
    "shard long, island int, origin int, lengths array<int>, packings array<array<int>>"
)
_PIECE_KEY = ("doc_id", "piece", "copy", "length")
_MAX_IDENTICAL_PIECES = 64


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings, applied to every shard of about `shard_pieces` pieces.

    Each of a shard's `islands` keeps `population` packings and generates `offspring` per epoch.
    """

    shard_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    offspring: int = 30
    seed: int = 0


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenise the texts and split any over `capacity` tokens into full pieces and a remainder.

    Returns `doc_id`, `piece`, `start`, `length`, `ids` (little-endian unsigned 32-bit integers) and
    `copy`, which distinguishes duplicate rows. A null or empty text produces only the end token.
    Every row is treated as a separate document, even if its id is null. A task loads each text in
    full and needs tens of times its size in memory. Other columns are ignored.
    """

    def tokenise_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(batches):
            ids, offsets = vocabulary.encode(batch["text"])
            first_piece = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            row_indices = offsets_to_row_indices(first_piece)
            piece_indices = np.arange(len(row_indices)) - first_piece[row_indices]
            boundaries = np.append(
                offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": np.diff(boundaries),
                "ids": to_binaries(ids, boundaries),
                "copy": batch["copy"].take(row_indices),
            }

    schema = "doc_id long, piece int, start long, length long, ids binary, copy long"
    return map_batches(add_copy_number(documents), tokenise_and_split, schema)


def _get_first_list(group: pa.Table, column: str) -> np.ndarray:
    return group[column][0].values.to_numpy()


def _extract_packings(group: pa.Table) -> list[np.ndarray]:
    rows = group.sort_by("origin")["packings"]
    return [packing.values.to_numpy() for row in rows for packing in row.values]


def _run_epoch(
    capacity: int, search: EvolutionConfig, epoch: int, group: pa.Table
) -> Columns:
    """Evolve one island for an epoch, and migrate a copy of its best packing to the next island."""
    shard = group["shard"][0].as_py()
    island_id = group["island"][0].as_py()
    rng = np.random.default_rng([search.seed, shard, island_id, epoch])
    island = Island(_get_first_list(group, "lengths"), capacity, rng)
    parents = _extract_packings(group) or island.founders(search.population)
    population = island.evolve(parents, search.population, search.offspring)
    return {
        "shard": [shard] * 2,
        "island": [island_id, (island_id + 1) % search.islands],
        "origin": [island_id] * 2,
        "lengths": [island.lengths] * 2,
        "packings": [population, population[:1]],
    }


def _compute_shard_layout(capacity: int, group: pa.Table) -> Columns:
    """Compute the bin and offset of each item in a shard from the best packing across its islands."""
    island = Island(
        _get_first_list(group, "lengths"), capacity, np.random.default_rng(0)
    )
    best = min(_extract_packings(group), key=island.cost)
    order = np.argsort(best, kind="stable")
    offsets = (
        lengths_to_offsets(island.lengths[order])[:-1]
        - lengths_to_offsets(island.loads(best))[best[order]]
    )
    shard = group["shard"][0].as_py()
    return {"shard": [shard], "bins": [best], "offsets": [offsets[np.argsort(order)]]}


def _assign_shards(
    pieces: DataFrame, capacity: int, shard_pieces: int
) -> tuple[DataFrame, int]:
    """Return each `piece` with its key hash (`item`) and `shard`, along with the number of shards."""
    key_columns = ", ".join(name for name in _PIECE_KEY if name in pieces.columns)
    keyed = materialize(
        pieces.drop("sequence_id", "offset").selectExpr(
            f"xxhash64({key_columns}) AS item",
            "monotonically_increasing_id() AS row_no",
            "struct(*) AS piece",
        )
    )
    in_range = f"piece.length BETWEEN 1 AND {capacity}"
    count_aggs = alias_agg_columns(rows="count(*)", fitting=f"count_if({in_range})")
    counts = materialize(keyed.groupBy("item").agg(*count_aggs))
    total, num_valid = counts.selectExpr(
        "nvl(sum(rows), 0)", "nvl(sum(fitting), 0)"
    ).first()
    if num_valid < total:
        raise ValueError(
            f"{total - num_valid} pieces have no length from 1 to {capacity}"
        )
    num_shards = max(1, -(-total // shard_pieces))
    skewed_keys = broadcast_if_small(counts.filter(f"rows > {_MAX_IDENTICAL_PIECES}"))
    salted_key = "if(rows IS NULL, item, xxhash64(item, row_no)) AS item"
    items = keyed.join(skewed_keys, "item", "left").selectExpr(salted_key, "piece")
    return with_expressions(items, shard=f"pmod(item, {num_shards})"), num_shards


def _assign_bins(
    pieces: DataFrame, capacity: int, search: EvolutionConfig
) -> DataFrame:
    """Assign each `piece` a `sequence_id` and an `offset`.

    The search uses only the lengths, so the pieces themselves are shuffled once.
    """
    items, num_shards = _assign_shards(pieces, capacity, search.shard_pieces)
    lengths_expr = (
        "sort_array(collect_list(struct(item, int(piece.length) AS length))).length"
    )
    islands = (
        items.groupBy("shard")
        .agg(*alias_agg_columns(lengths=lengths_expr))
        .selectExpr(
            "shard",
            f"explode(sequence(0, {search.islands - 1})) AS island",
            "0 AS origin",
            "lengths",
            "cast(array() AS array<array<int>>) AS packings",
        )
        .repartition("shard", "island")
    )
    for epoch in range(search.epochs):
        epoch_fn = partial(_run_epoch, capacity, search, epoch)
        islands = map_groups(islands, ["shard", "island"], epoch_fn, _ISLAND_SCHEMA)
    layouts = map_groups(
        islands.filter("size(packings) = 1"),
        ["shard"],
        partial(_compute_shard_layout, capacity),
        "shard long, bins array<long>, offsets array<long>",
    )
    item_index = (
        "row_number() OVER (PARTITION BY shard ORDER BY item, piece.length) - 1"
    )
    return (
        with_expressions(items, number=item_index)
        .join(layouts, "shard")
        .selectExpr(
            "shard",
            "piece",
            f"bins[number] * {num_shards} + shard AS sequence_id",
            "offsets[number] AS offset",
        )
    )


def pack(
    pieces: DataFrame, capacity: int, search: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` to rows with a `length` from 1 to `capacity`.

    Pieces are hash-partitioned evenly into shards regardless of source or content, so the shards
    have similar distributions and each wastes less than one sequence on rounding. Every island of
    every shard is a Spark group that runs a grouping genetic algorithm. Between epochs, a shuffle
    migrates each island's best packing to the next island in the ring. No shard is packed worse
    than by best-fit decreasing.

    A hash of `doc_id`, `piece`, `copy` and `length` (whichever are present) assigns the shard and
    breaks ties between equal lengths. The layout is therefore independent of input partitioning,
    unless more than 64 rows share the same key, in which case they are salted by row position.

    Duplicate rows are placed separately. Other columns are preserved, except that an existing
    `sequence_id` or `offset` is replaced. Empty input produces empty output. A null or out-of-range
    length raises ValueError.
    """
    return _assign_bins(pieces, capacity, search).select(
        "piece.*", "sequence_id", "offset"
    )


def build_training_sequences(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    search: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Tokenise, split and pack documents into training sequences, shuffling the token ids once.

    Returns `sequence_id`, `n_tokens`, the concatenated `ids`, and the ordered `pieces`, each with
    its `offset`, `length`, `doc_id`, `copy` and `piece` number. Edge cases are handled as in
    `split_into_pieces` and `pack`.
    """
    packed = _assign_bins(
        split_into_pieces(documents, vocabulary, capacity), capacity, search
    )
    fields = ("offset", "length", "doc_id", "copy", "piece")
    sequence_aggs = alias_agg_columns(
        n_tokens="sum(length)",
        held=f"sort_array(collect_list({struct_of([*fields, 'ids'])}))",
    )
    return (
        packed.select("shard", "sequence_id", "offset", "piece.*")
        .groupBy("shard", "sequence_id")
        .agg(*sequence_aggs)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(held.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            f"transform(held, one -> {struct_of(f'one.{name}' for name in fields)}) AS pieces",
        )
    )
