import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from floorcast.llm.bin_evolution import UNPLACED, Island
from floorcast.llm.packing import (
    EvolutionConfig,
    split_into_pieces,
    pack,
    build_training_sequences,
)
from tests.llm.corpora import generate_prose, table, with_conflicting_columns
from tests.support import rows


def count_gapless_sequences(packed_pieces: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def reconstruct_documents(sequences: list, capacity: int) -> dict[tuple, list[int]]:
    """Reassemble the token IDs for each (doc_id, copy), asserting that sequences have no gaps."""
    pieces = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        end_offset = 0
        for piece in sequence.pieces:
            assert piece.offset == end_offset
            end_offset += piece.length
            pieces[piece.doc_id, piece["copy"]][piece.piece] = ids[
                piece.offset : end_offset
            ]
        assert end_offset == len(ids) == sequence.n_tokens <= capacity
    return {
        key: [n for i in range(len(doc_pieces)) for n in doc_pieces[i]]
        for key, doc_pieces in pieces.items()
    }


def compute_expected_copies(documents: list[tuple], tokenize) -> dict[tuple, list[int]]:
    copy_counts = Counter(documents).items()
    return {
        (doc_id, n): tokenize(text)
        for (doc_id, text), count in copy_counts
        for n in range(count)
    }


def compute_optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count by brute force; next-fit is optimal for some item order."""

    def count_next_fit_bins(order: tuple[int, ...]) -> int:
        bin_count = remaining = 0
        for length in order:
            if length > remaining:
                bin_count, remaining = bin_count + 1, capacity
            remaining -= length
        return bin_count

    return min(map(count_next_fit_bins, permutations(lengths)))


def generate_triplet_lengths(bin_count: int) -> list[int]:
    """Generate triplets that exactly fill `bin_count` bins of 1,000, a hard case for best-fit."""
    rng = random.Random(1)
    first_lengths = [rng.randint(380, 490) for _ in range(bin_count)]
    second_lengths = [rng.randint(250, (1000 - first) // 2) for first in first_lengths]
    return [
        *first_lengths,
        *second_lengths,
        *(1000 - a - b for a, b in zip(first_lengths, second_lengths)),
    ]


def test_evolution_beats_best_fit_decreasing(spark):
    lengths = generate_triplet_lengths(40)
    [greedy] = Island(np.array(lengths), 1000, np.random.default_rng(0)).founders(1)
    pieces_df = table(spark, enumerate(lengths), "doc_id long, length long")
    packed = pack(pieces_df, 1000, EvolutionConfig(offspring=300)).collect()
    assert sorted((row.doc_id, row.length) for row in packed) == list(
        enumerate(lengths)
    )
    assert 40 <= count_gapless_sequences(packed, 1000) < greedy.max() + 1


def test_crossover_inherits_only_whole_bins():
    island = Island(
        np.array(generate_triplet_lengths(30)), 1000, np.random.default_rng(1)
    )
    recipient, donor = island.founders(4)[2:]
    child = island.crossover(recipient, donor)

    def get_bins(packing):
        return {
            frozenset(np.flatnonzero(packing == n)) for n in set(packing) - {UNPLACED}
        }

    assert get_bins(child) <= get_bins(recipient) | get_bins(donor)
    assert get_bins(child) - get_bins(recipient) and UNPLACED in child
    assert island.loads(island.best_fit(child)).sum() == island.lengths.sum()


def test_sequences_preserve_document_token_ids(spark, vocabulary, ids_of):
    rng = random.Random(2)
    documents = [(n, generate_prose(rng, rng.randint(1, 4))) for n in range(200)]
    documents += [
        (200, None),
        (201, ""),
        (202, "a " * 63),
        (203, "a " * 64),
        (None, "no id"),
    ]
    documents += [(204, generate_prose(rng, 600)), *[documents[0]] * 100]
    df = with_conflicting_columns(table(spark, documents), "length", "ids")
    sequences = build_training_sequences(
        df, vocabulary, 64, EvolutionConfig(shard_pieces=300)
    ).collect()
    assert reconstruct_documents(sequences, 64) == compute_expected_copies(
        documents, ids_of
    )
    assert len(sequences) <= 1.03 * sum(row.n_tokens for row in sequences) / 64


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    rng = random.Random(3)
    lengths = [(doc_id, rng.randint(1, 40)) for doc_id in range(900)]
    pieces_df = table(spark, lengths, "doc_id long, length long")
    pieces_df = with_conflicting_columns(pieces_df, "offset", "item", "shard")
    first_df, second_df = (
        pack(pieces_df.repartition(n), 64, EvolutionConfig(shard_pieces=300))
        for n in (2, 5)
    )
    assert rows(first_df) == rows(second_df)
    assert rows(first_df.select("item", "shard").distinct()) == [("mine", "mine")]


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    pieces_df = table(spark, [(8,)] * 800, "length long")
    packed = pack(pieces_df, 64, EvolutionConfig(shard_pieces=200)).collect()
    shard_counts = Counter(row.sequence_id % 4 for row in packed)
    assert (
        max(shard_counts.values()) < 260 and count_gapless_sequences(packed, 64) <= 104
    )


def test_single_island_is_optimal_in_90_percent_of_runs_and_always_within_one_bin():
    rng = np.random.default_rng(1)
    gap_counts = Counter()
    for _ in range(40):
        island = Island(rng.integers(20, 50, 8), 100, rng)
        best, *_ = island.evolve(island.founders(4), 4, 200)
        gap_counts[
            best.max() + 1 - compute_optimal_bin_count(island.lengths.tolist(), 100)
        ] += 1
    assert set(gap_counts) <= {0, 1} and gap_counts[0] >= 0.9 * gap_counts.total()


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert rows(pack(split_into_pieces(table(spark, []), vocabulary, 64), 64)) == []


@pytest.mark.parametrize("length", [None, 0, 65])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(table(spark, [(5,), (length,)], "length long"), 64)
