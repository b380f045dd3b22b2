"""The first pass of the Jaccard join, which prunes most sets without generating candidate pairs.

If enough of a set's segments occur in no other set, it can allocate all its probe units at zero
cost. It then has no match and does not need to be probed or indexed. This is the only pass over
the segments of the whole corpus, so postings are packed into a few bytes each for the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns
from floorcast.llm.arrays import (
    combine_hashes,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
    to_lists,
)
from floorcast.llm.signatures import SignatureScheme
from floorcast.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    slice_by_size,
    map_groups_streaming,
    slice_by_text_bytes,
)

_SLICES_PER_FLUSH = 8
_MIN_HOT_KEY_SIZE = 8
_POSTINGS_PER_CHUNK = 2_000_000
# No set belongs to this band, so a representative posting does not affect its set's counts.
_REPRESENTATIVE_BAND = 0
_VOTE_KEY = ["doc_id", "band", "partner"]
_POSTINGS_SCHEMA = (
    "bucket long, key array<int>, doc_id array<long>, band array<tinyint>"
)
_VOTES_SCHEMA = (
    "bucket long, doc_id array<long>, band array<tinyint>, partner array<long>, shared array<int>,"
    " common array<float>"
)


def _pack_by_bucket(
    columns: dict[str, np.ndarray], hashes: np.ndarray, buckets: int
) -> Columns:
    """Bucket entries by the high bits of their hashes and pack each bucket into one row of arrays.

    Entries within a row are sorted by `doc_id`, so repeated ids compress well in the shuffle.
    """
    bucket_ids = (
        (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).astype(np.int64)
    order = np.lexsort((columns["doc_id"], bucket_ids))
    bucket_offsets = find_run_offsets(bucket_ids[order])
    list_columns = {
        name: to_lists(values[order], bucket_offsets)
        for name, values in columns.items()
    }
    return list_columns | {"bucket": bucket_ids[order[bucket_offsets[:-1]]]}


def _unpack_buckets(rows: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: from_lists(rows[name])[0]
        for name in rows.column_names
        if name != "bucket"
    }


def _aggregate_votes(votes: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    sums = (
        pa.table(votes)
        .group_by(_VOTE_KEY, False)
        .aggregate([("shared", "sum"), ("common", "sum")])
    )
    return dict(
        zip(
            [*_VOTE_KEY, "shared", "common"],
            (column.to_numpy() for column in sums.columns),
        )
    )


def _extract_segment_keys(
    scheme: SignatureScheme, part: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    segments = scheme.segments(*scheme.shingle_sets(part["text"]))
    entry_indices = offsets_to_row_indices(segments.offsets)[segments.filled]
    doc_ids = part["doc_id"].to_numpy()[segments.owner]
    return (
        segments.keys[segments.filled],
        doc_ids[entry_indices],
        segments.band.astype(np.int8)[entry_indices],
    )


def _postings(
    scheme: SignatureScheme, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the postings of all non-empty segments, as one row per bucket every few megabytes.

    Keys that are already hot locally are salted, and only one representative posting, with the
    lowest `doc_id`, goes to the key's original bucket. Keys are truncated to 32 bits within their
    bucket; at worst, a collision retains a set that could have been pruned.
    """
    for parts in batched(slice_by_text_bytes(batches), _SLICES_PER_FLUSH):
        keys, doc_ids, bands = map(
            np.concatenate,
            zip(*(_extract_segment_keys(scheme, part) for part in parts)),
        )
        order = np.argsort(keys, kind="stable")
        run_offsets = find_run_offsets(keys[order])
        hot_runs = np.flatnonzero(np.diff(run_offsets) > _MIN_HOT_KEY_SIZE)
        bands = np.append(
            bands[order], np.full(len(hot_runs), _REPRESENTATIVE_BAND, np.int8)
        )
        doc_ids = np.append(
            doc_ids[order],
            np.minimum.reduceat(doc_ids[order], run_offsets[:-1])[hot_runs],
        )
        keys = keys[np.append(order, order[run_offsets[hot_runs]])]
        hot_indices = concat_ranges(
            run_offsets[hot_runs], np.diff(run_offsets)[hot_runs]
        )
        keys[hot_indices] = combine_hashes(keys[hot_indices], doc_ids[:1])
        postings = {"key": keys.astype(np.int32), "doc_id": doc_ids, "band": bands}
        yield _pack_by_bucket(postings, keys, buckets)


def _chunk_by_postings(
    batches: Iterator[pa.RecordBatch], chunk_postings: int
) -> Iterator[pa.Table]:
    """Regroup the rows into tables of roughly `chunk_postings` postings each."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for part in slice_by_size(
            batch, pc.list_value_length(batch["key"]), chunk_postings
        ):
            buffer.append(part)
            n_buffered += len(part["key"].flatten())
            if n_buffered >= chunk_postings:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_shared_keys(
    buckets: int, chunk_postings: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Count each set's shared keys in this bucket, grouped by each key's lowest `doc_id` so far.

    A key that is never hot locally can still have any number of postings overall. Postings are
    therefore read in chunks, and only one per key is carried over to the next chunk. Once counted,
    that posting is marked as a representative.
    """
    carryover = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int8)
    for chunk in _chunk_by_postings(batches, chunk_postings):
        keys, doc_ids, bands = map(
            np.append, carryover, _unpack_buckets(chunk).values()
        )
        order = np.argsort(keys)
        run_offsets = find_run_offsets(keys[order])
        counts = np.diff(run_offsets)
        min_ids = np.minimum.reduceat(doc_ids[order], run_offsets[:-1])
        is_shared = counts > 1
        unique_indices = order[run_offsets[:-1]]
        carryover = (
            keys[unique_indices],
            min_ids,
            np.where(is_shared, _REPRESENTATIVE_BAND, bands[unique_indices]),
        )

        shared_indices = order[is_shared.repeat(counts)]
        counts = counts[is_shared]
        min_ids = min_ids[is_shared]
        vote_key = {
            "doc_id": doc_ids[shared_indices],
            "band": bands[shared_indices],
            "partner": min_ids.repeat(counts),
        }
        weights = np.repeat(1 - 1 / counts, counts) * (
            vote_key["band"] != _REPRESENTATIVE_BAND
        )
        votes = _aggregate_votes(
            vote_key
            | {"shared": np.ones(len(shared_indices), np.int32), "common": weights}
        )
        yield _pack_by_bucket(
            votes, combine_hashes(votes["doc_id"].view(np.uint64), 0), buckets
        )


def count_shared_segments(
    texts: DataFrame, scheme: SignatureScheme, buckets: int
) -> DataFrame:
    """Count the shared segments of each document that has any.

    `shared` maps each band to an upper bound on the count. `common` is a weighted count, in which
    a segment found in n documents has weight 1 - 1/n. `partner` is the earlier document in which
    the most shared segments first occur, or null if it accounts for too small a fraction of them.
    """
    postings = map_batches(texts, partial(_postings, scheme, buckets), _POSTINGS_SCHEMA)
    count_shared = partial(_count_shared_keys, buckets, _POSTINGS_PER_CHUNK)
    votes = map_groups_streaming(postings, ["bucket"], count_shared, _VOTES_SCHEMA)
    counts_schema = "doc_id long, band int, partner long, shared long, common double"
    sum_aggs = {"shared": "sum(shared)", "common": "sum(common)"}
    partner_aggs = {"partner": "max_by(partner, votes)", "votes": "max(votes)"}
    band_map_agg = {"shared": "map_from_entries(collect_list(struct(band, shared)))"}
    return (
        map_groups(
            votes,
            ["bucket"],
            lambda rows: _aggregate_votes(_unpack_buckets(rows)),
            counts_schema,
        )
        .selectExpr("*", "if(partner < doc_id, shared, 0) AS votes")
        .repartition("doc_id")
        .groupBy("doc_id", "band")
        .agg(*alias_agg_columns(**sum_aggs | partner_aggs))
        .groupBy("doc_id")
        .agg(
            *alias_agg_columns(
                **sum_aggs | partner_aggs | band_map_agg, most="max(shared)"
            )
        )
        .selectExpr(
            "doc_id",
            "shared",
            "common",
            "if(4 * votes >= most, partner, NULL) AS partner",
        )
    )
