"""Euclidean nearest neighbour search using multi-index hashing of learned binary codes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from floorcast.functions.sql import alias_agg_columns, literal
from floorcast.llm.arrays import from_lists, find_run_offsets, to_binaries, to_lists
from floorcast.llm.hamming import IndexCell, Quantiser, SubstringLayout
from floorcast.llm.tasks import Columns, expose_package, map_batches, slice_by_size
from floorcast.llm.words import texts_to_bytes
from floorcast.operators.execution import materialize
from floorcast.operators.frames import union_all, with_expressions
from floorcast.operators.keyed import broadcast_if_small

_CELL_KEY = ["width", "table_no", "prefix"]
_CELL_SCHEMA = "width int, table_no int, prefix long"
_QUERY_KEY = ["query_id", "width"]
_HITS_SCHEMA = "query_id long, width int, vec_id long, distance int, final boolean"
_VALUES_PER_SLICE = 1 << 20
_MAX_BROADCAST_VALUES = 1 << 23


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid.selectExpr(
        "bigint(vec_id) AS vec_id", "size(embedding) AS width", "embedding"
    )


def _to_matrix(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        from_lists(vectors["embedding"])[0]
        .astype(np.float64)
        .reshape(vectors.num_rows, -1)
    )


def _split_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for dim in pc.unique(batch["width"]).to_pylist():
            yield dim, batch.filter(pc.equal(batch["width"], dim))


def _codes(column: pa.Array | pa.ChunkedArray, bits: int) -> np.ndarray:
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return texts_to_bytes(combined)[0].copy().view(np.uint64).reshape(-1, bits // 64)


def _encode_vectors(
    vectors: DataFrame, quantisers: Mapping[int, Quantiser], bits: int
) -> DataFrame:
    """Compute each vector's binary `code` and `content` hash.

    Vectors whose dimension did not occur in the training sample use random projections.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = (
            slice_by_size(batch, batch["width"], _VALUES_PER_SLICE) for batch in batches
        )
        for dim, group in _split_by_dimension(chain.from_iterable(slices)):
            codes = (quantisers.get(dim) or Quantiser.unlearned(dim, bits)).encode(
                _to_matrix(group)
            )
            code_column = to_binaries(
                codes.ravel(), np.arange(len(group) + 1) * codes.shape[1]
            )
            yield {name: group[name] for name in ("vec_id", "width", "content")} | {
                "code": code_column
            }

    hashed = with_expressions(vectors, content="xxhash64(embedding)")
    return map_batches(
        hashed, encode, "vec_id long, width int, content long, code binary"
    )


def _postings(
    layout: SubstringLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one posting list per cell and batch. Each code appears once per hash table."""
    for dim, group in _split_by_dimension(batches):
        ids = group["vec_id"].to_numpy()
        codes = _codes(group["code"], layout.bits)
        for table in range(layout.tables):
            prefixes = layout.prefixes(codes, table)
            order = np.argsort(prefixes, kind="stable")
            run_offsets = find_run_offsets(prefixes[order])
            yield {
                "width": np.full(len(run_offsets) - 1, dim),
                "table_no": np.full(len(run_offsets) - 1, table),
                "prefix": prefixes[order[run_offsets[:-1]]],
                "vec_ids": to_lists(ids[order], run_offsets),
                "codes": to_binaries(
                    codes[order].ravel(), run_offsets * codes.shape[1]
                ),
            }


def _probes(
    layout: SubstringLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one row per query and cell to probe, covering search steps up to `reach`."""
    for batch in batches:
        codes = _codes(batch["code"], layout.bits)
        reach = batch["reach"].to_numpy()
        for table in range(layout.tables):
            for query_indices, prefixes in layout.cells_within(codes, table, reach):
                columns = dict(
                    zip(batch.schema.names, batch.take(query_indices).columns)
                )
                yield columns | {
                    "table_no": np.full(len(query_indices), table),
                    "prefix": prefixes,
                }


def _search_cell(
    layout: SubstringLayout, scouted: int, asked: pa.Table, held: pa.Table
) -> pa.Table:
    """Search one cell's postings (`held`) for matches to the queries (`asked`).

    Returns all codes within the radius for a query whose `reach` equals its `radius`, and only the
    `scouted` nearest codes for any other query.
    """
    if not asked.num_rows or not held.num_rows:
        return pa.table({})
    table, prefix = (held[name][0].as_py() for name in ("table_no", "prefix"))
    cell = IndexCell(layout, table, prefix, _codes(held["codes"], layout.bits))
    reach = asked["reach"].to_numpy()
    radius = asked["radius"].to_numpy()
    max_hits = np.where(reach == radius, len(cell), scouted)
    query_indices, code_indices, distances = cell.probe(
        _codes(asked["code"], layout.bits), reach, radius, max_hits
    )
    hits = {
        "vec_id": from_lists(held["vec_ids"])[0][code_indices],
        "distance": distances.astype(np.int32),
        "final": (reach == radius)[query_indices],
    }
    return pa.table(
        {name: asked[name].take(query_indices) for name in _QUERY_KEY} | hits
    )


class _MultiIndex:
    """Hash tables of code substrings, partitioned by prefix into cells of bounded size."""

    def __init__(self, codes: DataFrame, bits: int, cell_bits: int) -> None:
        codes = materialize(codes)
        self.layout = SubstringLayout.suiting(codes.count(), bits, cell_bits)
        schema = f"{_CELL_SCHEMA}, vec_ids array<long>, codes binary"
        postings = map_batches(codes, partial(_postings, self.layout), schema)
        salt_aggs = alias_agg_columns(
            salts=f"ceil(sum(size(vec_ids)) / {2 << cell_bits})"
        )
        self._cells = broadcast_if_small(
            materialize(postings.groupBy(*_CELL_KEY).agg(*salt_aggs))
        )
        salted = postings.join(self._cells, _CELL_KEY)
        self._postings = with_expressions(
            salted, salt="pmod(xxhash64(vec_ids[0]), salts)"
        )

    def search(self, queries: DataFrame, scouted: int) -> DataFrame:
        """Search the cells each query probes, replicating it across all salts of a skewed cell."""
        schema = f"{_CELL_SCHEMA}, query_id long, code binary, reach int, radius int"
        probes = map_batches(queries, partial(_probes, self.layout), schema)
        all_salts = "explode(sequence(0L, salts - 1))"
        salted_probes = with_expressions(
            probes.join(self._cells, _CELL_KEY), salt=all_salts
        )
        # Codes are small but expensive to search, so AQE must not coalesce these partitions.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        probe_groups, posting_groups = (
            df.toDF(*df.columns)
            .repartition(num_partitions, *_CELL_KEY, "salt")
            .groupBy(*_CELL_KEY, "salt")
            for df in (salted_probes, self._postings)
        )
        search_fn = partial(_search_cell, self.layout, scouted)
        return probe_groups.cogroup(posting_groups).applyInArrow(
            lambda left, right: search_fn(left, right), _HITS_SCHEMA
        )


def _find_candidates(
    index: _MultiIndex, asked: DataFrame, min_candidates: int, margin: float
) -> DataFrame:
    """Find each query's candidates within a radius just beyond its `min_candidates` nearest codes.

    Each pass doubles the search distance and tightens the upper bound on a query's radius. A query
    finishes in the first pass whose search distance reaches that bound.
    """
    bits = index.layout.bits
    noise_stddev = f"sqrt((distance + 1) * (1 - distance / {bits}))"
    bound_expr = (
        f"int(ceil(distance + {literal(float(margin))} * {noise_stddev})) AS bound"
    )
    rank = "row_number() OVER (PARTITION BY query_id, width ORDER BY distance)"
    pending = with_expressions(asked, radius=str(bits))
    candidates = []
    for pass_no in count(1):
        max_reach = (index.layout.tables << pass_no) - 1
        pass_queries = with_expressions(pending, reach=f"least(radius, {max_reach})")
        hits = materialize(index.search(pass_queries, min_candidates))
        candidates.append(hits.filter("final").select(*_QUERY_KEY, "vec_id"))
        ranked = with_expressions(hits.filter("NOT final"), place=rank)
        bounds = ranked.filter(f"place = {min_candidates}").selectExpr(
            *_QUERY_KEY, bound_expr
        )
        unfinished = pending.filter(f"radius > {max_reach}").join(
            bounds, _QUERY_KEY, "left"
        )
        tightened = unfinished.selectExpr(
            *_QUERY_KEY, "code", "least(radius, bound) AS radius"
        )
        pending = materialize(tightened)
        if pending.isEmpty():
            return union_all(candidates)


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    pairs = scored.groupBy("query_id", "vec_id").agg(
        *alias_agg_columns(score="min(score)")
    )
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    return pairs.selectExpr("query_id", rank, "vec_id", "score").filter(f"rank <= {k}")


def find_approximate_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    bits: int = 256,
    margin: float = 2.0,
    sample_rows: int = 4096,
    cell_bits: int = 16,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Both inputs need `vec_id` and `embedding` columns. Returns `query_id`, `rank`, `vec_id` and the
    distance as `score`. The quantisers are trained on at most `sample_rows` vectors, sampled by
    hash, but every vector is indexed. Only codes are shuffled to the index. Each task holds about
    2^`cell_bits` of them, and a query is sent only to the cells it probes.

    A query's search radius is the Hamming distance to its `k`-th nearest code, plus `margin`
    standard deviations of the noise in that distance. All candidates within it are re-ranked by
    exact distance. The radius, and therefore the cost, is small for clustered vectors but not for
    uniformly distributed ones.

    A query is compared only with vectors of the same dimension, excluding its own id. Ties are
    broken by the smaller id, so only the first `k` + 1 of a set of identical vectors can be
    returned, and only those are indexed. Duplicate rows count once. Rows are dropped if the id or
    vector is null, or if the vector is zero or has a null or non-finite component. Other columns
    are ignored, and empty input produces empty output.
    """
    queries = _filter_valid_vectors(queries)
    corpus = _filter_valid_vectors(corpus)
    sample = corpus.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    quantisers = {
        dim: Quantiser.fit(np.unique(_to_matrix(group), axis=0), bits)
        for dim, group in _split_by_dimension(sample.combine_chunks().to_batches())
    }
    duplicate_rank = "dense_rank() OVER (PARTITION BY content, code ORDER BY vec_id)"
    codes = with_expressions(
        _encode_vectors(corpus, quantisers, bits), place=duplicate_rank
    )
    index = _MultiIndex(codes.filter(f"place <= {k + 1}").distinct(), bits, cell_bits)

    query_codes = _encode_vectors(queries, quantisers, bits).selectExpr(
        "vec_id AS query_id", "width", "code"
    )
    query_codes = materialize(query_codes.distinct())
    pairs = _find_candidates(index, query_codes, k + 1, margin)
    [max_dim] = query_codes.selectExpr("coalesce(max(width), 1)").first()
    query_vectors = broadcast_if_small(
        queries.toDF(*_QUERY_KEY, "origin"), _MAX_BROADCAST_VALUES // max_dim
    )
    joined = (
        pairs.filter("query_id != vec_id")
        .join(corpus, ["vec_id", "width"])
        .join(query_vectors, _QUERY_KEY)
    )
    differences = "zip_with(embedding, origin, (x, y) -> double(x) - y)"
    distance = (
        f"sqrt(aggregate({differences}, 0D, (sum, offset) -> sum + offset * offset))"
    )
    return _select_top_k(with_expressions(joined, score=distance), k)


def find_exact_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Find the exact `k` nearest neighbours of each query by brute force.

    Use this on a sample of the queries to measure the recall of `find_approximate_neighbours`.
    Every block of about `block_rows` queries is compared with every shard of about `shard_rows`
    vectors.
    """
    expose_package(corpus.sparkSession)
    queries = _filter_valid_vectors(queries)
    corpus = _filter_valid_vectors(corpus)
    num_shards = corpus.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1

    def search_shard(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({})
        ids = held["vec_id"].to_numpy()
        vectors = _to_matrix(held)
        results = []
        for query_id, query in zip(asked["vec_id"].to_pylist(), _to_matrix(asked)):
            scores = np.sqrt(np.square(vectors - query).sum(axis=1))
            order = np.lexsort((ids, scores))
            order = order[ids[order] != query_id]
            top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
            query_column = {"query_id": np.full(len(top_k), query_id)}
            results.append(
                pa.table(query_column | {"vec_id": ids[top_k], "score": scores[top_k]})
            )
        return pa.concat_tables(results).combine_chunks()

    def replicate_and_group(
        vectors: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        bucket_expr = {bucket_col: f"pmod(xxhash64(vec_id), {num_buckets})"}
        replica_expr = {replica_col: f"explode(sequence(0L, {num_replicas - 1}))"}
        return with_expressions(vectors, **bucket_expr, **replica_expr).groupBy(
            "width", "shard", "block"
        )

    query_groups = replicate_and_group(
        queries, "block", num_blocks, "shard", num_shards
    )
    corpus_groups = replicate_and_group(
        corpus, "shard", num_shards, "block", num_blocks
    )
    schema = "query_id long, vec_id long, score double"
    return _select_top_k(
        query_groups.cogroup(corpus_groups).applyInArrow(search_shard, schema), k
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were found, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.join(approximate.selectExpr(*join_keys, "1 AS hit"), join_keys, "left")
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]
