"""Approximate cosine nearest neighbour search using multi-probe p-stable LSH (Lv et al., VLDB 2007).

For unit vectors, cosine similarity and Euclidean distance give the same ranking. Each hash table quantizes
several Gaussian projections into slots, which together identify a vector's bucket. A neighbour outside the
query's bucket is most likely just across the slot boundaries closest to the query, so those buckets are
also probed, in order of likelihood.

Each vector is assigned to one cell based on its bucket in the first table. Probes are joined to a
bucket-to-cell index, so vectors are not shuffled until a query's cells are known. Within each cell,
candidates are deduplicated across tables and scored once by exact cosine similarity.
"""

from __future__ import annotations

import bisect
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.characters import concat_ranges
from cyclewatch.llm.frames import store
from cyclewatch.llm.skew import skew_join
from cyclewatch.llm.tiles import LEFT, RIGHT, map_tiles, get_side_indices
from cyclewatch.llm.vectors import to_padded_matrix

_VECTORS_PER_PART = 8_192
_ROW_BATCH_SIZE = 512
_MAX_PROJECTIONS = 32
_BUCKET_WIDTH_FACTOR = 2.5
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _to_scaled_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to avoid overflow or underflow when squared."""
    matrix = to_padded_matrix(vectors, min_width).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _truncated_unit_vectors(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Normalize the vectors and return their first `dimension` components for hashing."""
    matrix = _to_scaled_matrix(vectors, dimension)
    return matrix[:, :dimension] / _norms(matrix)[:, None]


def _generate_perturbations(projections: int, count: int) -> np.ndarray:
    """Return the `count` perturbation sets with the lowest expected cost, starting with the empty set.

    Column j represents a query's j-th nearest slot boundary. The j-th nearest and j-th farthest
    boundaries belong to the same slot, so they are mutually exclusive.
    """
    num_boundaries = 2 * projections
    costs = (np.arange(1, num_boundaries + 1) / (num_boundaries + 1)) ** 2
    perturbations, heap = [()], [(costs[0], (0,))]
    while heap and len(perturbations) < count:
        cost, crossed = heapq.heappop(heap)
        if not any(num_boundaries - 1 - boundary in crossed for boundary in crossed):
            perturbations.append(crossed)
        if (next_boundary := crossed[-1] + 1) < num_boundaries:
            heapq.heappush(
                heap,
                (
                    cost - costs[crossed[-1]] + costs[next_boundary],
                    (*crossed[:-1], next_boundary),
                ),
            )
            heapq.heappush(
                heap, (cost + costs[next_boundary], (*crossed, next_boundary))
            )
    return np.array(
        [
            [boundary in crossed for boundary in range(num_boundaries)]
            for crossed in perturbations
        ],
        np.int64,
    )


class HashTables:
    """A set of `tables` LSH functions, each with `projections` projections quantized into slots of size `width`."""

    def __init__(
        self,
        dimension: int,
        tables: int,
        projections: int,
        width: float,
        probes: int,
        seed: int,
    ) -> None:
        axis_rng, shift_rng, factor_rng = np.random.default_rng(seed).spawn(3)
        self.dimension = dimension
        self.axes = axis_rng.standard_normal((projections, tables, dimension)).T / width
        self.shifts = shift_rng.random((projections, tables)).T
        self.marks = factor_rng.integers(-(2**63), 2**63, (tables, 1))
        self.factors = factor_rng.integers(-(2**63), 2**63, (projections, tables)).T
        self.probes = probes
        self.perturbations = _generate_perturbations(projections, 4 * probes).T

    def _places(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(unit_vectors, self.axes, 1) + self.shifts

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key for each vector and table. Keys are salted to keep the tables distinct."""
        slots = np.floor(self._places(unit_vectors)).astype(np.int64)
        return self.marks + (slots * self.factors).sum(axis=2, keepdims=True)

    def probed_buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the keys to probe per vector and table, ordered by squared distance to the crossed boundaries."""
        slot_offsets = self._places(unit_vectors) % 1
        distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=2)
        order = np.argsort(distances, axis=2, kind="stable")
        key_deltas = np.take_along_axis(
            np.concatenate([-self.factors, self.factors], axis=1)[None], order, axis=2
        )
        costs = np.take_along_axis(distances, order, axis=2) ** 2 @ self.perturbations
        top_probes = np.argsort(costs, axis=2, kind="stable")[:, :, : self.probes]
        return self.buckets(unit_vectors) + np.take_along_axis(
            key_deltas @ self.perturbations, top_probes, axis=2
        )

    def keys(self, vectors: pa.Array, side: int) -> np.ndarray:
        """Return one row of keys per vector: probed buckets for queries, assigned buckets for indexed vectors."""
        key_fn = self.probed_buckets if side == LEFT else self.buckets
        batches = (
            vectors[start : start + _ROW_BATCH_SIZE]
            for start in range(0, len(vectors), _ROW_BATCH_SIZE)
        )
        return np.concatenate(
            [
                key_fn(_truncated_unit_vectors(batch, self.dimension)).reshape(
                    len(batch), -1
                )
                for batch in batches
            ]
        )

    def candidates(self, queries: pa.Array, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct indices of the vectors in each query's probed buckets."""
        vector_keys = self.keys(vectors, RIGHT)
        probe_keys = self.keys(queries, LEFT)
        order = np.argsort(vector_keys, axis=None)
        keys = vector_keys.ravel()[order]
        vector_indices = order // vector_keys.shape[1]
        for starts, ends in zip(
            np.searchsorted(keys, probe_keys),
            np.searchsorted(keys, probe_keys, side="right"),
        ):
            is_candidate = np.zeros(len(vectors), bool)
            is_candidate[vector_indices[concat_ranges(starts, ends - starts)]] = True
            yield np.flatnonzero(is_candidate)


def _prepare_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return `id`, `vector` and `side` for valid rows, tagging queries as LEFT and indexed vectors as RIGHT.

    Duplicate vectors share buckets and tie for every query, and ties go to the smaller id. Only their
    `k` + 1 smallest ids are therefore needed, with one extra in case the query is among them. Spark applies
    this limit in each task before the shuffle, so heavy duplication cannot skew a task or a bucket.
    """
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )

    def select_valid(df: DataFrame, side: int) -> DataFrame:
        rows = df.select(
            F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
        )
        rows = rows.where(
            F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
        )
        return rows.withColumn("side", F.lit(side))

    rows = (
        select_valid(queries, LEFT)
        .union(select_valid(vectors, RIGHT))
        .groupBy("id", "side")
        .agg(F.max("vector").alias("vector"))
    )
    rows = rows.withColumn("asker", F.when(F.col("side") == LEFT, F.col("id")))
    duplicate_rank = F.row_number().over(
        Window.partitionBy("vector", "asker").orderBy("id")
    )
    return store(
        rows.withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
        .drop("asker", "copy"),
        "vectors",
    )


def _rank_candidates(
    entries: DataFrame, rows: DataFrame, k: int, lsh: HashTables | None = None
) -> DataFrame:
    """Return each query's top `k` neighbours within its cells, scoring only LSH candidates if `lsh` is given."""

    def search_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        ids = tile["id"].to_numpy()
        vectors = tile["vector"]
        matrix = _to_scaled_matrix(tile["vector"])
        norms = _norms(matrix)
        left = get_side_indices(tile, LEFT)
        right = get_side_indices(tile, RIGHT)
        use_lsh = lsh and len(left) and len(right)
        candidate_sets = (
            lsh.candidates(vectors.take(left), vectors.take(right))
            if use_lsh
            else [slice(None)] * len(left)
        )
        matches = [(ids[:0], ids[:0], norms[:0])]
        for query, candidates in zip(left, candidate_sets):
            indices = right[candidates]
            indices = indices[ids.take(indices) != ids[query]]
            # Matmul rounding depends on row position. Per-pair sums make equal vectors tie exactly in every tile.
            scores = np.einsum(
                "ij,j->i", matrix.take(indices, axis=0), matrix[query]
            ) / (norms[indices] * norms[query])
            top_k = (
                np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                if len(indices) > k
                else np.arange(len(indices))
            )
            top_k = top_k[np.lexsort([ids[indices[top_k]], -scores[top_k]])[:k]]
            matches.append(
                (np.full(len(top_k), ids[query]), ids[indices[top_k]], scores[top_k])
            )
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*matches)],
            ["query_id", "vec_id", "score"],
        )

    entries = entries.withColumns(
        {"sides": F.col("side"), "load": F.lit(1 / _VECTORS_PER_PART)}
    )
    matches = map_tiles(
        entries, rows, ["cell"], ["id", "side"], search_tile, _MATCHES_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _brute_force_search(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    rows = queries.unionByName(rows.where(F.col("side") == RIGHT))
    return _rank_candidates(rows.select("id", "side", F.lit(0).alias("cell")), rows, k)


def _assign_cells(rows: DataFrame, lsh: HashTables) -> DataFrame:
    """Assign each vector to one `cell`, and each query to every cell containing a bucket that it probes."""
    vectors, queries = (rows.where(F.col("side") == side) for side in (RIGHT, LEFT))
    num_cells = math.ceil(vectors.count() / _VECTORS_PER_PART)

    def with_keys(df: DataFrame, side: int) -> DataFrame:
        keys_udf = F.arrow_udf(
            lambda vectors: pa.array(list(lsh.keys(vectors, side))), "array<bigint>"
        )
        return df.select("id", "side", keys_udf("vector").alias("keys"))

    vector_cells = with_keys(vectors, RIGHT).withColumn(
        "cell", F.pmod(F.xxhash64(F.col("keys")[0]), F.lit(num_cells))
    )
    vector_cells = store(vector_cells, "homes")
    cell_buckets = vector_cells.select("cell", F.explode("keys").alias("bucket"))
    bucket_index = cell_buckets.groupBy("bucket").agg(
        F.collect_set("cell").alias("cells")
    )
    probes = with_keys(queries, LEFT).select(
        "id", "side", F.explode_outer("keys").alias("bucket")
    )
    hits_by_query = skew_join(
        store(probes, "probes"), bucket_index, ["bucket"], ["id"]
    ).groupBy("id", "side")
    query_cells = hits_by_query.agg(
        F.explode(F.array_distinct(F.flatten(F.collect_set("cells")))).alias("cell")
    )
    return store(query_cells.unionByName(vector_cells.drop("keys")), "entries")


def _tune_hash_tables(
    rows: DataFrame,
    k: int,
    recall: float,
    tables: int,
    probes: int,
    sample_size: int,
    seed: int,
) -> HashTables | None:
    """Return the most selective hash tables that still reach the target `recall` on a sample of queries."""
    sample = (
        rows.where(F.col("side") == LEFT)
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_size)
    )
    sample = store(sample, "sampled-queries")
    query_rows = sample.select(
        F.col("id").alias("query_id"), F.col("vector").alias("query")
    )
    ground_truth = store(
        _brute_force_search(sample, rows, k)
        .join(query_rows, "query_id")
        .selectExpr("vec_id AS id", "query"),
        "true-neighbours",
    )
    pairs = (
        rows.where(F.col("side") == RIGHT)
        .join(F.broadcast(ground_truth), "id")
        .toArrow()
    )
    if not len(pairs):
        return None
    dimension = int(np.median(pairs["vector"].combine_chunks().value_lengths()))
    queries, neighbours = (
        _truncated_unit_vectors(pairs[name], dimension) for name in ("query", "vector")
    )
    width = _BUCKET_WIDTH_FACTOR * max(
        float(np.quantile(_norms(queries - neighbours), recall)), 0.01
    )

    def build_tables(projections: int) -> HashTables:
        return HashTables(queries.shape[1], tables, projections, width, probes, seed)

    def is_below_target_recall(projections: int) -> bool:
        lsh = build_tables(projections)
        return (lsh.probed_buckets(queries) == lsh.buckets(neighbours)).any(
            axis=(1, 2)
        ).mean() < recall

    return build_tables(
        max(
            1,
            bisect.bisect_left(
                range(1, _MAX_PROJECTIONS + 1), True, key=is_below_target_recall
            ),
        )
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Compute the exact result that `nearest_neighbours` approximates, using a blockwise brute-force search."""
    rows = _prepare_vectors(vectors, queries, k)
    return _brute_force_search(rows.where(F.col("side") == LEFT), rows, k)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.94,
    tables: int = 16,
    probes: int = 32,
    sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score` (exact cosine similarity).

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Every vector is indexed, but
    duplicates keep only the `k` + 1 ids that could be returned. The slot width and number of projections
    are tuned to reach `recall` on at most `sample_size` queries. Queries with fewer than `k` candidates
    fall back to brute-force search.

    A vector never matches a query with the same id, and ties go to the smaller id. Rows are dropped if the
    id is null or the vector is null, empty, all zeros, or contains a null or non-finite value. Shorter
    vectors are zero-padded. Rows with the same id are deduplicated by keeping the greatest vector. Empty
    input produces an empty result.
    """
    rows = _prepare_vectors(vectors, queries, k)
    lsh = _tune_hash_tables(rows, k, recall, tables, probes, sample_size, seed)
    query_rows = rows.where(F.col("side") == LEFT)
    if lsh is None:
        return _brute_force_search(query_rows, rows, k)

    matches = _rank_candidates(_assign_cells(rows, lsh), rows, k, lsh)
    matches = matches.withColumn(
        "found", F.count("*").over(Window.partitionBy("query_id"))
    )
    complete_matches = store(
        matches.where(F.col("found") == k).drop("found"), "neighbours"
    )
    fallback_queries = store(
        query_rows.join(
            complete_matches.selectExpr("query_id AS id"), "id", "left_anti"
        ),
        "short-queries",
    )
    return (
        complete_matches.union(_brute_force_search(fallback_queries, rows, k))
        if fallback_queries.count()
        else complete_matches
    )
