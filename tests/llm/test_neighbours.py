"""Tests for nearest-neighbour search, checked against a full cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from cyclewatch.llm import neighbours
from cyclewatch.llm.neighbours import HashTables, exact_neighbours, nearest_neighbours
from tests.llm.support import collect_sorted_rows, table, with_conflicting_columns

_VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def _cosine_similarities(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(matrix))


@pytest.mark.parametrize("spread", [0.2, 50.0])
def test_high_recall_and_exact_scores_with_and_without_clusters(spark, spread):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(40, 24))[np.arange(1_600) // 40] + spread * rng.normal(
        size=(1_600, 24)
    )
    matrix *= rng.uniform(0.1, 10, (1_600, 1))
    vectors_df = table(spark, _VECTORS_SCHEMA, enumerate(matrix))
    similarities = _cosine_similarities(matrix)
    actual = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 4 = 0"), sample_size=60
    ).toPandas()

    actual = actual.sort_values(["query_id", "rank"])
    assert list(actual["rank"]) == [1, 2, 3, 4, 5] * 400
    np.testing.assert_allclose(
        actual["score"], similarities[actual["query_id"], actual["vec_id"]], atol=1e-14
    )
    assert (np.diff(actual["score"].to_numpy().reshape(-1, 5)) <= 0).all()
    assert (
        actual["score"] >= np.sort(similarities)[actual["query_id"], -5] - 1e-12
    ).mean() >= 0.9


def test_exact_search_breaks_ties_by_id_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_VECTORS_PER_PART", 16)
    matrix = np.random.default_rng(5).normal(size=(150, 7))
    matrix[::3] = matrix[0]
    vectors_df = table(spark, _VECTORS_SCHEMA, enumerate(matrix))
    actual = collect_sorted_rows(
        exact_neighbours(vectors_df, vectors_df), "query_id", "rank"
    )
    expected = np.argsort(-_cosine_similarities(matrix).round(12), kind="stable")[:, :5]
    assert [row["vec_id"] for row in actual] == expected.ravel().tolist()


def test_prunes_duplicate_vectors_to_lowest_ids_without_losing_results(spark):
    matrix = np.random.default_rng(10).normal(size=(900, 7))
    matrix[::3] = matrix[0]
    vectors_df = table(spark, _VECTORS_SCHEMA, enumerate(matrix))
    duplicates_df = vectors_df.where("vec_id % 3 = 0")
    actual = collect_sorted_rows(
        nearest_neighbours(vectors_df, duplicates_df), "query_id", "rank"
    )
    expected = np.argsort(-_cosine_similarities(matrix).round(12), kind="stable")[
        ::3, :5
    ]
    assert [row["vec_id"] for row in actual] == expected.ravel().tolist()
    assert (
        neighbours._prepare_vectors(duplicates_df, duplicates_df, k=5).count()
        == 300 + 6
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e300]),
        (22, [-1e-300, 0.0]),
        (23, [2.0, 2.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(
            spark,
            _VECTORS_SCHEMA,
            [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])],
        )
    )
    actual = collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df.where("vec_id <= 20")), "rank"
    )
    assert [(row["query_id"], row["rank"]) for row in actual] == [
        (20, 1),
        (20, 2),
        (20, 3),
    ]
    assert [row["score"] for row in actual] == pytest.approx([0.5**0.5, 0.5**0.5, -1])


def test_zero_pads_vectors_of_different_lengths(spark):
    vectors_df = table(
        spark,
        _VECTORS_SCHEMA,
        enumerate([[1.0, 0.0], [0.0, 1.0], [2.0], [3.0, 0.0, 4.0], [-1.0, 0.0]]),
    )
    actual = collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df.where("vec_id IN (0, 3)"), k=2),
        "query_id",
        "rank",
    )
    assert [(row["vec_id"], round(row["score"], 9)) for row in actual] == [
        (2, 1),
        (3, 0.6),
        (0, 0.6),
        (2, 0.6),
    ]


def test_merges_candidates_across_hash_tables():
    matrix = np.random.default_rng(7).normal(size=(300, 8))
    lsh = HashTables(dimension=8, tables=6, projections=5, width=1.5, probes=4, seed=1)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = pa.array(list(matrix))
    collisions = (
        lsh.probed_buckets(unit_vectors[:20])[:, None] == lsh.buckets(unit_vectors)
    ).sum(axis=(2, 3))
    assert collisions.max() > 1 and collisions.min() == 0
    assert list(map(list, lsh.candidates(vectors[:20], vectors))) == [
        list(np.flatnonzero(row)) for row in collisions
    ]


def test_query_probes_few_cells_of_clustered_vectors_with_same_results(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(100, 24))[np.arange(2_000) // 20] + 0.05 * rng.normal(
        size=(2_000, 24)
    )
    vectors_df = table(spark, _VECTORS_SCHEMA, enumerate(matrix))
    queries_df = vectors_df.where("vec_id % 10 = 0")
    single_cell_rows = collect_sorted_rows(
        nearest_neighbours(vectors_df, queries_df), "query_id", "rank"
    )
    monkeypatch.setattr(neighbours, "_VECTORS_PER_PART", 10)
    assert (
        collect_sorted_rows(
            nearest_neighbours(vectors_df, queries_df), "query_id", "rank"
        )
        == single_cell_rows
    )
    assignments_df = neighbours._assign_cells(
        neighbours._prepare_vectors(vectors_df, queries_df, 5),
        HashTables(24, 16, 12, 0.3, 32, 0),
    )
    assert assignments_df.count() - 2_000 < 0.1 * 200 * 200


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, _VECTORS_SCHEMA, [])
    result_df = nearest_neighbours(empty_df, empty_df)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.isEmpty()


def test_probes_start_at_query_bucket_and_decrease_in_hit_rate():
    rng = np.random.default_rng(6)
    queries = rng.normal(size=(4_000, 16)) / 4
    lsh = HashTables(
        dimension=16, tables=2, projections=6, width=1.0, probes=16, seed=1
    )
    probed_buckets = lsh.probed_buckets(queries)
    assert (probed_buckets[:, :, :1] == lsh.buckets(queries)).all()
    assert (np.diff(np.sort(probed_buckets)) != 0).all()
    hit_counts = (
        probed_buckets == lsh.buckets(queries + rng.normal(size=queries.shape) / 20)
    ).sum(axis=(0, 1))
    assert (
        np.diff(np.add.reduceat(hit_counts, [0, 1, 2, 4, 8]) / [1, 1, 2, 4, 8]) < 0
    ).all()
