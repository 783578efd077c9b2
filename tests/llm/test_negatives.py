"""Tests for hard-negative mining, checked against brute-force pairwise scoring with Python integers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewatch.llm import negatives
from cyclewatch.llm.negatives import BoundingRegions, mine_hard_negatives
from tests.llm.support import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_negatives(rows: list[tuple], every: int) -> list[tuple]:
    vectors = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor_id, (anchor_vector, anchor_label) in vectors.items():
        if anchor_id % every == 0:
            scores = {
                vec_id: sum(a * b for a, b in zip(anchor_vector, vector))
                for vec_id, (vector, _) in vectors.items()
            }
            candidate_ids = (
                vec_id
                for vec_id in vectors
                if vec_id != anchor_id and abs(scores[vec_id]) < 2**63
            )
            ranked_ids = sorted(
                candidate_ids, key=lambda vec_id: (-scores[vec_id], vec_id)
            )
            negative_ids = [
                vec_id for vec_id in ranked_ids if vectors[vec_id][1] != anchor_label
            ]
            for positive_id in [
                vec_id for vec_id in ranked_ids if vectors[vec_id][1] == anchor_label
            ][:5]:
                pos_score = scores[positive_id]
                hard_negatives = [
                    vec_id
                    for vec_id in negative_ids
                    if 80 * pos_score <= 100 * scores[vec_id] <= 100 * pos_score
                ][:5]
                triplets += [
                    (anchor_id, positive_id, rank, vec_id, pos_score, scores[vec_id])
                    for rank, vec_id in enumerate(hard_negatives, 1)
                ]
    return sorted(triplets)


def collect_mined_negatives(df, every: int, **options) -> list[tuple]:
    return sorted(
        mine_hard_negatives(df, F.col("vec_id") % every == 0, **options).collect()
    )


def make_clustered_vectors(count: int, dim: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(dim)
    points = rng.normal(size=(8, dim))[np.arange(count) % 8] + spread * rng.normal(
        size=(count, dim)
    )
    return points * rng.uniform(0.5, 1.5, (count, 1))


def test_bounds_contain_all_scores_and_prune_most_clustered_rows():
    vectors = np.floor(2**20 * make_clustered_vectors(400, 16, 0.1))
    vectors[8:16], vectors[16:24] = 3 * vectors[:8], -vectors[:8]
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    angles = np.arccos(np.clip(unit_vectors[:8] @ unit_vectors.T, -1, 1)).astype(
        np.float32
    )
    regions = BoundingRegions(angles, angles, norms, norms)
    candidate_masks = []
    for anchor_angles, norm, scores in zip(
        angles.T, norms, vectors.astype(np.int64) @ vectors.astype(np.int64).T
    ):
        low, high = regions.score_bounds(anchor_angles, norm)
        assert (low <= scores).all() and (scores <= high).all()
        top_scores = np.sort(scores)[-5:]
        candidate_masks.append(
            regions.meet(anchor_angles, norm, top_scores * 4 // 5, top_scores)
        )
    assert np.mean(candidate_masks) < 0.2


@pytest.mark.parametrize(
    ("width", "spread", "tile_rows"), [(2, 0.5, 8_192), (8, 0.1, 16), (32, 5.0, 50)]
)
def test_mined_negatives_match_brute_force(spark, width, spread, tile_rows):
    vectors = make_clustered_vectors(600, width, spread)
    vectors[::3] = vectors[0]
    rows = [(i - 100, vector, i % 7) for i, vector in enumerate(vectors.tolist())]
    expected = brute_force_negatives(rows, 10)
    assert len(expected) > 300
    assert (
        collect_mined_negatives(
            table(spark, EMBEDDINGS_SCHEMA, rows),
            10,
            tile_rows=tile_rows,
            sample_rows=100,
        )
        == expected
    )


def test_replicates_rows_only_for_anchors_routed_to_their_group(spark, monkeypatch):
    rows = [
        (i, vector, i % 48)
        for i, vector in enumerate(make_clustered_vectors(960, 16, 0.05).tolist())
    ]
    original_search = negatives._search
    replication_factors = []

    def search_spy(anchors_df, replicated_df, *args):
        replication_factors.append(replicated_df.count() / len(rows))
        return original_search(anchors_df, replicated_df, *args)

    monkeypatch.setattr(negatives, "_search", search_spy)
    assert collect_mined_negatives(
        table(spark, EMBEDDINGS_SCHEMA, rows), 3, tile_rows=20
    ) == brute_force_negatives(rows, 3)
    # The anchors fill 16 tiles, but cover only a third of the labels and search few of the 8 clusters.
    positive_replication, negative_replication = replication_factors
    assert positive_replication == 1 / 3
    assert negative_replication < 6


def test_score_window_bounds_are_inclusive(spark):
    scores = {1: (100, 0), 2: (101, 1), 3: (100, 1), 4: (80, 1), 5: (80, 2), 6: (79, 1)}
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()),
    ]
    expected = [(0, 1, 1, 3, 100, 100), (0, 1, 2, 4, 100, 80), (0, 1, 3, 5, 100, 80)]
    assert (
        collect_mined_negatives(table(spark, EMBEDDINGS_SCHEMA, rows), 100) == expected
    )


def test_handles_invalid_duplicate_and_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 1.0], 0),
        (1, [1.0], 0),
        (2, [0.0, 0.0], 0),
        (3, [], 1),
        (4, [0.5, 0.4, 9.0], 1),
    ]
    valid_rows += [
        (5, [-1.0, -1.0], 0),
        (6, [-0.9, -0.9], 1),
        (7, [5e6], 2),
        (8, [5e6, 1.0], 2),
        (9, [4.5e6], 3),
    ]
    valid_rows += [(20, [1e10], 0), (21, [9e9], 1)]
    invalid_rows = [
        (10, None, 1),
        (11, [1.0, None], 1),
        (12, [math.nan, 1.0], 1),
        (13, [math.inf, 0.0], 1),
    ]
    invalid_rows += [
        (14, [0.9, 0.0], None),
        (None, [0.9, 0.0], 1),
        (15, [1e300, 0.0], 0),
        (1, [2.0, 2.0], 5),
    ]
    df = table(spark, EMBEDDINGS_SCHEMA, [*valid_rows, *invalid_rows, *valid_rows])
    df = with_conflicting_columns(df.withColumnRenamed("label", "kind")).withColumn(
        "label", F.col("kind")
    )
    assert collect_mined_negatives(
        df.withColumn("is_anchor", F.lit(False)), 1
    ) == brute_force_negatives(valid_rows, 1)


@pytest.mark.parametrize("rows", [[], [(0, [math.nan], 1)], [(1, [1.0], 1)]])
def test_returns_no_negatives_without_valid_anchors(spark, rows):
    assert collect_mined_negatives(table(spark, EMBEDDINGS_SCHEMA, rows), 100) == []
