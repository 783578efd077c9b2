"""Tests for salted joins, blockwise running aggregates, tiling and connected components."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cyclewatch.llm.components import connected_components
from cyclewatch.llm.skew import SALT, max_before, salt_hot_keys, skew_join, sum_before
from cyclewatch.llm.tiles import LEFT, RIGHT, map_tiles, get_side_indices
from tests.llm.support import collect_sorted_rows, table
from tests.support import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    skewed_df = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(7, 500).selectExpr("id AS key", "id * 2 AS value")
    assert_same_rows(
        skew_join(skewed_df, lookup_df, ["key"], ["id"], how),
        skewed_df.join(lookup_df, "key", how),
    )
    salted_df, _ = salt_hot_keys(skewed_df, lookup_df, ["key"], ["id"])
    assert salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0] < 120


def test_running_aggregates_span_blocks_and_handle_null_keys(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", None]), i // 50, i // 7, i, rng.choice([None, i % 31]))
        for i in range(200)
    ]
    df = table(spark, "key string, coarse int, fine int, at int, value bigint", rows)
    for aggregate_fn, reference_fn in (
        (sum_before, sum),
        (max_before, lambda values: max(values, default=None)),
    ):
        actual = collect_sorted_rows(
            aggregate_fn(df, ["key"], ["coarse", "fine"], ["at"], "value"), "at"
        )
        preceding = (
            [
                value
                for key, *_, value in rows[: row[3]]
                if key == row[0] and value is not None
            ]
            for row in rows
        )
        assert [row["before"] for row in actual] == [
            reference_fn(values) for values in preceding
        ]


def test_tiles_cover_each_pair_once_with_bounded_size(spark):
    sides = {i: (LEFT, RIGHT, LEFT | RIGHT)[i % 3] for i in range(90)}
    entries_df = table(
        spark,
        "id bigint, sides int, group int, load double",
        [(*row, 0, 0.1) for row in sides.items()],
    )

    def cross_join_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        ids = tile["id"].to_numpy()
        left, right = np.meshgrid(
            ids[get_side_indices(tile, LEFT)], ids[get_side_indices(tile, RIGHT)]
        )
        return pa.record_batch(
            {
                "left": left.ravel(),
                "right": right.ravel(),
                "rows": np.full(left.size, len(tile)),
            }
        )

    schema = "left bigint, right bigint, rows bigint"
    pairs = map_tiles(
        entries_df, entries_df.select("id"), ["group"], ["id"], cross_join_tile, schema
    ).collect()
    expected = [
        (a, b)
        for a, b in itertools.product(sides, sides)
        if sides[a] & LEFT and sides[b] & RIGHT
    ]
    assert sorted((left, right) for left, right, _ in pairs) == expected
    assert max(tile_size for *_, tile_size in pairs) <= 40


def test_connected_components_of_path_star_and_cycle(spark):
    path = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(100, 300)),
        (1_000, 1_001),
        (1_001, 1_000),
    ]
    actual = dict(
        connected_components(
            table(spark, "a bigint, b bigint", [*edges, (77, 77)])
        ).collect()
    )
    expected = {
        node: min(nodes)
        for nodes in (path, [500, *range(100, 300)], [1_000, 1_001])
        for node in nodes
    }
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }
