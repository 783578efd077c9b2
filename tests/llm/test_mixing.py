"""Tests for source mixing, checked against hand-computed targets and systematic sampling bounds."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from cyclewatch.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from cyclewatch.session import SHUFFLE_PARTITIONS
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

_CORPUS = "doc_id bigint, source string, text string"
_WEIGHTS = "source string, weight double"


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "～", "😀", None]
    weights_df = assign_cyclic_weights(
        table(spark, _CORPUS, [(0, name, "") for name in sources[::-1] * 2]), [5, 2, 1]
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [5, 2, 1] * 3))


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"tiny": 10, "small": 100, None: 880, "wordless": 0, "unweighted": 10}
    corpus_df = table(
        spark,
        _CORPUS,
        [
            (i, name, "w\t" * size or None)
            for i, (name, size) in enumerate(sizes.items())
        ],
    )
    weights_df = table(
        spark,
        _WEIGHTS,
        [
            ("tiny", 5),
            ("small", 2),
            ("small", 1),
            (None, 3),
            ("wordless", 4),
            ("gone", 9),
        ],
    )
    plan_rows = collect_sorted_rows(plan_mix(corpus_df, weights_df))
    assert [row["source_size"] for row in plan_rows] == list(sizes.values())
    assert [row["target"] for row in plan_rows] == pytest.approx([30, 300, 670, 0, 0])
    assert [row["copies"] for row in plan_rows if row["source"]] == [3, 3, 0, 0]


def test_sources_are_within_one_document_of_target_regardless_of_partitioning(spark):
    rng = random.Random(10)
    rows = [
        (i, rng.choice("aaabcd"), "w " * int(rng.lognormvariate(3, 1)))
        for i in range(3_000)
    ]
    weights = [("a", 1), ("b", 5), ("c", 2), ("d", 4)]
    plans = []
    for partitions in (3, 11):
        session = spark.newSession()
        session.conf.set(SHUFFLE_PARTITIONS, partitions)
        plans.append(
            plan_mix(
                table(session, _CORPUS, rows[:: 2 - partitions // 3]),
                table(session, _WEIGHTS, weights),
            )
        )
    assert collect_sorted_rows(plans[0]) == collect_sorted_rows(plans[1])

    for _, source_pdf in plans[0].toPandas().groupby("source"):
        target = source_pdf["target"].iloc[0]
        sampling_rate = target / source_pdf["size"].sum()
        assert set(source_pdf["copies"]) == {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(source_pdf["copies"].sum() - sampling_rate * len(source_pdf)) < 1
        assert (
            abs((source_pdf["copies"] * source_pdf["size"]).sum() - target)
            <= 1.1 * source_pdf["size"].max()
        )


def test_copy_counts_match_sequential_sampler(spark):
    rng = random.Random(11)
    corpus_df = table(
        spark,
        _CORPUS,
        [(i, rng.choice("aab"), "w " * rng.randint(1, 60)) for i in range(500)],
    )
    plan_df = plan_mix(
        corpus_df.selectExpr("*", "7 AS copies"),
        table(spark, _WEIGHTS, [("a", 1), ("b", 2)]),
    )
    hash_exprs = [
        "xxhash64(0, doc_id) AS lot",
        "shiftrightunsigned(xxhash64(0, 'offset', source), 11) AS offset",
    ]
    rows = collect_sorted_rows(
        plan_df.selectExpr("*", "floor(log2(size + 1) * 32) AS class", *hash_exprs),
        "source",
        "class",
        "lot",
    )
    for _, source_rows in itertools.groupby(rows, lambda row: row["source"]):
        source_rows = list(source_rows)
        position = Fraction(source_rows[0]["offset"], 2**53)
        for row in source_rows:
            prev_position = position
            position = position + Fraction(row["target"]) / row["source_size"]
            assert row["copies"] == math.floor(position) - math.floor(prev_position)


def test_upsamples_full_rows_including_duplicates_and_null_ids(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (1, "a", "y"),
        (None, "a", "z"),
        (2, "a", None),
        (3, "b", "w " * 500_000),
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(table(spark, _CORPUS, rows)),
        table(spark, _WEIGHTS, [("a", 1)]),
    )
    actual = collect_sorted_rows(mixed_df, "text", "copy")
    assert Counter(row["text"] for row in actual) == {"x": 6, "y": 3, "z": 3, None: 3}
    assert [row["copy"] for row in actual[:9]] == [1, 2, 3, 4, 5, 6, 1, 2, 3]
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_empty_mix(spark):
    empty_df = table(spark, _CORPUS, [])
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, [1])).isEmpty()
