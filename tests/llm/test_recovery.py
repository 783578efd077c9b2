"""Tests that operators match brute-force references when shuffle output is lost mid-job. All input is synthetic."""

from __future__ import annotations

import random

from cyclewatch.llm.periodic import find_periodic_runs
from cyclewatch.llm.substrings import remove_repeated_substrings
from tests.faults import losing_shuffle_output
from tests.llm import test_negatives, test_periodic, test_substrings
from tests.llm.support import make_documents, random_prose, table


def test_repeated_substrings(spark):
    rng = random.Random(1)
    passages = [random_prose(rng, 2) for _ in range(10)]
    texts = [rng.choice(passages) + random_prose(rng, 1) for _ in range(200)]
    with losing_shuffle_output(spark):
        actual = test_substrings.outcome(
            remove_repeated_substrings(make_documents(spark, texts), hand_size=8)
        )
    assert actual == test_substrings.reference_deduplicate(list(enumerate(texts)), 50)


def test_periodic_runs(spark):
    rng = random.Random(2)
    texts = [
        test_periodic.random_nested_repeats(rng, rng.randint(1, 3)) for _ in range(100)
    ]
    with losing_shuffle_output(spark):
        actual = test_periodic.collect_results(
            find_periodic_runs(
                make_documents(spark, map(" ".join, texts)), strip_words=20
            )
        )
    assert actual == list(map(test_periodic.by_every_period, texts))


def test_hard_negatives(spark):
    rows = [
        (i, vector, i % 3)
        for i, vector in enumerate(
            test_negatives.make_clustered_vectors(300, 8, 0.5).tolist()
        )
    ]
    with losing_shuffle_output(spark):
        actual = test_negatives.collect_mined_negatives(
            table(spark, test_negatives.EMBEDDINGS_SCHEMA, rows), every=10, tile_rows=32
        )
    assert actual == test_negatives.brute_force_negatives(rows, every=10)
