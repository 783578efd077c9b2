"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cyclewatch.llm import periodic
from cyclewatch.llm.periodic import find_periodic_runs, z_functions
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    random_words,
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_every_period(
    text: list[str], min_length: int = 6, min_repeats: int = 4
) -> tuple[list[tuple], str]:
    """Return each run's (start, period, length) and the collapsed text, computed by brute force."""
    token_ids = np.unique(text, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(text) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(
                token_ids[period:] == token_ids[:-period], prepend=False, append=False
            )
        ).tolist()
        for start, end in zip(edges[::2], edges[1::2]):
            if end + period - start >= max(min_length, min_repeats * period):
                min_periods.setdefault((start, end + period - start), period)
    runs = sorted(
        (start, period, length) for (start, length), period in min_periods.items()
    )
    dropped = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(word for i, word in enumerate(text) if i not in dropped)


def collect_results(df) -> list[tuple[list[tuple], str]]:
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in collect_sorted_rows(df)
    ]


def random_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 5))
    unit = random_nested_repeats(rng, depth - 1)
    repeated = (unit * 7)[: rng.randint(2 * len(unit), 7 * len(unit))]
    return (
        random_nested_repeats(rng, rng.randrange(depth))
        + repeated
        + rng.choices("abc", k=rng.randrange(3))
    )


@given(st.lists(st.text("ab", min_size=8, max_size=30), min_size=1, max_size=5))
def test_z_functions_match_definition(segments):
    lengths = np.array([len(segment) for segment in segments])
    z = z_functions(
        np.frombuffer("".join(segments).encode(), np.uint8),
        np.cumsum(lengths) - lengths,
        lengths,
        7,
    )
    assert z[:, 1:].tolist() == [
        [len(os.path.commonprefix([segment, segment[q:]])) for q in range(1, 8)]
        for segment in segments
    ]


@pytest.mark.parametrize(
    ("min_length", "min_repeats", "strip_words"),
    [(6, 4, 2**15), (6, 4, 20), (1, 3, 1), (15, 5, 64)],
)
def test_matches_brute_force(spark, min_length, min_repeats, strip_words):
    rng = random.Random(strip_words)
    texts = [random_nested_repeats(rng, rng.randint(1, 3)) for _ in range(150)]
    texts += [
        [f"lead{i}" for i in range(prefix_length)]
        + [str(i % period) for i in range(min_repeats * period - shortfall)]
        for period in (1, 2, 3, 4, 7, 8, 15, 16)
        for prefix_length in range(0, 2 * period + 4)
        for shortfall in (0, 1)
    ]
    result_df = find_periodic_runs(
        make_documents(spark, map(" ".join, texts)),
        min_length,
        min_repeats,
        strip_words,
    )
    assert collect_results(result_df) == [
        by_every_period(text, min_length, min_repeats) for text in texts
    ]


def test_long_texts_are_not_truncated(spark):
    unit = [*random_words(random.Random(1), 20_000), "end"]
    actual = collect_results(
        find_periodic_runs(
            make_documents(spark, ["start " + " ".join(unit * 4), "la " * 50_000])
        )
    )
    assert actual == [
        ([(1, 20_001, 80_004)], "start " + " ".join(unit)),
        ([(0, 1, 50_000)], "la"),
    ]


def test_long_run_emits_one_fragment_per_chunk_for_merging(spark, monkeypatch):
    fragment_counts = []
    original_merge = periodic._stitched

    def merge_spy(fragments, *limits):
        fragment_counts.append(fragments.count())
        return original_merge(fragments, *limits)

    monkeypatch.setattr(periodic, "_stitched", merge_spy)
    result_df = find_periodic_runs(
        make_documents(spark, ["la " * 60_000]), strip_words=6_000
    )
    assert (collect_results(result_df), fragment_counts) == (
        [([(0, 1, 60_000)], "la")],
        [10],
    )


def test_edge_case_rows(spark):
    repeated = "ha ha ha ha ha ha"
    mixed_whitespace = "\tHa\x0bha\r\nha\x0cha  ha ha ha\x1fha "
    rows = [
        (1, repeated),
        (1, repeated),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, mixed_whitespace),
        (None, repeated + " ha!"),
    ]
    df = with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))
    result_df = find_periodic_runs(
        df.withColumns({"runs": F.lit("old"), "text_hash": F.lit(0)})
    )
    assert collect_results(result_df) == [
        by_every_period(split(text)) for _, text in rows
    ]
    assert_conflicting_columns_preserved(collect_sorted_rows(result_df))


def test_texts_with_duplicate_ids_are_processed_independently(spark):
    result_df = find_periodic_runs(
        table(
            spark, "doc_id bigint, text string", [(1, "a " * 6), (1, "b c " + "d " * 7)]
        )
    )
    assert sorted(collect_results(result_df)) == [
        ([(0, 1, 6)], "a"),
        ([(2, 1, 7)], "b c d"),
    ]


def test_empty_input(spark):
    assert find_periodic_runs(make_documents(spark, [])).collect() == []
