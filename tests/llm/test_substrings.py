"""Tests for substring deduplication against a brute-force sliding-window reference, using synthetic texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewatch.llm.queries import read_corpus, repeated_substrings
from cyclewatch.llm.substrings import remove_repeated_substrings
from cyclewatch.llm.suffix_sort import iter_hash_params, sort_suffixes
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    random_prose,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)


def reference_deduplicate(
    rows: list[tuple[int, str | None]], length: int
) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    """Return each row's ID, removed spans and remaining bytes, computed by brute force."""
    texts = sorted((doc_id, (text or "").encode()) for doc_id, text in rows)
    first_doc_ids = {}
    results = []
    for doc_id, text in texts:
        spans: list[tuple[int, int]] = []
        for offset in range(len(text) - length + 1):
            if (
                first_doc_ids.setdefault(text[offset : offset + length], doc_id)
                < doc_id
            ):
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= offset else offset,
                        offset + length,
                    )
                )
        edges = [0, *itertools.chain(*spans), len(text)]
        results.append(
            (
                doc_id,
                spans,
                b"".join(
                    text[start:end] for start, end in zip(edges[::2], edges[1::2])
                ),
            )
        )
    return sorted(results)


def outcome(df) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    row_spans = [
        (row, [(span["start"], span["end"]) for span in row["removed_spans"]])
        for row in collect_sorted_rows(df)
    ]
    return sorted(
        (row["doc_id"], removed, row["kept_bytes"]) for row, removed in row_spans
    )


def random_suffixes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    return (
        rng.integers(0, 2, (400, 12), np.uint8),
        rng.integers(0, 13, 400),
        np.array([0, 1, 3, 10, 75, 400]),
    )


@pytest.mark.parametrize("colliding", [[], [(2, 3), (1, 2)]])
def test_suffix_sort_recovers_from_hash_collisions(colliding):
    symbols, lengths, group_offsets = random_suffixes()
    order, lcp = sort_suffixes(
        symbols, lengths, group_offsets, itertools.chain(colliding, iter_hash_params())
    )
    texts = [row[:length].tobytes() for row, length in zip(symbols, lengths)]
    for start, end in itertools.pairwise(group_offsets):
        expected = sorted(texts[start:end])
        assert [texts[row] for row in order[start:end]] == expected
        assert list(lcp[start:end]) == [
            -1,
            *map(len, map(os.path.commonprefix, itertools.pairwise(expected))),
        ]


def test_unresolved_hash_collision_raises():
    with pytest.raises(ValueError, match="collides"):
        sort_suffixes(*random_suffixes(), [(2, 3)])


@pytest.mark.parametrize(
    ("length", "hand_size"), [(1, 1_024), (9, 4), (50, 1_024), (50, 8)]
)
def test_matches_brute_force(spark, length, hand_size):
    rng = random.Random(length)
    passages = [random_prose(rng, 3) for _ in range(6)] + [
        "é" * 70,
        "ab" * 60,
        "x" * 130,
    ]
    texts = [
        "".join(
            rng.choice(passages)[rng.randrange(30) :][: rng.randrange(150)]
            for _ in range(4)
        )
        + "".join(rng.choices("ab", k=rng.randrange(40)))
        for _ in range(120)
    ]
    rows = [
        (rng.randrange(-60, 60), text)
        for text in [*texts, *[passages[0]] * 60, None, ""]
    ]
    df = table(spark, "doc_id bigint, text string", rows)
    assert outcome(
        remove_repeated_substrings(df, length, hand_size)
    ) == reference_deduplicate(rows, length)


def test_multi_hop_count_aggregation_matches_reference(spark, monkeypatch):
    monkeypatch.setattr("cyclewatch.llm.substrings._MOST_PARTNERS", 6)
    rng = random.Random(5)
    passages = [random_prose(rng, 2) for _ in range(150)]
    common_suffix = random_prose(rng, 2)
    texts = [
        rng.choice(passages) + random_prose(rng, 1) + common_suffix for _ in range(200)
    ]
    assert outcome(
        remove_repeated_substrings(make_documents(spark, texts))
    ) == reference_deduplicate(list(enumerate(texts)), 50)


def test_shard_batching_matches_reference_and_leaves_only_spans_on_disk(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("cyclewatch.llm.substrings._SHARDS_PER_WAVE", 12)
    monkeypatch.setattr("cyclewatch.workspace._own_folder", lambda _: str(tmp_path))
    rng = random.Random(6)
    passages = [random_prose(rng, 2) for _ in range(5)]
    texts = [rng.choice(passages) + random_prose(rng, 1) for _ in range(60)]
    deduplicated_df = remove_repeated_substrings(
        make_documents(spark, texts), hand_size=8
    )
    assert outcome(deduplicated_df) == reference_deduplicate(list(enumerate(texts)), 50)
    assert [folder.name.split("-")[0] for folder in tmp_path.iterdir()] == ["spans"]


def test_partition_count_depends_on_shards_not_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    deduplicated_df = remove_repeated_substrings(
        make_documents(session, ["a short text"] * 10)
    )
    assert (
        deduplicated_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )


def test_long_text_is_fully_searched_and_matches_never_span_documents(spark):
    long_text = random_prose(random.Random(2), 4_000)
    texts = [
        long_text[:30],
        long_text[30:60],
        long_text,
        long_text[-50:],
        long_text[-49:],
        "!" + long_text[1:-1] + "!",
    ]
    assert outcome(
        remove_repeated_substrings(make_documents(spark, texts))
    ) == reference_deduplicate(list(enumerate(texts)), 50)


def test_edge_case_rows(spark):
    shared = "é" * 25
    rows = [
        (1, shared + "é"),
        (1, shared + "é"),
        (2, shared + "ê"),
        (3, None),
        (4, ""),
        (None, shared),
    ]
    df = with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))
    result = collect_sorted_rows(
        remove_repeated_substrings(
            df.withColumns({"n_bytes": F.lit("old"), "shard": F.lit("mine")})
        )
    )
    assert [(row["text"], row["n_bytes"]) for row in result] == [
        (shared + "é", 52),
        (shared + "é", 52),
        ("�", 52),
        (None, 0),
        ("", 0),
        (shared, 50),
    ]
    assert_conflicting_columns_preserved(result)


def test_empty_input(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_tables):
    rows = (
        read_corpus(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_deduplicate(rows, 50)
    ]
    assert (
        sorted(repeated_substrings(spark, sample_tables).drop("n_bytes").collect())
        == expected
    )
