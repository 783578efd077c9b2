"""Tests for the Jaccard join, checked against a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cyclewatch.llm import jaccard
from cyclewatch.llm.characters import CharacterBatch, lengths_to_offsets
from cyclewatch.llm.jaccard import (
    JaccardJoin,
    build_bitmaps,
    drop_near_duplicates,
    compute_overlap_bounds,
)
from cyclewatch.llm.shingles import build_shingle_sets
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    random_words,
)


def _shingles(text: str | None, width: int) -> frozenset[tuple[bytes, ...]]:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def _make_corpus() -> list[str | None]:
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE\r\n",
        "one two",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    for length in (6, 12, 40, 41, 300):
        original = random_words(rng, length)
        for _ in range(14):
            edited = [word if rng.random() > 0.02 else "edit" for word in original]
            truncated = edited[: length - rng.randint(0, length // 4)]
            texts.append(" ".join(truncated + random_words(rng, rng.randint(0, 2))))
    window_words = random_words(rng, 200)
    footer = " ".join(random_words(rng, 30))
    long_doc = random_words(rng, 60_000)
    texts += [" ".join(window_words[start : start + 60]) for start in range(0, 140, 8)]
    texts += [
        f"{' '.join(random_words(rng, rng.randint(0, 12)))}\n{footer}"
        for _ in range(25)
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:50_000]),
        "p q r s t u v w",
        "p q r s t u v",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "width", "sets_per_part"), [(0.75, 5, 512), (0.5, 2, 3)]
)
def test_jaccard_join_matches_brute_force(
    spark, monkeypatch, threshold, width, sets_per_part
):
    monkeypatch.setattr(jaccard, "_SETS_PER_PART", sets_per_part)
    monkeypatch.setattr(jaccard, "_CROWD", sets_per_part)
    texts = _make_corpus()
    sets = [_shingles(text, width) for text in texts]
    edges = {}
    for a, b in itertools.combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and (similarity := Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
            >= threshold
        ):
            edges[a, b] = float(similarity)
    component_ids = list(range(len(sets)))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    assert threshold in edges.values()

    join = JaccardJoin(
        with_conflicting_columns(make_documents(spark, texts)), threshold, width
    )
    groups = collect_sorted_rows(join.groups())
    assert [row["n_shingles"] for row in groups] == list(map(len, sets))
    assert [row["component_id"] for row in groups] == component_ids
    assert [
        row["component_id"] for row in collect_sorted_rows(join.components())
    ] == component_ids
    assert [row["n_links"] for row in groups] == [
        sum(doc_id in edge for edge in edges) for doc_id in range(len(sets))
    ]

    class_ids = [row["class_id"] for row in collect_sorted_rows(join.membership())]
    assert class_ids == [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    class_edges = [
        (a, b, score)
        for (a, b), score in edges.items()
        if class_ids[a] == a and class_ids[b] == b
    ]
    assert sorted(map(tuple, join.pairs().collect())) == class_edges


@given(
    st.lists(st.text("abAÉé \t\n\x0b\x1c\x00😀", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_overlap_sizes(texts, width):
    shingles, doc_indices = build_shingle_sets(CharacterBatch(texts), width)
    hashed = [set(shingles[doc_indices == i]) for i in range(len(texts))]
    raw = [_shingles(text, width) for text in texts]
    assert len(shingles) == sum(map(len, raw))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


@given(st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=2, max_size=4))
def test_bitmap_bounds_never_underestimate_overlap(sets):
    sizes = np.array([len(hashes) for hashes in sets])
    bitmaps = build_bitmaps(
        np.concatenate([sorted(hashes) for hashes in sets]), lengths_to_offsets(sizes)
    )
    assert (
        compute_overlap_bounds(bitmaps, sizes, 0, np.arange(len(sets)))
        >= [len(sets[0] & hashes) for hashes in sets]
    ).all()


def test_deduplication_handles_duplicate_and_null_ids(spark):
    rows = [
        (5, "same words"),
        (5, "same words"),
        (9, "Same  words"),
        (2, "a"),
        (2, "b"),
    ]
    rows += [(None, "same words"), (3, None)]
    deduplicated = collect_sorted_rows(
        drop_near_duplicates(
            with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))
        )
    )
    assert [(row["doc_id"], row["text"]) for row in deduplicated] == [
        (2, "b"),
        (3, None),
        rows[0],
        (None, "same words"),
    ]
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_has_no_groups_and_zero_threshold_raises(spark):
    assert JaccardJoin(make_documents(spark, [])).groups().isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(make_documents(spark, []), threshold=0)
