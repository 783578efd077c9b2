"""Tests for benchmark contamination detection, checked against a brute-force edit distance."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewatch.llm import contamination
from cyclewatch.llm.contamination import Tolerance, find_contamination
from cyclewatch.llm.frames import store
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    get_executed_plan,
    random_prose,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

_ITEMS_SCHEMA = "item_id bigint, text string"


def _min_edit_distance(passages: list[str], text: str) -> int:
    """Return the minimum edit distance between any of the equal-length passages and any substring of the text."""
    text_codes = np.array([ord(char) for char in " ".join(text.lower().split())], int)
    passage_codes = np.array(
        [[ord(char) for char in passage.lower()] for passage in passages]
    )
    columns = np.arange(len(text_codes) + 1)
    costs = np.zeros((len(passages), len(text_codes) + 1), int)
    for row, chars in enumerate(passage_codes.T, start=1):
        costs[:, 1:] = np.minimum(
            costs[:, :-1] + (text_codes != chars[:, None]), costs[:, 1:] + 1
        )
        costs[:, 0] = row
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
    return costs.min()


def _closest_passage_distance(item: str, text: str, error_rate: float) -> float:
    """Return the lowest in-budget edit distance of any 80-character window or the whole item, or infinity if none."""
    distances = [np.inf]
    for length in {len(item[:80]), len(item)}:
        edits = _min_edit_distance(
            [item[start : start + length] for start in range(len(item) - length + 1)],
            text,
        )
        if edits <= length * error_rate + 1e-9:
            distances.append(edits)
    return min(distances)


def _apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    chars, edit_templates = list(text), rng.choice(
        [[""], ["#"], ["{}#"], ["", "#", "{}#"]]
    )
    for i in rng.sample(range(len(text)), num_edits):
        chars[i] = rng.choice(edit_templates).format(chars[i])
    return "".join(chars)


@pytest.mark.parametrize(("error_rate", "hits_at_once"), [(0.1, 1 << 20), (0.2, 150)])
def test_finds_exactly_the_matches_within_edit_budget(
    spark, monkeypatch, error_rate, hits_at_once
):
    monkeypatch.setattr(contamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(7)
    items = [random_prose(rng, 9)[:length].strip() for length in (31, 45, 80, 111, 158)]
    texts = [
        random_prose(rng, rng.randint(0, 2))
        + _apply_random_edits(
            rng, item, int(len(item) * error_rate) + rng.randint(-2, 2)
        )
        + random_prose(rng, rng.randint(0, 2))
        for item in items * 30
    ]
    benchmark_df = table(spark, _ITEMS_SCHEMA, enumerate(items))
    rows = collect_sorted_rows(
        find_contamination(
            make_documents(spark, texts), benchmark_df, Tolerance(error_rate)
        )
    )
    for text, row in zip(texts, rows):
        distances = {
            item_id: _closest_passage_distance(item, text, error_rate)
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: edits for item_id, edits in distances.items() if edits < np.inf
        }
        assert {leak["item_id"]: leak["edits"] for leak in row["leaks"]} == expected
        for leak in row["leaks"]:
            padded_match = f"~{text[leak['start'] : leak['end']]}~"
            assert (
                _closest_passage_distance(
                    items[leak["item_id"]], padded_match, error_rate
                )
                <= leak["edits"]
            )
    assert 40 < sum(bool(row["leaks"]) for row in rows) < 140


def test_finds_excerpt_at_every_item_offset(spark):
    item = random_prose(random.Random(10), 9).replace(" ", "_")[:200]
    texts = [
        f"~{item[start : start + length]}~"
        for length in (80, 72, 71)
        for start in range(121)
    ]
    rows = collect_sorted_rows(
        find_contamination(
            make_documents(spark, texts), table(spark, _ITEMS_SCHEMA, [(1, item)])
        )
    )
    assert [[leak["edits"] for leak in row["leaks"]] for row in rows] == [[0]] * 121 + [
        [8]
    ] * 121 + [[]] * 121


def test_whole_item_match_has_separate_edit_budget(spark):
    item = random_prose(random.Random(11), 9).replace(" ", "_")[:100]
    # All synthetic edits fall in the region shared by every 80-character window of the item.
    edit_positions = [range(22, 80, 6)[:edits] for edits in (9, 10)] + [
        range(22, 77, 5)
    ]
    texts = [
        "".join("#" if i in positions else char for i, char in enumerate(item))
        for positions in edit_positions
    ]
    rows = collect_sorted_rows(
        find_contamination(
            make_documents(spark, texts), table(spark, _ITEMS_SCHEMA, [(1, item)])
        )
    )
    full_match = {"item_id": 1, "start": 0, "end": 100, "item_length": 100}
    assert [row["leaks"] for row in rows] == [
        [full_match | {"edits": 9}],
        [full_match | {"edits": 10}],
        [],
    ]


def test_edit_budget_scales_with_short_item_length(spark):
    items = [(1, "What is the capital of Peru?"), (2, "2+2=5"), (3, "§"), (4, " \n")]
    texts = [
        "So what is the capital of Peru?",
        "what is the capitol of peru",
        "what's a capital of Peru?",
        "2+2=5 §",
    ]
    rows = collect_sorted_rows(
        find_contamination(
            make_documents(spark, [*texts, "2+2=4"]), table(spark, _ITEMS_SCHEMA, items)
        )
    )
    actual = [
        [(leak["item_id"], leak["edits"], leak["item_length"]) for leak in row["leaks"]]
        for row in rows
    ]
    assert actual == [[(1, 0, 28)], [(1, 2, 28)], [], [(2, 0, 5), (3, 0, 1)], []]


def test_reports_leftmost_alignment_on_tie(spark):
    (row,) = collect_sorted_rows(
        find_contamination(
            make_documents(spark, ["~~#bcdefghij~"]),
            table(spark, _ITEMS_SCHEMA, [(1, "abcdefghij")]),
        )
    )
    assert [(leak["start"], leak["end"], leak["edits"]) for leak in row["leaks"]] == [
        (2, 12, 1)
    ]


def test_handles_partial_matches_normalization_and_edge_cases(spark):
    rng = random.Random(8)
    item = random_prose(rng, 12)
    other_item = random_prose(rng, 3)
    filler = "😀 " + random_prose(rng, 30_000)
    texts = [
        None,
        "",
        filler,
        f"{filler} {item}",
        item.upper().replace(" ", " \n\t"),
        item[107:207],
        item[:60],
        other_item,
    ]
    texts += [
        item[: len(item) // 2 - 20][-50:],
        item[len(item) // 2 - 20 :][:50],
        "a" * 5_000,
    ]
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, filler[2:20]),
        (None, other_item),
        (5, "a" * 90),
    ]
    corpus_df = with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "leaks", F.lit(1)
    )
    rows = collect_sorted_rows(
        find_contamination(
            corpus_df.union(corpus_df),
            table(spark, _ITEMS_SCHEMA, items),
            max_characters=500,
        )
    )[::2]
    leaked_ids = [[leak["item_id"] for leak in row["leaks"]] for row in rows]
    assert leaked_ids == [[], [], [4], [1, 4], [1], [1], [], [None], [], [], [5]]
    assert tuple(rows[3]["leaks"][0].values()) == (
        1,
        len(filler) + 1,
        len(texts[3]),
        0,
        len(item),
    )
    assert (rows[4]["leaks"][0]["start"], rows[4]["leaks"][0]["end"]) == (
        0,
        len(texts[4]),
    )
    assert_conflicting_columns_preserved(rows)


def test_multi_pass_matches_single_pass_without_storing_text(spark, monkeypatch):
    rng, stored_schemas = random.Random(9), []
    items = [random_prose(rng, 4) for _ in range(4)]
    texts = [
        None,
        "",
        *(
            f" {random_prose(rng, 3)} ".join(rng.choices(items, k=i % 5))
            for i in range(30)
        ),
    ]
    corpus_df = make_documents(spark, texts + [texts[-1]] * 200)
    benchmark_df = table(spark, _ITEMS_SCHEMA, enumerate(items))

    def store_spy(df, label):
        stored_schemas.append(df.schema.simpleString())
        return store(df, label)

    monkeypatch.setattr(contamination, "store", store_spy)
    single_pass_rows = collect_sorted_rows(find_contamination(corpus_df, benchmark_df))
    assert (
        collect_sorted_rows(
            find_contamination(corpus_df, benchmark_df, max_characters=1)
        )
        == single_pass_rows
    )
    assert max(len(row["leaks"]) for row in single_pass_rows) == 4
    assert len(stored_schemas) == 3 and not any(
        "string" in schema for schema in stored_schemas
    )


def test_handles_empty_inputs_without_shuffle(spark):
    result_df = find_contamination(
        make_documents(spark, ["text"]), table(spark, _ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(result_df) == [
        {"doc_id": 0, "text": "text", "leaks": []}
    ]
    assert "Exchange" not in get_executed_plan(result_df)
    assert find_contamination(
        make_documents(spark, []), table(spark, _ITEMS_SCHEMA, [(1, "x" * 50)])
    ).isEmpty()
