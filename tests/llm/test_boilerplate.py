"""Test boilerplate removal against a pure-Python reference implementation that counts lines."""

from __future__ import annotations

import random
from collections import Counter

from cyclewatch.llm.boilerplate import remove_boilerplate
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    get_executed_plan,
    random_prose,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

_PAGES_SCHEMA = "at int, page_id bigint, host string, text string"


def test_removes_lines_by_document_frequency_per_host(spark):
    rng, pages = random.Random(9), []
    for i in range(240):
        host = ["big", "big", "big", "other", None, f"tiny{i // 12}"][i % 6]
        lines = [random_prose(rng, 1), "", "  "]
        lines += [" menu\r", "menu"] * (host == "big" or i % 60 == 3) + ["footer"] * (
            host != "big"
        )
        lines += ["a quarter exactly"] * (host == "other" and i < 60) + [
            "just over"
        ] * (host == "other" and i < 66)
        pages.append(
            (i, rng.choice([i, None]), host, "\n".join(rng.sample(lines, len(lines))))
        )
    long_text = "\n".join(line for i in range(40_000) for line in ("menu", f"line {i}"))
    pages += [
        (240, 1, "big", None),
        (241, 1, "big", ""),
        (242, 1, "big", "menu"),
        (243, 1, "big", long_text),
        pages[0],
    ]

    def get_distinct_lines(text: str | None) -> set[str]:
        return {line.strip() for line in (text or "").split("\n")} - {""}

    page_counts = Counter(host for _, _, host, _ in pages)
    line_counts = Counter(
        (host, line) for _, _, host, text in pages for line in get_distinct_lines(text)
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count >= 5 and count / page_counts[key[0]] > 0.25
    }
    assert boilerplate == {
        ("big", "menu"),
        ("other", "footer"),
        (None, "footer"),
        ("other", "just over"),
    }

    df = with_conflicting_columns(table(spark, _PAGES_SCHEMA, pages))
    cleaned_df = remove_boilerplate(df, "host", "page_id", max_share=0.25, min_pages=5)
    rows = collect_sorted_rows(cleaned_df, "at")
    assert len(rows) == len(pages)
    for row, (_, _, host, text) in zip(rows, sorted(pages, key=lambda page: page[0])):
        lines = (text or "").split("\n")
        expected = [line for line in lines if (host, line.strip()) not in boilerplate]
        assert (row["text"], row["removed_lines"]) == (
            text and "\n".join(expected),
            len(lines) - len(expected),
        )
    assert_conflicting_columns_preserved(rows)
    assert "Python" not in get_executed_plan(cleaned_df)


def test_default_frequency_threshold_applies_to_small_hosts(spark):
    pages = [
        (i, i, "small", f"own {i}" + "\non two" * (i < 2) + "\non three" * (i < 3))
        for i in range(30)
    ]
    df = table(spark, _PAGES_SCHEMA, [*pages, (30, 30, "single", "alone")]).selectExpr(
        "*", "'mine' AS removed_lines"
    )
    rows = collect_sorted_rows(remove_boilerplate(df, "host", "page_id"), "at")
    assert [row["removed_lines"] for row in rows] == [1] * 3 + [0] * 28
    assert rows[0]["text"] == "own 0\non two"


def test_empty_input_returns_empty_output(spark):
    assert remove_boilerplate(
        table(spark, _PAGES_SCHEMA, []), "host", "page_id"
    ).isEmpty()
