"""Tests for the pipeline on a synthetic corpus with an injected test case for each stage."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from cyclewatch.llm.frames import store
from cyclewatch.llm.queries import read_corpus
from cyclewatch.sources.tables import table_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    random_prose,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)


def _write_corpus(spark, folder, documents, labels, benchmark) -> str:
    tables = {
        "documents": with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, documents)
        ).selectExpr("*", "1 toxicity", "2 leaks"),
        "labels": table(spark, "doc_id bigint, toxic int", labels),
        "benchmark": table(spark, "item_id bigint, text string", benchmark),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(folder), name))
    return str(folder)


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    rng = random.Random(19)
    texts = [random_prose(rng, 12) for _ in range(150)]
    benchmark_text = random_prose(rng, 4)
    toxic_ids = range(100, 130)
    for i in toxic_ids:
        texts[i] += " You zork."
    texts[1], texts[2], texts[3] = (
        texts[0],
        texts[0] + " The end.",
        f"{texts[3]} {benchmark_text}",
    )
    texts[4:7] = None, "", "Subscribe now"
    texts[7] = random_prose(rng, 5_000)
    raw_texts = [
        f"{text}\nSubscribe now" if i > 20 else text for i, text in enumerate(texts)
    ]
    rows = [
        (i, text, None, ["a", "b", None][i % 3], text and len(text) or None)
        for i, text in enumerate(raw_texts)
    ]
    labels = [(i, int(i in toxic_ids)) for i in range(150)]
    folder = _write_corpus(
        spark, tmp_path, [*rows, rows[30]], labels, [(1, benchmark_text)]
    )

    docs = read_corpus(spark, folder, "documents")
    expected_dtypes = docs.dtypes
    remaining_ids = sorted([*range(150), 30])
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, [6], [1, 2, 30], [3]]
    ):
        docs = store(stage(spark, docs, folder), name)
        for i in removed_ids:
            remaining_ids.remove(i)
        assert docs.dtypes == expected_dtypes
        assert [row["doc_id"] for row in collect_sorted_rows(docs)] == remaining_ids
    filtered_rows = collect_sorted_rows(docs)
    assert [(row["text"], row["n_chars"] or 0) for row in filtered_rows] == [
        (texts[i], len(texts[i] or "")) for i in remaining_ids
    ]

    def count_source_a_words(documents: list[dict]) -> int:
        return sum(
            len((row["text"] or "").split())
            for row in documents
            if row["source"] == "a"
        )

    mixed_rows = collect_sorted_rows(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    assert count_source_a_words(mixed_rows) == pytest.approx(
        3 * count_source_a_words(filtered_rows)
    )
    assert {(row["toxicity"], row["leaks"]) for row in mixed_rows} == {(1, 2)}
    assert_conflicting_columns_preserved(mixed_rows)


def test_each_stage_handles_nulls_and_duplicates_as_documented(spark, tmp_path):
    texts = [
        (None, None),
        (None, ""),
        (1, None),
        (2, " "),
        (3, "once"),
        (3, "once"),
        (3, "other"),
        (None, "nameless"),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    folder = _write_corpus(
        spark, tmp_path, rows, [(None, 1), (3, None)], [(None, None), (1, "")]
    )
    docs = read_corpus(spark, folder, "documents").selectExpr("*", "'mine' AS copy")
    results = [
        collect_sorted_rows(stage(spark, docs, folder))
        for _, stage in corpus_pipeline.STAGES
    ]
    output_counts = [
        Counter((row["doc_id"], row["text"]) for row in result) for result in results
    ]
    assert [Counter(texts) - counts for counts in output_counts] == [
        {},
        {(3, "once"): 2},
        {(3, "once"): 2},
        {},
        {},
    ]
    assert sorted(row["copy"] for row in results[-1]) == [1] * 7 + [2]


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, _write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
