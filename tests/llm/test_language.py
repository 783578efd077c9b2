"""Tests for language identification using synthetic languages."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cyclewatch.llm.characters import CharacterBatch, lengths_to_offsets
from cyclewatch.llm.language import (
    _hash_ngrams,
    _get_script_id,
    viterbi_decode,
    identify_languages,
    train_languages,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    random_words,
)

_SYLLABLES = {
    "aa": "ta ke mi no ru sha",
    "bb": "sch ung ein ber keit ta",
    "cy": "да не ко ми ст",
    "zh": "的 一 是 不 了",
}
_EXAMPLES_SCHEMA = "lang string, text string"


def _random_text(rng: random.Random, language: str, count: int) -> str:
    return " ".join(random_words(rng, count, _SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    examples = [
        (language, _random_text(rng, language, 60))
        for language in [*_SYLLABLES, "bb"] * 20
    ]
    return train_languages(
        table(
            spark,
            _EXAMPLES_SCHEMA,
            [*examples, (None, "unlabelled"), ("aa", None), ("aa", "")],
        )
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 4),
    st.integers(0, 1_000),
)
def test_viterbi_returns_highest_scoring_path(lengths, penalty, seed):
    offsets = lengths_to_offsets(lengths)
    scores = (
        np.random.default_rng(seed).integers(-5, 1, (3, offsets[-1])).astype(np.float32)
    )
    states = viterbi_decode(scores, offsets, penalty)
    for start, end in itertools.pairwise(offsets):
        paths = np.array(
            [states[start:end], *itertools.product(range(3), repeat=end - start)], int
        )
        totals = scores[paths, np.arange(start, end)].sum(axis=1) - penalty * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert totals[0] == totals.max()


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(17)
    languages = [*_SYLLABLES] * 40
    texts = [
        _random_text(rng, language, rng.randint(4, 30)).upper()
        for language in languages
    ]
    assert [
        row["language"]
        for row in collect_sorted_rows(
            identify_languages(make_documents(spark, texts), model)
        )
    ] == languages


def test_segments_mixed_text_without_splitting_on_isolated_word(spark, model):
    parts = [
        ("aa", "kemi noru ung shake miru keno"),
        ("bb", "berkeit einung schein ungber"),
        ("cy", "да"),
    ]
    text = "😀 " + ", ".join(part for _, part in parts) + "的."
    (row,) = collect_sorted_rows(
        identify_languages(make_documents(spark, [text]), model)
    )
    spans = [
        (span["language"], text[span["start"] : span["end"]])
        for span in row["language_spans"]
    ]
    assert spans == [*parts, ("zh", "的")]
    assert (row["language"], row["language_score"]) == ("bb", pytest.approx(25 / 52))


def test_spans_match_brute_force_word_labelling(spark, model):
    def score_word(word: str) -> np.ndarray:
        total = (
            sum(
                model.grams[bucket]
                for buckets in _hash_ngrams(CharacterBatch([word]))
                for bucket in buckets[:-1]
            )
            / 3
        )
        script_mask = model.scripts[_get_script_id(word[0])]
        return np.where(
            script_mask, np.maximum(total - total.max(), -1.5 * len(word)), -np.inf
        )

    def find_best_spans(words: list[str]) -> list[tuple[str, str]]:
        scores = np.array(list(map(score_word, words)))
        paths = np.array(list(itertools.product(range(4), repeat=6)))
        totals = (
            model.priors[paths[:, 0]]
            + scores[np.arange(6), paths].sum(1)
            - 10 * (np.diff(paths) != 0).sum(1)
        )
        runs = itertools.groupby(
            zip(paths[totals.argmax()], words), lambda pair: pair[0]
        )
        return [
            (model.languages[state], " ".join(word for _, word in run))
            for state, run in runs
        ]

    rng = random.Random(19)
    texts = [
        " ".join(_random_text(rng, rng.choice(["aa", "bb", "cy"]), 2) for _ in range(3))
        for _ in range(60)
    ]
    for row in collect_sorted_rows(
        identify_languages(
            make_documents(spark, texts).selectExpr("*", "1 AS language_spans"), model
        )
    ):
        spans = [
            (span["language"], row["text"][span["start"] : span["end"]])
            for span in row["language_spans"]
        ]
        assert spans == find_best_spans(row["text"].split())


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(18)
    long_text = _random_text(rng, "bb", 2_000) + " " + _random_text(rng, "aa", 60_000)
    corpus_df = with_conflicting_columns(
        make_documents(
            spark, [None, "", "12 ½ ?!", "́", "ελληνικά", "да的的", long_text]
        )
    )
    rows = collect_sorted_rows(identify_languages(corpus_df.union(corpus_df), model))[
        ::2
    ]
    assert [row["language"] for row in rows] == ["und"] * 4 + ["bb", "cy", "aa"]
    assert [row["language_score"] for row in rows[:6]] == [0] * 5 + [0.5]
    assert [len(row["language_spans"]) for row in rows] == [0, 0, 0, 0, 1, 2, 2]
    assert_conflicting_columns_preserved(rows)
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_empty_model_returns_undetermined_and_too_many_languages_raises(spark):
    (row,) = collect_sorted_rows(
        identify_languages(
            make_documents(spark, ["text"]),
            train_languages(table(spark, _EXAMPLES_SCHEMA, [])),
        )
    )
    assert (row["language"], row["language_score"], row["language_spans"]) == (
        "und",
        0,
        [],
    )
    with pytest.raises(ValueError, match="more than 1"):
        train_languages(
            table(spark, _EXAMPLES_SCHEMA, [("a", "x"), ("b", "y")]), max_languages=1
        )
