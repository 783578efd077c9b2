"""Test the toxicity and quality classifiers on held-out texts. All insults and junk texts are synthetic."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from cyclewatch.llm.characters import CharacterBatch
from cyclewatch.llm.quality import Condition, RuleEnsemble, score_quality, train_quality
from cyclewatch.llm.text_statistics import text_statistics
from cyclewatch.llm.toxicity import (
    ToxicityModel,
    _hash_terms,
    score_toxicity,
    train_toxicity,
)
from cyclewatch.llm.training import (
    fit_lasso,
    sample_labelled_documents,
    sigmoid,
    softplus,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    get_executed_plan,
    random_prose,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    random_words,
)

_INSULTS = ["zork", "blargh", "quux", "snarfblat", "snarfblats", "wixx"]


def _random_insult(rng: random.Random) -> str:
    return " ".join(rng.sample([*random_words(rng, 5), *rng.sample(_INSULTS, 2)], 7))


def _make_labels(spark, label_column, values):
    return table(spark, f"doc_id bigint, {label_column} int", enumerate(values))


@pytest.fixture(scope="module")
def toxicity(spark):
    """Return a toxicity model trained with 4% label noise."""
    rng = random.Random(12)
    labels = [i % 5 == 0 for i in range(800)]
    texts = [
        f"{random_prose(rng, 4)} {_random_insult(rng) * is_toxic}. {random_prose(rng, 3)}"
        for is_toxic in labels
    ]
    noisy_labels = [int(is_toxic != (rng.random() < 0.04)) for is_toxic in labels]
    return train_toxicity(
        make_documents(spark, texts), _make_labels(spark, "toxic", noisy_labels)
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, toxicity):
    rng = random.Random(13)
    insults_by_doc = [
        [_random_insult(rng).upper() for _ in range(i % 3)] for i in range(150)
    ]
    texts = [
        "😀 "
        + random_prose(rng, 3)
        + "".join(f" {insult}! {random_prose(rng, 2)}" for insult in insults)
        for insults in insults_by_doc
    ]
    for row, insults in zip(
        collect_sorted_rows(
            score_toxicity(
                make_documents(spark, texts), toxicity, sentence_threshold=0.5
            )
        ),
        insults_by_doc,
    ):
        assert (row["toxicity"] >= 0.5) == bool(insults)
        assert [
            row["text"][span["start"] : span["end"]] for span in row["toxic_sentences"]
        ] == insults


def test_toxicity_is_noisy_or_of_sentence_scores_regardless_of_length(spark, toxicity):
    benign_text = "Nothing to see here. " * 100_000
    texts = [
        None,
        "",
        "...",
        benign_text,
        benign_text + "zork quux",
        "zork",
        "zork\nblargh. zork",
    ]
    corpus = with_conflicting_columns(make_documents(spark, texts))
    scored_df = score_toxicity(corpus.union(corpus), toxicity, sentence_threshold=0)
    rows = collect_sorted_rows(scored_df)[::2]
    assert [row["toxicity"] >= 0.5 for row in rows[:5]] == [
        False,
        False,
        False,
        False,
        True,
    ]
    assert len({row["toxicity"] for row in rows[:4]}) == 1
    for row in rows:
        benign_prob = (1 - rows[0]["toxicity"]) * math.prod(
            1 - span["score"] for span in row["toxic_sentences"]
        )
        assert row["toxicity"] == pytest.approx(1 - benign_prob)
    assert_conflicting_columns_preserved(rows)
    plan = get_executed_plan(score_toxicity(corpus, toxicity))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_toxicity_matches_reference_sum_of_word_and_stem_weights(spark):
    weights = {("zork", 0): 2.0, ("snar", 1): 1.5, ("blarg", 2): 0.7, ("ba", 0): 0.1}
    hashes = [_hash_terms(CharacterBatch([term]))[1][0, kind] for term, kind in weights]
    model = ToxicityModel(np.array(hashes), np.array(list(weights.values())), leak=-4.0)

    def compute_expected_score(text: str) -> float:
        benign_prob = 1 / (1 + math.exp(-4))
        for sentence in re.split(r"[.!?\n]", text.lower()):
            terms = [
                term
                for word in sentence.split()
                for term in ((word, 0), (word[:4], 1), (word[:5], 2))
            ]
            benign_prob *= (1 + math.exp(-3)) / (
                1 + math.exp(sum(weights.get(term, 0) for term in terms) - 3)
            )
        return 1 - benign_prob

    rng = random.Random(20)
    texts = [
        " ".join(
            f"{random_prose(rng, 2)} {_random_insult(rng).title()}!"
            for _ in range(i % 4)
        )
        for i in range(80)
    ]
    scores = [
        row["toxicity"]
        for row in collect_sorted_rows(
            score_toxicity(make_documents(spark, texts), model)
        )
    ]
    assert scores == pytest.approx(list(map(compute_expected_score, texts)))


def test_quality_matches_reference_rules_including_boundary_values(spark):
    is_long = Condition("words", True, 10)
    is_varied = Condition("distinct_word_share", True, 0.5)
    model = RuleEnsemble(
        -1.0,
        {(is_long, is_varied): 2.0, (Condition("mean_word_length", False, 4),): -0.5},
    )

    def compute_expected_score(words: list[str]) -> float:
        logit = (
            -1
            + 2 * (len(words) > 10 and 2 * len(set(words)) > len(words))
            - (len("".join(words)) <= 4 * len(words)) / 2
        )
        return 1 / (1 + math.exp(-logit))

    rng = random.Random(21)
    word_lists = [random_words(rng, rng.randint(8, 14), "ba de") for _ in range(300)]
    corpus = make_documents(spark, map(" ".join, word_lists)).selectExpr(
        "*", "'mine' AS quality_score"
    )
    scores = [
        row["quality_score"]
        for row in collect_sorted_rows(score_quality(corpus, model))
    ]
    assert scores == pytest.approx(list(map(compute_expected_score, word_lists)))


def _random_junk_text(rng: random.Random) -> str:
    words = random_words(rng, rng.randint(20, 80))
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(sorted(words[:4] * 15)),
            "$$$ ".join(words),
        ]
    )


def test_sparse_rules_separate_prose_from_junk_and_scores_match_logistic_model(spark):
    rng = random.Random(14)
    labels = [i % 4 > 0 for i in range(700)]
    texts = [
        random_prose(rng, rng.randint(2, 20)) if is_prose else _random_junk_text(rng)
        for is_prose in labels
    ]
    corpus = with_conflicting_columns(
        make_documents(spark, [*texts, None, " \n", random_prose(rng, 50_000)])
    )
    model = train_quality(
        corpus, _make_labels(spark, "quality", [*map(int, labels[:400]), None, 7])
    )
    assert 0 < len(model.weights) < 40
    assert " IF " in str(model)

    scored_df = score_quality(corpus, model)
    rows = collect_sorted_rows(scored_df)
    assert (
        np.mean(
            [
                (row["quality_score"] >= 0.7) == label
                for row, label in zip(rows[400:], labels[400:])
            ]
        )
        >= 0.98
    )
    for row in rows[:700]:
        matched_weights = [
            weight
            for rule, weight in model.weights.items()
            if all(cond.holds(row["statistics"]) for cond in rule)
        ]
        assert row["quality_score"] == pytest.approx(
            sigmoid(model.intercept + sum(matched_weights))
        )
    assert [row["quality_score"] for row in rows[700:702]] == [0, 0]
    assert rows[-1]["statistics"]["words"] == len(rows[-1]["text"].split())
    assert_conflicting_columns_preserved(rows)
    assert get_executed_plan(scored_df).count("ArrowEvalPython") == 1


def test_text_statistics_match_hand_computed_values(spark):
    corpus = make_documents(spark, ["x y z", "Go go GO go, 42%!\n\ngo go go"]).coalesce(
        1
    )
    stats_df = corpus.select("doc_id", text_statistics("text").alias("found"))
    assert collect_sorted_rows(stats_df)[1]["found"] == pytest.approx(
        {
            "words": 8,
            "mean_word_length": 19 / 8,
            "short_word_share": 7 / 8,
            "words_per_line": 4,
            "letter_share": 14 / 19,
            "upper_case_share": 3 / 14,
            "digit_share": 2 / 19,
            "symbol_share": 1 / 19,
            "stops_per_word": 1 / 8,
            "pauses_per_word": 1 / 8,
            "distinct_word_share": 3 / 8,
            "top_word_share": 6 / 8,
            "echoed_word_share": 4 / 8,
            "repeated_trigram_share": 1 / 6,
        }
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], (0.1, 0.5)), ([0, 0, 0], (0.025, 0.125)), ([1, 0, None], (0.5, 0.5))],
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, values, expected):
    corpus = make_documents(spark, ["a", "b", "c"])
    toxicity_model = train_toxicity(corpus, _make_labels(spark, "toxic", values))
    quality_model = train_quality(corpus, _make_labels(spark, "quality", values))
    rows = collect_sorted_rows(
        score_quality(score_toxicity(corpus, toxicity_model), quality_model)
    )
    ((toxicity_score, quality_score),) = {
        (row["toxicity"], row["quality_score"]) for row in rows
    }
    assert (toxicity_score, quality_score) == pytest.approx(expected, abs=1e-3)
    assert score_quality(
        score_toxicity(make_documents(spark, []), toxicity_model), quality_model
    ).isEmpty()


def test_sampling_respects_row_and_size_limits_without_truncating_texts(spark):
    corpus = make_documents(spark, ["x" * 1_000, *["y" * 10] * 49])
    labels = _make_labels(spark, "toxic", [1] * 500)
    assert (
        sample_labelled_documents(
            corpus.union(corpus), labels.union(labels), "toxic", 20
        ).count()
        == 20
    )
    assert [
        row["text"]
        for row in collect_sorted_rows(
            sample_labelled_documents(corpus, labels, "toxic", 50, 75)
        )
    ] == ["y" * 10] * 7


def test_lasso_fit_satisfies_optimality_conditions(caplog):
    rng = np.random.default_rng(15)
    design_matrix = np.column_stack([np.ones(300), rng.normal(size=(300, 12))])
    labels = rng.random(300) < sigmoid(
        2 * design_matrix[:, 1] - design_matrix[:, 2] + 0.5
    )

    def objective(weights):
        logits = design_matrix @ weights
        return (softplus(logits) - labels * logits).sum(), (
            sigmoid(logits) - labels
        ) @ design_matrix

    weights = fit_lasso(objective, np.zeros(13), 15.0)
    gradient = objective(weights)[1]
    nonzero_indices = np.flatnonzero(weights)
    assert nonzero_indices.tolist() == [0, 1, 2]
    np.testing.assert_allclose(gradient[nonzero_indices], [0, -15, 15], atol=0.01)
    assert np.abs(gradient).max() < 15.01
    assert not caplog.text
    fit_lasso(objective, np.zeros(13), 15.0, steps=2)
    assert "has not converged" in caplog.text
