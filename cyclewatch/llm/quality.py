"""An interpretable text quality classifier based on RuleFit (Friedman and Popescu, 2008).

Gradient-boosted trees are trained on text statistics, and the path to each node becomes a rule
such as `symbol_share > 0.04 AND words <= 90`. Lasso logistic regression selects a sparse subset of
the rules, which is compiled into a single column expression.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.frames import pack_row, unpack_row
from cyclewatch.llm.text_statistics import STATISTICS, text_statistics
from cyclewatch.llm.training import (
    MAX_EXAMPLES,
    fit_lasso,
    sample_labelled_documents,
    sigmoid,
    softplus,
)

_LEARNING_RATE = 0.5
_STATISTICS_PER_SPLIT = 5
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    statistic: str
    above: bool
    limit: float

    def holds(self, statistics: dict[str, np.ndarray] | Column) -> np.ndarray | Column:
        value = statistics[self.statistic]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:.6g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(
    rule: Rule, statistics: dict[str, np.ndarray] | Column
) -> np.ndarray | Column:
    return functools.reduce(
        operator.and_, (condition.holds(statistics) for condition in rule)
    )


def _balanced_sum(terms: list[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds of good quality: an intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as a column expression over a struct of statistics."""
        terms = [
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        rules = [
            f"{weight:+.3f} IF {' AND '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its threshold, midway between adjacent values."""
    order = np.argsort(values, kind="stable")
    values, left_counts = values[order], np.arange(1, len(values))
    gains = (
        np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
        * len(values)
        / (left_counts * left_counts[::-1])
    )
    gains[
        (values[1:] == values[:-1])
        | (np.minimum(left_counts, left_counts[::-1]) < _MIN_LEAF_ROWS)
    ] = 0
    best = gains.argmax()
    return gains[best], float(values[best : best + 2].mean())


def _grow_tree_paths(
    statistics: dict[str, np.ndarray],
    residuals: np.ndarray,
    rows: np.ndarray,
    depth: int,
    rng: np.random.Generator,
    path: Rule = (),
) -> Iterator[tuple[Rule, float]]:
    """Grow a regression tree, yielding the decision path and mean residual of each leaf."""
    if len(path) < depth and len(rows) >= 2 * _MIN_LEAF_ROWS:
        names = rng.choice(STATISTICS, _STATISTICS_PER_SPLIT, replace=False).tolist()
        gain, threshold, name = max(
            (*_find_best_split(statistics[name][rows], residuals[rows]), name)
            for name in names
        )
        if gain > 1e-9:
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                child_rows = rows[condition.holds(statistics)[rows]]
                yield from _grow_tree_paths(
                    statistics, residuals, child_rows, depth, rng, (*path, condition)
                )
            return
    yield path, residuals[rows].mean() if len(rows) else 0.0


def _fit_boosted_rules(
    statistics: dict[str, np.ndarray],
    targets: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
    seed: int,
) -> list[Rule]:
    """Fit gradient-boosted trees and return the distinct paths to their nodes as rules, shortest first."""
    rng = np.random.default_rng(seed)
    logits = np.full(len(targets), prior)
    rules = set()
    for _ in range(trees):
        rows = rng.permutation(len(targets))[: -(-2 * len(targets) // 3)]
        for path, leaf_value in _grow_tree_paths(
            statistics, targets - sigmoid(logits), rows, depth, rng
        ):
            rules.update(
                tuple(sorted(path[: length + 1])) for length in range(len(path))
            )
            logits += (
                _LEARNING_RATE
                * leaf_value
                * (_evaluate_rule(path, statistics) if path else 1)
            )
    return sorted(rules, key=lambda rule: (len(rule), rule))


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    trees: int = 60,
    depth: int = 3,
    penalty: float = 0.03,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> RuleEnsemble:
    """Train a rule ensemble on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, and 0 or 1 in `label_col`).

    Training uses full-text statistics from at most `max_examples` documents; see `sample_labelled_documents`
    for null and duplicate handling. The L1 penalty is `penalty` times the square root of the sample size.
    If either class is missing, the model has no rules and always predicts the smoothed positive rate.
    """
    sample = sample_labelled_documents(documents, labels, label_col, max_examples)
    with_statistics = sample.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    table: pa.Table = (
        with_statistics.select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    targets = table["label"].to_numpy()
    prior = float(np.log((targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5)))

    # Deduplicate rules by coverage, keeping the shortest, then group examples that match the same rules.
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in _fit_boosted_rules(statistics, targets, prior, trees, depth, seed):
        rules_by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, statistics)).tobytes(), rule
        )
    rules = list(rules_by_coverage.values())
    if not rules:
        return RuleEnsemble(prior, {})
    rule_matches = np.column_stack(
        [
            np.ones(len(targets), bool),
            *(_evaluate_rule(rule, statistics) for rule in rules),
        ]
    )
    _, unique_indices, group_ids = np.unique(
        np.packbits(rule_matches, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    design_matrix = rule_matches[unique_indices].astype(float)
    counts = np.bincount(group_ids)
    positive_counts = np.bincount(group_ids, targets)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ weights
        loss = counts @ softplus(logits) - positive_counts @ logits
        return loss, (counts * sigmoid(logits) - positive_counts) @ design_matrix

    intercept, *weights = fit_lasso(
        objective, np.r_[prior, np.zeros(len(rules))], penalty * len(targets) ** 0.5
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add `quality_score`, from 0 to 1, and the `statistics` used to compute it.

    Each row is scored on its full text without a shuffle, so duplicate rows are preserved and other
    columns may be null. Text that is null or has no words scores 0. Output columns overwrite existing
    columns of the same name. Empty input produces an empty result.
    """
    statistics = F.col("statistics")
    score = F.when(statistics["words"] > 0, model.probability(statistics)).otherwise(
        0.0
    )
    return unpack_row(
        pack_row(documents, statistics=text_statistics("text")),
        quality_score=score,
        statistics=statistics,
    )
