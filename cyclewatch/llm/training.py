"""Shared classifier training utilities: bounded sampling of labelled documents and L1-regularised fitting."""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.frames import store

_log = logging.getLogger(__name__)

MAX_EXAMPLES = 20_000
MAX_CHARACTERS = 100_000_000


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_characters: int | None = None,
) -> DataFrame:
    """Sample up to `max_examples` documents (`doc_id`, `text`, `label`), with at most `max_characters` in total.

    Sampling is by a hash of the id, so it is deterministic, and texts are never truncated. Null ids and labels
    other than 0 and 1 are dropped. Rows are deduplicated by id, keeping the maximum label and text.
    """
    sample_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    valid_labels_df = labels.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    ).where("label IN (0, 1)")
    valid_labels_df = valid_labels_df.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    texts_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = store(
        texts_df.groupBy("doc_id", "label").agg(F.max("text").alias("text")), "sample"
    )
    if max_characters is None:
        return sample_df
    sizes_df = sample_df.select(
        "doc_id", F.zeroifnull(F.length("text")).alias("size")
    ).where(F.col("size") <= max_characters)
    cumulative_sizes_df = sizes_df.withColumn(
        "filled",
        F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy(*sample_order)),
    )
    return sample_df.join(
        F.broadcast(cumulative_sizes_df.where(F.col("filled") <= max_characters)),
        "doc_id",
        "left_semi",
    )


def softplus(values: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0.0, values)


def sigmoid(values: np.ndarray | float) -> np.ndarray:
    return np.exp(-softplus(-values))


def fit_lasso(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_weights: np.ndarray,
    penalty: float,
    nonnegative: bool = False,
    steps: int = 2_000,
) -> np.ndarray:
    """Minimise `objective`, which returns a loss and its gradient, plus `penalty` times the L1 norm of the weights.

    The first weight is the intercept, which is neither penalised nor constrained to be non-negative. Uses
    accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) with backtracking and restarts.
    If the fit has not converged after `steps` iterations, logs a warning and returns the latest weights.
    """
    penalties = np.r_[0.0, np.full(len(initial_weights) - 1, penalty)]
    lower_bounds = np.r_[
        -np.inf, np.full(len(initial_weights) - 1, 0.0 if nonnegative else -np.inf)
    ]
    weights = initial_weights
    lookahead = initial_weights
    step_size = 1.0
    steps_since_restart = 0
    for _ in range(steps):
        loss, gradient = objective(lookahead)
        while True:
            candidate = lookahead - step_size * gradient
            candidate = np.maximum(
                np.sign(candidate)
                * np.maximum(np.abs(candidate) - step_size * penalties, 0.0),
                lower_bounds,
            )
            delta = candidate - lookahead
            if (
                objective(candidate)[0]
                <= loss + gradient @ delta + delta @ delta / (2 * step_size) + 1e-9
            ):
                break
            step_size /= 2
        if np.abs(delta).max() < 1e-3 * step_size:
            return candidate
        steps_since_restart = (
            0 if delta @ (candidate - weights) < 0 else steps_since_restart + 1
        )
        weights, lookahead = candidate, np.maximum(
            candidate
            + steps_since_restart / (steps_since_restart + 3) * (candidate - weights),
            lower_bounds,
        )
        step_size *= 1.1
    _log.warning(
        "The fit of %d weights has not converged after %d steps.", len(weights), steps
    )
    return weights
