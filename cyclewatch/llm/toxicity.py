"""Toxicity scoring with multiple-instance learning: sentence scores are learned from document labels.

A document is toxic if any of its sentences is, so its score is the noisy-OR of the sentence scores:
1 - (1 - leak) * product of (1 - sentence score). A sentence's score is a logistic function of the
weights of its words and word stems, shifted to be exactly zero when none has a weight. Length alone
therefore never makes a document toxic, and since weights are non-negative, padding cannot mask toxic text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.characters import (
    CharacterBatch,
    TextSpans,
    is_letter_or_mark,
    build_list_array,
    lower_case,
    offsets_to_parent_indices,
    build_struct_array,
    make_text_udf,
)
from cyclewatch.llm.frames import pack_row, store, unpack_row
from cyclewatch.llm.training import (
    MAX_CHARACTERS,
    MAX_EXAMPLES,
    fit_lasso,
    sample_labelled_documents,
    sigmoid,
    softplus,
)

_SENTENCE_ENDS = ".!?\n…。！？"
_STEM_LENGTHS = (4, 5)
_NO_TERM = 0
_MIN_DOCUMENT_FREQUENCY = 3
# A sentence's logit before term weights are added. A negative value makes terms in a sentence reinforce each other.
_BASELINE_LOGIT = -3.0
_REFIT_PENALTY = 0.02
_SCORES_SCHEMA = (
    "score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected word and stem hashes, their weights, and the logit of a document with no matching terms."""

    terms: np.ndarray
    weights: np.ndarray
    leak: float


def _hash_terms(characters: CharacterBatch) -> tuple[TextSpans, np.ndarray]:
    """Return the word spans and a matrix with one row per word, holding the hashes of the word and its stems."""
    words = characters.runs(
        characters.mapped(lambda char: is_letter_or_mark(char) or char.isdigit())
    )
    terms = np.column_stack(words.hashes(lower_case, _STEM_LENGTHS)).view(np.int64)
    return words, np.where(
        (words.ends - words.starts)[:, None] >= [1, *_STEM_LENGTHS], terms, _NO_TERM
    )


def _find_term_occurrences(
    characters: CharacterBatch, vocabulary: np.ndarray
) -> tuple[TextSpans, np.ndarray, np.ndarray]:
    """Return the sentences containing a vocabulary term, and the sentence and term index of each occurrence."""
    words, terms = _hash_terms(characters)
    term_indices = (
        pc.index_in(pa.array(terms.ravel()), pa.array(vocabulary, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    occurrences = np.flatnonzero(term_indices >= 0)
    boundaries = np.r_[
        0, np.flatnonzero(characters.mapped(lambda char: char in _SENTENCE_ENDS))
    ]
    next_boundaries = np.searchsorted(
        boundaries, words.starts[occurrences // terms.shape[1]], side="right"
    )
    next_boundaries, sentence_indices = np.unique(next_boundaries, return_inverse=True)
    start_indices, end_indices = (
        np.searchsorted(words.starts, boundaries[indices])
        for indices in (next_boundaries - 1, next_boundaries)
    )
    return (
        TextSpans(characters, words.starts[start_indices], words.ends[end_indices - 1]),
        sentence_indices,
        term_indices[occurrences],
    )


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that each sentence is non-toxic. These are additive under noisy-OR."""
    return softplus(_BASELINE_LOGIT + weight_sums) - softplus(_BASELINE_LOGIT)


def _select_candidate_terms(
    sample_df: DataFrame, num_toxic: int, num_clean: int
) -> np.ndarray:
    """Select statistically significant terms that are at least twice as frequent in toxic documents as in clean ones.

    Among m terms, a G statistic rarely exceeds 2 ln m by chance (Foster and George, 1994).
    """

    def extract_distinct_terms(characters: CharacterBatch) -> pa.Array:
        words, terms = _hash_terms(characters)
        terms_by_doc = np.split(terms.ravel(), words.offsets[1:-1] * terms.shape[1])
        return pa.array(
            [
                pc.unique(pa.array(doc_terms[doc_terms != _NO_TERM])).to_numpy()
                for doc_terms in terms_by_doc
            ],
            pa.list_(pa.int64()),
        )

    def compute_g_component(
        observed: Column, marginal_total: Column, class_size: int
    ) -> Column:
        return F.when(
            observed > 0,
            2
            * observed
            * F.log(observed * (num_toxic + num_clean) / (marginal_total * class_size)),
        ).otherwise(0.0)

    term = F.explode(
        make_text_udf(extract_distinct_terms, "array<bigint>")("text")
    ).alias("term")
    counts_df = (
        sample_df.select("label", term)
        .groupBy("term")
        .agg(F.sum("label").alias("bad"), F.count("*").alias("all"))
    )
    counts_df = store(
        counts_df.where(F.col("all") >= _MIN_DOCUMENT_FREQUENCY), "term-counts"
    )
    toxic_with_term = F.col("bad")
    total_with_term = F.col("all")
    clean_with_term = total_with_term - toxic_with_term
    total_without_term = num_toxic + num_clean - total_with_term
    g_statistic = (
        compute_g_component(toxic_with_term, total_with_term, num_toxic)
        + compute_g_component(clean_with_term, total_with_term, num_clean)
        + compute_g_component(
            num_toxic - toxic_with_term, total_without_term, num_toxic
        )
        + compute_g_component(
            num_clean - clean_with_term, total_without_term, num_clean
        )
    )
    candidates_df = counts_df.where(
        (toxic_with_term * num_clean >= 2 * clean_with_term * num_toxic)
        & (g_statistic >= 2 * math.log(1 + counts_df.count()))
    )
    return (
        candidates_df.orderBy(g_statistic.desc(), "term")
        .select("term")
        .toArrow()["term"]
        .to_numpy()
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    penalty: float = 1.0,
    max_examples: int = MAX_EXAMPLES,
    max_characters: int = MAX_CHARACTERS,
) -> ToxicityModel:
    """Train a sentence scorer on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, 0 or 1 in `label_col`).

    Training uses a sample of at most `max_examples` untruncated texts and `max_characters` characters; see
    `sample_labelled_documents` for null and duplicate handling. All terms in the sample are screened in Spark,
    and only occurrences of candidate terms are collected to the driver. The L1 `penalty` selects among the
    candidates, and the selected terms are refitted with a minimal penalty. If either class has no examples,
    the model scores every text with the smoothed fraction of toxic documents.
    """
    sample_df = sample_labelled_documents(
        documents, labels, label_col, max_examples, max_characters
    )
    num_toxic, num_clean = sample_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    prior_logit = float(np.log((num_toxic + 0.1) / (num_clean + 0.9)))
    if not (num_toxic and num_clean):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior_logit)
    vocabulary = _select_candidate_terms(sample_df, num_toxic, num_clean)

    def extract_occurrences(characters: CharacterBatch) -> pa.Array:
        sentences, sentence_indices, term_indices = _find_term_occurrences(
            characters, vocabulary
        )
        is_new_sentence = np.diff(sentence_indices, prepend=-1) > 0
        return build_list_array(
            offsets_to_parent_indices(sentences.offsets)[sentence_indices],
            len(characters),
            build_struct_array(opens=is_new_sentence, term=term_indices),
        )

    occurrences = make_text_udf(
        extract_occurrences, "array<struct<opens: boolean, term: int>>"
    )("text")
    bags = (
        sample_df.select("doc_id", "label", occurrences.alias("uses"))
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic, occurrences = bags["label"].to_numpy() == 1, bags["uses"].combine_chunks()
    is_new_sentence, term_indices = (
        field.to_numpy(zero_copy_only=False)
        for field in occurrences.flatten().flatten()
    )
    sentence_indices = np.cumsum(is_new_sentence) - 1
    bag_indices = occurrences.value_parent_indices().to_numpy()[is_new_sentence]
    active_mask = np.ones(len(vocabulary))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        weight_sums = np.bincount(
            sentence_indices, weights[1:][term_indices], len(bag_indices)
        )
        doc_hazards = (
            softplus(weights[0])
            + np.bincount(bag_indices, _compute_hazards(weight_sums), len(bags))
            + 1e-12
        )
        probabilities = -np.expm1(-doc_hazards)
        hazard_gradient = np.where(is_toxic, 1 - 1 / probabilities, 1.0)
        term_gradient = np.bincount(
            term_indices,
            (hazard_gradient[bag_indices] * sigmoid(_BASELINE_LOGIT + weight_sums))[
                sentence_indices
            ],
            len(vocabulary),
        )
        loss = np.where(is_toxic, -np.log(probabilities), doc_hazards).sum()
        return (
            loss,
            np.r_[
                hazard_gradient.sum() * sigmoid(weights[0]), term_gradient * active_mask
            ],
        )

    weights = fit_lasso(
        objective,
        np.r_[prior_logit, -_BASELINE_LOGIT * active_mask],
        penalty,
        nonnegative=True,
    )
    active_mask = weights[1:] > 0
    weights = fit_lasso(objective, weights, _REFIT_PENALTY, nonnegative=True)
    is_selected = weights[1:] > 0
    return ToxicityModel(
        vocabulary[is_selected], weights[1:][is_selected], float(weights[0])
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, and the `toxic_sentences` scoring at or above `sentence_threshold`.

    Each sentence has a `score` and a span, `text[start:end]` in code points. Texts are scored row by row,
    without truncation or a shuffle, so duplicate rows are preserved and other columns may be null. A null
    or empty text gets the model's leak probability and no sentences. Input columns with the same names as
    the output columns are overwritten, and empty input returns an empty DataFrame.
    """

    def score_batch(characters: CharacterBatch) -> pa.Array:
        sentences, sentence_indices, term_indices = _find_term_occurrences(
            characters, model.terms
        )
        text_indices = offsets_to_parent_indices(sentences.offsets)
        sentence_hazards = _compute_hazards(
            np.bincount(
                sentence_indices, model.weights[term_indices], len(text_indices)
            )
        )
        doc_hazards = softplus(model.leak) + np.bincount(
            text_indices, sentence_hazards, len(characters)
        )
        text_offsets = characters.offsets[text_indices]
        sentence_scores = -np.expm1(-sentence_hazards)
        is_toxic = sentence_scores >= sentence_threshold
        spans = build_struct_array(
            start=sentences.starts - text_offsets,
            end=sentences.ends - text_offsets,
            score=sentence_scores,
        )
        toxic_spans = build_list_array(
            text_indices[is_toxic], len(characters), spans.filter(pa.array(is_toxic))
        )
        return build_struct_array(score=-np.expm1(-doc_hazards), sentences=toxic_spans)

    scored_df = pack_row(
        documents, found=make_text_udf(score_batch, _SCORES_SCHEMA)("text")
    )
    return unpack_row(
        scored_df,
        toxicity=F.col("found.score"),
        toxic_sentences=F.col("found.sentences"),
    )
