"""Language identification with support for mixed-language texts.

A word's script narrows the candidates to the languages written in that script. Character n-grams score
the word for each candidate, and Viterbi decoding with a penalty for every language switch segments
the text into single-language spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.characters import (
    BATCH_BYTES,
    CharacterBatch,
    TextSpans,
    iter_text_batches,
    is_letter_or_mark,
    build_list_array,
    lower_case,
    lengths_to_offsets,
    offsets_to_parent_indices,
    build_struct_array,
    make_text_udf,
)
from cyclewatch.llm.frames import pack_row, unpack_row

UNDETERMINED = "und"

# Unicode ranges of the major scripts. Letters outside these ranges share one fallback script.
_SCRIPT_RANGES = {
    "Latin": [(0x0000, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NUM_SCRIPTS = len(_SCRIPT_RANGES) + 2
_GRAM_BITS = 16
_NUM_GRAM_BUCKETS = 1 << _GRAM_BITS
_MAX_GRAM_LENGTH = 3
_SMOOTHING = 1e-3
_MIN_SCRIPT_SHARE = 0.02
# Cap on the per-letter penalty for a language, so that a single foreign name does not start a new span.
_NATS_PER_LETTER = 1.5
_RESULT_SCHEMA = "language string, score double, spans array<struct<start: bigint, end: bigint, language: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log priors, script usage flags and n-gram log frequencies, with one column per language."""

    languages: tuple[str, ...]
    priors: np.ndarray
    scripts: np.ndarray
    grams: np.ndarray


def _get_script_id(character: str) -> int:
    """Return the 1-based script id of a letter or mark, or 0 for any other character."""
    if not is_letter_or_mark(character):
        return 0
    for script_id, ranges in enumerate(_SCRIPT_RANGES.values(), start=1):
        if any(first <= ord(character) <= last for first, last in ranges):
            return script_id
    return _NUM_SCRIPTS - 1


def _hash_ngrams(characters: CharacterBatch) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the unigram at, the bigram ending at and the trigram around each position."""
    letters = characters.mapped(
        lambda char: lower_case(char) if is_letter_or_mark(char) else 1, np.uint32
    )
    hashes = np.zeros_like(letters)
    for shift in (0, 1, -1):
        hashes = (
            (hashes ^ (hashes >> np.uint32(15))) + np.roll(letters, shift)
        ) * np.uint32(0x9E3779B1)
        yield (hashes >> np.uint32(32 - _GRAM_BITS)).astype(np.intp)


def train_languages(
    examples: DataFrame, label_col: str = "lang", max_languages: int = 256
) -> LanguageModel:
    """Train a model from script and n-gram counts of each `text` with a non-null label, including duplicates.

    Tasks emit only their counts, and the model has a fixed size of 256 kB per language. Raises
    ValueError if `label_col` has more than `max_languages` distinct values.
    """
    examples = examples.select(
        "text", F.col(label_col).cast("string").alias("label")
    ).where("label IS NOT NULL")
    label_counts = sorted(
        examples.groupBy("label").count().limit(max_languages + 1).collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(f"{label_col} has more than {max_languages} distinct values")
    languages = tuple(language for language, _ in label_counts)
    num_features = _NUM_GRAM_BUCKETS + _NUM_SCRIPTS

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * num_features, np.int64)
        for batch in batches:
            language_idx = pc.index_in(
                batch["label"], pa.array(languages, batch["label"].type)
            ).to_numpy()
            for rows, characters in iter_text_batches(batch["text"]):
                scripts = characters.mapped(_get_script_id, np.uint8)
                letter_idx = np.flatnonzero(scripts)
                base_offsets = np.repeat(
                    language_idx[rows] * num_features,
                    np.diff(np.searchsorted(letter_idx, characters.offsets)),
                )
                np.add.at(
                    counts, base_offsets + _NUM_GRAM_BUCKETS + scripts[letter_idx], 1
                )
                for buckets in _hash_ngrams(characters):
                    np.add.at(counts, base_offsets + buckets[letter_idx], 1)
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "count": counts[nonzero_idx]})

    partial_counts = examples.mapInArrow(count_features, "cell bigint, count bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), num_features))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    gram_freqs, script_freqs = (
        part.T / np.maximum(part.sum(axis=1), 1)
        for part in np.split(counts, [_NUM_GRAM_BUCKETS], axis=1)
    )
    doc_counts = np.array([count for _, count in label_counts], float)
    return LanguageModel(
        languages,
        priors=np.log(doc_counts / doc_counts.sum()).astype(np.float32),
        scripts=script_freqs >= _MIN_SCRIPT_SHARE,
        grams=np.ascontiguousarray(
            np.log((1 - _SMOOTHING) * gram_freqs + _SMOOTHING / _NUM_GRAM_BUCKETS),
            np.float32,
        ),
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the state sequence of each text that maximises its total word score minus `penalty` per switch.

    `scores` has one row per state and one column per word. Decoding is vectorized across texts: words
    are ordered by position, longest text first, so that each time step is a contiguous slice.
    """
    lengths = np.diff(offsets)
    text_idx = offsets_to_parent_indices(offsets)
    position = np.arange(len(text_idx)) - offsets[text_idx]
    step_offsets = lengths_to_offsets(np.bincount(position))
    packed_idx = (
        step_offsets[position]
        + np.argsort(np.argsort(-lengths, kind="stable"))[text_idx]
    )
    path_scores = np.empty(scores.shape, scores.dtype)
    path_scores[:, packed_idx] = scores
    bounds = step_offsets.tolist()
    transitions = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(bounds, bounds[1:], bounds[2:])
    ]
    for prev_step, step in transitions:
        prev_scores = path_scores[:, prev_step]
        path_scores[:, step] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    states = path_scores.argmax(axis=0)
    columns = np.arange(len(text_idx))
    backpointers = np.where(
        path_scores - path_scores.max(axis=0) >= -penalty,
        np.arange(len(path_scores))[:, None],
        states,
    )
    for prev_step, step in reversed(transitions):
        states[prev_step] = backpointers[states[step], columns[prev_step]]
    return states[packed_idx]


def _score_words(
    characters: CharacterBatch, model: LanguageModel
) -> tuple[TextSpans, np.ndarray, np.ndarray]:
    """Return the words (single-script letter runs), their per-language scores and a mask of those in known scripts."""
    scripts = characters.mapped(_get_script_id, np.uint8)
    boundaries = np.flatnonzero(np.diff(scripts, prepend=np.uint8(0)))
    word_runs = np.flatnonzero(scripts[boundaries])
    words = TextSpans(characters, boundaries[word_runs], boundaries[word_runs + 1])
    letter_scores = np.zeros((len(scripts), len(model.languages)), np.float32)
    for buckets in _hash_ngrams(characters):
        letter_scores += model.grams.take(buckets, axis=0)
    scores = (
        np.ascontiguousarray(np.add.reduceat(letter_scores, boundaries)[word_runs].T)
        / _MAX_GRAM_LENGTH
    )
    min_scores = (-_NATS_PER_LETTER * (words.ends - words.starts)).astype(np.float32)
    is_candidate = model.scripts.T.take(scripts[words.starts], axis=1)
    has_known_script = is_candidate.any(axis=0)
    scores = np.where(
        is_candidate, np.maximum(scores - scores.max(axis=0), min_scores), -np.inf
    )
    scores[:, ~has_known_script] = 0
    scores[:, words.offsets[:-1][np.diff(words.offsets) > 0]] += model.priors[:, None]
    return words, scores, has_known_script


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add `language_spans`, the dominant `language` by letter count, and its share of letters as `language_score`.

    A span is `text[start:end]` in code points. Ties resolve to the first language in the model. Words in an
    unknown script are included in the surrounding span and lower the score. Texts that are null or have no
    letters are labelled `und` with score 0 and no spans, as are all texts if the model has no languages.
    Texts are labelled in full, row by row and without a shuffle, so duplicate rows are preserved and
    other columns may be null. Existing columns with the output names are overwritten. Empty input gives
    empty output.
    """
    names = [*model.languages, UNDETERMINED]
    num_languages = len(model.languages)

    def label_batch(characters: CharacterBatch) -> pa.Array:
        words, scores, has_known_script = _score_words(characters, model)
        states = viterbi_decode(scores, words.offsets, switch_penalty)
        text_idx = offsets_to_parent_indices(words.offsets)
        lengths = words.ends - words.starts
        num_texts = len(characters)
        # Words in unknown scripts get a tiny weight, so they decide the language only if there are no other words.
        letter_counts = np.bincount(
            text_idx * num_languages + states,
            np.where(has_known_script, lengths, 1e-9),
            num_texts * num_languages,
        ).reshape(num_texts, num_languages)
        has_letters = np.logical_or.reduceat(
            characters.mapped(str.isalpha), characters.offsets[:-1]
        )
        dominant_share = np.floor(letter_counts.max(axis=1)) / np.maximum(
            np.bincount(text_idx, lengths, num_texts), 1
        )

        first_word = np.flatnonzero(
            np.diff(text_idx * num_languages + states, prepend=-1)
        )
        last_word = first_word + np.diff(first_word, append=len(text_idx)) - 1
        first_word, last_word = (
            first_word[has_letters[text_idx[first_word]]],
            last_word[has_letters[text_idx[first_word]]],
        )
        text_start = characters.offsets[text_idx[first_word]]
        labels = pa.array(names)
        spans = build_struct_array(
            start=words.starts[first_word] - text_start,
            end=words.ends[last_word] - text_start,
            language=labels.take(states[first_word]),
        )
        return build_struct_array(
            language=labels.take(
                np.where(has_letters, letter_counts.argmax(axis=1), num_languages)
            ),
            score=dominant_share * has_letters,
            spans=build_list_array(text_idx[first_word], num_texts, spans),
        )

    if num_languages:
        prediction = make_text_udf(
            label_batch, _RESULT_SCHEMA, 8 * BATCH_BYTES // max(num_languages, 4)
        )("text")
    else:
        prediction = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
    return unpack_row(
        pack_row(documents, found=prediction),
        language=F.col("found.language"),
        language_score=F.col("found.score"),
        language_spans=F.col("found.spans"),
    )
