"""Language-agnostic text quality statistics: length, character classes and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from cyclewatch.llm.characters import (
    CharacterBatch,
    is_letter_or_mark,
    lower_case,
    offsets_to_parent_indices,
    splitmix64,
    build_struct_array,
    make_text_udf,
)

STATISTICS = (
    "words",
    "mean_word_length",
    "short_word_share",
    "words_per_line",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
    "pauses_per_word",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "repeated_trigram_share",
)

_SPACE, _UPPER, _LOWER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(7)
_TEXT_BITS = np.uint64(21)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if is_letter_or_mark(character):
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    if character in ".!?…。！？":
        return _STOP
    return _PAUSE if character in ",;:'\"()-–—‘’“”«»¿¡、，" else _SYMBOL


def _count_hashes(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    keys = np.sort(
        text_indices.astype(np.uint64) << (np.uint64(64) - _TEXT_BITS)
        | hashes >> _TEXT_BITS
    )
    run_starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(
        max_counts, text_indices[run_starts], np.diff(run_starts, append=len(keys))
    )
    return np.bincount(text_indices[run_starts], minlength=num_texts), max_counts


def _compute_statistics(characters: CharacterBatch) -> pa.Array:
    char_classes = characters.mapped(_classify_character, np.uint8)
    num_texts = len(characters)
    words = characters.runs(char_classes != _SPACE)
    (hashes,), text_indices = words.hashes(lower_case), offsets_to_parent_indices(
        words.offsets
    )
    word_counts = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    non_space_counts = np.bincount(text_indices, word_lengths, num_texts)
    (
        upper_counts,
        lower_counts,
        digit_counts,
        terminator_counts,
        punctuation_counts,
        symbol_counts,
    ) = (
        np.add.reduceat(
            char_classes == char_class, characters.offsets[:-1], dtype=np.int32
        )
        for char_class in (_UPPER, _LOWER, _DIGIT, _STOP, _PAUSE, _SYMBOL)
    )
    distinct_word_counts, top_word_counts = _count_hashes(
        text_indices, hashes, num_texts
    )
    adjacent_repeat_counts = np.bincount(
        text_indices[1:][
            (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
        ],
        minlength=num_texts,
    )
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigram_counts = np.maximum(word_counts - 2, 0)
    trigram_hashes = splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    distinct_trigram_counts, _ = _count_hashes(
        text_indices[2:][in_same_text], trigram_hashes[in_same_text], num_texts
    )

    def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    return build_struct_array(
        words=word_counts.astype(float),
        mean_word_length=safe_ratio(non_space_counts, word_counts),
        short_word_share=safe_ratio(
            np.bincount(text_indices[word_lengths <= 3], minlength=num_texts),
            word_counts,
        ),
        words_per_line=safe_ratio(
            word_counts, np.diff(characters.runs(characters.codes != ord("\n")).offsets)
        ),
        letter_share=safe_ratio(upper_counts + lower_counts, non_space_counts),
        upper_case_share=safe_ratio(upper_counts, upper_counts + lower_counts),
        digit_share=safe_ratio(digit_counts, non_space_counts),
        symbol_share=safe_ratio(symbol_counts, non_space_counts),
        stops_per_word=safe_ratio(terminator_counts, word_counts),
        pauses_per_word=safe_ratio(punctuation_counts, word_counts),
        distinct_word_share=safe_ratio(distinct_word_counts, word_counts),
        top_word_share=safe_ratio(top_word_counts, word_counts),
        echoed_word_share=safe_ratio(adjacent_repeat_counts, word_counts),
        repeated_trigram_share=safe_ratio(
            trigram_counts - distinct_trigram_counts, trigram_counts
        ),
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of `STATISTICS` for the full text. Words are split on whitespace; with no words, all are 0."""
    return make_text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)
