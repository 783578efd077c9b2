"""Represent a batch of texts as a single array of code points for vectorized processing."""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive span lengths to start offsets, followed by the end offset of the last span."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the span that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_by_weight(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return consecutive index ranges whose total weight, excluding the last element, is at most `limit`."""
    boundaries = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return list(itertools.pairwise([*boundaries.tolist(), len(weights)]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each integer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def lower_case(character: str) -> int:
    return ord(character.lower()[0])


def is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


class CharacterBatch:
    """Code points for a batch of texts. Each text is newline-terminated, and `offsets` marks where each starts."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def mapped(
        self, func: Callable[[str], int], dtype: type = bool, scrambled: bool = False
    ) -> np.ndarray:
        """Map every character through `func`, calling it only once per distinct character."""
        values = np.array([func(chr(code)) for code in self._alphabet], dtype)
        lookup_table = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup_table[self._alphabet] = splitmix64(values) if scrambled else values
        return lookup_table.take(self.codes)

    def runs(self, mask: np.ndarray) -> TextSpans:
        """Return the contiguous spans where `mask` is true. The mask must be false for newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return TextSpans(self, boundaries[::2].copy(), boundaries[1::2].copy())


class TextSpans:
    """Word or line spans. `starts` and `ends` are character positions; `offsets` delimits each text's spans."""

    def __init__(
        self, characters: CharacterBatch, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        self.characters = characters
        self.starts = starts
        self.ends = ends
        self.offsets = np.searchsorted(starts, characters.offsets)

    def hashes(
        self, normalize: Callable[[str], int], prefix_lengths: Sequence[int] = ()
    ) -> list[np.ndarray]:
        """Return 64-bit hashes of the normalized spans, followed by prefix hashes for each of `prefix_lengths`."""
        terms = self.characters.mapped(normalize, np.uint64, scrambled=True)
        strides = np.diff(self.starts, prepend=0, append=len(terms))
        terms *= splitmix64(~np.arange(strides.max())).take(
            concat_ranges(np.zeros_like(strides), strides)
        )
        prefix_sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=prefix_sums[1:])
        start_sums = prefix_sums[self.starts]
        ends = [
            self.ends,
            *(np.minimum(self.ends, self.starts + length) for length in prefix_lengths),
        ]
        return [
            splitmix64(prefix_sums[end] - start_sums + np.uint64(salt))
            for salt, end in enumerate(ends)
        ]


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, CharacterBatch]]:
    """Yield (row slice, batch) pairs of about `batch_bytes` each, without splitting any text.

    Nulls are treated as empty strings, and invalid UTF-8 bytes are replaced.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    for start, end in split_by_weight(
        pc.binary_length(raw).to_numpy() + 1, batch_bytes
    ):
        yield slice(start, end), CharacterBatch(
            [text.decode(errors="replace") for text in raw[start:end].to_pylist()]
        )


def make_text_udf(
    batch_func: Callable[[CharacterBatch], pa.Array],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that returns one value per text. Task memory usage scales with the longest text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_func(batch) for _, batch in iter_text_batches(texts, batch_bytes)]
        )

    return F.arrow_udf(apply, schema)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def build_list_array(
    parent_indices: np.ndarray, count: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group `values` into `count` lists by `parent_indices`, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32),
        pa.array(values),
    )
