"""Detect benchmark contamination with approximate string matching (Rasmussen, Stoye and Myers, 2006).

A passage of m characters that occurs with at most k edits shares at least m + 1 - (k + 1) q of its
q-grams with the document, all on k + 1 adjacent diagonals. Shared q-grams are therefore counted in
overlapping bands of diagonals, and only the bands that reach this bound are aligned. The filter has
no false negatives within the edit budget.

A passage starts at every character of a benchmark item. Adjacent passages are indexed as one segment,
and are aligned individually only where their common substring matches within the edit budget.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.characters import (
    CharacterBatch,
    lower_case,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_by_weight,
    concat_ranges,
    make_text_udf,
)
from cyclewatch.llm.frames import pack_row, store, unpack_row
from cyclewatch.llm.skew import skew_join

_MATCHES_SCHEMA = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint, item_length: bigint>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            name: pa.int64()
            for name in ("item_id", "start", "end", "edits", "item_length")
        }
    )
)
_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 2_048
_SENTINEL_CODE_POINT = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class Tolerance:
    """Matching parameters for contamination detection.

    A passage is any `passage_length` consecutive characters of an item, or the whole item. It may differ
    from the document by `error_rate` edits per character. Items of every length are searched.
    `gram_length` and `stride` (the number of passages indexed together) only affect performance.
    """

    error_rate: float = 0.1
    passage_length: int = 80
    stride: int = 20
    gram_length: int = 8

    def __post_init__(self) -> None:
        lengths = (self.passage_length, self.stride, self.gram_length)
        if not 0 <= self.error_rate < 0.5 or min(lengths) < 1:
            raise ValueError(
                "The error rate must be at least 0 and under 0.5, and lengths must be positive"
            )


class _ItemSegment(NamedTuple):
    """A slice of a benchmark item in which every window of `length` code points is a passage."""

    item: int
    codes: np.ndarray
    length: int
    budget: int


def _split_item(
    item_idx: int, codes: np.ndarray, tolerance: Tolerance
) -> Iterator[_ItemSegment]:
    length = min(len(codes), tolerance.passage_length)
    passage_budget, item_budget = (
        int(size * tolerance.error_rate + 1e-9) for size in (length, len(codes))
    )
    stride = min(tolerance.stride, length)
    for start in range(0, len(codes) - length + 1, stride):
        yield _ItemSegment(
            item_idx, codes[start : start + length + stride - 1], length, passage_budget
        )
    # Index the whole item only if it can match while each of its disjoint passages exceeds the passage budget.
    if item_budget >= (passage_budget + 1) * (len(codes) // length):
        yield _ItemSegment(item_idx, codes, len(codes), item_budget)


class _NormalizedTexts:
    """Lower-cased texts with whitespace collapsed. `places` maps each character to its original position."""

    def __init__(self, characters: CharacterBatch) -> None:
        codes = characters.mapped(
            lambda char: ord(" ") if char.isspace() else lower_case(char), np.uint32
        )
        is_space = codes == ord(" ")
        self.places = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        self.codes, self.offsets = codes[self.places], np.searchsorted(
            self.places, characters.offsets
        )


class _GramIndex:
    """Inverted index from q-gram hashes to segment positions. Collisions can only increase a band's count."""

    def __init__(self, segments: Sequence[_ItemSegment], q: int) -> None:
        self.q = q
        self.items = np.array([segment.item for segment in segments])
        self.sizes = np.array([len(segment.codes) for segment in segments])
        self.lengths = np.array([segment.length for segment in segments])
        self.budgets = np.array([segment.budget for segment in segments])
        self.bounds = self.lengths + 1 - (self.budgets + 1) * q
        self.longest, self.width = int(self.sizes.max()), int(self.budgets.max()) + 1
        self.codes, self.starts = np.concatenate(
            [segment.codes for segment in segments]
        ), lengths_to_offsets(self.sizes)

        gram_starts = concat_ranges(self.starts[:-1], self.sizes - q + 1)
        self.bits = min(23, (16 * len(gram_starts)).bit_length())
        buckets = self._slots(self.codes)[gram_starts]
        gram_starts = gram_starts[np.argsort(buckets, kind="stable")]
        self.stretch = offsets_to_parent_indices(self.starts)[gram_starts]
        self.position = gram_starts - self.starts[self.stretch]
        self.postings = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << self.bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.postings) > 0

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - self.q + 1, 0), np.uint32)
        for shift in range(self.q):
            hashes += codes[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> np.uint32(32 - self.bits)

    def promising_bands(self, texts: _NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield batches of (segment, text, first diagonal) rows for two-bin bands that meet the q-gram bound."""
        buckets = self._slots(texts.codes)
        hits = np.flatnonzero(self.occupied.take(buckets))
        posting_starts = self.postings[buckets[hits]]
        counts = self.postings[buckets[hits] + 1] - posting_starts
        hit_text_idx = offsets_to_parent_indices(np.searchsorted(hits, texts.offsets))
        shape = (
            len(texts.offsets),
            len(self.items),
            (len(texts.codes) + self.longest) // self.width + 2,
        )
        for start, end in split_by_weight(counts, _HITS_AT_ONCE):
            # Extend the chunk by the longest possible match so that no match is split across chunks.
            chunk = slice(
                start, np.searchsorted(hits, hits[end - 1] + self.longest + self.width)
            )
            postings = concat_ranges(posting_starts[chunk], counts[chunk])
            diagonals = (
                np.repeat(hits[chunk] + self.longest, counts[chunk])
                - self.position[postings]
            )
            pair_keys = (
                np.repeat(hit_text_idx[chunk] * shape[1], counts[chunk])
                + self.stretch[postings]
            )
            bins, gram_counts = np.unique(
                pair_keys * shape[2] + diagonals // self.width, return_counts=True
            )
            gram_counts[:-1] += np.where(np.diff(bins) == 1, gram_counts[1:], 0)
            is_candidate = gram_counts >= self.bounds.min()
            text_idx, segment_idx, first_bin = np.unravel_index(
                bins[is_candidate], shape
            )
            bands = np.column_stack(
                [segment_idx, text_idx, first_bin * self.width - self.longest]
            )
            yield from _iter_alignment_batches(
                bands[gram_counts[is_candidate] >= self.bounds[segment_idx]]
            )

    def matches(self, texts: _NormalizedTexts, bands: np.ndarray) -> np.ndarray:
        """Return merged (text, item, start, end, edits) rows for passages that align in a band within budget."""
        segment_idx = bands[:, 0]
        lengths = self.lengths[segment_idx]
        budgets = self.budgets[segment_idx]
        last_offsets = self.sizes[segment_idx] - lengths
        overlap_within_budget = (
            self._align(texts, bands, last_offsets, lengths - last_offsets)[:, -1]
            <= budgets
        )
        counts = np.where(overlap_within_budget, last_offsets + 1, 0)
        passages = np.column_stack(
            [
                offsets_to_parent_indices(lengths_to_offsets(counts)),
                concat_ranges(np.zeros_like(counts), counts),
            ]
        )
        match_batches = []
        for band_idx, offsets in map(np.transpose, _iter_alignment_batches(passages)):
            alignments = self._align(texts, bands[band_idx], offsets, lengths[band_idx])
            match_batches.append(alignments[alignments[:, -1] <= budgets[band_idx]])
        return _merged(match_batches)

    def _align(
        self,
        texts: _NormalizedTexts,
        bands: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Align `lengths` code points of each segment from `offsets`; return (text, item, start, end, edits) rows.

        An alignment deviates by less than one bin from its lowest shared q-gram, so three bins cover it. Each
        dynamic programming cell stores `edits * width + diagonal`, using the diagonal on which its path started.
        """
        (segment_idx, text_idx, first_diagonal), width = bands.T, 3 * self.width
        origin = first_diagonal - self.width + offsets
        positions = origin + np.arange(lengths.max() + width)[:, None]
        text_start = texts.offsets[text_idx]
        text_end = texts.offsets[text_idx + 1] - 1
        window = np.where(
            (positions >= text_start) & (positions < text_end),
            texts.codes.take(positions, mode="clip"),
            _SENTINEL_CODE_POINT,
        )
        patterns = self.codes.take(
            self.starts[segment_idx] + offsets + np.arange(lengths.max())[:, None],
            mode="clip",
        )

        edit_cost = np.int32(width)
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        cells = np.repeat(diagonals, len(bands), axis=1)
        for row in range(lengths.max()):
            next_cells = cells + edit_cost * (
                window[row : row + width] != patterns[row]
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            next_cells = (
                np.minimum.accumulate(next_cells - edit_cost * diagonals)
                + edit_cost * diagonals
            )
            cells = np.where(row < lengths, next_cells, cells)

        edits, start_diagonal = np.divmod(cells.min(axis=0), edit_cost)
        start = np.maximum(origin + start_diagonal, text_start)
        end = np.minimum(origin + cells.argmin(axis=0) + lengths, text_end)
        return np.column_stack([text_idx, self.items[segment_idx], start, end, edits])


def _iter_alignment_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _ALIGNMENT_BATCH_SIZE]
        for start in range(0, len(rows), _ALIGNMENT_BATCH_SIZE)
    )


def _merged(found: Sequence[np.ndarray]) -> np.ndarray:
    """Sort (text, item, start, end, edits) rows and merge overlapping matches, keeping the minimum edit count."""
    rows = np.concatenate([np.empty((0, 5), np.int64), *found])
    text_idx, item_idx, start, end, edits = rows[np.lexsort(rows.T[2::-1])].T
    # Shift each (text, item) pair into a disjoint position range so that one running maximum covers all pairs.
    shift = np.cumsum(
        (np.diff(text_idx, prepend=-1) != 0) | (np.diff(item_idx, prepend=-1) != 0)
    ) * (end.max(initial=0) + 1)
    group_starts = np.flatnonzero(
        start + shift > np.maximum.accumulate(np.r_[-1, end + shift])[:-1]
    )
    end = np.maximum.reduceat(end, group_starts)
    edits = np.minimum.reduceat(edits, group_starts)
    return np.column_stack(
        [
            text_idx[group_starts],
            item_idx[group_starts],
            start[group_starts],
            end,
            edits,
        ]
    )


class _ContaminationSearch:
    """Matcher for one benchmark shard. Only the raw items are serialized; each task builds its own index."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], tolerance: Tolerance
    ) -> None:
        self.items, self.tolerance = items, tolerance

    @functools.cached_property
    def indexes(self) -> list[_GramIndex]:
        """One index per q, since a short passage needs shorter q-grams for its bound to be positive.

        Whole items longer than `passage_length` are indexed separately because they need wider bands.
        """
        normalized = _NormalizedTexts(CharacterBatch([text for _, text in self.items]))
        tolerance = self.tolerance
        segment_groups: dict[tuple[int, bool], list[_ItemSegment]] = {}
        for item_idx, (start, end) in enumerate(
            itertools.pairwise(normalized.offsets.tolist())
        ):
            codes = normalized.codes[start : max(start, end - 1)]
            if not len(codes):
                continue
            for segment in _split_item(item_idx, codes, tolerance):
                q = min(tolerance.gram_length, segment.length // (segment.budget + 1))
                segment_groups.setdefault(
                    (q, segment.length > tolerance.passage_length), []
                ).append(segment)
        return [_GramIndex(segments, q) for (q, _), segments in segment_groups.items()]

    def __call__(self, characters: CharacterBatch) -> pa.Array:
        texts = _NormalizedTexts(characters)
        match_batches = [
            index.matches(texts, bands)
            for index in self.indexes
            for bands in index.promising_bands(texts)
        ]
        matches = _merged(match_batches)
        text_start = characters.offsets[matches[:, 0]]
        matches[:, 2], matches[:, 3] = (
            texts.places[matches[:, 2]] - text_start,
            texts.places[matches[:, 3] - 1] + 1 - text_start,
        )

        leaks: list[list[tuple]] = [[] for _ in range(len(characters))]
        for text_idx, item_idx, *match_fields in matches.tolist():
            leaks[text_idx].append(
                (self.items[item_idx][0], *match_fields, len(self.items[item_idx][1]))
            )
        return pa.array(leaks, _MATCHES_ARROW_TYPE)


def _shard_benchmark(
    benchmark: DataFrame, max_characters: int
) -> Iterator[list[tuple[int | None, str]]]:
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    shard, shard_size = [], 0
    for item_id, text in items.orderBy("item_id", "text").toLocalIterator():
        if shard and shard_size + len(text) > max_characters:
            yield shard
            shard, shard_size = [], 0
        shard.append((item_id, text))
        shard_size += len(text) + 1
    yield shard


def _find_leaks_by_digest(
    documents: DataFrame, digest: Column, searches: Iterator[Column]
) -> DataFrame | None:
    """Collect each contaminated text's leaks into `further`, in search order. Return None if `searches` is empty."""
    shard_hits = []
    for shard_idx, leaks in enumerate(searches):
        # Exploding drops texts without leaks. Filtering on the leaks instead would evaluate the UDF twice.
        hits = documents.select("text", F.posexplode(leaks).alias("place", "leak"))
        hits = hits.select(
            digest.alias("digest"),
            F.struct(F.lit(shard_idx), "place", "leak").alias("hit"),
        )
        shard_hits.append(store(hits.distinct(), "leaks"))
    if not shard_hits:
        return None
    sorted_leaks = F.sort_array(F.collect_list("hit"))["leak"]
    return (
        functools.reduce(DataFrame.union, shard_hits)
        .groupBy("digest")
        .agg(sorted_leaks.alias("further"))
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    max_characters: int = 1_000_000,
) -> DataFrame:
    """Add a `leaks` column with the spans of `text` that match a passage of `benchmark` (`item_id`, `text`).

    Case and whitespace are normalized before matching. Overlapping passages of an item are merged into
    one leak, `text[start:end]` in code points, with the `edits` of the closest match. Ties within a band resolve
    to the leftmost alignment. Callers can use `item_length` to discount items short enough to match by chance.

    Documents are searched in full, row by row and without a shuffle, so duplicate rows are preserved and other
    columns may be null. Tasks receive at most `max_characters` of the benchmark at once, or one longer item.
    A larger benchmark needs extra passes, which materialize only their leaks and add them back with one join.

    Null and empty texts have no leaks. Null and blank items are ignored, duplicate items count once, and a
    null `item_id` is reported as null. An existing `leaks` column is overwritten. Empty input gives empty
    output, and an empty benchmark produces no leaks.
    """
    shards = _shard_benchmark(benchmark, max_characters)
    digest = F.unhex(F.sha2("text", 256))
    searches = (
        make_text_udf(_ContaminationSearch(items, tolerance), _MATCHES_SCHEMA)("text")
        for items in shards
    )
    with_leaks = pack_row(
        documents,
        leaks=next(searches),
        digest=digest,
        content=F.xxhash64(F.struct("*").cast("string")),
    )
    additional_leaks = _find_leaks_by_digest(documents, digest, searches)
    if additional_leaks is None:
        return unpack_row(with_leaks, leaks=F.col("leaks"))
    with_leaks = skew_join(
        with_leaks, additional_leaks, ["digest"], ["content"], "left"
    )
    return unpack_row(
        with_leaks, leaks=F.coalesce(F.concat("leaks", "further"), "leaks")
    )
