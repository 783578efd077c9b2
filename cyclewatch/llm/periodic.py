"""Detect runs of words that repeat with a fixed period, such as the output of a looping text generator.

Periods are searched in octaves (ranges from P to 2P - 1). For each octave, a document is split into tiles
that overlap by the longest period, with a stride small enough that every run covers a full overlap. The
Z-function from each end of a tile gives how far each period extends into it, and a run is the union of
these fragments. Fragments are shuffled by document and period, then merged where they overlap by at least
one period. Each strip (a chunk of consecutive tiles) merges its fragments map-side first, so a long run
emits one fragment per strip instead of two per tile.

Tiles are independent. Long documents are split into strips and repartitioned across the cluster;
short documents are processed in the task that reads them, so their words are never shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.characters import (
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_by_weight,
    concat_ranges,
)
from cyclewatch.llm.frames import pack_row, store, unpack_row

_BATCH_BYTES = 2**22

# Runs depend only on the text. The id is included to avoid skew when a text has many duplicates.
_DOCUMENT_KEYS = ["id_hash", "text_hash"]
_STRIPS_SCHEMA = (
    "id_hash long, text_hash long, octave long, first long, words array<int>"
)
_FRAGMENTS_SCHEMA = "id_hash long, text_hash long, period long, start long, end long"


def _tokenize_batches(texts: pa.Array) -> Iterator[tuple[slice, pa.Array, np.ndarray]]:
    """Tokenize batches of whole texts, yielding the row slice, flattened words and per-text word offsets."""
    texts = texts.fill_null("")
    for start, end in split_by_weight(
        pc.binary_length(texts).to_numpy() + 1, _BATCH_BYTES
    ):
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts[start:end])
        )
        words = word_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        yield slice(start, end), words.filter(is_word), lengths_to_offsets(is_word)[
            word_lists.offsets.to_numpy()
        ]


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix lengths at `left` and `right`, up to `max_lengths`, comparing in doubling steps."""
    lengths, step = np.zeros_like(max_lengths), 2
    active = np.flatnonzero(max_lengths > 0)
    while len(active):
        offsets = np.minimum(
            lengths[active, None] + np.arange(step), max_lengths[active, None] - 1
        )
        mismatches = (
            words[left[active, None] + offsets] != words[right[active, None] + offsets]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] = np.where(
            has_mismatch,
            lengths[active] + mismatches.argmax(axis=1),
            offsets[:, -1] + 1,
        )
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
        step = 2 * step
    return lengths


def z_functions(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_shift: int
) -> np.ndarray:
    """Compute `z[tile, q]`, the common prefix length of a tile and its suffix at q, for q from 1 to `max_shift`.

    The Z-algorithm is vectorized across tiles, which must all be longer than `max_shift`. It only visits
    shifts where the first two words match, and uses the rightmost match so far (the Z-box) to skip comparisons.
    """
    prefixes = sliding_window_view(words, max_shift + 1)[starts]
    matches = prefixes == prefixes[:, :1]
    matches[:, 0] = False
    z = matches.astype(np.int32)
    tiles, shifts = np.nonzero(matches)
    next_positions = np.minimum(shifts + 1, lengths[tiles] - 1)
    second_word_matches = (next_positions > shifts) & (
        words[starts[tiles] + next_positions] == prefixes[tiles, 1]
    )
    tiles = tiles[second_word_matches]
    shifts = shifts[second_word_matches]

    rank_in_tile = np.arange(len(tiles)) - np.searchsorted(tiles, tiles)
    order = np.argsort(rank_in_tile, kind="stable")
    box_start, box_end = np.zeros((2, len(starts)), np.int64)
    for start, end in itertools.pairwise(lengths_to_offsets(np.bincount(rank_in_tile))):
        tile = tiles[order[start:end]]
        shift = shifts[order[start:end]]
        known_length = np.clip(
            box_end[tile] - shift, 0, z[tile, shift - box_start[tile]]
        )
        scan_start = starts[tile] + known_length
        z[tile, shift] = length = known_length + _common_prefix_lengths(
            words, scan_start, scan_start + shift, lengths[tile] - shift - known_length
        )
        extends_box = shift + length > box_end[tile]
        box_start[tile[extends_box]], box_end[tile[extends_box]] = (
            shift[extends_box],
            (shift + length)[extends_box],
        )
    return z


def _is_primitive(z: np.ndarray, tiles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Check whether each tile's prefix of `lengths` words is primitive (not an exact repetition of a shorter one)."""
    unique_tiles, row = np.unique(tiles, return_inverse=True)
    width = z.shape[1]
    match_ends = (
        np.minimum(z[unique_tiles] + np.arange(width), width - 1)
        + width * np.arange(len(unique_tiles))[:, None]
    )
    smallest_period = (
        np.searchsorted(
            np.maximum.accumulate(match_ends.ravel()), width * row + lengths
        )
        - width * row
    )
    return (smallest_period == lengths) | (lengths % smallest_period > 0)


def _merge_fragments(
    strip: np.ndarray, period: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge fragments with the same strip and period that overlap by at least one period."""
    order = np.lexsort((start, period, strip))
    strip = strip[order]
    period = period[order]
    start = start[order]
    end = end[order]
    is_group_start = (np.diff(strip, prepend=-1) != 0) | (
        np.diff(period, prepend=0) != 0
    )
    # Offset each (strip, period) group past the previous ones so a single running maximum works for all groups.
    group_offset = np.cumsum(is_group_start) * end.max(initial=0)
    max_end = np.maximum.accumulate(end + group_offset) - group_offset
    is_group_start[1:] |= max_end[:-1] - start[1:] < period[1:]
    return (
        strip[is_group_start],
        period[is_group_start],
        start[is_group_start],
        max_end[np.roll(is_group_start, -1)],
    )


class _PeriodRange(NamedTuple):
    """An octave of periods, [`lowest`, 2 * `lowest`), with a minimum run length of `shortest_run` words."""

    lowest: int
    shortest_run: int

    @property
    def overlap(self) -> int:
        return 2 * self.lowest - 1

    @property
    def stride(self) -> int:
        return self.shortest_run - self.overlap + 1

    def _prefixes(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the tile, period and length of each prefix that covers the overlap and repeats a primitive unit."""
        z = z_functions(words, starts, lengths, self.overlap)
        min_match_lengths = np.maximum(np.arange(self.lowest, dtype=z.dtype)[::-1], 1)
        tile, period_offset = np.nonzero(z[:, self.lowest :] >= min_match_lengths)
        is_primitive = _is_primitive(z, tile, self.lowest + period_offset)
        tile = tile[is_primitive]
        period = self.lowest + period_offset[is_primitive]
        return tile, period, period + z[tile, period]

    def fragments(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split the strips into tiles and return each fragment's strip, period, and strip-relative start and end."""
        tile_counts = -(-(ends - starts - self.overlap) // self.stride)
        strip = offsets_to_parent_indices(lengths_to_offsets(tile_counts))
        left = starts[strip] + self.stride * concat_ranges(
            np.zeros_like(tile_counts), tile_counts
        )
        right = np.minimum(left + self.stride + self.overlap, ends[strip])
        tile, period, length = self._prefixes(words, left, right - left)
        prefixes = [strip[tile], period, left[tile], left[tile] + length]
        tile, period, length = self._prefixes(
            words[::-1], len(words) - right, right - left
        )
        strip, period, start, end = np.hstack(
            [prefixes, [strip[tile], period, right[tile] - length, right[tile]]]
        )
        return _merge_fragments(
            strip, period, start - starts[strip], end - starts[strip]
        )


def _build_keyed_batch(
    documents: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: documents[name].take(rows) for name in _DOCUMENT_KEYS} | columns
    )


@dataclass(frozen=True)
class _PeriodicRunSearch:
    """Executor-side steps of the periodic run search."""

    min_length: int
    min_repeats: int
    strip_words: int

    def _octave(self, min_period: int) -> _PeriodRange:
        return _PeriodRange(
            min_period, max(self.min_length, self.min_repeats * min_period)
        )

    def _by_octave(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each octave with the keys, word ids and word offsets of the documents long enough for it."""
        for batch in batches:
            for rows, words, offsets in _tokenize_batches(batch["text"]):
                word_ids = words.dictionary_encode().indices.to_numpy()
                octave = self._octave(1)
                while len(
                    eligible := np.flatnonzero(np.diff(offsets) >= octave.shortest_run)
                ):
                    documents = batch.select(_DOCUMENT_KEYS)[rows].take(eligible)
                    yield octave, documents, word_ids, offsets[eligible], offsets[
                        eligible + 1
                    ]
                    octave = self._octave(2 * octave.lowest)

    def solve_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for octave, documents, words, starts, ends in self._by_octave(batches):
            row, period, start, end = octave.fragments(words, starts, ends)
            yield _build_keyed_batch(
                documents, row, period=period, start=start, end=end
            )

    def cut_strips(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for octave, documents, words, starts, ends in self._by_octave(batches):
            step = octave.stride * max(1, self.strip_words // octave.stride)
            strip_counts = -(-(ends - starts - octave.overlap) // step)
            row = offsets_to_parent_indices(lengths_to_offsets(strip_counts))
            strip_start = step * concat_ranges(
                np.zeros_like(strip_counts), strip_counts
            )
            lengths = np.minimum(
                step + octave.overlap, (ends - starts)[row] - strip_start
            )
            strips = build_list_array(
                offsets_to_parent_indices(lengths_to_offsets(lengths)),
                len(row),
                words[concat_ranges(starts[row] + strip_start, lengths)],
            )
            yield _build_keyed_batch(
                documents,
                row,
                octave=np.full(len(row), octave.lowest),
                first=strip_start,
                words=strips,
            )

    def solve_strips(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for min_period in batch["octave"].unique().to_pylist():
                strips = batch.filter(pc.equal(batch["octave"], min_period))
                words = strips["words"].values.to_numpy()
                offsets = strips["words"].offsets.to_numpy().astype(np.int64)
                row, period, start, end = self._octave(min_period).fragments(
                    words, offsets[:-1], offsets[1:]
                )
                strip_start = strips["first"].to_numpy()[row]
                yield _build_keyed_batch(
                    strips,
                    row,
                    period=period,
                    start=strip_start + start,
                    end=strip_start + end,
                )


def _stitched(fragments: DataFrame, min_length: int, min_repeats: int) -> DataFrame:
    """Merge fragments into each document's `runs`. Distinct runs with the same period overlap by less than it."""
    window = Window.partitionBy(*_DOCUMENT_KEYS, "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_start_flags = fragments.withColumn(
        "opens", prev_max_end - F.col("start") < F.col("period")
    )
    with_run_ids = with_start_flags.withColumn(
        "stretch", F.count_if("opens").over(window)
    )
    return (
        with_run_ids.groupBy(*_DOCUMENT_KEYS, "period", "stretch")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).alias("length"),
        )
        .where(
            F.col("length")
            >= F.greatest(F.lit(min_length), min_repeats * F.col("period"))
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias(
                "runs"
            )
        )
    )


def _collapse_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    collapsed = []
    for rows, words, offsets in _tokenize_batches(texts):
        start, period, length = (
            field.to_numpy() for field in runs[rows].flatten().flatten()
        )
        start = start + np.repeat(
            offsets[:-1], pc.list_value_length(runs[rows]).to_numpy()
        )
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(words) + 1)
            for bounds in (start + period, start + length)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        word_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets].astype(np.int32),
            words.filter(keep_mask),
        )
        collapsed.append(pc.binary_join(word_lists, pa.scalar(" ", words.type)))
    return pa.concat_arrays(collapsed)


def find_periodic_runs(
    documents: DataFrame,
    min_length: int = 6,
    min_repeats: int = 4,
    strip_words: int = 2**15,
) -> DataFrame:
    """Add `runs`, sorted by start and period, and `collapsed`, the text with the repetitions removed.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal periodic span whose `length`
    is at least `min_length` and at least `min_repeats` times its smallest `period`. `collapsed` drops
    each run's words after its first period and joins the rest with single spaces. Texts that may exceed
    `strip_words` words are split across tasks, which does not affect the result.

    - Null or empty text has no runs and collapses to an empty string.
    - Texts are never truncated; each must fit in one task while its words are dictionary-encoded.
    - All runs are returned, even if they overlap or share a start. Duplicate rows and null ids are preserved.
    - Empty input produces an empty result. Other columns pass through; output columns overwrite existing ones.
    """
    if min_repeats < 3:
        raise ValueError(
            "min_repeats must be at least 3, or tiles would have to start at every other word."
        )
    search = _PeriodicRunSearch(min_length, min_repeats, strip_words)
    text = F.col("row.text")
    rows = pack_row(
        documents, id_hash=F.xxhash64("doc_id"), text_hash=F.xxhash64("text")
    )
    texts = rows.select(*_DOCUMENT_KEYS, text)
    is_long = F.octet_length("text") > 2 * strip_words

    strips = (
        texts.where(is_long)
        .mapInArrow(search.cut_strips, _STRIPS_SCHEMA)
        .repartition(*_DOCUMENT_KEYS, "octave", "first")
    )
    fragments = texts.where(~is_long).mapInArrow(search.solve_texts, _FRAGMENTS_SCHEMA)
    fragments = fragments.union(
        strips.mapInArrow(search.solve_strips, _FRAGMENTS_SCHEMA)
    )
    # Force a sort-merge join: the runs table grows with the corpus, so it must not be broadcast.
    with_runs = rows.join(
        store(_stitched(fragments, min_length, min_repeats), "runs").hint("merge"),
        _DOCUMENT_KEYS,
        "left",
    )
    runs = F.coalesce("runs", F.array())
    return unpack_row(
        with_runs,
        runs=runs,
        collapsed=F.arrow_udf(_collapse_repeats, "string")(text, runs),
    )
