"""Exact substring deduplication with sparse suffix arrays: remove passages that occur in an earlier document.

A window is a substring of `min_length` bytes. Equal windows have equal anchors (see `anchors`), so only the
suffixes that start at anchors are sorted, and different anchors can be sorted in separate tasks:

1. Documents are hash-partitioned into shards. Each counts its anchors, and a `DistributedCounter` finds the repeats.
2. The chunks (column `piece`) around repeated anchors are shuffled by anchor. The remaining text skips this shuffle.
3. `suffix_sort` sorts each anchor's suffixes and its reversed prefixes. Two windows are equal if their common
   prefixes are long enough in both directions. Only the occurrences with the smallest `doc_id` are kept.
4. An anchor with too many chunks for one task is salted into chunk groups (column `hand`). The windows kept in
   each group are reshuffled by their full content into progressively fewer groups, until one is left.

On a large corpus, steps 3 and 4 process the anchors in multiple passes, so only a fraction of the chunks is
shuffled at a time. The spans to remove are the only intermediate table that is retained.

Hashes are used only to partition chunks and speed up comparisons; collisions cannot change the result.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclewatch.llm.anchors import AnchoredChunks, split_anchored_chunks
from cyclewatch.llm.characters import (
    BATCH_BYTES,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_by_weight,
    concat_ranges,
    splitmix64,
    build_struct_array,
)
from cyclewatch.llm.frames import pack_row, store, store_with_cleanup, unpack_row
from cyclewatch.llm.suffix_sort import sort_suffixes
from cyclewatch.llm.tally import COUNT_LISTS_SCHEMA, DistributedCounter, lookup_totals

_SHARD_BYTES = 2**22
_SHARDS_PER_CORE = 4

# At this fan-out, each of a shard's count lists holds a few dozen anchors.
_MOST_PARTNERS = 2**13

# Every pass scans all chunks, so the number of passes is capped.
_SHARDS_PER_WAVE = 128
_MAX_PASSES = 6

_CHUNKS_SCHEMA = (
    "doc_id long, start long, hand long, hands long, lead long, piece binary"
)
_MATCH_RESULTS_SCHEMA = (
    "doc_id long, start long, end long, hand long, hands long, piece binary"
)
_RESULT_SCHEMA = "n_bytes long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])


def _aggregate_over_key(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc
) -> np.ndarray:
    """Aggregate `values` by key and return each element's group result, like a window function."""
    order = np.argsort(keys)
    aggregated = np.empty_like(values)
    offsets = _group_offsets(keys[order])
    aggregated[order] = np.repeat(
        reducer.reduceat(values[order], offsets[:-1]), np.diff(offsets)
    )
    return aggregated


class _Shard:
    """A shard of documents in deterministic order. Offsets passed between tasks are relative to their `doc_id`."""

    def __init__(self, documents: pa.Table) -> None:
        self.table = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.table["doc_id"].drop_null().to_numpy()
        self.data, self.offsets = _to_byte_buffer(self.table["text"].combine_chunks())

    def origins(self, doc_ids: np.ndarray) -> np.ndarray:
        return self.offsets[np.searchsorted(self.ids, doc_ids)]


def _chunk_group_offsets(pieces: pa.RecordBatch) -> np.ndarray:
    return _group_offsets(pieces["anchor"].to_numpy(), pieces["hand"].to_numpy())


def _rebatch_by_chunk_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted chunks so that no chunk group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        pieces = pa.concat_batches([*pending, batch])
        last_group_start = _chunk_group_offsets(pieces)[-2]
        pending = [pieces[last_group_start:]]
        if last_group_start:
            yield pieces[:last_group_start]
    yield from pending


@dataclass(frozen=True)
class _SubstringSearch:
    """Executor-side steps of the duplicate substring search."""

    window: int
    hand_size: int
    tally: DistributedCounter

    @property
    def gram(self) -> int:
        return (self.window + 1) // 2

    def _pieces(self, shard: _Shard) -> AnchoredChunks:
        return split_anchored_chunks(shard.data, shard.offsets, self.window, self.gram)

    def count_anchors(self, documents: pa.Table) -> pa.Table:
        anchors, counts = np.unique(
            self._pieces(_Shard(documents)).anchor, return_counts=True
        )
        return self.tally.send(documents["shard"][0].as_py(), anchors, counts)

    def cut_pieces(self, documents: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        shard = _Shard(documents)
        pieces = self._pieces(shard)
        anchor_counts = lookup_totals(pieces.anchor, repeated_anchors)
        is_repeated = anchor_counts > 1
        text_indices, starts, ends, anchor_positions, _ = (
            values[is_repeated] for values in pieces
        )
        num_groups = -(-anchor_counts[is_repeated] // self.hand_size)
        doc_ids = shard.ids[text_indices]
        relative_starts = starts - shard.origins(shard.ids)[text_indices]
        lengths = ends - starts
        salt_hashes = (
            splitmix64(splitmix64(doc_ids) + relative_starts.astype(np.uint64))
            >> np.uint64(1)
        ).astype(np.int64)
        batch_slices = [
            slice(*bounds) for bounds in split_by_weight(lengths, BATCH_BYTES)
        ]
        chunk_arrays = [
            _to_binary_array(
                shard.data[concat_ranges(starts[rows], lengths[rows])], lengths[rows]
            )
            for rows in batch_slices
        ]
        return pa.table(
            {
                "doc_id": doc_ids,
                "start": relative_starts,
                "hand": salt_hashes % num_groups,
                "hands": num_groups,
                "lead": anchor_positions - starts,
                "piece": pa.chunked_array(chunk_arrays, pa.binary()),
            }
        )

    def _earliest(
        self, pieces: pa.RecordBatch, doc_ids: np.ndarray, max_prefix_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of each chunk's windows and, per window, the smallest `doc_id` in the group that contains it.

        Column c corresponds to the window that starts `max_prefix_length - c` bytes before the anchor.
        """
        (data, offsets), prefix_lengths = (
            _to_byte_buffer(pieces["piece"]),
            pieces["lead"].to_numpy(),
        )
        windows = sliding_window_view(np.pad(data, self.window), self.window)
        anchor_positions = offsets[:-1] + prefix_lengths
        suffix_lengths = np.diff(offsets) - prefix_lengths
        sorted_suffixes = sort_suffixes(
            windows[anchor_positions + self.window],
            suffix_lengths,
            _chunk_group_offsets(pieces),
        )
        sorted_prefixes = sort_suffixes(
            windows[anchor_positions, ::-1][:, : max_prefix_length + 1],
            prefix_lengths,
            _chunk_group_offsets(pieces),
        )

        distances = np.arange(max_prefix_length, -1, -1)
        has_window = (prefix_lengths[:, None] >= distances) & (
            suffix_lengths[:, None] >= self.window - distances
        )
        min_doc_ids = np.zeros(has_window.shape, np.int64)
        for column, distance in enumerate(distances):
            if len(rows := np.flatnonzero(has_window[:, column])):
                window_keys = (
                    sorted_suffixes.classes(self.window - distance)[rows]
                    * (len(pieces) + 1)
                    + sorted_prefixes.classes(distance)[rows]
                )
                min_doc_ids[rows, column] = _aggregate_over_key(
                    window_keys, doc_ids[rows], np.minimum
                )
        return has_window, min_doc_ids

    def judge(self, pieces: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield spans that duplicate an earlier document in the group, then windows to compare across groups."""
        doc_ids, starts, num_groups, prefix_lengths = (
            pieces[name].to_numpy() for name in ("doc_id", "start", "hands", "lead")
        )
        # Deduplicate identical chunks before sorting, keeping their smallest doc_id.
        chunk_keys = (
            offsets_to_parent_indices(_chunk_group_offsets(pieces)) * len(pieces)
            + pieces["piece"].dictionary_encode().indices.to_numpy()
        )
        _, unique_indices, inverse_indices = np.unique(
            chunk_keys, return_index=True, return_inverse=True
        )
        max_prefix_length = prefix_lengths.max()
        has_window, min_doc_ids = self._earliest(
            pieces.take(unique_indices),
            _aggregate_over_key(chunk_keys, doc_ids, np.minimum)[unique_indices],
            max_prefix_length,
        )
        has_window = has_window[inverse_indices]
        is_duplicate = doc_ids[:, None] > min_doc_ids[inverse_indices]

        def build_match_results(
            rows: np.ndarray,
            first_window: np.ndarray,
            last_window: np.ndarray,
            content: pa.Array,
        ) -> pa.RecordBatch:
            base_offsets = starts[rows] + prefix_lengths[rows] - max_prefix_length
            span_columns = {
                "doc_id": doc_ids[rows],
                "start": base_offsets + first_window,
                "end": base_offsets + last_window + self.window,
            }
            return pa.record_batch(
                span_columns
                | {
                    "hand": pieces["hand"].take(rows),
                    "hands": num_groups[rows],
                    "piece": content,
                }
            )

        rows, run_bounds = np.nonzero(
            np.diff(has_window & is_duplicate, prepend=False, append=False)
        )
        yield build_match_results(
            rows[::2],
            run_bounds[::2],
            run_bounds[1::2] - 1,
            pa.nulls(len(rows) // 2, pa.binary()),
        )
        rows, columns = np.nonzero(
            has_window & ~is_duplicate & (num_groups > 1)[:, None]
        )
        data, offsets = _to_byte_buffer(pieces["piece"])
        content = sliding_window_view(data, self.window)[
            offsets[rows] + prefix_lengths[rows] - max_prefix_length + columns
        ].ravel()
        yield build_match_results(
            rows,
            columns,
            columns,
            _to_binary_array(content, np.full(len(rows), self.window)),
        )

    def judge_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _rebatch_by_chunk_group(batches):
            yield from filter(len, self.judge(pieces))


def _anchor_hash(search: _SubstringSearch) -> Column:
    # Hashes are incompressible, so recompute them on both sides of a shuffle instead of shuffling them.
    return F.xxhash64(F.substring("piece", F.col("lead").cast("int") + 1, search.gram))


def _find_spans_in_pass(
    pieces: DataFrame, search: _SubstringSearch, tasks: int
) -> DataFrame:
    spans, anchor = [], _anchor_hash(search)
    while not spans or not pieces.isEmpty():
        partitioned_chunks = pieces.repartition(tasks, anchor, "hand")
        sorted_chunks = partitioned_chunks.withColumn(
            "anchor", anchor
        ).sortWithinPartitions("anchor", "hand")
        match_results = store(
            sorted_chunks.mapInArrow(search.judge_all, _MATCH_RESULTS_SCHEMA),
            "verdicts",
        )
        spans.append(
            match_results.where(F.col("piece").isNull()).select(
                "doc_id", "start", "end"
            )
        )
        next_num_groups = F.ceil(F.col("hands") / search.hand_size)
        anchor = F.xxhash64("piece")
        regroup_columns = {
            "hand": F.col("hand") % next_num_groups,
            "hands": next_num_groups,
            "lead": F.lit(0).cast("long"),
        }
        pieces = (
            match_results.where(F.col("piece").isNotNull())
            .drop("end")
            .withColumns(regroup_columns)
        )
    return functools.reduce(DataFrame.union, spans)


def _find_repeated_spans(pieces: DataFrame, search: _SubstringSearch) -> DataFrame:
    """Find duplicate spans in passes split by anchor. Equal windows have equal anchors, so passes are independent."""
    num_passes = min(math.ceil(search.tally.shards / _SHARDS_PER_WAVE), _MAX_PASSES)
    spans = []
    tasks = math.ceil(search.tally.tasks / num_passes)
    for pass_index in range(num_passes):
        pass_chunks = pieces.where(
            F.pmod(_anchor_hash(search), F.lit(num_passes)) == pass_index
        )
        spans.append(
            store_with_cleanup(
                pieces.sparkSession,
                functools.partial(_find_spans_in_pass, pass_chunks, search, tasks),
                "wave",
            )
        )
    return functools.reduce(DataFrame.union, spans)


def _remove_spans(documents: pa.Table, spans: pa.Table) -> pa.Table:
    shard = _Shard(documents)
    num_documents = len(documents)
    doc_offsets = shard.origins(spans["doc_id"].to_numpy())
    starts, ends = (
        np.sort(doc_offsets + spans[name].to_numpy()) for name in ("start", "end")
    )
    text_indices = np.searchsorted(shard.offsets, starts, side="right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (text_indices[1:] != text_indices[:-1])
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    text_indices = text_indices[is_new_span]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(shard.data)
    )
    kept_bytes = shard.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    sizes = np.diff(shard.offsets)
    removed_sizes = np.bincount(text_indices, ends - starts, num_documents).astype(
        np.int64
    )
    merged_spans = build_struct_array(
        start=starts - shard.offsets[text_indices],
        end=ends - shard.offsets[text_indices],
    )
    return pa.table(
        {
            "row": shard.table["row"],
            "n_bytes": sizes,
            "removed_spans": build_list_array(
                text_indices, num_documents, merged_spans
            ),
            "kept_bytes": _to_binary_array(kept_bytes, sizes - removed_sizes),
        }
    )


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = 50, hand_size: int = 1_024
) -> DataFrame:
    """Remove every substring of at least `min_length` bytes that also occurs in a document with a smaller `doc_id`.

    Every row is returned with `n_bytes` (the UTF-8 size of its input text), its maximal `removed_spans` as byte
    offsets, and the `kept_bytes`. `text` is replaced by the decoded `kept_bytes`, with U+FFFD for partial characters.
    Matches are computed on the original input and never cross document boundaries. `hand_size` is the approximate
    maximum number of chunks sorted together and does not affect the result.

    - A null text has zero bytes and stays null. A text shorter than `min_length` is unchanged.
    - Each task processes shards of about 4 MB, or a single longer text.
    - Repeats within a document are kept. So are repeats across rows with the same id, such as duplicate rows, since
      none precedes another. A row with a null id is unchanged and never causes removals from other rows.
    - Empty input produces an empty result. Other columns pass through, unless an output column has the same name.
    """
    if min_length < 1 or hand_size < 2:
        raise ValueError("min_length must be at least 1, and hand_size at least 2.")
    corpus_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_shards = (
        _SHARDS_PER_CORE * documents.sparkSession.sparkContext.defaultParallelism
    )
    counter = DistributedCounter.among(
        max(min_shards, math.ceil(corpus_bytes / _SHARD_BYTES)), _MOST_PARTNERS
    )
    search = _SubstringSearch(min_length, hand_size, counter)

    def group_by_shard(frame: DataFrame) -> GroupedData:
        null_id_salt = (
            [F.when(F.col("doc_id").isNull(), F.col("text"))]
            if "row" in frame.columns
            else []
        )
        shard = F.pmod(F.xxhash64("doc_id", *null_id_salt), F.lit(counter.shards))
        return counter.grouped(frame.withColumn("shard", shard), "shard")

    packed_rows = pack_row(
        documents,
        doc_id=F.col("doc_id").cast("long"),
        text=F.col("text").cast("binary"),
    )
    texts = packed_rows.where(F.col("doc_id").isNotNull()).drop("row")

    def find_spans() -> DataFrame:
        anchor_counts = group_by_shard(texts).applyInArrow(
            lambda shard: search.count_anchors(shard), COUNT_LISTS_SCHEMA
        )
        shards = group_by_shard(texts).cogroup(
            counter.grouped(counter.repeated(anchor_counts), "sender")
        )
        pieces = shards.applyInArrow(
            lambda shard, anchors: search.cut_pieces(shard, anchors), _CHUNKS_SCHEMA
        )
        return _find_repeated_spans(store(pieces, "pieces"), search)

    spans = store_with_cleanup(documents.sparkSession, find_spans, "spans")
    packed_rows = packed_rows.withColumn(
        "row", F.col("row").withField("text", F.col("text").isNotNull())
    )
    schema = StructType(
        [packed_rows.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    deduplicated = (
        group_by_shard(packed_rows)
        .cogroup(group_by_shard(spans))
        .applyInArrow(_remove_spans, schema)
    )
    text = F.when(
        F.col("row.text"), F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return unpack_row(
        deduplicated, text=text, **{name: F.col(name) for name in schema.names[1:]}
    )
