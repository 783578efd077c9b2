"""Build word shingle sets and prefilter near-duplicate candidates by their number of shared shingles."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.characters import (
    CharacterBatch,
    iter_text_batches,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
)

_WHITESPACE = " \t\n\v\f\r"
_MIN_BUCKETS = 256
_TEXT_BYTES_PER_BUCKET = 16 << 20
_PACKETS_SCHEMA = (
    "bucket bigint, tokens binary, owners binary, repeated binary, tallies binary"
)


def _lower_ascii(character: str) -> int:
    return ord(character.lower() if character.isascii() else character)


def build_shingle_sets(
    characters: CharacterBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and the text index of each hash."""
    words = characters.runs(
        characters.mapped(lambda character: character not in _WHITESPACE)
    )
    counts = np.diff(words.offsets)
    # Zero-pad each text so that a short one produces a single shingle containing all its words.
    padded_starts = lengths_to_offsets(counts + shingle_size - 1)
    padded = np.zeros(padded_starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_starts[:-1], counts)] = words.hashes(_lower_ascii)[0]
    weighted_sums = sum(
        padded[shift : shift - shingle_size] * factor
        for shift, factor in enumerate(splitmix64(np.arange(shingle_size)) | 1)
    )

    counts = np.maximum(counts - shingle_size + 1, counts > 0)
    shingles = splitmix64(
        weighted_sums[concat_ranges(padded_starts[:-1], counts)]
    ).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    text_indices = offsets_to_parent_indices(offsets)
    is_first_occurrence = np.r_[
        True, (shingles[1:] != shingles[:-1]) | (text_indices[1:] != text_indices[:-1])
    ][: len(text_indices)]
    return shingles[is_first_occurrence], text_indices[is_first_occurrence]


def _is_duplicate(sorted_values: np.ndarray) -> np.ndarray:
    equals_next = sorted_values[1:] == sorted_values[:-1]
    return (np.r_[False, equals_next] | np.r_[equals_next, False])[: len(sorted_values)]


def _build_packets(
    doc_ids: np.ndarray, characters: CharacterBatch, shingle_size: int, num_buckets: int
) -> pa.RecordBatch:
    """Pack a batch's shingles into one row per bucket, reducing each hash to a bucket and a 32-bit token.

    A shingle that is `repeated` within the batch is already known to be shared. It is counted in the batch's
    `tallies` and emitted once without document ids, so boilerplate on every page does not become a hot key.
    """
    shingles, text_indices = build_shingle_sets(characters, shingle_size)
    keys = (shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF
    order = np.argsort(keys)
    keys, text_indices = keys[order], text_indices[order]
    is_shared = _is_duplicate(keys)
    singleton_keys = keys[~is_shared]
    singleton_doc_ids = doc_ids[text_indices[~is_shared]]
    repeated_keys = np.unique(keys[is_shared])
    doc_stats = np.column_stack(
        [
            doc_ids,
            *(
                np.bincount(indices, minlength=len(doc_ids))
                for indices in (text_indices, text_indices[is_shared])
            ),
        ]
    )

    stats_bucket = int(splitmix64(doc_ids[:1])[0]) % num_buckets
    used_buckets = np.union1d(
        keys[np.diff(keys >> 32, prepend=-1) > 0] >> 32, [stats_bucket]
    )

    def pack_by_bucket(sorted_keys: np.ndarray, values: np.ndarray) -> pa.Array:
        byte_offsets = (
            np.r_[np.searchsorted(sorted_keys, used_buckets << 32), len(values)]
            * values.itemsize
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(used_buckets),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
        )

    return pa.record_batch(
        {
            "bucket": used_buckets,
            "tokens": pack_by_bucket(singleton_keys, singleton_keys.astype(np.uint32)),
            "owners": pack_by_bucket(singleton_keys, singleton_doc_ids),
            "repeated": pack_by_bucket(repeated_keys, repeated_keys.astype(np.uint32)),
            "tallies": [
                doc_stats.tobytes() if bucket == stats_bucket else b""
                for bucket in used_buckets.tolist()
            ],
        }
    )


def _count_shared(packets: pa.Table) -> pa.Table:
    """Count each document's shingles shared with other batches in one bucket, and unpack the bucket's `tallies`."""

    def unpack_column(column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(packets[column].to_pylist()), dtype)

    tokens = np.concatenate(
        [unpack_column("tokens", np.uint32), unpack_column("repeated", np.uint32)]
    )
    token_doc_ids = unpack_column("owners", np.int64)
    order = np.argsort(tokens)
    duplicate_indices = order[_is_duplicate(tokens[order])]
    doc_ids, shared_across_batches = np.unique(
        token_doc_ids[duplicate_indices[duplicate_indices < len(token_doc_ids)]],
        return_counts=True,
    )
    stats_doc_ids, sizes, shared_in_batch = (
        unpack_column("tallies", np.int64).reshape(-1, 3).T
    )
    sizes = pa.concat_arrays([pa.array(sizes), pa.nulls(len(doc_ids), pa.int64())])
    return pa.table(
        {
            "doc_id": np.r_[stats_doc_ids, doc_ids],
            "size": sizes,
            "shared": np.r_[shared_in_batch, shared_across_batches],
        }
    )


def build_candidate_sets(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return `doc_id` and set `size` for every document, plus `shingles` and `digest` for near-duplicate candidates.

    A set can reach the similarity threshold only if at least that fraction of its shingles occurs in other
    documents. The count covers all documents and can only overestimate, so there are no false negatives.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(_MIN_BUCKETS, text_bytes // _TEXT_BYTES_PER_BUCKET)

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, characters in iter_text_batches(batch["text"]):
                yield _build_packets(
                    batch["doc_id"][rows].to_numpy(),
                    characters,
                    shingle_size,
                    num_buckets,
                )

    def emit_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, characters in iter_text_batches(batch["text"]):
                shingles, text_indices = build_shingle_sets(characters, shingle_size)
                shingle_sets = build_list_array(text_indices, len(characters), shingles)
                bounds = itertools.pairwise(shingle_sets.offsets.to_pylist())
                digests = [
                    xxhash.xxh3_128_digest(shingles[start:end]) if start < end else None
                    for start, end in bounds
                ]
                metadata = batch[rows].select(["doc_id", "size"])
                yield metadata.append_column("shingles", shingle_sets).append_column(
                    "digest", pa.array(digests, pa.binary())
                )

    counts = texts.mapInArrow(emit_packets, _PACKETS_SCHEMA).groupBy("bucket")
    counts = counts.applyInArrow(
        _count_shared, "doc_id bigint, size bigint, shared bigint"
    )
    meets_threshold = (
        F.sum("shared") * threshold.denominator >= F.max("size") * threshold.numerator
    )
    pruned_sizes = counts.groupBy("doc_id").agg(
        F.when(~meets_threshold & (F.count("size") == 1), F.max("size")).alias("size")
    )
    candidate_texts = (
        texts.join(pruned_sizes, "doc_id")
        .groupBy("doc_id")
        .agg(
            F.max("size").alias("size"),
            F.max(F.when(F.col("size").isNull(), F.col("text"))).alias("text"),
        )
    )
    shingle_sets = candidate_texts.mapInArrow(
        emit_shingle_sets,
        "doc_id bigint, size bigint, shingles array<bigint>, digest binary",
    )
    return shingle_sets.withColumn("size", F.coalesce("size", F.size("shingles")))
