"""Content-defined anchor selection (winnowing) over the sliding windows of a text.

A window's anchor is its n-gram with the smallest hash, with ties going to the leftmost (Schleimer, Wilkerson
and Aiken, SIGMOD 2003). Identical windows therefore have the same anchor at the same offset, and consecutive
windows usually share an anchor. A chunk is a span of text whose windows all have the same anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cyclewatch.llm.characters import splitmix64

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)

# Sized so the hashes for one batch of windows fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2**15


class AnchoredChunks(NamedTuple):
    """Parallel arrays of each chunk's text index, byte range in the buffer, anchor position and 63-bit anchor hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    at: np.ndarray
    anchor: np.ndarray


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def split_anchored_chunks(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> AnchoredChunks:
    """Split texts into chunks that cover each window exactly once.

    `offsets` gives the text boundaries within the byte buffer `data`.
    """
    max_batch_bytes = min(len(data), _WINDOW_BATCH_SIZE + window_size)
    powers = np.cumprod(np.full(max_batch_bytes, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(max_batch_bytes, pow(_HASH_BASE, -1, 2**64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    positions = np.arange(max_batch_bytes, dtype=np.uint64)
    num_windows = len(data) - window_size + 1

    results = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        batch = data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size - 1]
        prefix_sums = np.zeros(len(batch) + 1, np.uint64)
        num_ngrams = len(batch) - ngram_size + 1
        np.cumsum(batch * powers[: len(batch)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        ) * inverse_powers[:num_ngrams]
        minima = _sliding_minimum(
            hashes & ~_POSITION_MASK | positions[:num_ngrams],
            window_size - ngram_size + 1,
        )
        starts = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        anchor_pos = (minima[starts] & _POSITION_MASK).astype(np.int64)
        results.append(
            np.stack(
                [
                    batch_start + starts,
                    batch_start + anchor_pos,
                    (splitmix64(hashes[anchor_pos]) >> np.uint64(1)).astype(np.int64),
                ]
            )
        )

    starts, anchor_pos, anchor_hashes = np.concatenate(results, axis=1)
    text_indices = np.searchsorted(offsets, anchor_pos, side="right") - 1
    ends = np.minimum(
        np.append(starts, num_windows)[1:] + window_size - 1, offsets[text_indices + 1]
    )
    starts = np.maximum(starts, offsets[text_indices])
    has_full_window = ends - starts >= window_size
    return AnchoredChunks(
        *(
            values[has_full_window]
            for values in (text_indices, starts, ends, anchor_pos, anchor_hashes)
        )
    )
