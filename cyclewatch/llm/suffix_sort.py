"""Sort suffixes with a merge sort that compares prefix hashes.

Binary search over polynomial prefix hashes finds the longest common prefix (LCP) of two suffixes, and the next
byte determines their order, so a comparison takes logarithmic time. Because hashes may collide, the result is
verified against the raw bytes, and the sort is retried with a different hash function if verification fails.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from cyclewatch.llm.characters import concat_ranges

_PRIME = 2**31 - 1


class SuffixArray(NamedTuple):
    """Sorted suffix indices (`order`) and each one's LCP with its predecessor (`common`; -1 at a group start)."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return an equivalence class id per suffix, determined by its group and first `prefix_length` bytes."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = np.cumsum(self.common < prefix_length)
        return class_ids


def _batch_binary_search(
    low: np.ndarray,
    high: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run vectorized binary searches, assuming `predicate(indices, values)` is true at `low` and false at `high`."""
    active = np.flatnonzero(high - low > 1)
    while len(active):
        middle = (low[active] + high[active]) // 2
        satisfied = predicate(active, middle)
        low[active[satisfied]], high[active[~satisfied]] = (
            middle[satisfied],
            middle[~satisfied],
        )
        active = active[high[active] - low[active] > 1]
    return low


class _HashedSuffixes:
    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, base: int, modulus: int
    ) -> None:
        self.symbols, self.lengths = symbols, lengths
        self.hashes = np.zeros((symbols.shape[1] + 1, len(symbols)), np.uint32)
        for position, column in enumerate(np.ascontiguousarray(symbols.T)):
            unreduced = self.hashes[position] * np.uint64(base) + column
            # In NumPy, floor division by a constant is several times faster than modulo.
            self.hashes[position + 1] = unreduced - unreduced // modulus * modulus

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        def hashes_match(
            pairs: np.ndarray | slice, prefix_lengths: np.ndarray
        ) -> np.ndarray:
            row_offsets = prefix_lengths * len(self.lengths)
            return self.hashes.take(row_offsets + left[pairs]) == self.hashes.take(
                row_offsets + right[pairs]
            )

        min_lengths = np.minimum(self.lengths[left], self.lengths[right])
        return _batch_binary_search(
            np.where(hashes_match(slice(None), min_lengths), min_lengths, 0),
            min_lengths,
            hashes_match,
        )

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(left, right)
        mismatch_positions = np.minimum(lcp, self.symbols.shape[1] - 1)
        is_smaller = (
            self.symbols[left, mismatch_positions]
            < self.symbols[right, mismatch_positions]
        )
        return (lcp == self.lengths[left]) | (lcp < self.lengths[right]) & is_smaller

    def merge(
        self, order: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> None:
        """Merge each pair of sorted runs `[start, start + width)` and `[start + width, end)` of `order` in place."""
        right_sizes = ends - starts - width
        left = order[concat_ranges(starts, np.full_like(starts, width))]
        right = order[concat_ranges(starts + width, right_sizes)]
        left_starts = np.repeat(starts, right_sizes)
        predecessors = _batch_binary_search(
            left_starts - 1,
            left_starts + width,
            lambda indices, positions: self.in_order(order[positions], right[indices]),
        )
        # The running maximum keeps target positions distinct even if a hash collision corrupts a search result.
        target_positions = (
            np.maximum.accumulate(predecessors)
            + 1
            + concat_ranges(np.zeros_like(right_sizes), right_sizes)
        )
        order[
            np.setdiff1d(
                concat_ranges(starts, ends - starts),
                target_positions,
                assume_unique=True,
            )
        ] = left
        order[target_positions] = right

    def sort(self, group_offsets: np.ndarray) -> np.ndarray:
        order = np.arange(group_offsets[-1])
        group_sizes = np.diff(group_offsets)
        width = 1
        while width < group_sizes.max():
            num_merges = (group_sizes + width - 1) // (2 * width)
            starts = np.repeat(
                group_offsets[:-1], num_merges
            ) + 2 * width * concat_ranges(np.zeros_like(num_merges), num_merges)
            ends = np.minimum(
                starts + 2 * width, np.repeat(group_offsets[1:], num_merges)
            )
            needs_merge = ~self.in_order(
                order[starts + width - 1], order[starts + width]
            )
            self.merge(order, starts[needs_merge], ends[needs_merge], width)
            width *= 2
        return order

    def agree_on_bytes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> bool:
        prefix_mask = np.arange(self.symbols.shape[1]) < lcp[:, None]
        return not (prefix_mask & (self.symbols[left] != self.symbols[right])).any()


def iter_hash_params() -> Iterator[tuple[int, int]]:
    """Return an infinite, deterministic sequence of (base, modulus) pairs, identical in every task."""
    return (
        (random.Random(attempt).randrange(256, _PRIME), _PRIME)
        for attempt in itertools.count()
    )


def sort_suffixes(
    symbols: np.ndarray,
    lengths: np.ndarray,
    group_offsets: np.ndarray,
    hash_params: Iterable[tuple[int, int]] | None = None,
) -> SuffixArray:
    """Sort the suffixes within each group. Suffix i is the first `lengths[i]` bytes of `symbols[i]`.

    `group_offsets` holds each group's first row, followed by the total row count. `hash_params` gives the (base,
    modulus) pairs to try in turn. Verifying adjacent pairs is sufficient, since the ordering is transitive.
    """
    successors = np.setdiff1d(
        np.arange(group_offsets[-1]), group_offsets, assume_unique=True
    )
    for base, modulus in hash_params or iter_hash_params():
        suffixes = _HashedSuffixes(symbols, lengths, base, modulus)
        order = suffixes.sort(group_offsets)
        lcp = np.full(group_offsets[-1], -1)
        left = order[successors - 1]
        right = order[successors]
        lcp[successors] = suffixes.common_extension(left, right)
        if (
            suffixes.agree_on_bytes(left, right, lcp[successors])
            and suffixes.in_order(left, right).all()
        ):
            return SuffixArray(order, lcp)
    raise ValueError("Every hash function that was offered collides on these suffixes.")
