"""Distributed counting of duplicate hashes: each shard gets the global counts of its hashes that are not unique.

Hashes are range-partitioned, with one owner partition per shard. A shard sends one list to each owner, so a
shuffle row batches many hashes. With very many shards those lists would shrink to single hashes, and the
owner of a hot hash would receive a row from every shard. In that case lists are routed in multiple hops along
the edges of a de Bruijn graph: each hop appends one more digit of the owner's id to the sender's id. Counts
are partially aggregated at every node, and the totals are propagated back along the same route.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from cyclewatch.llm.characters import build_list_array
from cyclewatch.llm.frames import store

COUNT_LISTS_SCHEMA = (
    "receiver long, sender long, hashes array<long>, counts array<long>"
)

_SHARDS_PER_TASK = 4


def _sum_counts_by_hash(
    received: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, their total counts, and each input hash's index among them."""
    hashes, counts = (
        pc.list_flatten(received[name]).to_numpy() for name in ("hashes", "counts")
    )
    distinct_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
    return (
        distinct_hashes,
        np.bincount(inverse_indices, counts).astype(np.int64),
        inverse_indices,
    )


def lookup_totals(
    hashes: np.ndarray | pa.ChunkedArray, answers: pa.Table
) -> np.ndarray:
    """Look up the total count of each hash in `answers`, defaulting to 1 if it is missing."""
    indices = pc.index_in(hashes, pc.list_flatten(answers["hashes"]))
    return pc.list_flatten(answers["counts"]).take(indices).fill_null(1).to_numpy()


def _build_responses(received: pa.Table, totals: np.ndarray) -> pa.Table:
    """Filter the received lists to duplicate hashes and replace their counts with `totals`."""
    hashes = received["hashes"].combine_chunks()
    is_duplicate = totals > 1
    row_indices, parent_indices = np.unique(
        pc.list_parent_indices(hashes).to_numpy()[is_duplicate], return_inverse=True
    )
    responses = received.select(["receiver", "sender"]).take(row_indices)
    responses = responses.append_column(
        "hashes",
        build_list_array(
            parent_indices, len(row_indices), hashes.flatten().filter(is_duplicate)
        ),
    )
    return responses.append_column(
        "counts",
        build_list_array(parent_indices, len(row_indices), totals[is_duplicate]),
    )


def _aggregate_and_respond(received: pa.Table) -> pa.Table:
    _, totals, inverse_indices = _sum_counts_by_hash(received)
    return _build_responses(received, totals[inverse_indices])


def _propagate_totals(received: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        received, lookup_totals(pc.list_flatten(received["hashes"]), answers)
    )


@dataclass(frozen=True)
class DistributedCounter:
    """Counts hashes across shards in `hops` routing steps, with a fan-in and fan-out of `partners` per node."""

    partners: int
    hops: int

    @classmethod
    def among(cls, min_shards: int, most_partners: int) -> DistributedCounter:
        """Create a counter for at least `min_shards` shards, minimising hops first and then partners."""
        hops = next(
            hops for hops in itertools.count(1) if most_partners**hops >= min_shards
        )
        return cls(
            next(
                partners
                for partners in itertools.count(2)
                if partners**hops >= min_shards
            ),
            hops,
        )

    @property
    def shards(self) -> int:
        return self.partners**self.hops

    @property
    def tasks(self) -> int:
        return -(-self.shards // _SHARDS_PER_TASK)

    def grouped(self, df: DataFrame, shard_col: str) -> GroupedData:
        """Group by `shard_col` with a few shards per task, regardless of the session's shuffle partition setting."""
        return df.repartition(self.tasks, shard_col).groupBy(shard_col)

    def send(
        self, sender: int, hashes: np.ndarray, counts: np.ndarray, hop: int = 1
    ) -> pa.Table:
        """Build a node's outgoing `COUNT_LISTS_SCHEMA` rows from its sorted, distinct 63-bit hashes."""
        owner_ids = hashes // -(-(2**63) // self.shards)
        digits, parent_indices = np.unique(
            owner_ids // self.partners ** (self.hops - hop) % self.partners,
            return_inverse=True,
        )
        return pa.table(
            {
                "receiver": sender * self.partners % self.shards + digits,
                "sender": np.full(len(digits), sender),
                "hashes": build_list_array(parent_indices, len(digits), hashes),
                "counts": build_list_array(parent_indices, len(digits), counts),
            }
        )

    def repeated(self, sent_df: DataFrame, hop: int = 1) -> DataFrame:
        """Return materialised `COUNT_LISTS_SCHEMA` rows with the global counts of each `sender`'s duplicate hashes."""
        if hop == self.hops:
            return store(
                self.grouped(sent_df, "receiver").applyInArrow(
                    _aggregate_and_respond, COUNT_LISTS_SCHEMA
                ),
                "repeated-hashes",
            )

        def aggregate_and_forward(received: pa.Table) -> pa.Table:
            hashes, totals, _ = _sum_counts_by_hash(received)
            return self.send(received["receiver"][0].as_py(), hashes, totals, hop + 1)

        requests = self.grouped(store(sent_df, "counted-hashes"), "receiver")
        responses = self.grouped(
            self.repeated(
                requests.applyInArrow(aggregate_and_forward, COUNT_LISTS_SCHEMA),
                hop + 1,
            ),
            "sender",
        )
        return store(
            requests.cogroup(responses).applyInArrow(
                _propagate_totals, COUNT_LISTS_SCHEMA
            ),
            "repeated-hashes",
        )
