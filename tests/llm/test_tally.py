"""Tests for distributed hash counting across shards against an in-memory Counter."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cyclewatch.llm import frames
from cyclewatch.llm.tally import COUNT_LISTS_SCHEMA, DistributedCounter


@pytest.mark.parametrize(
    ("shards", "expected"),
    [
        (1, DistributedCounter(2, 1)),
        (8_192, DistributedCounter(8_192, 1)),
        (8_193, DistributedCounter(91, 2)),
        (25_000_000, DistributedCounter(5_000, 2)),
    ],
)
def test_adds_hops_only_when_shards_exceed_max_fan_in(shards, expected):
    assert DistributedCounter.among(shards, most_partners=8_192) == expected


@pytest.mark.parametrize("tally", [DistributedCounter(27, 1), DistributedCounter(3, 3)])
def test_each_shard_receives_global_counts_with_bounded_fan_in(
    spark, monkeypatch, tally
):
    rng, max_fan_ins = np.random.default_rng(3), []
    hash_pool = rng.integers(0, 2**63, 2_000)
    common_hashes = [0, 2**63 - 1]
    shard_hashes = [
        (
            np.append(rng.choice(hash_pool, 100), common_hashes)
            if shard != 5
            else hash_pool[:0]
        )
        for shard in range(27)
    ]
    partial_counts = pa.concat_tables(
        tally.send(shard, *np.unique(hashes, return_counts=True))
        for shard, hashes in enumerate(shard_hashes)
    )

    def store_spy(df, label):
        stored_df = frames.store(df, label)
        max_fan_ins.append(
            stored_df.groupBy("receiver").count().agg(F.max("count")).first()[0]
        )
        return stored_df

    monkeypatch.setattr("cyclewatch.llm.tally.store", store_spy)
    result_df = tally.repeated(
        spark.createDataFrame(partial_counts.combine_chunks(), COUNT_LISTS_SCHEMA)
    )
    totals = Counter(np.concatenate(shard_hashes).tolist())
    expected = [
        (shard, value, totals[value])
        for shard, hashes in enumerate(shard_hashes)
        for value in set(hashes.tolist())
    ]
    actual = result_df.select(
        "sender", F.inline(F.arrays_zip("hashes", "counts"))
    ).collect()
    assert sorted(actual) == sorted(row for row in expected if row[2] > 1)
    assert max(max_fan_ins) <= tally.partners
