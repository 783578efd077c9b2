"""Tests that backfill splits historical data into micro-batches without tasks buffering their input rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from cyclewatch.streaming.backfill import backfill
from cyclewatch.streaming.sinks import live_job
from tests.support import make_series


@pytest.mark.parametrize(
    ("rows", "deliveries", "expected"),
    [(9, 3, [[0, 1, 2], [3, 4, 5], [6, 7, 8]]), (2, 5, [[0], [1]]), (1, 2, [[0]])],
)
def test_delivers_each_row_exactly_once_without_partitioned_writes(
    spark, tmp_path, monkeypatch, rows, deliveries, expected
):
    original_parquet = DataFrameWriter.parquet
    partition_by_args = []
    batches = []

    def parquet_spy(writer, path, **options):
        partition_by_args.append(options.get("partitionBy"))
        original_parquet(writer, path, **options)

    def make_job(stream, folder):
        return live_job(
            stream,
            folder,
            lambda batch, _: batches.append(sorted(row.seq for row in batch.collect())),
            list,
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    backfill(
        make_series(spark, [1.0] * rows),
        "readings",
        "seq",
        make_job,
        str(tmp_path),
        deliveries,
    )
    assert batches == expected
    assert partition_by_args and not any(partition_by_args)
