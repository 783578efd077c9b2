"""Tests for the state streaming jobs write for open segments and the rows they emit when a segment closes."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cyclewatch.queries.plant import PLANT
from cyclewatch.streaming.segments import make_closed_segment_extractor
from tests.support import make_series


def test_long_open_segment_is_not_rewritten_every_batch_and_is_emitted_in_full(
    spark, tmp_path
):
    stuck_df = make_series(spark, [5.0] * 70, [1] * 65 + [2] * 5, name="stuck")
    busy_df = make_series(
        spark, [5.0] * 70, [seq // 15 for seq in range(70)], name="busy"
    )
    readings_df = (
        stuck_df.union(busy_df)
        .union(make_series(spark, [5.0] * 3, name="silent"))
        .coalesce(1)
    )
    initial_extractor, restarted_extractor = (
        make_closed_segment_extractor(readings_df, str(tmp_path), PLANT)
        for _ in range(2)
    )

    emitted_by_batch, written_counts = {}, {}
    for extractor, batch_ids in (
        (initial_extractor, [0, 1, 2, 3]),
        (restarted_extractor, [3, 4, 5, 6]),
    ):
        for batch_id in batch_ids:
            segments = extractor(
                readings_df.where(F.floor(F.col("seq") / 10) == batch_id), batch_id
            )
            emitted_by_batch[batch_id] = segments.frame.select(
                "series_id", "seq", "cycle_segment_id"
            ).collect()
            open_readings = pq.read_table(
                tmp_path / "open_readings" / f"batch_id={batch_id}"
            )
            written_counts[batch_id] = (
                open_readings["series_id"].to_pylist().count("stuck")
            )

    expected = [(6, "stuck", seq, 1) for seq in range(65)]
    expected += [
        ((seq // 15 + 1) * 15 // 10, "busy", seq, seq // 15 + 1) for seq in range(60)
    ]
    assert sorted(
        (batch_id, *row) for batch_id, rows in emitted_by_batch.items() for row in rows
    ) == sorted(expected)
    assert list(written_counts.values()) == [10, 20, 10, 40, 10, 20, 5]
