"""A task's rows do not follow the size of the table, and long series are shuffled once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewatch.operators.drift import detect_drift
from cyclewatch.ordering import MAX_GROUP_ROWS, Ordered
from cyclewatch.queries import detection, exports, live, models, sql, verdicts
from cyclewatch.session import SHUFFLE_PARTITIONS
from cyclewatch.streaming.backfill import backfill
from cyclewatch.streaming.buckets import BucketTable
from cyclewatch.streaming.sinks import live_job
from tests.support import assert_same_rows, make_series, stated_in_sql

ANALYSES = [
    detection.drift_parameter_sweep,
    detection.configured_detection,
    live.stream_risk_alerts,
    live.stream_event_log,
    live.stream_anomaly_totals,
    verdicts.detector_evaluation,
    live.stream_drift_detection,
    detection.detection_by_segment,
    detection.cumulative_cusum,
    live.stream_spike_detection,
    live.stream_late_readings,
    detection.composed_detection_run,
    models.saved_pipeline_scoring,
    verdicts.fleet_detection_run,
    exports.csv_to_reports,
    detection.drift_tuning,
    detection.spike_threshold_sweep,
]


@pytest.fixture
def session(spark, monkeypatch):
    """A session whose own shuffles have one partition, and in which small tables fill many tasks."""
    monkeypatch.setattr("cyclewatch.ordering.blocks.TASK_ROWS", 400)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 1)
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, 1)
    return session


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda analysis: analysis.__name__)
def test_windows_get_tasks_by_their_rows_and_give_the_same_result(
    session, odd_tables, monkeypatch, analysis
):
    session.conf.set(
        MAX_GROUP_ROWS, 100_000 if analysis.__module__ == live.__name__ else 1_000
    )
    for_windows, tasks = Ordered.for_windows, []

    def noting_first_tasks(ordered: Ordered) -> Ordered:
        spread = for_windows(ordered)
        if not tasks and ordered.sizes.total > 400:
            windowed = spread.rows.select(F.row_number().over(spread.window()))
            tasks.append(windowed.rdd.getNumPartitions())
        return spread

    monkeypatch.setattr(Ordered, "for_windows", noting_first_tasks)
    result = analysis(session, odd_tables).toArrow()
    assert len(result) and tasks[0] > 1
    if analysis.__name__ in sql.names():
        expected = stated_in_sql(analysis.__name__, odd_tables)
        assert_same_rows(result.select(expected.column_names), expected)


def test_blocks_are_not_shuffled_again_and_leave_nothing_in_the_catalog(
    session, capsys
):
    session.conf.set(MAX_GROUP_ROWS, 200)
    detect_drift(
        make_series(session, np.random.default_rng(1).uniform(1, 2, 1_000))
    ).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert not [
        table for table in session.catalog.listTables() if not table.isTemporary
    ]


@pytest.mark.parametrize("reach", [0, 7])
def test_a_sliding_window_reaches_over_thinned_blocks_without_a_shuffle(
    session, capsys, reach
):
    session.conf.set(MAX_GROUP_ROWS, 200)
    kept = [at for at in range(1_000) if at < 300 or at % 40 == 0]
    thinned = Ordered.of(make_series(session, [1.0] * 1_000)).where(
        F.col("seq").isin(kept)
    )
    summed = thinned.sliding(
        reach,
        lambda rows, last: rows.withColumn("total", F.sum("seq").over(last(reach + 1))),
    )
    summed.rows.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    expected = [
        (at, sum(kept[max(0, index - reach) : index + 1]))
        for index, at in enumerate(kept)
    ]
    assert sorted(summed.rows.select("seq", "total").collect()) == expected


def test_a_large_live_batch_gets_more_partitions_than_its_stream(session, tmp_path):
    seen = []

    def note_partitions(batch, _):
        seen.append(batch.sparkSession.conf.get(SHUFFLE_PARTITIONS))

    def make_job(stream, folder):
        return live_job(stream, folder, note_partitions, list)

    backfill(
        make_series(session, [1.0] * 2_000),
        "readings",
        "seq",
        make_job,
        str(tmp_path),
        deliveries=1,
    )
    assert seen == ["5"] and session.conf.get(SHUFFLE_PARTITIONS) == "1"


def test_a_corrected_table_is_read_in_tasks_by_its_rows(session, tmp_path):
    rows = make_series(session, [1.0] * 2_000)
    table = BucketTable(session, str(tmp_path), ["series_id", "seq"], rows.schema)
    table.upsert(rows, 0)
    stored = table.read()
    assert stored.rdd.getNumPartitions() == 5
    assert_same_rows(stored, rows)
