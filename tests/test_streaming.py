"""Tests for streaming jobs with uneven micro-batches, restarts, batch replays and late-arriving data."""

from __future__ import annotations

import itertools
from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch import DetectionRun, GrowingForest
from cyclewatch.queries import live, models
from cyclewatch.queries.plant import PLANT
from cyclewatch.sources.tables import read_table
from cyclewatch.streaming.backfill import backfill
from cyclewatch.streaming.detection import drift_job
from cyclewatch.streaming.jobs import LIVE_JOBS, open_job
from cyclewatch.streaming.late import late_counts
from cyclewatch.streaming.segments import shape_job
from cyclewatch.streaming.sinks import (
    AppendTable,
    BatchTable,
    BatchStateTable,
    SnapshotTable,
)
from cyclewatch.streaming.verdicts import verdict_job
from cyclewatch.workspace import run_concurrently
from tests import made_up_plant
from tests.support import (
    START,
    assert_same_rows,
    collect_columns,
    remove_last_commit,
    make_series,
    stated_in_sql,
)


def _run_with_restarts(
    spark, name: str, deliveries: list[list[tuple]], root: Path
) -> DataFrame:
    """Restart the job for each input batch, force a replay of the second batch, and return the output."""
    input_dir = root / name / "inbox"
    job_dir = root / name / "job"
    input_dir.mkdir(parents=True)
    for batch_index, rows in enumerate(deliveries):
        made_up_plant.write_rows(
            LIVE_JOBS[name].source, rows[::-1], input_dir / f"{batch_index}.parquet"
        )
        job = open_job(spark.newSession(), name, str(input_dir), str(job_dir), PLANT)
        job.catch_up()
        if batch_index == 1:
            remove_last_commit(job_dir)
            job.catch_up()
    return job.read()


def _split_into_batches(rows: list[tuple], *split_indices: int) -> list[list[tuple]]:
    return [
        rows[start:end]
        for start, end in itertools.pairwise([0, *split_indices, len(rows)])
    ]


def _assert_jobs_match_sql(
    spark, statements: dict[str, str], deliveries, root: Path, tables_dir: str
) -> None:
    results = run_concurrently(
        spark,
        *(
            partial(_run_with_restarts, spark, name, deliveries, root)
            for name in statements
        ),
    )
    for result_df, statement_name in zip(results, statements.values()):
        expected = stated_in_sql(statement_name, tables_dir)
        assert_same_rows(result_df.select(*expected.column_names), expected)


def test_ordered_jobs_match_sql_across_batch_splits_restarts_and_replays(
    spark, odd_tables, tmp_path
):
    statements = {
        "spikes": "stream_spike_detection",
        "drift": "stream_drift_detection",
        "events": "stream_event_log",
        "alerts": "stream_risk_alerts",
        "totals": "stream_anomaly_totals",
        "features": "stream_segment_features",
        "shapes": "stream_shape_scores",
    }
    deliveries = _split_into_batches(
        sorted(made_up_plant.generate_tables()["readings"]), 7, 1_500, 1_501, 2_000
    )
    _assert_jobs_match_sql(spark, statements, deliveries, tmp_path, odd_tables)


@pytest.mark.parametrize(
    ("table", "statements"),
    [
        ("readings", {"cycle-stats": "stream_cycle_stats"}),
        (
            "detector_notices",
            {
                "cycle-severity": "stream_cycle_severity",
                "alert-budget": "stream_alert_budget",
            },
        ),
    ],
)
def test_upsert_jobs_handle_out_of_order_input(
    spark, odd_tables, tmp_path, table, statements
):
    _assert_jobs_match_sql(
        spark,
        statements,
        _split_into_batches(made_up_plant.generate_tables()[table], 100, 200),
        tmp_path,
        odd_tables,
    )


def test_late_readings_merge_into_stored_cycles_without_state_store(spark, tmp_path):
    currents = {
        1: [1e6 + x for x in (0.1, 0.4, 0.2, 0.9, 0.3, 0.7, 0.5)],
        2: [1e30 / 3] * 7,
        3: [4.0],
    }
    samples = [(cycle, x) for cycle, values in currents.items() for x in values]
    rows = [
        (seq, "motor", START, None, cycle, None, x)
        for seq, (cycle, x) in enumerate(samples)
    ]
    deliveries = [
        rows[3:10],
        rows[:1] + rows[10:],
        [(99, "motor", START, None, 1, None, None)],
        rows[1:3],
    ]
    stats = collect_columns(
        _run_with_restarts(spark, "cycle-stats", deliveries, tmp_path), "cycle_counter"
    )
    assert stats["n_readings"] == [7, 7, 1]
    assert stats["std"] == [pytest.approx(np.std(currents[1], ddof=1)), 0, None]
    assert stats["last_current"] == [values[-1] for values in currents.values()]
    assert not (tmp_path / "cycle-stats" / "job" / "checkpoint" / "state").exists()


def test_detects_spike_spanning_restart(spark, tmp_path):
    currents = [100.0 if seq in (40, 41) else 10.0 for seq in range(60)]
    rows = [
        (seq, "motor", START + timedelta(seconds=seq / 2), None, 1, None, x)
        for seq, x in enumerate(currents)
    ]
    flags = collect_columns(
        _run_with_restarts(spark, "spikes", _split_into_batches(rows, 41), tmp_path)
    )["spike_flag"]
    assert flags == [seq == 41 for seq in range(60)]


def test_out_of_order_readings_are_counted_not_dropped(spark, tmp_path):
    deliveries = [
        [(seq, "motor", START, None, 1, None, 1.0) for seq in batch]
        for batch in ([1, 5], [3, 6])
    ]
    totals = _run_with_restarts(spark, "totals", deliveries, tmp_path).first()
    assert (totals["n_readings"], totals["n_out_of_order"]) == (4, 1)


def test_streaming_job_resumes_from_backfill_state(spark, odd_tables, tmp_path):
    historical_rows, new_rows = _split_into_batches(
        sorted(made_up_plant.generate_tables()["readings"]), 3_000
    )
    history_df = read_table(spark, odd_tables, "readings").where(
        F.col("seq") <= historical_rows[-1][0]
    )
    for _ in range(2):
        backfill(history_df, "readings", "seq", drift_job, str(tmp_path), deliveries=3)
    assert len(list((tmp_path / "inbox").iterdir())) == 3

    made_up_plant.write_rows("readings", new_rows, tmp_path / "inbox" / "today.parquet")
    job = open_job(spark, "drift", str(tmp_path / "inbox"), str(tmp_path))
    query = job.start("1 second")
    query.processAllAvailable()
    query.stop()
    assert_same_rows(job.read(), stated_in_sql("stream_drift_detection", odd_tables))


def test_snapshot_replace_retains_previous_version_for_replay(spark, tmp_path):
    table = SnapshotTable(BatchTable(spark, str(tmp_path)))
    for batch_id in range(4):
        table.replace(spark.range(batch_id, batch_id + 1), batch_id)
    assert (table.read().collect(), table.before(3).collect()) == ([(3,)], [(2,)])
    assert table.versions.batch_ids() == [2, 3]


def test_append_table_compaction_preserves_rows_and_reduces_directory_count(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), fan_in=2)
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6, 7, 8]:
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert collect_columns(table.read(), "id") == {"id": [*range(batch_id + 1)]}
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
    assert sorted(directory.name for directory in (tmp_path / "merged").iterdir()) == [
        "0-4",
        "4-6",
        "4-8",
    ]
    assert table.batch_ids() == [6, 7, 8]


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write(spark.range(1), 0)
    spark.range(5, 6).write.parquet(str(tmp_path / "batch_id=1"))
    assert table.read().collect() == [(0,)]
    BatchTable(spark, str(tmp_path)).discard_before(9)
    assert table.batch_ids() == [0]


def test_state_table_archives_only_versions_from_before_restart(spark, tmp_path):
    first_run = BatchStateTable(spark, str(tmp_path))
    second_run = BatchStateTable(spark, str(tmp_path))
    for batch_id, table in enumerate([first_run] * 3 + [second_run] * 4):
        totals_df = table.add(
            spark.range(1).withColumn("seen", F.lit(1).cast("long")), ["id"], batch_id
        )
    assert totals_df.first().seen == 7
    assert len(list((tmp_path / "_replaced").iterdir())) == 2


def test_running_job_does_not_accumulate_state_versions_and_replay_is_idempotent(
    spark, odd_tables, tmp_path
):
    history_df = read_table(spark, odd_tables, "readings")
    job = backfill(
        history_df, "readings", "seq", partial(shape_job, settings=PLANT), str(tmp_path)
    )
    remove_last_commit(tmp_path)
    job.catch_up()
    assert [directory.parent.name for directory in tmp_path.rglob("_replaced")] == [
        "table"
    ]
    expected = stated_in_sql("stream_shape_scores", odd_tables)
    assert_same_rows(job.read().select(*expected.column_names), expected)


def test_streaming_scores_match_saved_model_scores(spark, odd_tables):
    join_keys = ["series_id", "cycle_segment_id"]
    analyses = (live.stream_model_scoring, models.iforest_score_later)
    stream_scores_df, batch_scores_df = run_concurrently(
        spark, *(partial(analysis, spark, odd_tables) for analysis in analyses)
    )
    closed_segments_df = batch_scores_df.join(
        spark.createDataFrame(stated_in_sql("last_segments", odd_tables)),
        join_keys,
        "left_anti",
    )
    assert closed_segments_df.where("if_score IS NOT NULL").count() > 0
    assert batch_scores_df.where("(n_history = 0) != (if_score IS NULL)").isEmpty()
    assert_same_rows(
        stream_scores_df.drop("cycle_counter"),
        closed_segments_df.select(*join_keys, "if_score", "if_severity"),
    )


def test_streaming_verdicts_cover_every_closed_cycle(spark, odd_tables, tmp_path):
    cycle_keys = ["series_id", "cycle_counter"]
    closed_segments_pdf = stated_in_sql(
        "stream_segment_features", odd_tables
    ).to_pandas()
    deliveries = _split_into_batches(
        sorted(made_up_plant.generate_tables()["readings"]), 1_800
    )
    run_verdicts_with_restarts = partial(
        _run_with_restarts, spark, "verdicts", deliveries, tmp_path
    )
    for result_df in run_concurrently(
        spark,
        run_verdicts_with_restarts,
        partial(live.stream_verdicts_with_refit, spark, odd_tables),
    ):
        verdicts_pdf = result_df.toPandas().set_index(cycle_keys)
        assert (
            verdicts_pdf["n_segments"].to_dict()
            == closed_segments_pdf.groupby(cycle_keys).size().to_dict()
        )

        votes = (
            verdicts_pdf[["model_severity", "shape_severity"]]
            .notna()
            .assign(spike=verdicts_pdf["spike_any"])
        )
        assert votes.any().all()
        assert (
            (verdicts_pdf["fused_severity"] == "critical") == (votes.sum(axis=1) >= 2)
        ).all()


def _write_input_csv(
    input_dir: Path,
    name: str,
    currents: list[object],
    header: str = "datetime,cycle_counter,current",
) -> None:
    input_dir.mkdir(exist_ok=True)
    (input_dir / name).write_text(
        "\n".join([header, *(f",1,{current}" for current in currents)])
    )


def test_late_and_duplicate_readings_are_upserted_across_restarts(
    spark, odd_tables, tmp_path
):
    deliveries = _split_into_batches(
        made_up_plant.generate_tables()["reading_feed"], 1_200, 2_400
    )
    expected = stated_in_sql("stream_late_readings", odd_tables)
    assert_same_rows(
        _run_with_restarts(spark, "late-readings", deliveries, tmp_path), expected
    )

    seqs_by_series, expected_late_counts = {}, {}
    for _, seq, series_id, *_ in itertools.chain(*deliveries):
        seen_seqs = seqs_by_series.setdefault(series_id, set())
        expected_late_counts[series_id] = expected_late_counts.get(series_id, 0) + (
            seq not in seen_seqs and seq < max(seen_seqs, default=seq)
        )
        seen_seqs.add(seq)
    counts_df = late_counts(spark, str(tmp_path / "late-readings" / "job"))
    assert set(counts_df.collect()) == {
        (series_id, len(seqs_by_series[series_id]), expected_late_counts[series_id])
        for series_id in seqs_by_series
    }


def test_streaming_verdicts_are_independent_of_batch_splits_and_use_all_segments(
    spark, tmp_path
):
    currents = np.random.default_rng(4).uniform(3, 4, 5 * 5_300)
    history_df = make_series(spark, currents, [i // 5 for i in range(len(currents))])

    def backfill_verdicts(deliveries: int) -> DataFrame:
        return backfill(
            history_df,
            "readings",
            "seq",
            verdict_job,
            str(tmp_path / str(deliveries)),
            deliveries,
        ).read()

    single_batch_df, *multi_batch_dfs = run_concurrently(
        spark, *(partial(backfill_verdicts, deliveries) for deliveries in (1, 2, 5))
    )
    assert single_batch_df.count() == 5_299
    assert_same_rows(
        single_batch_df,
        DetectionRun(
            history_df.where("cycle_counter < 5299"), model=GrowingForest()
        ).verdicts,
    )
    for result_df in multi_batch_dfs:
        assert_same_rows(result_df, single_batch_df)
