"""End-to-end tests for saved reports, custom pipelines and the CLI."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cyclewatch import DetectionRun, require_valid, run_detection, run_stages
from cyclewatch.cli import main
from cyclewatch.models.distance import CentroidDistance, CurrentDeviation
from cyclewatch.operators.validation import ValidationError
from cyclewatch.queries import events, exports, models, verdicts
from cyclewatch.queries.plant import PLANT
from cyclewatch.sources.csv_tables import read_csv
from cyclewatch.sources.tables import read_table, table_path
from cyclewatch.workspace import run_concurrently
from tests.support import assert_same_rows, collect_columns, make_series, stated_in_sql

CYCLE_KEYS = ["series_id", "cycle_counter"]


@pytest.fixture(scope="module")
def forest_results(spark, odd_tables) -> dict[str, pd.DataFrame]:
    """Run each analysis that uses the isolation forest independently and return the results by name."""
    analyses = [
        models.iforest_scores,
        models.cycle_summary,
        verdicts.cycle_verdicts,
        verdicts.anomaly_report,
        verdicts.risk_fusion,
        verdicts.run_summary,
        verdicts.fleet_detection_run,
        events.event_log,
    ]
    results = run_concurrently(
        spark,
        *(lambda fn=fn: fn(spark, odd_tables).toArrow().to_pandas() for fn in analyses),
    )
    return {fn.__name__: result for fn, result in zip(analyses, results)}


def _by_cycle(table: pd.DataFrame) -> pd.DataFrame:
    return table.set_index(CYCLE_KEYS).sort_index()


def test_verdicts_combine_forest_scores_and_detector_votes(forest_results, odd_tables):
    summary = _by_cycle(forest_results["cycle_summary"])
    fused = _by_cycle(forest_results["cycle_verdicts"])
    worst_segments = (
        forest_results["iforest_scores"]
        .sort_values("if_score")
        .drop_duplicates(CYCLE_KEYS)
        .pipe(_by_cycle)
    )
    np.testing.assert_allclose(
        summary["worst_model_score"], worst_segments["if_score"], atol=1e-9
    )
    assert (
        list(summary["model_severity"])
        == list(fused["model_severity"])
        == list(worst_segments["if_severity"])
    )

    detector_cols = ["shape_severity", "spike_any", "drift_any_raw"]
    sql_reference = _by_cycle(
        stated_in_sql("custom_model_verdicts", odd_tables).to_pandas()
    )
    pd.testing.assert_frame_equal(fused[detector_cols], sql_reference[detector_cols])
    votes = (
        fused[["model_severity", "shape_severity"]].notna().sum(axis=1)
        + fused["spike_any"]
    )
    expected = np.select(
        [votes >= 2, (votes == 1) & fused["drift_any_raw"]],
        ["critical", "warn"],
        "info",
    )
    assert set(expected) == {"critical", "warn", "info"}
    assert list(fused["fused_severity"]) == list(expected)

    expected_summary = summary.drop(columns="n_segments").assign(
        fused_severity=fused["fused_severity"]
    )
    pd.testing.assert_frame_equal(
        _by_cycle(forest_results["fleet_detection_run"]), expected_summary
    )


def test_report_event_log_risk_and_counts_use_consistent_scores(forest_results):
    cycles = forest_results["fleet_detection_run"].sort_values(
        ["series_id", "worst_model_score", "cycle_counter"]
    )
    top_critical = (
        cycles[cycles["fused_severity"] == "critical"].groupby("series_id").head(20)
    )
    report = forest_results["anomaly_report"].sort_values(["series_id", "report_rank"])
    assert (
        report[CYCLE_KEYS].to_numpy().tolist()
        == top_critical[CYCLE_KEYS].to_numpy().tolist()
    )

    event_log = forest_results["event_log"]
    flagged_cycles = cycles.dropna(subset="model_severity")
    expected_notes = [
        f"worst_score={score:.3f}" for score in flagged_cycles["worst_model_score"]
    ]
    assert sorted(event_log[event_log["anomaly_type"] == "iforest"]["notes"]) == sorted(
        expected_notes
    )

    segments = forest_results["iforest_scores"].drop(columns="if_score")
    risk = forest_results["risk_fusion"].merge(
        segments, on=["series_id", "cycle_segment_id"], how="left"
    )
    assert list(risk["if_weight"]) == list(
        risk["if_severity"].map({"critical": 1.0, "warn": 0.5}).fillna(0)
    )

    counts = forest_results["run_summary"].set_index("series_id")
    assert counts.loc["dead"].sum() == 0
    for severity, count in cycles["fused_severity"].value_counts().items():
        assert counts[f"n_{severity}"].sum() == count


def test_rerun_overwrites_reports_and_preserves_other_files(
    spark, odd_tables, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    run, paths = run_detection(
        read_table(spark, odd_tables, "readings"), str(tmp_path), PLANT
    )
    assert {
        "event_log",
        "cycle_summary",
        "anomaly_report",
        "run_summary",
        "gap_summary",
        "reading_audit",
    } <= set(paths)
    assert_same_rows(read_csv(spark, paths["event_log"], run.events.schema), run.events)
    assert_same_rows(run.tuned_drift, stated_in_sql("drift_tuning", odd_tables))
    for name, table in run.audit.items():
        assert_same_rows(
            read_csv(spark, paths[name], table.schema), stated_in_sql(name, odd_tables)
        )

    assert run_detection(make_series(spark, [1, 2]), str(tmp_path)).paths == paths
    assert read_csv(spark, paths["event_log"], run.events.schema).isEmpty()
    assert (tmp_path / "notes.txt").read_text() == "kept"


@pytest.mark.parametrize(
    "changes", [{"drop_missing": False}, {"cycle_column": "cycle_segment_id"}]
)
def test_detection_run_applies_settings(spark, changes):
    settings = replace(PLANT, **changes)
    readings = make_series(
        spark,
        [*range(6), None, *range(6), *range(7)],
        cycles=[1] * 7 + [2] * 6 + [1] * 7,
    )
    run = DetectionRun(readings, settings, CentroidDistance(settings))
    assert run.verdicts.count() == (3 if "cycle_column" in changes else 2)
    assert run.risk.count() == 19
    assert run.events.where("anomaly_type = 'iforest'").count() > 0


def test_currents_that_overflow_when_squared_do_not_corrupt_results(spark):
    currents = np.random.default_rng(6).uniform(3, 4, 400)
    currents[[95, 215, 216]] = 1e200, 1.7e308, -1.7e308
    run = DetectionRun(
        make_series(spark, currents, [i // 40 for i in range(400)]),
        PLANT,
        CentroidDistance(PLANT),
    )
    assert run.readings.where("spike_flag").isEmpty()
    assert np.isfinite(run.shapes.toPandas()["shape_corr"]).all()
    assert np.isfinite(run.scores.toPandas()["score"]).all()
    assert collect_columns(run.readings)["z"][95] == pytest.approx(19 / 20**0.5)
    assert collect_columns(run.shapes, "cycle_counter")["shape_corr"][
        1
    ] == pytest.approx(0.99)


@pytest.mark.parametrize("current", [1e150, 1e300])
def test_only_segment_with_extreme_current_is_critical(spark, current):
    currents = np.random.default_rng(6).uniform(3, 4, 400)
    currents[95] = current
    run = DetectionRun(
        make_series(spark, currents, [i // 40 for i in range(400)]),
        PLANT,
        CentroidDistance(PLANT),
    )
    assert [
        row["cycle_counter"]
        for row in run.scores.where("severity = 'critical'").collect()
    ] == [2]


def test_tuned_drift_is_independent_of_selected_statistics(spark, odd_tables):
    run = DetectionRun(
        read_table(spark, odd_tables, "readings"),
        PLANT,
        CentroidDistance(PLANT),
        statistics=(),
    )
    assert_same_rows(run.tuned_drift, stated_in_sql("drift_tuning", odd_tables))


def test_dropouts_add_risk_when_weight_is_set(spark):
    settings = PLANT.updated(
        {"risk": {"weights": {"dropout": 0.4, "model": 0, "shape": 0}}}
    )
    run = DetectionRun(
        make_series(spark, [3, 0, 0, 0, 0, 3]),
        settings,
        CentroidDistance(settings),
        statistics=(),
    )
    assert collect_columns(run.risk)["risk"] == [0, 0, 0, 0, 0.4, 0]


def test_strict_validation_reports_every_invalid_series(spark):
    readings = spark.range(1_200).selectExpr(
        "id AS seq",
        "format_string('m%04d', id) AS series_id",
        "timestamp_ntz '2024' AS datetime",
        "-1d AS current",
    )
    with pytest.raises(
        ValidationError, match="negative_current fails for 1200 series"
    ) as exc_info:
        require_valid(readings)
    failures = [
        line
        for line in (*exc_info.value.failures, *exc_info.value.remaining_failures())
        if line.startswith("m")
    ]
    assert failures == [f"m{i:04}: negative_current" for i in range(1_200)]
    assert exc_info.value.invalid_series.count() == 1_200


def test_fitted_model_is_not_refitted(spark):
    model = CurrentDeviation().fit(make_series(spark, [1, 3]))
    run = run_stages(
        make_series(spark, [2, 7]), ["trained"], own_stages={"trained": lambda _: model}
    )
    assert collect_columns(run.readings)["trained_score"] == [0, -5]


def test_cli_preprocess_and_validate(spark, odd_tables, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(
        "datetime,cycle_counter,current\n,1,2\n,1,NA\n"
    )
    (tmp_path / "settings.json").write_text(json.dumps({"drop_missing": False}))
    args = [
        str(tmp_path / "export.csv"),
        str(tmp_path / "out"),
        "--settings",
        str(tmp_path / "settings.json"),
    ]
    assert main(["preprocess", *args]) == 0
    assert collect_columns(spark.read.parquet(str(tmp_path / "out" / "readings")))[
        "current"
    ] == [2, None]

    assert main(["validate", table_path(odd_tables, "readings")]) == 1
    assert "dead: missing_values" in capsys.readouterr().err
