"""Tests for risk, verdicts, events and alerts against hand-checked examples."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cyclewatch import (
    DEFAULTS,
    anomaly_report,
    event_log,
    fuse_risk,
    fuse_verdicts,
    overall_cycle_severity,
)
from cyclewatch.functions.scalars import three_decimals
from tests.support import collect_columns

# Single-reading cycles: (model severity, shape severity, spike flag, drift flag, expected risk, expected verdict).
CASES = [
    (None, None, False, False, 0.0, "info"),
    (None, None, False, True, 0.3, "info"),
    ("critical", None, False, False, 0.1, "info"),
    (None, None, True, False, 1.0, "info"),
    ("warn", None, False, True, 0.35, "warn"),
    ("warn", "warn", False, False, 0.15, "critical"),
    ("critical", "critical", True, True, 1.0, "critical"),
]


@pytest.fixture
def detected(spark):
    """Return the readings, shapes, segment scores and cycle summary built from `CASES`."""
    schema = "seq bigint, severity string, shape_severity string, spike_flag boolean, drift_flag boolean"
    df = spark.createDataFrame(
        [(i, *case[:4]) for i, case in enumerate(CASES)], schema
    ).selectExpr(
        "*",
        "'motor' AS series_id",
        "seq AS cycle_counter",
        "seq AS cycle_segment_id",
        "-seq / 8 AS score",
    )
    keys = ["series_id", "cycle_counter"]
    null_timestamp = F.lit(None).cast("timestamp_ntz").alias("datetime")
    return (
        df.select(
            *keys, "seq", null_timestamp, "cycle_segment_id", "spike_flag", "drift_flag"
        ),
        df.select(*keys, "shape_severity", F.col("score").alias("shape_corr")),
        df.select(*keys, "cycle_segment_id", "score", "severity"),
        df.selectExpr(
            *keys, "score AS worst_model_score", "severity AS model_severity"
        ),
    )


def test_fuse_risk(detected):
    readings, shapes, scores, _ = detected
    result = collect_columns(fuse_risk(readings, shapes, scores))
    assert result["risk"] == pytest.approx([case[4] for case in CASES])
    assert result["risk_smoothed"][:5] == [None] * 4 + [pytest.approx(0.35)]


def test_fuse_risk_with_spike_override_disabled_or_detectors_missing(detected):
    readings, shapes, scores, _ = detected
    settings = DEFAULTS.updated({"risk": {"spike_override": False}})
    assert collect_columns(fuse_risk(readings, shapes, scores, settings))["risk"][
        3::3
    ] == pytest.approx([0.6, 1.2])
    assert collect_columns(fuse_risk(readings.drop("spike_flag")))["risk"] == [
        0.3 * case[3] for case in CASES
    ]


def test_fuse_verdicts(detected):
    readings, shapes, _, summary = detected
    verdicts = collect_columns(
        fuse_verdicts(readings, shapes, summary), "cycle_counter"
    )
    assert verdicts["fused_severity"] == [case[5] for case in CASES]
    model_and_drift = collect_columns(
        fuse_verdicts(readings.drop("spike_flag"), None, summary), "cycle_counter"
    )
    assert model_and_drift["fused_severity"] == ["info"] * 4 + ["warn", "info", "warn"]


def test_anomaly_report_lists_worst_critical_cycles(detected):
    readings, shapes, _, summary = detected
    (worst,) = anomaly_report(
        fuse_verdicts(readings, shapes, summary), replace(DEFAULTS, report_size=1)
    ).collect()
    assert (worst["cycle_counter"], worst["notes"]) == (
        6,
        "Critical anomaly detected (worst score=-0.750)",
    )


def test_event_log_skips_missing_detectors(detected):
    readings, shapes, _, summary = detected

    def count_by_type(events):
        return dict(events.groupBy("anomaly_type").count().collect())

    assert count_by_type(event_log(readings, shapes, summary)) == {
        "spike": 2,
        "drift": 3,
        "shape_deviation": 2,
        "iforest": 4,
    }
    assert count_by_type(event_log(readings.drop("drift_flag"), shapes)) == {
        "spike": 2,
        "shape_deviation": 2,
    }
    assert count_by_type(event_log(readings.drop("spike_flag", "drift_flag"))) == {}
    severities = collect_columns(
        overall_cycle_severity(event_log(readings)), "cycle_counter"
    )
    assert severities["overall_severity"] == ["warn", "critical", "warn", "critical"]


def test_formats_numbers_to_three_decimals(spark):
    values = [F.lit(value).cast("double") for value in (-0.0, -0.0004, 1234.5678, None)]
    assert tuple(spark.range(1).select(*map(three_decimals, values)).first()) == (
        "0.000",
        "-0.000",
        "1234.568",
        None,
    )
