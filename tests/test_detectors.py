"""Tests for spike, drift and shape detection against hand-checked values and row-by-row reference implementations."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from cyclewatch import (
    DEFAULTS,
    detect_drift,
    detect_shape,
    detect_spikes,
    normalize_cycles,
    tune_drift,
)
from cyclewatch.operators.drift import detect_cumulative_drift
from cyclewatch.schema import MissingColumnsError
from tests.support import collect_columns, make_series

PULSE = [100.0 if i in (40, 41) else 10.0 for i in range(60)]
SENSITIVE_SETTINGS = DEFAULTS.updated({"spike": {"z_threshold": 2.5}})


def _make_cycles(spark, curves: list[list[float]]):
    counters = [counter for counter, curve in enumerate(curves, 1) for _ in curve]
    return make_series(spark, list(itertools.chain(*curves)), counters)


def test_spike_is_flagged_from_its_second_reading(any_layout):
    result = collect_columns(
        detect_spikes(make_series(any_layout, PULSE), SENSITIVE_SETTINGS)
    )
    assert result["inrush_mask"] == [i <= 10 for i in range(60)]
    assert result["z"][:42] == [None] * 9 + [0] * 31 + [
        pytest.approx(4.248529),
        pytest.approx(2.924038),
    ]
    assert result["spike_flag"] == [i == 41 for i in range(60)]


def test_warns_when_z_threshold_is_unreachable(spark, caplog):
    assert not any(
        collect_columns(detect_spikes(make_series(spark, PULSE)))["spike_flag"]
    )
    assert "z stays below 4.25" in caplog.text


@pytest.mark.parametrize("window_sec", [1, 10, 30])
def test_z_score_is_numerically_stable_with_large_mean(spark, window_sec):
    currents = 1e6 + np.random.default_rng(1).normal(0, 1, 150)
    width, expected = 2 * window_sec, []
    for i, current in enumerate(currents):
        window = currents[max(0, i + 1 - width) : i + 1] - current
        expected.append(
            -window.mean() / (window.std(ddof=1) + 1e-6)
            if i + 1 >= max(2, window_sec)
            else None
        )
    settings = SENSITIVE_SETTINGS.updated({"spike": {"window_sec": window_sec}})
    assert collect_columns(detect_spikes(make_series(spark, currents), settings))[
        "z"
    ] == pytest.approx(expected, abs=1e-7)


def test_spike_detection_reports_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="datetime, cycle_counter"):
        detect_spikes(make_series(spark, PULSE).drop("datetime", "cycle_counter"))


def test_shutdown_resets_cusum_but_not_ewma(spark):
    readings = make_series(spark, [10, 10, 20, 20], seconds=[0, 1, 86_401, 86_402])
    result = collect_columns(detect_drift(readings))
    assert result["ewma"] == pytest.approx([10, 10, 11, 11.9])
    assert result["cusum_pos"] == pytest.approx([0, 0, 0, 7.6])
    no_reset_settings = DEFAULTS.updated({"drift": {"reset_on_shutdown": False}})
    assert collect_columns(detect_drift(readings, no_reset_settings))["drift_flag"] == [
        False,
        False,
        True,
        True,
    ]
    assert collect_columns(detect_drift(readings.drop("datetime")))["drift_flag"] == [
        False,
        False,
        True,
        True,
    ]


def test_only_cumulative_detector_flags_slow_drift(spark):
    readings = make_series(spark, [10, 10, 14, 14, 14])
    assert not any(collect_columns(detect_drift(readings))["drift_flag"])
    assert collect_columns(detect_cumulative_drift(readings))["drift_flag"] == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_ewma_matches_pandas_on_long_series(any_layout):
    currents = np.random.default_rng(2).uniform(0, 50, 20_000)
    expected = pd.Series(currents).ewm(alpha=0.1, adjust=False).mean()
    np.testing.assert_allclose(
        collect_columns(detect_drift(make_series(any_layout, currents)))["ewma"],
        expected,
        rtol=1e-12,
    )


@pytest.mark.parametrize(
    ("absent", "flagged"),
    [([], []), (["ewma"], [2]), (["cusum_pos"], [3]), (["ewma", "cusum_pos"], [])],
)
def test_drift_tuning_uses_available_statistics(spark, absent, flagged):
    drift_df = detect_drift(_make_cycles(spark, [[1, 1], [1, 40], [20, 20]])).drop(
        *absent
    )
    tuned_df = tune_drift(
        drift_df, drift_df.select("series_id", "cycle_counter").distinct()
    )
    assert [
        row["cycle_counter"] for row in tuned_df.collect() if row["drift_any_tuned"]
    ] == flagged


def test_cycles_of_any_length_are_resampled_by_position(any_layout):
    rng = np.random.default_rng(3)
    curves = [
        rng.normal(size=length).tolist()
        for length in (1, 2, 3, 99, 100, 101, 198, 199, 200, 298, 2500)
    ]
    points = collect_columns(
        normalize_cycles(_make_cycles(any_layout, curves)), "cycle_counter"
    )["points"]
    expected = [
        np.interp(np.linspace(0, len(curve) - 1, 100), range(len(curve)), curve)
        for curve in curves
    ]
    np.testing.assert_allclose(points, expected, atol=1e-9)


def test_reversed_cycle_is_critical_and_flat_cycle_scores_zero(any_layout):
    shapes = collect_columns(
        detect_shape(_make_cycles(any_layout, [[0, 10]] * 5 + [[10, 0], [3.3]])),
        "cycle_counter",
    )
    assert shapes["cycle_counter"] == [5, 6, 7]
    assert shapes["shape_corr"] == [
        pytest.approx(0.99, abs=1e-5),
        pytest.approx(-0.99, abs=1e-5),
        0,
    ]
    assert (shapes["crit_thr"][0], shapes["warn_thr"][0]) == pytest.approx(
        (-0.891, -0.792), abs=1e-5
    )
    assert shapes["shape_severity"] == [None, "critical", None]


def test_rolling_templates_span_blocks_and_arrow_batches(any_layout):
    curves = np.random.default_rng(4).normal(size=(70, 6)).cumsum(axis=1)
    expected = [
        np.corrcoef(curves[i], curves[max(0, i - 19) : i + 1].mean(axis=0))[0, 1]
        for i in range(4, 70)
    ]
    settings = DEFAULTS.updated({"shape": {"normalize_points": 6}})
    any_layout.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        shapes = detect_shape(_make_cycles(any_layout, curves.tolist()), settings)
        scores = collect_columns(shapes, "cycle_counter")["shape_corr"]
    finally:
        any_layout.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    np.testing.assert_allclose(scores, np.array(expected) * 5 / 6, atol=1e-4)


@pytest.mark.parametrize("width", [41, 150])
def test_wide_window_z_scores_match_reference_with_constant_and_extreme_values(
    any_layout, width
):
    currents = np.random.default_rng(8).normal(1e6, 1, 900)
    currents[200:400], currents[600] = 1e6 + 0.1, 1e200
    settings = DEFAULTS.updated(
        {"sampling_sec": 1.0, "spike": {"window_sec": float(width)}}
    )
    z_scores = collect_columns(
        detect_spikes(make_series(any_layout, currents), settings)
    )["z"]
    for i, z in enumerate(z_scores):
        window = currents[max(0, i - width + 1) : i + 1] - currents[i]
        scale = max(1.0, np.abs(window).max())
        if len(window) < width // 2:
            assert z is None
        else:
            assert z == pytest.approx(
                -(window / scale).mean()
                / ((window / scale).std(ddof=1) + 1e-6 / scale),
                abs=1e-9,
            )
    assert set(z_scores[200 + width - 1 : 400]) == {0}
