"""Tests for segment features and the cycle inspection tools."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewatch import (
    Ordered,
    aggregate_cycles,
    compare_cycles,
    cycle_traces,
    inspect_cycles,
    per_cycle_stats,
    prepare_readings,
    request_cycles,
    segment_features,
)
from cyclewatch.operators.cycles import MEDIAN_ABSOLUTE_DEVIATION
from tests.support import assert_same_rows, collect_columns, make_series


def test_segment_features_match_known_values(any_layout):
    readings = make_series(
        any_layout,
        [0, 1, 4, 2, 1] + [2] * 5 + [7] * 4,
        cycles=[1] * 5 + [2] * 5 + [3] * 4,
    )
    feature_cols = [
        "duration_sec",
        "mean",
        "std",
        "rise_time",
        "skew",
        "kurtosis",
        "auc",
        "fft_energy",
    ]
    rows = (
        segment_features(prepare_readings(readings))
        .orderBy("cycle_segment_id")
        .select(*feature_cols)
        .collect()
    )
    assert len(rows) == 2
    assert tuple(rows[0]) == pytest.approx(
        (2, 1.6, 1.356466, 1, 0.750031, -0.636106, 7.5, 87), abs=1e-6
    )
    assert tuple(rows[1]) == (2, 2, 0, 0, None, None, 8, 100)


def test_fft_energy_matches_numpy_and_rise_time_uses_first_peak(any_layout):
    curves = [
        np.random.default_rng(length).integers(-3, 4, length)
        for length in (5, 6, 63, 64, 500)
    ]
    readings = make_series(
        any_layout,
        np.concatenate(curves).tolist(),
        [len(curve) for curve in curves for _ in curve],
    )
    features_df = segment_features(prepare_readings(readings))
    features = collect_columns(features_df, "cycle_segment_id")
    assert features["fft_energy"] == pytest.approx(
        [(abs(np.fft.rfft(curve)) ** 2).sum() for curve in curves]
    )
    assert features["rise_time"] == [
        max(0, curve.argmax() - (curve > 0).argmax()) for curve in curves
    ]
    assert_same_rows(
        segment_features(prepare_readings(Ordered.of(readings))), features_df
    )


def test_inspects_compares_and_traces_requested_cycles(spark):
    readings = make_series(spark, [*range(10), *range(9)], cycles=[1] * 10 + [2] * 9)
    requests = request_cycles(spark, "motor", [1, 2, 2, 9], label="suspect")

    ramp, short, unknown = (
        row[2:]
        for row in inspect_cycles(readings, requests).orderBy("cycle_counter").collect()
    )
    assert ramp == pytest.approx((10, 4.5, 3.027650, 9, 0, 9, 1, 1))
    assert short[-2:] == (None, None)
    assert unknown == (0, *[None] * 7)

    comparison = collect_columns(compare_cycles(readings, requests), "cycle_counter")
    assert (comparison["length"], set(comparison["label"])) == (
        [10, 9, 9, 0],
        {"suspect"},
    )
    assert collect_columns(cycle_traces(readings, requests))["pos"] == [
        *range(10),
        *range(9),
    ]


def test_per_cycle_stats_accepts_names_and_expressions(any_layout):
    readings = make_series(any_layout, [4, 1, None, 9, 2, 7], cycles=[1, 1, 1, 2, 1, 1])
    statistics = {
        "middle": ("current", "median"),
        "squares": ("current", lambda col: F.sum(col * col)),
    }
    assert sorted(per_cycle_stats(readings, statistics).collect()) == [
        ("motor", 1, 3, 70),
        ("motor", 2, 9, 81),
    ]
    with pytest.raises(ValueError, match="Unknown statistics: mode"):
        per_cycle_stats(readings, {"usual": ("current", "mode")})


def test_custom_aggregates_receive_currents_in_sequence_order(any_layout):
    readings = make_series(any_layout, [4, 1, 9, 2, 7], cycles=[1, 1, 2, 1, 1]).orderBy(
        F.desc("seq")
    )
    aggregates = {
        "change": lambda currents: currents[-1] - currents[0],
        "mad": MEDIAN_ABSOLUTE_DEVIATION,
    }
    assert sorted(aggregate_cycles(readings, aggregates).collect()) == [
        ("motor", 1, 3, 1.5),
        ("motor", 2, 0, 0),
    ]
    if any_layout.conf.get("spark.cyclewatch.maxGroupRows", None):
        with pytest.raises(ValueError, match="change needs a distributed form"):
            aggregate_cycles(readings, aggregates, max_gathered_rows=3)
