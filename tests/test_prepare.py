"""Tests for data preparation, audits and validation using manually verified examples."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cyclewatch import (
    DEFAULTS,
    chain,
    mask_inrush,
    prepare_readings,
    require_valid,
    validation_report,
)
from cyclewatch.operators import audit, cleaning
from cyclewatch.operators.validation import (
    ValidationError,
    validate_features,
    validate_series,
)
from cyclewatch.schema import MissingColumnsError
from cyclewatch.sources.tables import read_table
from tests.support import collect_columns, make_series


def _make_series_with_gaps(spark):
    return make_series(
        spark,
        currents=[1, 1, 1, 1, 1, 1, 1, None, 1, 0],
        cycles=[1, 1, 1, 1, 1, 1, 2, 2, 2, 1],
        seconds=[0, 29, 59, 359, 86_759, 173_160, 173_161, 263_161, 263_162, 263_163],
    )


def _get_flagged_seqs(flags: list[bool], columns: dict[str, list]) -> list[int]:
    return [seq for seq, is_flagged in zip(columns["seq"], flags) if is_flagged]


def test_gap_thresholds_and_segment_ids(any_layout):
    result = collect_columns(prepare_readings(_make_series_with_gaps(any_layout)))
    assert result["dt_diff"] == [None, 29, 30, 300, 86_400, 86_401, 1, 90_001, 1]
    assert _get_flagged_seqs(result["medium_gap"], result) == [2]
    assert _get_flagged_seqs(result["shutdown_break"], result) == [4, 5, 8]
    assert result["cycle_segment_id"] == [1, 1, 1, 1, 1, 2, 3, 3, 4]


def test_missing_readings_are_kept_when_drop_missing_is_disabled(any_layout):
    readings_df = make_series(
        any_layout, [1, math.nan, math.inf, None, 2], cycles=[1, 2, 2, None, None]
    )
    result = collect_columns(
        prepare_readings(readings_df, replace(DEFAULTS, drop_missing=False))
    )
    assert result["current"] == [1, None, None, None, 2]
    assert result["cycle_segment_id"] == [1, 2, 2, 3, 4]


def test_cycle_column_is_configurable_and_extra_columns_are_preserved(spark):
    readings_df = (
        _make_series_with_gaps(spark)
        .withColumnRenamed("cycle_counter", "job")
        .withColumn("note", F.lit("kept"))
    )
    result = collect_columns(
        prepare_readings(readings_df, replace(DEFAULTS, cycle_column="job"))
    )
    assert result["cycle_segment_id"][-1] == 4
    assert set(result["note"]) == {"kept"}


def test_gaps_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    dst_transition_df = session.range(3).selectExpr(
        "id AS seq",
        "'motor' AS series_id",
        "timestamp_ntz '2024-03-31 01:30:00' + make_dt_interval(0, int(id)) AS datetime",
        "1 AS cycle_counter",
        "1d AS current",
    )
    assert collect_columns(prepare_readings(dst_transition_df))["dt_diff"] == [
        None,
        3600,
        3600,
    ]


def test_inrush_is_masked_once_for_reused_cycle_counter(any_layout):
    result = collect_columns(mask_inrush(_make_series_with_gaps(any_layout)))
    assert _get_flagged_seqs(result["inrush_mask"], result) == [0, 6]


def test_gaps_are_counted_before_missing_readings_are_dropped(spark):
    assert collect_columns(
        audit.gap_exceedance(_make_series_with_gaps(spark)), "threshold_sec"
    )["n_gaps"] == [6, 4, 4, 3, 3, 3, 3, 2]


def _make_invalid_series(spark):
    return make_series(
        spark, [-1, 1001, None, None, math.nan], seconds=[0, 1, 1, 0.5, 2]
    )


def test_each_check_counts_invalid_rows(spark):
    checks = {
        row["check_name"]: (row["n_bad"], row["passed"])
        for row in validate_series(_make_invalid_series(spark)).collect()
    }
    assert checks == {
        "time_order": (1, False),
        "duplicate_times": (1, False),
        "missing_values": (3, False),
        "negative_current": (1, False),
        "high_current": (1, False),
    }
    assert (
        validate_series(
            _make_invalid_series(spark), skip=["time_order", "duplicate_times"]
        ).count()
        == 3
    )


def test_boundary_values_pass_validation(spark):
    require_valid(make_series(spark, [0, 1000, None, None]))


def test_empty_input_fails_validation(spark):
    assert validate_series(make_series(spark, [])).collect() == [
        (None, "empty", 0, False)
    ]
    with pytest.raises(ValidationError, match="no readings"):
        require_valid(make_series(spark, []))


def test_require_valid_reports_all_failures(spark):
    with pytest.raises(ValidationError) as exc_info:
        require_valid(_make_invalid_series(spark))
    assert (
        "motor: time_order,duplicate_times,missing_values,negative_current,high_current"
        in exc_info.value.failures
    )


def test_error_message_lists_missing_columns(spark):
    incomplete_df = _make_invalid_series(spark).drop("datetime", "current")
    with pytest.raises(MissingColumnsError, match="datetime, current, voltage"):
        validate_series(incomplete_df, required=["voltage"])
    with pytest.raises(ValidationError, match=r"(?s)datetime.*current"):
        validation_report(incomplete_df)


def test_validation_report_includes_feature_errors(spark):
    features_df = spark.createDataFrame(
        [("motor", math.nan, math.inf, "a")], ["series_id", "a", "b", "c"]
    )
    readings_df = make_series(spark, [1, 2])
    report_df = validation_report(readings_df, None, features_df, ["a", "b"])
    assert report_df.first()["errors"] == "missing_features,infinite_features"
    with pytest.raises(
        ValidationError,
        match=r"(?s)d is absent.*c is not numeric.*8 features are expected",
    ):
        validate_features(
            features_df, readings_df, ["a", "b", "c", "d"], expected_count=8
        )


def test_cleaned_readings_pass_validation(spark, odd_tables):
    clean_readings = chain(
        cleaning.keep_plausible, cleaning.drop_repeated_times, cleaning.number_by_time
    )
    require_valid(
        clean_readings(read_table(spark, odd_tables, "readings")).withColumn(
            "seq", F.col("time_pos")
        )
    )
