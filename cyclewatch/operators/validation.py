"""Validate readings, settings and features before a run, reporting all failures at once."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cyclewatch.functions.scalars import null_to_false, is_finite, is_null_or_nan
from cyclewatch.operators.audit import fill_missing_series
from cyclewatch.operators.per_motor import ewma_alpha_allowed, z_threshold_allowed
from cyclewatch.ordering import Ordered, previous
from cyclewatch.schema import (
    CURRENT,
    SEQ,
    SERIES,
    TIME,
    find_missing_columns,
    require_columns,
)
from cyclewatch.settings import DEFAULTS, MAX_WEIGHT_SUM
from cyclewatch.workspace import store

# Plausible current range in amperes (inclusive), and the maximum allowed fraction of missing values.
PLAUSIBLE_CURRENT = (0, 1000)
MAX_MISSING_FRACTION = 0.5

READING_COLUMNS = (SERIES, SEQ, TIME, CURRENT)
REQUIRED_SETTINGS = ("sampling_sec", "cycle_boundary", "inrush_mask_sec")
SETTING_COLUMNS = (SERIES, *REQUIRED_SETTINGS, "spike", "drift", "risk_weights")

_MAX_SERIES_IN_ERRORS = 1_000


class ValidationError(ValueError):
    """Raised when the input fails validation.

    `failures` holds the lines of the error message. `invalid_series` is a materialized table of every
    invalid motor with its `errors`, or None if a table could not be validated at all.
    """

    def __init__(
        self, failures: Sequence[str], invalid_series: DataFrame | None = None
    ) -> None:
        super().__init__(
            "The input failed validation:"
            + "".join(f"\n  {failure}" for failure in failures)
        )
        self.failures = list(failures)
        self.invalid_series = invalid_series

    def remaining_failures(self) -> Iterator[str]:
        """Yield a line for each motor truncated from the message, fetching one partition at a time."""
        if self.invalid_series is not None:
            invalid_rows = self.invalid_series.orderBy(SERIES).toLocalIterator()
            for series, errors in itertools.islice(
                invalid_rows, _MAX_SERIES_IN_ERRORS, None
            ):
                yield f"{series}: {errors}"


def _count_violations(readings: DataFrame) -> DataFrame:
    """Return one row per series with `n_readings` and a violation count column for each check."""
    time, current = F.col(TIME), F.col(CURRENT)
    min_current, max_current = PLAUSIBLE_CURRENT
    lagged = Ordered.of(readings).scan({"previous_time": previous(time)}).rows
    violations = {
        "time_order": time.isNull() | (time < F.col("previous_time")),
        "missing_values": is_null_or_nan(current),
        "negative_current": current < min_current,
        "high_current": (current > max_current) & ~F.isnan(current),
    }
    counts_by_time = lagged.groupBy(SERIES, TIME).agg(
        F.count("*").alias("copies"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return counts_by_time.groupBy(SERIES).agg(
        F.sum("copies").alias("n_readings"),
        F.sum(F.col("copies") - 1).alias("duplicate_times"),
        *(F.sum(name).alias(name) for name in violations),
    )


def _reading_failures() -> dict[str, Column]:
    return {
        "time_order": F.col("time_order") > 0,
        "duplicate_times": F.col("duplicate_times") > 0,
        "missing_values": F.col("missing_values")
        > MAX_MISSING_FRACTION * F.col("n_readings"),
        "negative_current": F.col("negative_current") > 0,
        "high_current": F.col("high_current") > 0,
    }


def validate_series(
    readings: DataFrame,
    required: Sequence[str] = (),
    skip: Sequence[str] = (),
    report_empty: bool = True,
) -> DataFrame:
    """Return one row per series and check, with the violation count `n_bad` and a `passed` flag.

    The checks are `time_order`, `duplicate_times`, `missing_values`, `negative_current` and
    `high_current`; `skip` lists any to exclude. Raises if columns are missing, including the extra
    `required` ones. With `report_empty`, an empty input produces one failed check named `empty`.
    """
    require_columns(
        readings.columns, [*READING_COLUMNS, *required], "Validating readings"
    )
    if report_empty and readings.isEmpty():
        null_series = F.lit(None).cast(readings.schema[SERIES].dataType).alias(SERIES)
        return readings.agg(
            null_series,
            F.lit("empty").alias("check_name"),
            F.count("*").alias("n_bad"),
            F.lit(False).alias("passed"),
        )
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(name).alias("n_bad"),
            (~failed).alias("passed"),
        )
        for name, failed in _reading_failures().items()
        if name not in skip
    ]
    return _count_violations(readings).select(SERIES, F.inline(F.array(*checks)))


def _feature_table_failures(
    table: DataFrame, features: Sequence[str], expected_count: int | None
) -> list[str]:
    present_cols = [name for name in features if name in table.columns]
    failures = [
        f"feature {name} is absent"
        for name in find_missing_columns(present_cols, features)
    ]
    failures += [
        f"feature {name} is not numeric"
        for name in present_cols
        if not isinstance(table.schema[name].dataType, NumericType)
    ]
    if expected_count is not None and len(present_cols) != expected_count:
        failures.append(
            f"{expected_count} features are expected, but there are {len(present_cols)}"
        )
    return failures


def validate_features(
    table: DataFrame,
    readings: DataFrame,
    features: Sequence[str] = DEFAULTS.model.features,
    expected_count: int | None = None,
) -> DataFrame:
    """Count the feature rows, missing values and infinite values for each series in `readings`.

    Raises `ValidationError` if feature columns are missing or non-numeric, or do not match `expected_count`.
    """
    if failures := _feature_table_failures(table, features, expected_count):
        raise ValidationError(failures)
    values = [F.col(name).cast("double") for name in features]
    counts = table.groupBy(SERIES).agg(
        F.count("*").alias("n_segments"),
        sum(F.count_if(is_null_or_nan(value)) for value in values).alias("n_missing"),
        sum(
            F.count_if(~is_null_or_nan(value) & ~is_finite(value)) for value in values
        ).alias("n_infinite"),
    )
    is_valid = (
        (F.col("n_segments") > 0)
        & (F.col("n_missing") == 0)
        & (F.col("n_infinite") == 0)
    )
    return fill_missing_series(counts, readings).withColumn("is_valid", is_valid)


def _failed_check_names(failures: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(
            *(F.when(null_to_false(failed), name) for name, failed in failures.items())
        )
    )


def _setting_failures(motor_settings: DataFrame) -> dict[str, Column]:
    weight_names = motor_settings.schema["risk_weights"].dataType.names
    weight_sum = F.round(
        sum(
            F.coalesce(F.col("risk_weights")[name], F.lit(0.0)) for name in weight_names
        ),
        9,
    )
    return {
        "missing_setting": F.array_contains(
            F.array(*(F.col(name).isNull() for name in REQUIRED_SETTINGS)), True
        ),
        "z_threshold": ~z_threshold_allowed(F.col("spike.z_threshold")),
        "ewma_alpha": ~ewma_alpha_allowed(F.col("drift.ewma_alpha")),
        "risk_weights": F.col("risk_weights").isNotNull()
        & ~((weight_sum > 0) & (weight_sum <= MAX_WEIGHT_SUM)),
    }


def validation_report(
    readings: DataFrame,
    motor_settings: DataFrame | None = None,
    feature_table: DataFrame | None = None,
    features: Sequence[str] = DEFAULTS.model.features,
) -> DataFrame:
    """Return one row per motor with `is_valid`, `n_errors` and `errors`, the names of all failed checks.

    Schema problems, such as missing columns, raise a single `ValidationError` that lists them all.
    """
    failures = [
        f"readings lack the column {name}"
        for name in find_missing_columns(readings.columns, READING_COLUMNS)
    ]
    if motor_settings is not None:
        missing_cols = find_missing_columns(motor_settings.columns, SETTING_COLUMNS)
        failures += [f"motor settings lack the column {name}" for name in missing_cols]
    if feature_table is not None:
        failures += _feature_table_failures(feature_table, features, None)
    if failures:
        raise ValidationError(failures)

    report = _count_violations(readings).select(
        SERIES, _failed_check_names(_reading_failures()).alias("of_readings")
    )
    error_arrays = [F.coalesce("of_readings", F.lit(["empty"]))]
    if motor_settings is not None:
        setting_errors = _failed_check_names(_setting_failures(motor_settings)).alias(
            "of_settings"
        )
        report = report.join(
            motor_settings.select(SERIES, setting_errors), SERIES, "full"
        )
        error_arrays.append(F.col("of_settings"))
    if feature_table is not None:
        feature_errors = _failed_check_names(
            {
                "no_features": F.col("n_segments") == 0,
                "missing_features": F.col("n_missing") > 0,
                "infinite_features": F.col("n_infinite") > 0,
            }
        ).alias("of_features")
        feature_report = validate_features(feature_table, readings, features)
        report = report.join(
            feature_report.select(SERIES, feature_errors), SERIES, "left"
        )
        error_arrays.append(F.col("of_features"))

    errors = F.flatten(F.array_compact(F.array(*error_arrays)))
    return report.select(
        SERIES,
        (F.size(errors) == 0).alias("is_valid"),
        F.size(errors).alias("n_errors"),
        F.array_join(errors, ",").alias("errors"),
    )


def require_valid(
    readings: DataFrame,
    motor_settings: DataFrame | None = None,
    feature_table: DataFrame | None = None,
    features: Sequence[str] = DEFAULTS.model.features,
) -> None:
    """Raise a single `ValidationError` listing every failed check from `validation_report`, if any.

    The error includes all invalid motors as a table. Its message lists each failed check with the
    number of affected motors, followed by up to `_MAX_SERIES_IN_ERRORS` individual motors.
    """
    report = validation_report(readings, motor_settings, feature_table, features)
    invalid_df = store(
        report.where(~F.col("is_valid")).select(SERIES, "errors"), "invalid-series"
    )
    failure_counts = (
        invalid_df.select(F.explode(F.split("errors", ",")).alias("check"))
        .groupBy("check")
        .count()
    )
    failures = ["there are no readings"] if readings.isEmpty() else []
    failures += [
        f"{check} fails for {count} series"
        for check, count in sorted(failure_counts.collect())
    ]
    reported_rows = invalid_df.orderBy(SERIES).take(_MAX_SERIES_IN_ERRORS)
    failures += [f"{series}: {errors}" for series, errors in reported_rows]
    if n_omitted := invalid_df.count() - len(reported_rows):
        failures.append(
            f"and {n_omitted} more series, which are all in the error's table `invalid_series`"
        )
    if failures:
        raise ValidationError(failures, invalid_df)
