"""Statistical, temporal and spectral segment features used as model input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import seconds_between
from cyclewatch.operators.prepare import counter_column, filter_finite_readings
from cyclewatch.ordering import POSITION, Ordered, series_operator
from cyclewatch.schema import CURRENT, SEGMENT, SERIES, TIME, require_columns
from cyclewatch.settings import DEFAULTS, Settings

FEATURE_COLUMNS = (
    "length",
    "duration_sec",
    "mean",
    "std",
    "min",
    "max",
    "range",
    "rise_time",
    "skew",
    "kurtosis",
    "auc",
    "fft_energy",
)

_KEYS = [SERIES, SEGMENT]


@series_operator
def segment_features(signal: Ordered, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute one feature row per segment that has at least `min_segment_length` prepared readings.

    Columns: the segment's counter, `length`, `duration_sec`, `mean`, population `std`, `min`, `max`,
    `range`, `rise_time` (readings from the first positive current to the first peak), `skew`, excess
    `kurtosis`, `auc` (trapezoid area at unit spacing), `fft_energy` and `start_time`.

    Every feature is a mergeable aggregate, so a segment of any length is combined map-side. That
    includes the energy of the one-sided spectrum: by Parseval's theorem it follows from the sum of
    squares and the two unpaired coefficients, DC (the plain sum) and Nyquist (the alternating sum).
    """
    counter = counter_column(settings)
    require_columns(
        signal.columns, [TIME, counter, SEGMENT, CURRENT], "Extracting features"
    )
    signal = filter_finite_readings(signal).numbered()
    if signal.windowed:
        signal = signal.select(TIME, counter, SEGMENT, CURRENT).stored_if_cut(
            "segmented"
        )
    x, pos = F.col(CURRENT), F.col(POSITION)

    length = F.count(x)
    total = F.sum(x)
    min_current = F.min(x)
    max_current = F.max(x)
    has_variance = min_current < max_current
    start_time = F.min_by(TIME, pos)
    alternating_sum = F.sum(F.when(pos % 2 == 0, x).otherwise(-x))
    dc_nyquist_energy = total * total + F.when(
        length % 2 == 0, alternating_sum * alternating_sum
    ).otherwise(0.0)

    features = _aggregate_with_first_peak(
        signal,
        F.max(counter).alias(counter),
        length.alias("length"),
        seconds_between(start_time, F.max_by(TIME, pos)).alias("duration_sec"),
        F.when(has_variance, total / length).otherwise(min_current).alias("mean"),
        F.when(has_variance, F.stddev_pop(x)).otherwise(0.0).alias("std"),
        min_current.alias("min"),
        max_current.alias("max"),
        (max_current - min_current).alias("range"),
        F.coalesce(F.min(F.when(x > 0, pos)), F.min(pos)).alias("first_positive"),
        F.when(has_variance, F.skewness(x)).alias("skew"),
        F.when(has_variance, F.kurtosis(x)).alias("kurtosis"),
        (total - (F.min_by(x, pos) + F.max_by(x, pos)) / 2).alias("auc"),
        ((length * F.sum(x * x) + dc_nyquist_energy) / 2).alias("fft_energy"),
        start_time.alias("start_time"),
    )
    return (
        features.where(F.col("length") >= settings.min_segment_length)
        .withColumn(
            "rise_time",
            F.greatest(F.col("first_peak") - F.col("first_positive"), F.lit(0)),
        )
        .select(*_KEYS, counter, *FEATURE_COLUMNS, "start_time")
    )


def _aggregate_with_first_peak(signal: Ordered, *aggregates: Column) -> DataFrame:
    """Aggregate by segment, adding `first_peak`: the position where the current first reaches its maximum.

    Computing it as a min over a struct would disable codegen for all other aggregates and
    make them five times slower. Instead, it uses an extra window if the rows are already
    partitioned, and otherwise a second scan of only the required columns.
    """
    x, pos = F.col(CURRENT), F.col(POSITION)
    if signal.windowed:
        with_peak_flag = signal.rows.withColumn(
            "is_peak", x == F.max(x).over(Window.partitionBy(*_KEYS))
        )
        return with_peak_flag.groupBy(*_KEYS).agg(
            *aggregates, F.min(F.when(F.col("is_peak"), pos)).alias("first_peak")
        )
    segments = signal.rows.groupBy(*_KEYS)
    peaks = segments.agg(F.min(F.struct(-x, pos))[POSITION].alias("first_peak"))
    return segments.agg(*aggregates).join(peaks, _KEYS)
