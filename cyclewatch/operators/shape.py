"""Shape detection: a cycle whose curve differs from the motor's recent cycles indicates a mechanical fault."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cyclewatch.functions import curves
from cyclewatch.functions.scalars import integer_divide
from cyclewatch.functions.severity import score_to_severity
from cyclewatch.operators.prepare import CycleProgress
from cyclewatch.ordering import (
    GroupSizes,
    Ordered,
    measure_groups,
    series_operator,
    with_quantiles,
)
from cyclewatch.ordering.ordered import TrailingWindow
from cyclewatch.schema import CURRENT, SERIES
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.workspace import store


@series_operator
def normalize_cycles(
    signal: Ordered, settings: Settings = DEFAULTS, constant_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cycle with `points`: its currents linearly resampled by position to a fixed length.

    Only the two readings adjacent to each point are collected, so row size is bounded regardless of
    cycle length. `constant_columns` are preserved and must not vary within a cycle.
    """
    cycle_col = settings.cycle_column
    n_points = settings.shape.normalize_points
    progress = CycleProgress(cycle_col)
    index = F.col(progress.index)
    last_index = F.col(progress.length) - 1
    n_intervals = n_points - 1
    point_index = integer_divide(
        (index + 1) * n_intervals - 1, F.greatest(last_index, F.lit(1))
    )
    is_neighbour = index - integer_divide(point_index * last_index, n_intervals) <= 1

    @F.arrow_udf("array<double>")
    def resample(readings: pa.Array) -> pa.Array:
        return curves.to_list_array(curves.resample(readings, n_points))

    neighbours = (
        progress.with_positions(signal)
        .rows.where(F.col(cycle_col).isNotNull() & is_neighbour)
        .groupBy(SERIES, cycle_col, *constant_columns)
        .agg(
            F.collect_list(F.struct(index, F.col(CURRENT).cast("double"))).alias(
                "points"
            )
        )
    )
    return neighbours.withColumn("points", resample("points"))


def _compare_with_templates(
    cycles: DataFrame,
    result_field: StructField,
    compare: Callable[[np.ndarray, np.ndarray], pa.Array],
    settings: Settings,
    size_bound: GroupSizes | None,
) -> DataFrame:
    """Replace `points` with `n_cycles` and `result_field`, computed by `compare` from the curves and their templates."""
    window_size = settings.shape.template_window_cycles
    n_points = settings.shape.normalize_points
    ordered = Ordered.of(cycles, [SERIES], [settings.cycle_column], size_bound)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curve_buffer = np.zeros((window_size, n_points))
        for batch in batches:
            batch_curves = curves.to_matrix(batch["points"], n_points)
            curve_buffer = np.concatenate([curve_buffer[-window_size:], batch_curves])
            templates = curves.trailing_means(
                curve_buffer, batch["n_cycles"].to_numpy()
            )
            yield batch.drop_columns("points").append_column(
                result_field.name, compare(batch_curves, templates)
            )

    def compare_over_window(df: DataFrame, trailing: TrailingWindow) -> DataFrame:
        # The window co-locates each group's cycles, and its count stops templates from crossing group boundaries.
        counted_df = df.withColumn(
            "n_cycles", F.count("*").over(trailing(window_size)).cast("int")
        )
        sorted_df = counted_df.sortWithinPartitions(*ordered.partition, *ordered.order)
        return sorted_df.mapInArrow(
            compare_batches,
            StructType([*counted_df.drop("points").schema, result_field]),
        )

    return ordered.sliding(window_size - 1, compare_over_window).frame.where(
        F.col("n_cycles") >= settings.shape.min_template_cycles
    )


def _resample_with_bound(
    signal: Ordered, settings: Settings
) -> tuple[DataFrame, GroupSizes]:
    """Return the resampled cycles and an upper bound on their count per series.

    A series' cycles may fit in a single task even when its readings do not.
    """
    cycles = normalize_cycles(signal, settings)
    if not signal.is_cut:
        return cycles, signal.sizes
    cycles = store(cycles, "resampled")
    return cycles, measure_groups(cycles, [SERIES])


@series_operator
def shape_templates(signal: Ordered, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per cycle with its `template`: the mean curve of the last `n_cycles` cycles, including itself.

    Cycles are ordered by ascending cycle number. Those with too few preceding cycles are dropped.
    """
    cycles, sizes = _resample_with_bound(signal, settings)
    template_field = StructField("template", ArrayType(DoubleType()))
    return _compare_with_templates(
        cycles,
        template_field,
        lambda _, templates: curves.to_list_array(templates),
        settings,
        sizes,
    )


def score_shapes(
    cycles: DataFrame,
    settings: Settings = DEFAULTS,
    size_bound: GroupSizes | None = None,
) -> DataFrame:
    """Replace each resampled cycle's `points` with `shape_corr`, its damped correlation with its template."""

    def correlate(cycle_curves: np.ndarray, templates: np.ndarray) -> pa.Array:
        return pa.array(curves.damped_correlation(cycle_curves, templates))

    scored = _compare_with_templates(
        cycles, StructField("shape_corr", DoubleType()), correlate, settings, size_bound
    )
    return scored.drop("n_cycles")


def grade_shapes(
    scores: DataFrame,
    settings: Settings = DEFAULTS,
    size_bound: GroupSizes | None = None,
) -> DataFrame:
    """Add `shape_severity` and its thresholds `crit_thr` and `warn_thr`, low percentiles of each series' scores."""
    quantile_levels = {
        "crit_thr": settings.shape.crit_quantile,
        "warn_thr": settings.shape.warn_quantile,
    }
    return with_quantiles(
        scores, [SERIES], "shape_corr", quantile_levels, size_bound
    ).withColumn(
        "shape_severity",
        score_to_severity(F.col("shape_corr"), F.col("warn_thr"), F.col("crit_thr")),
    )


@series_operator
def detect_shape(signal: Ordered, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per cycle that has a template, with `shape_corr`, the thresholds and `shape_severity`.

    The thresholds are relative, so a fixed fraction of cycles is flagged even on a healthy motor.
    """
    cycles, sizes = _resample_with_bound(signal, settings)
    scores = score_shapes(cycles, settings, sizes)
    return grade_shapes(
        scores if sizes.fits else store(scores, "shape-scores"), settings, sizes
    )
