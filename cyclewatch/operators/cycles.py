"""Cycle-level statistics, user-defined aggregates, traces, diagnostics and comparisons.

A cycle is all finite readings of a series that share a non-null cycle number, in `seq` order.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cyclewatch.functions.scalars import is_finite, integer_divide
from cyclewatch.operators.statistics import Statistic, group_stats
from cyclewatch.ordering import (
    Ordered,
    group_total,
    measure_groups,
    position,
    previous,
    quantiles,
    with_quantiles,
)
from cyclewatch.ordering.blocks import split_by_group_size
from cyclewatch.ordering.runs import in_runs, run_bounds, to_exact_pandas, whole_runs
from cyclewatch.schema import CURRENT, SEQ, SERIES, require_columns
from cyclewatch.settings import DEFAULTS, Settings

_log = logging.getLogger(__name__)

# UDFs receive a cycle as plain arrays, so a task can handle longer cycles than it could with window functions.
_MAX_IN_MEMORY_CYCLE_ROWS = 2_000_000


def cycle_keys(settings: Settings) -> list[str]:
    return [SERIES, settings.cycle_column]


def _filter_valid_cycle_readings(readings: DataFrame, settings: Settings) -> DataFrame:
    require_columns(
        readings.columns,
        [*cycle_keys(settings), SEQ, CURRENT],
        "Grouping readings into cycles",
    )
    return readings.where(
        is_finite(F.col(CURRENT)) & F.col(settings.cycle_column).isNotNull()
    )


def _filter_requested_cycles(
    readings: DataFrame, requests: DataFrame, settings: Settings
) -> DataFrame:
    return _filter_valid_cycle_readings(readings, settings).join(
        requests, cycle_keys(settings), "left_semi"
    )


def per_cycle_stats(
    readings: DataFrame,
    statistics: Mapping[str, tuple[str, Statistic]],
    settings: Settings = DEFAULTS,
    quantile: float = 0.5,
) -> DataFrame:
    """Return one row per cycle with a column per statistic, e.g. `{"peak": ("current", "max")}`. See `group_stats`."""
    return group_stats(
        _filter_valid_cycle_readings(readings, settings),
        cycle_keys(settings),
        statistics,
        quantile,
    )


def cycle_and_series_stats(
    readings: DataFrame,
    statistics: Mapping[str, tuple[str, Statistic]],
    settings: Settings = DEFAULTS,
    quantile: float = 0.5,
) -> DataFrame:
    """Return `per_cycle_stats` plus a rollup row per series, with a null cycle, over all its finite readings."""
    cycle_df = _filter_valid_cycle_readings(readings, settings)
    finite_df = readings.where(is_finite(F.col(CURRENT)))
    sizes = measure_groups(finite_df, [SERIES])
    cycle_stats = group_stats(
        cycle_df, cycle_keys(settings), statistics, quantile, sizes
    )
    return cycle_stats.unionByName(
        group_stats(finite_df, [SERIES], statistics, quantile, sizes),
        allowMissingColumns=True,
    )


@dataclass(frozen=True)
class CycleTransform:
    """A user-defined `function` that maps the `columns` of one complete, sorted cycle to zero or more `schema` rows.

    It takes a pandas DataFrame and returns a DataFrame or a mapping of names to arrays. `distributed` is an
    optional Spark implementation for cycles that are too large for one task. It takes their readings and the
    key columns, and returns the keys with the columns of `schema`.
    """

    function: Callable[[pd.DataFrame], pd.DataFrame | Mapping[str, np.ndarray]]
    columns: Sequence[str]
    schema: str
    distributed: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None


def transform_cycles(
    readings: DataFrame,
    transform: CycleTransform,
    settings: Settings = DEFAULTS,
    max_gathered_rows: int = 2_000_000,
) -> DataFrame:
    """Apply `transform` to each cycle and prepend the cycle's key columns to the output rows.

    An Arrow batch holds many cycles, but the function is called once per cycle. Without a `distributed`
    implementation, a cycle of more than `max_gathered_rows` readings raises `ValueError` to avoid an executor OOM.
    """
    keys = cycle_keys(settings)
    result_schema = StructType.fromDDL(transform.schema)
    require_columns(readings.columns, transform.columns, "The function of whole cycles")
    if conflicting_columns := [name for name in result_schema.names if name in keys]:
        raise ValueError(
            f"The keys of a cycle are added to its rows, so the schema must not name {conflicting_columns[0]}."
        )
    rows = _filter_valid_cycle_readings(readings, settings).select(
        *dict.fromkeys([*keys, SEQ, *transform.columns])
    )
    sizes = measure_groups(rows, keys, _MAX_IN_MEMORY_CYCLE_ROWS)
    limit = (
        min(sizes.limit, max_gathered_rows)
        if transform.distributed
        else max_gathered_rows
    )
    if sizes.longest <= limit:
        return _transform_whole_cycles(rows, keys, transform, result_schema)
    if not transform.distributed:
        raise ValueError(
            f"The function needs a distributed form: a cycle has {sizes.longest} readings."
        )
    small_cycles, large_cycles = split_by_group_size(rows, keys, limit)
    return _transform_whole_cycles(
        small_cycles, keys, transform, result_schema
    ).unionByName(transform.distributed(large_cycles, keys))


def _transform_whole_cycles(
    rows: DataFrame,
    keys: list[str],
    transform: CycleTransform,
    result_schema: StructType,
) -> DataFrame:
    function = transform.function
    columns = list(transform.columns)
    arrow_schema = to_arrow_schema(result_schema)

    def to_record_batch(
        result: pd.DataFrame | Mapping[str, np.ndarray],
    ) -> pa.RecordBatch:
        if not len(result):
            return pa.RecordBatch.from_pylist([], arrow_schema)
        if missing_columns := [
            name for name in arrow_schema.names if name not in result
        ]:
            raise ValueError(
                f"The function of whole cycles returned no column {', '.join(missing_columns)}."
            )
        arrays = [
            pa.array(result[field.name], field.type, from_pandas=True)
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, keys):
            bounds, pdf = run_bounds(batch, keys), to_exact_pandas(
                batch.select(columns)
            )
            results = [
                to_record_batch(function(pdf.iloc[start:end].reset_index(drop=True)))
                for start, end in bounds
            ]
            key_batch = batch.select(keys).take(
                np.repeat([start for start, _ in bounds], list(map(len, results)))
            )
            yield pa.record_batch(
                [*key_batch.columns, *pa.concat_batches(results).columns],
                [*keys, *arrow_schema.names],
            )

    return in_runs(rows, keys, [SEQ]).mapInArrow(
        transform_batches,
        StructType([*(rows.schema[key] for key in keys), *result_schema]),
    )


@dataclass(frozen=True)
class CycleAggregate:
    """A user-defined function that reduces the ordered currents of a cycle to a scalar.

    `distributed` is an optional Spark implementation for cycles that are too large for one task. It takes
    their readings and the key columns, and returns the keys with a `value` column.
    """

    function: Callable[[np.ndarray], float]
    distributed: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None


def aggregate_cycles(
    readings: DataFrame,
    aggregates: Mapping[str, CycleAggregate | Callable[[np.ndarray], float]],
    settings: Settings = DEFAULTS,
    max_gathered_rows: int = 2_000_000,
) -> DataFrame:
    """Return one row per cycle with a column per user-defined aggregate.

    A function without a `distributed` implementation needs the entire cycle in one task, so a cycle of more than
    `max_gathered_rows` readings raises `ValueError` to avoid an executor OOM. A `MergeableAggregate`
    passed to `per_cycle_stats` needs no separate distributed implementation.
    """
    aggregate_specs = {
        name: (
            aggregate
            if isinstance(aggregate, CycleAggregate)
            else CycleAggregate(aggregate)
        )
        for name, aggregate in aggregates.items()
    }
    keys = cycle_keys(settings)
    rows = _filter_valid_cycle_readings(readings, settings).select(*keys, SEQ, CURRENT)
    sizes = measure_groups(rows, keys, _MAX_IN_MEMORY_CYCLE_ROWS)
    if sizes.fits:
        return _apply_to_whole_cycles(rows, keys, aggregate_specs)

    small_cycles, large_cycles = split_by_group_size(rows, keys, sizes.limit)
    aggregate_dfs = []
    for name, aggregate in aggregate_specs.items():
        if aggregate.distributed:
            aggregate_dfs.append(
                aggregate.distributed(large_cycles, keys).withColumnRenamed(
                    "value", name
                )
            )
        elif sizes.longest > max_gathered_rows:
            raise ValueError(
                f"{name} needs a distributed form: a cycle has {sizes.longest} readings."
            )
        else:
            _log.warning(
                "%s has no distributed form, so a cycle of %d readings goes to one task.",
                name,
                sizes.longest,
            )
            aggregate_dfs.append(
                _apply_to_whole_cycles(large_cycles, keys, {name: aggregate})
            )
    large_cycle_results = functools.reduce(
        lambda left, right: left.join(right, keys), aggregate_dfs
    )
    return _apply_to_whole_cycles(small_cycles, keys, aggregate_specs).unionByName(
        large_cycle_results
    )


def _apply_to_whole_cycles(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, CycleAggregate]
) -> DataFrame:
    """Evaluate the aggregates on many cycles per Arrow batch, which is far cheaper than one pandas group per cycle."""
    functions = [aggregate.function for aggregate in aggregates.values()]

    @F.pandas_udf("array<double>")
    def evaluate(cycles: pd.Series) -> pd.Series:
        return cycles.map(
            lambda currents: [function(currents) for function in functions]
        )

    currents = F.sort_array(F.collect_list(F.struct(SEQ, CURRENT)))[CURRENT]
    results = (
        rows.groupBy(*keys)
        .agg(currents.alias("currents"))
        .select(*keys, evaluate("currents").alias("results"))
    )
    return results.select(
        *keys,
        *(F.col("results")[index].alias(name) for index, name in enumerate(aggregates)),
    )


def _distributed_median_deviation(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    with_median = with_quantiles(rows, keys, CURRENT, {"median": 0.5})
    deviations = with_median.select(
        *keys, F.abs(F.col(CURRENT) - F.col("median")).alias("deviation")
    )
    return quantiles(deviations, keys, "deviation", {"median": 0.5}).withColumnRenamed(
        "median", "value"
    )


def _distributed_total_variation(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    lagged = Ordered.of(rows, keys).scan({"previous": previous(F.col(CURRENT))}).rows
    abs_diff = F.coalesce(F.abs(F.col(CURRENT) - F.col("previous")), F.lit(0.0))
    return lagged.groupBy(*keys).agg(F.sum(abs_diff).alias("value"))


MEDIAN_ABSOLUTE_DEVIATION = CycleAggregate(
    lambda currents: np.median(np.abs(currents - np.median(currents))),
    _distributed_median_deviation,
)
TOTAL_VARIATION = CycleAggregate(
    lambda currents: np.abs(np.diff(currents)).sum(), _distributed_total_variation
)


def request_cycles(
    spark: SparkSession,
    series: str,
    cycles: Sequence[int],
    label: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a `requests` DataFrame for the functions below from a short list of one motor's cycle numbers."""
    cycle_numbers = F.explode(F.lit(list(cycles)).cast("array<bigint>")).alias(
        settings.cycle_column
    )
    return spark.range(1).select(
        F.lit(series).alias(SERIES),
        cycle_numbers,
        F.lit(label).cast("string").alias("label"),
    )


def cycle_traces(
    readings: DataFrame, requests: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the readings of each distinct cycle in `requests`, with a zero-based index `pos`."""
    keys = cycle_keys(settings)
    traces = Ordered.of(
        _filter_requested_cycles(readings, requests, settings), keys
    ).scan({"pos": position()})
    return traces.rows.select(*keys, "pos", SEQ, CURRENT)


def cycle_diagnostics(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute summary statistics of each cycle's current: overall, at the start and at the end.

    `early_mean` and `late_mean` cover the first and last tenth of its readings. `rise_slope` and
    `fall_slope` are least-squares slopes per reading over the first and last fifth, and are null when
    that range has fewer than two readings.
    """
    keys = cycle_keys(settings)
    indexed = Ordered.of(_filter_valid_cycle_readings(readings, settings), keys).scan(
        {"pos": position(), "size": group_total(F.lit(1))}
    )
    current = F.col(CURRENT)
    pos = F.col("pos")
    size = F.col("size")

    def get_head_and_tail(divisor: int) -> tuple[Column, Column]:
        span = F.greatest(F.lit(1), integer_divide(size, divisor))
        return F.when(pos < span, current), F.when(pos >= size - span, current)

    (early, late), (rising, falling) = get_head_and_tail(10), get_head_and_tail(5)
    return indexed.rows.groupBy(*keys).agg(
        F.count("*").alias("length"),
        F.avg(current).alias("mean"),
        F.stddev_samp(current).alias("std"),
        F.max(current).alias("max"),
        F.avg(early).alias("early_mean"),
        F.avg(late).alias("late_mean"),
        F.regr_slope(rising, pos).alias("rise_slope"),
        F.regr_slope(falling, pos).alias("fall_slope"),
    )


def inspect_cycles(
    readings: DataFrame, requests: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return diagnostics for each distinct cycle in `requests`. Unknown cycles have length 0."""
    keys = cycle_keys(settings)
    requested_cycles = requests.select(*keys).dropna()
    diagnostics = cycle_diagnostics(
        _filter_requested_cycles(readings, requested_cycles, settings), settings
    )
    return (
        requested_cycles.distinct()
        .join(diagnostics, keys, "left")
        .fillna({"length": 0})
    )


def compare_cycles(
    readings: DataFrame, requests: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `length`, `mean`, sample `std`, `min` and `max` to every row of `requests`, including duplicates."""
    keys = cycle_keys(settings)
    statistics = {
        "length": (CURRENT, "size"),
        **{name: (CURRENT, name) for name in ("mean", "std", "min", "max")},
    }
    cycle_stats = per_cycle_stats(
        _filter_requested_cycles(readings, requests, settings), statistics, settings
    )
    return requests.join(cycle_stats, keys, "left").fillna({"length": 0})
