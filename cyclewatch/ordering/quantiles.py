"""Exact, linearly interpolated percentiles per group.

Spark's `percentile` holds all values of a group in one task's memory, so it is used only when the
groups are known to fit. Otherwise, distinct values are counted and ranked block by block, and each
percentile is interpolated between the two values around its target rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.ordering.blocks import GroupSizes, measure_groups
from cyclewatch.ordering.ordered import Ordered, helper_column
from cyclewatch.ordering.scans import group_total, running_sum
from cyclewatch.workspace import store

QuantileLevels = Mapping[str, float]


def _groups_within_limit(
    df: DataFrame, keys: Sequence[str], bound: GroupSizes | None
) -> bool:
    return bool(bound and bound.fits) or measure_groups(df, keys).fits


def _percentiles(column: str, levels: QuantileLevels) -> Column:
    return F.percentile(column, [float(level) for level in levels.values()])


def describe(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: QuantileLevels,
    bound: GroupSizes | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute `n_values`, `mean`, sample `std`, `min`, each named quantile and `max` per group.

    Nulls are ignored; an all-null group has a count of 0. `bound` is a known upper bound on the
    group sizes; if it fits, they are not measured. `extra_aggs` are additional aggregate expressions.
    """
    if not _groups_within_limit(df, keys, bound):
        stats = _describe_by_rank(df, keys, column, levels)
        return (
            stats.join(df.groupBy(*keys).agg(*extra_aggs), list(keys))
            if extra_aggs
            else stats
        )
    percentiles = _percentiles(column, levels)
    return df.groupBy(*keys).agg(
        F.count(column).alias("n_values"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"),
        F.min(column).cast("double").alias("min"),
        *(percentiles[index].alias(name) for index, name in enumerate(levels)),
        F.max(column).cast("double").alias("max"),
        *extra_aggs,
    )


def _describe_by_rank(
    df: DataFrame, keys: Sequence[str], column: str, levels: QuantileLevels
) -> DataFrame:
    # Map nulls to a placeholder without counting them, so that all-null groups stay in the result.
    value_counts = df.groupBy(
        *keys, F.coalesce(F.col(column).cast("double"), F.lit(0.0)).alias("value")
    ).agg(F.count(column).alias("copies"))
    value = F.col("value")
    frequency = F.col("copies")
    cumulative_count = F.col("through")
    group_size = F.col("size")
    ranked = Ordered.of(store(value_counts, "value-counts"), keys, ["value"]).scan(
        {
            "through": running_sum(frequency),
            "size": group_total(frequency),
            "total": group_total(value * frequency),
        }
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                (cumulative_count - frequency <= rank) & (rank < cumulative_count),
                value,
            )
        )

    def interpolate_quantile(level: float) -> Column:
        target_rank = (group_size - 1) * float(level)
        low = value_at_rank(F.floor(target_rank))
        high = value_at_rank(F.ceil(target_rank))
        return F.when(low == high, low).otherwise(
            low + (high - low) * F.max(target_rank - F.floor(target_rank))
        )

    mean = F.try_divide(F.col("total"), group_size)
    count = F.sum(frequency)
    sum_of_squares = F.sum(frequency * (value - mean) * (value - mean))
    observed_value = F.when(frequency > 0, value)
    return ranked.rows.groupBy(*keys).agg(
        count.alias("n_values"),
        F.max(mean).alias("mean"),
        F.when(count > 1, F.sqrt(F.try_divide(sum_of_squares, count - 1))).alias("std"),
        F.min(observed_value).alias("min"),
        *(interpolate_quantile(level).alias(name) for name, level in levels.items()),
        F.max(observed_value).alias("max"),
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: QuantileLevels,
    bound: GroupSizes | None = None,
) -> DataFrame:
    """Compute quantiles per group, with a column for each named level, such as `{"median": 0.5}`."""
    return describe(df, keys, column, levels, bound).select(*keys, *levels)


def with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: QuantileLevels,
    bound: GroupSizes | None = None,
) -> DataFrame:
    """Add each group's percentiles to its rows. If any group is oversized, `df` is read more than once."""
    if not _groups_within_limit(df, keys, bound):
        group_quantiles = _describe_by_rank(df, keys, column, levels).select(
            *keys, *levels
        )
        return df.join(store(group_quantiles, "quantiles"), list(keys), "left")
    percentiles_col = helper_column("percentiles")
    return (
        df.withColumn(
            percentiles_col,
            _percentiles(column, levels).over(Window.partitionBy(*keys)),
        )
        .withColumns(
            {name: F.col(percentiles_col)[index] for index, name in enumerate(levels)}
        )
        .drop(percentiles_col)
    )
