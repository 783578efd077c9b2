"""Measure group sizes and split oversized groups into ordered blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.ordering.scans import unbounded_window
from cyclewatch.workspace import store

# Session config: the maximum number of rows of one group that a single task may process. Defaults to
# a fraction of the table's row count, clamped to a range: below it splitting costs more than it saves,
# and above it a group's window sorts put too much memory pressure on a task.
MAX_GROUP_ROWS = "spark.cyclewatch.maxGroupRows"
_DEFAULT_FRACTION = 0.2
_LOWEST_LIMIT, _HIGHEST_LIMIT = 50_000, 500_000

# Chained windows sort repeatedly, and rows take several times their shuffle size during a sort, so
# tasks are sized by row count. With several blocks per task, hash partitioning is roughly balanced.
TASK_ROWS = 250_000
_BLOCKS_PER_TASK = 8

# Spark's default maximum number of buckets per table.
_MAX_TASKS = 100_000

# Hash partitioning needs about this many groups or blocks per core to balance the load.
_SPLITS_PER_CORE = 32

# Below this row count, skew costs less than rebalancing.
_REBALANCE_THRESHOLD = 500_000

# Maximum number of split points to broadcast.
_MAX_CUTS = 200_000

# With `_SAMPLES_PER_BLOCK` samples each, ranges stay below `_COARSE_SLACK` times their target size.
_SAMPLES_PER_BLOCK = 20
_COARSE_SLACK = 4


class GroupSizes(NamedTuple):
    """Total row count, largest group size, per-task group size limit and number of available cores.

    Sizes measured on the readings are also upper bounds, not exact values, for their segments and cycles.
    """

    total: int
    longest: int
    limit: int
    cores: int
    is_exact: bool = True

    @property
    def fits(self) -> bool:
        return self.longest <= self.limit

    @property
    def block_rows(self) -> int:
        """Target rows per block. The square root keeps a group's block count to about the block size at most."""
        rows_per_split = self.total // (self.cores * _SPLITS_PER_CORE)
        return max(
            1,
            min(rows_per_split, self.limit // 4, TASK_ROWS // _BLOCKS_PER_TASK),
            math.isqrt(self.longest),
        )

    @property
    def tasks(self) -> int:
        return estimate_task_count(self.total, self.cores)

    @property
    def hash_unevenly(self) -> bool:
        """Whether groups need no splitting but are so few and large that hash partitioning would be skewed."""
        is_skewed = self.longest * self.tasks * _SPLITS_PER_CORE > self.total
        worth_rebalancing = self.tasks > self.cores or (
            self.is_exact and self.total >= _REBALANCE_THRESHOLD
        )
        return self.fits and is_skewed and worth_rebalancing


def estimate_task_count(row_count: int, min_tasks: int) -> int:
    """Return the number of tasks needed to give each at most about `TASK_ROWS` rows."""
    return min(max(min_tasks, math.ceil(row_count / TASK_ROWS)), _MAX_TASKS)


def measure_groups(
    df: DataFrame, keys: Sequence[str], max_limit: int = _HIGHEST_LIMIT
) -> GroupSizes:
    """Compute group size statistics for `df`. This reads only the key columns and combines counts map-side."""
    total, longest = (
        df.groupBy(*keys)
        .count()
        .selectExpr("nvl(sum(count), 0)", "nvl(max(count), 0)")
        .first()
    )
    spark = df.sparkSession
    limit = int(
        spark.conf.get(MAX_GROUP_ROWS, None)
        or min(max_limit, max(_LOWEST_LIMIT, total * _DEFAULT_FRACTION))
    )
    return GroupSizes(total, longest, limit, spark.sparkContext.defaultParallelism)


def find_oversized_groups(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Materialize and return the keys and `count` of each group with more than `limit` rows."""
    return store(df.groupBy(*keys).count().where(F.col("count") > limit), "long-groups")


def split_by_group_keys(
    df: DataFrame, keys: Sequence[str], groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose keys are not in `groups`, and the rows whose keys are."""
    group_keys = groups.select(*keys)
    unmatched, matched = (
        df.join(group_keys, list(keys), how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )
    return unmatched, matched


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of groups with at most `limit` rows, and the rows of oversized groups."""
    return split_by_group_keys(df, keys, find_oversized_groups(df, keys, limit))


def order_key(order: Sequence[str]) -> Column:
    """Combine the `order` columns into a single sort key."""
    return F.col(order[0]) if len(order) == 1 else F.struct(*order)


def assign_blocks(
    df: DataFrame,
    block_col: str,
    keys: Sequence[str],
    order: Sequence[str],
    sizes: GroupSizes,
) -> DataFrame:
    """Add `block_col`, an ordered block ID that splits each group into ranges of about `sizes.block_rows` rows.

    If there are too many split points to broadcast, groups are first split into coarse ranges. The split
    points within each coarse range are then joined without a broadcast hint.
    """
    coarse_rows = math.ceil(sizes.total / _MAX_CUTS)
    if coarse_rows <= sizes.block_rows:
        return _assign_blocks_by_sampling(
            df,
            block_col,
            keys,
            order,
            sizes.block_rows,
            math.ceil(sizes.longest / sizes.block_rows),
            F.broadcast,
        )
    coarse_col = f"{block_col}_coarse"
    max_fine_blocks = _COARSE_SLACK * math.ceil(coarse_rows / sizes.block_rows)
    df = _assign_blocks_by_sampling(
        df,
        coarse_col,
        keys,
        order,
        coarse_rows,
        math.ceil(sizes.longest / coarse_rows),
        F.broadcast,
    )
    df = _assign_blocks_by_sampling(
        df,
        block_col,
        [*keys, coarse_col],
        order,
        sizes.block_rows,
        max_fine_blocks,
        lambda split_points: split_points,
    )
    return df.withColumn(
        block_col, F.col(coarse_col) * max_fine_blocks + F.col(block_col)
    ).drop(coarse_col)


def _assign_blocks_by_sampling(
    df: DataFrame,
    block_col: str,
    keys: Sequence[str],
    order: Sequence[str],
    block_rows: int,
    max_blocks: int,
    join_hint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign block IDs using per-group split points sampled from the order columns.

    Sampling is robust to gaps and bursts and leaves small groups unsplit. The split points are
    materialized, so block assignment is deterministic across task retries.
    """
    stride = max(1, block_rows // _SAMPLES_PER_BLOCK)
    is_sampled = F.pmod(F.xxhash64(*keys, *order), F.lit(stride)) == 0
    sample = df.where(is_sampled).select(*keys, *order).repartition(*keys).distinct()
    sample = sample.select(*keys, order_key(order).alias("cut"))
    window = Window.partitionBy(*keys).orderBy("cut")
    sample_count = F.count("*").over(unbounded_window(window))
    block_count = F.least(
        F.round(sample_count * stride / block_rows).cast("long"), F.lit(max_blocks)
    )
    rank = F.row_number().over(window).cast("long") - 1
    block_starts = sample.withColumn(
        "opens_block", (rank > 0) & (rank * block_count % sample_count < block_count)
    ).where("opens_block")
    split_points = store(
        block_starts.groupBy(*keys).agg(
            F.sort_array(F.collect_list("cut")).alias(f"{block_col}_cuts")
        ),
        "cuts",
    )

    # Binary search for the number of split points at or below the row, unrolled to stay in generated code.
    result = df.join(join_hint(split_points), list(keys), "left")
    result = result.withColumns(
        {block_col: F.lit(0), f"{block_col}_place": order_key(order)}
    )
    for step in (2**power for power in reversed(range(max_blocks.bit_length()))):
        should_advance = (
            f"get({block_col}_cuts, {block_col} + {step - 1}) <= {block_col}_place"
        )
        result = result.withColumn(
            block_col, F.expr(f"{block_col} + if({should_advance}, {step}, 0)")
        )
    return result.select(*df.columns, F.col(block_col).cast("long"))
