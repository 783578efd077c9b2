"""Joins and running aggregates for skewed data, where one key may account for most of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.session import SHUFFLE_PARTITIONS

SALT = "salt"
_ROWS_PER_SALT = 64
_SALTS_PER_PARTITION = 4
_MAX_HOT_KEYS = 20_000


def salt_hot_keys(
    frame: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    counted: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `SALT` column to both sides of a join to distribute the hot keys of `frame` across tasks.

    Each `frame` row is salted with a hash of its `salt_by` columns, and each `lookup` row is replicated for every
    salt of its key. `counted` optionally names a `lookup` column with precomputed per-key row counts of `frame`.
    Only the hashes of the 20,000 most frequent keys are broadcast; no other key can account for more than
    1/20,000 of the rows.
    """
    key_hash = F.xxhash64(*keys).alias("hot_key")
    if counted:
        key_counts = lookup.select(key_hash, F.col(counted).alias("count"))
    else:
        key_counts = frame.groupBy(key_hash).count()
    max_salts = _SALTS_PER_PARTITION * int(
        frame.sparkSession.conf.get(SHUFFLE_PARTITIONS)
    )
    hot_keys = (
        key_counts.where(F.col("count") > _ROWS_PER_SALT)
        .orderBy(F.desc("count"), "hot_key")
        .limit(_MAX_HOT_KEYS)
        .groupBy("hot_key")
        .agg(
            F.least(F.ceil(F.max("count") / _ROWS_PER_SALT), F.lit(max_salts)).alias(
                "salts"
            )
        )
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.select("*", key_hash).join(
            F.broadcast(hot_keys), "hot_key", "left"
        )
        return joined.select(*side.columns, salt.alias(SALT))

    num_salts = F.coalesce("salts", F.lit(1))
    exploded_salts = F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    return add_salt(frame, F.pmod(F.xxhash64(*salt_by), num_salts)), add_salt(
        lookup, exploded_salts
    )


def skew_join(
    frame: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    counted: str | None = None,
) -> DataFrame:
    """Join `frame` to `lookup` on `keys` using `salt_hot_keys`. Supports inner, left, semi and anti joins."""
    frame, lookup = salt_hot_keys(frame, lookup, keys, salt_by, counted)
    return frame.join(lookup, [*keys, SALT], how).drop(SALT)


def _aggregate_preceding_rows(
    frame: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    value: str,
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    partition_columns = [*keys, *blocks]
    preceding_window = (
        Window.partitionBy(*partition_columns or [F.lit(0)])
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    if not blocks:
        return frame.withColumn("before", aggregate(value).over(preceding_window))
    block_totals = frame.groupBy(*partition_columns).agg(aggregate(value).alias(value))
    prefix_totals = _aggregate_preceding_rows(
        block_totals, keys, blocks[:-1], blocks[-1:], value, aggregate, merge
    )
    prefix_totals = prefix_totals.select(
        F.struct(*partition_columns).alias("cell"), F.col("before").alias("carry")
    )
    # Joining on a struct is null-safe for its fields, and partitioning the window by it reuses the join's shuffle.
    preceding_window = preceding_window.partitionBy("cell")
    joined = frame.withColumn("cell", F.struct(*partition_columns)).join(
        prefix_totals, "cell"
    )
    return joined.select(
        *frame.columns,
        merge(F.col("carry"), aggregate(value).over(preceding_window)).alias("before"),
    )


def sum_before(
    frame: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    value: str,
) -> DataFrame:
    """Add `before`, the sum of `value` over preceding rows with the same key, ordered by `blocks`, then `order`.

    Rows are sorted only within their block. Each block's starting offset is a prefix sum over a table
    of block totals, computed recursively using the coarser blocks.
    """
    summed = _aggregate_preceding_rows(
        frame,
        keys,
        blocks,
        order,
        value,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )
    return summed.withColumn("before", F.zeroifnull("before"))


def max_before(
    frame: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    value: str,
) -> DataFrame:
    """Like `sum_before`, but compute the maximum preceding value, or null if there is none."""
    return _aggregate_preceding_rows(
        frame, keys, blocks, order, value, F.max, F.greatest
    )
