"""Pairwise comparison of the left and right sides of each group, in tiles of bounded size.

A small group fits in one tile. A larger group is split into a grid: each side is hash-partitioned, and
every left partition is paired with every right partition once. Routing uses ids only; a row's vector or
shingle set is shuffled after its tiles are assigned, and only to tiles with a row to compare it against.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.frames import store
from cyclewatch.llm.skew import skew_join

LEFT, RIGHT = 1, 2


def _route_to_tiles(
    entries: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    def is_on_side(side: int) -> Column:
        return F.col("sides").bitwiseAND(side) != 0

    def count_partitions(side: int) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(is_on_side(side), F.col("load")))),
            F.count_if(is_on_side(side)),
        )

    def assign_tiles(side: int, own_parts_col: str, other_parts_col: str) -> Column:
        own_partition = F.pmod(
            F.xxhash64(F.lit("part"), *id_cols), F.col(own_parts_col)
        )

        def build_route(other_partition: Column) -> Column:
            left, right = (
                (own_partition, other_partition)
                if side == LEFT
                else (other_partition, own_partition)
            )
            return F.struct(
                (left * F.col("right_parts") + right).alias("tile"),
                F.lit(side).alias("sides"),
            )

        other_partitions = F.sequence(F.lit(0).cast("long"), F.col(other_parts_col) - 1)
        return F.when(
            is_on_side(side), F.transform(other_partitions, build_route)
        ).otherwise(F.array())

    grids_df = entries.groupBy(*keys).agg(
        count_partitions(LEFT).alias("left_parts"),
        count_partitions(RIGHT).alias("right_parts"),
        F.count("*").alias("rows"),
    )
    grids_df = store(
        grids_df.where("left_parts > 0 AND right_parts > 0 AND rows > 1"), "grids"
    )
    routes = F.concat(
        assign_tiles(LEFT, "left_parts", "right_parts"),
        assign_tiles(RIGHT, "right_parts", "left_parts"),
    )
    return (
        skew_join(entries, grids_df, keys, id_cols, counted="rows")
        .select(*id_cols, *keys, routes.alias("routes"))
        .repartition(*id_cols)
        .select(*id_cols, *keys, F.inline("routes"))
        .groupBy(*id_cols, *keys, "tile")
        .agg(F.bit_or("sides").alias("sides"))
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
            yield key_values[start].tolist(), batch[start:end]


def map_tiles(
    entries: DataFrame,
    payloads: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `compare` to each tile.

    `entries` assigns the row identified by `id_cols` to the group identified by the integer `keys`. Its
    `sides` column is a bitmask of `LEFT` and `RIGHT`, and `load` is the fraction of a partition that the
    row occupies. A tile contains the columns of `payloads`, the keys, and each row's `sides` in that tile.
    """
    tile_keys = [*keys, "tile"]

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = itertools.groupby(
            _split_batches_by_key(batches, tile_keys),
            key=lambda keyed_batch: keyed_batch[0],
        )
        yield from filter(
            len,
            (
                compare(pa.concat_batches([batch for _, batch in keyed_batches]))
                for _, keyed_batches in tiles
            ),
        )

    tiled_df = _route_to_tiles(entries, keys, id_cols).join(payloads, list(id_cols))
    return (
        tiled_df.repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(compare_tiles, schema)
    )


def get_side_indices(tile: pa.RecordBatch, side: int) -> np.ndarray:
    """Return the indices of the tile's rows that belong to `side`."""
    return np.flatnonzero(tile["sides"].to_numpy() & side)
