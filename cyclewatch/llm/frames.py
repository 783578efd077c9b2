"""DataFrame helpers for avoiding column name collisions and materializing intermediate results."""

from __future__ import annotations

import contextvars
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch import workspace

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_row(frame: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add `temp_columns`, so their names cannot collide."""
    return frame.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack_row(frame: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `result_columns`, overwriting input columns of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in frame.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    return frame.select(*columns.values())


def store(frame: DataFrame, label: str) -> DataFrame:
    """Write `frame` to shared storage and read it back. Its shuffle files are cleaned up immediately."""
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return workspace.store(frame, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `compute` with `store`, then delete its intermediate tables."""
    outer_context = contextvars.copy_context()
    with workspace.temporary_workspace(spark):
        return outer_context.run(store, compute(), label)
