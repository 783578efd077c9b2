"""Intermediate tables on shared storage.

A table used by several steps is materialised once as Parquet under `spark.checkpoint.dir`. This
truncates its lineage, tolerates executor loss, allows column pruning for each reader, and gives Spark
accurate size statistics for deciding whether to broadcast the table.
"""

from __future__ import annotations

import atexit
import contextvars
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cyclewatch.sources import files

# Sequence numbers, timestamps and positions increase steadily, so delta encoding takes less than half the
# space of dictionary encoding and writes faster. Only string columns keep dictionary encoding.
_PARQUET_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}

_scope: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "workspace", default=None
)
_managed_folders: dict[str, str] = {}


@functools.cache
def _local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="cyclewatch-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"


def _own_folder(spark: SparkSession) -> str:
    """Return this process's directory on shared storage, which is deleted on exit."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.startswith("local"):
            return _local_folder()
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    if checkpoint_dir not in _managed_folders:
        _managed_folders[checkpoint_dir] = folder = (
            f"{checkpoint_dir.rstrip('/')}/cyclewatch-{uuid.uuid4().hex}"
        )
        files.make_temporary_folder(spark, folder)
    return _managed_folders[checkpoint_dir]


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the workspace."""
    return f"{_scope.get() or _own_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in this context on exit, invalidating DataFrames that depend on them."""
    folder = new_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        files.remove(spark, folder)


def _writer(df: DataFrame) -> DataFrameWriter:
    string_options = {
        f"parquet.enable.dictionary#{name}": "true"
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    return df.write.options(**_PARQUET_ENCODING_OPTIONS, **string_options)


def store(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialise `df` as Parquet and return a DataFrame backed by the written files."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    _writer(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_bucketed(
    df: DataFrame, label: str, buckets: int, keys: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Like `store`, but bucket the result so that windows, aggregations and joins on `keys` avoid a shuffle.

    `df` should be hash-partitioned by `keys` into `buckets` partitions, so that each task writes one file.
    """
    spark = df.sparkSession
    table_name = f"cyclewatch_{uuid.uuid4().hex}"
    writer = _writer(df).bucketBy(buckets, *keys).sortBy(*keys, *sort_by)
    writer.saveAsTable(table_name, format="parquet", path=new_folder(spark, label))
    # Bucketing metadata is only available via the catalog. The files and the DataFrame stay valid after the drop.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
