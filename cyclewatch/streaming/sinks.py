"""Streaming sink tables, and the job wrapper that binds a stream to its table and checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cyclewatch.ordering.blocks import estimate_task_count
from cyclewatch.session import SHUFFLE_PARTITIONS, fixed_partitions
from cyclewatch.sources import files
from cyclewatch.workspace import temporary_workspace

BATCH = "batch_id"
_COMMITTED, _MERGED = "_COMMITTED", "merged"

BatchProcessor = Callable[[DataFrame, int], DataFrame]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by micro-batch. Writes are idempotent: a replay replaces its partition.

    Readers only see committed batches. With a `schema`, the table can be read before the first commit.
    """

    spark: SparkSession
    folder: str
    schema: StructType | None = None
    _written: set[int] = field(default_factory=set, init=False, compare=False)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write and commit one batch, and return a DataFrame backed by the written files."""
        rows.write.parquet(
            files.archive_existing(self.spark, self.folder, f"{BATCH}={batch_id}")
        )
        files.make_file(self.spark, f"{self._path(batch_id)}/{_COMMITTED}")
        self._written.add(batch_id)
        return self.spark.read.schema(rows.schema).parquet(self._path(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs. Writes are sequential, so only the last batch can be uncommitted."""
        names = files.list_child_names(self.spark, self.folder)
        ids = sorted(
            int(name.removeprefix(f"{BATCH}="))
            for name in names
            if name.startswith(BATCH)
        )
        return (
            ids
            if ids and files.exists(self.spark, f"{self._path(ids[-1])}/{_COMMITTED}")
            else ids[:-1]
        )

    def discard_before(self, batch_id: int, but: Container[int] = ()) -> None:
        """Delete earlier batches written by this instance, except those in `but`. Previous runs are unaffected."""
        for expired_id in sorted(
            i for i in self._written if i < batch_id and i not in but
        ):
            files.remove(self.spark, self._path(expired_id))
            self._written.remove(expired_id)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches with their `batch_id` column, without listing any other partitions."""
        reader = self.spark.read.option("basePath", self.folder)
        if self.schema is not None:
            schema = StructType(list(self.schema)).add(BATCH, "long")
            if not batch_ids:
                return empty_dataframe(self.spark, schema)
            reader = reader.schema(schema)
        elif not batch_ids:
            raise FileNotFoundError(f"No batch has been written to {self.folder} yet.")
        return reader.parquet(*map(self._path, batch_ids))

    def read(self) -> DataFrame:
        return self.read_batches(self.batch_ids()).drop(BATCH)

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{BATCH}={batch_id}"


@dataclass(frozen=True)
class AppendTable(BatchTable):
    """An append-only `BatchTable` that uses compaction to limit the number of directories.

    Every `fan_in` batches are compacted into one directory, as are every `fan_in` of those directories. Superseded
    data is retained for in-flight readers until the next compaction, when this instance deletes the part it wrote.
    """

    fan_in: int = 100
    _merged: set[str] = field(default_factory=set, init=False, compare=False)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        if batch_id and batch_id % self.fan_in == 0:
            self._merge(
                batch_id
                - (self.fan_in if batch_id % self.fan_in**2 else self.fan_in**2),
                batch_id,
            )
        return super().write(rows, batch_id)

    def read(self) -> DataFrame:
        paths = list(self._cover().values())
        return self._reader().parquet(*paths) if paths else super().read()

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )

    def _cover(self) -> dict[int, str]:
        """Return the minimal set of paths covering all committed batches, keyed by first batch ID."""
        range_paths = {
            (batch_id, batch_id + 1): self._path(batch_id)
            for batch_id in self.batch_ids()
        }
        for name in files.list_child_names(self.spark, f"{self.folder}/{_MERGED}"):
            if not name.startswith("_"):
                range_paths[tuple(map(int, name.split("-")))] = (
                    f"{self.folder}/{_MERGED}/{name}"
                )
        active_paths, covered_until = {}, 0
        for start, end in dict(sorted(range_paths)).items():
            if start >= covered_until:
                active_paths[start], covered_until = range_paths[start, end], end
        return active_paths

    def _merge(self, start: int, end: int) -> None:
        active_paths = self._cover()
        target_path = f"{self.folder}/{_MERGED}/{start}-{end}"
        self.discard_before(
            end, but=[i for i in self._written if active_paths.get(i) == self._path(i)]
        )
        for stale_path in self._merged - set(active_paths.values()):
            files.remove(self.spark, stale_path)
            self._merged.remove(stale_path)
        source_paths = [
            active_paths[batch_id]
            for batch_id in active_paths
            if start <= batch_id < end
        ]
        if len(source_paths) > 1:
            staging_path = files.archive_existing(
                self.spark, f"{self.folder}/{_MERGED}", "_unfinished"
            )
            self._reader().parquet(*source_paths).write.parquet(staging_path)
            files.rename(self.spark, staging_path, target_path)
            self._merged.add(target_path)


@dataclass(frozen=True)
class PendingRowsTable(BatchTable):
    """A buffer for rows that stay pending across many batches, avoiding a full rewrite on every batch.

    Partitions are merged as in a Fenwick tree: each absorbs the still-pending rows that arrived from batch
    `first_in` onward. Both the partition count and the write amplification are therefore logarithmic.
    """

    @staticmethod
    def first_in(batch_id: int) -> int:
        return batch_id & (batch_id + 1)

    def since(self, start: int, batch_id: int, schema: StructType) -> DataFrame:
        """Read the partitions covering batches in `[start, batch_id)`. They may include rows from other batches."""
        paths = list(map(self._path, self._cover(start, batch_id)))
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        self.discard_before(batch_id + 1, but=list(self._cover(0, batch_id)))
        return super().write(rows, batch_id)

    def _cover(self, start: int, end: int) -> Iterator[int]:
        while end > start:
            yield end - 1
            end = self.first_in(end - 1)


@dataclass(frozen=True)
class BatchStateTable:
    """State carried from one micro-batch to the next.

    Writes alternate between two directories, so a replayed batch can still read its input state and
    old versions do not accumulate. An instance deletes the versions it wrote and archives the last
    two from a previous run.
    """

    spark: SparkSession
    folder: str
    _written: set[int] = field(default_factory=set, init=False, compare=False)

    def received_by(self, batch_id: int, schema: StructType) -> DataFrame:
        if batch_id == 0:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{(batch_id - 1) % 2}"
        )

    def hand_on(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the state for the next batch and return a DataFrame backed by the written files."""
        slot = batch_id % 2
        if slot in self._written:
            files.remove(self.spark, f"{self.folder}/{slot}")
        rows.write.parquet(files.archive_existing(self.spark, self.folder, str(slot)))
        self._written.add(slot)
        return self.received_by(batch_id + 1, rows.schema)

    def add(self, counts: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
        """Add a batch's `counts` to the running totals and return the updated totals for all keys."""
        sum_exprs = [
            F.sum(name).alias(name) for name in counts.columns if name not in keys
        ]
        combined_df = counts.unionByName(self.received_by(batch_id, counts.schema))
        return self.hand_on(combined_df.groupBy(*keys).agg(*sum_exprs), batch_id)


@dataclass(frozen=True)
class SnapshotTable:
    """A small table (e.g. one row per motor) that is replaced by each batch and exposed to external readers."""

    versions: BatchTable

    def before(self, batch_id: int) -> DataFrame:
        return self.versions.read_batches([batch_id - 1] if batch_id else []).drop(
            BATCH
        )

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch's snapshot and return a DataFrame backed by it. The previous one is kept for replay."""
        snapshot_df = self.versions.write(rows, batch_id)
        self.versions.discard_before(batch_id - 1)
        return snapshot_df

    def read(self) -> DataFrame:
        return self.versions.read_batches(self.versions.batch_ids()[-1:]).drop(BATCH)


@dataclass(frozen=True)
class LiveJob:
    """A stream with its sink and checkpoint. `read()` returns the current contents of the sink table."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        """Run until stopped, resuming from the checkpoint."""
        return self._start(self.writer.trigger(processingTime=interval))

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A query reads the shuffle partition count from the session at startup and pins it in its checkpoint.
        if self.spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
            return writer.start()
        self.spark.conf.set(SHUFFLE_PARTITIONS, fixed_partitions(self.spark))
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(SHUFFLE_PARTITIONS)


def live_job(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], object],
    read: Callable[[], DataFrame],
) -> LiveJob:
    """Build a job that calls `handler(batch_df, batch_id)` for each micro-batch in its own temporary workspace.

    The checkpoint pins the stream's shuffle partition count, so it is raised temporarily for large batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        default_partitions = fixed_partitions(session)
        session.conf.set(
            SHUFFLE_PARTITIONS,
            estimate_task_count(batch_df.count(), default_partitions),
        )
        try:
            with temporary_workspace(stream.sparkSession):
                handler(batch_df, batch_id)
        finally:
            session.conf.set(SHUFFLE_PARTITIONS, default_partitions)

    writer = stream.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).foreachBatch(process_batch)
    return LiveJob(stream.sparkSession, writer, read)


def per_batch_job(
    stream: DataFrame,
    folder: str,
    process: BatchProcessor,
    schema: StructType | None = None,
) -> LiveJob:
    """Build a job that appends `process(df, batch_id)` to `<folder>/table`. `process` may use any batch operator."""
    table = AppendTable(stream.sparkSession, f"{folder}/table", schema)
    return live_job(
        stream,
        folder,
        lambda df, batch_id: table.write(process(df, batch_id), batch_id),
        table.read,
    )


def snapshot_job(stream: DataFrame, folder: str, process: BatchProcessor) -> LiveJob:
    """Like `per_batch_job`, but each result replaces the previous one."""
    table = SnapshotTable(BatchTable(stream.sparkSession, f"{folder}/table"))
    return live_job(
        stream,
        folder,
        lambda df, batch_id: table.replace(process(df, batch_id), batch_id),
        table.read,
    )
