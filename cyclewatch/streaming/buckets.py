"""A keyed table that supports streaming upserts at a cost that does not grow with its history.

The last key column is a position, such as `seq`; the others identify a group. Each group is range-partitioned
by position into buckets. A batch writes its changed rows as a new version of their buckets, and a
`BucketIndex` maps each version to its files. A lookup therefore reads only the files of the requested
buckets. A bucket with too many versions or rows is compacted by the batch that updates it, and
split if necessary, without reading any other bucket.

A batch commits by writing its index last. This makes batches atomic for readers, and a replayed batch
starts from the same snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclewatch.functions.scalars import null_to_false, integer_divide
from cyclewatch.ordering import POSITION, Ordered, running_max
from cyclewatch.ordering.blocks import estimate_task_count
from cyclewatch.ordering.scans import cumulative_window, unbounded_window
from cyclewatch.streaming.index import (
    BUCKET,
    SLICE,
    START,
    VERSION,
    BucketIndex,
    RefCountedFiles,
    bucket_id_for_start,
)
from cyclewatch.streaming.sinks import BATCH, empty_dataframe
from cyclewatch.workspace import store

# Session config: maximum rows per bucket. Smaller buckets make upserts cheaper but the index larger.
BUCKET_ROWS = "spark.cyclewatch.bucketRows"
_DEFAULT_BUCKET_ROWS = 50_000

_BUCKET_SPLIT = "bucket_piece"


def _file_names(slices: DataFrame) -> DataFrame:
    return slices.select(F.explode("files").alias("file"))


class BucketTable:
    """A table with the given `schema`, keyed by `keys`, which must be at least two non-null columns.

    Every method that takes a `batch_id` sees the snapshot from before that batch. Any `bucket` column
    passed in must come from `locate` or `around` in the same batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType,
        max_versions: int = 8,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.schema = schema
        *self._group, self._position = keys
        self._bucket = [*self._group, BUCKET]
        self.max_rows = int(spark.conf.get(BUCKET_ROWS, None) or _DEFAULT_BUCKET_ROWS)
        self._max_versions = max_versions
        group_fields = [schema[name] for name in self._group]
        self._index = BucketIndex(
            spark, folder, group_fields, schema[self._position].dataType
        )
        self._files = RefCountedFiles(spark, folder)

    def buckets(self, batch_id: int) -> DataFrame:
        """Return one row per bucket or closed page, with its `n_versions` and total `n_rows` across versions."""
        slices = self._index.entries(batch_id).groupBy(*self._bucket, START)
        return slices.agg(
            F.sum("n_rows").alias("n_rows"),
            F.size(F.collect_set(VERSION)).alias("n_versions"),
        )

    def locate(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Assign each row its `bucket` and materialize the result. The keys in `df` must be unique."""
        if batch_id == 0:
            return store(df.select("*", bucket_id_for_start(F.lit(None))), "located")
        df = store(df, "keys")
        located = self._placed(df, batch_id)
        return (
            self._placed(df, batch_id)
            if self._index.open(located, batch_id)
            else located
        )

    def _placed(self, df: DataFrame, batch_id: int) -> DataFrame:
        starts = (
            self._index.entries(batch_id)
            .select(*self._group, START)
            .dropna()
            .distinct()
        )
        combined = df.unionByName(starts.withColumn(self._position, F.col(START)), True)
        ordered = Ordered.of(
            combined.withColumn("is_row", F.isnull(START)),
            self._group,
            [self._position, "is_row"],
        )
        assigned = ordered.scan({BUCKET: running_max(F.col(START))}).rows.where(
            "is_row"
        )
        return store(
            assigned.select(*df.columns, bucket_id_for_start(BUCKET)), "located"
        )

    def around(self, located: DataFrame, radius: int, batch_id: int) -> DataFrame:
        """Return the buckets within `radius` buckets of those in `located`.

        Adjacent buckets share a `span`. `opens_group` and `closes_group` flag spans with no bucket before or after.
        """
        spans = self._spans(located, radius, batch_id)
        return (
            self._spans(located, radius, batch_id)
            if self._index.open(spans, batch_id)
            else spans
        )

    def _spans(self, located: DataFrame, radius: int, batch_id: int) -> DataFrame:
        touched = located.select(*self._bucket, F.lit(True).alias("touched")).distinct()
        existing = self.buckets(batch_id).join(touched, self._group, "left_semi")
        window = Window.partitionBy(*self._group).orderBy(F.asc_nulls_first(START))
        is_far = ~null_to_false(
            F.max("touched").over(window.rowsBetween(-radius, radius))
        )
        spans = existing.join(touched, self._bucket, "full").withColumn(
            "is_far", is_far
        )
        span_id = F.count_if("is_far").over(cumulative_window(window))
        n_far = F.count_if("is_far").over(unbounded_window(window))
        span_columns = {
            "span": span_id,
            "opens_group": span_id == 0,
            "closes_group": span_id == n_far,
        }
        return store(
            spans.withColumns(span_columns)
            .where("NOT is_far")
            .select(*self._bucket, *span_columns),
            "spans",
        )

    def fetch(self, lookup_keys: DataFrame, batch_id: int) -> DataFrame:
        """Read the buckets in `lookup_keys`, or whole groups if it has no `bucket`. Rows include their `bucket`."""
        if batch_id == 0:
            return empty_dataframe(
                self.spark, StructType(list(self.schema)).add(BUCKET, "long")
            )
        return self._latest(
            store(
                self._index.slices(self._index.entries(batch_id, lookup_keys)), "slices"
            )
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._latest(self._index.slices()).drop(BUCKET)

    def _latest(self, slices: DataFrame) -> DataFrame:
        paths = [
            f"{self.folder}/{name}"
            for (name,) in _file_names(slices).distinct().collect()
        ]
        schema = StructType(list(self.schema)).add(SLICE, "long")
        stored = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )
        versions = stored.join(
            slices.select(*self._bucket, SLICE, VERSION), [*self._group, SLICE]
        )
        n_tasks = estimate_task_count(slices.agg(F.sum("n_rows")).first()[0] or 0, 1)
        if n_tasks > 1:
            # Without this, Spark would sort each input split in full, then a fixed fraction of the table per task.
            versions = versions.repartition(
                max(n_tasks, self.spark.sparkContext.defaultParallelism), *self.keys
            )
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(VERSION))
        )
        return (
            versions.withColumn(VERSION, row_num)
            .where(F.col(VERSION) == 1)
            .select(*self.schema.names, BUCKET)
        )

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Insert or update rows, assigning their `bucket` first if it is missing. Call once in every batch."""
        if BUCKET in updates.columns:
            df = store(updates.select(*self.schema.names, BUCKET), "changed")
        else:
            df = self.locate(updates.select(*self.schema.names), batch_id)
        touched = (
            df.groupBy(*self._bucket)
            .count()
            .join(self.buckets(batch_id), self._bucket, "left")
        )
        is_full = F.col("count") + F.zeroifnull("n_rows") > self.max_rows
        needs_compaction = is_full | null_to_false(
            F.col("n_versions") >= self._max_versions
        )
        touched = store(
            touched.select(
                *self._bucket, START, "n_versions", needs_compaction.alias("is_due")
            ),
            "touched",
        )

        previous_entries = self._index.entries(batch_id)
        to_compact = touched.where("is_due").select(*self._bucket)
        if batch_id > 0 and not touched.where("is_due AND n_versions > 0").isEmpty():
            df = store(
                df.unionByName(
                    self.fetch(to_compact, batch_id).join(df, self.keys, "left_anti")
                ),
                "compacted",
            )

        start = F.when(
            F.col("is_due") & (F.col(_BUCKET_SPLIT) > 0), F.col("lowest")
        ).otherwise(F.col(START))
        added = (
            self._write(df, batch_id)
            .join(touched, self._bucket)
            .withColumn(START, start)
        )
        retained, removed = (
            previous_entries.join(to_compact, self._bucket, how)
            for how in ("left_anti", "left_semi")
        )
        entries = self._index.replace(
            retained.unionByName(added, allowMissingColumns=True), batch_id
        )

        # A file may hold slices listed only in a closed page, so count its references instead of looking them up.
        added_refs = _file_names(entries.where(F.col(VERSION) == batch_id)).withColumn(
            "users", F.lit(1)
        )
        removed_refs = _file_names(removed).withColumn("users", F.lit(-1))
        self._files.count(
            dict(added_refs.union(removed_refs).groupBy("file").sum().collect()),
            batch_id,
        )

    def _write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write each bucket's rows in sorted slices of up to half `max_rows`, and return the slice metadata."""
        numbered = Ordered.of(df, self._bucket, [self._position]).numbered()
        sliced = numbered.with_columns(
            {_BUCKET_SPLIT: integer_divide(F.col(POSITION), max(self.max_rows // 2, 1))}
        ).frame
        sliced = sliced.withColumn(
            SLICE, F.xxhash64(F.lit(batch_id), BUCKET, _BUCKET_SPLIT)
        )
        if numbered.is_cut:
            # Partitioning by block would spread a slice over many files, all of which a lookup would have to read.
            sliced = sliced.repartition(*self._group, SLICE).sortWithinPartitions(
                *self.keys
            )
        self._files.write(
            sliced.write.option("maxRecordsPerFile", self.max_rows), batch_id
        )

        batch_dir = f"{BATCH}={batch_id}"
        written = self.spark.read.schema(sliced.schema).parquet(
            f"{self.folder}/{batch_dir}"
        )
        return written.groupBy(*self._bucket, _BUCKET_SPLIT, SLICE).agg(
            F.lit(batch_id).cast("long").alias(VERSION),
            F.min(self._position).alias("lowest"),
            F.count("*").alias("n_rows"),
            F.collect_set(
                F.concat(F.lit(f"{batch_dir}/"), "_metadata.file_name")
            ).alias("files"),
        )
