"""A two-level index for a bucketed table, so that a batch reads and writes only the part it needs.

An entry lists the files of one slice: rows written to one bucket by one batch. The root, which every batch
replaces, holds the entries for each group's latest buckets. Older entries are stored in pages of adjacent
buckets. The root has a single placeholder entry per page, which looks like one wide bucket. A batch that hits
a placeholder opens (loads) that page and rewrites it. All other pages stay closed and untouched.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from cyclewatch.functions.scalars import null_to_false, integer_divide
from cyclewatch.ordering.scans import cumulative_window, unbounded_window
from cyclewatch.sources import files
from cyclewatch.streaming.sinks import BATCH, BatchTable, SnapshotTable
from cyclewatch.workspace import store

# Session config: minimum buckets per page. A page, or a group in the root, holds fewer than twice this many.
PAGE_BUCKETS = "spark.cyclewatch.pageBuckets"
_DEFAULT_PAGE_BUCKETS = 256

# A bucket's start is its lowest position (null for a group's first bucket). Its version is the batch that wrote it.
BUCKET = "bucket"
START = "bucket_start"
SLICE = "bucket_slice"
VERSION = "bucket_version"
_PAGE, _PAGE_ID = "page", "page_id"
_ENTRY_COLUMNS = (
    f"{SLICE} long, {VERSION} long, n_rows long, files array<string>, {_PAGE} string"
)


def bucket_id_for_start(start: Column | str) -> Column:
    return F.xxhash64(start).alias(BUCKET)


class RefCountedFiles:
    """Files stored in one folder per batch and deleted once unreferenced. Files from earlier runs are kept."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self.folder = spark, folder
        self._uses: dict[str, dict[str, int]] = {}
        self._pending: dict[int, Mapping[str, int]] = {}

    def write(self, writer: DataFrameWriter, batch_id: int) -> list[str]:
        """Write a batch's folder and return the paths of its contents, relative to `folder`."""
        batch_dir = f"{BATCH}={batch_id}"
        path = files.archive_existing(self._spark, self.folder, batch_dir)
        writer.parquet(path)
        self._uses[batch_dir] = {
            name: 0
            for name in files.list_child_names(self._spark, path)
            if name[0] not in "._"
        }
        return [f"{batch_dir}/{name}" for name in self._uses[batch_dir]]

    def count(self, deltas: Mapping[str, int], batch_id: int) -> None:
        """Record reference count deltas per path. They apply one batch later, when no replay needs the files."""
        self._pending[batch_id] = deltas
        for path, delta in self._pending.pop(batch_id - 1, {}).items():
            batch_dir, _, name = path.partition("/")
            if name in self._uses.get(batch_dir, ()):
                self._uses[batch_dir][name] += delta
                if not self._uses[batch_dir][name]:
                    self._remove(batch_dir, name)

    def _remove(self, batch_dir: str, name: str) -> None:
        del self._uses[batch_dir][name]
        files.remove(self._spark, f"{self.folder}/{batch_dir}/{name}")
        if not self._uses[batch_dir]:
            del self._uses[batch_dir]
            files.remove(self._spark, f"{self.folder}/{batch_dir}")


class BucketIndex:
    """The index of a table whose buckets are position ranges within each group."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group: Sequence[StructField],
        position: DataType,
    ) -> None:
        self._spark = spark
        self._group = [field.name for field in group]
        self._schema = StructType(
            [*group, StructField(START, position), *StructType.fromDDL(_ENTRY_COLUMNS)]
        )
        self._page_buckets = int(
            spark.conf.get(PAGE_BUCKETS, None) or _DEFAULT_PAGE_BUCKETS
        )
        self._root = SnapshotTable(BatchTable(spark, f"{folder}/index", self._schema))
        self._pages = RefCountedFiles(spark, f"{folder}/pages")
        self._opened: dict[int, set[str]] = {}

    def entries(self, batch_id: int, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return entries from the pre-batch root and opened pages. `lookup_keys` filters by bucket or whole group."""
        entries = self._with_pages(
            self._root.before(batch_id), self._opened.get(batch_id, ())
        )
        if lookup_keys is None:
            return entries
        join_keys = [
            name for name in (*self._group, BUCKET) if name in lookup_keys.columns
        ]
        return entries.join(
            lookup_keys.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def open(self, matches: DataFrame, batch_id: int) -> bool:
        """Open any pages whose placeholders are in `matches`. Return True if so: the lookup must then be repeated."""
        pages = self._pages_among(self.entries(batch_id, matches))
        self._opened.setdefault(batch_id, set()).update(pages)
        return bool(pages)

    def slices(self, entries: DataFrame | None = None) -> DataFrame:
        """Expand `entries` into slices. Defaults to the whole table as of the last committed batch."""
        entries = self._root.read() if entries is None else entries
        return self._with_pages(entries, self._pages_among(entries))

    def replace(self, entries: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch by writing its updated `entries`, the root last. Return the materialized entries."""
        assigned = store(
            self._dealt_into_pages(entries.select(*self._schema.names)), "entries"
        )
        root = assigned.where(F.isnull(_PAGE_ID))
        paged = assigned.where(F.isnotnull(_PAGE_ID))
        page_paths = []
        if not paged.isEmpty():
            page_paths = self._pages.write(
                paged.repartition(_PAGE_ID).write.partitionBy(_PAGE_ID), batch_id
            )
            page = F.concat(F.lit(f"{BATCH}={batch_id}/{_PAGE_ID}="), _PAGE_ID).alias(
                _PAGE
            )
            placeholders = paged.groupBy(*self._group, page).agg(
                F.min(F.struct(START))[START].alias(START)
            )
            root = root.unionByName(placeholders, allowMissingColumns=True)
        self._root.replace(root.drop(_PAGE_ID), batch_id)
        self._pages.count(
            dict.fromkeys(page_paths, 1)
            | dict.fromkeys(self._opened.pop(batch_id, ()), -1),
            batch_id,
        )
        return assigned

    def _pages_among(self, entries: DataFrame) -> list[str]:
        if not files.exists(self._spark, self._pages.folder):
            return []
        return [page for (page,) in entries.select(_PAGE).dropna().collect()]

    def _with_pages(self, entries: DataFrame, pages: Collection[str]) -> DataFrame:
        entries = entries.select(*self._schema.names)
        if pages:
            loaded = self._spark.read.schema(self._schema).parquet(
                *(f"{self._pages.folder}/{page}" for page in pages)
            )
            entries = entries.where(
                ~null_to_false(F.col(_PAGE).isin(*pages))
            ).unionByName(loaded)
        return entries.select("*", bucket_id_for_start(START))

    def _dealt_into_pages(self, entries: DataFrame) -> DataFrame:
        """Split each run of buckets between closed pages evenly into pages. A group's last page has null `page_id`."""
        is_closed = F.isnotnull(_PAGE)
        window = Window.partitionBy(*self._group).orderBy(F.asc_nulls_first(START))
        run_window = Window.partitionBy(*self._group, "run").orderBy(
            F.asc_nulls_first(START)
        )
        ranked = entries.withColumn(
            "run",
            F.when(~is_closed, F.count_if(is_closed).over(cumulative_window(window))),
        )
        ranked = ranked.withColumn(
            "rank", F.dense_rank().over(run_window).cast("long") - 1
        )
        n_buckets = F.max("rank").over(unbounded_window(run_window)) + 1
        n_pages = F.greatest(integer_divide(n_buckets, self._page_buckets), F.lit(1))
        assigned = ranked.withColumn(
            "place", F.array("run", integer_divide(F.col("rank") * n_pages, n_buckets))
        )
        should_page_out = ~is_closed & (
            F.col("place") != F.last("place").over(unbounded_window(window))
        )
        page_id = F.when(should_page_out, F.xxhash64(*self._group, "place")).alias(
            _PAGE_ID
        )
        return assigned.select(*entries.columns, page_id)
