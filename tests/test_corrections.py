"""Tests for BucketTable against a reference dict, and for the read, compute and write cost of late data."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclewatch import detect_drift, detect_spikes
from cyclewatch.ordering import MAX_GROUP_ROWS
from cyclewatch.queries.plant import PLANT
from cyclewatch.streaming.buckets import BUCKET_ROWS, BucketTable
from cyclewatch.streaming.index import PAGE_BUCKETS
from cyclewatch.streaming.jobs import open_job
from cyclewatch.streaming.late import LateDataReconciler
from cyclewatch.workspace import run_concurrently
from tests.support import assert_same_rows, make_series

ROW_SCHEMA = StructType().add("motor", "string").add("at", "long").add("value", "long")


def _make_session(
    spark, bucket_rows: int, group_rows: int = 50_000, page_buckets: int = 256
):
    session = spark.newSession()
    session.conf.set(PAGE_BUCKETS, page_buckets)
    session.conf.set(BUCKET_ROWS, bucket_rows)
    session.conf.set(MAX_GROUP_ROWS, group_rows)
    return session


def _data_files(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_size for file in folder.glob("batch_id=*/*.parquet")}


def test_table_stays_consistent_across_upserts_splits_compactions_and_replays(
    spark, tmp_path
):
    session, rng, expected = (
        _make_session(spark, 40, group_rows=100),
        random.Random(1),
        {},
    )
    table = BucketTable(
        session, str(tmp_path), ["motor", "at"], ROW_SCHEMA, max_versions=2
    )
    for batch_id, count in enumerate([400, 10, 0, 60, 60, 200]):
        updates = {
            (rng.choice("aaab"), rng.randint(-90, 200) ** 7): batch_id
            for _ in range(count)
        }
        batch_df = session.createDataFrame(
            [(*key, value) for key, value in updates.items()], ROW_SCHEMA
        ).coalesce(1)
        for _ in range(2 if batch_id == 4 else 1):
            table.upsert(batch_df, batch_id)
        expected |= updates
        assert sorted(table.read().collect()) == sorted(
            (*key, value) for key, value in expected.items()
        )
    buckets = table.buckets(6).collect()
    assert max(bucket.n_rows for bucket in buckets) <= 40
    assert max(bucket.n_versions for bucket in buckets) <= 2


def test_only_superseded_files_of_the_same_run_are_deleted(spark, tmp_path):
    first_run, second_run = (
        BucketTable(spark, str(tmp_path), ["motor", "at"], ROW_SCHEMA, max_versions=1)
        for _ in range(2)
    )
    for batch_id, table in enumerate([first_run, *[second_run] * 3]):
        table.upsert(
            spark.sql(f"SELECT 'a' AS motor, 1L AS at, {batch_id}L AS value"), batch_id
        )
    assert second_run.read().collect() == [("a", 1, 3)]
    assert sorted(folder.name[-1] for folder in tmp_path.glob("batch_id=*")) == [
        "0",
        "2",
        "3",
    ]


def _count_entries_written(folder: Path, batch_id: int) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in folder.glob(f"*/batch_id={batch_id}/**/*.parquet")
    )


def test_upsert_rewrites_only_affected_index_pages_and_keeps_shared_files(
    spark, tmp_path
):
    session, expected = _make_session(spark, 10, page_buckets=15), {}
    table = BucketTable(
        session, str(tmp_path), ["motor", "at"], ROW_SCHEMA, max_versions=1
    )
    # With five rows per bucket and ten per file, the first page's last bucket shares a file with the second page.
    for batch_id, positions in enumerate([range(1_500), [74], [-1, 74, 75, 1_500], []]):
        batch_df = session.createDataFrame(
            [("a", pos, batch_id) for pos in positions], ROW_SCHEMA
        ).coalesce(1)
        for _ in range(2 if batch_id == 2 else 1):
            table.upsert(batch_df, batch_id)
        expected |= dict.fromkeys(positions, batch_id)
        assert sorted(table.read().collect()) == [
            ("a", *row) for row in sorted(expected.items())
        ]
    # The index root holds 19 page entries plus 15 of the 300 buckets. Each of the two inserted rows splits a bucket.
    root_entries = 19 + 16
    assert [_count_entries_written(tmp_path, batch_id) for batch_id in (2, 3)] == [
        root_entries + 16 + 15,
        root_entries,
    ]
    assert len(list(tmp_path.glob("pages/batch_id=*/page_id=*"))) == 19
    assert table.fetch(session.sql("SELECT 'a' AS motor"), 4).count() == len(expected)

    spans = table.around(
        table.locate(session.sql("SELECT 'a' AS motor, 300L AS at"), 4), 2, 4
    )
    assert sorted(row.at for row in table.fetch(spans, 4).collect()) == list(
        range(290, 315)
    )
    assert spans.where("opens_group OR closes_group").isEmpty()


def _make_feed(session, currents: np.ndarray, cycles: list[int]) -> DataFrame:
    return make_series(session, currents, cycles).withColumn("arrival_no", F.col("seq"))


def _ingest_batch(df: DataFrame, root: Path, batch_id: int) -> DataFrame:
    df.withColumn("arrival_no", F.col("seq") + batch_id * 10**6).write.parquet(
        str(root / "inbox" / str(batch_id))
    )
    job = open_job(
        df.sparkSession, "late-readings", str(root / "inbox"), str(root), PLANT
    )
    job.catch_up()
    return job.read()


def _assert_matches_batch_result(result: DataFrame, feed: DataFrame) -> None:
    result = result.drop("arrival_no", "late")
    assert_same_rows(
        result, detect_drift(detect_spikes(feed, PLANT), PLANT).select(*result.columns)
    )


def test_late_reading_cost_does_not_grow_with_history_size(
    spark, tmp_path, monkeypatch
):
    files_read, recomputed_counts = {}, {}
    original_fetch = BucketTable.fetch
    original_recomputed = LateDataReconciler.recomputed

    def spy_fetch(table, requested_df, batch_id):
        df = original_fetch(table, requested_df, batch_id)
        paths = {
            Path(uri.removeprefix("file://"))
            for uri in df.inputFiles()
            if table.folder in uri
        }
        files_read.setdefault((table.folder, batch_id), set()).update(paths)
        return df

    def spy_recomputed(reconciler, new_df, batch_id):
        df = original_recomputed(reconciler, new_df, batch_id)
        recomputed_counts[reconciler._table.folder, batch_id] = df.count()
        return df

    monkeypatch.setattr(BucketTable, "fetch", spy_fetch)
    monkeypatch.setattr(LateDataReconciler, "recomputed", spy_recomputed)

    def measure_io_bytes(num_rows: int) -> tuple[int, int]:
        root = tmp_path / str(num_rows)
        table_dir = tmp_path / str(num_rows) / "table"
        currents = np.random.default_rng(1).uniform(3, 9, num_rows)
        feed = _make_feed(
            _make_session(spark, 1_000), currents, [i // 100 for i in range(num_rows)]
        )
        _ingest_batch(feed.where("seq != 1250"), root, 0)
        initial_sizes = _data_files(table_dir)
        _assert_matches_batch_result(
            _ingest_batch(feed.where("seq IN (3, 1250)"), root, 1), feed
        )
        bytes_written = sum(
            size
            for file, size in _data_files(table_dir).items()
            if file not in initial_sizes
        )
        _ingest_batch(feed.where("seq = 700"), root, 2)
        assert 0 < recomputed_counts[str(table_dir), 1] < 500
        assert recomputed_counts[str(table_dir), 2] == 0
        return (
            sum(initial_sizes[file] for file in files_read[str(table_dir), 1]),
            bytes_written,
        )

    # Run sequentially: concurrent Parquet writers in one JVM can pick up each other's encodings, changing file sizes.
    short_io = measure_io_bytes(4_500)
    long_io = measure_io_bytes(45_000)
    assert all(
        0 < long_bytes <= 1.05 * short_bytes
        for short_bytes, long_bytes in zip(short_io, long_io)
    )


def test_reconciliation_recomputes_all_affected_rows(spark, tmp_path):
    def run_case(
        name: str,
        overrides: dict,
        cycle_rows: int,
        group_rows: int = 50_000,
        late_seqs=(0, 1_000, 1_390, 2_999),
    ) -> None:
        currents = np.random.default_rng(2).uniform(3, 9, 3_000)
        for index, value in overrides.items():
            currents[index] = value
        session = _make_session(spark, 400, group_rows, page_buckets=3)
        feed = _make_feed(
            session, currents, [i // cycle_rows for i in range(len(currents))]
        )
        is_late = F.col("seq").isin(*late_seqs)
        _ingest_batch(feed.where(~is_late), tmp_path / name, 0)
        _assert_matches_batch_result(
            _ingest_batch(feed.where(is_late), tmp_path / name, 1), feed
        )

    run_concurrently(
        spark,
        partial(run_case, "a huge current fades slowly", {1_000: 1e40}, 100),
        partial(run_case, "a long cycle, cut into blocks", {}, 2_500, 500),
        partial(
            run_case,
            "a backlog that outweighs its surroundings",
            {},
            70,
            500,
            range(900, 2_000),
        ),
        partial(
            run_case,
            "buckets without any current",
            {range(200, 1_000): np.nan, range(1_395, 2_200): np.nan},
            100,
        ),
    )
