"""Tests for reading and writing CSV files on disk. All data, including the corrupted lines, is synthetic."""

from __future__ import annotations

import csv
import gzip
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cyclewatch import preprocess_exports, run_detection_on_exports, transform_exports
from cyclewatch.queries.notes import count_note_lines
from cyclewatch.sources.csv_tables import read_csv, write_csv
from tests.support import assert_same_rows, collect_columns

HEADER = "datetime,mc,cycle_counter,date,current"


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " outer ",
        'a, "b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "#first",
        "点検",
    ]
    df = spark.createDataFrame(
        [(text, i) for i, text in enumerate(texts)], "text string, at int"
    ).withColumns(
        {
            "time": F.expr(
                "timestamp_ntz '0001-01-01 00:00:00.000001' + make_dt_interval(at * 400000)"
            ),
            "real": F.col("at") / 7e300,
            "big": F.lit(2**63 - 1) - F.col("at"),
        }
    )
    assert_same_rows(
        read_csv(spark, write_csv(df, str(tmp_path), "table"), df.schema), df
    )


def test_overwrite_archives_previous_table_files(spark, tmp_path):
    write_csv(spark.range(3), str(tmp_path), "table")
    (tmp_path / "table" / "_remarks.txt").write_text("checked")
    path = write_csv(spark.range(5, 7), f"{tmp_path}/", "table")
    assert_same_rows(read_csv(spark, path, "id bigint"), spark.range(5, 7))
    (archive_dir,) = (tmp_path / "_replaced").iterdir()
    assert_same_rows(read_csv(spark, str(archive_dir), "id bigint"), spark.range(3))
    assert (archive_dir / "_remarks.txt").read_text() == "checked"


def test_quoted_fields_span_lines_and_splits(any_layout, tmp_path):
    rng = random.Random(1)
    fragments = ["\n", "\n\n", '"', '""', ",", '",', " ", "点", "\r\n", "text"]
    notes = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(300)]
    with (tmp_path / "a.csv").open("w", encoding="utf-8", newline="") as file:
        rows = [
            ["note", "datetime", "cycle_counter", "current", "mc"],
            *([note, "", 1, 2, note] for note in notes),
        ]
        csv.writer(file).writerows(rows[:100])
        file.write('5" pipe,,1,2,\r\n')
        csv.writer(file).writerows(rows[100:])
    notes.insert(99, '5" pipe')
    any_layout.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    try:
        result_df = count_note_lines(
            any_layout, str(tmp_path / "a.csv"), str(tmp_path / "out")
        )
    finally:
        any_layout.conf.unset("spark.sql.files.maxPartitionBytes")
    records = collect_columns(result_df, "record_no")
    assert records["note"] == [note or None for note in notes]
    assert records["note_lines"] == [note.count("\n") + bool(note) for note in notes]
