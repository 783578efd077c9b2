"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cyclewatch.queries import sql
from cyclewatch.schema import TABLE_SCHEMAS
from cyclewatch.sources.tables import table_path

TOLERANCE = 1e-7
START = datetime(2024, 1, 1)


def make_series(
    spark: SparkSession,
    currents: Sequence[float | None],
    cycles: Sequence[int | None] | None = None,
    seconds: Sequence[float | None] | None = None,
    name: str = "motor",
) -> DataFrame:
    """Build a DataFrame of one motor's readings. Defaults to a single cycle sampled every 0.5 seconds."""
    count = len(currents)
    timestamps = [
        None if offset is None else START + timedelta(seconds=offset)
        for offset in seconds or [i / 2 for i in range(count)]
    ]
    columns = {
        "seq": pa.array(range(count), pa.int64()),
        "series_id": pa.array([name] * count, pa.string()),
        "datetime": pa.array(timestamps, pa.timestamp("us")),
        "cycle_counter": pa.array(cycles or [1] * count, pa.int64()),
        "current": pa.array(currents, pa.float64()),
    }
    schema = "seq bigint, series_id string, datetime timestamp_ntz, cycle_counter bigint, current double"
    return spark.createDataFrame(pa.table(columns), schema)


def collect_columns(df: DataFrame, *sort_cols: str) -> dict[str, list]:
    """Collect each column as a list, with rows sorted by `sort_cols` (default: `seq`)."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["seq"]])
        .to_pydict()
    )


def remove_last_commit(folder: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = folder / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(table_path(folder, table)).create_view(table)
        return connection.sql(statement).to_arrow_table()


@functools.cache
def stated_in_sql(name: str, folder: str) -> pa.Table:
    """Return the result of the named analysis's reference SQL on the tables in `folder`."""
    return run_sql(sql.build_statement(name), folder)


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles may differ within `TOLERANCE`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {expected_row}"
