"""Tests that built-in analyses match their reference SQL, with smoke tests for those that have none."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from cyclewatch.ordering import MAX_GROUP_ROWS
from cyclewatch.queries import (
    cycles,
    detection,
    events,
    exports,
    live,
    models,
    quality,
    sql,
    verdicts,
)
from cyclewatch.workspace import temporary_workspace
from tests.support import assert_same_rows, stated_in_sql

ANALYSES = {
    name: function
    for module in (exports, quality, cycles, detection, models, verdicts, events, live)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
ANALYSES_WITH_SQL = [name for name in ANALYSES if name in sql.names()]

# Maximum rows of a single group that one task may process, keyed by dataset fixture.
GROUP_LIMITS = {"sample_tables": None, "odd_tables": 200, "empty_tables": None}

Results = dict[tuple[str, str], Future]


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[Results]:
    """Yield futures for the analyses the selected tests need, run concurrently as query planning dominates runtime."""

    def run_analysis(name: str, folder: str, max_group_rows: int | None) -> pa.Table:
        session = spark.newSession()
        if max_group_rows:
            session.conf.set(MAX_GROUP_ROWS, max_group_rows)
        with temporary_workspace(session):
            return ANALYSES[name](session, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, tables): pool.submit(
            run_analysis, name, request.getfixturevalue(tables), GROUP_LIMITS[tables]
        )
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_matches_reference_sql(request, results, tables, name):
    expected = stated_in_sql(name, request.getfixturevalue(tables))
    assert len(expected) > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "csv_to_reports",
        "fleet_detection_run",
        "cycle_shape_clusters",
        "fault_classifier",
        "alert_budget",
        "event_counts",
        "detector_evaluation",
        "stream_model_scoring",
        "stream_cycle_stats",
    ],
)
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_handles_empty_tables(results, empty_tables, tables, name):
    result = results[name, tables].result()
    if name in ANALYSES_WITH_SQL:
        assert_same_rows(result, stated_in_sql(name, empty_tables))
    else:
        assert len(result) == 0


def _assert_within_rank_error(
    estimate: float, values: list[float], percent: int
) -> None:
    sorted_values = sorted(values)
    tolerance = 1 + len(values) // 1000
    rank = round(percent / 100 * (len(sorted_values) - 1))
    assert (
        sorted_values[max(0, rank - tolerance)] - 1e-9
        <= estimate
        <= sorted_values[min(len(sorted_values) - 1, rank + tolerance)] + 1e-9
    )


@pytest.mark.parametrize("name", ["gap_quantiles_approx"])
@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_approx_gap_quantiles_are_within_rank_error(request, results, tables, name):
    gaps = (
        stated_in_sql("raw_gaps", request.getfixturevalue(tables))
        .select(["series_id", "gap"])
        .to_pandas()
        .dropna()
    )
    groups = {None: list(gaps["gap"]), **gaps.groupby("series_id")["gap"].agg(list)}
    rows = results[name, tables].result().to_pylist()
    assert {(row["series_id"], row["p"]) for row in rows} == {
        (key, p) for key in groups for p in (50, 75, 90, 95, 99)
    }
    for row in rows:
        assert row["n_gaps"] == len(groups[row["series_id"]])
        _assert_within_rank_error(row["gap_sec"], groups[row["series_id"]], row["p"])


@pytest.mark.parametrize("name", ["detector_quantiles_approx"])
@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_approx_detector_quantiles_are_within_rank_error(
    request, results, tables, name
):
    flagged = stated_in_sql("flagged_readings", request.getfixturevalue(tables))
    values = (
        flagged.select(["series_id", "z", "pct_over_baseline", "cusum_pos"])
        .to_pandas()
        .melt("series_id")
        .dropna()
    )
    groups = values.groupby(["series_id", "variable"])["value"].agg(list)
    rows = results[name, tables].result().to_pylist()
    assert len(rows) == 3 * len(groups)
    for row in rows:
        assert row["n_values"] == len(groups[row["series_id"], row["measure"]])
        _assert_within_rank_error(
            row["estimate"], groups[row["series_id"], row["measure"]], row["p"]
        )
