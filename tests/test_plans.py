"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from cyclewatch import Ordered, prepare_readings
from cyclewatch.ordering import MAX_GROUP_ROWS
from cyclewatch.ordering.ordered import BLOCK
from cyclewatch.queries import detection, events
from cyclewatch.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_unsplit_series_use_one_shuffle_and_no_python_udfs(spark, odd_tables, plan_of):
    plan = plan_of(events.reading_events(spark, odd_tables))
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, odd_tables, plan_of):
    plan = plan_of(detection.detect_drift(spark, odd_tables))
    assert (
        "ReadSchema: struct<seq:bigint,series_id:string,datetime:timestamp_ntz,current:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(current)" in plan


def test_only_long_series_are_split_into_blocks(spark, odd_tables):
    session, motors_by_is_cut = spark.newSession(), {}
    session.conf.set(MAX_GROUP_ROWS, 1_000)
    readings_df = read_table(session, odd_tables, "readings").where(
        "series_id != 'hot' OR cycle_counter = 13"
    )

    def prepare_readings_spy(subset: Ordered) -> Ordered:
        motors_by_is_cut[subset.is_cut] = {
            name for (name,) in subset.rows.select("series_id").distinct().collect()
        }
        return prepare_readings(subset)

    assert_same_rows(
        Ordered.of(readings_df).by_length(prepare_readings_spy).frame,
        prepare_readings(readings_df),
    )
    assert motors_by_is_cut[True] == {"hot"} and "wraps" in motors_by_is_cut[False]


def test_long_signal_windows_are_partitioned_by_block(spark, odd_tables, plan_of):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, 200)
    plan = plan_of(detection.single_signal_detection(session, odd_tables))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows
    assert all(BLOCK in window for window in windows)
    assert not re.search("SinglePartition|NestedLoop|Cartesian", plan)
