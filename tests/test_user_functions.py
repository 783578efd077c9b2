"""Test user-defined cycle transforms and mergeable aggregates against pandas and plain Python references."""

from __future__ import annotations

import functools
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from cyclewatch import (
    CycleTransform,
    cycle_and_series_stats,
    per_cycle_stats,
    transform_cycles,
)
from cyclewatch.schema import MissingColumnsError
from cyclewatch.sources.tables import read_table
from tests.support import collect_columns, make_series

KEYS = ["series_id", "cycle_counter"]


def _make_small_batch_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    return session


def test_cycle_transform_matches_pandas_groupby(spark, odd_tables):
    def find_new_maxima(cycle_pdf: pd.DataFrame) -> pd.DataFrame:
        annotated_pdf = cycle_pdf.assign(
            place=range(len(cycle_pdf)), length=len(cycle_pdf)
        )
        return annotated_pdf[
            cycle_pdf["current"] > cycle_pdf["current"].cummax().shift()
        ]

    readings_df = read_table(_make_small_batch_session(spark), odd_tables, "readings")
    transform = CycleTransform(
        find_new_maxima,
        ["current", "mc"],
        "current double, mc string, place bigint, length bigint",
    )
    valid_readings = (
        readings_df.where("abs(current) < double('inf') AND cycle_counter IS NOT NULL")
        .orderBy("seq")
        .toArrow()
    )
    expected = (
        valid_readings.drop_columns("datetime")
        .to_pandas()
        .groupby(KEYS)[["current", "mc"]]
        .apply(find_new_maxima)
    )
    assert len(expected) > 2 * expected.index.droplevel(-1).nunique()
    actual = collect_columns(transform_cycles(readings_df, transform), *KEYS, "place")
    assert actual == expected.reset_index(KEYS).to_dict("list")


def test_invalid_transform_raises_descriptive_error(spark):
    readings_df = make_series(spark, [1.0, 2.0, 3.0])
    with pytest.raises(MissingColumnsError, match="voltage"):
        transform_cycles(
            readings_df, CycleTransform(dict, ["current", "voltage"], "power double")
        )
    with pytest.raises(ValueError, match="distributed form: a cycle has 3 readings"):
        transform_cycles(
            readings_df,
            CycleTransform(dict, ["current"], "current double"),
            max_gathered_rows=2,
        )
    with pytest.raises(Exception, match="returned no column power"):
        transform_cycles(
            readings_df, CycleTransform(dict, ["current"], "power double")
        ).collect()
    assert transform_cycles(
        readings_df.limit(0), CycleTransform(dict, ["current"], "current double")
    ).isEmpty()


def test_named_statistics_match_pandas(any_layout):
    cycles = {
        1: np.random.default_rng(1).normal(size=30),
        2: [2.0, 3.0],
        3: [3.3] * 5,
        4: [-4.0],
        5: [1.0, 0.0, 7.0],
    }
    readings_pdf = pd.DataFrame(
        [(cycle, x) for cycle, values in cycles.items() for x in values],
        columns=["cycle", "x"],
    )
    stat_names = ["sem", "skew", "kurt", "prod", "quantile"]
    readings_df = make_series(
        any_layout, readings_pdf["x"], list(readings_pdf["cycle"])
    )
    actual = per_cycle_stats(
        readings_df, {name: ("current", name) for name in stat_names}, quantile=0.9
    )
    expected = readings_pdf.groupby("cycle")["x"].agg(
        ["sem", "skew", pd.Series.kurt, "prod", lambda x: x.quantile(0.9)]
    )
    np.testing.assert_allclose(
        actual.orderBy("cycle_counter").toPandas()[stat_names], expected, atol=1e-12
    )


def test_extreme_values_do_not_overflow_or_underflow(spark):
    cycles = {
        1: [1e300, 1e300, -1e-300, 1e-299],
        2: [1e300, 1e300, 4e300],
        3: [1e-80, 1e-80, 4e-80],
        4: [1e308, 9, 0],
    }
    readings_df = make_series(
        spark,
        list(itertools.chain(*cycles.values())),
        [cycle for cycle in cycles for _ in cycles[cycle]],
    )
    statistics = {
        name: ("current", name) for name in ("prod", "skew", "sem", "quantile")
    }
    actual = collect_columns(per_cycle_stats(readings_df, statistics), "cycle_counter")
    assert actual["prod"] == [
        pytest.approx(-10),
        None,
        pytest.approx(4e-240, abs=0, rel=1e-9),
        0,
    ]
    assert actual["skew"][1:3] == pytest.approx([math.sqrt(3)] * 2)
    assert actual["sem"][1:3] == pytest.approx([1e300, 1e-80], abs=0, rel=1e-9)
    assert actual["quantile"][3] == 9
    with pytest.raises(ValueError, match="Unknown statistics: product"):
        per_cycle_stats(readings_df, {"x": ("current", "product")})
