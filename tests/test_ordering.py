"""Tests comparing block-wise windows, recurrences and percentiles with row-by-row reference implementations."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewatch import ordering
from cyclewatch.ordering import MAX_GROUP_ROWS, Ordered
from cyclewatch.ordering.recurrences import Count, DecayedSum, floored_sum, running_sums
from tests.support import collect_columns

SCHEMA = "series_id string, seq bigint, part int, x double, maybe bigint"


def _generate_rows() -> list[tuple]:
    rng, rows = random.Random(3), []
    for name, length in (("a", 400), ("b", 37), ("c", 1)):
        seq = -(2**62)
        for _ in range(length):
            seq += rng.choice([1, 1, 1, 2**53])
            rows.append(
                (
                    name,
                    seq,
                    rng.randint(0, 2),
                    round(rng.gauss(0, 5), 1),
                    rng.choice([None, 1, 2]),
                )
            )
    return rows


ROWS = _generate_rows()


@pytest.fixture
def ordered(any_layout) -> Ordered:
    return Ordered.of(
        any_layout.createDataFrame(random.Random(0).sample(ROWS, len(ROWS)), SCHEMA)
    )


def _get_expanding_windows(same_part: bool = False) -> list[list[tuple]]:
    """Return each row's expanding window: the rows in its group up to and including that row."""
    return [
        [
            other
            for other in ROWS[: i + 1]
            if other[0] == row[0] and (not same_part or other[2] == row[2])
        ]
        for i, row in enumerate(ROWS)
    ]


def _collect_sorted_columns(ordered: Ordered) -> dict[str, list]:
    return collect_columns(ordered.frame, "series_id", "seq")


@pytest.mark.parametrize("within", [[], ["part"]])
def test_scans_match_reference_implementation(ordered, within):
    x, nullable_col = F.col("x"), F.col("maybe")
    scans = {
        "position": ordering.position(),
        "previous": ordering.previous(nullable_col),
        "previous_high": ordering.previous_where(x > 8, nullable_col),
        "first": ordering.first_value(nullable_col),
        "sum": ordering.running_sum(x),
        "max": ordering.running_max(F.when(x > 8, x)),
        "size": ordering.group_total(F.lit(1)),
    }
    result = _collect_sorted_columns(ordered.scan(scans, within))
    windows = _get_expanding_windows(bool(within))
    assert result["position"] == [len(rows) - 1 for rows in windows]
    assert result["previous"] == [
        rows[-2][4] if len(rows) > 1 else None for rows in windows
    ]
    assert result["previous_high"] == [
        next((r[4] for r in rows[-2::-1] if r[3] > 8), None) for rows in windows
    ]
    assert result["first"] == [rows[0][4] for rows in windows]
    assert result["sum"] == pytest.approx(
        [sum(row[3] for row in rows) for rows in windows], abs=1e-9
    )
    assert result["max"] == [
        max((row[3] for row in rows if row[3] > 8), default=None) for rows in windows
    ]
    assert result["size"] == [
        sum(other[0] == rows[0] for other in windows) for rows in windows
    ]


@pytest.mark.parametrize(
    "widths", [{"a": 3, "b": 3, "c": 3}, {"a": 70, "b": 1, "c": 5}]
)
def test_sliding_windows_span_multiple_blocks(ordered, widths):
    series_width = F.create_map(*map(F.lit, itertools.chain(*widths.items())))[
        F.col("series_id")
    ]
    width = series_width if len(set(widths.values())) > 1 else widths["a"]
    summed = ordered.sliding(
        width - 1,
        lambda df, trailing_window: df.withColumn(
            "sum", F.sum("x").over(trailing_window(width))
        ),
    )
    expected = [
        sum(row[3] for row in rows[-widths[rows[0][0]] :])
        for rows in _get_expanding_windows()
    ]
    assert _collect_sorted_columns(summed)["sum"] == pytest.approx(expected, abs=1e-9)


def _compute_decayed_sums(decay: float) -> list[float]:
    return [
        sum(row[3] * decay**lag for lag, row in enumerate(reversed(rows)))
        for rows in _get_expanding_windows()
    ]


@pytest.mark.parametrize("decay", [1e-16, 0.01, 0.9, 1.0])
def test_decayed_sum(ordered, decay):
    summed = running_sums(ordered, {"s": DecayedSum(F.col("x"), F.lit(decay))})
    assert _collect_sorted_columns(summed)["s"] == pytest.approx(
        _compute_decayed_sums(decay), abs=1e-9
    )


def test_sums_with_different_decays_share_one_carry_table(ordered):
    decays = {"fast": 1e-16, "medium": 0.01, "slow": 0.9}
    numbered = ordered.numbered()
    sums = {
        name: DecayedSum(F.col("x"), F.lit(decay)) for name, decay in decays.items()
    }
    summed = running_sums(numbered, {"parts": Count(F.col("part")), **sums})
    result = _collect_sorted_columns(summed)
    assert result["parts"] == [
        sum(row[2] for row in rows) for rows in _get_expanding_windows()
    ]
    assert all(
        result[name] == pytest.approx(_compute_decayed_sums(decay), abs=1e-9)
        for name, decay in decays.items()
    )
    added_files = set(summed.rows.inputFiles()) - set(numbered.rows.inputFiles())
    assert len({path.rpartition("/")[0] for path in added_files}) == ordered.is_cut


def test_decayed_sum_does_not_overflow_on_large_values(any_layout):
    df = any_layout.createDataFrame(
        [("a", seq, 0, 1e300 * (seq == 2), 0) for seq in range(40)], SCHEMA
    )
    result = _collect_sorted_columns(
        running_sums(Ordered.of(df), {"s": DecayedSum(F.col("x"), F.lit(0.5))})
    )["s"]
    assert result == pytest.approx(
        [0, 0, *(1e300 * 0.5**lag for lag in range(38))], rel=1e-12
    )


def test_floored_sum(ordered):
    expected = [
        list(
            itertools.accumulate(
                (row[3] for row in rows), lambda acc, x: max(0, acc + x), initial=0
            )
        )[-1]
        for rows in _get_expanding_windows(same_part=True)
    ]
    assert _collect_sorted_columns(floored_sum(ordered, "s", F.col("x"), ["part"]))[
        "s"
    ] == pytest.approx(expected, abs=1e-9)


def test_attach_does_not_drop_or_duplicate_rows(ordered):
    lookup_df = ordered.rows.sparkSession.createDataFrame(
        [("a", 1, "hit")], ["series_id", "maybe", "label"]
    )
    labels = _collect_sorted_columns(ordered.attach(lookup_df, ["series_id", "maybe"]))[
        "label"
    ]
    assert labels == ["hit" if (row[0], row[4]) == ("a", 1) else None for row in ROWS]


def test_percentiles_are_exact(any_layout):
    df = any_layout.createDataFrame(
        [*ROWS, ("b", 0, 0, None, 0), ("d", 0, 0, None, 0)], SCHEMA
    )
    quantiles = {"low": 0.0, "tenth": 0.1, "median": 0.5, "upper": 0.99, "high": 1.0}
    stats = {
        row["series_id"]: row
        for row in ordering.describe(df, ["series_id"], "x", quantiles).collect()
    }
    for name in "ab":
        values = np.array([row[3] for row in ROWS if row[0] == name])
        order_stats = [
            values.min(),
            *np.quantile(values, list(quantiles.values())),
            values.max(),
        ]
        assert stats[name][1:] == pytest.approx(
            [len(values), values.mean(), values.std(ddof=1), *order_stats]
        )
    assert (stats["c"]["std"], stats["c"]["tenth"]) == (None, ROWS[-1][3])
    assert stats["d"][1:] == (0, *[None] * 9)

    rows_with_median = ordering.with_quantiles(
        df, ["series_id"], "x", {"median": 0.5}
    ).collect()
    assert len(rows_with_median) == len(ROWS) + 2
    assert all(
        row["median"] == pytest.approx(stats[row["series_id"]]["median"])
        for row in rows_with_median
    )


def test_skewed_group_is_split_within_row_limit_and_small_groups_are_not_split(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, 2_000)
    df = session.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 900) AS series_id", "id * id * id AS seq"
    )
    ordered = Ordered.of(df)
    block_sizes = ordered.rows.groupBy(*ordered.partition).count().toPandas()
    assert block_sizes["count"].max() <= 2_000
    assert block_sizes[block_sizes["series_id"] >= 0]["series_id"].is_unique


def test_blocks_respect_row_limit_when_boundaries_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("cyclewatch.ordering.blocks._MAX_CUTS", 3)
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, 1_000)
    ordered = Ordered.of(
        session.range(30_000).selectExpr(
            "string(id DIV 25000) AS series_id", "id AS seq"
        )
    )
    assert (
        ordered.rows.groupBy(*ordered.partition).count().agg(F.max("count")).first()[0]
        <= 1_000
    )
    assert (
        ordered.scan({"at": ordering.position()})
        .rows.where("at != seq % 25000")
        .isEmpty()
    )
