"""A few long motors do not make the many short ones pay for being cut."""

from __future__ import annotations

import pytest

from cyclewatch.operators.prepare import prepare_readings
from cyclewatch.ordering import MAX_GROUP_ROWS, Ordered
from cyclewatch.queries import detection
from cyclewatch.sources.tables import read_table
from tests import made_up_plant
from tests.support import assert_same_rows, stated_in_sql

LIMIT = 1_000

ANALYSES = [
    detection.detection_by_segment,
    detection.cumulative_cusum,
    detection.drift_tuning,
    detection.spike_threshold_sweep,
]


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, LIMIT)
    return session


@pytest.fixture
def fleet(tmp_path):
    """The made-up plant with copies of its short motors, so that the long one has under half of the readings."""
    readings = made_up_plant.generate_tables()["readings"]
    copies = [
        (seq + 10**7, f"{motor}-copy", *rest)
        for seq, motor, *rest in readings
        if motor != "hot"
    ]
    made_up_plant.write_tables(tmp_path)
    made_up_plant.write_rows(
        "readings", [*readings, *copies], tmp_path / "readings.parquet"
    )
    return str(tmp_path)


def test_long_motors_get_tasks_by_their_own_rows(session, fleet):
    signal = Ordered.of(read_table(session, fleet, "readings"))
    totals = {}

    def noting_totals(part: Ordered) -> Ordered:
        totals[part.is_cut] = part.sizes.total
        return prepare_readings(part)

    assert signal.by_length(noting_totals).sizes == signal.sizes
    assert (
        totals[True]
        == signal.rows.where("series_id = 'hot'").count()
        < signal.sizes.total
    )


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda analysis: analysis.__name__)
def test_only_long_motors_are_stored_in_blocks(session, fleet, monkeypatch, analysis):
    stored, in_blocks = Ordered.stored, set()

    def noting_motors(ordered: Ordered, label: str) -> Ordered:
        result = stored(ordered, label)
        if label == "blocks" and "current" in result.columns:
            in_blocks.update(
                name for (name,) in result.rows.select("series_id").distinct().collect()
            )
        return result

    monkeypatch.setattr(Ordered, "stored", noting_motors)
    result = analysis(session, fleet).toArrow()
    assert in_blocks == {"hot"}
    expected = stated_in_sql(analysis.__name__, fleet)
    assert_same_rows(result.select(expected.column_names), expected)


def test_a_composed_run_moves_only_the_columns_that_its_stages_read(
    session, fleet, monkeypatch
):
    stored, in_blocks = Ordered.stored, set()

    def noting_columns(ordered: Ordered, label: str) -> Ordered:
        in_blocks.update(ordered.frame.columns)
        return stored(ordered, label)

    monkeypatch.setattr(Ordered, "stored", noting_columns)
    result = detection.composed_detection_run(session, fleet).toArrow()
    assert in_blocks == {"seq", "series_id", "datetime", "cycle_counter", "current"}
    assert_same_rows(result, stated_in_sql("composed_detection_run", fleet))
