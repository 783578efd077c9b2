"""Tests that results are unchanged when shuffle output is lost during a job."""

from __future__ import annotations

from cyclewatch.ordering import MAX_GROUP_ROWS
from cyclewatch.queries.detection import single_signal_detection
from tests.faults import losing_shuffle_output
from tests.support import assert_same_rows, stated_in_sql


def test_recomputed_blocks_stay_consistent_with_carry_values(spark, odd_tables):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, 200)
    with losing_shuffle_output(session):
        result = single_signal_detection(session, odd_tables).toArrow()
    assert_same_rows(result, stated_in_sql("single_signal_detection", odd_tables))
