"""Tests for settings and intermediate table storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cyclewatch import DEFAULTS, temporary_workspace
from cyclewatch.workspace import run_concurrently, new_folder, store


def test_seconds_round_up_to_sample_counts():
    assert [DEFAULTS.samples(seconds) for seconds in (1, 1.1, 10)] == [2, 3, 20]


def test_nested_overrides_preserve_other_settings():
    settings = DEFAULTS.updated(
        {"risk": {"weights": {"spike": 0.9}}, "medium_gap_range_sec": [10, 20]}
    )
    assert (settings.risk.weights.spike, settings.risk.weights.drift) == (0.9, 0.3)
    assert settings.medium_gap_range_sec == (10, 20)


@pytest.mark.parametrize(
    "changes",
    [
        {"sampling_sec": 0},
        {"spike": {"z_threshold": 20.5}},
        {"spike": {"z_limit": 3}},
        {"drift": {"ewma_alpha": 1}},
        {"risk": {"weights": {"spike": 1.5}}},
    ],
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(ValueError):
        DEFAULTS.updated(changes)


def test_table_paths_are_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert new_folder(spark, "table").startswith(
        f"{checkpoint_dir.rstrip('/')}/cyclewatch-"
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(cluster_session, "table")


def test_temporary_workspace_deletes_only_its_own_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outside_df = store(spark.range(3), "outside")
    with temporary_workspace(spark):
        (inside_df,) = run_concurrently(spark, lambda: store(spark.range(3), "inside"))
        assert exists_on_disk(inside_df)
    assert exists_on_disk(outside_df)
    assert not exists_on_disk(inside_df)
