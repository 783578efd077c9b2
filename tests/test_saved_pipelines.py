"""Tests for saving pipelines and custom models and loading them in another process."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewatch import AnomalyModel, IsolationForest, load_pipeline, temporary_workspace
from tests.support import make_series

SCORING_SCRIPT = """
import sys
from cyclewatch import load_pipeline
from cyclewatch.session import local_session

spark, folder = local_session(2, "1g"), sys.argv[1]
load_pipeline(spark, folder).transform(spark.read.parquet(f"{folder}/new")).write.parquet(f"{folder}/scored")
"""


class OverUsualPower(AnomalyModel):
    """Custom model with a constructor argument and fitted state held in a DataFrame and a NumPy array."""

    def __init__(self, margins: dict[str, float]) -> None:
        super().__init__()
        self.margins = margins

    def _learn(self, df):
        self.usual = df.groupBy("series_id").agg(F.avg("power").alias("usual"))
        self.extremes = np.array(df.agg(F.min("resid"), F.max("resid")).first())

    def _score(self, df):
        score = (F.col("usual") + self.margins["watts"] - F.col("power")) / float(
            np.ptp(self.extremes)
        )
        return (
            df.join(self.usual, "series_id", "left")
            .withColumn("score", score)
            .drop("usual")
        )


def _make_readings(spark, seed: int, *series_ids: str):
    currents = np.random.default_rng(seed).uniform(1, 9 + seed, 60)
    series_df = make_series(spark, currents).withColumn("voltage", F.lit(400.0))
    return series_df.withColumn("series_id", F.explode(F.lit(list(series_ids))))


def test_unserializable_argument_and_model_class_mismatch_raise(spark, tmp_path):
    with pytest.raises(TypeError, match="watts is a function"):
        OverUsualPower({"watts": lambda: 1}).write(spark, str(tmp_path))
    OverUsualPower({}).write(spark, str(tmp_path))
    with pytest.raises(ValueError, match="holds a OverUsualPower"):
        IsolationForest.load(spark, str(tmp_path))
