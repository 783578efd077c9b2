"""Three deterministic distance-based anomaly models, which also serve as examples for custom models."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import EPSILON
from cyclewatch.models.base import AnomalyModel
from cyclewatch.models.scaling import FeatureScaler
from cyclewatch.ordering import GroupSizes
from cyclewatch.schema import CURRENT, SERIES, require_columns
from cyclewatch.workspace import store


class CentroidDistance(AnomalyModel):
    """Scores a segment by its negated Euclidean distance from the motor's centroid, in standardised units.

    Scores are rounded to eight decimal places so that equidistant segments get the same severity.
    """

    def _learn(self, df: DataFrame) -> None:
        self.scaler = FeatureScaler.fit(df, self.settings.model.features)

    def _score(self, df: DataFrame) -> DataFrame:
        squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
        scored_df = self.scaler.with_vector(df, "scaled").withColumn(
            "score", F.round(-F.sqrt(squared_norm), 8)
        )
        return scored_df.drop("scaled")


class CurrentDeviation(AnomalyModel):
    """Scores a single reading by the negated absolute z-score of its current, computed per motor."""

    def _learn(self, df: DataFrame) -> None:
        self.scaler = FeatureScaler.fit(df, [CURRENT]).stored()

    def _score(self, df: DataFrame) -> DataFrame:
        scaled_df = self.scaler.with_vector(df, "scaled")
        return scaled_df.withColumn("score", 0.0 - F.abs(F.col("scaled")[0])).drop(
            "scaled"
        )


class ResidualDeviation(AnomalyModel):
    """Scores a reading by the negated absolute z-score of its `resid`, computed per motor.

    Runs downstream of the spike and drift detectors and trains on readings outside the inrush mask.
    `predict` adds the training row count as `n_history`, the `model_score`, the critical threshold as
    `score_limit`, and an `anomalous` flag for scores below that threshold.
    """

    def fit(self, df: DataFrame, size_bound: GroupSizes | None = None) -> Self:
        require_columns(
            df.columns, [SERIES, "resid", "inrush_mask"], type(self).__name__
        )
        return super().fit(
            store(df.where(~F.col("inrush_mask")).select(SERIES, "resid"), "residuals"),
            size_bound,
        )

    def _learn(self, df: DataFrame) -> None:
        self.usual = FeatureScaler.fit(df, ["resid"]).stored().statistics

    def _score(self, df: DataFrame) -> DataFrame:
        distance = F.abs(F.col("resid") - F.col("centers")[0]) / (
            F.col("scales")[0] + EPSILON
        )
        return df.join(self.usual, SERIES, "left").select(
            *df.columns, (0.0 - distance).alias("score")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        predictions_df = super().predict(df)
        return predictions_df.select(
            *df.columns,
            F.zeroifnull("n_training").alias("n_history"),
            F.col("score").alias("model_score"),
            F.col("crit_thr").alias("score_limit"),
            (F.col("score") < F.col("crit_thr") - EPSILON).alias("anomalous"),
        )
