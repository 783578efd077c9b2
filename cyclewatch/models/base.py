"""Base class for anomaly models, with shared severity classification."""

from __future__ import annotations

import pkgutil
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.functions.severity import score_to_severity
from cyclewatch.ordering import GroupSizes, with_quantiles
from cyclewatch.persistence import class_name, load_values, save_values
from cyclewatch.schema import SERIES
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.workspace import store


class NotFittedError(ValueError):
    """Raised when a model is used before it has been fitted."""


class AnomalyModel(ABC):
    """A model that learns a baseline for each motor and scores rows; lower scores are more anomalous.

    Subclasses implement `_learn` and `_score`. Severity thresholds are percentiles of the training scores,
    so severities are comparable across models. The training DataFrame is read several times: materialise it
    first if it is expensive to compute. A model can be saved if `persistence` can serialise its attributes.
    """

    group = SERIES

    # Columns added by `_training_scores` that are constant per group and should be kept in `thresholds`.
    _calibration_columns: tuple[str, ...] = ()

    # Attributes used only for fitting, which are excluded from the serialised model state.
    _transient: tuple[str, ...] = (
        "_training",
        "_bound",
        "_graded_training",
        "_thresholds",
    )

    def __init__(self, settings: Settings = DEFAULTS) -> None:
        self.settings = settings
        self.is_fitted = False
        self._start_over(None, None)

    def _start_over(
        self, training_df: DataFrame | None, size_bound: GroupSizes | None
    ) -> None:
        self._training, self._bound = training_df, size_bound
        self._graded_training: DataFrame | None = None
        self._thresholds: DataFrame | None = None

    @abstractmethod
    def _learn(self, df: DataFrame) -> None:
        """Fit the model to `df`, keeping the fitted state as DataFrames."""

    @abstractmethod
    def _score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column to `df`, which is null for motors not seen during training."""

    def _training_scores(self) -> DataFrame:
        return self._score(self._training)

    def fit(self, df: DataFrame, size_bound: GroupSizes | None = None) -> Self:
        """Fit the model to `df`. `size_bound` is a known upper bound on the row count per motor."""
        self._start_over(df, size_bound)
        self._learn(df)
        self.is_fitted = True
        return self

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column."""
        self._require_fitted()
        return self._score(df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `score`, the training thresholds `warn_thr` and `crit_thr`, and `severity`."""
        return _with_severity(
            self.score(df).join(
                self.thresholds.drop(*self._calibration_columns), self.group, "left"
            )
        )

    def fit_predict(
        self, df: DataFrame, size_bound: GroupSizes | None = None
    ) -> DataFrame:
        """Return the same result as `fit(df).predict(df)`, but score `df` only once."""
        return self.fit(df, size_bound).predict_training()

    def predict_training(self) -> DataFrame:
        """Return predictions for the training data passed to `fit` on this instance."""
        self._require_fitted()
        return self._grade_training().drop(*self._calibration_columns)

    def save(self, folder: str) -> None:
        """Save the state needed for scoring, without the training data. `folder` must not already contain a model."""
        self._require_fitted()
        self.write(
            (
                self._thresholds if self._training is None else self._training
            ).sparkSession,
            folder,
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Like `save`, but also supports unfitted models. The model reads from the saved tables afterwards."""
        state = {
            name: value
            for name, value in vars(self).items()
            if name not in self._transient
        }
        vars(self).update(
            save_values(
                spark, {"class": class_name(type(self)), "learned": state}, folder
            )["learned"]
        )
        if self.is_fitted:
            self.thresholds.write.parquet(f"{folder}/thresholds")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model of this class or a subclass, ready for scoring."""
        saved = load_values(spark, folder)
        model_class = pkgutil.resolve_name(saved["class"])
        if not issubclass(model_class, cls):
            raise ValueError(
                f"{folder} holds a {model_class.__name__}, not a {cls.__name__}."
            )
        model = model_class.__new__(model_class)
        vars(model).update(dict.fromkeys(model_class._transient) | saved["learned"])
        if model.is_fitted:
            model._thresholds = spark.read.parquet(f"{folder}/thresholds")
        return model

    @property
    def thresholds(self) -> DataFrame:
        """The `warn_thr` and `crit_thr` thresholds and the training row count `n_training` for each motor."""
        self._require_fitted()
        if self._thresholds is None:
            grouped = self._grade_training().groupBy(
                self.group, "warn_thr", "crit_thr", *self._calibration_columns
            )
            self._thresholds = grouped.agg(F.count("*").alias("n_training"))
        return self._thresholds

    def _grade_training(self) -> DataFrame:
        if self._graded_training is None:
            quantiles = {
                "warn_thr": self.settings.model.warn_quantile,
                "crit_thr": self.settings.model.crit_quantile,
            }
            scored_df = with_quantiles(
                self._training_scores(), [self.group], "score", quantiles, self._bound
            )
            self._graded_training = store(_with_severity(scored_df), "graded-segments")
        return self._graded_training

    def _require_fitted(self) -> None:
        if not self.is_fitted:
            raise NotFittedError(
                f"{type(self).__name__} must be fitted before it can be used."
            )


def _with_severity(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "severity",
        score_to_severity(F.col("score"), F.col("warn_thr"), F.col("crit_thr")),
    )
