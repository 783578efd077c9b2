"""Spark ML pipelines of detectors and anomaly models, fitted once on historical data and saved for inference.

Built-in detectors and models also accept `Ordered` readings, in which case they share a single shuffle.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from cyclewatch.models.base import AnomalyModel, NotFittedError
from cyclewatch.ordering import Ordered
from cyclewatch.plans.saving import SavedStage
from cyclewatch.sources import files

_PIPELINE = "pipeline"


def _as_frame(readings: DataFrame | Ordered) -> DataFrame:
    return readings.frame if isinstance(readings, Ordered) else readings


class _ModelPersistenceMixin(SavedStage):
    def __init__(self, model: AnomalyModel) -> None:
        super().__init__()
        self.model = model

    def _save_content(self, spark: SparkSession, folder: str) -> None:
        self.model.write(spark, folder)

    def _load_content(self, spark: SparkSession, folder: str) -> None:
        self.model = AnomalyModel.load(spark, folder)


class FittedModel(_ModelPersistenceMixin, Model):
    """Pipeline stage that adds the `predict` output of a fitted `AnomalyModel`. New rows never update the model."""

    def _transform(self, dataset: DataFrame | Ordered) -> DataFrame:
        return self.model.predict(_as_frame(dataset))


class ModelEstimator(_ModelPersistenceMixin, Estimator):
    """Estimator that wraps an `AnomalyModel`. Each fit uses a copy of the model, so the stage is reusable."""

    def _fit(self, dataset: DataFrame | Ordered) -> FittedModel:
        return FittedModel(copy.copy(self.model).fit(_as_frame(dataset)))


def make_pipeline(stages: Sequence[Transformer | Estimator | AnomalyModel]) -> Pipeline:
    """Build a pipeline from detectors, models and other Spark ML stages. Fitted models are not refitted."""

    def as_stage(
        step: Transformer | Estimator | AnomalyModel,
    ) -> Transformer | Estimator:
        if not isinstance(step, AnomalyModel):
            return step
        return FittedModel(step) if step.is_fitted else ModelEstimator(step)

    return Pipeline(stages=[as_stage(step) for step in stages])


def fit_pipeline(
    history: DataFrame | Ordered,
    stages: Sequence[Transformer | Estimator | AnomalyModel],
    folder: str,
) -> PipelineModel:
    """Fit `stages` on `history` and save them, with their settings and fitted state, to `<folder>/pipeline`.

    Any existing pipeline at that path is archived.
    """
    pipeline_model = make_pipeline(stages).fit(history)
    spark = _as_frame(history).sparkSession
    pipeline_model.write().session(spark).save(
        files.archive_existing(spark, folder, _PIPELINE)
    )
    return pipeline_model


def load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Load a pipeline saved by `fit_pipeline`. Neither the training data nor the original session is required."""
    pipeline_model = (
        PipelineModel.read().session(spark).load(f"{folder.rstrip('/')}/{_PIPELINE}")
    )
    if unfitted := [
        type(stage).__name__
        for stage in pipeline_model.stages
        if isinstance(stage, Estimator)
    ]:
        raise NotFittedError(
            f"The pipeline in {folder} has stages that were never fitted: {', '.join(unfitted)}"
        )
    return pipeline_model
