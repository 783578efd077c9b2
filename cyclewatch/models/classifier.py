"""A supervised cycle fault classifier, trained on technicians' findings, that complements the detectors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import timestamp_ntz_literal
from cyclewatch.operators.evaluation import latest_findings
from cyclewatch.schema import CYCLE, SERIES
from cyclewatch.settings import DEFAULTS
from cyclewatch.workspace import store


def predict_faults(
    segments: DataFrame,
    inspections: DataFrame,
    train_before: datetime,
    features: Sequence[str] = DEFAULTS.model.features,
    classifier: Estimator | None = None,
) -> DataFrame:
    """Predict a `fault_probability` for each cycle from the mean of its segments' standardised features.

    Findings recorded before `train_before` form the `train` split. Later findings are held out as the
    `test` split to avoid leakage in evaluation; cycles without a finding are `unlabelled`.
    `classifier` is any probabilistic MLlib classifier and defaults to logistic regression.
    If either class is missing from the training split, every cycle gets the smoothed fault rate.
    """
    cycles_df = segments.groupBy(SERIES, CYCLE).agg(
        F.array(*(F.avg(name) for name in features)).alias("values")
    )
    split = (
        F.when(F.col("faulty").isNull(), "unlabelled")
        .when(F.col("inspected_at") < timestamp_ntz_literal(train_before), "train")
        .otherwise("test")
    )
    labelled_df = cycles_df.join(
        latest_findings(inspections), [SERIES, CYCLE], "left"
    ).withColumn("split", split)
    labelled_df = store(labelled_df, "labelled-cycles").withColumn(
        "features", array_to_vector("values")
    )

    training_df = labelled_df.where(F.col("split") == "train").selectExpr(
        "features", "double(faulty) AS label"
    )
    num_examples, num_faults = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_faults < num_examples:
        model = (classifier or LogisticRegression(regParam=1e-4)).fit(training_df)
        labelled_df = model.transform(labelled_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((num_faults + 1) / (num_examples + 2))
    return labelled_df.select(
        SERIES, CYCLE, "split", "faulty", probability.alias("fault_probability")
    )
