"""Threshold calibration from inspection labels: how well each detector's score separates faulty and healthy cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.operators.evaluation import latest_findings
from cyclewatch.ordering import Ordered, group_total, running_sum
from cyclewatch.schema import CYCLE, SERIES
from cyclewatch.workspace import store

MEASURES = ("model", "shape", "spike", "drift", "risk")
_LOWER_IS_WORSE = ("model", "shape")

# Values that agree to this many decimals count as tied.
_DECIMALS = 8
_KEYS = [SERIES, CYCLE]


def compute_cycle_measures(
    summary: DataFrame, shapes: DataFrame, risk: DataFrame
) -> DataFrame:
    """Compute the `MEASURES` for each cycle in `summary`. `risk` holds readings with statistics and smoothed risk."""
    peaks = risk.groupBy(*_KEYS).agg(
        F.max(F.when(~F.col("inrush_mask"), F.col("z"))).alias("spike"),
        F.max("cusum_pos").alias("drift"),
        F.max("risk_smoothed").alias("risk"),
    )
    scores = summary.select(*_KEYS, F.col("worst_model_score").alias("model"))
    correlations = shapes.select(*_KEYS, F.col("shape_corr").alias("shape"))
    return scores.join(correlations, _KEYS, "left").join(peaks, _KEYS, "left")


def calibrate_limits(measures: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return one row per `measure` with its `roc_auc` over the inspected cycles and the `best_limit` by `f1`.

    A threshold flags cycles at that value or worse; `tp` counts the faulty ones and `fp` the healthy ones. Ties go
    to the threshold that flags the fewest cycles. Unless both classes are present, only the class counts are set.
    """
    inspected = measures.join(latest_findings(inspections), _KEYS)
    values = inspected.unpivot("faulty", list(MEASURES), "measure", "value").where(
        F.col("value").isNotNull()
    )
    sign = F.when(F.col("measure").isin(*_LOWER_IS_WORSE), 1).otherwise(-1)
    label_counts = values.groupBy(
        "measure", (sign * F.round("value", _DECIMALS)).alias("mildness")
    ).agg(
        F.count_if("faulty").alias("faulty"),
        F.count_if(~F.col("faulty")).alias("sound"),
    )
    positives, negatives, tp, fp = map(F.col, ("faulty", "sound", "tp", "fp"))
    scans = {
        "tp": running_sum(positives),
        "fp": running_sum(negatives),
        "all_faulty": group_total(positives),
    }
    curve = (
        Ordered.of(store(label_counts, "limit-steps"), ["measure"], ["mildness"])
        .scan(scans)
        .rows
    )

    f1 = (2 * tp / (tp + fp + F.col("all_faulty"))).alias("f1")
    threshold = (sign * F.col("mildness") + 0.0).alias("best_limit")
    best = F.max_by(F.struct(threshold, tp, fp, f1), F.struct(f1, -(tp + fp)))
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    calibrated = curve.groupBy("measure").agg(
        F.sum(positives).alias("n_faulty"),
        F.sum(negatives).alias("n_sound"),
        F.try_divide(F.sum(negatives * (tp - positives / 2)), n_pairs).alias("roc_auc"),
        F.when(n_pairs > 0, best).alias("best"),
    )
    all_measures = measures.sparkSession.range(1).select(
        F.explode(F.lit(list(MEASURES))).alias("measure")
    )
    result = all_measures.join(calibrated, "measure", "left").fillna(
        0, ["n_faulty", "n_sound"]
    )
    return result.select("*", "best.*").drop("best")
