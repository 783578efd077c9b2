"""Detect feature distribution shift between a motor's training segments and its new segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import finite_or_null
from cyclewatch.ordering import GroupSizes, Ordered, group_total, running_sum
from cyclewatch.schema import SERIES
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.workspace import store

# Critical value coefficient for the two-sample Kolmogorov-Smirnov test at the 1% significance level.
_KS_CRITICAL_COEFFICIENT = 1.628

# Values are rounded to this many decimal places before comparison.
_DECIMALS = 8


def feature_shift(
    features: DataFrame,
    is_history: Column,
    settings: Settings = DEFAULTS,
    size_bound: GroupSizes | None = None,
) -> DataFrame:
    """Compare historical and new finite values per motor and model `feature`, and flag those that `shifted`.

    `distance` is the exact Kolmogorov-Smirnov statistic, the maximum difference between the two empirical
    CDFs. Both it and `critical_distance` are null if either sample is empty. `size_bound` is a known
    upper bound on the number of segments per motor.
    """
    feature_names = list(settings.model.features)
    keys = [SERIES, "feature"]
    value = F.col("value")
    finite_cols = [
        finite_or_null(F.col(name).cast("double")).alias(name) for name in feature_names
    ]
    values_df = features.select(SERIES, is_history.alias("old"), *finite_cols)
    values_df = values_df.unpivot([SERIES, "old"], feature_names, "feature", "value")
    samples = {
        "history": F.when(F.col("old"), value),
        "new": F.when(~F.col("old"), value),
    }

    # Group nulls under step 0 without counting them, so all-null features still appear in the result.
    value_counts = values_df.groupBy(
        *keys, F.zeroifnull(F.round(value, _DECIMALS)).alias("step")
    ).agg(
        *(F.count(column).alias(f"n_{sample}") for sample, column in samples.items()),
        *(F.sum(column).alias(f"{sample}_sum") for sample, column in samples.items()),
    )
    scans = {
        f"{sample}_so_far": running_sum(F.col(f"n_{sample}")) for sample in samples
    }
    scans |= {f"{sample}_size": group_total(F.col(f"n_{sample}")) for sample in samples}
    cumulative_counts = (
        Ordered.of(store(value_counts, "feature-steps"), keys, ["step"], size_bound)
        .scan(scans)
        .rows
    )
    history_cdf, new_cdf = (
        F.try_divide(f"{sample}_so_far", f"{sample}_size") for sample in samples
    )
    stats_df = cumulative_counts.groupBy(*keys).agg(
        *(F.sum(f"n_{sample}").alias(f"n_{sample}") for sample in samples),
        *(
            F.try_divide(F.sum(f"{sample}_sum"), F.sum(f"n_{sample}")).alias(
                f"{sample}_mean"
            )
            for sample in samples
        ),
        F.max(F.abs(history_cdf - new_cdf)).alias("distance"),
    )
    critical_value = _KS_CRITICAL_COEFFICIENT * F.sqrt(
        F.try_divide(F.lit(1), "n_history") + F.try_divide(F.lit(1), "n_new")
    )
    return stats_df.withColumns(
        {
            "critical_distance": critical_value,
            "shifted": F.col("distance") > critical_value,
        }
    )
