"""Per-motor feature imputation and standardisation, so that motors of different sizes are comparable."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import OVERFLOW_THRESHOLD, OVERFLOW_SCALE_FACTOR
from cyclewatch.ordering.ordered import attach
from cyclewatch.schema import SERIES, require_columns
from cyclewatch.workspace import store

# Relative differences below this tolerance are floating-point error,
# which standardising would amplify to a full standard deviation.
_NOISE_TOLERANCE = 1e-13


def _finite_feature_array(features: Sequence[str]) -> Column:
    """Combine the features into one array, replacing non-finite values with null."""
    exprs = (
        f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), NULL)"
        for name in features
    )
    return F.expr(f"array({', '.join(exprs)})")


def _aggregate_without_overflow(
    agg_func: Callable[[Column], Column], x: Column
) -> Column:
    """Aggregate `x`, scaling it down and back up if it could overflow. `agg_func` must scale linearly with `x`."""
    return F.when(F.max(F.abs(x)) < OVERFLOW_THRESHOLD, agg_func(x)).otherwise(
        agg_func(x * OVERFLOW_SCALE_FACTOR) / OVERFLOW_SCALE_FACTOR
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Per-motor standard scaler. `statistics` holds each motor's `centers` and `scales`, in `features` order.

    Null and non-finite values are imputed with the motor's mean, and the scale is the population standard
    deviation after imputation. A constant feature has scale 0 and is standardised to 0.
    """

    features: tuple[str, ...]
    statistics: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        require_columns(df.columns, [SERIES, *features], "Scaling features")
        x = F.col("x")
        scale = _aggregate_without_overflow(F.stddev_pop, x) * F.sqrt(
            F.count(x) / F.count("*")
        )
        has_variance = F.max(x) - F.min(x) > _NOISE_TOLERANCE * F.abs(F.max(x))
        # One row per feature keeps the plan small. A wide aggregate over all features takes longer to plan than to run.
        per_feature = df.select(
            SERIES, F.posexplode(_finite_feature_array(features)).alias("index", "x")
        ).groupBy(SERIES, "index")
        feature_stats = per_feature.agg(
            F.zeroifnull(_aggregate_without_overflow(F.avg, x)).alias("center"),
            F.when(has_variance, scale).otherwise(0).alias("scale"),
        )
        sorted_stats = F.sort_array(
            F.collect_list(F.struct("index", "center", "scale"))
        )
        statistics = feature_stats.groupBy(SERIES).agg(
            sorted_stats.center.alias("centers"), sorted_stats.scale.alias("scales")
        )
        return cls(tuple(features), statistics)

    def stored(self) -> FeatureScaler:
        """Materialise the statistics, so that using them no longer scans the training data."""
        return FeatureScaler(self.features, store(self.statistics, "scaler"))

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the standardised features as an array column, which is null for motors not seen during fitting."""
        require_columns(df.columns, [SERIES, *self.features], "Scaling features")
        zscore_template = (
            "nvl(try_divide(unscaled[{0}] / 2 - centers[{0}] / 2, scales[{0}] / 2), 0)"
        )
        scaled = F.expr(
            f"array({', '.join(map(zscore_template.format, range(len(self.features))))})"
        )
        joined = attach(df, self.statistics, [SERIES]).withColumn(
            "unscaled", _finite_feature_array(self.features)
        )
        return joined.select(
            *df.columns, F.when(F.col("centers").isNotNull(), scaled).alias(output_col)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardised value."""
        scaled_cols = {
            feature: F.col("scaled")[index]
            for index, feature in enumerate(self.features)
        }
        return self.with_vector(df, "scaled").withColumns(scaled_cols).drop("scaled")
