"""A helper for chaining DataFrame transformations, and three cleaning steps that make raw readings pass validation."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.operators.validation import PLAUSIBLE_CURRENT
from cyclewatch.ordering import Ordered, position
from cyclewatch.schema import CURRENT, SEQ, SERIES, TIME
from cyclewatch.workspace import store

Step = Callable[[DataFrame], DataFrame]


def chain(*steps: Step) -> Step:
    """Compose `steps` into a single transformation that applies them in order."""
    return lambda df: functools.reduce(lambda acc, step: acc.transform(step), steps, df)


def keep_plausible(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null timestamp and a current within the plausible range."""
    return readings.where(
        F.col(TIME).isNotNull() & F.col(CURRENT).between(*PLAUSIBLE_CURRENT)
    )


def drop_repeated_times(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by series and timestamp, keeping the first to arrive."""
    arrival_rank = F.row_number().over(Window.partitionBy(SERIES, TIME).orderBy(SEQ))
    return (
        readings.withColumn("arrival", arrival_rank)
        .where(F.col("arrival") == 1)
        .drop("arrival")
    )


def number_by_time(readings: DataFrame) -> DataFrame:
    """Add `time_pos`, a zero-based row number per series in time order. Timestamps must not be null."""
    return (
        Ordered.of(store(readings, "cleaned"), [SERIES], [TIME, SEQ])
        .scan({"time_pos": position()})
        .frame
    )
