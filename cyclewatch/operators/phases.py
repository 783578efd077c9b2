"""Splitting cycles into idle, steady and high-load phases. It is also the pattern for a `CycleTransform`."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import seconds_between
from cyclewatch.operators.cycles import CycleTransform
from cyclewatch.ordering import Ordered, previous, quantiles, running_sum
from cyclewatch.schema import CURRENT, SEQ, TIME
from cyclewatch.workspace import store

_PHASE_SCHEMA = "phase_no bigint, phase string, start_seq bigint, n_readings bigint, mean_current double, duration_sec double"

# A current this close to the limit is on it, however the product was rounded.
_ROUNDING_TOLERANCE = 1e-9


def load_phase_transform(
    idle_amp: float = 0.5, high_factor: float = 1.2
) -> CycleTransform:
    """One row per run of a cycle's readings that are `idle`, `high` against the cycle's median, or `steady`."""

    def of_one_cycle(cycle: pd.DataFrame) -> dict[str, np.ndarray]:
        currents = cycle[CURRENT].to_numpy()
        times = cycle[TIME].to_numpy()
        is_high = currents - high_factor * np.median(currents) > _ROUNDING_TOLERANCE
        labels = np.where(
            np.abs(currents) <= idle_amp, "idle", np.where(is_high, "high", "steady")
        )
        starts = np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))
        lengths = np.diff(starts, append=len(cycle))
        return {
            "phase_no": np.arange(1, len(starts) + 1),
            "phase": labels[starts],
            "start_seq": cycle[SEQ].to_numpy(np.int64)[starts],
            "n_readings": lengths,
            "mean_current": np.add.reduceat(currents, starts) / lengths,
            "duration_sec": (times[starts + lengths - 1] - times[starts])
            / np.timedelta64(1, "s"),
        }

    def of_long_cycles(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        current = F.col(CURRENT)
        is_high = current - high_factor * F.col("median") > _ROUNDING_TOLERANCE
        phase = (
            F.when(F.abs(current) <= idle_amp, "idle")
            .when(is_high, "high")
            .otherwise("steady")
        )
        medians = store(quantiles(rows, keys, CURRENT, {"median": 0.5}), "medians")
        labelled = (
            Ordered.of(rows, keys).attach(medians, keys).with_columns({"phase": phase})
        )
        lagged = labelled.scan(
            {"phase_before": previous(F.col("phase"))}
        ).stored_if_cut("phases")
        opens = ~F.col("phase").eqNullSafe(F.col("phase_before"))
        numbered = lagged.scan({"phase_no": running_sum(opens.cast("long"))}).rows
        return numbered.groupBy(*keys, "phase_no", "phase").agg(
            F.min(SEQ).alias("start_seq"),
            F.count("*").alias("n_readings"),
            F.avg(current).alias("mean_current"),
            seconds_between(F.min_by(TIME, SEQ), F.max_by(TIME, SEQ)).alias(
                "duration_sec"
            ),
        )

    return CycleTransform(
        of_one_cycle, [SEQ, TIME, CURRENT], _PHASE_SCHEMA, of_long_cycles
    )
