"""Incrementally maintained aggregate tables that tolerate out-of-order and arbitrarily late data.

These jobs use no watermark, because backlogs and redelivered notices can arrive months late, and no state
store. Each micro-batch is aggregated independently, then merged with the existing rows for the same keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import truncate_to_hour
from cyclewatch.functions.severity import CRITICAL, WARN, worst_severity
from cyclewatch.operators.cycles import cycle_keys, per_cycle_stats
from cyclewatch.operators.events import severity_sort_key
from cyclewatch.schema import CURRENT, CYCLE, SEQ, SERIES, TIME
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.streaming.buckets import BucketTable
from cyclewatch.streaming.index import BUCKET
from cyclewatch.streaming.sinks import LiveJob, BatchProcessor, live_job
from cyclewatch.workspace import store

_NOTICE_ID = "notice_id"


def _upsert_aggregate_job(
    stream: DataFrame,
    folder: str,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    merge_exprs: Sequence[Column],
    internal_columns: Sequence[str] = (),
    admit: BatchProcessor = lambda batch, _: batch,
) -> LiveJob:
    """Build a job that upserts one row per key, merging existing and per-batch aggregates with `merge_exprs`.

    `admit` filters each batch before aggregation. `internal_columns` are used only for merging and dropped on read.
    """
    schema = aggregate(stream).groupBy(*keys).agg(*merge_exprs).schema
    table = BucketTable(stream.sparkSession, f"{folder}/table", keys, schema)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        updates = table.locate(aggregate(admit(batch, batch_id)), batch_id)
        existing = table.fetch(updates, batch_id).join(updates, list(keys), "left_semi")
        table.upsert(
            updates.unionByName(existing).groupBy(*keys, BUCKET).agg(*merge_exprs),
            batch_id,
        )

    return live_job(
        stream, folder, upsert_batch, lambda: table.read().drop(*internal_columns)
    )


def _make_notice_deduplicator(notices: DataFrame, folder: str) -> BatchProcessor:
    """Return a function that deduplicates notices across batches, tracking seen IDs in a separate table."""
    keys = [SERIES, _NOTICE_ID]
    seen_ids = BucketTable(
        notices.sparkSession,
        f"{folder}/seen_notices",
        keys,
        notices.select(*keys).schema,
    )

    def deduplicate(batch: DataFrame, batch_id: int) -> DataFrame:
        incoming = seen_ids.locate(batch.dropDuplicates(keys), batch_id)
        new_notices = store(
            incoming.join(seen_ids.fetch(incoming, batch_id), keys, "left_anti"),
            "fresh-notices",
        )
        seen_ids.upsert(new_notices, batch_id)
        return new_notices.drop(BUCKET)

    return deduplicate


def _combined_stddev() -> Column:
    """Merge the sample standard deviations of one or two partial aggregates (Chan, Golub and LeVeque, 1979)."""
    count = F.col("n_readings")
    stddev = F.zeroifnull("std")
    delta = F.when(
        F.max("max") > F.min("min"), F.max("mean") - F.min("mean")
    ).otherwise(0.0)
    sum_squares = F.sum(stddev * stddev * (count - 1)) + delta * delta * F.min(
        count
    ) * F.max(count) / F.sum(count)
    return F.sqrt(F.try_divide(sum_squares, F.sum(count) - 1))


def cycle_stats_job(
    readings: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveJob:
    """Build a job that maintains per-cycle statistics, merging late readings into existing cycles."""
    statistics = {
        "n_readings": (CURRENT, "size"),
        **{name: (CURRENT, name) for name in ("mean", "std", "min", "max")},
        "first_time": (TIME, lambda time: F.min_by(time, SEQ)),
        "last_current": (CURRENT, "last"),
        "first_seq": (SEQ, "min"),
        "last_seq": (SEQ, "max"),
    }
    merge_exprs = [
        F.sum("n_readings").alias("n_readings"),
        (F.sum(F.col("mean") * F.col("n_readings")) / F.sum("n_readings")).alias(
            "mean"
        ),
        _combined_stddev().alias("std"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.min_by("first_time", "first_seq").alias("first_time"),
        F.max_by("last_current", "last_seq").alias("last_current"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    ]

    def aggregate(batch: DataFrame) -> DataFrame:
        return per_cycle_stats(batch, statistics, settings)

    return _upsert_aggregate_job(
        readings,
        folder,
        cycle_keys(settings),
        aggregate,
        merge_exprs,
        ["first_seq", "last_seq"],
    )


def cycle_severity_job(notices: DataFrame, folder: str) -> LiveJob:
    """Build a job that maintains each cycle's notice count, worst severity and latest timestamp."""
    keys = [SERIES, CYCLE]
    sort_key = severity_sort_key("overall_severity", _NOTICE_ID)
    keyed_notices = notices.dropna(subset=keys).select(
        *keys,
        _NOTICE_ID,
        F.col("severity").alias("overall_severity"),
        F.col(TIME).alias("last_time"),
    )
    merge_exprs = [
        F.sum("n_events").alias("n_events"),
        F.min_by("overall_severity", sort_key).alias("overall_severity"),
        F.max("last_time").alias("last_time"),
        F.min_by(_NOTICE_ID, sort_key).alias(_NOTICE_ID),
    ]

    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.withColumn("n_events", F.lit(1)).groupBy(*keys).agg(*merge_exprs)

    return _upsert_aggregate_job(
        keyed_notices,
        folder,
        keys,
        aggregate,
        merge_exprs,
        [_NOTICE_ID],
        _make_notice_deduplicator(keyed_notices, folder),
    )


def alert_budget_job(
    notices: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveJob:
    """Build a job that counts, per motor and clock hour, alerts within the budget and those held for aggregation."""
    keys = [SERIES, "hour_start"]
    hour = truncate_to_hour(F.col(TIME)).alias("hour_start")
    alerts = notices.where(F.col("severity").isin(WARN, CRITICAL)).dropna(
        subset=[SERIES, TIME]
    )
    alerts = alerts.select(
        SERIES, hour, _NOTICE_ID, F.col("severity").alias("worst_severity")
    )
    alert_count = F.sum("n_alerts")
    sent_count = F.least(alert_count, F.lit(settings.risk.max_alerts_per_hour))
    merge_exprs = [
        alert_count.alias("n_alerts"),
        sent_count.alias("n_sent"),
        (alert_count - sent_count).alias("n_held"),
        (alert_count > sent_count).alias("over_budget"),
        worst_severity(F.col("worst_severity")).alias("worst_severity"),
    ]

    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.withColumn("n_alerts", F.lit(1)).groupBy(*keys).agg(*merge_exprs)

    return _upsert_aggregate_job(
        alerts,
        folder,
        keys,
        aggregate,
        merge_exprs,
        admit=_make_notice_deduplicator(alerts, folder),
    )
