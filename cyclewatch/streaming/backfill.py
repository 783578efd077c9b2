"""Replay a historical table through a streaming job to bootstrap its state before it goes live."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.sources import files
from cyclewatch.streaming.sinks import LiveJob
from cyclewatch.streaming.sources import stream_table

_DELIVERY = "delivery"


def _write_delivery_batches(
    history: DataFrame, arrival_column: str, deliveries: int, folder: str
) -> None:
    """Filter and write each batch separately. A single partitioned write would make every task sort all its input."""
    arrival = F.col(arrival_column)
    quantiles = [index / deliveries for index in range(deliveries)]
    starts, max_arrival = history.agg(
        F.percentile_approx(arrival, quantiles, 100 * deliveries), F.max(arrival)
    ).first()
    boundaries = sorted({start for start in (starts or [])[1:] if start < max_arrival})
    lower_filters = [F.lit(True), *(arrival > boundary for boundary in boundaries)]
    upper_filters = [
        *(arrival.isNull() | (arrival <= boundary) for boundary in boundaries),
        F.lit(True),
    ]
    for index, (lower_filter, upper_filter) in enumerate(
        zip(lower_filters, upper_filters)
    ):
        history.where(lower_filter & upper_filter).write.parquet(
            f"{folder}/{_DELIVERY}={index}"
        )


def backfill(
    history: DataFrame,
    table_name: str,
    arrival_column: str,
    make_job: Callable[[DataFrame, str], LiveJob],
    folder: str,
    deliveries: int = 2,
) -> LiveJob:
    """Replay `history` (rows of `table_name`) through `make_job(stream, folder)` and return the job.

    A stored table has no inherent order, so it is first split by `arrival_column` into up to `deliveries`
    batches. These are moved into `<folder>/inbox` one at a time, and the job resumes from its checkpoint
    for each. If interrupted after the split, repeating the call processes the remaining batches.
    Files added to the inbox afterwards continue the same stream.

    Each batch runs as one micro-batch across the whole cluster regardless of size, so a longer history does
    not need more batches. With two, the job exercises checkpoint recovery once before it goes live.
    """
    spark = history.sparkSession
    staging = f"{folder}/waiting"
    inbox = f"{folder}/inbox"
    if not files.exists(spark, inbox):
        _write_delivery_batches(history, arrival_column, deliveries, staging)
        files.make_folder(spark, inbox)

    job = make_job(stream_table(spark, inbox, table_name, batch_bytes=None), folder)
    if files.list_child_names(spark, inbox):
        job.catch_up()
    pending_batches = [
        name
        for name in files.list_child_names(spark, staging)
        if name.startswith(_DELIVERY)
    ]
    for index in sorted(
        int(name.removeprefix(f"{_DELIVERY}=")) for name in pending_batches
    ):
        files.rename(
            spark, f"{staging}/{_DELIVERY}={index}", f"{inbox}/{_DELIVERY}-{index}"
        )
        job.catch_up()
    return job
