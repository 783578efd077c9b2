"""Fault injection that simulates executor loss during a running job in a local session."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_POLL_SEC = 0.05


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Repeatedly unregister all shuffle map outputs, forcing Spark to recompute completed stages.

    Each job is disrupted at most once, since Spark aborts a stage that keeps failing. Fails if no output was lost.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    tracker = sc._jsc.sc().env().mapOutputTracker()
    to_java = sc._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_shuffle_ids() -> set[int]:
        return set(to_java(tracker.shuffleStatuses().keys().toList()))

    def drop_map_outputs(initial_shuffle_ids: set[int]) -> int:
        dropped_count, disrupted_jobs = 0, set()
        while not stop_event.wait(_POLL_SEC):
            active_jobs = set(sc.statusTracker().getActiveJobsIds())
            if active_jobs and not active_jobs & disrupted_jobs:
                dropped_count += sum(
                    map(
                        tracker.getNumAvailableOutputs,
                        get_shuffle_ids() - initial_shuffle_ids,
                    )
                )
                tracker.removeOutputsOnExecutor("driver")
                disrupted_jobs = active_jobs | set(
                    sc.statusTracker().getActiveJobsIds()
                )
        return dropped_count

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0
