"""Spark session and parallelism configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Tune the JVM for batch jobs: favour GC throughput over short pauses, and reserve space for generated classes.
_JAVA_OPTIONS = "-XX:+UseParallelGC -XX:InitialRAMPercentage=10 -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"


def local_session(
    cores: int = 8, memory: str = "8g", java_options: str = ""
) -> SparkSession:
    """Get or create a local-mode session. On a cluster, use the session that `spark-submit` configures."""
    spark_conf = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": f"{_JAVA_OPTIONS} {java_options}",
        SHUFFLE_PARTITIONS: cores,
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        # Keep per-motor window partitions of up to this many rows in a plain array instead of a spillable buffer.
        "spark.sql.windowExec.buffer.in.memory.threshold": 2**17,
        # A run generates more classes than the default codegen cache holds, and builds thousands of expressions.
        "spark.sql.codegen.cache.maxEntries": 2_000,
        "spark.sql.artifact.isolation.enabled": False,
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cyclewatch")
        .config(map=spark_conf)
        .getOrCreate()
    )


def fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot resize: the configured value, or one per core."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )
