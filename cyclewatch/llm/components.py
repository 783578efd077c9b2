"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.frames import store
from cyclewatch.llm.skew import skew_join


def _orient_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("node"),
        F.least(*pairs_df.columns).alias("other"),
    )
    return store(edges_df.where("node != other").distinct(), "edges")


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(
        F.min("other").alias("least"), F.count("*").alias("degree")
    )


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `component`, the smallest node id reachable from it.

    `pairs_df` must have two integer columns. Each step is materialized, the edge count never increases,
    and the edges of high-degree nodes are salted to mitigate skew.
    """
    edges_df = _orient_edges(pairs_df)
    while True:
        bidirectional_df = edges_df.union(edges_df.select("other", "node"))
        node_stats_df = store(_aggregate_neighbours(bidirectional_df), "surroundings")
        if not node_stats_df.where("least < node AND degree > 1").count():
            return edges_df.withColumnRenamed("other", "component")
        large_star_df = skew_join(
            bidirectional_df.where("other > node"),
            node_stats_df,
            ["node"],
            ["other"],
            counted="degree",
        )
        edges_df = _orient_edges(
            large_star_df.select("other", F.least("node", "least").alias("centre"))
        )
        small_star_df = skew_join(
            edges_df,
            _aggregate_neighbours(edges_df),
            ["node"],
            ["other"],
            counted="degree",
        )
        edges_df = _orient_edges(
            small_star_df.selectExpr("IF(other = least, node, other) AS leaf", "least")
        )
