"""Connected components of a graph given as a table of links, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (
        both.where("low > high")
        .join(least, "high")
        .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).unionByName(moved).distinct()


def _is_forest_of_stars(links: DataFrame) -> bool:
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    totals = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return totals.where("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` but the smallest of each component.

    ``links`` has two long columns; links of a node with itself and repeated
    links don't matter. ``component`` is the smallest node that can be reached.
    Alternating large-star and small-star steps need a number of rounds that
    grows with the logarithm of the graph, and never hold a node's neighbours
    in one row.
    """
    a, b = links.columns
    links = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    links = staged(spark, links, "components")
    while not _is_forest_of_stars(links):
        links = staged(spark, _small_star(staged(spark, _large_star(links), "components")), "components")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
