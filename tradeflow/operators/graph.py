"""The trade graph as two tables: vertices (``code``) and edges (``origin``, ``destination``, ...).

Vertex keys are compared verbatim. Joins against the vertex table are plain
equi-joins; Catalyst and adaptive execution broadcast the vertex side when its
measured size is small and shuffle both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def endpoint_codes(edges: DataFrame) -> DataFrame:
    """Every non-null origin and destination, one row per endpoint position (a bag)."""
    return edges.select(F.explode(F.array("origin", "destination")).alias("code")).where(
        F.col("code").isNotNull()
    )


def distinct_vertices(edges: DataFrame) -> DataFrame:
    """Each distinct non-null origin or destination once, read in one scan."""
    return endpoint_codes(edges).distinct()


def merge_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Stored vertices plus the endpoint codes not yet present, with ``is_new``.

    The merge is idempotent: merging the same edges into the result adds nothing.
    """
    stored = vertices.select("code").distinct()
    new = distinct_vertices(edges).join(stored, "code", "left_anti")
    return stored.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )


def new_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Endpoint codes of ``edges`` missing from ``vertices``."""
    return distinct_vertices(edges).join(vertices.select("code"), "code", "left_anti")


def match_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose origin and destination are both known vertices (two semi-joins)."""
    codes = vertices.select("code")
    return edges.join(
        codes.withColumnRenamed("code", "origin"), "origin", "left_semi"
    ).join(codes.withColumnRenamed("code", "destination"), "destination", "left_semi").select(
        *edges.columns
    )


def unmatched_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges with a null or unknown endpoint, flagged by which end is missing."""
    codes = vertices.select("code").distinct()
    known_o = codes.select(F.col("code").alias("_o"), F.lit(True).alias("_o_known"))
    known_d = codes.select(F.col("code").alias("_d"), F.lit(True).alias("_d_known"))
    flagged = (
        edges.join(known_o, F.col("origin") == F.col("_o"), "left")
        .join(known_d, F.col("destination") == F.col("_d"), "left")
        .withColumn("missing_origin", F.col("_o_known").isNull())
        .withColumn("missing_destination", F.col("_d_known").isNull())
    )
    return flagged.where(F.col("missing_origin") | F.col("missing_destination")).drop(
        "_o", "_o_known", "_d", "_d_known"
    )


def vertex_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair vertices with edges and count each vertex's out and in edges.

    Unknown endpoints are added as vertices and isolated vertices stay, as a
    graph built from both tables has them. ``stored`` tells whether a vertex
    was in the vertex table. One union and one partially aggregated shuffle:
    a vertex with a third of all edges costs one row per map task.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("code"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("destination").alias("code"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.code", F.col("e.o").alias("o"), F.col("e.i").alias("i"), F.lit(False).alias("s"))
    stored = vertices.select("code", F.lit(0).alias("o"), F.lit(0).alias("i"), F.lit(True).alias("s"))
    return (
        ends.where(F.col("code").isNotNull())
        .unionByName(stored)
        .groupBy("code")
        .agg(
            F.max("s").alias("stored"),
            F.sum("o").cast("bigint").alias("out_edges"),
            F.sum("i").cast("bigint").alias("in_edges"),
        )
    )


def repeated_edges(edges: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal), with two or more copies."""
    return (
        edges.groupBy(*edges.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def append_edges(edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Bag union: parallel edges stay and loading a batch twice doubles it."""
    return edges.unionByName(new_edges, allowMissingColumns=True)


def upsert_edges(edges: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace every stored edge whose ``edge_id`` has an update, and add the rest of the updates.

    ``updates`` must hold one row per ``edge_id``. Edges with a null id never
    match and stay with their repeats. Applying the same updates again gives
    the same table.
    """
    ids = updates.select("edge_id").where(F.col("edge_id").isNotNull())
    kept = edges.join(ids, "edge_id", "left_anti").select(*edges.columns)
    return kept.unionByName(updates.select(*edges.columns))
