"""Compare stored edges with the transactions they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTENT = ["origin", "destination", "description", "price", "quantity", "unit", "date"]


def reconcile_edges(transactions: DataFrame, edges: DataFrame) -> DataFrame:
    """Per id of either table: ``id, stored`` (its stored edges) and ``status``.

    The status is the first that applies: *unknown* (no such transaction), *blocked*
    (all newest versions lack an endpoint), *missing* (nothing stored), *current*
    (every stored edge equals one of the newest versions) or *outdated*. The newest
    versions are the rows with an id's greatest ``ingested_at``.

    Both tables are united and grouped by id and content, then by id, so repeated
    rows add nothing and an id with many versions is folded before it meets in one
    place. Descriptions can be long and take part as their SHA-256.
    """
    versions = transactions.select("*", F.col("transaction_date").alias("date"), F.lit(0).alias("stored"))
    known = edges.where(F.col("edge_id").isNotNull()).select(
        "*", F.col("edge_id").alias("id"), F.lit(None).cast("timestamp").alias("ingested_at"), F.lit(1).alias("stored")
    )
    columns = ["id", *_CONTENT, "ingested_at", "stored"]
    rows = versions.select(*columns).unionByName(known.select(*columns)).withColumn("description", F.sha2("description", 256))
    contents = rows.groupBy("id", *_CONTENT).agg(F.max("ingested_at").alias("seen"), F.sum("stored").alias("stored"))

    loadable = F.col("origin").isNotNull() & F.col("destination").isNotNull()
    in_graph = F.col("stored") > 0
    ids = contents.groupBy("id").agg(
        F.sum("stored").cast("bigint").alias("stored"),
        F.max("seen").alias("newest"),
        F.max(F.when(F.col("seen").isNotNull(), F.struct("seen", loadable.alias("loadable")))).alias("best"),
        F.min(F.when(in_graph, F.col("seen"))).alias("oldest_stored"),
        F.max(in_graph & F.col("seen").isNull()).alias("foreign"),
    )
    status = (
        F.when(F.col("newest").isNull(), "unknown")
        .when(~F.col("best.loadable"), "blocked")
        .when(F.col("stored") == 0, "missing")
        .when(~F.col("foreign") & (F.col("oldest_stored") == F.col("newest")), "current")
        .otherwise("outdated")
    )
    return ids.select("id", "stored", status.alias("status"))
