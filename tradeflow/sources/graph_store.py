"""The stored trade graph: a vertex table and an edge table in Parquet.

``vertices/`` holds ``code, loaded_at``. ``edges/`` holds all edges of the graph:
those of transactions carry a total ``price``, those of edge files a
``unit_price``. It is partitioned by ``load``, the name under which edges were
added, and Spark replaces whole partitions when it writes. A load that is repeated
after a stop therefore takes the place of what it wrote before.

Two tables cannot commit together, so every load writes new vertices before edges:
a failure never leaves an edge whose endpoints are missing.

A store can stand on tables that it must not change. They are read together with
the store's own tables, and loads write only what is new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.operators.graph import append_edges, new_vertices
from tradeflow.schemas import PRICE, STORED_EDGES, VERTICES
from tradeflow.session import path_exists

_LOADED_AT = T.StructField("loaded_at", T.TimestampType())
_VERTEX_TABLE = T.StructType([*VERTICES.fields, _LOADED_AT])
_EDGE_TABLE = T.StructType([*STORED_EDGES.fields, T.StructField("unit_price", PRICE), _LOADED_AT, T.StructField("load", T.StringType())])

#: Load of edges that an upsert added; those it replaced stay in their load.
UPSERTED = "upserted"


def _as_table(df: DataFrame, table: T.StructType) -> DataFrame:
    """The columns of ``table``, typed; a missing load time is now, other missing columns are null."""
    missing = {f.name: F.lit(None) for f in table.fields} | {"loaded_at": F.current_timestamp()}
    return df.select(*((F.col(f.name) if f.name in df.columns else missing[f.name]).cast(f.dataType).alias(f.name) for f in table.fields))


class GraphStore:
    """A graph kept as Parquet tables under ``path``, on top of given vertices and edges if there are any."""

    def __init__(self, spark: SparkSession, path: str, vertices: DataFrame | None = None, edges: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._given = {"vertices": vertices, "edges": edges}

    @property
    def vertices_path(self) -> str:
        return f"{self.path}/vertices"

    @property
    def edges_path(self) -> str:
        return f"{self.path}/edges"

    def quarantine_path(self, name: str) -> str:
        return f"{self.path}/quarantine/{name}"

    def _own(self, name: str, table: T.StructType) -> DataFrame:
        path = f"{self.path}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], table)
        return self.spark.read.schema(table).parquet(path)

    def _whole(self, name: str, table: T.StructType) -> DataFrame:
        given, own = self._given[name], self._own(name, table)
        return own if given is None else append_edges(_as_table(given, table), own)

    # -- reads ---------------------------------------------------------------
    def vertices(self) -> DataFrame:
        return self._whole("vertices", _VERTEX_TABLE)

    def edges(self) -> DataFrame:
        """All edges with their ``load``, which is null for given edges; those of edge files have a ``unit_price``."""
        # Rows without endpoints only hold the place of an emptied load.
        return self._whole("edges", _EDGE_TABLE).where(F.col("origin").isNotNull() & F.col("destination").isNotNull())

    def quarantined(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path(name))

    # -- writes --------------------------------------------------------------
    def _write_edges(self, edges: DataFrame, overwrite: str) -> None:
        edges.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("load").parquet(self.edges_path)

    def replace(self, vertices: DataFrame, edges: DataFrame) -> None:
        """Overwrite the store's own vertex table, then its edge table."""
        _as_table(vertices, _VERTEX_TABLE).write.mode("overwrite").parquet(self.vertices_path)
        self._write_edges(_as_table(edges, _EDGE_TABLE).withColumn("load", F.lit("all")), "static")

    def merge_vertices(self, edges: DataFrame) -> None:
        """Append the endpoint codes of ``edges`` that are not stored yet."""
        fresh = new_vertices(self.vertices(), edges)
        _as_table(fresh, _VERTEX_TABLE).write.mode("append").parquet(self.vertices_path)

    def load(self, edges: DataFrame, load: str | None = None) -> None:
        """Merge the endpoints as vertices, then add the edges as the load ``load``.

        Without a name the load gets a new one, so loading the same edges again
        doubles them. With a name, an earlier load of that name is replaced.
        """
        self.merge_vertices(edges)
        self._write_edges(_as_table(edges, _EDGE_TABLE).withColumn("load", F.lit(load or uuid.uuid4().hex)), "dynamic")

    def upsert_edges(self, updates: DataFrame) -> None:
        """Replace the store's own edges by ``edge_id`` with ``updates`` (one row per id), vertices first.

        Only loads with a replaced edge are written again. After a stop midway,
        running the same upsert again gives the full result.
        """
        self.merge_vertices(updates)
        stored = self._own("edges", _EDGE_TABLE)
        updates = _as_table(updates, _EDGE_TABLE).drop("load")
        homes = stored.join(updates.select("edge_id"), "edge_id", "left_semi").select("edge_id", "load").distinct()
        touched = homes.select("load").unionByName(self.spark.createDataFrame([(UPSERTED,)], "load string")).distinct()
        kept = stored.join(touched, "load", "left_semi").join(updates.select("edge_id"), "edge_id", "left_anti")
        home = homes.groupBy("edge_id").agg(F.min("load").alias("load"))
        placed = updates.join(home, "edge_id", "left").withColumn("load", F.coalesce("load", F.lit(UPSERTED)))
        # Spark leaves a partition alone that gets no rows, so each gets one without endpoints.
        places = touched.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in _EDGE_TABLE.fields[:-1]), "load")
        kept = kept.where(F.col("origin").isNotNull())
        self._write_edges(kept.unionByName(placed).unionByName(places), "dynamic")

    def quarantine(self, rows: DataFrame, name: str) -> None:
        """Append rows an import refused, for repair."""
        rows.write.mode("append").parquet(self.quarantine_path(name))
