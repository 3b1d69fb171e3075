"""Price-rising paths and loops in a directed trade multigraph.

A path is a chain of edges ``e1 .. ek`` with ``0 < price(e1) < ... < price(ek)``.
It is *open* when its ``k + 1`` vertices are distinct, and it is a *loop* when
``k >= 2``, ``ek`` ends at the origin of ``e1`` and the ``k`` origins are
distinct. A loop is reported once, from its cheapest edge, because no other
rotation of it rises; parallel and identical edges give separate rows, so the
result is a bag. Quantity is carried along and never tested. A closed loop is
not extended further.

The search is a breadth-first expansion with one equi-join per hop: the open
paths of hop ``k`` join the edges on ``head = origin`` with the residual
``price > last_price``. Only the newest hop is expanded. Each hop is written as
a table under a state folder, which

* cuts the lineage, so the plan does not grow with the depth;
* lets a stopped search resume from its last completed hop;
* gives an exact count of each hop's open paths. The search fails, and never
  truncates, when that count would exceed ``max_paths``. Before a hop is
  written, an upper bound (open paths per vertex times out-degree) is checked;
  only when the bound exceeds the limit is the exact count taken first.

Loop searches prune exactly: a path can close only through an edge into its
start, so paths whose last price already reaches the dearest such edge are
dropped. With ``max_hops`` the last hop joins only the closing edges.

The number of increasing paths grows about like ``n * e**d`` for ``n`` vertices
of average out-degree ``d``, so callers keep ``d`` small with a hash sample.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.schemas import LOOPS, PATHS, PRICE
from tradeflow.session import (
    broadcast_threshold,
    content_bytes,
    new_state_dir,
    path_exists,
    read_text_file,
    write_text_file,
)

DEFAULT_MAX_PATHS = 50_000_000

# Join output rows one task should produce when the frontier is spread out.
ROWS_PER_TASK = 250_000

_HOP_SCHEMA = T.StructType(
    list(PATHS.fields)
    + [T.StructField("bound", PRICE), T.StructField("closed", T.BooleanType())]
)


class PathLimitExceeded(RuntimeError):
    """A hop of the search would hold more open paths than allowed."""


def loop_edges(edges: DataFrame) -> DataFrame:
    """The edges the search uses: non-null origin, destination and price, typed."""
    return edges.where(
        F.col("origin").isNotNull() & F.col("destination").isNotNull() & F.col("price").isNotNull()
    ).select(
        F.col("origin").cast("string").alias("origin"),
        F.col("destination").cast("string").alias("destination"),
        F.col("price").cast(PRICE).alias("price"),
        F.col("quantity").cast("bigint").alias("quantity"),
    )


def _step(vertex: Column, price: Column, quantity: Column) -> Column:
    return F.struct(vertex.alias("vertex"), price.alias("price"), quantity.alias("quantity"))


def seed_paths(edges: DataFrame) -> DataFrame:
    """One-hop paths: every edge priced above 0 (self-edges included)."""
    return loop_edges(edges).where(F.col("price") > 0).select(
        F.col("origin").alias("start"),
        F.col("destination").alias("head"),
        F.lit(1).alias("hops"),
        F.col("price").alias("last_price"),
        F.array(_step(F.col("origin"), F.col("price"), F.col("quantity"))).alias("steps"),
    )


@dataclass
class HopCount:
    hops: int
    open_paths: int
    loops: int


@dataclass
class SearchResult:
    """The outcome of a search: the hop tables on storage and their counts."""

    spark: SparkSession
    state_dir: str
    counts: list[HopCount] = field(default_factory=list)
    _hop_paths: dict[int, str] = field(default_factory=dict)

    def _hop(self, hop: int) -> DataFrame:
        return self.spark.read.schema(_HOP_SCHEMA).parquet(self._hop_paths[hop])

    def loops(self) -> DataFrame:
        """Every loop found, as ``start, hops, steps``; typed and empty when there is none."""
        frames = [
            self._hop(c.hops).where(F.col("closed")).select("start", "hops", "steps")
            for c in self.counts
            if c.loops > 0
        ]
        return _union_all(self.spark, frames, LOOPS)

    def open_paths(self, hops: int | None = None) -> DataFrame:
        """Open paths of every hop, or of one hop depth."""
        frames = [
            self._hop(c.hops).where(~F.col("closed")).select(*PATHS.fieldNames())
            for c in self.counts
            if c.open_paths > 0 and (hops is None or c.hops == hops)
        ]
        return _union_all(self.spark, frames, PATHS)

    def count_frame(self) -> DataFrame:
        """One row per hop depth: ``hops, open_paths, loops``."""
        rows = [(c.hops, c.open_paths, c.loops) for c in self.counts]
        return self.spark.createDataFrame(rows, "hops int, open_paths bigint, loops bigint")


def _union_all(spark: SparkSession, frames: list[DataFrame], schema: T.StructType) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class _PathSearch:
    """Breadth-first expansion whose hops are tables in ``state_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        max_hops: int | None,
        max_paths: int,
        loops_only: bool,
    ):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.max_hops = max_hops
        self.max_paths = max_paths
        self.loops_only = loops_only

    # -- state on storage ---------------------------------------------------
    def _marker(self, name: str) -> str:
        return f"{self.state}/_done/{name}.json"

    def _done(self, name: str) -> dict | None:
        marker = self._marker(name)
        if not path_exists(self.spark, marker):
            return None
        return json.loads(read_text_file(self.spark, marker))

    def _commit(self, name: str, info: dict) -> None:
        write_text_file(self.spark, self._marker(name), json.dumps(info, sort_keys=True))

    def _check_params(self) -> None:
        params = {"max_hops": self.max_hops, "loops_only": self.loops_only}
        marker = self._marker("params")
        if path_exists(self.spark, marker):
            stored = json.loads(read_text_file(self.spark, marker))
            if stored != params:
                raise ValueError(
                    f"state folder {self.state} holds a search with {stored}, not {params}"
                )
        else:
            self._commit("params", params)

    def _materialize_edges(self, edges: DataFrame) -> DataFrame:
        done = self._done("edges")
        usable = loop_edges(edges)
        # Row count and an order-independent hash: a stopped search resumes only on the edges it began with.
        row = F.xxhash64(*usable.columns).cast("decimal(38,0)")
        mark = [str(v or 0) for v in usable.agg(F.count(F.lit(1)), F.sum(row)).first()]
        if done is not None and done.get("mark") != mark:
            raise ValueError(f"state folder {self.state} holds a search on other edges")
        if done is None:
            path = f"{self.state}/edges/{uuid.uuid4().hex}"
            usable.write.parquet(path)
            stats = (
                self.spark.read.parquet(path)
                .groupBy("origin")
                .count()
                .agg(
                    F.sum("count").alias("n"),
                    F.max("count").alias("d"),
                    F.count(F.lit(1)).alias("v"),
                )
                .first()
            )
            done = {
                "path": path,
                "mark": mark,
                "rows": int(stats["n"] or 0),
                "max_out_degree": int(stats["d"] or 0),
                "origins": int(stats["v"] or 0),
                "bytes": content_bytes(self.spark, path),
            }
            self._commit("edges", done)
        self.max_out_degree = done["max_out_degree"]
        self.mean_out_degree = done["rows"] / max(1, done.get("origins", 1))
        limit = broadcast_threshold(self.spark)
        self.broadcast_edges = "bytes" in done and 0 <= done["bytes"] <= limit
        return self.spark.read.parquet(done["path"])

    def _spread(self, frontier: DataFrame, frontier_rows: int) -> DataFrame:
        """Spread the frontier over tasks sized to the expected join output.

        Used only with broadcast edges: the join then runs where the frontier
        lies, and a hop table of a few files would otherwise leave one task to
        produce every extended path. Round-robin repartitioning also splits
        the paths of a hot head over many tasks.
        """
        expected = frontier_rows * max(1.0, self.mean_out_degree)
        cap = 4 * self.spark.sparkContext.defaultParallelism
        tasks = max(1, min(cap, math.ceil(expected / ROWS_PER_TASK)))
        if tasks == 1:
            return frontier
        return frontier.repartition(tasks)

    # -- the search -----------------------------------------------------------
    def _hop_frame(
        self, hop: int, frontier: DataFrame | None, edges: DataFrame, frontier_rows: int = 0
    ) -> DataFrame:
        if hop == 1:
            paths = seed_paths(edges)
            if self.loops_only:
                bound = edges.groupBy(F.col("destination").alias("_b_vertex")).agg(
                    F.max("price").alias("bound")
                )
                paths = paths.join(bound, F.col("start") == F.col("_b_vertex")).drop("_b_vertex")
            else:
                paths = paths.withColumn("bound", F.lit(None).cast(PRICE))
            closed = F.lit(False)
            keep = ~F.array_contains(F.col("steps.vertex"), F.col("head"))
            if self.loops_only:
                keep = keep & (F.col("last_price") < F.col("bound"))
            return paths.where(keep).withColumn("closed", closed)

        e = edges.select(
            F.col("origin").alias("_e_origin"),
            F.col("destination").alias("_e_dest"),
            F.col("price").alias("_e_price"),
            F.col("quantity").alias("_e_qty"),
        )
        if self.broadcast_edges:
            # The edge table measured on storage is under the session's
            # broadcast threshold, so every task gets a copy of it.
            frontier = self._spread(frontier, frontier_rows)
            e = F.broadcast(e)
        last = self.max_hops is not None and hop == self.max_hops
        cond = (F.col("head") == F.col("_e_origin")) & (F.col("_e_price") > F.col("last_price"))
        if last and self.loops_only:
            cond = cond & (F.col("_e_dest") == F.col("start"))
        joined = frontier.join(e, cond)
        closed = F.col("_e_dest") == F.col("start")
        keep_open = (
            ~closed
            & (F.col("_e_dest") != F.col("_e_origin"))
            & ~F.array_contains(F.col("steps.vertex"), F.col("_e_dest"))
        )
        if self.loops_only:
            keep_open = keep_open & (F.col("_e_price") < F.col("bound"))
            if last:
                keep_open = F.lit(False)
        return joined.where(closed | keep_open).select(
            "start",
            F.col("_e_dest").alias("head"),
            F.lit(hop).alias("hops"),
            F.col("_e_price").alias("last_price"),
            F.array_append(
                F.col("steps"), _step(F.col("_e_origin"), F.col("_e_price"), F.col("_e_qty"))
            ).alias("steps"),
            "bound",
            closed.alias("closed"),
        )

    def _guard(self, hop: int, frontier: DataFrame, frontier_rows: int, edges: DataFrame,
               frame: DataFrame) -> None:
        """Fail before writing a hop whose open paths would exceed ``max_paths``."""
        if frontier_rows * self.max_out_degree <= self.max_paths:
            return
        per_head = frontier.groupBy("head").count().withColumnRenamed("count", "_paths")
        per_origin = edges.groupBy("origin").count().withColumnRenamed("count", "_out")
        bound = (
            per_head.join(per_origin, F.col("head") == F.col("origin"))
            .agg(F.sum(F.col("_paths") * F.col("_out")))
            .first()[0]
        )
        if (bound or 0) <= self.max_paths:
            return
        exact = frame.where(~F.col("closed")).count()
        if exact > self.max_paths:
            raise PathLimitExceeded(
                f"hop {hop} has {exact} open paths, above max_paths={self.max_paths}; "
                "sample fewer edges or raise the limit"
            )

    def _write_hop(self, frame: DataFrame, path: str) -> dict:
        """Write one hop and return its ``open_paths`` and ``loops`` counts.

        The counts are observed while the hop is written. The observation sits
        in the writing (result) stage, whose tasks each merge their metrics
        once, so a retried task is not counted twice. Should the metrics be
        missing, the written table is counted instead.
        """
        seen = Observation(f"hop-{uuid.uuid4().hex}")
        frame.observe(
            seen,
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.col("closed").cast("long")), F.lit(0)).alias("loops"),
        ).write.partitionBy("closed").parquet(path)
        metrics = seen.get
        if metrics.get("rows") is not None and metrics.get("loops") is not None:
            rows, loops = int(metrics["rows"]), int(metrics["loops"])
            return {"open_paths": rows - loops, "loops": loops}
        written = self.spark.read.schema(_HOP_SCHEMA).parquet(path)
        counts = {
            bool(r["closed"]): int(r["n"])
            for r in written.groupBy("closed").agg(F.count(F.lit(1)).alias("n")).collect()
        }
        return {"open_paths": counts.get(False, 0), "loops": counts.get(True, 0)}

    def run(self, edges: DataFrame) -> SearchResult:
        self._check_params()
        edges = self._materialize_edges(edges)
        result = SearchResult(self.spark, self.state)
        frontier = None
        frontier_rows = 0
        hop = 1
        while self.max_hops is None or hop <= self.max_hops:
            done = self._done(f"hop-{hop:05d}")
            if done is None:
                frame = self._hop_frame(hop, frontier, edges, frontier_rows)
                if hop > 1:
                    self._guard(hop, frontier, frontier_rows, edges, frame)
                path = f"{self.state}/hops/{hop:05d}/{uuid.uuid4().hex}"
                done = {"path": path, **self._write_hop(frame, path)}
                if hop == 1 and done["open_paths"] > self.max_paths:
                    raise PathLimitExceeded(
                        f"hop 1 has {done['open_paths']} open paths, above max_paths={self.max_paths}"
                    )
                self._commit(f"hop-{hop:05d}", done)
            result.counts.append(HopCount(hop, done["open_paths"], done["loops"]))
            result._hop_paths[hop] = done["path"]
            if done["open_paths"] > self.max_paths:
                raise PathLimitExceeded(
                    f"hop {hop} has {done['open_paths']} open paths, above max_paths={self.max_paths}"
                )
            if done["open_paths"] == 0:
                break
            frontier = (
                self.spark.read.schema(_HOP_SCHEMA)
                .parquet(done["path"])
                .where(~F.col("closed"))
                .drop("closed")
            )
            frontier_rows = done["open_paths"]
            hop += 1
        return result


def search_loops(
    edges: DataFrame,
    max_hops: int | None = None,
    max_paths: int = DEFAULT_MAX_PATHS,
    state_dir: str | None = None,
) -> SearchResult:
    """Run the loop search and return its hop tables and counts."""
    spark = edges.sparkSession
    state = state_dir or new_state_dir(spark, "loops")
    return _PathSearch(spark, state, max_hops, max_paths, loops_only=True).run(edges)


def find_loops(
    edges: DataFrame,
    max_hops: int | None = None,
    max_paths: int = DEFAULT_MAX_PATHS,
    state_dir: str | None = None,
) -> DataFrame:
    """Every simple, strictly price-rising loop: ``start, hops, steps``.

    ``edges`` needs ``origin, destination, price, quantity``; rows with a null
    endpoint or price are ignored. With ``max_hops`` only loops of at most that
    many edges are listed. Passing a ``state_dir`` that holds a stopped search
    with the same parameters resumes it from its last completed hop.
    """
    if max_hops is not None and max_hops < 2:
        return edges.sparkSession.createDataFrame([], LOOPS)
    return search_loops(edges, max_hops, max_paths, state_dir).loops()


def search_paths(
    edges: DataFrame,
    max_hops: int | None = None,
    max_paths: int = DEFAULT_MAX_PATHS,
    state_dir: str | None = None,
) -> SearchResult:
    """Enumerate every open increasing path (and loop) up to ``max_hops``, without pruning."""
    spark = edges.sparkSession
    state = state_dir or new_state_dir(spark, "paths")
    return _PathSearch(spark, state, max_hops, max_paths, loops_only=False).run(edges)


def increasing_paths(
    edges: DataFrame,
    max_hops: int = 5,
    max_paths: int = DEFAULT_MAX_PATHS,
    state_dir: str | None = None,
) -> DataFrame:
    """Open simple price-rising paths of 1 to ``max_hops`` edges: ``start, head, hops, last_price, steps``."""
    if max_hops < 1:
        return edges.sparkSession.createDataFrame([], PATHS)
    return search_paths(edges, max_hops, max_paths, state_dir).open_paths()


def path_counts_by_hop(
    edges: DataFrame,
    max_paths: int = DEFAULT_MAX_PATHS,
    state_dir: str | None = None,
) -> DataFrame:
    """Open paths and loops per hop depth, from 1 to the deepest non-empty hop."""
    result = search_paths(edges, None, max_paths, state_dir)
    counts = [c for c in result.counts]
    while counts and counts[-1].open_paths == 0 and counts[-1].loops == 0:
        counts.pop()
    result.counts = counts
    return result.count_frame()


def paths_by_vertex(frame: DataFrame, by: str, items: str = "steps") -> DataFrame:
    """Gather ``items`` per ``by`` into one sorted list with its length, duplicates kept.

    The list of a hot vertex is as long as its group, so this is a report for
    users; the search itself never gathers paths.
    """
    return frame.groupBy(by).agg(
        F.sort_array(F.collect_list(items)).alias("_list")
    ).select(by, F.col("_list"), F.size("_list").cast("bigint").alias("n"))
