"""Loop-search jobs over the edge files, the stored graph and the transaction table.

Every job samples by a hash of the edge's key (see
:mod:`tradeflow.functions.sampling`) before searching, because the number of
price-rising paths grows exponentially with the average out-degree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.formatting import loop_line
from tradeflow.functions.pricing import unit_price
from tradeflow.functions.sampling import batch_line_key, sample_by_key
from tradeflow.operators.guided_loops import loop_steps
from tradeflow.operators.loops import (
    DEFAULT_MAX_PATHS,
    find_loops,
    increasing_paths,
    path_counts_by_hop,
    paths_by_vertex,
    search_loops,
    search_paths,
)
from tradeflow.operators.transactions import drop_zero_quantity, select_transactions
from tradeflow.plans.tables import read_table
from tradeflow.session import new_state_dir
from tradeflow.sources.csv_files import write_loop_report


def sampled_price_edges(
    spark: SparkSession, tables_dir: str, fraction: float = 0.001, seed: int = 9
) -> DataFrame:
    """The hash sample of ``price_edges`` keyed by ``batch_id-line_no``."""
    return sample_by_key(read_table(spark, tables_dir, "price_edges"), batch_line_key(), fraction, seed)


def price_edge_loops(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = 0.001,
    seed: int = 9,
    max_paths: int = DEFAULT_MAX_PATHS,
    state_dir: str | None = None,
) -> DataFrame:
    """Loops on the hash sample of the edge files: ``start, hops, steps``."""
    edges = sampled_price_edges(spark, tables_dir, fraction, seed)
    return find_loops(edges, max_paths=max_paths, state_dir=state_dir)


def detect_loops(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = 0.001,
    seed: int = 9,
    max_paths: int = DEFAULT_MAX_PATHS,
    report_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Sample the edges, find every loop, and write one report line per loop.

    Returns ``start, hops, steps, line``. The report is written as text by the
    executors to ``report_dir`` (a fresh folder under the state root by
    default); a stopped search given the same ``state_dir`` resumes.
    """
    loops = price_edge_loops(spark, tables_dir, fraction, seed, max_paths, state_dir)
    out = loops.withColumn("line", loop_line(F.col("steps")))
    write_loop_report(loops, report_dir or new_state_dir(spark, "loop_report"))
    return out


def format_loops(spark: SparkSession, tables_dir: str, fraction: float = 0.001, seed: int = 9) -> DataFrame:
    """One readable line per loop of the sampled edge files."""
    return detect_loops(spark, tables_dir, fraction, seed).select("line")


def sampled_increasing_paths(
    spark: SparkSession, tables_dir: str, max_hops: int = 5, fraction: float = 0.001, seed: int = 9
) -> DataFrame:
    """Open price-rising simple paths of 1 to ``max_hops`` edges on the sampled edge files."""
    return increasing_paths(sampled_price_edges(spark, tables_dir, fraction, seed), max_hops)


def sampled_path_counts(spark: SparkSession, tables_dir: str, fraction: float = 0.001, seed: int = 9) -> DataFrame:
    """Open paths and loops per hop depth on the sampled edge files."""
    return path_counts_by_hop(sampled_price_edges(spark, tables_dir, fraction, seed))


def loops_by_start(spark: SparkSession, tables_dir: str, fraction: float = 0.001, seed: int = 9) -> DataFrame:
    """Per start country, the sorted list of its loops' step lists and its length."""
    loops = price_edge_loops(spark, tables_dir, fraction, seed)
    return paths_by_vertex(loops, "start").select("start", F.col("_list").alias("loops"), "n")


def open_paths_by_head(
    spark: SparkSession, tables_dir: str, hops: int = 2, fraction: float = 0.001, seed: int = 9
) -> DataFrame:
    """Per head vertex, the sorted list of the open paths of exactly ``hops`` edges."""
    result = search_paths(sampled_price_edges(spark, tables_dir, fraction, seed), max_hops=hops)
    return paths_by_vertex(result.open_paths(hops), "head").select(
        "head", F.col("_list").alias("paths"), "n"
    )


def loop_length_histogram(loops: DataFrame) -> DataFrame:
    """Number of loops per hop count."""
    return loops.groupBy("hops").agg(F.count(F.lit(1)).cast("bigint").alias("loops"))


def sampled_loop_lengths(spark: SparkSession, tables_dir: str, fraction: float = 0.001, seed: int = 9) -> DataFrame:
    """Loop counts by hop count on the sampled edge files."""
    return loop_length_histogram(price_edge_loops(spark, tables_dir, fraction, seed))


def loops_through(loops: DataFrame, code: str) -> DataFrame:
    """Loops with ``code`` among their origins, and the 1-based step where it occurs."""
    pos = F.array_position(F.col("steps.vertex"), F.lit(code)).cast("int")
    return loops.withColumn("position", pos).where(F.col("position") > 0)


def sampled_loops_through(
    spark: SparkSession, tables_dir: str, code: str = "TFR", fraction: float = 0.001, seed: int = 9
) -> DataFrame:
    """Sampled loops that pass through ``code``."""
    return loops_through(price_edge_loops(spark, tables_dir, fraction, seed), code)


def loop_participation(loops: DataFrame) -> DataFrame:
    """Per code: loops passing through it and loops starting at it."""
    visits = loops.select(F.col("start"), F.explode(F.col("steps.vertex")).alias("code"))
    return visits.groupBy("code").agg(
        F.count(F.lit(1)).cast("bigint").alias("loops"),
        F.sum(F.when(F.col("code") == F.col("start"), 1).otherwise(0)).cast("bigint").alias("starts"),
    )


def loop_markups(loops: DataFrame) -> DataFrame:
    """Per loop: opening and closing unit price, their ratio, and the smallest quantity along it.

    ``markup`` is ``last_price / first_price``: how much dearer the last
    trade of the round is than the first. ``bottleneck_quantity`` is the
    smallest non-null quantity of the loop's edges, the volume the whole round
    could carry. Computed per row from the step array, with no shuffle.
    """
    first = F.element_at(F.col("steps"), 1).getField("price")
    last = F.element_at(F.col("steps"), -1).getField("price")
    return loops.select(
        "start",
        "hops",
        "steps",
        first.alias("first_price"),
        last.alias("last_price"),
        (last.cast("double") / first.cast("double")).alias("markup"),
        F.array_min(F.col("steps.quantity")).alias("bottleneck_quantity"),
    )


def round_trip_markups(edges: DataFrame) -> DataFrame:
    """Per ordered pair (start, partner), the price-rising round trips and the largest markup among them.

    A round trip opens with an edge from start to partner and closes with a
    dearer one back; every combination of two edges counts. Edges are counted
    per pair and price first, and a running count by price then gives the
    number of cheaper opposite edges, so no edge is joined with another.
    """
    usable = edges.where((F.col("price") > 0) & (F.col("origin") != F.col("destination")))
    forth = (F.col("origin") < F.col("destination")).cast("long")
    counts = usable.groupBy(
        F.least("origin", "destination").alias("low"), F.greatest("origin", "destination").alias("high"), "price"
    ).agg(F.sum(forth).alias("forth"), F.sum(1 - forth).alias("back"))
    cheaper = Window.partitionBy("low", "high").orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumns({f"{way}_before": F.coalesce(F.sum(way).over(cheaper), F.lit(0)) for way in ("forth", "back")})

    def trips(start: str, partner: str, opening: str, closing: str) -> DataFrame:
        dearest = F.max(F.when(F.col(closing) > 0, F.col("price"))).cast("double")
        cheapest = F.min(F.when(F.col(opening) > 0, F.col("price"))).cast("double")
        return (
            counts.groupBy(F.col(start).alias("start"), F.col(partner).alias("partner"))
            .agg(F.sum(F.col(closing) * F.col(f"{opening}_before")).alias("round_trips"), (dearest / cheapest).alias("top_markup"))
            .where("round_trips > 0")
        )

    return trips("low", "high", "forth", "back").unionByName(trips("high", "low", "back", "forth"))


def edge_file_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-rising round trips between two countries over all edge files."""
    return round_trip_markups(read_table(spark, tables_dir, "price_edges"))


ROUND_TRIP_MARKUPS_SQL = """
SELECT a.origin AS start, a.destination AS partner, CAST(count(*) AS BIGINT) AS round_trips,
       max(CAST(b.price AS DOUBLE) / CAST(a.price AS DOUBLE)) AS top_markup
FROM price_edges a JOIN price_edges b
  ON a.destination = b.origin AND a.origin = b.destination AND a.origin <> a.destination AND 0 < a.price AND a.price < b.price
GROUP BY a.origin, a.destination
"""


def loop_corridors(loops: DataFrame) -> DataFrame:
    """Per directed pair, the number of loops that trade along it.

    Step ``i`` of a loop trades from its vertex to the next step's vertex; the
    last step trades back to the start. A simple loop leaves each vertex once,
    so it uses a pair at most once; loops over parallel edges count apart.
    """
    vertices = F.col("steps.vertex")
    following = F.concat(F.slice(vertices, 2, F.col("hops") - 1), F.array(F.col("start")))
    legs = loops.select(
        F.explode(F.arrays_zip(vertices.alias("origin"), following.alias("destination"))).alias("_leg")
    ).select(F.col("_leg.origin").alias("origin"), F.col("_leg.destination").alias("destination"))
    return legs.groupBy("origin", "destination").agg(F.count(F.lit(1)).cast("bigint").alias("loops"))


def sampled_loop_participation(
    spark: SparkSession, tables_dir: str, fraction: float = 0.001, seed: int = 9
) -> DataFrame:
    """Loop participation per country on the sampled edge files."""
    return loop_participation(price_edge_loops(spark, tables_dir, fraction, seed))


def estimate_loop_count(
    edges: DataFrame,
    key,
    mean_out_degree: float = 2.0,
    samples: int = 4,
    max_paths: int = DEFAULT_MAX_PATHS,
) -> DataFrame:
    """Estimate the loops of the whole edge set from searches on small hash samples.

    A loop of ``k`` edges survives a Bernoulli sample of fraction ``f`` with
    probability ``f**k``, so ``loops_k(sample) / f**k`` is an unbiased
    (Horvitz-Thompson) estimate of the loops of ``k`` edges. The fraction is
    set so that the sample's mean out-degree is ``mean_out_degree``, which keeps
    each search small at any scale; ``samples`` independent seeds are averaged.
    Returns ``hops, samples, fraction, sampled_loops, estimated_loops`` per hop
    count with a loop in some sample.
    """
    spark = edges.sparkSession
    usable = edges.where(F.col("origin").isNotNull() & F.col("destination").isNotNull() & F.col("price").isNotNull())
    stats = usable.agg(
        F.count(F.lit(1)).alias("m"), F.countDistinct("origin").alias("v")
    ).first()
    m, v = int(stats["m"]), int(stats["v"])
    if m == 0:
        return spark.createDataFrame(
            [], "hops int, samples int, fraction double, sampled_loops double, estimated_loops double"
        )
    fraction = min(1.0, mean_out_degree * v / m)
    # All samples are searched at once: each sample's vertices are keyed by its
    # seed ("seed:code"), so paths of different samples never meet, and the
    # per-hop loop counts of the one search are the sums over the samples.
    def tagged(seed: int) -> DataFrame:
        prefix = F.lit(f"{seed}:")
        return sample_by_key(usable, key, fraction, seed).select(
            F.concat(prefix, F.col("origin").cast("string")).alias("origin"),
            F.concat(prefix, F.col("destination").cast("string")).alias("destination"),
            "price",
            "quantity",
        )

    union = tagged(1)
    for seed in range(2, samples + 1):
        union = union.unionByName(tagged(seed))
    counts = [(c.hops, c.loops) for c in search_loops(union, max_paths=max_paths).counts if c.loops > 0]
    rows = [
        (hops, samples, fraction, loops / samples, loops / samples / fraction**hops)
        for hops, loops in counts
    ]
    return spark.createDataFrame(
        rows, "hops int, samples int, fraction double, sampled_loops double, estimated_loops double"
    )


def estimated_edge_file_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated loops of the whole edge files, per hop count."""
    return estimate_loop_count(read_table(spark, tables_dir, "price_edges"), batch_line_key())


def stored_graph_loops(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = 0.001,
    seed: int = 9,
    max_paths: int = DEFAULT_MAX_PATHS,
) -> DataFrame:
    """Loops on a hash sample (by ``edge_id``) of the stored graph's unit-priced edges.

    Only paths that can still close are followed. The search fails when more than
    ``max_paths`` of them are open after some hop.
    """
    edges = read_table(spark, tables_dir, "graph_edges")
    priced = drop_zero_quantity(
        edges.where(
            F.col("edge_id").isNotNull()
            & F.col("origin").isNotNull()
            & F.col("destination").isNotNull()
            & F.col("price").isNotNull()
        )
    ).select("edge_id", "origin", "destination", unit_price("price", "quantity").alias("price"), "quantity")
    sampled = sample_by_key(priced, F.col("edge_id"), fraction, seed).withColumn("graph", F.lit(0))
    return loop_steps(sampled, "graph", max_paths).drop("graph")


def transaction_loops(
    transactions: DataFrame,
    fraction: float = 0.001,
    seed: int = 9,
    max_paths: int = DEFAULT_MAX_PATHS,
    state_dir: str | None = None,
) -> DataFrame:
    """Loops on the hash sample (by ``id``) of unit-priced transactions.

    Rows need ``id, origin, destination, price`` (a total) and ``quantity``;
    null endpoints and prices and null or zero quantities are left out.
    """
    priced = drop_zero_quantity(
        transactions.where(
            F.col("origin").isNotNull() & F.col("destination").isNotNull() & F.col("price").isNotNull()
        )
    ).select("id", "origin", "destination", unit_price("price", "quantity").alias("price"), "quantity")
    sampled = sample_by_key(priced, F.col("id"), fraction, seed)
    return find_loops(sampled, max_paths=max_paths, state_dir=state_dir)


def category_loops(
    spark: SparkSession,
    tables_dir: str,
    category: str = "1201",
    dates: tuple[str | dt.date, str | dt.date] = ("1900-01-01", "2100-12-31"),
    fraction: float = 0.001,
    seed: int = 9,
    max_paths: int = DEFAULT_MAX_PATHS,
) -> DataFrame:
    """Loops within one product category and date range of the transaction table, on a hash sample by id."""
    rows = select_transactions(read_table(spark, tables_dir, "trade_rows"), category, dates)
    return transaction_loops(rows, fraction, seed, max_paths)
