"""Structured Streaming jobs over arriving transaction rows.

Each job reads the transaction table as a file stream, processes every
micro-batch with built-in operators, and records its progress in a checkpoint
folder. A stopped job restarted with the same ``state_dir`` resumes from its
last committed batch, and its sinks are idempotent per batch, so every source
row counts once. Rows are never dropped for lateness: no watermark is set,
because the running state is keyed by country pair, whose number is bounded by
the number of codes squared rather than by the data.

``run_until_caught_up`` runs a query with ``availableNow``: it processes what
has arrived in bounded batches and stops, which is how a scheduled job keeps a
table current. The same queries run continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradeflow.functions.pricing import UNIT_PRICE_SQL, unit_price
from tradeflow.operators import transactions as T
from tradeflow.operators.edges import prepare_edges
from tradeflow.operators.returns import cheapest_openings
from tradeflow.session import is_file, list_dirs, new_state_dir, path_exists
from tradeflow.sources.graph_store import GraphStore

PAIR = ["origin", "destination"]


def read_arriving(spark: SparkSession, path: str, max_files_per_trigger: int = 64) -> DataFrame:
    """A stream of the Parquet files of ``path``, oldest files first.

    ``path`` is a folder that files arrive in, or one Parquet file; a file is
    streamed as the files of its folder that carry its name.
    """
    schema = spark.read.parquet(path).schema
    reader = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("latestFirst", "false")
    )
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Start ``writer`` with an ``availableNow`` trigger and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- running totals per corridor ------------------------------------------------


def corridor_totals(rows: DataFrame) -> DataFrame:
    """Per directed pair of non-null codes: rows and the sum of non-null quantity (0 if none)."""
    return (
        T.has_endpoints(rows)
        .groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("transactions"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        )
    )


def _latest_batch_table(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    done = [
        name
        for name in list_dirs(spark, folder)
        if name.startswith("batch=")
        and (before is None or int(name.split("=", 1)[1]) < before)
        and path_exists(spark, f"{folder}/{name}/_SUCCESS")
    ]
    if not done:
        return None
    return f"{folder}/{max(done, key=lambda n: int(n.split('=', 1)[1]))}"


def keep_corridor_totals(rows: DataFrame, state_dir: str) -> None:
    """Maintain the corridor totals of a stream in ``state_dir/totals``.

    The aggregation state lives in the checkpoint; after each batch the
    complete totals are written as ``totals/batch=N``. A replayed batch
    rewrites the same folder, so the current table is always the newest
    finished batch folder.
    """
    totals_dir = f"{state_dir}/totals"

    def write_batch(frame: DataFrame, batch_id: int) -> None:
        frame.write.mode("overwrite").parquet(f"{totals_dir}/batch={batch_id}")

    run_until_caught_up(
        corridor_totals(rows)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(write_batch)
    )


def current_corridor_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest totals table kept by :func:`keep_corridor_totals`."""
    latest = _latest_batch_table(spark, f"{state_dir}/totals")
    if latest is None:
        return spark.createDataFrame(
            [], "origin string, destination string, transactions bigint, total_quantity bigint"
        )
    return spark.read.parquet(latest)


def corridor_totals_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the transaction table into per-corridor totals; returns the current totals."""
    state = state_dir or new_state_dir(spark, "corridor_totals_stream")
    keep_corridor_totals(read_arriving(spark, f"{tables_dir.rstrip('/')}/trade_rows.parquet"), state)
    return current_corridor_totals(spark, state)


# -- edges of arriving rows -------------------------------------------------------


def append_prepared_edges(rows: DataFrame, out_dir: str, state_dir: str) -> None:
    """Append the unit-priced edges of a stream to the Parquet folder ``out_dir``.

    The file sink logs each batch's files in ``out_dir/_spark_metadata``, and
    readers of the folder see only logged files, so a replayed batch is never
    read twice.
    """
    run_until_caught_up(
        prepare_edges(rows, keep_id=True)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )


def prepare_edges_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the transaction table into an edge folder; returns the edges written so far."""
    state = state_dir or new_state_dir(spark, "prepare_edges_stream")
    append_prepared_edges(
        read_arriving(spark, f"{tables_dir.rstrip('/')}/trade_rows.parquet"), f"{state}/edges", state
    )
    return spark.read.parquet(f"{state}/edges").select("id", "origin", "destination", "price", "quantity")


# -- importing arriving rows into a graph -----------------------------------------


def import_stream(rows: DataFrame, store: GraphStore, state_dir: str, name: str = "stream") -> None:
    """Import a stream of transactions into ``store``, each batch once.

    Per batch: rows with a null endpoint are quarantined under
    ``quarantine/<name>-<batch>``, new endpoint codes are merged into the
    vertices, then the edges are written as the load ``<name>-<batch>``. Each
    step is idempotent for a replayed batch (the quarantine and the load
    replace their earlier copy; the merge adds only missing codes), and the
    vertices are written before the edges.
    """

    def import_batch(frame: DataFrame, batch_id: int) -> None:
        tag = f"{name}-{batch_id}"
        frame.persist()
        try:
            T.missing_endpoints(frame).write.mode("overwrite").parquet(store.quarantine_path(tag))
            store.load(T.to_stored_edges(T.has_endpoints(frame)), load=tag)
        finally:
            frame.unpersist()

    run_until_caught_up(
        rows.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(
            import_batch
        )
    )


def import_trades_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the transaction table into the stored graph; returns its edges."""
    from tradeflow.plans.graph import EDGE_COLUMNS
    from tradeflow.plans.tables import read_table

    state = state_dir or new_state_dir(spark, "import_trades_stream")
    tables = (read_table(spark, tables_dir, name) for name in ("graph_nodes", "graph_edges"))
    store = GraphStore(spark, f"{state}/graph", *tables)
    import_stream(read_arriving(spark, f"{tables_dir.rstrip('/')}/trade_rows.parquet"), store, state)
    return store.edges().select(*EDGE_COLUMNS)


# -- round trips closed by arriving rows -------------------------------------------


def find_round_trips(rows: DataFrame, state_dir: str) -> None:
    """Append to ``state_dir/trips`` every trade of a stream that closes a price-rising round trip.

    Rows must arrive in the order of ``ingested_at``. All that later batches need to know
    of a corridor is its cheapest trade so far, once over all times before the newest
    and once at the newest, which rows of the next batch may share. Both are written
    per batch under ``state_dir/cheapest``. A batch that is replayed after a stop reads
    what the batch before it left and writes its own folders again.
    """
    spark = rows.sparkSession

    def find_in_batch(frame: DataFrame, batch_id: int) -> None:
        usable = T.drop_zero_quantity(frame.dropna(subset=["id", "origin", "destination", "price", "ingested_at"]))
        price = unit_price("price", "quantity").alias("price")
        trades = usable.select("id", "origin", "destination", F.col("ingested_at").alias("at"), price, F.lit(True).alias("new"))
        if (earlier := _latest_batch_table(spark, f"{state_dir}/cheapest", before=batch_id)) is not None:
            trades = trades.unionByName(spark.read.schema(trades.schema).parquet(earlier))
        trades.persist()
        try:
            cheapest_openings(trades).where("new").drop("new").write.mode("overwrite").parquet(f"{state_dir}/trips/batch={batch_id}")
            newest = trades.agg(F.max("at")).first()[0]
            corridors = trades.where("price > 0").groupBy("origin", "destination", F.col("at") == F.lit(newest))
            kept = corridors.agg(F.min(F.struct("price", "at", "id")).alias("trade"))
            kept.select("trade.id", "origin", "destination", "trade.at", "trade.price", F.lit(False).alias("new")).write.mode(
                "overwrite"
            ).parquet(f"{state_dir}/cheapest/batch={batch_id}")
        finally:
            trades.unpersist()

    run_until_caught_up(rows.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(find_in_batch))


def found_round_trips(spark: SparkSession, state_dir: str) -> DataFrame:
    """The round trips that :func:`find_round_trips` has written so far."""
    trip = "id string, origin string, destination string, at timestamp, price decimal(18,2), opening struct<price: decimal(18,2), at: timestamp, id: string>"
    if not path_exists(spark, f"{state_dir}/trips"):
        return spark.createDataFrame([], trip)
    return spark.read.schema(trip).parquet(f"{state_dir}/trips")


def round_trips_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the transaction table and report each trade that closes a round trip, with its cheapest opening."""
    state = state_dir or new_state_dir(spark, "round_trips_stream")
    find_round_trips(read_arriving(spark, f"{tables_dir.rstrip('/')}/trade_rows.parquet"), state)
    return found_round_trips(spark, state).select(
        "id",
        F.col("at").alias("ingested_at"),
        F.col("price").alias("unit_price"),
        F.col("opening.id").alias("opening_id"),
        F.col("opening.at").alias("opened_at"),
        F.col("opening.price").alias("opening_price"),
    )


ROUND_TRIPS_SQL = f"""
WITH trades AS (
  SELECT id, origin, destination, ingested_at, {UNIT_PRICE_SQL} AS unit_price FROM trade_rows
  WHERE quantity <> 0 AND price IS NOT NULL AND origin <> destination
), numbered AS (SELECT *, row_number() OVER () AS n FROM trades)
SELECT a.id, a.ingested_at, a.unit_price, b.id AS opening_id, b.ingested_at AS opened_at, b.unit_price AS opening_price
FROM numbered a JOIN trades b ON a.origin = b.destination AND a.destination = b.origin
WHERE b.unit_price > 0 AND b.ingested_at < a.ingested_at AND b.unit_price < a.unit_price
QUALIFY row_number() OVER (PARTITION BY a.n ORDER BY b.unit_price, b.ingested_at, b.id) = 1
"""
