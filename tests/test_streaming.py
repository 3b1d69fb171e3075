"""Streaming jobs: rows arrive in several files across stops and restarts; each counts once."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import _norm, diff, duck_bag
from tradeflow.functions.pricing import unit_price
from tradeflow.sources.graph_store import GraphStore
from tradeflow.streaming.trades import (
    ROUND_TRIPS_SQL,
    append_prepared_edges,
    current_corridor_totals,
    find_round_trips,
    found_round_trips,
    import_stream,
    keep_corridor_totals,
    read_arriving,
    round_trips_stream,
)


@pytest.fixture(scope="module")
def parts(spark, data_dir):
    """The odd-rows transaction table cut into three arrival waves by ingestion time."""
    rows = spark.read.parquet(os.path.join(data_dir, "odd", "trade_rows.parquet"))
    wave = F.ntile(3).over(Window.orderBy("ingested_at", "id"))
    waved = rows.withColumn("_wave", wave).cache()
    return [waved.where(F.col("_wave") == w).drop("_wave") for w in (1, 2, 3)], rows


def _arrive(frame, folder):
    frame.coalesce(2).write.mode("append").parquet(folder)


def _bag(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def test_corridor_totals_survive_a_restart(spark, parts, scratch):
    waves, rows = parts
    folder, state = f"{scratch}/arriving", f"{scratch}/state"
    _arrive(waves[0], folder)
    keep_corridor_totals(read_arriving(spark, folder), state)
    for w in waves[1:]:
        _arrive(w, folder)
    keep_corridor_totals(read_arriving(spark, folder), state)
    keep_corridor_totals(read_arriving(spark, folder), state)

    expected = Counter()
    quantity = Counter()
    for r in rows.collect():
        if r.origin is not None and r.destination is not None:
            expected[(r.origin, r.destination)] += 1
            quantity[(r.origin, r.destination)] += r.quantity or 0
    got = {(r.origin, r.destination): (r.transactions, r.total_quantity)
           for r in current_corridor_totals(spark, state).collect()}
    assert got == {k: (n, quantity[k]) for k, n in expected.items()}


def test_prepared_edges_are_written_once_across_restarts(spark, parts, scratch):
    waves, rows = parts
    folder, state, out = f"{scratch}/arriving", f"{scratch}/state", f"{scratch}/edges"
    _arrive(waves[0], folder)
    append_prepared_edges(read_arriving(spark, folder), out, state)
    _arrive(waves[1], folder)
    append_prepared_edges(read_arriving(spark, folder), out, state)
    _arrive(waves[2], folder)
    append_prepared_edges(read_arriving(spark, folder), out, state)
    append_prepared_edges(read_arriving(spark, folder), out, state)

    got = spark.read.parquet(out).select("id", "origin", "destination", "price", "quantity")
    want = rows.where(F.col("quantity").isNotNull() & (F.col("quantity") != 0)).select(
        "id", "origin", "destination", unit_price("price", "quantity").alias("price"), "quantity"
    )
    assert _bag(got) == _bag(want)


def test_imported_rows_land_once_with_their_vertices(spark, parts, data_dir, scratch):
    waves, rows = parts
    tables = os.path.join(data_dir, "odd")
    nodes = spark.read.parquet(f"{tables}/graph_nodes.parquet")
    edges = spark.read.parquet(f"{tables}/graph_edges.parquet")
    store = GraphStore(spark, f"{scratch}/graph")
    store.replace(nodes, edges)
    folder, state = f"{scratch}/arriving", f"{scratch}/state"
    _arrive(waves[0], folder)
    import_stream(read_arriving(spark, folder), store, state)
    for w in waves[1:]:
        _arrive(w, folder)
    import_stream(read_arriving(spark, folder), store, state)
    import_stream(read_arriving(spark, folder), store, state)

    cols = ["edge_id", "origin", "destination", "description", "price", "quantity", "unit", "date"]
    imported = rows.where(F.col("origin").isNotNull() & F.col("destination").isNotNull()).select(
        F.col("id").alias("edge_id"), "origin", "destination", "description", "price", "quantity", "unit",
        F.col("transaction_date").alias("date"),
    )
    assert _bag(store.edges().select(*cols)) == _bag(edges.select(*cols)) + _bag(imported)

    codes = Counter(r.code for r in store.vertices().collect())
    assert max(codes.values()) == 1
    want_codes = {r.code for r in nodes.collect()}
    want_codes |= {r.origin for r in imported.collect()} | {r.destination for r in imported.collect()}
    assert set(codes) == want_codes


def test_round_trips_found_in_waves_equal_those_of_the_whole_table(spark, parts, data_dir, scratch):
    waves, _ = parts
    folder, state = f"{scratch}/arriving", f"{scratch}/state"
    for wave in waves:
        _arrive(wave, folder)
        find_round_trips(read_arriving(spark, folder), state)
    assert len([name for name in os.listdir(f"{state}/trips") if name.startswith("batch=")]) == 3
    columns = ["id", "at", "price", "opening.id", "opening.at", "opening.price"]
    in_waves = found_round_trips(spark, state).select(*columns)
    tables = os.path.join(data_dir, "odd")
    _, wanted = duck_bag(ROUND_TRIPS_SQL, tables)
    assert _bag(in_waves) == wanted
    assert diff(round_trips_stream(spark, tables), ROUND_TRIPS_SQL, tables) == ""
