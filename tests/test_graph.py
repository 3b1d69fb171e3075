"""Graph loads, vertex merges, endpoint checks and upserts."""

from __future__ import annotations

import datetime as dt
import os

from tradeflow.operators import graph as G
from tradeflow.operators.reconcile import reconcile_edges
from tradeflow.schemas import STORED_EDGES
from tradeflow.sources.graph_store import GraphStore

EDGE = "edge_id string, origin string, destination string, description string, price bigint, quantity bigint, unit string, date date"


def batch(spark, pairs, ids=None):
    ids = ids or [f"e{i}" for i in range(len(pairs))]
    return spark.createDataFrame(
        [(i, o, d, "", 10, 1, "kg", dt.date(2020, 1, 1)) for i, (o, d) in zip(ids, pairs)], EDGE
    )


def fresh_store(spark, scratch):
    store = GraphStore(spark, f"{scratch}/graph")
    store.replace(spark.createDataFrame([("FRA",)], "code string"), spark.createDataFrame([], STORED_EDGES))
    return store


PAIRS = [("FRA", "DEU"), ("FRA", "DEU"), ("DEU", "ESP")]


def test_loading_once_and_twice(spark, scratch):
    store = fresh_store(spark, scratch)
    store.load(batch(spark, PAIRS))
    assert sorted(r[0] for r in store.vertices().select("code").collect()) == ["DEU", "ESP", "FRA"]
    assert store.edges().count() == 3
    store.load(batch(spark, PAIRS))
    assert store.vertices().count() == 3
    assert store.edges().count() == 6


def test_a_named_load_is_written_once(spark, scratch):
    store = fresh_store(spark, scratch)
    store.load(batch(spark, PAIRS), load="b1")
    store.load(batch(spark, PAIRS), load="b1")
    assert store.edges().count() == 3


def test_matching_endpoints_alone_keeps_nothing(spark):
    vertices = spark.createDataFrame([("FRA",)], "code string")
    assert G.match_endpoints(batch(spark, PAIRS), vertices).count() == 0
    unmatched = G.unmatched_endpoints(batch(spark, PAIRS), vertices).collect()
    assert len(unmatched) == 3
    assert [(r["missing_origin"], r["missing_destination"]) for r in unmatched].count((False, True)) == 2


def test_degrees_add_missing_endpoints_and_keep_isolated_vertices(spark):
    vertices = spark.createDataFrame([("FRA",), ("ITA",)], "code string")
    edges = batch(spark, PAIRS + [("ESP", "ESP"), (None, "FRA")])
    got = {r["code"]: (r["stored"], r["out_edges"], r["in_edges"]) for r in
           G.vertex_degrees(vertices, edges).collect()}
    assert got == {
        "FRA": (True, 2, 1),
        "ITA": (True, 0, 0),
        "DEU": (False, 1, 2),
        "ESP": (False, 1, 2),
    }


def test_merge_is_idempotent(spark):
    vertices = spark.createDataFrame([("FRA",)], "code string")
    merged = G.merge_vertices(vertices, batch(spark, PAIRS))
    assert {r["code"]: r["is_new"] for r in merged.collect()} == {"FRA": False, "DEU": True, "ESP": True}
    again = G.merge_vertices(merged.select("code"), batch(spark, PAIRS))
    assert not any(r["is_new"] for r in again.collect())


def test_upsert_replaces_by_id_and_reruns_to_the_same_table(spark, scratch):
    store = fresh_store(spark, scratch)
    store.load(batch(spark, PAIRS, ids=["a", "a", None]))
    updates = batch(spark, [("ITA", "FRA"), ("FRA", "ESP")], ids=["a", "b"])
    store.upsert_edges(updates)
    first = sorted(store.edges().drop("loaded_at").collect(), key=str)
    assert sorted((r["edge_id"] or "", r["origin"]) for r in first) == [("", "DEU"), ("a", "ITA"), ("b", "FRA")]
    store.upsert_edges(updates)
    assert sorted(store.edges().drop("loaded_at").collect(), key=str) == first
    assert "ITA" in {r[0] for r in store.vertices().select("code").collect()}


def test_repeated_edges_count_copies(spark):
    edges = batch(spark, PAIRS + [("FRA", "DEU")], ids=["x", "x", "y", "x"])
    got = [(r["edge_id"], r["copies"]) for r in G.repeated_edges(edges).collect()]
    assert got == [("x", 3)]


def test_a_named_load_repeated_after_an_upsert_stays_single(spark, scratch):
    store = fresh_store(spark, scratch)
    store.load(batch(spark, [("FRA", "DEU")], ["a"]), load="batch-1")
    store.upsert_edges(batch(spark, [("DEU", "ESP")], ["b"]))
    store.load(batch(spark, [("FRA", "DEU")], ["a"]), load="batch-1")
    assert store.edges().count() == 2
    store.upsert_edges(batch(spark, [("DEU", "FRA")], ["b"]))
    store.load(batch(spark, [("FRA", "DEU")], ["a"]), load="batch-1")
    store.load(batch(spark, [("FRA", "ESP")], ["c"]), load="batch-2")
    assert sorted(r[0] for r in store.edges().select("edge_id").collect()) == ["a", "b", "c"]


def test_a_load_stopped_midway_is_complete_after_an_upsert_and_its_replay(spark, scratch):
    store = fresh_store(spark, scratch)
    store.load(batch(spark, [("FRA", "DEU")], ["a"]), load="batch-1")
    os.makedirs(f"{store.edges_path}/load=batch-2")
    store.upsert_edges(batch(spark, [("DEU", "ESP")], ["b"]))
    store.load(batch(spark, [("FRA", "ESP")], ["c"]), load="batch-2")
    assert sorted(r[0] for r in store.edges().select("edge_id").collect()) == ["a", "b", "c"]


def test_an_upsert_that_empties_a_load_leaves_no_old_edge(spark, scratch):
    store = fresh_store(spark, scratch)
    store.load(batch(spark, PAIRS[:1], ["a"]), load="first")
    store.load(batch(spark, PAIRS[:1], ["a"]), load="second")
    store.upsert_edges(batch(spark, [("ITA", "ESP")], ["a"]))
    assert [(r.edge_id, r.origin) for r in store.edges().collect()] == [("a", "ITA")]


def test_loads_leave_given_tables_alone(spark, scratch):
    given = batch(spark, PAIRS)
    store = GraphStore(spark, f"{scratch}/graph", spark.createDataFrame([("FRA",)], "code string"), given)
    assert store.edges().count() == 3
    store.load(batch(spark, [("ITA", "FRA")], ["x"]))
    assert store.edges().count() == 4
    assert sorted(r.code for r in store.vertices().collect()) == ["FRA", "ITA"]
    assert [r.edge_id for r in spark.read.parquet(store.edges_path).collect()] == ["x"]


def test_every_status_of_a_stored_edge(spark):
    day, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)

    def trade(ident, origin, price, at):
        return (ident, origin, "DEU", "", price, 1, "kg", dt.date(2020, 1, 1), at)

    rows = [trade("current", "FRA", 10, new), trade("current", "FRA", 9, day), trade("outdated", "FRA", 11, new), trade("outdated", "FRA", 10, day)]
    rows += [trade("missing", "FRA", 10, day), trade("blocked", None, 10, new), trade("blocked", "FRA", 10, day)]
    schema = EDGE.replace("edge_id", "id").replace(" date date", " transaction_date date") + ", ingested_at timestamp"
    transactions = spark.createDataFrame(rows + rows[:3], schema)
    stored = batch(spark, [("FRA", "DEU")] * 6, ["current", "current", "outdated", "blocked", "unknown", None])
    got = {r.id: (r.stored, r.status) for r in reconcile_edges(transactions, stored).collect()}
    counts = {"current": 2, "outdated": 1, "missing": 0, "blocked": 1, "unknown": 1}
    assert got == {status: (n, status) for status, n in counts.items()}
