"""The loop search: hand cases, a brute-force comparison, limits and resuming."""

from __future__ import annotations

import decimal
import os
import uuid
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tradeflow.operators.loops import (
    PathLimitExceeded,
    find_loops,
    increasing_paths,
    path_counts_by_hop,
    search_loops,
)
from tradeflow.plans.loops import (
    loop_corridors,
    loop_length_histogram,
    loop_markups,
    loop_participation,
    loops_through,
)

EDGE_SCHEMA = "origin string, destination string, price decimal(18,2), quantity bigint"


def edges_of(spark, spec: str):
    """``AB1 BC2`` is an edge A to B at price 1 and one B to C at price 2 (quantity 1 each)."""
    rows = [(e[0], e[1], decimal.Decimal(e[2:]), 1) for e in spec.split()]
    return spark.createDataFrame(rows, EDGE_SCHEMA)


def loop_words(df) -> Counter:
    return Counter(
        "-".join([s["vertex"] for s in r["steps"]] + [r["start"]]) for r in df.collect()
    )


@pytest.mark.parametrize(
    "spec, expected",
    [
        ("AB1 BC2 CA3", {"A-B-C-A": 1}),
        ("AB2 BC3 CA1", {"C-A-B-C": 1}),
        ("AB1 BC3 CA2", {}),
        ("AB1 BA2", {"A-B-A": 1}),
        ("AB2 BA2", {}),
        ("AB0 BA2", {}),
        ("AA1 AA2", {}),
        ("AB1 AB2 BA3", {"A-B-A": 2}),
        ("AB1 AB1 BA3", {"A-B-A": 2}),
        ("AB1 BC2 CB3 BA4", {"A-B-A": 1, "B-C-B": 1}),
        ("AB1 BA2 AC3 CA4", {"A-B-A": 1, "A-C-A": 1}),
    ],
)
def test_loop_cases(spark, spec, expected):
    assert loop_words(find_loops(edges_of(spark, spec))) == Counter(expected)


def test_self_edge_inside_a_path_is_no_loop(spark):
    assert loop_words(find_loops(edges_of(spark, "AB1 BB2 BA3"))) == Counter({"A-B-A": 1})
    paths = increasing_paths(edges_of(spark, "AB1 BB2"), max_hops=2).collect()
    assert [(r["start"], r["head"]) for r in paths] == [("A", "B")]


def test_parallel_edges_give_loops_at_their_own_prices(spark):
    loops = find_loops(edges_of(spark, "AB1 AB2 BA3")).collect()
    assert sorted(str(r["steps"][0]["price"]) for r in loops) == ["1.00", "2.00"]


def test_empty_input_gives_typed_empty_result(spark):
    loops = find_loops(spark.createDataFrame([], EDGE_SCHEMA))
    assert loops.count() == 0
    assert [f.name for f in loops.schema.fields] == ["start", "hops", "steps"]


def test_acyclic_graph_has_no_loops(spark):
    assert find_loops(edges_of(spark, "AB1 BC2 CD3 AD4 BD5")).count() == 0


def test_null_endpoints_and_prices_are_ignored(spark):
    rows = [("A", "B", decimal.Decimal(1), 1), ("B", None, decimal.Decimal(2), 1),
            ("B", "A", None, 1), ("B", "A", decimal.Decimal(3), None)]
    loops = find_loops(spark.createDataFrame(rows, EDGE_SCHEMA)).collect()
    assert len(loops) == 1 and loops[0]["steps"][1]["quantity"] is None


def test_max_hops_keeps_short_loops(spark):
    df = edges_of(spark, "AB1 BA2 BC3 CA4 CD5 DB6")
    assert loop_words(find_loops(df, max_hops=2)) == Counter({"A-B-A": 1})
    assert loop_words(find_loops(df)) == Counter({"A-B-A": 1, "A-B-C-A": 1, "B-C-D-B": 1})


def test_max_paths_fails_instead_of_truncating(spark):
    spec = " ".join(f"{a}{b}{p}" for p, (a, b) in enumerate(
        [(x, y) for x in "ABCDE" for y in "ABCDE" if x != y], start=1))
    with pytest.raises(PathLimitExceeded):
        find_loops(edges_of(spark, spec), max_paths=10)


def test_stopped_search_resumes(spark, tmp_path):
    df = edges_of(spark, "AB1 BC2 CD3 DA4 BA5")
    state = str(tmp_path / f"search-{uuid.uuid4().hex}")
    first = search_loops(df, max_hops=2, state_dir=state)
    assert [c.hops for c in first.counts] == [1, 2]
    with pytest.raises(ValueError):
        search_loops(df, max_hops=None, state_dir=state)
    again = search_loops(df, max_hops=2, state_dir=state)
    assert loop_words(again.loops()) == loop_words(first.loops())


def brute_loops(edges):
    """Every loop by depth-first search over edge indices."""
    found = Counter()

    def walk(path):
        last = edges[path[-1]]
        start = edges[path[0]][0]
        for i, e in enumerate(edges):
            if e[0] != last[1] or e[2] <= last[2]:
                continue
            if e[1] == start:
                found["-".join([edges[j][0] for j in path + [i]] + [start])] += 1
                continue
            if e[1] in {edges[j][0] for j in path} or e[1] == e[0]:
                continue
            walk(path + [i])

    for i, e in enumerate(edges):
        if e[2] > 0 and e[0] != e[1]:
            walk([i])
    return found


def brute_paths(edges, max_hops):
    found = Counter()

    def walk(path):
        verts = [edges[j][0] for j in path] + [edges[path[-1]][1]]
        if len(set(verts)) != len(verts):
            return
        found[(tuple(verts), len(path))] += 1
        if len(path) == max_hops:
            return
        last = edges[path[-1]]
        for i, e in enumerate(edges):
            if e[0] == last[1] and e[2] > last[2]:
                walk(path + [i])

    for i, e in enumerate(edges):
        if e[2] > 0:
            walk([i])
    return found


edge_lists = st.lists(
    st.tuples(st.sampled_from("ABCD"), st.sampled_from("ABCD"), st.integers(0, 6)),
    min_size=0,
    max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(edge_lists)
def test_loops_match_brute_force(spark, raw):
    rows = [(a, b, decimal.Decimal(p), 1) for a, b, p in raw]
    got = loop_words(find_loops(spark.createDataFrame(rows, EDGE_SCHEMA)))
    assert got == brute_loops(raw)


@settings(max_examples=8, deadline=None)
@given(edge_lists)
def test_paths_match_brute_force(spark, raw):
    rows = [(a, b, decimal.Decimal(p), 1) for a, b, p in raw]
    paths = increasing_paths(spark.createDataFrame(rows, EDGE_SCHEMA), max_hops=3).collect()
    got = Counter((tuple([s["vertex"] for s in r["steps"]] + [r["head"]]), r["hops"]) for r in paths)
    assert got == brute_paths(raw, 3)


def test_results_do_not_depend_on_partitioning(spark):
    df = edges_of(spark, "AB1 BC2 CA3 AB4 BA5 CB6 BD7 DA8 AC9")
    one = loop_words(find_loops(df.coalesce(1)))
    many = loop_words(find_loops(df.repartition(7)))
    assert one == many and sum(one.values()) > 0


def test_path_counts_per_hop(spark):
    counts = {r["hops"]: (r["open_paths"], r["loops"]) for r in
              path_counts_by_hop(edges_of(spark, "AB1 BC2 CA3")).collect()}
    # Hop 2: A-B-C (1, 2) and B-C-A (2, 3) are open; C-A-B fails (3 > 1). Hop 3: A-B-C-A closes.
    assert counts == {1: (3, 0), 2: (2, 0), 3: (0, 1)}


def test_loop_reports(spark):
    # Loops: A-B-A at (1, 5) and at (4, 5), A-B-C-A at (1, 2, 3), B-C-A-B at (2, 3, 4).
    loops = find_loops(edges_of(spark, "AB1 BC2 CA3 AB4 BA5"))
    assert {r["hops"]: r["loops"] for r in loop_length_histogram(loops).collect()} == {2: 2, 3: 2}
    part = {r["code"]: (r["loops"], r["starts"]) for r in loop_participation(loops).collect()}
    assert part == {"A": (4, 3), "B": (4, 1), "C": (2, 0)}
    through = loops_through(loops, "C").collect()
    assert sorted((r["hops"], r["position"]) for r in through) == [(3, 2), (3, 3)]


def test_loop_markups_hand_case(spark):
    rows = [
        ("A", "B", decimal.Decimal("1.50"), 10),
        ("B", "C", decimal.Decimal("2.00"), None),
        ("C", "A", decimal.Decimal("3.00"), 4),
        ("B", "A", decimal.Decimal("2.50"), 7),
    ]
    got = {
        "-".join(s["vertex"] for s in r["steps"]): (r["first_price"], r["last_price"], round(r["markup"], 6),
                                                    r["bottleneck_quantity"])
        for r in loop_markups(find_loops(spark.createDataFrame(rows, EDGE_SCHEMA))).collect()
    }
    assert got == {
        "A-B": (decimal.Decimal("1.50"), decimal.Decimal("2.50"), round(2.5 / 1.5, 6), 7),
        "A-B-C": (decimal.Decimal("1.50"), decimal.Decimal("3.00"), 2.0, 4),
    }


def brute_markups(edges):
    """(loop word, markup, smallest quantity) of every loop, by depth-first search."""
    found = Counter()

    def walk(path):
        last = edges[path[-1]]
        start = edges[path[0]][0]
        for i, e in enumerate(edges):
            if e[0] != last[1] or e[2] <= last[2]:
                continue
            if e[1] == start:
                steps = [edges[j] for j in path + [i]]
                word = "-".join([x[0] for x in steps] + [start])
                qs = [x[3] for x in steps if x[3] is not None]
                found[(word, round(steps[-1][2] / steps[0][2], 6), min(qs) if qs else None)] += 1
                continue
            if e[1] in {edges[j][0] for j in path} or e[1] == e[0]:
                continue
            walk(path + [i])

    for i, e in enumerate(edges):
        if e[2] > 0 and e[0] != e[1]:
            walk([i])
    return found


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ABCD"),
            st.sampled_from("ABCD"),
            st.integers(0, 6),
            st.one_of(st.none(), st.integers(-3, 9)),
        ),
        max_size=12,
    )
)
def test_loop_markups_match_brute_force(spark, raw):
    rows = [(a, b, decimal.Decimal(p), q) for a, b, p, q in raw]
    got = Counter(
        ("-".join([s["vertex"] for s in r["steps"]] + [r["start"]]), round(r["markup"], 6), r["bottleneck_quantity"])
        for r in loop_markups(find_loops(spark.createDataFrame(rows, EDGE_SCHEMA))).collect()
    )
    assert got == brute_markups(raw)


def test_same_loops_with_and_without_broadcast_edges(spark):
    from tradeflow.session import broadcast_threshold

    df = edges_of(spark, "AB1 BC2 CA3 AB4 BA5 CB6 BD7 DA8 AC9 DC3 CD4")
    with_broadcast = loop_words(find_loops(df))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert broadcast_threshold(spark) == -1
        shuffled = loop_words(find_loops(df))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert shuffled == with_broadcast and sum(shuffled.values()) > 0


def test_broadcast_threshold_units(spark):
    from tradeflow.session import broadcast_threshold

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for text, value in [("10MB", 10 << 20), ("2048", 2048), ("512k", 512 << 10), ("1g", 1 << 30)]:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", text)
            assert broadcast_threshold(spark) == value
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@settings(max_examples=10, deadline=None)
@given(edge_lists)
def test_loop_corridors_match_brute_force(spark, raw):
    rows = [(a, b, decimal.Decimal(p), 1) for a, b, p in raw]
    got = {
        (r["origin"], r["destination"]): r["loops"]
        for r in loop_corridors(find_loops(spark.createDataFrame(rows, EDGE_SCHEMA))).collect()
    }
    want = Counter()
    for word, n in brute_loops(raw).items():
        vertices = word.split("-")
        for a, b in zip(vertices, vertices[1:]):
            want[(a, b)] += n
    assert got == dict(want)


def test_same_loops_when_the_frontier_is_spread_over_many_tasks(spark, monkeypatch):
    import tradeflow.operators.loops as search

    df = edges_of(spark, "AB1 BC2 CA3 AB4 BA5 CB6 BD7 DA8 AC9 DC3 CD4")
    single = loop_words(find_loops(df))
    monkeypatch.setattr(search, "ROWS_PER_TASK", 1)
    spread = loop_words(find_loops(df))
    assert spread == single and sum(spread.values()) > 0


def test_search_state_refuses_other_edges(spark, scratch):
    first = edges_of(spark, "AB1 BC2 CA3")
    assert loop_words(find_loops(first, state_dir=scratch + "/state")) == Counter({"A-B-C-A": 1})
    assert loop_words(find_loops(first.repartition(3), state_dir=scratch + "/state")) == Counter({"A-B-C-A": 1})
    with pytest.raises(ValueError, match="other edges"):
        find_loops(edges_of(spark, "AB1 BA2"), state_dir=scratch + "/state")


def test_round_trips_over_the_sample_tables(spark, data_dir):
    from tradeflow.plans.loops import edge_file_round_trips

    trips = edge_file_round_trips(spark, os.path.join(data_dir, "sf0.01"))
    assert sum(r.round_trips for r in trips.collect()) == 543
