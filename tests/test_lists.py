"""Reports that gather one list per group, against plain grouping; the loop edges are made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict

from test_guided_loops import SCHEMA, all_loops, made_edges
from tradeflow.functions.pricing import unit_price
from tradeflow.plans import loops, trades


def _descending(item):
    return tuple((value is None, -(value or 0)) for value in item)


def test_price_lists_per_pair(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    rows = spark.read.parquet(f"{tables}/trade_rows.parquet").where("quantity != 0 and origin is not null and destination is not null")
    wanted = defaultdict(list)
    for r in rows.select("origin", "destination", unit_price("price", "quantity").alias("price"), "quantity").collect():
        wanted[r.origin, r.destination].append((r.price, r.quantity))
    got = trades.pair_price_lists(spark, tables).collect()
    assert {(r.origin, r.destination): ([tuple(t) for t in r.trades], r.n) for r in got} == {
        pair: (sorted(items, key=_descending), len(items)) for pair, items in wanted.items()
    }


def test_loop_lists_per_start(spark, scratch):
    """All edges are one graph and all are sampled."""
    rows = [(0, *r[1:]) for r in made_edges(5, files=1, lines=25)]
    numbered = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], f"{SCHEMA}, line_no long")
    numbered.write.parquet(f"{scratch}/price_edges.parquet")
    wanted = defaultdict(list)
    for (_, start, _, steps), times in all_loops(rows).items():
        wanted[start] += [steps] * times

    def ascending(steps):
        return [(v, p, q is not None, q or 0) for v, p, q in steps]

    got = loops.loops_by_start(spark, scratch, fraction=1.0).collect()
    assert len(got) > 1
    assert {r.start: [tuple(tuple(s) for s in steps) for steps in r.loops] for r in got} == {
        start: sorted(found, key=ascending) for start, found in wanted.items()
    }
    assert all(r.n == len(wanted[r.start]) for r in got)
    lengths = {r.hops: r.loops for r in loops.sampled_loop_lengths(spark, scratch, fraction=1.0).collect()}
    assert sum(lengths.values()) == sum(map(len, wanted.values()))
