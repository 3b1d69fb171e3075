"""The guided loop search against a plain recursive search over made-up edges."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from tradeflow.operators.loops import PathLimitExceeded
from tradeflow.plans.loops import stored_graph_loops

SCHEMA = "batch_id long, origin string, destination string, price decimal(18,2), quantity long"


def made_edges(seed, files=3, vertices=7, lines=35):
    """Some with null fields, zero or negative prices, self-edges and repeats."""
    rng, rows = random.Random(seed), []
    for batch in range(files):
        for _ in range(lines):
            o, d = (rng.choice("ABCDEFGH"[:vertices]) if rng.random() > 0.03 else None for _ in range(2))
            price = None if rng.random() < 0.03 else Decimal(rng.randint(-5, 300)) / 100
            rows.append((batch, o, d, price, rng.choice([None, 0, -2, 1, 5, 9, 40])))
        rows.append(rows[-1])
    return rows


def all_loops(rows):
    out = Counter()
    graphs = defaultdict(lambda: defaultdict(list))
    for batch, o, d, price, quantity in rows:
        if None not in (o, d, price) and price > 0 and o != d:
            graphs[batch][o].append((d, price, quantity))

    def go(batch, path, head):
        start = path[0][0]
        for d, price, quantity in graphs[batch].get(head, []):
            if path[-1][1] < price:
                longer = path + ((head, price, quantity),)
                if d == start:
                    out[batch, start, len(longer), longer] += 1
                elif d not in [v for v, _, _ in longer]:
                    go(batch, longer, d)

    for batch in list(graphs):
        for origin, edges in list(graphs[batch].items()):
            for d, price, quantity in edges:
                go(batch, ((origin, price, quantity),), d)
    return out


def bag(loops):
    return Counter((r.batch_id, r.start, r.hops, tuple(tuple(s) for s in r.steps)) for r in loops.collect())


def test_stored_graph_search_counts_only_paths_that_can_close(spark, scratch):
    ends = [("A", "B", 1), ("B", "A", 2)] + [("A", f"X{k}", 1) for k in range(5)]
    rows = [(f"edge {k}", o, d, price, 1) for k, (o, d, price) in enumerate(ends)]
    spark.createDataFrame(rows, "edge_id string, origin string, destination string, price long, quantity long").write.parquet(
        os.path.join(scratch, "graph_edges.parquet")
    )
    assert [(r.start, r.hops) for r in stored_graph_loops(spark, scratch, fraction=1.0, max_paths=3).collect()] == [("A", 2)]
    with pytest.raises(PathLimitExceeded):
        stored_graph_loops(spark, scratch, fraction=1.0, max_paths=0)
