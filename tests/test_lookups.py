"""Loop starts and first returns against plain searches; edges and trades are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from oracle import diff
from test_guided_loops import SCHEMA, all_loops, made_edges
from tradeflow.operators.loop_starts import loop_starts
from tradeflow.operators.returns import first_returns
from tradeflow.plans import trades


@pytest.mark.parametrize("seed,lines", [(1, 35), (2, 60), (6, 12)])
def test_loop_starts_equal_those_of_all_loops(spark, seed, lines):
    rows = made_edges(seed, files=1, lines=lines)
    found = defaultdict(list)
    for _, start, hops, steps in all_loops(rows):
        found[start].append((hops, steps[-1][1]))
    wanted = {s: (min(h for h, _ in f), min(p for _, p in f), max(p for _, p in f)) for s, f in found.items()}
    got = loop_starts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.code: tuple(r)[1:] for r in got} == wanted


def test_no_edges_no_starts(spark):
    assert loop_starts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_first_returns_equal_a_search_over_all_pairs(spark):
    rng = random.Random(8)
    rows = [
        (str(rng.randint(0, 300)), *rng.choice(["AB", "BA", "AC", "CA", "AA"]), dt.date(2020, 1, 1) + dt.timedelta(rng.choice([1, 5, 20, 400]) * rng.randint(0, 9)), Decimal(rng.randint(-3, 40)))
        for _ in range(400)
    ]
    rows += rows[:5]
    wanted = []
    for r in rows:
        backs = [(b[3], b[4], b[0]) for b in rows if b[1:3] == (r[2], r[1]) and b[3] > r[3] and b[4] > r[4]]
        if r[4] > 0 and r[1] != r[2] and backs:
            date, price, ident = min(backs)
            wanted.append((*r, ident, date, price))
    table = spark.createDataFrame(rows, "id string, origin string, destination string, date date, price decimal(18,2)")
    assert sorted(tuple(r) for r in first_returns(table).collect()) == sorted(wanted)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_return_trades_equal_their_statement(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    assert diff(trades.trace_return_trades(spark, tables), trades.TRACE_RETURN_TRADES_SQL, tables) == ""


def test_trades_are_shuffled_without_the_lists_they_look_through(spark, capsys):
    trades = spark.createDataFrame([], "id string, origin string, destination string, date date, price decimal(18,2)")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        first_returns(trades).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\nInput[^:]*: (.*)", capsys.readouterr().out)
    assert len(shuffled) > 3
    assert not [columns for columns in shuffled if "id#" in columns and re.search("days#|months#", columns)]
