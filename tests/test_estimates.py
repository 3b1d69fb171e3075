"""Approximate answers stay within their stated error; the loop estimate is exact on a full sample."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tradeflow.functions.sampling import batch_line_key
from tradeflow.plans.loops import estimate_loop_count
from tradeflow.plans.trades import approx_pair_price_quantiles, approx_partner_counts, corridor_price_drift

UNIT = "CAST(printf('%.2f', CAST(price AS DOUBLE) / quantity) AS DECIMAL(18,2))"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partner_estimates_within_five_percent(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    exact = dict(
        duckdb.sql(
            f"SELECT origin, count(DISTINCT destination) FROM '{tables}/trade_rows.parquet' "
            "WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin"
        ).fetchall()
    )
    got = {r.origin: r.partners for r in approx_partner_counts(spark, tables).collect()}
    assert set(got) == set(exact)
    for origin, n in exact.items():
        assert abs(got[origin] - n) <= 0.05 * n, (origin, got[origin], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_within_one_percent_of_rank(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    prices = defaultdict(list)
    for o, d, p in duckdb.sql(
        f"SELECT origin, destination, {UNIT} FROM '{tables}/trade_rows.parquet' "
        "WHERE origin IS NOT NULL AND destination IS NOT NULL AND price IS NOT NULL "
        "AND quantity IS NOT NULL AND quantity <> 0"
    ).fetchall():
        prices[(o, d)].append(p)
    got = approx_pair_price_quantiles(spark, tables).collect()
    assert {(r.origin, r.destination) for r in got} == set(prices)
    for r in got:
        values = sorted(prices[(r.origin, r.destination)])
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - slack <= exact_rank <= hi + slack, (r, q)


def _edges(spark, rows):
    return spark.createDataFrame(
        [(1, i, o, d, Decimal(p), 1) for i, (o, d, p) in enumerate(rows)],
        "batch_id bigint, line_no bigint, origin string, destination string, price decimal(18,2), quantity bigint",
    )


def test_estimate_is_exact_when_the_sample_is_everything(spark):
    rows = [("a", "b", 1), ("b", "a", 2), ("b", "c", 3), ("c", "a", 4), ("a", "c", 2), ("c", "b", 5)]
    est = estimate_loop_count(_edges(spark, rows), batch_line_key(), mean_out_degree=100.0, samples=2)
    got = {r.hops: (r.fraction, r.estimated_loops) for r in est.collect()}
    # Two hops: a-b-a (1, 2), a-c-a (2, 4), b-c-b (3, 5). Three hops: a-b-c-a (1, 3, 4).
    assert got == {2: (1.0, 3.0), 3: (1.0, 1.0)}


def test_estimate_is_close_on_many_disjoint_loops(spark):
    rows = []
    for i in range(4000):
        rows += [(f"u{i}", f"v{i}", 1), (f"v{i}", f"u{i}", 2)]
    est = estimate_loop_count(_edges(spark, rows), batch_line_key(), mean_out_degree=0.5, samples=4)
    (r,) = est.collect()
    assert r.hops == 2 and r.fraction == pytest.approx(0.5)
    assert abs(r.estimated_loops - 4000) < 0.1 * 4000


def test_empty_edges_estimate_nothing(spark):
    est = estimate_loop_count(_edges(spark, []).where(F.lit(False)), batch_line_key())
    assert est.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_price_drift(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    prices = defaultdict(list)
    for o, d, m, p in duckdb.sql(
        f"SELECT origin, destination, CAST(date_trunc('month', transaction_date) AS DATE), {UNIT} "
        f"FROM '{tables}/trade_rows.parquet' WHERE origin IS NOT NULL AND destination IS NOT NULL "
        "AND price IS NOT NULL AND quantity IS NOT NULL AND quantity <> 0 AND transaction_date IS NOT NULL"
    ).fetchall():
        prices[(o, d, m)].append(p)
    got = corridor_price_drift(spark, tables).collect()
    assert {(r.origin, r.destination, r.month) for r in got} == set(prices)
    months = defaultdict(list)
    for r in got:
        months[(r.origin, r.destination)].append(r)
        values = sorted(prices[(r.origin, r.destination, r.month)])
        n = len(values)
        assert r.n == n
        rank = math.ceil(0.5 * n)
        slack = max(1, math.ceil(0.01 * n))
        lo = values.index(r.median_price) + 1
        hi = n - values[::-1].index(r.median_price)
        assert lo - slack <= rank <= hi + slack
    for rows in months.values():
        rows.sort(key=lambda r: r.month)
        assert rows[0].prev_month is None and rows[0].change is None
        for before, now in zip(rows, rows[1:]):
            assert now.prev_month == before.month
            assert now.change == now.median_price - before.median_price
