"""Unit prices round like Python's round(x, 2) on the double quotient."""

from __future__ import annotations

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradeflow.functions.pricing import unit_price

CASES = [
    (10, 3, "3.33"),
    (1, 8, "0.12"),
    (3, 8, "0.38"),
    (107, 40, "2.67"),
    (1, 40, "0.03"),
    (1, 200, "0.01"),
    (1, 1000, "0.00"),
    (0, 5, "0.00"),
    (-7, 2, "-3.50"),
]


def _spark_prices(spark, pairs):
    df = spark.createDataFrame(pairs, "price bigint, quantity bigint")
    return [r[0] for r in df.select(unit_price("price", "quantity")).collect()]


def _python(price, quantity):
    return decimal.Decimal(repr(round(price / quantity, 2))).quantize(decimal.Decimal("0.01"))


def test_half_cent_cases(spark):
    got = _spark_prices(spark, [(p, q) for p, q, _ in CASES])
    assert [str(g) for g in got] == [want for _, _, want in CASES]


def test_zero_and_null_quantity_give_null(spark):
    assert _spark_prices(spark, [(5, 0), (5, None), (None, 3)]) == [None, None, None]


def test_every_half_cent_tie_in_a_range(spark):
    pairs = [(p, q) for q in range(1, 401) for p in range(0, 2000, 7) if (p * 1000 // q) % 10 == 5]
    got = _spark_prices(spark, pairs)
    assert got == [_python(p, q) for p, q in pairs]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99_999), st.integers(1, 9_999)), min_size=1, max_size=50))
def test_matches_python_round(spark, pairs):
    assert _spark_prices(spark, pairs) == [_python(p, q) for p, q in pairs]


def test_stays_in_codegen(spark):
    df = spark.range(10).select(unit_price(F.col("id") * 3, F.col("id") + 1).alias("p"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
