"""CSV readers and writers: exact round trips, record parsing and binding by header name."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import Row
from tradeflow.sources.synthetic import generate_transactions

HEADER = "tid,origin,destination,description,price,quantity,transaction_date"


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_generated_transactions_follow_their_laws(spark):
    codes = spark.createDataFrame([Row(code=c) for c in ["AAA", "AUS", "FRA"]])
    a = generate_transactions(spark, 2000, codes, seed=3)
    b = generate_transactions(spark, 2000, codes, seed=3, num_partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert len(rows) == 2000 and len({r["tid"] for r in rows}) == 2000
    assert all(r["origin"] != r["destination"] for r in rows)
    assert {r["origin"] for r in rows} == {"AAA", "AUS", "FRA"}
    assert all(0 <= r["price"] <= 9999 and 0 <= r["quantity"] <= 9999 for r in rows)
    assert all(r["description"] == "" for r in rows)
    c = generate_transactions(spark, 2000, codes, seed=4).collect()
    assert sorted(c) != sorted(rows)
    with pytest.raises(ValueError):
        generate_transactions(spark, 10, codes.limit(1), seed=1)


def test_codes_with_a_line_break_are_not_well_formed(spark):
    from tradeflow.functions.codes import is_well_formed_code

    rows = spark.createDataFrame([("FRA",), ("FRA\n",), ("fra",), (None,)], "code string")
    assert [r[0] for r in rows.select(is_well_formed_code(rows["code"])).collect()] == [True, False, False, False]
