"""Transactions from a SQL database over JDBC.

The read is split on ``transaction_date`` into ``num_partitions`` ranges.
Spark's JDBC source adds ``OR transaction_date IS NULL`` to the first range and
leaves the outer ranges open, so rows with null or out-of-range dates are read
too and no row is lost. Category and date filters are DataFrame predicates;
the JDBC source pushes them into each range's ``WHERE`` clause, so the
database does the filtering.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators.transactions import select_transactions


def read_transactions_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "transactions",
    category: str | None = None,
    dates: tuple[str | dt.date, str | dt.date] | None = None,
    num_partitions: int = 8,
    date_bounds: tuple[str, str] = ("1970-01-01", "2030-12-31"),
    **options: str,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel queries, optionally filtered.

    ``date_bounds`` only shapes the split; it never drops rows. Extra
    ``options`` (``user``, ``password``, ``driver``, ``fetchsize``...) go to the
    JDBC source.
    """
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "transaction_date")
        .option("lowerBound", date_bounds[0])
        .option("upperBound", date_bounds[1])
        .option("numPartitions", str(num_partitions))
        .options(**options)
        .load()
    )
    return select_transactions(df, category, dates)
