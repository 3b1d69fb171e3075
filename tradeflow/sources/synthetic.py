"""Mock transactions generated on the executors.

Every field is a hash of ``(seed, row number, field name)``, so the same seed
and ``n`` give the same rows on any cluster layout, and no value is drawn on
the driver. With ``c`` codes the destination index is
``(origin + 1 + h mod (c - 1)) mod c``, uniform over the other codes, so origin
and destination never match without a redraw loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_VALUE = 9999


def _h(seed: int, field: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col("id"), F.lit(field))


def _uuid_text(seed: int) -> Column:
    """UUID-shaped lower-case hex; the last 12 digits are the row number, so ids are unique."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    tail = F.lpad(F.lower(F.hex(F.col("id"))), 12, "0")
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("4"), F.substring(digest, 14, 3)),
        F.substring(digest, 17, 4),
        tail,
    )


def generate_transactions(
    spark: SparkSession,
    n: int,
    codes: DataFrame,
    seed: int = 0,
    dates: tuple[str, str] = ("1970-01-01", "2026-12-31"),
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` mock rows ``tid, origin, destination, description, price, quantity, transaction_date``.

    ``codes`` has a ``code`` column; each code is numbered once and looked up
    by a join, which adaptive execution broadcasts when the code table is small.
    """
    code_table = codes.select("code").where(F.col("code").isNotNull()).distinct()
    c = code_table.count()
    if c < 2:
        raise ValueError(f"need at least two country codes, got {c}")
    numbered = code_table.select(
        "code", (F.row_number().over(Window.orderBy("code")) - 1).alias("idx")
    )
    start = dt.date.fromisoformat(dates[0])
    days = (dt.date.fromisoformat(dates[1]) - start).days
    rows = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    o_idx = F.pmod(_h(seed, "origin"), F.lit(c))
    d_idx = F.pmod(o_idx + 1 + F.pmod(_h(seed, "destination"), F.lit(c - 1)), F.lit(c))
    base = rows.select(
        "id",
        _uuid_text(seed).alias("tid"),
        o_idx.alias("_o"),
        d_idx.alias("_d"),
        F.pmod(_h(seed, "price"), F.lit(MAX_VALUE + 1)).alias("price"),
        F.pmod(_h(seed, "quantity"), F.lit(MAX_VALUE + 1)).alias("quantity"),
        F.date_add(F.lit(start), F.pmod(_h(seed, "date"), F.lit(days + 1)).cast("int")).alias(
            "transaction_date"
        ),
    )
    origins = numbered.select(F.col("idx").alias("_o"), F.col("code").alias("origin"))
    dests = numbered.select(F.col("idx").alias("_d"), F.col("code").alias("destination"))
    return base.join(origins, "_o").join(dests, "_d").select(
        "tid",
        "origin",
        "destination",
        F.lit("").alias("description"),
        F.col("price").cast("bigint").alias("price"),
        F.col("quantity").cast("bigint").alias("quantity"),
        "transaction_date",
    )
