"""Repeatable hash sampling.

``df.sample`` draws different rows when the partitioning changes. Here a row is
kept when the first 8 hex digits of ``md5(seed || ':' || key)``, read as an
unsigned 32-bit integer, are below ``floor(fraction * 2**32)``. The decision
depends only on the key, so it is the same on any cluster layout, rows sharing a
key share it, and a larger fraction keeps a superset.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash32(seed: int | str, key: Column) -> Column:
    """First 8 hex digits of ``md5(seed:key)`` as a bigint in [0, 2**32)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def threshold(fraction: float) -> int:
    """``floor(fraction * 2**32)``, the exclusive upper bound of kept hashes."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return math.floor(fraction * 2**32)


def sample_by_key(df: DataFrame, key: Column, fraction: float, seed: int | str = 9) -> DataFrame:
    """Keep the rows whose key hashes below the fraction; other columns untouched."""
    return df.where(hash32(seed, key) < F.lit(threshold(fraction)))


def batch_line_key() -> Column:
    """Edge key of an edge-file line: ``batch_id-line_no``."""
    return F.concat_ws("-", F.col("batch_id").cast("string"), F.col("line_no").cast("string"))


def lowest_per_group(df: DataFrame, group: str, key: Column, size: int, seed: int | str = 9) -> DataFrame:
    """Keep the ``size`` rows of each group whose ``md5(seed:key)`` is lowest, with their ``chance`` of being kept.

    Rows with a null group are left out. A larger ``size`` keeps a superset, and
    ``1 / chance`` summed over the kept rows of a group gives its number of rows.
    Every task passes on at most ``size`` rows of a group, however large the group.
    """
    rows = df.where(F.col(group).isNotNull())
    lowest = Window.partitionBy(group).orderBy(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))))
    kept = rows.withColumn("_place", F.row_number().over(lowest)).where(F.col("_place") <= size).drop("_place")
    chance = F.least(F.lit(1.0), F.lit(float(size)) / F.count(F.lit(1))).alias("chance")
    return kept.join(rows.groupBy(group).agg(chance), group).select(*df.columns, "chance")
