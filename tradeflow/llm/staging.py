"""Intermediate tables: written once under the shared state folder, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.session import new_state_dir


def staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder and read it back with the same schema.

    The written table cuts the lineage, is computed once however often it is
    read, and outlives the executors that made it.
    """
    path = new_state_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with as many underscores before it as keep it apart from the columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
