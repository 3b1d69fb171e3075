"""Exact duplicates of texts, found by merging sorted runs of digests in a tree.

Every input partition starts as one run of digests. In each round ``fan_in``
neighbouring runs meet: run ``i`` moves to run ``i // fan_in``, equal digests
are merged, and the better row of each stays. After ``log(partitions)`` rounds
one run is left, spread over all tasks by digest. A text that fills a third of
the corpus is reduced to one row per run before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.staging import staged
from tradeflow.plans.tables import read_table

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """``text`` with every ASCII white-space character deleted; null becomes empty."""
    bare = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        bare = F.replace(bare, F.lit(character), F.lit(""))
    return bare


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int = 16) -> DataFrame:
    """Merge ``n_runs`` digest runs into one: ``digest, check, length, best, members``.

    ``runs`` has ``run, digest, check, length, best, members``. Two rows are the
    same text only when the digest, an independent 64-bit checksum and the
    length all agree. ``best`` is the smallest ``best`` struct of a text and
    ``members`` the number of its rows.
    """
    while True:
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", "digest", "check", "length")
            .agg(F.min("best").alias("best"), F.sum("members").alias("members"))
        )
        n_runs = -(-n_runs // fan_in)
        if n_runs <= 1:
            return runs.drop("run")


def group_exact_copies(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fan_in: int = 16
) -> DataFrame:
    """Assign every row of ``docs`` to the row of its text that stays.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty. Of equal texts, the row with the most characters
    stays, then the one with the smallest id (a null id comes last), then any
    one of fully repeated rows. Other columns of ``docs`` are ignored. An empty
    table gives an empty result.

    Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` (true for exactly one row of each text) and ``text_sha256``.
    """
    text = F.col(text_column)
    digests = staged(
        spark,
        docs.select(
            F.col(id_column).alias("id"),
            F.length(F.coalesce(text, F.lit(""))).alias("n_chars"),
            without_white_space(text).alias("bare"),
        ).select(
            "id",
            F.sha2("bare", 256).alias("digest"),
            F.xxhash64("bare").alias("check"),
            F.length("bare").alias("length"),
            "n_chars",
            F.monotonically_increasing_id().alias("row_id"),
            F.spark_partition_id().alias("run"),
        ),
        "exact-dedup",
    )
    n_runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    best = F.struct(
        (-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), F.col("id"), F.col("row_id")
    )
    runs = digests.select("run", "digest", "check", "length", best.alias("best"), F.lit(1).cast("long").alias("members"))
    merged = staged(spark, merge_runs(runs, n_runs, fan_in), "exact-dedup")
    shared = merged.where("members > 1").select(
        "digest", "check", "length", F.col("best.id").alias("keep_id"), F.col("best.row_id").alias("keep_row"), "members"
    )
    return digests.join(shared, ["digest", "check", "length"], "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("members").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col("row_id"), F.lit(True)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays of all those with the same text."""
    return group_exact_copies(spark, read_table(spark, tables_dir, "documents"))
