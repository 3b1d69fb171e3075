"""Numbering and running sums within groups, without one task per group.

A window ``row_number() over (partition by key order by ...)`` puts each whole
group in one task, so a group holding a third of the rows becomes a third of
the job on one core. Here the rows are range-partitioned on the group key and
the ordering together, which splits a hot group over many partitions. Each
partition numbers its rows locally; a small aggregate of per-partition counts
(one row per group and partition it spans) gives each slice its offset.

The locally numbered rows are materialized once with ``checkpoint()``, so the
count pass and the numbering pass see the same rows in the same partitions
even when executors are lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.session import state_root


def number_within_groups(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    position: str = "position",
    running_sum: str | None = None,
    running_name: str = "running",
) -> DataFrame:
    """Add ``position`` (1-based, by ``order`` within ``keys``) and optionally a running sum.

    ``order`` is a list of sort expressions such as ``F.col('price').desc_nulls_last()``.
    Rows that tie on every ordering expression take consecutive positions in
    either order. The running sum adds ``running_sum`` over positions 1 to the
    current one, one row at a time, so ties never merge.
    """
    spark = df.sparkSession
    state_root(spark)
    key_cols = [F.col(k).asc_nulls_first() for k in keys]
    local = (
        df.repartitionByRange(*key_cols, *order)
        .sortWithinPartitions(*key_cols, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_slice_aggs = [F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")]
    if running_sum:
        per_slice_aggs.append(F.sum(F.col(running_sum)).alias("_s"))
    slices = local.groupBy(*keys, "_part").agg(*per_slice_aggs)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_cols = [
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    ]
    if running_sum:
        slice_cols.append(F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_offset"))
    renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    slices = slices.select(*renamed, F.col("_part").alias("_slice"), "_first", *slice_cols)

    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = local.join(slices, [*cond, F.col("_part") == F.col("_slice")])
    out = joined.select(
        *df.columns,
        "_part",
        "_idx",
        (F.col("_offset") + (F.col("_idx") - F.col("_first")) + 1).cast("int").alias(position),
        *(["_s_offset"] if running_sum else []),
    )
    if running_sum:
        within = Window.partitionBy(*keys, "_part").orderBy("_idx").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        out = out.withColumn(
            running_name, (F.col("_s_offset") + F.sum(F.col(running_sum)).over(within)).cast("bigint")
        ).drop("_s_offset")
    return out.drop("_part", "_idx")
