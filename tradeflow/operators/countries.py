"""Per-country and per-corridor trade statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.codes import cleaned_code
from tradeflow.operators.transactions import has_endpoints


def partner_counts(transactions: DataFrame) -> DataFrame:
    """Per origin: the exact number of distinct destinations and the row count.

    Distinct pairs are counted first (``groupBy`` origin, destination with
    partial aggregation), so a hot origin contributes one row per partner.
    """
    pairs = has_endpoints(transactions).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return pairs.groupBy("origin").agg(
        F.count(F.lit(1)).cast("bigint").alias("partners"),
        F.sum("_n").cast("bigint").alias("transactions"),
    )


def approx_partner_counts(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per origin: a HyperLogLog++ estimate of distinct destinations (relative error ``rsd``)."""
    return (
        has_endpoints(transactions)
        .groupBy("origin")
        .agg(F.approx_count_distinct("destination", rsd).cast("double").alias("partners"))
    )


def reciprocal_corridors(transactions: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` traded in both directions, with the row count each way."""
    rows = has_endpoints(transactions).where(F.col("origin") != F.col("destination"))
    a = F.least("origin", "destination")
    b = F.greatest("origin", "destination")
    forward = F.col("origin") == a
    return (
        rows.groupBy(a.alias("code_a"), b.alias("code_b"))
        .agg(
            F.sum(F.when(forward, 1).otherwise(0)).cast("bigint").alias("a_to_b"),
            F.sum(F.when(forward, 0).otherwise(1)).cast("bigint").alias("b_to_a"),
        )
        .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
    )


def country_trade_totals(transactions: DataFrame) -> DataFrame:
    """Per code: rows and quantities sold (as origin) and bought (as destination)."""
    q = F.coalesce(F.col("quantity"), F.lit(0))
    sides = transactions.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("origin").alias("code"),
                    F.lit(1).alias("ex"),
                    F.lit(0).alias("im"),
                    q.alias("exq"),
                    F.lit(0).cast("bigint").alias("imq"),
                ),
                F.struct(
                    F.col("destination").alias("code"),
                    F.lit(0).alias("ex"),
                    F.lit(1).alias("im"),
                    F.lit(0).cast("bigint").alias("exq"),
                    q.alias("imq"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    return (
        sides.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.sum("ex").cast("bigint").alias("exports"),
            F.sum("im").cast("bigint").alias("imports"),
            F.sum("exq").cast("bigint").alias("export_quantity"),
            F.sum("imq").cast("bigint").alias("import_quantity"),
        )
    )


def unknown_codes(transactions: DataFrame, countries: DataFrame) -> DataFrame:
    """Endpoint texts that are no known code, how often they occur, and whether cleanup fixes them."""
    known = countries.select("code").distinct()
    ends = transactions.select(F.explode(F.array("origin", "destination")).alias("code")).where(
        F.col("code").isNotNull()
    )
    counted = ends.groupBy("code").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    unknown = counted.join(known, "code", "left_anti")
    fixes = known.select(F.col("code").alias("_fixed"), F.lit(True).alias("_hit"))
    return (
        unknown.join(fixes, cleaned_code(F.col("code")) == F.col("_fixed"), "left")
        .select("code", "occurrences", F.coalesce(F.col("_hit"), F.lit(False)).alias("fixable"))
    )
