"""Operators on transaction rows: filters, cleanup, versions and validation.

Every operator keeps codes verbatim: case, padding and unknown codes count as
they are, so nothing here trims or upper-cases a code unless it says so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.codes import is_well_formed_code


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def filter_category(df: DataFrame, category: str) -> DataFrame:
    """Rows whose ``product_category`` equals ``category`` exactly; nulls never match."""
    return df.where(F.col("product_category") == F.lit(category))


def filter_date_range(
    df: DataFrame, start: str | dt.date, end: str | dt.date, column: str = "transaction_date"
) -> DataFrame:
    """Rows dated from ``start`` to ``end``, both ends included; null dates never match."""
    return df.where(F.col(column).between(F.lit(_as_date(start)), F.lit(_as_date(end))))


def select_transactions(
    df: DataFrame,
    category: str | None = None,
    dates: tuple[str | dt.date, str | dt.date] | None = None,
) -> DataFrame:
    """Apply the optional category and inclusive date-range filters of an import."""
    if category is not None:
        df = filter_category(df, category)
    if dates is not None:
        df = filter_date_range(df, *dates)
    return df


def drop_zero_quantity(df: DataFrame) -> DataFrame:
    """Drop rows whose quantity is 0 or null; zero prices and negative values stay."""
    return df.where(F.col("quantity").isNotNull() & (F.col("quantity") != 0))


def to_stored_edges(df: DataFrame, default_unit: str | None = None) -> DataFrame:
    """Project transactions to stored-graph edges; the price stays a total.

    ``transaction_date`` becomes ``date`` and the id becomes ``edge_id``. Rows
    without a ``unit`` column get ``default_unit``.
    """
    unit = F.col("unit") if "unit" in df.columns else F.lit(default_unit).cast("string")
    ident = F.col("id") if "id" in df.columns else F.col("tid")
    return df.select(
        ident.cast("string").alias("edge_id"),
        F.col("origin"),
        F.col("destination"),
        F.col("description"),
        F.col("price").cast("bigint").alias("price"),
        F.col("quantity").cast("bigint").alias("quantity"),
        unit.alias("unit"),
        F.col("transaction_date").cast("date").alias("date"),
    )


def has_endpoints(df: DataFrame) -> DataFrame:
    """Rows with a non-null origin and destination."""
    return df.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())


def missing_endpoints(df: DataFrame) -> DataFrame:
    """Rows with a null origin or destination, which imports quarantine."""
    return df.where(F.col("origin").isNull() | F.col("destination").isNull())


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls equal nulls and text compares exactly.

    ``distinct`` aggregates partially before its shuffle, so a row repeated a
    million times costs one row per map task on the wire.
    """
    return df.distinct()


def latest_version(df: DataFrame) -> DataFrame:
    """Per id, the row with the greatest ``ingested_at``; ties by greatest price, then quantity.

    Nulls sort lowest. This is a ``max`` over a struct led by the ordering
    columns, a hash aggregate with map-side partial aggregation, so an id
    delivered very many times never gathers in one task.
    """
    lead = ["ingested_at", "price", "quantity"]
    rest = [c for c in df.columns if c not in lead and c != "id"]
    packed = F.struct(*[F.col(c) for c in lead + rest]).alias("_v")
    return df.groupBy("id").agg(F.max(packed).alias("_v")).select(
        *[F.col("id") if c == "id" else F.col(f"_v.{c}") for c in df.columns]
    )


def conflicting_ids(df: DataFrame) -> DataFrame:
    """Ids delivered in two or more distinct versions, with version and row counts."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        versions.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_rows").cast("bigint").alias("rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "id",
            F.col("versions").cast("bigint").alias("versions"),
            "rows",
            "first_ingested_at",
            "last_ingested_at",
        )
    )


def flag_valid(df: DataFrame) -> DataFrame:
    """Add ``valid``: id, price, quantity and date present; both codes three upper-case letters and different."""
    valid = (
        F.col("id").isNotNull()
        & F.col("price").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("transaction_date").isNotNull()
        & is_well_formed_code(F.col("origin"))
        & is_well_formed_code(F.col("destination"))
        & F.coalesce(F.col("origin") != F.col("destination"), F.lit(False))
    )
    return df.withColumn("valid", F.coalesce(valid, F.lit(False)))


def late_rows(df: DataFrame, days: int = 30) -> DataFrame:
    """Rows that arrived more than ``days`` days after their trade date.

    Lateness is the UTC calendar date of ``ingested_at`` minus
    ``transaction_date``, computed from epoch seconds so it does not depend on
    the session time zone.
    """
    arrival_day = F.floor(F.unix_seconds(F.col("ingested_at")) / F.lit(86400))
    lateness = (arrival_day - F.unix_date(F.col("transaction_date"))).cast("int")
    return (
        df.where(F.col("transaction_date").isNotNull())
        .select("id", "transaction_date", "ingested_at", lateness.alias("lateness_days"))
        .where(F.col("lateness_days") > F.lit(days))
    )
