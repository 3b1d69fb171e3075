"""Jobs over the transaction table ``trade_rows``: statistics, cleanup and edge preparation.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the work is
planned by Catalyst from the operators in :mod:`tradeflow.operators`. Beside
each job sits a DuckDB statement over a view named ``trade_rows`` that states
the same result, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.pricing import UNIT_PRICE_SQL, unit_price
from tradeflow.operators import countries as C
from tradeflow.operators import transactions as T
from tradeflow.operators.edges import (
    corridor_summary as corridor_summary_of,
    monthly_price_drift,
    number_within_pair,
    pair_price_lists as pair_price_lists_of,
    pair_price_quantiles,
    prepare_edges,
)
from tradeflow.operators.returns import first_returns
from tradeflow.plans.tables import read_table
from tradeflow.session import new_state_dir

def trade_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_rows")


def country_partner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct destinations and rows per selling country."""
    return C.partner_counts(trade_rows(spark, tables_dir))


COUNTRY_PARTNER_COUNTS_SQL = """
SELECT origin, CAST(count(DISTINCT destination) AS BIGINT) AS partners,
       CAST(count(*) AS BIGINT) AS transactions
FROM trade_rows WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin
"""


def approx_partner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct destinations per selling country (1% relative error)."""
    return C.approx_partner_counts(trade_rows(spark, tables_dir), rsd=0.01)


def approx_pair_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile unit price per directed pair."""
    rows = T.has_endpoints(trade_rows(spark, tables_dir)).where(F.col("price").isNotNull())
    return pair_price_quantiles(prepare_edges(rows))


def corridor_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directed pair and month: trades, approximate median unit price, and change from the previous month."""
    edges = T.drop_zero_quantity(trade_rows(spark, tables_dir)).select(
        "origin",
        "destination",
        unit_price("price", "quantity").alias("price"),
        F.col("transaction_date").alias("date"),
    )
    return monthly_price_drift(edges)


def corridor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, quantity, value and unit-price range per directed pair."""
    return corridor_summary_of(trade_rows(spark, tables_dir))


CORRIDOR_SUMMARY_SQL = f"""
SELECT origin, destination, CAST(count(*) AS BIGINT) AS transactions,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(sum(price) AS BIGINT) AS total_price,
       min({UNIT_PRICE_SQL}) AS min_unit_price,
       max({UNIT_PRICE_SQL}) AS max_unit_price
FROM trade_rows WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination
"""


def country_trade_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and quantities sold and bought per code."""
    return C.country_trade_totals(trade_rows(spark, tables_dir))


COUNTRY_TRADE_TOTALS_SQL = """
WITH sides AS (
  SELECT origin AS code, 1 AS ex, 0 AS im, coalesce(quantity, 0) AS exq, 0 AS imq FROM trade_rows
  UNION ALL
  SELECT destination, 0, 1, 0, coalesce(quantity, 0) FROM trade_rows
)
SELECT code, CAST(sum(ex) AS BIGINT) AS exports, CAST(sum(im) AS BIGINT) AS imports,
       CAST(sum(exq) AS BIGINT) AS export_quantity, CAST(sum(imq) AS BIGINT) AS import_quantity
FROM sides WHERE code IS NOT NULL GROUP BY code
"""


def reciprocal_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs traded both ways, with the row count each way."""
    return C.reciprocal_corridors(trade_rows(spark, tables_dir))


RECIPROCAL_CORRIDORS_SQL = """
WITH r AS (
  SELECT least(origin, destination) AS a, greatest(origin, destination) AS b,
         origin = least(origin, destination) AS fwd
  FROM trade_rows
  WHERE origin IS NOT NULL AND destination IS NOT NULL AND origin <> destination
)
SELECT a AS code_a, b AS code_b,
       CAST(count(*) FILTER (WHERE fwd) AS BIGINT) AS a_to_b,
       CAST(count(*) FILTER (WHERE NOT fwd) AS BIGINT) AS b_to_a
FROM r GROUP BY a, b
HAVING count(*) FILTER (WHERE fwd) > 0 AND count(*) FILTER (WHERE NOT fwd) > 0
"""


def unknown_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoint texts that are no known country code, with counts and whether cleanup fixes them."""
    return C.unknown_codes(trade_rows(spark, tables_dir), read_table(spark, tables_dir, "countries"))


UNKNOWN_COUNTRY_CODES_SQL = """
WITH ends AS (
  SELECT origin AS code FROM trade_rows UNION ALL SELECT destination FROM trade_rows
), counted AS (
  SELECT code, CAST(count(*) AS BIGINT) AS occurrences FROM ends
  WHERE code IS NOT NULL GROUP BY code
)
SELECT c.code, c.occurrences,
       EXISTS (SELECT 1 FROM countries k
               WHERE k.code = upper(regexp_replace(c.code, '^\\s+|\\s+$', '', 'g'))) AS fixable
FROM counted c
WHERE NOT EXISTS (SELECT 1 FROM countries k WHERE k.code = c.code)
"""


def late_trade_rows(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Rows that arrived more than ``days`` days after their trade date."""
    return T.late_rows(trade_rows(spark, tables_dir), days)


LATE_TRADE_ROWS_SQL = """
SELECT id, transaction_date, ingested_at,
       CAST(CAST(ingested_at AS DATE) - transaction_date AS INTEGER) AS lateness_days
FROM trade_rows
WHERE transaction_date IS NOT NULL AND CAST(ingested_at AS DATE) - transaction_date > 30
"""


def conflicting_trade_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered in two or more differing versions."""
    return T.conflicting_ids(trade_rows(spark, tables_dir))


CONFLICTING_TRADE_IDS_SQL = """
WITH v AS (SELECT DISTINCT * FROM trade_rows), n AS (
  SELECT id, count(*) AS versions FROM v GROUP BY id HAVING count(*) >= 2
)
SELECT t.id, CAST(any_value(n.versions) AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS rows,
       min(t.ingested_at) AS first_ingested_at, max(t.ingested_at) AS last_ingested_at
FROM trade_rows t JOIN n ON t.id = n.id GROUP BY t.id
"""


def dedupe_trade_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct transaction row."""
    return T.dedupe_rows(trade_rows(spark, tables_dir))


DEDUPE_TRADE_ROWS_SQL = "SELECT DISTINCT * FROM trade_rows"


def latest_trade_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of each transaction id."""
    return T.latest_version(trade_rows(spark, tables_dir))


LATEST_TRADE_VERSION_SQL = """
SELECT id, origin, destination, description, price, quantity, unit, product_category,
       transaction_date, ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY ingested_at DESC NULLS LAST, price DESC NULLS LAST,
    quantity DESC NULLS LAST, origin DESC NULLS LAST, destination DESC NULLS LAST,
    description DESC NULLS LAST, unit DESC NULLS LAST, product_category DESC NULLS LAST,
    transaction_date DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM trade_rows)
) WHERE rn = 1
"""


def validate_trade_rows(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Every row with ``valid``; invalid rows are also written to a quarantine table.

    The flagged rows are written once, as Parquet partitioned by ``valid``:
    the ``valid=false`` folder is the quarantine table, and the returned
    DataFrame reads both folders back, so the check runs once.
    """
    out = quarantine_dir or new_state_dir(spark, "validated_trade_rows")
    checked = T.flag_valid(trade_rows(spark, tables_dir))
    checked.write.partitionBy("valid").parquet(out)
    flagged = spark.read.schema(checked.schema).parquet(out)
    cols = [c for c in trade_rows(spark, tables_dir).columns]
    return flagged.select(*cols, F.col("valid").cast("boolean").alias("valid"))


VALIDATE_TRADE_ROWS_SQL = """
SELECT *, coalesce(
  id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND transaction_date IS NOT NULL
  AND regexp_full_match(coalesce(origin, ''), '[A-Z]{3}')
  AND regexp_full_match(coalesce(destination, ''), '[A-Z]{3}')
  AND origin <> destination, false) AS valid
FROM trade_rows
"""


def prepare_db_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-priced edges keeping the id, numbered per pair by price descending."""
    edges = prepare_edges(trade_rows(spark, tables_dir), keep_id=True)
    return number_within_pair(edges).select(
        "id", "origin", "destination", "price", "quantity", "position"
    )


PREPARE_DB_EDGES_SQL = f"""
SELECT id, origin, destination, {UNIT_PRICE_SQL} AS price, quantity,
       CAST(row_number() OVER (PARTITION BY origin, destination
            ORDER BY {UNIT_PRICE_SQL} DESC NULLS LAST, quantity DESC NULLS LAST, id ASC NULLS FIRST)
            AS INTEGER) AS position
FROM trade_rows WHERE quantity IS NOT NULL AND quantity <> 0
"""


def pair_price_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directed pair, every (unit price, quantity), highest price first."""
    rows = T.has_endpoints(trade_rows(spark, tables_dir))
    return pair_price_lists_of(prepare_edges(rows))


def running_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative quantity per pair, from the highest unit price down."""
    edges = prepare_edges(trade_rows(spark, tables_dir), keep_id=True)
    return number_within_pair(edges, running_quantity=True).select(
        "origin", "destination", "position", "price", "quantity", "running_quantity"
    )


RUNNING_QUANTITY_SQL = f"""
SELECT origin, destination, CAST(position AS INTEGER) AS position, price, quantity,
       CAST(sum(quantity) OVER (PARTITION BY origin, destination ORDER BY position
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_quantity
FROM ({PREPARE_DB_EDGES_SQL})
"""


def trace_return_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each trade, the first later trade the other way at a higher unit price."""
    rows = T.drop_zero_quantity(trade_rows(spark, tables_dir).dropna(subset=["origin", "destination", "price", "transaction_date"]))
    priced = rows.select("id", "origin", "destination", F.col("transaction_date").alias("date"), unit_price("price", "quantity").alias("price"))
    return first_returns(priced).select(
        "id",
        F.col("date").alias("transaction_date"),
        F.col("price").alias("unit_price"),
        "return_id",
        "return_date",
        F.col("return_price").alias("return_unit_price"),
    )


TRACE_RETURN_TRADES_SQL = f"""
WITH trades AS (
  SELECT id, origin, destination, transaction_date, {UNIT_PRICE_SQL} AS unit_price FROM trade_rows
  WHERE quantity <> 0 AND price IS NOT NULL AND transaction_date IS NOT NULL AND origin <> destination
), numbered AS (SELECT *, row_number() OVER () AS n FROM trades)
SELECT a.id, a.transaction_date, a.unit_price, b.id AS return_id, b.transaction_date AS return_date, b.unit_price AS return_unit_price
FROM numbered a JOIN trades b ON a.origin = b.destination AND a.destination = b.origin
WHERE a.unit_price > 0 AND b.transaction_date > a.transaction_date AND b.unit_price > a.unit_price
QUALIFY row_number() OVER (PARTITION BY a.n ORDER BY b.transaction_date, b.unit_price, b.id) = 1
"""
