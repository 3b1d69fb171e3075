"""Jobs on the stored trade graph: vertex merges, endpoint checks, loads and upserts.

Jobs that change a graph never touch their input tables. They open a graph store
on top of the given vertex and edge tables, under the session's state folder
(``spark.checkpoint.dir``), write there only what is new (vertices before edges),
and return the edges read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.pricing import UNIT_PRICE_SQL, unit_price
from tradeflow.functions.sampling import batch_line_key, sample_by_key
from tradeflow.operators import graph as G
from tradeflow.operators import transactions as T
from tradeflow.operators.reconcile import reconcile_edges
from tradeflow.plans.tables import read_table
from tradeflow.schemas import STORED_EDGES
from tradeflow.session import new_state_dir
from tradeflow.sources.graph_store import GraphStore
from tradeflow.sources.synthetic import generate_transactions

EDGE_COLUMNS = STORED_EDGES.fieldNames()


def stored_graph(spark: SparkSession, tables_dir: str, job: str) -> GraphStore:
    """The stored graph, ready for loads that leave ``graph_nodes`` and ``graph_edges`` as they are."""
    tables = (read_table(spark, tables_dir, name) for name in ("graph_nodes", "graph_edges"))
    return GraphStore(spark, new_state_dir(spark, job), *tables)


def distinct_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every origin or destination code of the edge files, once."""
    return G.distinct_vertices(read_table(spark, tables_dir, "price_edges"))


DISTINCT_VERTICES_SQL = """
SELECT DISTINCT code FROM (
  SELECT origin AS code FROM price_edges UNION ALL SELECT destination FROM price_edges
) WHERE code IS NOT NULL
"""


def merge_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vertices plus the transaction endpoint codes not yet stored, flagged ``is_new``.

    Only the new codes are written; the merged set is read back.
    """
    store = stored_graph(spark, tables_dir, "merge_vertices")
    nodes = read_table(spark, tables_dir, "graph_nodes")
    store.merge_vertices(read_table(spark, tables_dir, "trade_rows"))
    stored = nodes.select(F.col("code").alias("_old"))
    return (
        store.vertices()
        .join(stored, F.col("code") == F.col("_old"), "left")
        .select("code", F.col("_old").isNull().alias("is_new"))
    )


MERGE_VERTICES_SQL = """
WITH ends AS (
  SELECT origin AS code FROM trade_rows UNION SELECT destination FROM trade_rows
)
SELECT code, false AS is_new FROM graph_nodes
UNION ALL
SELECT code, true FROM ends
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM graph_nodes)
"""


def match_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges whose both endpoints are known vertices."""
    edges = read_table(spark, tables_dir, "graph_edges").select(*EDGE_COLUMNS)
    return G.match_endpoints(edges, read_table(spark, tables_dir, "graph_nodes"))


MATCH_ENDPOINTS_SQL = """
SELECT edge_id, origin, destination, description, price, quantity, unit, date
FROM graph_edges
WHERE origin IN (SELECT code FROM graph_nodes) AND destination IN (SELECT code FROM graph_nodes)
"""


def unmatched_endpoint_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges with a null or unknown endpoint, and which end is missing."""
    edges = read_table(spark, tables_dir, "graph_edges").select(
        "edge_id", "origin", "destination", "loaded_at"
    )
    return G.unmatched_endpoints(edges, read_table(spark, tables_dir, "graph_nodes"))


UNMATCHED_ENDPOINT_EDGES_SQL = """
SELECT edge_id, origin, destination, loaded_at,
       coalesce(origin NOT IN (SELECT code FROM graph_nodes), true) AS missing_origin,
       coalesce(destination NOT IN (SELECT code FROM graph_nodes), true) AS missing_destination
FROM graph_edges
WHERE coalesce(origin NOT IN (SELECT code FROM graph_nodes), true)
   OR coalesce(destination NOT IN (SELECT code FROM graph_nodes), true)
"""


def graph_vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex of the stored graph, missing endpoints added, with in and out edge counts."""
    return G.vertex_degrees(
        read_table(spark, tables_dir, "graph_nodes"), read_table(spark, tables_dir, "graph_edges")
    )


GRAPH_VERTEX_DEGREES_SQL = """
WITH ends AS (
  SELECT origin AS code, 1 AS o, 0 AS i, false AS s FROM graph_edges WHERE origin IS NOT NULL
  UNION ALL
  SELECT destination, 0, 1, false FROM graph_edges WHERE destination IS NOT NULL
  UNION ALL
  SELECT code, 0, 0, true FROM graph_nodes
)
SELECT code, bool_or(s) AS stored, CAST(sum(o) AS BIGINT) AS out_edges,
       CAST(sum(i) AS BIGINT) AS in_edges
FROM ends GROUP BY code
"""


def repeated_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows written more than once, with the number of copies."""
    return G.repeated_edges(read_table(spark, tables_dir, "graph_edges"))


REPEATED_GRAPH_EDGES_SQL = """
SELECT edge_id, origin, destination, description, price, quantity, unit, date, loaded_at,
       CAST(count(*) AS BIGINT) AS copies
FROM graph_edges
GROUP BY ALL HAVING count(*) >= 2
"""


def sample_edges(spark: SparkSession, tables_dir: str, fraction: float = 0.001, seed: int = 9) -> DataFrame:
    """The repeatable hash sample of the edge files, all columns unchanged."""
    return sample_by_key(read_table(spark, tables_dir, "price_edges"), batch_line_key(), fraction, seed)


def sample_edges_sql(fraction: float = 0.001, seed: int = 9) -> str:
    """DuckDB statement of :func:`sample_edges`."""
    bound = int(fraction * 2**32)
    return f"""
SELECT * FROM price_edges
WHERE CAST(('0x' || substr(md5('{seed}:' || batch_id || '-' || line_no), 1, 8)) AS UBIGINT) < {bound}
"""


SAMPLE_EDGES_SQL = sample_edges_sql()


def rebuild_trade_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a graph with one built from the whole transaction table; returns its edges.

    Rows with a null endpoint go to the store's quarantine. The vertex table
    is overwritten first, then the edge table.
    """
    rows = read_table(spark, tables_dir, "trade_rows")
    store = GraphStore(spark, new_state_dir(spark, "rebuild_trade_graph"))
    store.quarantine(T.missing_endpoints(rows), "rebuild")
    edges = T.to_stored_edges(T.has_endpoints(rows))
    store.replace(G.distinct_vertices(edges), edges)
    return store.edges().select(*EDGE_COLUMNS)


TRANSACTION_EDGES_SQL = """
SELECT id AS edge_id, origin, destination, description, price, quantity, unit,
       transaction_date AS date
FROM trade_rows WHERE origin IS NOT NULL AND destination IS NOT NULL
"""

REBUILD_TRADE_GRAPH_SQL = TRANSACTION_EDGES_SQL


def import_transactions(
    store: GraphStore,
    transactions: DataFrame,
    category: str | None = None,
    dates: tuple[str | dt.date, str | dt.date] | None = None,
    default_unit: str | None = None,
    name: str = "import",
) -> None:
    """Add filtered transactions to a graph: quarantine null endpoints, merge vertices, append edges."""
    rows = T.select_transactions(transactions, category, dates)
    store.quarantine(T.missing_endpoints(rows), name)
    edges = T.to_stored_edges(T.has_endpoints(rows), default_unit)
    store.load(edges)


def import_db_trades(
    spark: SparkSession,
    tables_dir: str,
    category: str = "1201",
    dates: tuple[str, str] = ("1900-01-01", "2100-12-31"),
) -> DataFrame:
    """Import one category and date range of the transaction table into the stored graph.

    The filters are DataFrame predicates, so they reach the table's scan
    (Parquet here; a JDBC source pushes them into its queries the same way).
    """
    store = stored_graph(spark, tables_dir, "import_db_trades")
    import_transactions(store, read_table(spark, tables_dir, "trade_rows"), category, dates, name="db")
    return store.edges().select(*EDGE_COLUMNS)


IMPORT_DB_TRADES_SQL = """
SELECT edge_id, origin, destination, description, price, quantity, unit, date FROM graph_edges
UNION ALL
SELECT id, origin, destination, description, price, quantity, unit, transaction_date
FROM trade_rows
WHERE product_category = '1201' AND transaction_date BETWEEN DATE '1900-01-01' AND DATE '2100-12-31'
  AND origin IS NOT NULL AND destination IS NOT NULL
"""


def load_mock_trades(spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = 0) -> DataFrame:
    """Generate ``n`` mock transactions over the country codes and load them into the stored graph.

    Returns the appended edges (unit ``kg``).
    """
    mock = generate_transactions(spark, n, read_table(spark, tables_dir, "countries"), seed)
    store = stored_graph(spark, tables_dir, "load_mock_trades")
    store.load(T.to_stored_edges(mock, default_unit="kg"))
    return store.edges().join(mock.select(F.col("tid").alias("edge_id")), "edge_id", "left_semi").select(
        *EDGE_COLUMNS
    )


def file_edges(edges: DataFrame) -> DataFrame:
    """Edges of files as stored edges: their price is a unit price, their id ``batch_id-line_no`` if they have one.

    Lines with a null endpoint match no vertex and are left out.
    """
    known = edges.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    edge_id = batch_line_key() if "batch_id" in edges.columns else F.lit(None).cast("string")
    return known.select(edge_id.alias("edge_id"), "origin", "destination", F.col("price").alias("unit_price"), "quantity")


def import_edge_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each edge batch as a CSV file with a header, read it back by header name, and load it.

    Vertices are merged first; lines with a null endpoint are dropped. Returns
    the appended edges with their batch and line.
    """
    from tradeflow.plans.files import batches_as_edge_csv
    from tradeflow.sources.csv_files import read_edges_csv_lines

    folder = new_state_dir(spark, "import_edge_file")
    batches_as_edge_csv(read_table(spark, tables_dir, "price_edges"), f"{folder}/files")
    store = stored_graph(spark, tables_dir, "import_edge_file")
    store.load(file_edges(read_edges_csv_lines(spark, f"{folder}/files")), load="edge_files")
    line = F.split("edge_id", "-")
    return store.edges().where(F.col("load") == "edge_files").select(
        line[0].cast("bigint").alias("batch_id"),
        line[1].cast("bigint").alias("line_no"),
        "origin",
        "destination",
        F.col("unit_price").alias("price"),
        "quantity",
    )


IMPORT_EDGE_FILE_SQL = """
SELECT batch_id, line_no, origin, destination, price, quantity FROM price_edges
WHERE origin IS NOT NULL AND destination IS NOT NULL
"""


def upsert_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest version of each transaction into the stored edges by id.

    Updates with a null endpoint are quarantined. The merged graph is written
    once, vertices first, and leaves the given tables as they are.
    """
    folder = new_state_dir(spark, "upsert_graph_edges")
    T.latest_version(read_table(spark, tables_dir, "trade_rows")).write.parquet(f"{folder}/latest")
    latest = spark.read.parquet(f"{folder}/latest")
    store = GraphStore(spark, f"{folder}/graph")
    store.quarantine(T.missing_endpoints(latest), "upsert")
    updates = T.to_stored_edges(T.has_endpoints(latest))
    nodes = read_table(spark, tables_dir, "graph_nodes").select("code")
    edges = read_table(spark, tables_dir, "graph_edges").select(*EDGE_COLUMNS)
    store.replace(nodes.unionByName(G.new_vertices(nodes, updates)), G.upsert_edges(edges, updates))
    return store.edges().select(*EDGE_COLUMNS)


UPSERT_GRAPH_EDGES_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC NULLS LAST,
                                 price DESC NULLS LAST, quantity DESC NULLS LAST,
                                 origin DESC NULLS LAST, destination DESC NULLS LAST,
                                 description DESC NULLS LAST, unit DESC NULLS LAST,
                                 product_category DESC NULLS LAST,
                                 transaction_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM trade_rows)
  ) WHERE rn = 1 AND origin IS NOT NULL AND destination IS NOT NULL
)
SELECT edge_id, origin, destination, description, price, quantity, unit, date FROM graph_edges
WHERE edge_id IS NULL OR edge_id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, origin, destination, description, price, quantity, unit, transaction_date FROM latest
"""


def merged_graph_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the edge files into the stored graph, then report every corridor over both kinds of edges.

    Per directed pair: its edges from transactions and from files, and the range of
    their unit prices.
    """
    store = stored_graph(spark, tables_dir, "merged_graph_corridors")
    store.load(file_edges(read_table(spark, tables_dir, "price_edges")), load="edge_files")
    price = F.coalesce("unit_price", unit_price("price", "quantity"))
    from_file = (F.coalesce("load", F.lit("")) == "edge_files").cast("bigint")
    return store.edges().groupBy("origin", "destination").agg(
        F.sum(1 - from_file).cast("bigint").alias("stored_edges"),
        F.sum(from_file).alias("file_edges"),
        F.min(price).alias("min_unit_price"),
        F.max(price).alias("max_unit_price"),
    )


MERGED_GRAPH_CORRIDORS_SQL = f"""
WITH merged AS (
  SELECT origin, destination, 1 AS stored, {UNIT_PRICE_SQL} AS unit_price FROM graph_edges
  UNION ALL
  SELECT origin, destination, 0, price FROM price_edges WHERE origin IS NOT NULL AND destination IS NOT NULL
)
SELECT origin, destination, CAST(sum(stored) AS BIGINT) AS stored_edges, CAST(sum(1 - stored) AS BIGINT) AS file_edges,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM merged GROUP BY origin, destination
"""


def reconcile_stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which transactions are missing, outdated or unknown in the stored graph."""
    return reconcile_edges(read_table(spark, tables_dir, "trade_rows"), read_table(spark, tables_dir, "graph_edges"))


RECONCILE_STORED_EDGES_SQL = """
WITH newest AS (
  SELECT * FROM trade_rows QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY id)
), checked AS (
  SELECT edge_id, EXISTS (
    SELECT 1 FROM newest n
    WHERE n.id = e.edge_id AND n.origin IS NOT DISTINCT FROM e.origin AND n.destination IS NOT DISTINCT FROM e.destination
      AND n.description IS NOT DISTINCT FROM e.description AND n.price IS NOT DISTINCT FROM e.price
      AND n.quantity IS NOT DISTINCT FROM e.quantity AND n.unit IS NOT DISTINCT FROM e.unit
      AND n.transaction_date IS NOT DISTINCT FROM e.date
  ) AS same
  FROM graph_edges e WHERE edge_id IS NOT NULL
), stored AS (
  SELECT edge_id, count(*) AS n, bool_and(same) AS same FROM checked GROUP BY edge_id
), wanted AS (
  SELECT id, bool_or(origin IS NOT NULL AND destination IS NOT NULL) AS loadable FROM newest GROUP BY id
)
SELECT coalesce(id, edge_id) AS id, CAST(coalesce(n, 0) AS BIGINT) AS stored,
       CASE WHEN id IS NULL THEN 'unknown' WHEN NOT loadable THEN 'blocked' WHEN n IS NULL THEN 'missing'
            WHEN same THEN 'current' ELSE 'outdated' END AS status
FROM wanted FULL JOIN stored ON id = edge_id
"""
