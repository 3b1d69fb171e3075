"""Fixed schemas of the trade data model.

Transactions are trades between countries; prepared edges carry a unit price;
the stored graph is a vertex table and an edge table; the loop search works on
one row per path.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 2)

TRANSACTIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
    ]
)

# Column order of the exported transaction CSV files.
CSV_HEADER = ["tid", "origin", "destination", "description", "price", "quantity", "transaction_date"]

TRANSACTION_CSV = T.StructType(
    [
        T.StructField("tid", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
    ]
)

# Column order of prepared edge files.
EDGE_HEADER = ["origin", "destination", "price", "quantity"]

EDGES = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("quantity", T.LongType()),
    ]
)

VERTICES = T.StructType([T.StructField("code", T.StringType())])

STORED_EDGES = T.StructType(
    [
        T.StructField("edge_id", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

STEP = T.StructType(
    [
        T.StructField("vertex", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("quantity", T.LongType()),
    ]
)

STEPS = T.ArrayType(STEP)

LOOPS = T.StructType(
    [
        T.StructField("start", T.StringType()),
        T.StructField("hops", T.IntegerType()),
        T.StructField("steps", STEPS),
    ]
)

PATHS = T.StructType(
    [
        T.StructField("start", T.StringType()),
        T.StructField("head", T.StringType()),
        T.StructField("hops", T.IntegerType()),
        T.StructField("last_price", PRICE),
        T.StructField("steps", STEPS),
    ]
)
