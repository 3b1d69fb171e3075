"""tradeflow: trade-network analytics on Spark.

Reads trade transactions from CSV files, a SQL database or a generator, turns
them into a directed graph of who sells to whom at what unit price, stores that
graph as Parquet tables, and finds every chain of trades that returns to its
starting country with the unit price rising at each hop.
"""

__version__ = "0.1.0"
