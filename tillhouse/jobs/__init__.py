"""Ready-to-run jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write tables also accept a ``location``. It defaults to a temporary directory on shared
storage that lasts until the application ends.

Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
