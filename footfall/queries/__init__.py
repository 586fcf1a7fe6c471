"""Built-in analytical queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a full job use
a new scratch directory under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, the
corresponding ``*_sql`` module holds the equivalent DuckDB statement.
"""
