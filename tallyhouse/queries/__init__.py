"""Ready-to-run queries. Each takes a SparkSession and a folder of ``<table>.parquet`` inputs.

Queries that modify tables write to the store at ``output``, or to a new store in the cluster's
shared folder; the input folder is never modified. Queries that can be expressed in SQL have a
DuckDB equivalent named ``<NAME>_SQL``, and the tests assert that both return the same result.
"""
