"""tessera: table and stream reconciliation, grouping and text jobs on Apache Spark.

Every operator is a function from DataFrames to a DataFrame, built from Spark's
own relational operators so Catalyst plans, prunes and pushes down the work.
Query functions in :mod:`tessera.plans` take ``(spark, root)`` where ``root``
is a folder holding one Parquet file per table.
"""

__version__ = "0.1.0"
