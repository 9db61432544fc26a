"""Query functions ``(spark, root) -> DataFrame`` over the tables in ``root``.

Each module groups the jobs of one data domain and keeps, beside each query, the
SQL that states the same result for an independent engine where one exists.
"""
