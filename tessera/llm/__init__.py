"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and the query
``(spark, root) -> DataFrame`` that applies it to the stored tables.
"""
