"""Relational operators built from Spark's own joins, aggregates and windows."""
