"""Daily row-count series of warehouse tables, densified for charting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.joins import densify_series
from tessera.sources.tables import read_table


def table_counts_densified(spark: SparkSession, root: str) -> DataFrame:
    """Every table's count on every date seen in any series; absent or null points are 0.0."""
    counts = read_table(spark, root, "table_counts")
    return densify_series(counts, "table_name", "date", "count", fill=0.0)


TABLE_COUNTS_DENSIFIED_SQL = """
WITH t AS (SELECT DISTINCT table_name FROM table_counts),
d AS (SELECT DISTINCT date FROM table_counts),
v AS (SELECT table_name, date, max(count) AS c FROM table_counts GROUP BY 1, 2)
SELECT t.table_name, d.date, coalesce(v.c, 0.0) AS count
FROM t CROSS JOIN d LEFT JOIN v ON v.table_name = t.table_name AND v.date = d.date
"""
