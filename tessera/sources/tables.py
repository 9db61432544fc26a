"""Declared schemas of the tables the jobs read, and readers for them.

A table lives as ``<root>/<name>.parquet``.  Batch reads take the schema from the
Parquet footer; stream reads need it declared up front, which is why the layouts
are written out here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "fleet_legacy": "acceleration double, cylinders int, displacement double, horsepower int, "
                    "miles_per_gallon double, name string, origin string, weight_in_lbs int, year date",
    "fleet_mart": "acceleration double, cylinders int, displacement double, horsepower int, "
                  "miles_per_gallon double, name string, origin string, weight_in_lbs int, year date",
    "trade_links": "trade_ref_id string, trade_ref_group string",
    "order_commands": "id bigint, command_type string, system_create_ts timestamp",
    "book_quotes": "orderuuid string, ordervid string, side string, ap int, bp int, `as` int, bs int, "
                   "instrument string",
    "posts": "post_id bigint, ts timestamp, user_name string, country string, lang string, text string",
    "sensor_messages": "topic string, `partition` int, `offset` bigint, `timestamp` timestamp, "
                       "key binary, value binary",
    "weblog_lines": "value string",
    "students": "student_id bigint, name string, percentage double",
    "grade_bands": "grade string, percentage_from double, percentage_to double",
    "sheet_cells": "book string, sheet string, row_no int, col_no int, kind string, text string",
    "table_counts": "table_name string, date string, count double",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table; Parquet supplies the schema and prunes columns."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None, path: str | None = None) -> DataFrame:
    """Read a table, one file or a folder of part files, as a stream with its declared schema.

    ``path`` names a folder of the table's files elsewhere than at ``<root>/<name>.parquet``.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern that fits this one path: a plain path to a single file is refused by the file source.
    return reader.parquet(path or f"{root.rstrip('/')}/{name}.{{parquet}}")
