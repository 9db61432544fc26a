"""Stored tables as Parquet folders, edited by whole-table transformations.

Plain Parquet has no in-place edit, so an update or delete produces the new
content as a DataFrame and writes it as a new version at a new path; readers of
the old version are unaffected until they switch.  Criteria are AND-ed
``column = value`` equalities; a null never matches and an unknown column is an
error rather than a silent full or empty match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.session import checkpoint_root


def _check_columns(df: DataFrame, names, what: str) -> None:
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"{what} name unknown column(s) {unknown}; columns are {df.columns}")


def match(df: DataFrame, criteria: dict) -> Column:
    """True where every criterion column equals its value; not true where one is null.

    Plain equalities reach the Parquet scan as pushed filters.
    """
    _check_columns(df, criteria, "criteria")
    if not criteria:
        return F.lit(True)
    return reduce(lambda a, b: a & b,
                  [F.col(f"`{c}`") == F.lit(v) for c, v in criteria.items()])


def select_where(df: DataFrame, criteria: dict | None = None) -> DataFrame:
    """Rows matching every criterion; all rows when there are none."""
    return df.where(match(df, criteria or {}))


def update_where(df: DataFrame, criteria: dict, values: dict) -> DataFrame:
    """Every row, with ``values`` written into rows that match ``criteria``; not an upsert."""
    if not criteria:
        raise ValueError("update needs at least one criterion")
    _check_columns(df, values, "values")
    hit = match(df, criteria)
    return df.select(*[
        (F.when(hit, F.lit(values[c]).cast(df.schema[c].dataType)).otherwise(F.col(f"`{c}`"))
         if c in values else F.col(f"`{c}`")).alias(c) for c in df.columns])


def delete_where(df: DataFrame, criteria: dict) -> DataFrame:
    """Rows that do not match every criterion."""
    if not criteria:
        raise ValueError("delete needs at least one criterion")
    return df.where(~F.coalesce(match(df, criteria), F.lit(False)))


def write_version(df: DataFrame, path: str) -> None:
    """Write ``df`` as a complete new table version at ``path``."""
    df.write.mode("errorifexists").parquet(path)


def table_append(df: DataFrame, table: str) -> None:
    """Add rows to a stored table; existing files are not rewritten."""
    df.write.mode("append").parquet(table)


def table_overwrite(df: DataFrame, table: str) -> None:
    """Replace a stored table's content in one overwrite.

    ``df`` may be derived from the table itself, so it is checkpointed first:
    the overwrite then reads the checkpoint, not the files it replaces.
    """
    checkpoint_root(df.sparkSession)
    df.checkpoint(eager=True).write.mode("overwrite").parquet(table)


def table_truncate(spark: SparkSession, table: str) -> None:
    """Remove every row of a stored table, keeping its column layout."""
    schema = spark.read.parquet(table).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(table)
