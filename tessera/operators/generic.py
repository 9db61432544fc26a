"""A generic all-text store for result tables of any shape.

Any result is stored as text in ``col1..col<width>`` plus run metadata
(``_id_``, ``_bus_dt_``, ``_comment_``) and one header row holding the original
column names, so unlike results share one table.  Decoding selects one stored
result and restores its names and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

WIDTH = 50
META = ("_id_", "_bus_dt_", "_comment_")


def value_columns(width: int = WIDTH) -> list[str]:
    return [f"col{i}" for i in range(1, width + 1)]


def store_schema(width: int = WIDTH) -> str:
    return ", ".join([f"{c} string" for c in value_columns(width)] + [f"{m} string" for m in META])


def result_id(run_id: str, stage: int, row_kind: int = 2) -> str:
    """Row id ``<run>_<stage>_<kind>``; kind 2 marks data rows."""
    return f"{run_id}_{stage}_{row_kind}"


def encode(df: DataFrame, run_id: str, stage: int, bus_dt: str, comment: str,
           width: int = WIDTH) -> DataFrame:
    """The rows of ``df`` as text by position, plus a header row of its column names.

    Values use Spark's default cast to text (NaN stays ``'NaN'``, null stays
    null); unused value columns are null.  A result wider than ``width`` is an error.
    """
    if stage < 1:
        raise ValueError("stage must be a positive integer")
    names = df.columns
    if len(names) > width:
        raise ValueError(f"result has {len(names)} columns; the store holds at most {width}")
    pad = [F.lit(None).cast("string").alias(c) for c in value_columns(width)[len(names):]]
    data = df.select(*[F.col(f"`{n}`").cast("string").alias(f"col{i}") for i, n in enumerate(names, 1)],
                     *pad,
                     F.lit(result_id(run_id, stage)).alias("_id_"),
                     F.lit(bus_dt).alias("_bus_dt_"),
                     F.lit(comment).alias("_comment_"))
    spark = df.sparkSession
    header = spark.createDataFrame([tuple(names) + (None,) * (width - len(names)) + META],
                                   store_schema(width))
    return header.unionByName(data)


def append_to_store(encoded: DataFrame, store: str, run_id: str, stage: int, bus_dt: str) -> None:
    """Write one encoded result to the store, partitioned by business date, run and stage.

    Partitions are replaced dynamically, so storing a result again replaces just that result.
    The header row carries a literal in ``_bus_dt_``; ``_date_`` keeps the headers of
    different dates apart.
    """
    (encoded.withColumns({"_run_id_": F.lit(run_id), "_stage_": F.lit(stage), "_date_": F.lit(bus_dt)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bus_dt_", "_run_id_", "_stage_", "_date_").parquet(store))


def read_store(spark: SparkSession, store: str, width: int = WIDTH) -> DataFrame:
    """The store with text partition values (no date inference on ``_bus_dt_``)."""
    return spark.read.schema(store_schema(width) + ", _run_id_ string, _stage_ int, _date_ string").parquet(store)


def decode_sql(table: str, run_id: str, stage: int, bus_dt: str, schema: StructType) -> str:
    """SQL text that reads one stored result back under its own names and types."""
    cols = ",\n       ".join(f"CAST(col{i} AS {f.dataType.simpleString()}) AS `{f.name}`"
                           for i, f in enumerate(schema.fields, 1))
    return (f"SELECT {cols}\nFROM {table}\n"
            f"WHERE _bus_dt_ = '{bus_dt}' AND _id_ = '{result_id(run_id, stage)}'")


def decode(store: DataFrame, run_id: str, stage: int, bus_dt: str, schema: StructType) -> DataFrame:
    """The data rows of one stored result, with the names and types of ``schema``."""
    rows = store.where((F.col("_bus_dt_") == bus_dt) & (F.col("_id_") == result_id(run_id, stage)))
    return rows.select(*[F.col(f"col{i}").cast(f.dataType).alias(f.name)
                         for i, f in enumerate(schema.fields, 1)])
