"""The whole reconciliation run, driven by a YAML configuration.

A configuration names two sources (name, location, format, optional DDL schema),
the key columns and the compared columns::

    source1: {name: Legacy, path: /data/fleet_legacy.parquet, source_type: parquet}
    source2: {name: Data_Mart, path: /data/fleet_mart.parquet, source_type: parquet}
    join_columns: [name, year]
    columns_to_compare: [acceleration, cylinders, displacement, horsepower,
                         miles_per_gallon, origin, weight_in_lbs]

A CSV source whose quoted fields hold line breaks also sets ``multi_line: true``; each of
its files is then read by one task.

The run validates the configuration against the declared schemas before any data
is read, writes only-left (stage 1), only-right (stage 2) and stacked pairs
(stage 3) into the generic store, appends the five-line summary to
a summary table, and returns the summary.  Rerunning the same run id and
business date replaces that run's stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import yaml
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from tessera.operators import generic, reconcile
from tessera.plans.fleet import BUS_DT, COMPARED, KEYS, RUN_ID, summary_queries
from tessera.session import checkpoint_root, job_dir
from tessera.sources.files import CSV_OPTIONS
from tessera.sources.tables import SCHEMAS, table_path

STORE_VIEW = "generic_store"
STAGES = {"only_left": 1, "only_right": 2, "stacked": 3}


@dataclass
class Source:
    name: str
    path: str
    source_type: str = "parquet"
    schema: str | None = None
    multi_line: bool = False


@dataclass
class ReconConfig:
    source1: Source
    source2: Source
    join_columns: list[str]
    columns_to_compare: list[str]
    inclusion: list = field(default_factory=list)
    exclusion: list = field(default_factory=list)


def load_config(text: str) -> ReconConfig:
    """Parse a YAML configuration."""
    raw = yaml.safe_load(text) or {}
    return ReconConfig(Source(**raw["source1"]), Source(**raw["source2"]),
                       list(raw.get("join_columns") or []), list(raw.get("columns_to_compare") or []),
                       list(raw.get("inclusion") or []), list(raw.get("exclusion") or []))


def _declared(spark: SparkSession, src: Source) -> StructType:
    if src.schema:
        return _parse_datatype_string(src.schema)
    return spark.read.parquet(src.path).schema if src.source_type == "parquet" else None


def validate_config(spark: SparkSession, cfg: ReconConfig) -> tuple[StructType, StructType]:
    """Reject an unusable configuration before reading any rows; returns both declared schemas."""
    if not cfg.join_columns:
        raise ValueError("join_columns must name at least one key column")
    if cfg.inclusion or cfg.exclusion:
        raise ValueError("inclusion and exclusion lists have no defined meaning; leave them empty")
    for src in (cfg.source1, cfg.source2):
        if src.source_type not in ("parquet", "csv"):
            raise ValueError(f"source {src.name!r}: source_type must be parquet or csv, not {src.source_type!r}")
    schemas = []
    for src in (cfg.source1, cfg.source2):
        schema = _declared(spark, src)
        if schema is None:
            raise ValueError(f"source {src.name!r} of type {src.source_type} needs a declared schema")
        unknown = [c for c in (*cfg.join_columns, *cfg.columns_to_compare) if c not in schema.fieldNames()]
        if unknown:
            raise ValueError(f"source {src.name!r} has no column(s) {unknown}")
        schemas.append(schema)
    return schemas[0], schemas[1]


def read_source(spark: SparkSession, src: Source, schema: StructType) -> DataFrame:
    if src.source_type == "csv":
        return spark.read.options(**CSV_OPTIONS, multiLine=src.multi_line).schema(schema).csv(src.path)
    return spark.read.schema(schema).parquet(src.path)


def run_recon_job(spark: SparkSession, cfg: ReconConfig, bus_dt: str, run_id: str, store: str,
                  summary_table: str) -> DataFrame:
    """Run one reconciliation and return its summary rows."""
    left_schema, right_schema = validate_config(spark, cfg)
    left = read_source(spark, cfg.source1, left_schema)
    right = read_source(spark, cfg.source2, right_schema)
    spec = reconcile.ReconSpec(tuple(cfg.join_columns), tuple(cfg.columns_to_compare),
                               cfg.source1.name, cfg.source2.name)
    # Keys are matched once, and all results are read from that.
    checkpoint_root(spark)
    only_left, only_right, pairs = reconcile.split_matches(
        reconcile.match_all(left, right, spec).checkpoint(eager=True), spec)
    results = {
        "only_left": (only_left, f"Only in {spec.left_name}"),
        "only_right": (only_right, f"Only in {spec.right_name}"),
        "stacked": (reconcile.stack(pairs, spec, sort=False), "Common in both"),
    }
    for key, (frame, comment) in results.items():
        generic.append_to_store(generic.encode(frame, run_id, STAGES[key], bus_dt, comment), store, run_id,
                                STAGES[key], bus_dt)
    # The drill-down queries of the summary read the store through this view.
    generic.read_store(spark, store).createOrReplaceTempView(STORE_VIEW)
    summary = summary_from_store(spark, store, spec, run_id, bus_dt)
    (summary.withColumn("_run_id_", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_bus_dt_", "_run_id_").parquet(summary_table))
    return summary


def summary_from_store(spark: SparkSession, store: str, spec: reconcile.ReconSpec, run_id: str,
                       bus_dt: str) -> DataFrame:
    """The five summary lines counted from the stored results, so they agree with the drill-downs."""
    rows = generic.read_store(spark, store).where(
        (F.col("_date_") == bus_dt) & (F.col("_run_id_") == run_id))
    mismatch_col = f"col{len(spec.keys) + 2}"
    ids = {k: generic.result_id(run_id, s) for k, s in STAGES.items()}
    counts = rows.agg(
        F.count_if(F.col("_id_") == ids["only_left"]).alias("only_left"),
        F.count_if(F.col("_id_") == ids["only_right"]).alias("only_right"),
        F.count_if(F.col("_id_") == ids["stacked"]).alias("common"),
        F.count_if((F.col("_id_") == ids["stacked"]) & (F.col(mismatch_col) == "")).alias("matching"))
    queries = summary_queries(STORE_VIEW, run_id, bus_dt, len(spec.keys))
    labels = [("only_left", f"Only in {spec.left_name} Table"), ("only_right", f"Only in {spec.right_name} Table"),
              ("common", "Common in both"), ("matching", "Matching in Common"), ("mismatching", "MisMatch in Common")]
    value = {k: F.col(k) for k in ("only_left", "only_right", "common", "matching")}
    value["mismatching"] = F.col("common") - F.col("matching")
    lines = F.array(*[F.struct(F.lit(label).alias("particular"), value[k].cast("bigint").alias("value"),
                               F.lit(queries[k]).alias("query")) for k, label in labels])
    return counts.select(F.inline(lines)).select(F.lit(bus_dt).alias("_bus_dt_"), "particular", "value", "query")


def fleet_config(root: str) -> ReconConfig:
    """The catalogue reconciliation: legacy against mart snapshots under ``root``."""
    return ReconConfig(Source("Legacy", table_path(root, "fleet_legacy"), "parquet", SCHEMAS["fleet_legacy"]),
                       Source("Data_Mart", table_path(root, "fleet_mart"), "parquet", SCHEMAS["fleet_mart"]),
                       list(KEYS), list(COMPARED))


def recon_job(spark: SparkSession, root: str, bus_dt: str = BUS_DT, run_id: str = RUN_ID) -> DataFrame:
    """Reconcile the two catalogue snapshots end to end and return the summary."""
    base = job_dir(spark, "recon-job")
    return run_recon_job(spark, fleet_config(root), bus_dt, run_id, f"{base}/generic_store", f"{base}/summary")
