"""Reconciliation of the two vehicle catalogue snapshots, and table checks on them.

``fleet_legacy`` (named Legacy) and ``fleet_mart`` (named Data_Mart) are matched
on ``(name, year)`` and compared on seven columns.
"""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.operators import generic, reconcile, sets
from tessera.operators.ranking import first_by_order
from tessera.functions.values import stringify_columns
from tessera.session import job_dir
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

KEYS = ("name", "year")
COMPARED = ("acceleration", "cylinders", "displacement", "horsepower", "miles_per_gallon", "origin",
            "weight_in_lbs")
# Of the rows of one key, the lowest in these columns stands for it.
LOWEST_BY = ["weight_in_lbs", "acceleration", "cylinders", "displacement", "horsepower", "miles_per_gallon", "origin"]
SPEC = reconcile.ReconSpec(KEYS, COMPARED, "Legacy", "Data_Mart")
BUS_DT = "2026-01-31"
RUN_ID = "fleet"


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "fleet_legacy"), read_table(spark, root, "fleet_mart")


def recon_only_left(spark: SparkSession, root: str) -> DataFrame:
    """Legacy rows whose (name, year) has no match in the mart; null keys never match."""
    return reconcile.only_left(*_sides(spark, root), SPEC)


def recon_only_right(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows whose (name, year) has no match in the legacy snapshot."""
    return reconcile.only_right(*_sides(spark, root), SPEC)


def recon_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Every matched pair side by side with the list of compared columns that differ."""
    return reconcile.matched_pairs(*_sides(spark, root), SPEC)


def recon_stacked(spark: SparkSession, root: str, sort: bool = True) -> DataFrame:
    """Matched pairs as two rows each (Legacy first), sorted by key, for review."""
    return reconcile.stacked_pairs(*_sides(spark, root), SPEC, sort)


def summary_queries(store_table: str, run_id: str, bus_dt: str, n_keys: int = len(KEYS)) -> dict[str, str]:
    """Drill-down SQL over the generic store for each summary line.

    Stacked results hold the keys, the source name and then the list of differing columns.
    """
    mismatch = f"col{n_keys + 2}"

    def stored(stage: int, extra: str = "") -> str:
        return (f"SELECT * FROM {store_table} WHERE _bus_dt_ = '{bus_dt}' "
                f"AND _id_ = '{generic.result_id(run_id, stage)}'{extra}")
    return {
        "only_left": stored(1),
        "only_right": stored(2),
        "common": stored(3),
        "matching": stored(3, f" AND {mismatch} = ''"),
        "mismatching": stored(3, f" AND {mismatch} <> ''"),
    }


def recon_summary(spark: SparkSession, root: str, bus_dt: str = BUS_DT) -> DataFrame:
    """Five counts: only legacy, only mart, common, matching and mismatching stacked rows."""
    return reconcile.summary(*_sides(spark, root), SPEC, bus_dt,
                             summary_queries("generic_store", RUN_ID, bus_dt), unit="rows")


def recon_column_mismatch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per compared column, how many matched pairs differ there and how many by a one-sided null."""
    return reconcile.column_mismatch_counts(*_sides(spark, root), SPEC)


def recon_key_fanout(spark: SparkSession, root: str) -> DataFrame:
    """(name, year) keys repeated in either snapshot, with the pairs each one produces."""
    return reconcile.key_fanout(*_sides(spark, root), SPEC)


def fleet_dedupe_keys(spark: SparkSession, root: str) -> DataFrame:
    """One row per (name, year), the lowest by weight, then the other compared columns."""
    return first_by_order(read_table(spark, root, "fleet_legacy"), list(KEYS), LOWEST_BY)


def merge_snapshots(left: DataFrame, right: DataFrame, spec: reconcile.ReconSpec) -> DataFrame:
    """One row per key of either table: the left values, gaps filled from the right, with ``sources``, ``filled`` and ``conflicts``.

    Both tables have at most one row per key and no null keys.  A value is missing when null or NaN.  ``filled`` and
    ``conflicts`` list the columns taken from the right and those with two unequal values, for keys in both tables.
    """
    def present(frame: DataFrame, column: str) -> Column:
        value = F.col(column)
        return F.when(~F.isnan(value), value) if dict(frame.dtypes)[column] in ("double", "float") else value

    sides = [frame.select(*spec.keys, F.struct(*[present(frame, c).alias(c) for c in spec.columns]).alias(side))
             for side, frame in (("_l_", left), ("_r_", right))]
    both = sides[0].join(sides[1], list(spec.keys), "full_outer")
    in_both = F.col("_l_").isNotNull() & F.col("_r_").isNotNull()

    def listed(condition) -> Column:
        names = [F.when(in_both & condition(F.col(f"_l_.`{c}`"), F.col(f"_r_.`{c}`")), F.lit(c)) for c in spec.columns]
        return F.concat_ws(",", *names)

    return both.select(
        *spec.keys, *[F.coalesce(f"_l_.{c}", f"_r_.{c}").alias(c) for c in spec.columns],
        F.when(in_both, "Both").when(F.col("_l_").isNotNull(), spec.left_name).otherwise(spec.right_name).alias("sources"),
        listed(lambda a, b: a.isNull() & b.isNotNull()).alias("filled"), listed(lambda a, b: a != b).alias("conflicts"))


def fleet_merge_job(spark: SparkSession, root: str, catalogue: str | None = None, review: str | None = None) -> DataFrame:
    """One catalogue out of both snapshots, with its gaps filled and its conflicts named.

    The catalogue is written as a table, and so are the rows without a full key, which are marked with
    their snapshot for review.
    """
    catalogue, review = catalogue or job_dir(spark, "fleet-catalogue"), review or job_dir(spark, "fleet-without-key")
    sides = dict(zip((SPEC.left_name, SPEC.right_name), _sides(spark, root), strict=True))
    full_key = F.col("name").isNotNull() & F.col("year").isNotNull()
    rejected = [df.where(~full_key).withColumn("snapshot", F.lit(name)) for name, df in sides.items()]
    rejected[0].unionByName(rejected[1]).write.mode("overwrite").parquet(review)
    left, right = (first_by_order(df.where(full_key), list(KEYS), LOWEST_BY) for df in sides.values())
    merge_snapshots(left, right, SPEC).write.mode("overwrite").parquet(catalogue)
    return spark.read.parquet(catalogue)


def fleet_distinct_keys_approx(spark: SparkSession, root: str) -> DataFrame:
    """Row count and an approximate (name, year) distinct count per snapshot (1% standard error)."""
    legacy, mart = _sides(spark, root)

    def one(df: DataFrame, source: str) -> DataFrame:
        return df.agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("rows"),
                      F.approx_count_distinct(F.struct(*KEYS), rsd=0.01).cast("double").alias("approx_keys"))
    return one(legacy, "Legacy").unionByName(one(mart, "Data_Mart"))


def fleet_except(spark: SparkSession, root: str) -> DataFrame:
    """Distinct legacy rows that are not, value for value, a mart row."""
    return sets.except_distinct(*_sides(spark, root))


def fleet_stringify(spark: SparkSession, root: str) -> DataFrame:
    """Every legacy value as text, null as the empty string."""
    return stringify_columns(read_table(spark, root, "fleet_legacy"))


def fleet_union_all(spark: SparkSession, root: str) -> DataFrame:
    """Both snapshots stacked by position, every row kept."""
    return sets.union_many(list(_sides(spark, root)))


def snapshot_verify(spark: SparkSession, root: str) -> DataFrame:
    """Rows only in the mart (actual) or only in legacy (expected), as sets aligned by name.

    Whether the check passed, and the extra rows on each side, are logged and stored beside the rows.
    """
    legacy, mart = _sides(spark, root)
    return verify_and_report(spark, mart, legacy, job_dir(spark, "snapshot-verify"))


CHECK_SCHEMA = "`check` string, outcome string, extra_actual bigint, extra_expected bigint, details string"


def recon_control_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether the reconciliation's results account for every source row: one outcome per check.

    The report is stored as a table, and the extra rows of each check that could compare its tables beside it.
    """
    legacy, mart = _sides(spark, root)
    stacked = recon_stacked(spark, root, sort=False)

    def accounted(only: DataFrame, source: str) -> DataFrame:
        return only.unionByName(stacked.where(F.col("_source_table_") == source).drop("_source_table_", "mismatch"))

    checks = {
        "snapshots": (mart, legacy),
        "legacy_accounted": (accounted(recon_only_left(spark, root), SPEC.left_name), legacy),
        "mart_accounted": (accounted(recon_only_right(spark, root), SPEC.right_name), mart),
        "stacked_layout": (stacked, legacy),
    }
    folder, report = job_dir(spark, "recon-control"), []
    for name, (actual, expected) in checks.items():
        unlike = sorted(set(actual.columns) ^ set(expected.columns))
        if unlike:
            report.append((name, "failed", None, None, f"columns on one side only: {', '.join(unlike)}"))
            continue
        verify_and_report(spark, actual, expected, f"{folder}/check={name}")
        found = spark.read.parquet(f"{folder}/check={name}/report").first()
        report.append((name, found["status"], found["extra_actual"], found["extra_expected"],
                       f"extra rows in {folder}/check={name}/rows"))
    spark.createDataFrame(report, CHECK_SCHEMA).write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


def simplified(name: Column) -> Column:
    """A name in Unicode form NFC and lower case, with runs of white space as one space and none at the ends."""

    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.trim(F.regexp_replace(F.lower(composed(name)), "[ \\t\\r\\n\u00a0]+", " "))


def recon_near_matches(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched keys of the two snapshots that differ only in white space, case or Unicode form."""
    legacy, mart = (side.where("name IS NOT NULL AND year IS NOT NULL").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"))
                    for side in _sides(spark, root))

    def unmatched(keys: DataFrame, others: DataFrame, label: str) -> DataFrame:
        return keys.join(others, list(KEYS), "left_anti").select(
            "year", simplified(F.col("name")).alias("_plain_"), F.col("name").alias(f"{label}_name"),
            F.col("rows").alias(f"{label}_rows"))

    return (unmatched(legacy, mart, "legacy").join(unmatched(mart, legacy, "data_mart"), ["year", "_plain_"])
            .select("year", "legacy_name", "data_mart_name", "legacy_rows", "data_mart_rows"))


def verify_and_report(spark: SparkSession, actual: DataFrame, expected: DataFrame, folder: str) -> DataFrame:
    """Store the differing rows in ``folder/rows`` and the one-row outcome in ``folder/report``; returns the rows."""
    sets.verify_tables(actual, expected).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    report = sets.verification_report(rows)
    log.info("table check %s", report)
    spark.createDataFrame([report], "status string, extra_actual bigint, extra_expected bigint").write.parquet(
        f"{folder}/report")
    return rows


def recon_generic_encode(spark: SparkSession, root: str, run_id: str = RUN_ID,
                         bus_dt: str = BUS_DT, stage: int = 1) -> DataFrame:
    """Only-left rows encoded into the generic store layout, appended to a store."""
    encoded = generic.encode(recon_only_left(spark, root), run_id, stage, bus_dt, "Only in Legacy")
    store = job_dir(spark, "generic-store")
    generic.append_to_store(encoded, store, run_id, stage, bus_dt)
    stored = generic.read_store(spark, store).where(F.col("_run_id_") == run_id)
    return stored.select(*generic.value_columns(), *generic.META)


def recon_generic_decode(spark: SparkSession, root: str, run_id: str = RUN_ID,
                         bus_dt: str = BUS_DT) -> DataFrame:
    """Store only-left (stage 1) and only-right (stage 2), then read stage 1 back typed."""
    left = recon_only_left(spark, root)
    right = recon_only_right(spark, root)
    store = job_dir(spark, "generic-store")
    for stage, frame, comment in ((1, left, "Only in Legacy"), (2, right, "Only in Data_Mart")):
        generic.append_to_store(generic.encode(frame, run_id, stage, bus_dt, comment), store, run_id, stage, bus_dt)
    return generic.decode(generic.read_store(spark, store), run_id, 1, bus_dt, left.schema)


_COLS = "name, year, acceleration, cylinders, displacement, horsepower, miles_per_gallon, origin, weight_in_lbs"


def _differs_sql(c: str, a: str = "l", b: str = "r") -> str:
    if c in ("acceleration", "displacement", "miles_per_gallon"):
        return (f"({a}.{c} IS DISTINCT FROM {b}.{c} OR coalesce(isnan({a}.{c}), false) "
                f"OR coalesce(isnan({b}.{c}), false))")
    return f"({a}.{c} IS DISTINCT FROM {b}.{c})"


_MISMATCH_SQL = "concat_ws(',', " + ", ".join(
    f"CASE WHEN {_differs_sql(c)} THEN '{c}' END" for c in COMPARED) + ")"

RECON_ONLY_LEFT_SQL = f"""
SELECT {_COLS} FROM fleet_legacy l
WHERE NOT EXISTS (SELECT 1 FROM fleet_mart r WHERE r.name = l.name AND r.year = l.year)
"""

RECON_ONLY_RIGHT_SQL = f"""
SELECT {_COLS} FROM fleet_mart r
WHERE NOT EXISTS (SELECT 1 FROM fleet_legacy l WHERE r.name = l.name AND r.year = l.year)
"""

RECON_MISMATCH_SQL = "SELECT " + ", ".join(
    [f"l.{c} AS Legacy_{c}" for c in _COLS.split(", ")] + [f"r.{c} AS Data_Mart_{c}" for c in _COLS.split(", ")]
) + f", {_MISMATCH_SQL} AS mismatch\nFROM fleet_legacy l JOIN fleet_mart r ON l.name = r.name AND l.year = r.year"

RECON_STACKED_SQL = f"""
WITH pairs AS (
  SELECT l.*, r.acceleration AS r_acceleration, r.cylinders AS r_cylinders, r.displacement AS r_displacement,
         r.horsepower AS r_horsepower, r.miles_per_gallon AS r_miles_per_gallon, r.origin AS r_origin,
         r.weight_in_lbs AS r_weight_in_lbs, {_MISMATCH_SQL} AS mismatch
  FROM fleet_legacy l JOIN fleet_mart r ON l.name = r.name AND l.year = r.year)
SELECT name, year, 'Legacy' AS _source_table_, mismatch, acceleration, cylinders, displacement, horsepower,
       miles_per_gallon, origin, weight_in_lbs FROM pairs
UNION ALL
SELECT name, year, 'Data_Mart', mismatch, r_acceleration, r_cylinders, r_displacement, r_horsepower,
       r_miles_per_gallon, r_origin, r_weight_in_lbs FROM pairs
"""


def _summary_sql(bus_dt: str) -> str:
    q = summary_queries("generic_store", RUN_ID, bus_dt)

    def lit(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"
    return f"""
WITH pairs AS (
  SELECT {_MISMATCH_SQL} AS mismatch
  FROM fleet_legacy l JOIN fleet_mart r ON l.name = r.name AND l.year = r.year),
c AS (
  SELECT (SELECT count(*) FROM ({RECON_ONLY_LEFT_SQL})) AS only_left,
         (SELECT count(*) FROM ({RECON_ONLY_RIGHT_SQL})) AS only_right,
         (SELECT count(*) FROM pairs) AS pairs,
         (SELECT count(*) FROM pairs WHERE mismatch = '') AS matching)
SELECT '{bus_dt}' AS _bus_dt_, 'Only in Legacy Table' AS particular, only_left AS value, {lit(q['only_left'])} AS query FROM c
UNION ALL SELECT '{bus_dt}', 'Only in Data_Mart Table', only_right, {lit(q['only_right'])} FROM c
UNION ALL SELECT '{bus_dt}', 'Common in both', 2 * pairs, {lit(q['common'])} FROM c
UNION ALL SELECT '{bus_dt}', 'Matching in Common', 2 * matching, {lit(q['matching'])} FROM c
UNION ALL SELECT '{bus_dt}', 'MisMatch in Common', 2 * (pairs - matching), {lit(q['mismatching'])} FROM c
"""


RECON_SUMMARY_SQL = _summary_sql(BUS_DT)

RECON_COLUMN_MISMATCH_COUNTS_SQL = "WITH pairs AS (SELECT " + ", ".join(
    f"{_differs_sql(c)} AS d_{c}, ((l.{c} IS NULL) <> (r.{c} IS NULL)) AS n_{c}" for c in COMPARED
) + " FROM fleet_legacy l JOIN fleet_mart r ON l.name = r.name AND l.year = r.year)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position, count(*) FILTER (WHERE d_{c}) AS pairs_differing, "
    f"count(*) FILTER (WHERE n_{c}) AS null_one_side FROM pairs" for i, c in enumerate(COMPARED, 1))

FLEET_DEDUPE_KEYS_SQL = """
SELECT acceleration, cylinders, displacement, horsepower, miles_per_gallon, name, origin, weight_in_lbs, year
FROM fleet_legacy
QUALIFY row_number() OVER (PARTITION BY name, year ORDER BY weight_in_lbs NULLS FIRST,
  acceleration NULLS FIRST, cylinders NULLS FIRST, displacement NULLS FIRST, horsepower NULLS FIRST,
  miles_per_gallon NULLS FIRST, origin NULLS FIRST) = 1
"""

_LOWEST = FLEET_DEDUPE_KEYS_SQL.replace("QUALIFY", "WHERE name IS NOT NULL AND year IS NOT NULL QUALIFY")


def _missing(side: str, column: str) -> str:
    return f"{side}.{column} IS NULL" + ("" if column == "origin" else f" OR isnan({side}.{column}::DOUBLE)")


FLEET_MERGE_JOB_SQL = f"""
WITH l AS ({_LOWEST}), r AS ({_LOWEST.replace('fleet_legacy', 'fleet_mart')})
SELECT name, year, {', '.join(f"CASE WHEN {_missing('l', c)} THEN CASE WHEN {_missing('r', c)} THEN NULL ELSE r.{c} END ELSE l.{c} END AS {c}"
                              for c in COMPARED)},
       CASE WHEN r.year IS NULL THEN 'Legacy' WHEN l.year IS NULL THEN 'Data_Mart' ELSE 'Both' END AS sources,
       CASE WHEN l.year IS NULL OR r.year IS NULL THEN '' ELSE concat_ws(',', {', '.join(
           f"CASE WHEN ({_missing('l', c)}) AND NOT ({_missing('r', c)}) THEN '{c}' END" for c in COMPARED)}) END AS filled,
       CASE WHEN l.year IS NULL OR r.year IS NULL THEN '' ELSE concat_ws(',', {', '.join(
           f"CASE WHEN NOT ({_missing('l', c)}) AND NOT ({_missing('r', c)}) AND l.{c} <> r.{c} THEN '{c}' END" for c in COMPARED)})
       END AS conflicts
FROM l FULL JOIN r USING (name, year)
"""

FLEET_EXCEPT_SQL = "SELECT * FROM fleet_legacy EXCEPT SELECT * FROM fleet_mart"

FLEET_UNION_ALL_SQL = "SELECT * FROM fleet_legacy UNION ALL SELECT * FROM fleet_mart"

SNAPSHOT_VERIFY_SQL = """
SELECT 'actual' AS _side_, * FROM (SELECT * FROM fleet_mart EXCEPT SELECT * FROM fleet_legacy)
UNION ALL
SELECT 'expected' AS _side_, * FROM (SELECT * FROM fleet_legacy EXCEPT SELECT * FROM fleet_mart)
"""


def _text_sql(c: str) -> str:
    if c in ("acceleration", "displacement", "miles_per_gallon"):
        return f"CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} AS VARCHAR) END"
    return f"CAST({c} AS VARCHAR)"


FLEET_STRINGIFY_SQL = "SELECT " + ", ".join(
    f"coalesce({_text_sql(c)}, '') AS {c}" for c in
    ("acceleration", "cylinders", "displacement", "horsepower", "miles_per_gallon", "name", "origin",
     "weight_in_lbs", "year")) + " FROM fleet_legacy"

RECON_GENERIC_ENCODE_SQL = (
    "SELECT " + ", ".join([f"'{c}' AS col{i}" for i, c in enumerate(_COLS.split(", "), 1)]
                          + [f"NULL::VARCHAR AS col{i}" for i in range(10, 51)]
                          + ["'_id_' AS _id_", "'_bus_dt_' AS _bus_dt_", "'_comment_' AS _comment_"])
    + "\nUNION ALL\nSELECT " + ", ".join(
        [f"{_text_sql(c)} AS col{i}" for i, c in enumerate(_COLS.split(", "), 1)]
        + [f"NULL::VARCHAR AS col{i}" for i in range(10, 51)]
        + [f"'{generic.result_id(RUN_ID, 1)}' AS _id_", f"'{BUS_DT}' AS _bus_dt_",
           "'Only in Legacy' AS _comment_"])
    + f"\nFROM ({RECON_ONLY_LEFT_SQL})")

RECON_GENERIC_DECODE_SQL = RECON_ONLY_LEFT_SQL

RECON_KEY_FANOUT_SQL = """
WITH l AS (SELECT name, year, count(*) AS n FROM fleet_legacy WHERE name IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
r AS (SELECT name, year, count(*) AS n FROM fleet_mart WHERE name IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
b AS (SELECT coalesce(l.name, r.name) AS name, coalesce(l.year, r.year) AS year, coalesce(l.n, 0) AS left_rows,
             coalesce(r.n, 0) AS right_rows FROM l FULL OUTER JOIN r ON l.name = r.name AND l.year = r.year)
SELECT name, year, left_rows, right_rows, left_rows * right_rows AS pairs FROM b WHERE left_rows > 1 OR right_rows > 1
"""


def _sides_differ_sql(actual: str, expected: str) -> str:
    return f"(SELECT count(*) FROM (SELECT {_COLS} FROM {actual} EXCEPT SELECT {_COLS} FROM {expected}))"


# Without ``details``, whose wording is free.
RECON_CONTROL_JOB_SQL = f"""
WITH c AS (SELECT {_sides_differ_sql("fleet_mart", "fleet_legacy")} AS a, {_sides_differ_sql("fleet_legacy", "fleet_mart")} AS e)
SELECT 'snapshots' AS "check", CASE WHEN a + e = 0 THEN 'passed' ELSE 'failed' END AS outcome,
       a AS extra_actual, e AS extra_expected FROM c
UNION ALL VALUES ('legacy_accounted', 'passed', 0, 0), ('mart_accounted', 'passed', 0, 0),
                 ('stacked_layout', 'failed', NULL, NULL)
"""

_PLAIN_SQL = r"trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n' || chr(160) || ']+', ' ', 'g'), ' ')"


def _keys_sql(table: str) -> str:
    return (f"SELECT name, year, count(*) AS n, {_PLAIN_SQL} AS plain FROM {table} "
            "WHERE name IS NOT NULL AND year IS NOT NULL GROUP BY ALL")


RECON_NEAR_MATCHES_SQL = f"""
WITH l AS ({_keys_sql("fleet_legacy")}), m AS ({_keys_sql("fleet_mart")})
SELECT l.year, l.name AS legacy_name, m.name AS data_mart_name, l.n AS legacy_rows, m.n AS data_mart_rows
FROM l ANTI JOIN fleet_mart x ON x.name = l.name AND x.year = l.year
JOIN (SELECT * FROM m ANTI JOIN fleet_legacy x ON x.name = m.name AND x.year = m.year) m ON m.year = l.year AND m.plain = l.plain
"""
