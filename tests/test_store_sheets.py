"""Stored-table verbs, the generic store round trip, workbook cells and set checks."""

import pytest

from tessera.operators import generic
from tessera.operators.sets import unequal_rows, union_many, verification_report, verify_tables
from tessera.session import job_dir
from tessera.sources import store

ROWS = [(1, "a", 90.0), (2, "b", None), (2, "b", None), (3, "c", 100.5)]
SCHEMA = "student_id bigint, name string, percentage double"


def test_select_update_delete(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert store.select_where(df, {"percentage": 90.0}).count() == 1
    assert store.select_where(df, {}).count() == 4
    upd = store.update_where(df, {"percentage": 100.5}, {"percentage": 100.0})
    assert sorted(r.percentage or 0 for r in upd.collect()) == [0, 0, 90.0, 100.0]
    assert store.delete_where(df, {"name": "b"}).count() == 2
    with pytest.raises(ValueError):
        store.select_where(df, {"nme": "b"})
    with pytest.raises(ValueError):
        store.delete_where(df, {})


def test_criteria_reach_the_scan(spark, tiny):
    found = store.select_where(spark.read.parquet(f"{tiny}/students.parquet"), {"name": "x", "student_id": 3})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(name,x)" in plan and "EqualTo(student_id,3)" in plan


def test_truncate_overwrite_append(spark):
    table = job_dir(spark, "t-students")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(table)
    store.table_overwrite(spark.read.parquet(table).distinct(), table)
    assert spark.read.parquet(table).count() == 3
    store.table_truncate(spark, table)
    after = spark.read.parquet(table)
    assert after.count() == 0 and after.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
    store.table_append(spark.createDataFrame(ROWS[:1], SCHEMA), table)
    assert spark.read.parquet(table).count() == 1


def test_generic_round_trip_and_width_limit(spark):
    df = spark.createDataFrame([(1.5, "x", None), (float("nan"), None, 3)], "a double, b string, c int")
    enc = generic.encode(df, "r", 4, "2026-01-01", "note")
    assert enc.count() == 3
    header = enc.where("_id_ = '_id_'").first()
    assert (header.col1, header.col3, header._bus_dt_) == ("a", "c", "_bus_dt_")
    store_path = job_dir(spark, "t-generic")
    generic.append_to_store(enc, store_path, "r", 4, "2026-01-01")
    # Other stages and dates of the run are stored on their own, and storing again replaces only one result.
    for stage, date in ((5, "2026-01-01"), (4, "2026-01-02"), (5, "2026-01-01")):
        generic.append_to_store(generic.encode(df.limit(1), "r", stage, date, "x"), store_path, "r", stage, date)
    stored = generic.read_store(spark, store_path)
    back = generic.decode(stored, "r", 4, "2026-01-01", df.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    assert stored.where("_id_ = '_id_'").count() == 3 and stored.count() == 7
    wide = spark.range(1).selectExpr(*[f"id as c{i}" for i in range(51)])
    with pytest.raises(ValueError):
        generic.encode(wide, "r", 1, "d", "x")


CELLS = [
    ("b1", "roster", 1, 1, "string", "student_id"), ("b1", "roster", 1, 2, "string", "name "),
    ("b1", "roster", 1, 3, "string", "percentage"),
    ("b1", "roster", 2, 1, "string", "bigint"), ("b1", "roster", 2, 2, "string", "string"),
    ("b1", "roster", 2, 3, "string", "double"),
    ("b1", "roster", 3, 1, "numeric", "7.0"), ("b1", "roster", 3, 2, "string", "Ann"),
    ("b1", "roster", 3, 3, "formula", "=A1*2"),
    ("b1", "roster", 4, 1, "string", "bigint"), ("b1", "roster", 4, 2, "string", "string"),
    ("b1", "roster", 4, 3, "string", "double"),
    ("b1", "roster", 5, 1, "string", "x9"), ("b1", "roster", 5, 3, "numeric", "55.5"),
    ("b1", "Execute", 1, 1, "string", "run all"),
]


def test_verify_tables_merges_repeats_before_one_shuffle(spark):
    nan = float("nan")
    a = spark.createDataFrame([(1, nan), (1, nan), (None, None), (2, 0.0), (3, 1.0), (3, 1.0)], "k int, v double")
    b = spark.createDataFrame([(1.0, 4), (nan, 1), (None, None), (-0.0, 2), (None, 5), (None, 5)], "v double, k int")
    diff = verify_tables(a, b)
    plan = diff._jdf.queryExecution().executedPlan().toString()
    # The other exchanges find the groups of rows that may differ.
    assert plan.count("Exchange hashpartitioning(k#") == 1 and "LeftAnti" not in plan
    assert sorted(map(tuple, diff.collect())) == [("actual", 3, 1.0), ("expected", 4, 1.0), ("expected", 5, None)]


def test_verify_tables_and_union_many(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "n int, s string")
    b = spark.createDataFrame([("x", 1), (None, 3)], "s string, n int")
    diff = verify_tables(a, b)
    assert sorted((r._side_, r.n) for r in diff.collect()) == [("actual", 2), ("expected", 3)]
    assert verification_report(diff)["status"] == "failed"
    assert union_many([a] * 5).count() == 15
    with pytest.raises(ValueError):
        union_many([])


def test_equal_parts_of_tables_are_not_shuffled(spark):
    rows = [(i % 700, float(i % 3) or -0.0, None if i % 5 else str(i)) for i in range(3_000)]
    a, b = (spark.createDataFrame(r, "n int, x double, s string") for r in (rows, rows[::-1]))
    assert [df.count() for df in unequal_rows(a, b)] == [0, 0]
    changed = spark.createDataFrame([*rows[1:], rows[7], (1, float("nan"), "new")], a.schema)
    left, right = unequal_rows(a, changed)
    assert 0 < left.count() < 100 and 0 < right.count() < 100
    for multiset in (False, True):
        diff = (lambda x, y: x.exceptAll(y)) if multiset else (lambda x, y: x.subtract(y))
        want = [("actual", *r) for r in diff(a, changed).collect()] + [("expected", *r) for r in diff(changed, a).collect()]
        assert sorted(map(str, map(tuple, verify_tables(a, changed, multiset).collect()))) == sorted(map(str, want))


def test_observed_metrics_and_side_records(spark):
    from pyspark.sql import functions as F

    from tessera.operators.aggregates import observe_metrics, tee_side_records

    df = spark.createDataFrame([(i, "Rejected" if i % 4 == 0 else "New") for i in range(12)], "id int, t string")
    observed, obs = observe_metrics(df, "m", {"rows": F.count(F.lit(1)), "twos": F.sum(F.lit(2))})
    assert observed.count() == 12 and obs.get == {"rows": 12, "twos": 24}
    base = job_dir(spark, "t-tee")
    tee_side_records(df, F.col("t") == "Rejected", f"{base}/main", f"{base}/side")
    assert spark.read.parquet(f"{base}/main").count() == 12
    assert sorted(r.id for r in spark.read.parquet(f"{base}/side").collect()) == [0, 4, 8]


def test_scalar_udf_and_batches(spark):
    import pandas as pd

    from tessera.operators.udf import map_batches, scalar_udf

    df = spark.createDataFrame([(1, 2), (3, 4), (None, 1)], "n1 int, n2 int")
    add = scalar_udf(lambda a, b: a + b, "double")
    assert [r.s for r in df.select(add("n1", "n2").alias("s")).collect()][:2] == [3.0, 7.0]
    out = map_batches(df, lambda b: pd.DataFrame({"m": b["n2"] * 2}), "m long")
    assert sorted(r.m for r in out.collect()) == [2, 4, 8]


def test_results_do_not_depend_on_partitioning(spark, tiny):
    from tessera.plans import fleet, trades

    from .conftest import rows_of

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = (rows_of(fleet.recon_summary(spark, tiny)), rows_of(trades.connected_trade_groups(spark, tiny)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = (rows_of(fleet.recon_summary(spark, tiny)), rows_of(trades.connected_trade_groups(spark, tiny)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
