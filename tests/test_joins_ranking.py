"""Band and previous-period joins, densification, depth picks and first-by-order."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.operators.joins import band_join, densify_series, previous_period_join
from tessera.operators.ranking import first_by_order, value_at_depth

BANDS = [("A+", 90.0, 100.0), ("A", 80.0, 90.0), ("B", 50.0, 79.99), ("HON", 95.0, 99.0), ("AUDIT", None, 10.0)]


def test_band_join_edges_overlap_gaps_and_nulls(spark):
    facts = spark.createDataFrame([(1, 90.0), (2, 79.995), (3, None), (4, 96.0), (5, 50.0), (6, 5.0)],
                                  "id int, p double")
    bands = spark.createDataFrame(BANDS, "grade string, lo double, hi double")
    got = sorted((r.id, r.grade) for r in band_join(facts, bands, "p", "lo", "hi").collect())
    assert got == [(1, "A"), (1, "A+"), (4, "A+"), (4, "HON"), (5, "B")]


def test_band_join_equals_all_comparisons_for_lengths_of_any_size(spark):
    rnd = random.Random(3)
    inf = float("inf")
    bands = [(i, lo := rnd.uniform(-1e3, 1e3), lo + 10 ** rnd.uniform(-9, 5)) for i in range(60)]
    bands += [(60, 5.0, 5.0), (61, -inf, 0.0), (62, 0.0, inf), (63, 3.0, 1.0), (64, None, 9.0), (65, 1e-12, 2e-12)]
    values = [rnd.uniform(-1e3, 1e3) for _ in range(200)] + [5.0, 0.0, 1.5e-12, inf, None, bands[0][1], bands[0][2]]
    got = band_join(spark.createDataFrame(list(enumerate(values)), "id int, v double"),
                    spark.createDataFrame(bands, "band int, lo double, hi double"), "v", "lo", "hi")
    want = sorted((i, b) for i, v in enumerate(values) for b, lo, hi in bands
                  if v is not None and lo is not None and lo <= v <= hi)
    assert sorted((r.id, r.band) for r in got.collect()) == want


def test_band_join_on_dates_with_open_ended_bands(spark):
    day = dt.date
    facts = spark.createDataFrame([(1, day(2024, 2, 29)), (2, day(2026, 1, 1)), (3, None)], "id int, d date")
    bands = spark.createDataFrame([("y", day(2024, 1, 1), day(2024, 12, 31)), ("open", day(2024, 2, 29), day(9999, 12, 31)),
                                   ("day", day(2026, 1, 1), day(2026, 1, 1))], "b string, lo date, hi date")
    got = sorted((r.id, r.b) for r in band_join(facts, bands, "d", "lo", "hi").collect())
    assert got == [(1, "open"), (1, "y"), (2, "day"), (2, "open")]


def test_previous_period_needs_both_years_to_rise(spark):
    df = spark.createDataFrame([("P", "1997-98", 5), ("P", "1998-99", 6), ("P", "1999-00", 7), ("P", "2000-01", 8),
                                ("Q", "1998-99", 1), ("Q", "2000-01", 2)], "k string, duration string, v int")
    got = sorted((r.k, r.duration, r.duration_prev, r.v_prev)
                 for r in previous_period_join(df, "duration", ["v"], ["k"]).collect())
    assert got == [("P", "1998-99", "1997-98", 5), ("P", "2000-01", "1999-00", 7)]


def test_densify_fills_missing_and_keeps_largest_duplicate(spark):
    df = spark.createDataFrame([("t1", "d1", 1.0), ("t1", "d2", 2.0), ("t1", "d2", 5.0), ("t2", "d3", None),
                                ("t2", "d1", 3.0)], "t string, d string, c double")
    got = sorted(tuple(r) for r in densify_series(df, "t", "d", "c").collect())
    assert got == [("t1", "d1", 1.0), ("t1", "d2", 5.0), ("t1", "d3", 0.0),
                   ("t2", "d1", 3.0), ("t2", "d2", 0.0), ("t2", "d3", 0.0)]


def test_value_at_depth_fewer_exact_and_more(spark):
    rows = [("few", i) for i in range(3)] + [("exact", i) for i in range(10)] + [("many", i) for i in range(25)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.v for r in value_at_depth(df, ["g"], [F.col("v").asc()], 10, ["v"]).collect()}
    assert got == {"few": 2, "exact": 9, "many": 9}


def test_first_by_order_nulls_first_nan_last(spark):
    df = spark.createDataFrame([("k", 2.0, 1), ("k", None, 2), ("j", float("nan"), 1), ("j", 3.0, 2)],
                               "key string, w double, x int")
    got = {r.key: (r.w, r.x) for r in first_by_order(df, ["key"], ["w"]).collect()}
    assert got == {"k": (None, 2), "j": (3.0, 2)}
