"""A caller's own aggregate and row function against plain Python.  All rows are made up for the tests."""

import random
from collections import defaultdict

import pytest

from tessera.operators import udf

# Mean and values seen, as a caller might write them.
SPREAD = udf.Aggregate(initialize=lambda: (0, 0, frozenset()), update=lambda s, x: s if x is None else (s[0] + 1, s[1] + x, s[2] | {x}),
                       merge=lambda a, b: (a[0] + b[0], a[1] + b[1], a[2] | b[2]),
                       evaluate=lambda s: {"mean": s[1] / s[0] if s[0] else None, "seen": sorted(s[2])})


@pytest.mark.parametrize("partitions", [1, 30])
def test_aggregate_with_a_hot_key_null_keys_and_null_values(spark, partitions):
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", "hot", None, f"k{i % 50}"]), i % 3 or None, rng.choice([None, *range(9)])) for i in range(3_000)]
    want = defaultdict(list)
    for a, b, x in rows:
        want[a, b].append(x)
    df = spark.createDataFrame(rows, "a string, b int, x bigint").repartition(partitions)
    got = udf.aggregate_by(df, ["a", "b"], ["x"], SPREAD, "mean double, seen array<bigint>").collect()
    assert {(r["a"], r["b"]): (r["mean"], r["seen"]) for r in got} == {
        key: (sum(known) / len(known) if (known := [x for x in xs if x is not None]) else None, sorted(set(known)))
        for key, xs in want.items()}
    assert len(got) == len(want)


def test_aggregate_shuffles_states_instead_of_rows(spark):
    df = spark.range(20_000, numPartitions=4).selectExpr("'one' AS a", "id AS x")
    counted = udf.Aggregate(lambda: 0, lambda s, x: s + 1, lambda a, b: a + b, lambda s: {"n": s})
    out = udf.aggregate_by(df, ["a"], ["x"], counted, "n bigint")
    assert [tuple(r) for r in out.collect()] == [("one", 20_000)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    # The first exchange, lowest in the plan, comes after the first pass over the rows.
    assert plan.rindex("Exchange") < plan.rindex("MapInArrow")


def test_aggregate_of_no_rows(spark):
    assert udf.aggregate_by(spark.createDataFrame([], "a string, x bigint"), ["a"], ["x"], SPREAD, "mean double, seen array<bigint>").count() == 0


def test_rows_from_a_row(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), (None, 2), ("c", None)], "s string, n int")
    out = udf.expand_rows(df, lambda s, n: [(i, f"{s}{i}") for i in range(n or 0)], ["s", "n"], "i int, label string")
    assert sorted(map(str, (tuple(r) for r in out.collect()))) == sorted(
        map(str, [("a", 3, 0, "a0"), ("a", 3, 1, "a1"), ("a", 3, 2, "a2"), (None, 2, 0, "None0"), (None, 2, 1, "None1")]))
