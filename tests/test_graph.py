"""Connected groups: a hand-worked graph, hubs, long chains, the round limit and union-find agreement."""

import random

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.ranking import global_ordinal
from tessera.plans.trades import update_trade_groups
from tessera.session import job_dir

SCHEMA = "trade_ref_id string, trade_ref_group string"


def desk_edges():
    """Two desks joined by one trade, a ring of three groups, and a group that shares nothing."""
    desks = [("swap", "east"), ("repo", "east"), ("repo", "west"), ("bond", "west"), ("bond", "west")]
    ring = [("r1", "ring-a"), ("r1", "ring-b"), ("r2", "ring-b"), ("r2", "ring-c"), ("r3", "ring-c"), ("r3", "ring-a")]
    return desks + ring + [("solo", "lone"), (None, "abandoned"), ("adrift", None)]


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    clean = {(g, m) for m, g in edges if m is not None and g is not None}
    for g, m in clean:
        parent[find(("g", g))] = find(("m", m))
    ranks = {g: i for i, g in enumerate(sorted({g for g, _ in clean}), 1)}
    best = {}
    for g in ranks:
        root = find(("g", g))
        best[root] = min(best.get(root, ranks[g]), ranks[g])
    return {(g, m): best[find(("g", g))] for g, m in clean}


def test_ids_are_the_smallest_rank_of_each_component(spark):
    df = spark.createDataFrame(desk_edges(), SCHEMA)
    got = {(r.trade_ref_group, r.trade_ref_id): r.group_id
           for r in graph.connected_groups(df, "trade_ref_id", "trade_ref_group").collect()}
    # Ranks among linked groups: east 1, lone 2, ring-a 3, ring-b 4, ring-c 5, west 6.
    assert len(got) == 11
    assert {g: i for (g, _), i in got.items()} == {
        "east": 1, "west": 1, "lone": 2, "ring-a": 3, "ring-b": 3, "ring-c": 3}


def test_hub_with_many_members_gets_one_id(spark):
    # One group with 20,000 members, each of which also sits in a group of its own.
    members = spark.range(20_000).select(F.concat(F.lit("m"), "id").alias("trade_ref_id"), F.col("id"))
    df = (members.select("trade_ref_id", F.lit("hub").alias("trade_ref_group"))
          .unionByName(members.select("trade_ref_id", F.concat(F.lit("own"), "id").alias("trade_ref_group"))))
    ids = graph.connected_groups(df, "trade_ref_id", "trade_ref_group").groupBy("group_id").count().collect()
    assert [tuple(r) for r in ids] == [(1, 40_000)]


def test_groups_without_members_have_ranks(spark):
    df = spark.createDataFrame([("t", "b"), (None, "a"), ("t", "c"), ("u", None)], SCHEMA)
    ranks = {r["group"]: r["rank"] for r in graph.group_ranks(df.withColumnRenamed("trade_ref_group", "group")).collect()}
    assert ranks == {"a": 1, "b": 2, "c": 3}
    got = {r.trade_ref_group: (r.member_label, r.group_label)
           for r in graph.label_round(df, "trade_ref_id", "trade_ref_group").collect()}
    assert got == {"b": (2, 2), "c": (2, 2)}


def test_long_chain_converges(spark):
    edges = []
    for i in range(1000):
        edges += [(f"t{i:04d}", f"G{i:04d}"), (f"t{i:04d}", f"G{i + 1:04d}")]
    df = spark.createDataFrame(edges, SCHEMA)
    got = graph.connected_groups(df, "trade_ref_id", "trade_ref_group")
    assert got.select("group_id").distinct().collect()[0][0] == 1
    assert got.count() == 2000


def test_round_limit_fails_instead_of_returning_partial_labels(spark):
    edges = []
    for i in range(200):
        edges += [(f"t{i:04d}", f"G{i:04d}"), (f"t{i:04d}", f"G{i + 1:04d}")]
    df = spark.createDataFrame(edges, SCHEMA)
    with pytest.raises(RuntimeError):
        graph.connected_groups(df, "trade_ref_id", "trade_ref_group", max_rounds=1).collect()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([f"m{i}" for i in range(8)] + ["g1", None]),
                          st.sampled_from([f"g{i}" for i in range(8)] + [None])), min_size=1, max_size=20))
def test_matches_union_find(spark, edges):
    df = spark.createDataFrame(edges, SCHEMA)
    got = {(r.trade_ref_group, r.trade_ref_id): r.group_id
           for r in graph.connected_groups(df, "trade_ref_id", "trade_ref_group").collect()}
    assert got == union_find(edges)


def test_global_ordinal_equals_row_number(spark):
    df = spark.range(0, 5000, 7).selectExpr("cast(id * 7919 % 5003 as string) as k").distinct()
    got = sorted((r.k, r.rank) for r in global_ordinal(df, ["k"]).collect())
    assert [r for _, r in got] == list(range(1, len(got) + 1))
    assert [k for k, _ in got] == sorted(k for k, _ in got)


def test_label_round_and_checks(spark):
    df = spark.createDataFrame([("a", "G2"), ("a", "G1"), ("b", "G2"), ("b", "G2"), (None, "G3")], SCHEMA)
    got = {(r.trade_ref_group, r.trade_ref_id): (r.member_label, r.group_label)
           for r in graph.label_round(df, "trade_ref_id", "trade_ref_group").collect()}
    assert got == {("G1", "a"): (1, 1), ("G2", "a"): (1, 1), ("G2", "b"): (2, 1)}
    check = graph.single_label_check(df, "trade_ref_id", "trade_ref_group").first()
    assert (check["values"], check.pairs, check.single_label) == (3, 4, False)
    counts = {r.column_name: (r.distinct_values, r.has_null)
              for r in graph.distinct_counts(df, ["trade_ref_id", "trade_ref_group"]).collect()}
    assert counts == {"trade_ref_id": (3, True), "trade_ref_group": (3, False)}


def by_hand(links):
    """Sets of (group, member) links by union-find: group to its set's smallest group name."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for group, member in links:
        a, b = root(("g", group)), root(("m", member))
        parent[max(a, b)] = min(a, b)
    return {group: root(("g", group))[1] for group, _ in links}


@pytest.mark.parametrize("seed", range(4))
def test_daily_update_equals_grouping_from_scratch(spark, seed):
    # Made-up links; some new ones go to known trades, as amended trades do.
    rng = random.Random(seed)
    links = sorted({(f"G{rng.randrange(60):02d}", f"T{rng.randrange(70):02d}") for _ in range(75)})
    new_trades = {f"T{i:02d}" for i in range(0, 70, 6)}
    new = [link for link in links if link[1] in new_trades or rng.random() < 0.1]
    known = [link for link in links if link not in new]
    frame = lambda rows: spark.createDataFrame([*rows, (None, "T99"), ("G99", None)], "trade_ref_group string, trade_ref_id string")
    folder = job_dir(spark, "t-update")
    report = update_trade_groups(spark, frame(known), frame(new), folder)
    before, after, old_trades = by_hand(known), by_hand(links), {m for _, m in known}
    updated = {tuple(r) for r in spark.read.parquet(f"{folder}/updated").select("trade_ref_group", "trade_ref_id", "set_name").collect()}
    assert updated == {(g, m, after[g]) for g, m in links}
    want = set()
    for name in set(after.values()):
        trades = {m for g, m in links if after[g] == name}
        if trades - old_trades:
            want.add((name, len({before[g] for g, _ in known if after[g] == name}), len(trades - old_trades), len(trades)))
    assert {tuple(r) for r in report.collect()} == want


def test_daily_update_stops_at_its_round_limit(spark):
    chain = [(f"G{i // 2:03d}", f"T{(i + 1) // 2:03d}") for i in range(200)]
    frame = lambda rows: spark.createDataFrame(rows, "trade_ref_group string, trade_ref_id string")
    with pytest.raises(RuntimeError, match="did not converge"):
        update_trade_groups(spark, frame(chain[:1]), frame(chain[1:]), job_dir(spark, "t-limit"), max_rounds=1)
