"""The tree of shared beginnings against one built from whole texts."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import prefix_tree as tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def heads(conv_id):
    """How many turns a conversation takes from the first of its three neighbours."""
    return conv_id * 7 % 5


def grown(df):
    return tree.prefix_tree(df, F.col("conv_id") - F.pmod("conv_id", F.lit(3)), F.col("conv_id") * 7 % 5, longest_head=4)


def brute(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            role, text = role or "", text or ""
            digest = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
            turns[conv_id].append((turn is not None, turn or 0, role, digest, text))
    turns = {c: [(t[2], t[4]) for t in sorted(found)] for c, found in turns.items()}
    whole = {c: tuple(turns.get(c - c % 3, [])[:heads(c)] + own[heads(c):]) for c, own in turns.items()}
    members = defaultdict(list)
    for c, sequence in whole.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(c)
    out = Counter()
    for node, among in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in below if n}
        ends = ",".join(str(c) for c in sorted(among) if whole[c] == node)
        out[min(among), len(node), min(members[node[:-1]]) if node else None, len(among),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


# Made-up chat turns: shared openings, equal conversations, nulls, equal turn numbers, texts that only differ in the role.
TURNS = [(c, t, "user" if t % 2 else "bot", f"{'ä' * (t % 3)} turn {t if t < 4 else c // 4}") for c in range(40) for t in range(1, 2 + c % 7)]
TURNS += [(50, None, None, None), (50, 1, "user", ""), (50, 1, "user", "b"), (50, 1, "bot", "b"), (50, 1, "bot", "b"),
          (51, 5, "bot", "b"), (None, 1, "user", "lost"), (61, 1, "", "ab"), (62, 1, "a", "b")]


def test_nodes_match_whole_texts(spark):
    df = spark.createDataFrame(TURNS, SCHEMA).withColumns({"node": F.lit("x"), "depth": F.lit(None).cast("int")})
    assert Counter(map(tuple, grown(df).collect())) == brute(TURNS)


def test_large_group_of_equal_conversations_over_several_id_ranges(spark, monkeypatch):
    monkeypatch.setattr(tree, "ID_RANGE", 16)
    rows = [(c, t, "user", "hello") for c in range(0, 600, 3) for t in (1, 2)]
    got = grown(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(map(tuple, got)) == brute(rows) and max(r["n_convs"] for r in got) == 200


def test_one_very_long_conversation(spark):
    rows = [(0, t, "user", str(t)) for t in range(30_000)]
    got = grown(spark.createDataFrame(rows, SCHEMA)).agg(F.count("*"), F.max("depth"), F.sum("n_leaves")).first()
    assert tuple(got) == (30_001, 30_000, 30_001)


def test_no_conversations(spark):
    assert grown(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprints_join_in_any_grouping():
    a, b, c = (tree.of_turn(hashlib.sha256(x).digest()) for x in (b"a", b"b", b"c"))
    assert tree.join(tree.join(a, b), c) == tree.join(a, tree.join(b, c)) != tree.join(tree.join(b, a), c)
    assert tree.join(a, tree.EMPTY) == a == tree.join(tree.EMPTY, a)


def test_collision_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(tree, "as_key", lambda fingerprint: b"same")
    with pytest.raises(Exception, match="collide"):
        grown(spark.createDataFrame([(0, 1, "user", "a"), (3, 1, "user", "b")], SCHEMA)).collect()
