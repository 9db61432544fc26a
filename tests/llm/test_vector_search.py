"""Neighbours against brute force: exact on small tables, nearly all found on larger ones."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import vector_search as search


def brute(rows, k):
    ids = np.array([i for i, _ in rows])
    m = np.array([v for _, v in rows], dtype=np.float64)
    out = {}
    for i, v in zip(ids, m, strict=True):
        if i % 20 == 0:
            s = m @ v
            order = [j for j in np.lexsort((ids, -np.round(s, 12))) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), round(float(s[j]), 9)) for j in order]
    return out


def found(df, k=20):
    out = {}
    for r in search.nearest(df, F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r["query_id"], [])) + 1
        out[r["query_id"]].append((r["vec_id"], round(r["score"], 9)))
    return out


def frame(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id bigint, embedding array<double>")


def test_small_table_is_exact_with_equal_vectors_and_ties(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-2, 3, 6) + 0.5) for i in range(90)]
    rows += [(i, rows[0][1]) for i in range(100, 160)] + [(i, 2 * rows[3][1]) for i in range(200, 225)]
    assert found(frame(spark, rows)) == brute(rows, 20)


def test_fewer_candidates_than_asked_for(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.0, 1.0]), (3, [1.0, 1.0])]
    assert found(frame(spark, rows)) == {0: [(3, 1.0), (20, 0.0)], 20: [(3, 1.0), (0, 0.0)]}


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (20, None), (40, [0.0, 0.0]), (1, [nan, 1.0]), (2, [inf, 1.0]), (3, [None, 1.0]),
            (None, [1.0, 1.0]), (5, [2.0, 1.0]), (5, [2.0, 1.0]), (60, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("first", F.lit("x"))
    assert found(df) == {0: [(5, 4.0)]}
    assert search.nearest(df.where("vec_id = 20"), F.lit(True)).count() == 0


def test_vectors_are_compared_with_those_of_their_length(spark):
    rows = [(i, [1.0, float(i)]) for i in range(8)] + [(i, [1.0, 2.0, float(i)]) for i in (100, 101, 120)]
    got = found(frame(spark, rows))
    assert [i for i, _ in got[0]] == [1, 2, 3, 4, 5, 6, 7]
    assert got[100] == [(120, 12_005.0), (101, 10_105.0)] and got[120] == [(101, 12_125.0), (100, 12_005.0)]


def test_recall_on_stored_embeddings_in_several_blocks(spark, tiny, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(search, "COMPARED_LEAST", 20)
    df = spark.read.parquet(f"{tiny}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    got, want = found(df), brute(rows, 20)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert got.keys() == want.keys() and hits >= 0.9 * 20 * len(want)
