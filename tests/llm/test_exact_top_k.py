"""Highest scores against brute force: always exact."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_top_k as search


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def brute(rows, k, every=10):
    vectors = {(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows if i is not None and usable(v)}
    out = {}
    for i, v in vectors:
        if i % every == 0:
            scores = {(-sum(a * b for a, b in zip(v, w, strict=True)), j) for j, w in vectors if j != i and len(w) == len(v)}
            out[i] = [(j, -s) for s, j in sorted(scores)[:k]]
    return {i: best for i, best in out.items() if best}


def found(spark, rows, k=5):
    df = spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v]) for i, v in rows],
                               "vec_id bigint, embedding array<double>").withColumns({"first": F.lit("x"), "width": F.lit(0)})
    out = {}
    for r in search.highest(df, F.col("vec_id") % 10 == 0, k).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r["query_id"], [])) + 1
        out[r["query_id"]].append((r["vec_id"], r["score"]))
    return out


@pytest.fixture
def small_blocks(monkeypatch):
    # Python workers import the module anew, so the segments stay as they are.
    monkeypatch.setattr(search, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 7)


def test_random_vectors_in_many_blocks(spark, small_blocks):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 9)))]
    assert found(spark, rows) == brute(rows, 5)


def test_ties_equal_vectors_and_negative_scores(spark, small_blocks):
    rng = np.random.default_rng(4)
    rows = [(i, v) for i, v in enumerate((rng.integers(-1, 2, (200, 3)) / 2).tolist())]
    rows += [(i, [0.5, 0.5, -0.5]) for i in range(300, 420)] + [(i, [-3.0, 0.0, 0.0]) for i in range(500, 511)]
    assert found(spark, rows) == brute(rows, 5)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (10, None), (20, [0.0, 0.0]), (1, [nan, 1.0]), (2, [inf, 1.0]), (3, [None, 1.0]), (None, [1.0, 1.0]),
            (5, [2.0, 1.0]), (5, [2.0, 1.0]), (30, []), (31, []), (40, [1.0]), (50, [1.0, 0.0, 0.0]), (51, [1e-9, -1e-9, 0.0]),
            (60, [2e6, 0.1]), (7, [1.5e6, -0.1])]
    assert found(spark, rows) == brute(rows, 5)
    assert found(spark, rows[1:2]) == {}


def test_scores_beyond_64_bits_are_an_error(spark):
    with pytest.raises(Exception, match="64 bits"):
        found(spark, [(0, [1e12]), (1, [1e12])])


def test_stored_embeddings(spark, tiny):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").collect()]
    assert found(spark, rows, 10) == brute(rows, 10)
