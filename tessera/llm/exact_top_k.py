"""Exact search for the highest inner products, with vectors split by components over many tasks.

A score is the sum of partial scores, one per segment of the components, and no task needs more than one
segment of a vector to compute its part.  Three phases find the best without adding up all sums:

1. Every task lists the vectors with the best partial scores of its segment for each query.  The whole scores of those
   listed give a cutoff that the final result cannot fall below.
2. A sum that reaches the cutoff has a part that reaches the cutoff divided by the number of segments.  Every task lists
   all vectors whose partial scores do.
3. Only listed vectors are scored whole, and the best of them are the result.

Vectors lie in blocks of bounded size, and every query visits every block.  Equal vectors are searched once;
as ties go to smaller ids, only their smallest ids can appear in a result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

SEGMENTS = 2
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096
# Queries whose partial scores for a block are in memory at once.
QUERIES_AT_ONCE = 256

LISTED = "asked_by bigint, query array<bigint>, listed array<bigint>"
FOUND = "asked_by bigint, vec_id bigint, score bigint"


def scaled(vector: Column, factor: int) -> Column:
    """Components times ``factor``, rounded down; null for vectors that are null or hold null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products of all pairs of rows, computed in doubles as long as these are exact."""
    bound = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if bound < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    if bound < 2**63:
        return queries @ vectors.T
    raise OverflowError("scores do not fit into 64 bits")


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.array(vectors.to_list(), np.int64).reshape(len(vectors), width)


def segment_lists(key: tuple, vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query the ``first`` ids of the vectors that one segment of one block lists.

    Without a cutoff these are the ``k`` with the best partial scores, with one all that can reach it.
    """
    width, segment = key[0], key[1]
    listed = []
    if len(vectors) and len(queries):
        part = slice(segment * width // SEGMENTS, (segment + 1) * width // SEGMENTS)
        ids, pieces = vectors["first"].to_numpy(), matrix(vectors["piece"], part.stop - part.start)
        asked = matrix(queries["query"], width)[:, part]
        cutoffs = queries["cutoff"].to_list()
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            scores = products(asked[start:start + QUERIES_AT_ONCE], pieces)
            for partial, cutoff in zip(scores, cutoffs[start:start + QUERIES_AT_ONCE], strict=False):
                if not pd.isna(cutoff):
                    # The cutoff divided by the number of segments, rounded up.
                    listed.append(ids[partial >= -(-int(cutoff) // SEGMENTS)])
                elif k < len(ids):
                    listed.append(ids[np.argpartition(-partial, k)[:k]])
                else:
                    listed.append(ids)
    return pd.DataFrame({"asked_by": queries["asked_by"][:len(listed)], "query": queries["query"][:len(listed)], "listed": listed})


def whole_scores(key: tuple, vectors: pd.DataFrame, lists: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best ids of one block among the vectors listed for each query, by their whole scores."""
    found = {"asked_by": [], "vec_id": [], "score": []}
    if len(vectors) and len(lists):
        vectors = vectors.sort_values("first", ignore_index=True)
        firsts, ids, stored = vectors["first"].to_numpy(), vectors["ids"].to_list(), matrix(vectors["vector"], key[0])
        for asked_by, group in lists.groupby("asked_by"):
            rows = np.searchsorted(firsts, np.unique(np.concatenate(group["listed"].to_list())))
            scores = products(matrix(group["query"][:1], key[0]), stored[rows])[0]
            # Equal scores of more than k vectors are cut by their smallest ids, which are in order here.
            best = np.lexsort((firsts[rows], -scores))[:k]
            hits = sorted((-int(scores[i]), vec_id) for i in best for vec_id in ids[rows[i]])[:k]
            found["asked_by"] += [asked_by] * len(hits)
            found["vec_id"] += [vec_id for _, vec_id in hits]
            found["score"] += [-negative for negative, _ in hits]
    return pd.DataFrame(found).astype("int64")


def highest(vectors: DataFrame, is_query: Column, k: int = 10, factor: int = 1024) -> DataFrame:
    """The ``k`` highest scores of each query row among all other rows: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components count as ``floor(factor * x)``, and scores are their exact
    inner products; equal scores rank by ``vec_id``.  Rows without id and vectors that are null or hold null or non-finite
    components take no part; vectors of different lengths are not compared.  With fewer than ``k``
    candidates all are returned.  Scores beyond 64 bits are an error.
    """
    checkpoint_root(vectors.sparkSession)
    clean = (vectors.select(F.col("vec_id").cast("bigint"), scaled(F.col("embedding"), factor).alias("vector"), is_query.alias("asks"))
             .where("vec_id IS NOT NULL AND vector IS NOT NULL"))
    # A query may find itself, so it looks for one more.
    most = k + 1
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (clean.withColumn("_rank", F.dense_rank().over(by_id)).where(F.col("_rank") <= most)
                .groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
                .select("vector", "ids", F.col("ids")[0].alias("first"), F.size("vector").alias("width")).checkpoint(eager=True))
    asking = clean.where("asks").select("vec_id", "vector").distinct().join(
        distinct.select("vector", F.col("first").alias("asked_by"), "width"), "vector").checkpoint(eager=True)
    queries = asking.select("asked_by", F.col("vector").alias("query"), "width").distinct()

    blocks, parts = max(1, -(-distinct.count() // BLOCK_VECTORS)), max(1, -(-queries.count() // BLOCK_QUERIES))
    placed = distinct.withColumns({"block": F.pmod(F.xxhash64("first"), F.lit(blocks)),
                                   "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})
    # A piece holds the components of one segment.
    begin, end = (F.call_function("div", (F.col("segment") + i) * F.col("width"), F.lit(SEGMENTS)).cast("int") for i in (0, 1))
    pieces = placed.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)))).select(
        "width", "segment", "block", "part", "first", F.slice("vector", begin + 1, end - begin).alias("piece"))

    def best_by(cutoffs: DataFrame) -> DataFrame:
        """The best ids by block, among the vectors that the segments list for queries with these cutoffs."""
        sent = cutoffs.select(
            "width", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("segment"), "asked_by", "query", "cutoff",
            F.pmod(F.xxhash64("asked_by"), F.lit(parts)).cast("int").alias("part")).withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1))))
        cell = ["width", "segment", "block", "part"]
        lists = pieces.groupBy(*cell).cogroup(sent.groupBy(*cell)).applyInPandas(
            lambda key, stored, asked: segment_lists(key, stored, asked, most).assign(
                width=key[0], block=key[2], part=key[3]), LISTED + ", width int, block bigint, part int")
        cell = ["width", "block", "part"]
        return placed.groupBy(*cell).cogroup(lists.groupBy(*cell)).applyInPandas(
            lambda key, stored, listed: whole_scores(key, stored, listed, most), FOUND)

    order = Window.partitionBy("asked_by").orderBy(F.desc("score"), "vec_id")
    first = best_by(queries.withColumn("cutoff", F.lit(None).cast("bigint")))
    # Fewer ids than asked for mean that all vectors were listed.
    reached = (first.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most)
               .groupBy("asked_by").agg(F.when(F.count(F.lit(1)) == most, F.min("score")).alias("cutoff")))
    found = best_by(queries.join(reached, "asked_by"))
    lists = (found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most)
             .groupBy("asked_by").agg(F.array_sort(F.collect_list(F.struct("_rank", "vec_id", "score"))).alias("hits")))
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return (asking.select(F.col("vec_id").alias("query_id"), "asked_by").join(lists, "asked_by")
            .select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def embedding_top_scores(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest scores of every embedding whose id is divisible by 100, among all embeddings."""
    return highest(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
