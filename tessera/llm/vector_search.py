"""Nearest neighbours by inner product, found through a permutation index.

A few hundred stored vectors serve as pivots.  Every vector is described by its
nearest pivots in order, and posted with that order in the inverted file of each of
them.  Two vectors that see the pivots in a similar order (a small footrule distance)
are likely to be near each other, so a query ranks candidates by that distance from
the files of its own pivots, and compares the vectors themselves only for the best share.

Vectors are indexed in blocks of bounded size and every query visits every block, so a
group of similar vectors never has to fit in one task.  Equal vectors are indexed and
searched once; since ties go to smaller ids, only the smallest ids of equal vectors can
appear in a result, and no result is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

PIVOTS = 256
# Nearest pivots that describe a vector.
PREFIX = 64
# Part of a block whose vectors are compared with the query, and the least number.
COMPARED_SHARE = 0.3
COMPARED_LEAST = 256
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, at least one of them not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


class PermutationIndex:
    """Inverted files of one block of vectors: per pivot the rows that have it in their prefix, with its place.

    Without pivots every query is compared with all vectors.
    """

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray | None):
        self.vectors, self.pivots = vectors, pivots
        if pivots is None:
            return
        self.prefix = min(PREFIX, len(pivots))
        order = self.nearest_pivots(vectors)
        files = np.argsort(order, axis=None, kind="stable")
        self.rows, self.places = np.divmod(files, self.prefix)
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))])

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, :self.prefix]

    def compared(self, order: np.ndarray) -> np.ndarray:
        """Rows with the smallest footrule distance to a query that sees the pivots in ``order``.

        With absent pivots at the place after the prefix, the distance falls by
        ``2 * (prefix - larger place)`` for every pivot in both prefixes.
        """
        near = np.zeros(len(self.vectors), np.int64)
        for place, pivot in enumerate(order):
            file = slice(self.ends[pivot], self.ends[pivot + 1])
            near[self.rows[file]] += self.prefix - np.maximum(self.places[file], place)
        keep = max(COMPARED_LEAST, int(COMPARED_SHARE * len(near)))
        return np.argpartition(-near, keep)[:keep] if keep < len(near) else np.arange(len(near))

    def search(self, queries: np.ndarray, k: int):
        """For each query the rows with the ``k`` largest inner products among those compared, and the products."""
        orders = self.nearest_pivots(queries) if self.pivots is not None else [None] * len(queries)
        for query, order in zip(queries, orders, strict=True):
            rows = self.compared(order) if order is not None else np.arange(len(self.vectors))
            products = self.vectors[rows] @ query
            best = np.lexsort((rows, -products))[:k]
            yield rows[best], products[best]


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``.  ``score`` is the inner product in double
    precision; equal scores rank by ``vec_id``.  Rows without id, and vectors that are null,
    all zero or hold null or non-finite components, take no part.  Vectors are compared with those of
    their own length; the index serves the most frequent one.  With fewer than ``k`` candidates all are returned.
    """
    # Double precision makes 0.0 and equal values of either float type one vector.
    clean = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                            is_query.alias("asks"))
             .where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))))
    # One row per different vector, with the smallest ids that have it.
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (clean.withColumn("_rank", F.dense_rank().over(by_id)).where(F.col("_rank") <= k + 1)
                .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))
    checkpoint_root(vectors.sparkSession)
    distinct = distinct.withColumn("first", F.col("ids")[0]).checkpoint(eager=True)
    widths = clean.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head(1)
    if not widths:
        return clean.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                                     F.lit(0.0).alias("score"))
    distinct = distinct.withColumn("width", F.size("embedding"))
    sample = distinct.where(F.col("width") == widths[0]["width"]).orderBy(F.xxhash64("embedding"), "first").limit(PIVOTS).select("embedding").collect()
    pivots = np.array([r["embedding"] for r in sample])

    asking = clean.where("asks").select("vec_id", "embedding").distinct()
    asked = asking.join(distinct.select("embedding", "first"), "embedding").select("vec_id", "first")
    searched = distinct.join(asked.select("first").distinct(), "first", "left_semi").select(
        F.col("first").alias("asked_by"), F.col("embedding").alias("query"), F.size("embedding").alias("width"))

    blocks = -(-distinct.count() // BLOCK_VECTORS)
    groups = max(1, -(-searched.count() // BLOCK_QUERIES))
    stored = (distinct.withColumn("block", F.pmod(F.xxhash64("first"), F.lit(blocks)))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    sent = (searched.withColumn("part", F.pmod(F.xxhash64("asked_by"), F.lit(groups)).cast("int"))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1)))))

    def search(key: tuple, block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = {"first": [], "vec_id": [], "score": []}
        if len(block) and len(queries):
            block = block.sort_values("first", ignore_index=True)
            ids = block["ids"].to_list()
            index = PermutationIndex(matrix(block["embedding"]), pivots if key[0] == pivots.shape[1] else None)
            for asked_by, (rows, products) in zip(
                    queries["asked_by"], index.search(matrix(queries["query"]), k + 1), strict=True):
                hits = sorted((-p, i) for r, p in zip(rows, products.tolist(), strict=True) for i in ids[r])[:k + 1]
                found["first"] += [asked_by] * len(hits)
                found["vec_id"] += [i for _, i in hits]
                found["score"] += [-p for p, _ in hits]
        return pd.DataFrame(found).astype({"first": "int64", "vec_id": "int64", "score": "float64"})

    cell = ["width", "block", "part"]
    hits = (stored.groupBy(*cell).cogroup(sent.groupBy(*cell))
            .applyInPandas(search, "first bigint, vec_id bigint, score double"))
    best = Window.partitionBy("first").orderBy(F.desc("score"), "vec_id")
    lists = (hits.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k + 1)
             .groupBy("first").agg(F.array_sort(F.collect_list(F.struct("_rank", "vec_id", "score"))).alias("hits")))
    own = asked.withColumnRenamed("vec_id", "query_id").join(lists, "first")
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return (own.select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20, among all embeddings."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
