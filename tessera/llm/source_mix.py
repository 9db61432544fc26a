"""Mixing document sources to target sizes by fitting document lengths to a budget.

Documents are counted by source and exact length.  A source whose target is above
its own size is first taken whole; the rest of its target is filled with documents
chosen by length: the same share of every length, then a bounded knapsack over the
lengths still available closes the last gap.  Which documents of a length are taken
is decided by a seeded hash of their ids, so reruns agree.

Only the counts per length meet in one task; a source's documents never do.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
# Documents of one source and length are ranked within this many hash ranges.
HASH_RANGES = 1024
# Budget left to the knapsack, in lengths of the longest document, and the most words that this may be.
OPEN_DOCUMENTS = 8
OPEN_WORDS = 200_000


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the text (0 for null)."""
    return docs.select("doc_id", "source",
                       F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """Per source: ``source_size`` and ``target``, the words that the mix wants of it.

    The targets share ``total`` times all words by weight.  Sources take the weights
    in turn, in code point order with null last.  No target exceeds ``repeats`` times
    its source; what is cut off is shared again by weight among the others.  One row per source is handled.
    """
    if not 0 <= total <= repeats:
        raise ValueError("total must lie between 0 and repeats")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))))
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                  .withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats)))
    # With sources in the order in which they reach their limit, a rate of words
    # per weight fits where it does not reach the limit of the next source.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * total
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rates = per_source.withColumn("rate", (budget - full) / open_weight)
    fits = F.when(F.col("rate") * F.col("weight") <= F.col("most"), F.col("rate"))
    return (rates.withColumn("rate", F.max(fits).over(everything))
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("rate") * F.col("weight"), F.col("most"))).alias("target")))


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``, or just below.

    Every length first gives the same share, rounded down, of the budget less an open part of a few
    longest documents.  A knapsack over the remaining documents finds the largest sum that fits what is open.
    Very long documents are settled before, length by length, so the knapsack never grows with them.
    """
    taken = np.zeros(len(lengths), np.int64)
    whole = int(np.dot(lengths, counts))
    budget = min(budget, whole)
    for i in np.argsort(-lengths, kind="stable"):
        if lengths[i] * OPEN_DOCUMENTS <= OPEN_WORDS or budget <= 0:
            break
        # The share of this length, but as many as shorter documents cannot make up for, and no more than fit.
        length, share = int(lengths[i]), counts[i] * budget / whole
        whole -= length * int(counts[i])
        taken[i] = min(max(round(share), -(-(budget - whole) // length), 0), budget // length, counts[i])
        budget -= length * int(taken[i])
    short = np.flatnonzero(lengths * OPEN_DOCUMENTS <= OPEN_WORDS)
    if whole > 0 and budget > 0 and len(short):
        taken[short] = fit_short(lengths[short], counts[short], min(budget, whole))
    return taken


def fit_short(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """:func:`fit_lengths` for lengths that a knapsack can hold."""
    open_part = OPEN_DOCUMENTS * int(lengths.max())
    shared = max(0, budget - open_part) / int(np.dot(lengths, counts))
    taken = np.floor(counts * shared).astype(np.int64)
    gap = budget - int(np.dot(lengths, taken))
    for i in np.argsort(taken - counts * shared, kind="stable"):
        if 0 < lengths[i] <= gap - open_part and taken[i] < counts[i]:
            taken[i] += 1
            gap -= int(lengths[i])
    return taken + knapsack(lengths, counts - taken, gap)


def knapsack(lengths: np.ndarray, counts: np.ndarray, gap: int) -> np.ndarray:
    """Documents per length with the largest total length up to ``gap``.

    ``made_by[s]`` is the bundle of equal documents that first made the sum ``s``.
    """
    made_by = np.full(gap + 1, -1, np.int32)
    made_by[0] = 0
    bundles = [(0, 0)]
    for i in np.argsort(-lengths, kind="stable"):
        left, size = int(counts[i]), 1
        while left > 0 and 0 < lengths[i] * min(size, left) <= gap and made_by[gap] < 0:
            number = min(size, left)
            weight = int(lengths[i]) * number
            bundles.append((int(i), number))
            new = np.flatnonzero((made_by[:gap + 1 - weight] >= 0) & (made_by[weight:] < 0)) + weight
            made_by[new] = len(bundles) - 1
            left, size = left - number, size * 2
    taken = np.zeros(len(lengths), np.int64)
    reached = int(np.flatnonzero(made_by >= 0)[-1])
    while reached:
        i, number = bundles[made_by[reached]]
        taken[i] += number
        reached -= int(lengths[i]) * number
    return taken


def mix_sources(sizes: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes the document, to ``sizes``.

    ``sizes`` has ``doc_id``, ``source`` and ``size``.  A null source is a source of its own; documents
    without words are copied like others of their source's whole passes.  Rows equal in all columns are
    interchangeable.  An empty table gives no rows.
    """
    histogram = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    known = histogram.join(targets, histogram["source"].eqNullSafe(targets["source"])).select(
        histogram["source"], "size", "n", "source_size", "target")

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size", ignore_index=True)
        size, target = int(lengths["source_size"].iat[0]), float(lengths["target"].iat[0])
        passes = int(target // size) if size else 0
        extra = fit_lengths(lengths["size"].to_numpy(), lengths["n"].to_numpy(), round(target - passes * size))
        return lengths[["source", "size", "source_size", "target"]].assign(passes=passes, extra=extra)

    quotas = known.groupBy("source").applyInPandas(
        fit, "source string, size bigint, source_size bigint, target double, passes bigint, extra bigint")

    # Position of each document among those of its source and length, in hash order.
    ranked = sizes.withColumn("_hash", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "_range", F.pmod("_hash", F.lit(HASH_RANGES)))
    group = ["source", "size"]
    ranges = ranked.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = ranges.withColumn("_before", F.sum("_n").over(Window.partitionBy(*group).orderBy("_range")) - F.col("_n"))
    quota = (earlier.alias("e").join(quotas.alias("q"), F.expr("e.source <=> q.source AND e.size = q.size"))
             .select("e.source", "e.size", "_range", "_before", "source_size", "target", "passes", "extra"))
    placed = ranked.withColumn("_place", F.row_number().over(
        Window.partitionBy(*group, "_range").orderBy("_hash", "doc_id")))
    return (placed.alias("d").join(quota.alias("q"), F.expr(
        "d.source <=> q.source AND d.size = q.size AND d._range = q._range"))
        .select("doc_id", "d.source", "d.size", "source_size", "target",
                (F.col("passes") + (F.col("_before") + F.col("_place") <= F.col("extra")).cast("bigint")).alias("copies")))


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = 1.5) -> DataFrame:
    """``docs`` as the mix takes them: each row left out, kept or repeated, columns unchanged.

    Rows that share a ``doc_id`` are taken equally often; rows without one are kept once.
    """
    checkpoint_root(docs.sparkSession)
    sizes = word_sizes(docs).checkpoint(eager=True)
    copies = (mix_sources(sizes, source_targets(sizes, weights, total)).groupBy("doc_id")
              .agg(F.max("copies").cast("int").alias("_copies")))
    return (docs.join(copies, "doc_id", "left")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)))))
            .select(*docs.columns))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's size and target in words, and the words that the mix takes of it."""
    checkpoint_root(spark)
    sizes = word_sizes(read_table(spark, root, "documents")).checkpoint(eager=True)
    mixed = mix_sources(sizes, source_targets(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source")
