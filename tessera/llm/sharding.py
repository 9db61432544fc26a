"""Reproducible shuffling and sharding by a keyed permutation of row numbers.

Rows get global numbers 0..n-1 in key order.  A Feistel network permutes the
numbers; because its domain is a rectangle ``width * height >= n``, a value can
land outside 0..n-1, and is then permuted again until it falls inside (cycle
walking), which keeps the mapping one-to-one.  The permuted number ``p`` alone
gives the place of a row: shard ``p mod shards``, slot ``p div shards``.  So any
row's place can be computed from its number, the row count and the seed, and
shard sizes differ by at most one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.operators.ranking import global_ordinal
from tessera.sources.tables import read_table

ROUNDS = 4
# Fewer than sqrt(n) + 1 values lie outside the rows' range, so a walk leaves it
# with probability about 1/sqrt(n) per step and never takes longer than they
# are many: 64 steps always suffice up to 4,000 rows, and fail with probability
# below 1e-100 beyond.  A walk that is not over by then is an error.
WALK_STEPS = 64


def feistel(number: Column, width: int, height: int, seed: int) -> Column:
    """A keyed one-to-one mapping of ``0 .. width * height - 1`` onto itself.

    The number is split into a column below ``width`` and a row below ``height``;
    each round shifts one of them by a hash of the other.
    """
    across = F.pmod(number, F.lit(width))
    down = F.call_function("div", number, F.lit(width))
    for r in range(ROUNDS):
        if r % 2 == 0:
            shift = F.pmod(F.xxhash64(down, F.lit(r), F.lit(seed)), F.lit(width))
            across = F.pmod(across + shift, F.lit(width))
        else:
            shift = F.pmod(F.xxhash64(across, F.lit(r), F.lit(seed)), F.lit(height))
            down = F.pmod(down + shift, F.lit(height))
    return down * F.lit(width) + across


def permute(df: DataFrame, number: str, n: int, seed: int, name: str = "permuted") -> DataFrame:
    """Add ``name``: the row numbers ``0 .. n - 1`` in ``number``, shuffled by ``seed``."""
    width = max(1, math.isqrt(max(n, 1) - 1) + 1)
    height = max(1, -(-n // width))
    size = F.lit(n).cast("bigint")
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK_STEPS)), F.col(name),
        lambda p, _: F.when(p < size, p).otherwise(feistel(p, width, height, seed)))
    over = F.raise_error(F.lit(f"cycle walk not over after {WALK_STEPS} steps")).cast("bigint")
    return (df.withColumn(name, feistel(F.col(number), width, height, seed))
            .withColumn(name, F.when(F.col(name) < size, F.col(name)).otherwise(walked))
            .withColumn(name, F.when(F.col(name) < size, F.col(name)).otherwise(over)))


def shuffle_into_shards(df: DataFrame, order: list[str], shards: int, seed: int) -> DataFrame:
    """Add ``shard`` (0 .. shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    ``order`` names the columns that fix the row numbers; nulls come first, and
    rows equal in all of them are interchangeable.  The result depends on the
    rows and the seed only, not on files or partitions.  An empty table gives no
    rows; existing columns ``shard`` and ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    # The input's own order splits equal rows over sort partitions, so a row
    # repeated very often does not end up in one task.
    tagged = df.withColumn("_tie_", F.monotonically_increasing_id())
    numbered = global_ordinal(tagged, [*order, "_tie_"], "_number_")
    n = numbered.count()
    placed = permute(numbered.withColumn("_number_", F.col("_number_") - 1), "_number_", n, seed, "_place_")
    return (placed.withColumn("shard", F.pmod("_place_", F.lit(shards)).cast("int"))
            .withColumn("slot", F.call_function("div", F.col("_place_"), F.lit(shards)))
            .drop("_tie_", "_number_", "_place_"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text, 0 for null, plus 8 for the id) and ``text_crc32``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))


def document_shards(spark: SparkSession, root: str, shards: int = 24, seed: int = 20_240_601) -> DataFrame:
    """Every document's place in a shuffled corpus of ``shards`` files with equal row counts.

    ``law`` says which property the layout keeps: ``rows``, shard row counts at
    most one apart.  ``grown_shard`` is null, since one more shard reshuffles all rows.
    """
    placed = shuffle_into_shards(document_sizes(read_table(spark, root, "documents")),
                                 ["doc_id", "text_crc32", "size"], shards, seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
