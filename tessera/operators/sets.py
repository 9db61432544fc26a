"""Set operations: unions by position, set differences and keyless table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def union_many(frames: list[DataFrame]) -> DataFrame:
    """Union many frames by position, keeping duplicates, as a balanced tree of unions.

    Catalyst flattens nested unions into one, so the plan stays shallow however
    many slices there are.
    """
    if not frames:
        raise ValueError("union_many needs at least one frame")
    level = list(frames)
    while len(level) > 1:
        level = [level[i].union(level[i + 1]) if i + 1 < len(level) else level[i]
                 for i in range(0, len(level), 2)]
    return level[0]


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` equal to no row of ``b`` by position (null = null, NaN = NaN)."""
    return a.subtract(b)


# Rows are compared in this many groups; their fingerprints are small enough to send to every task.
BUCKETS = 4096


def unequal_rows(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of two tables of one layout without those in groups that both hold alike, repeats included.

    Rows are grouped by a hash.  The count and sums of two hashes of a group's rows do not depend on their order, so
    equal groups are found where the rows are read, and only what may differ has to be shuffled to be compared.
    """
    columns = [F.col(f"`{c}`") for c in a.columns]
    bucket = F.pmod(F.xxhash64(F.lit(0), *columns), F.lit(BUCKETS)).alias("_bucket_")
    hashes = [F.xxhash64(F.lit(seed), *columns) for seed in (1, 2)]
    # Halves of hashes add up without overflow.
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    signed = [df.select(bucket, *[(part * sign).alias(f"_s{i}_") for i, part in enumerate([F.lit(1).cast("bigint"), *halves])])
              for df, sign in ((a, 1), (b, -1))]
    sums = [f"_s{i}_" for i in range(len(halves) + 1)]
    unequal = signed[0].unionByName(signed[1]).groupBy("_bucket_").agg(*[F.sum(s).alias(s) for s in sums]).where(
        " OR ".join(f"{s} <> 0" for s in sums)).select("_bucket_")
    return tuple(df.withColumn("_bucket_", bucket).join(F.broadcast(unequal), "_bucket_", "left_semi").drop("_bucket_") for df in (a, b))


def verify_tables(actual: DataFrame, expected: DataFrame, multiset: bool = False) -> DataFrame:
    """Rows found on only one side, tagged ``_side_`` 'actual' or 'expected'.

    Both tables must have the same column names; columns are aligned by name.
    Set semantics by default; ``multiset=True`` counts repeats.  An empty result
    means the tables agree.
    """
    if set(actual.columns) != set(expected.columns):
        raise ValueError(f"column names differ: {sorted(actual.columns)} vs {sorted(expected.columns)}")
    cols = actual.columns
    act, exp = unequal_rows(actual.select(*cols), expected.select(*cols))
    if multiset:
        return (act.exceptAll(exp).select(F.lit("actual").alias("_side_"), *cols)
                .unionByName(exp.exceptAll(act).select(F.lit("expected").alias("_side_"), *cols)))
    # One aggregate finds the extra rows of both sides, and repeats are merged before they are shuffled.
    tagged = [df.select(F.lit(side).alias("_side_"), *cols) for side, df in (("actual", act), ("expected", exp))]
    sides = tagged[0].unionByName(tagged[1]).groupBy(*cols).agg(F.min("_side_").alias("_side_"), F.max("_side_").alias("_last_"))
    return sides.where("_side_ = _last_").select("_side_", *cols)


def verification_report(diff: DataFrame) -> dict:
    """``passed`` or ``failed`` with the count of extra rows on each side."""
    counts = {r["_side_"]: r["n"] for r in diff.groupBy("_side_").agg(F.count(F.lit(1)).alias("n")).collect()}
    actual, expected = counts.get("actual", 0), counts.get("expected", 0)
    return {"status": "passed" if actual == 0 and expected == 0 else "failed",
            "extra_actual": actual, "extra_expected": expected}
