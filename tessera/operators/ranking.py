"""Ordering operators: global ordinals, per-group depth picks, nesting and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import checkpoint_root


def global_ordinal(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Number the rows 1..n in ``order``, the result of ``row_number()`` over the whole table.

    A window without partitioning would run in one task.  Instead the rows are
    range-partitioned and sorted, each row takes its position inside its
    partition, and a per-partition offset (one small row per partition) is added.
    The sorted, numbered rows are checkpointed so the positions stay fixed if a
    later stage is retried.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid_", F.spark_partition_id())
              .withColumn("_mid_", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_pid_").agg(F.count(F.lit(1)).alias("_n_"))
    # One row per partition: the offset is the count of all earlier partitions.
    offsets = sizes.select(
        "_pid_", (F.sum("_n_").over(Window.orderBy("_pid_")) - F.col("_n_")).alias("_offset_"))
    local = F.col("_mid_") - F.shiftleft(F.col("_pid_").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid_")
            .withColumn(name, (F.col("_offset_") + local + 1).cast("bigint"))
            .drop("_pid_", "_mid_", "_offset_"))


def value_at_depth(df: DataFrame, groups: list[str], order: list[Column], depth: int,
                   columns: list[str]) -> DataFrame:
    """Per group, the row at position ``depth`` in ``order``, or the last row when fewer.

    The rank filter lets Spark keep only the first ``depth`` rows of each group
    before and after the shuffle, so a very large group costs ``depth`` rows.
    """
    if depth < 1:
        raise ValueError("depth must be at least 1")
    w = Window.partitionBy(*groups).orderBy(*order)
    top = df.withColumn("_rn_", F.row_number().over(w)).where(F.col("_rn_") <= depth)
    picked = top.groupBy(*groups).agg(F.max_by(F.struct(*columns), F.col("_rn_")).alias("_pick_"))
    return picked.select(*groups, *[F.col(f"_pick_.`{c}`").alias(c) for c in columns])


def nest_sorted(df: DataFrame, keys: list[str], fields: list[str], name: str,
                distinct: bool = False) -> DataFrame:
    """Per key, the rows' chosen fields as one ascending sorted list (nulls first)."""
    item = F.struct(*[F.col(f"`{f}`") for f in fields])
    collected = F.collect_set(item) if distinct else F.collect_list(item)
    return df.groupBy(*keys).agg(F.sort_array(collected).alias(name))


def first_rows(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-n per partition, then a merge of those."""
    return (df.orderBy(*order) if order else df).limit(n)


def first_by_order(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the lowest in ``order`` (ascending, nulls first, NaN last).

    Written as ``min`` of a struct whose leading fields are the ordering columns, so
    it aggregates partially before the shuffle and a key held by a third of the
    rows never gathers in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.min(F.struct(*[F.col(f"`{c}`") for c in (*order, *rest)])).alias("_best_"))
    return best.select(*[F.col(f"`{k}`") if k in keys else F.col(f"_best_.`{k}`").alias(k)
                         for k in df.columns])


def with_next(df: DataFrame, keys: list[str], order: list[str], values: list[str], bucket: Column,
              name: str = "next") -> DataFrame:
    """Add the ``values`` of the row that follows within ``keys`` in ``order``, as a struct (null for the last).

    ``bucket`` never falls as ``order`` rises, such as the day of a time.  Rows are compared inside
    their bucket, and only the first row of each bucket is compared across buckets, so a key with very many
    rows spreads over many tasks.
    """
    rows = df.withColumn("_bucket_", bucket)
    inside = Window.partitionBy(*keys, "_bucket_").orderBy(*order)
    heads = rows.groupBy(*keys, "_bucket_").agg(F.min_by(F.struct(*values), F.struct(*order)).alias("_head_"))
    later = heads.select(*keys, "_bucket_", F.lead("_head_").over(
        Window.partitionBy(*keys).orderBy("_bucket_")).alias("_later_"))
    return (rows.withColumn(name, F.lead(F.struct(*values)).over(inside)).join(later, [*keys, "_bucket_"])
            .withColumn(name, F.coalesce(name, "_later_")).drop("_bucket_", "_later_"))
