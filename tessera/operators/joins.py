"""Band (range) joins, previous-period joins and series densification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, DateType, TimestampType

from tessera.operators.ranking import global_ordinal

# Stands for an infinite band end when bins are counted.
LARGEST = 1.7e308


def _on_scale(column: Column, kind: DataType) -> Column:
    """A number that grows with the value; dates and times count days and microseconds."""
    if isinstance(kind, DateType):
        column = F.unix_date(column)
    elif isinstance(kind, TimestampType):
        column = F.unix_micros(column)
    return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), column.cast("double")))


def band_join(facts: DataFrame, bands: DataFrame, value: str, lo: str, hi: str) -> DataFrame:
    """Inner join of each fact to every band with ``lo <= value <= hi`` (both ends inclusive).

    Numbers, dates and timestamps work.  Overlapping bands repeat a fact; a fact in a gap, a null
    value and a band with a null end give no row.

    Bands are grouped by length in powers of two, and each group has bins of that length, so
    a band lies in two or three bins and a very long one never widens the bins of others.  A fact looks up
    one bin per group that occurs.  This makes the join an equi-join, which Spark broadcasts when the
    bands are few and otherwise shuffles, splitting bins that hold very many facts.
    """
    low, high = _on_scale(F.col(lo), bands.schema[lo].dataType), _on_scale(F.col(hi), bands.schema[hi].dataType)
    # Doubles tell bins apart down to about 2 ** -50 of the values' own size.
    length = F.greatest(high / 2 - low / 2, F.greatest(F.abs(low), F.abs(high)) * 2.0 ** -50, F.lit(2.0 ** -1000))
    binned = (bands.where(F.col(lo) <= F.col(hi)).withColumn("_size_", F.ceil(F.log2(length)).cast("int") + 1)
              .withColumn("_bin_", F.explode(F.sequence(F.floor(low / F.pow(F.lit(2.0), "_size_")),
                                                        F.floor(high / F.pow(F.lit(2.0), "_size_"))))))
    # At most one entry per power of two that a double can hold.
    sizes = sorted(r["_size_"] for r in binned.select("_size_").distinct().collect())
    at = _on_scale(F.col(value), facts.schema[value].dataType)
    keyed = (facts.where(F.col(value).isNotNull())
             .withColumn("_size_", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
             .withColumn("_bin_", F.floor(at / F.pow(F.lit(2.0), "_size_"))))
    inside = (keyed[value] >= binned[lo]) & (keyed[value] <= binned[hi])
    return (keyed.join(binned, (keyed["_size_"] == binned["_size_"]) & (keyed["_bin_"] == binned["_bin_"]) & inside)
            .drop("_size_", "_bin_"))


def period_bounds(period: str):
    """Start year and two-digit end year of a ``YYYY-YY`` label, as integers."""
    parts = F.split(F.col(period), "-", -1)
    return (F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int"))


def previous_period_join(df: DataFrame, period: str, values: list[str],
                         keys: list[str] | None = None) -> DataFrame:
    """Each ``YYYY-YY`` period next to the one before it, per key; periods without one drop.

    The previous period has a start year one less and a two-digit end year one
    less, compared as integers (so ``1999-00`` does not find ``1998-99``).  This is
    an equi-join on derived integers, not ``lag``, so gaps and duplicates behave as
    a join does.
    """
    keys = keys or []
    start, end = period_bounds(period)
    cur = df.select(*keys, period, *values, start.alias("_s_"), end.alias("_e_"))
    prev = df.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col(period).alias(f"{period}_prev"),
                     *[F.col(v).alias(f"{v}_prev") for v in values],
                     (start + 1).alias("_ps_"), (end + 1).alias("_pe_"))
    cond = (cur["_s_"] == prev["_ps_"]) & (cur["_e_"] == prev["_pe_"])
    for k in keys:
        cond = cond & (cur[k] == prev[f"_p_{k}"])
    return cur.join(prev, cond, "inner").select(*keys, period, *values, f"{period}_prev",
                                                *[f"{v}_prev" for v in values])


def densify_series(df: DataFrame, series: str, axis: str, value: str, fill: float = 0.0) -> DataFrame:
    """Every series gets a value on every axis point seen in any series.

    A present point takes its largest non-null value; an absent or all-null point
    takes ``fill``.  The (series x point) grid is generated as a distributed range
    of ordinals and resolved with two equi-joins, so no task or driver holds either
    list and no cartesian join is planned.
    """
    series_ids = global_ordinal(df.select(series).distinct(), [series], "_series_no_")
    point_ids = global_ordinal(df.select(axis).distinct(), [axis], "_point_no_")
    n_series = series_ids.count()
    n_points = point_ids.count()
    spark = df.sparkSession
    grid = spark.range(n_series * n_points).select(
        F.expr(f"id div {int(n_points)}").alias("_sid_0"),
        (F.col("id") % F.lit(n_points)).alias("_pid_0"))
    grid = (grid.join(series_ids, grid["_sid_0"] + 1 == series_ids["_series_no_"])
            .join(point_ids, grid["_pid_0"] + 1 == point_ids["_point_no_"])
            .select(series, axis))
    present = df.groupBy(series, axis).agg(F.max(value).alias("_v_"))
    return (grid.join(present, [series, axis], "left")
            .select(series, axis, F.coalesce(F.col("_v_"), F.lit(fill)).cast("double").alias(value)))
