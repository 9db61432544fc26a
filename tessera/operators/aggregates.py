"""Aggregates: first and last event per key, lifetimes, side metrics and side records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, functions as F


def _present(ts: str, *fields: str) -> Column:
    """A struct led by ``ts``, or null when ``ts`` is null so min/max skip the row."""
    return F.when(F.col(ts).isNotNull(), F.struct(F.col(ts), *[F.col(f) for f in fields]))


def first_last_by_time(df: DataFrame, keys: list[str], ts: str, value: str) -> DataFrame:
    """Per key: the earliest and latest timestamp and the value at each.

    Ties on the timestamp are broken by the value (null first, binary text order).
    Rows with a null timestamp are skipped; a key with only such rows keeps its row
    with nulls.  ``min``/``max`` of a struct aggregate partially before the shuffle.
    """
    agg = df.groupBy(*keys).agg(F.min(_present(ts, value)).alias("_lo_"),
                                F.max(_present(ts, value)).alias("_hi_"))
    return agg.select(*keys,
                      F.col(f"_lo_.{ts}").alias(f"min_{ts}"), F.col(f"_lo_.{value}").alias(f"min_{value}"),
                      F.col(f"_hi_.{ts}").alias(f"max_{ts}"), F.col(f"_hi_.{value}").alias(f"max_{value}"))


def lifecycle(df: DataFrame, key: str, ts: str, kind: str, counted_kind: str) -> DataFrame:
    """Per key with a timestamped row: row count, rows of one kind, first/last time, lifetime, last kind."""
    timed = df.where(F.col(ts).isNotNull())
    agg = timed.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_commands"),
        F.count_if(F.col(kind) == counted_kind).alias("n_amends"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.max(F.struct(F.col(ts), F.col(kind))).alias("_hi_"))
    micros = F.unix_micros(F.col("last_ts")) - F.unix_micros(F.col("first_ts"))
    return agg.select(key, "n_commands", "n_amends", "first_ts", "last_ts",
                      (micros / F.lit(1_000_000.0)).alias("lifetime_seconds"),
                      F.col(f"_hi_.{kind}").alias("last_command"))


def observe_metrics(df: DataFrame, name: str, metrics: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Pass rows through while Spark collects ``metrics`` over them.

    Values are available from ``observation.get`` once an action over the returned
    frame completes; they count each row once per completed action, retried tasks
    included only once.
    """
    observation = Observation(name)
    observed = df.observe(observation, *[col.alias(key) for key, col in metrics.items()])
    return observed, observation


def tee_side_records(df: DataFrame, where: Column, main_path: str, side_path: str,
                     fmt: str = "parquet") -> None:
    """Write every row to ``main_path`` and the rows matching ``where`` to ``side_path``.

    The side records are read back from the written table, with the condition pushed into its
    scan, so the input is computed once and nothing is held in memory.
    """
    df.write.mode("overwrite").format(fmt).save(main_path)
    written = df.sparkSession.read.format(fmt).schema(df.schema).load(main_path)
    written.where(where).write.mode("overwrite").format(fmt).save(side_path)
