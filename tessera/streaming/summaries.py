"""Stream results that add up over batches, whatever the order of arrival.

Each micro-batch is summarised on its own and stored under ``<out>/batch_id=<n>``; the current
result merges the stored summaries.  Nothing waits for a watermark, so no row is ever too late, and a batch
that is repeated after a failure replaces its own summary.  Now and then the merged result is stored as a
snapshot, from which reading starts, so reading does not slow down as the job ages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.runner import SNAPSHOT_EVERY, last_snapshot, with_trigger


@dataclass(frozen=True)
class Summary:
    """``of_rows`` turns input rows into a summary, ``merge`` a union of summaries into one; both have ``schema``."""

    of_rows: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    schema: str

    def store(self, rows: DataFrame, batch_id: int, out: str) -> None:
        """Store the summary of a batch, in place of an earlier attempt at it."""
        self.of_rows(rows).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            self.read(rows.sparkSession, out, batch_id).write.mode("overwrite").parquet(f"{out}-snapshots/upto={batch_id}")

    def read(self, spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
        """The merged summaries of all batches, or of those up to and including ``upto``."""
        parts = spark.read.schema(self.schema + ", batch_id bigint").parquet(out)
        if upto is not None:
            parts = parts.where(F.col("batch_id") <= upto)
        known = last_snapshot(spark, out, upto)
        if known is None:
            return self.merge(parts.drop("batch_id"))
        snapshot = spark.read.schema(self.schema).parquet(f"{out}-snapshots/upto={known}")
        return self.merge(parts.where(F.col("batch_id") > known).drop("batch_id").unionByName(snapshot))


def counts(keys: str, of_rows: Callable[[DataFrame], DataFrame]) -> Summary:
    """A summary with a ``count`` per key; ``keys`` is the keys' schema."""
    names = [key.split()[0] for key in keys.split(", ")]
    return Summary(of_rows, lambda parts: parts.groupBy(*names).agg(F.sum("count").alias("count")), f"{keys}, count bigint")


def start_summaries(stream: DataFrame, summaries: dict[str, Summary], base: str, trigger: str | None = None,
                    also: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start keeping every summary of ``stream`` under ``<base>/<name>``, with the progress in ``<base>/checkpoint``.

    ``also`` is called with each batch after its summaries are stored; like them, what it writes must replace
    an earlier attempt at the same batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # All summaries share one pass over the source.
        batch.persist()
        try:
            for name, summary in summaries.items():
                summary.store(batch, batch_id, f"{base}/{name}")
            if also:
                also(batch, batch_id)
        finally:
            batch.unpersist()

    return with_trigger(stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(write),
                        trigger).start()
