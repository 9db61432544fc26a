"""Running stream queries to durable, replay-safe outputs.

Two output styles:

* **append** – rows are final when emitted (projections, deduplication, windows
  closed by the watermark).  They go to Spark's file sink, whose commit log makes
  the output exactly-once across restarts.
* **changelog** – running aggregates in update mode.  Each micro-batch's changed
  rows are written by ``foreachBatch`` to ``batch_id=<n>``, overwriting that
  folder, so a batch replayed after a failure replaces itself instead of adding
  rows.  The current result is the latest row per key.

Both keep their progress in a checkpoint folder, so a stopped job resumes where
its last committed batch ended.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery


def with_trigger(writer, trigger: str | None):
    """Process what is available and end, or go on at an interval such as ``"1 second"``."""
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def start_append(stream: DataFrame, out: str, checkpoint: str, trigger: str | None = None,
                 fmt: str = "parquet", name: str | None = None) -> StreamingQuery:
    """Start appending final rows to a file sink at ``out``."""
    w = stream.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return with_trigger(w, trigger).start(out)


# After so many batches of a changelog its current rows are written as a snapshot, from which reading starts.
SNAPSHOT_EVERY = 50


def _write_batch(out: str, keys: list[str] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if keys is not None and batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema.fields)
            current = latest_per_key(batch.sparkSession, out, schema, keys, before=batch_id)
            current.write.mode("overwrite").parquet(f"{out}-snapshots/upto={batch_id}")
    return write


def start_changelog(stream: DataFrame, out: str, checkpoint: str, trigger: str | None = None,
                    mode: str = "update", name: str | None = None, keys: list[str] | None = None) -> StreamingQuery:
    """Start writing each micro-batch's changed rows to ``out/batch_id=<n>``.

    With ``keys`` the current row per key is also written now and then, so the time to read the
    result does not grow with the job's age.
    """
    w = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(_write_batch(out, keys)))
    if name:
        w = w.queryName(name)
    return with_trigger(w, trigger).start()


class LateRowsDropped(RuntimeError):
    """Rows arrived later than the job's lateness allowance and are missing from its result."""


def run(query: StreamingQuery, stop_after_batches: int | None = None, poll_seconds: float = 0.2,
        until_caught_up: bool = False) -> int:
    """Wait for a query to finish, or stop it after ``stop_after_batches`` batches with input.

    With ``until_caught_up`` a query on a processing-time trigger is stopped once it has processed
    everything available.  Returns the number of input rows.  Raises :class:`LateRowsDropped` if rows
    were too late for the query's watermark, so that an incomplete result never passes unnoticed.
    """
    read: dict[int, int] = {}
    late: dict[int, int] = {}

    def look() -> None:
        # Progress reports are kept for a limited number of batches, so they are taken up while the query runs.
        for report in query.recentProgress:
            read[report["batchId"]] = max(read.get(report["batchId"], 0), report["numInputRows"] or 0)
            late[report["batchId"]] = sum(op.get("numRowsDroppedByWatermark", 0) for op in report["stateOperators"])

    if until_caught_up:
        query.processAllAvailable()
        query.stop()
    while query.isActive:
        look()
        if stop_after_batches is not None and sum(n > 0 for n in read.values()) >= stop_after_batches:
            query.stop()
        time.sleep(poll_seconds)
    look()
    if query.exception() is not None:
        raise query.exception()
    if any(late.values()):
        raise LateRowsDropped(f"{sum(late.values())} rows came later than the job allows")
    return sum(read.values())


def last_snapshot(spark: SparkSession, out: str, before: int | None) -> int | None:
    """The last batch that a stored snapshot of ``out`` covers, if any, with ``before`` among earlier batches."""
    try:
        found = spark.read.schema("upto bigint").parquet(f"{out}-snapshots")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found.where(F.lit(True) if before is None else F.col("upto") < before).agg(F.max("upto")).first()[0]


def latest_per_key(spark: SparkSession, out: str, schema: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The current result of a changelog: per key, the row of the highest batch id.

    ``schema`` is the row layout without ``batch_id``.  Reading starts at the last snapshot, with
    ``before`` at the last one older than that batch.  An empty changelog gives an empty result.
    """
    log = spark.read.schema(schema + ", batch_id bigint").parquet(out)
    upto = last_snapshot(spark, out, before)
    if upto is not None:
        snapshot = spark.read.schema(schema).parquet(f"{out}-snapshots/upto={upto}")
        log = log.where(F.col("batch_id") > upto).unionByName(snapshot.withColumn("batch_id", F.lit(upto).cast("bigint")))
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    if not keys:
        top = log.agg(F.max("batch_id").alias("_top_"))
        return log.join(F.broadcast(top), log["batch_id"] == top["_top_"]).select(*value_cols)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_row_"))
    order = [c for c in log.columns if c != "batch_id"]
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row_.`{c}`").alias(c) for c in order])


class PartitionFileWriter:
    """A ``foreach`` writer that puts each partition's rows of a batch into one Parquet file.

    ``open`` is called once per partition and batch, ``process`` per row and
    ``close`` at the end; the file is named by batch and partition, so a replayed
    batch overwrites its own files.  Columns are stored as text.  At most ``held_rows``
    rows are in memory; they are written to the file as they fill up.
    """

    def __init__(self, out: str, columns: list[str], held_rows: int = 10_000):
        self.out, self.columns, self.held_rows = out, columns, held_rows

    def open(self, partition_id: int, epoch_id: int) -> bool:
        import pyarrow as pa
        import pyarrow.parquet as pq

        from tessera.session import arrow_filesystem

        fs, base = arrow_filesystem(self.out)
        folder = f"{base}/epoch={epoch_id}"
        fs.create_dir(folder, recursive=True)
        self.schema = pa.schema([(c, pa.string()) for c in self.columns])
        self.file = pq.ParquetWriter(f"{folder}/part-{partition_id:05d}.parquet", self.schema, filesystem=fs)
        self.rows: list[dict] = []
        return True

    def process(self, row) -> None:
        self.rows.append({c: None if row[c] is None else str(row[c]) for c in self.columns})
        if len(self.rows) >= self.held_rows:
            self.flush()

    def flush(self) -> None:
        import pyarrow as pa

        self.file.write_table(pa.Table.from_pylist(self.rows, self.schema))
        self.rows = []

    def close(self, error) -> None:
        if error is not None:
            raise error
        self.flush()
        self.file.close()
