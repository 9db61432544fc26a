"""Temperature readings from a message topic: parsing, dedupe, minute statistics, delivery.

The topic's records are read as a stream of Parquet files of the same layout a
topic source produces; connecting the same transformations to a live topic only
changes the source (:mod:`tessera.sources.messages`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.values import conform_schema
from tessera.operators.ranking import with_next
from tessera.session import job_dir
from tessera.sources.tables import SCHEMAS, read_table, stream_table
from tessera.streaming import readings
from tessera.streaming.readings import DAY_US
from tessera.streaming.runner import PartitionFileWriter, run, start_append, with_trigger

READINGS_SCHEMA = "date_formatted string, event_no string, temperature string"
MINUTE_SCHEMA = ("window_start timestamp, window_end timestamp, records bigint, readings bigint, "
                 "min_temp int, max_temp int, avg_temp double")
READING_TEMPLATE = "event_no bigint, temperature int"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "sensor_messages")


def sensor_parse_readings(spark: SparkSession, root: str) -> DataFrame:
    """Payload fields of every temperature record, appended to an exactly-once file sink."""
    base = job_dir(spark, "parse-readings")
    run(start_append(readings.parse_readings(_records(spark, root)), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema(READINGS_SCHEMA).parquet(f"{base}/out")


def sensor_dedupe_replays(spark: SparkSession, root: str, lateness: str = readings.LATENESS) -> DataFrame:
    """One row per (topic, partition, offset) of the record stream, with state bounded by the ``lateness`` allowance."""
    base = job_dir(spark, "dedupe-records")
    run(start_append(readings.dedupe_records(_records(spark, root), lateness=lateness), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema(SCHEMAS["sensor_messages"]).parquet(f"{base}/out")


def deliver(stream: DataFrame, writer, checkpoint: str) -> int:
    """Hand every row of ``stream`` to ``writer`` with open/process/close per partition and batch."""
    q = stream.writeStream.foreach(writer).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    return run(q)


def sensor_receiver(spark: SparkSession, root: str, lateness: str = readings.LATENESS) -> DataFrame:
    """Distinct temperature records split into fields and delivered to a per-partition writer."""
    base = job_dir(spark, "receiver")
    cols = ["partition", "offset", "date_formatted", "event_no", "temperature"]
    deliver(readings.receiver_rows(_records(spark, root), lateness), PartitionFileWriter(f"{base}/delivered", cols),
            f"{base}/checkpoint")
    got = spark.read.schema(", ".join(f"`{c}` string" for c in cols)).parquet(f"{base}/delivered")
    return got.select(F.col("partition").cast("int").alias("partition"),
                      F.col("offset").cast("bigint").alias("offset"), *cols[2:])


def sensor_foreach_sink(spark: SparkSession, root: str) -> DataFrame:
    """Parsed readings delivered batch by batch to a per-partition writer; the delivered rows."""
    base = job_dir(spark, "foreach-sink")
    cols = ["date_formatted", "event_no", "temperature"]
    deliver(readings.parse_readings(_records(spark, root)), PartitionFileWriter(f"{base}/delivered", cols),
            f"{base}/checkpoint")
    return spark.read.schema(READINGS_SCHEMA).parquet(f"{base}/delivered").select(*cols)


def minute_stats_job(spark: SparkSession, stream: DataFrame, batch: DataFrame, base: str,
                     stop_after_batches: int | None = None, lateness: str = readings.LATENESS) -> DataFrame:
    """Run the minute statistics over ``stream``, then close the windows still open at its end.

    The stream appends a window once the watermark passes its end.  When the
    input is finite, the windows still open at its end are computed by one batch
    query over the rows of ``batch`` (the same input) from the end of the last
    emitted window on, so the result holds every window exactly once.
    """
    read = run(start_append(readings.minute_stats(stream, lateness), f"{base}/out", f"{base}/checkpoint"), stop_after_batches)
    if not read and not batch.isEmpty():
        raise RuntimeError("the stream read nothing although the table has rows")
    emitted = spark.read.schema(MINUTE_SCHEMA).parquet(f"{base}/out")
    last_end = emitted.agg(F.max("window_end")).first()[0]
    rest = batch if last_end is None else batch.where(F.col("timestamp") >= F.lit(last_end))
    return emitted.unionByName(readings.minute_stats(rest))


def sensor_minute_stats(spark: SparkSession, root: str, lateness: str = readings.LATENESS) -> DataFrame:
    """Records and temperature statistics per broker minute, each window emitted once complete."""
    return minute_stats_job(spark, _records(spark, root), read_table(spark, root, "sensor_messages"),
                            job_dir(spark, "minute-stats"), lateness=lateness)


INGESTED_SCHEMA = ("`partition` int, `offset` bigint, `timestamp` timestamp, produced_at timestamp, event_no bigint, "
                   "temperature int")
# Offsets of one range are stored together, so that a batch is compared with the ranges it touches only.
OFFSET_RANGE = 1_000_000


def ingest_readings(spark: SparkSession, stream: DataFrame, base: str, trigger: str | None = None,
                    stop_after_batches: int | None = None, until_caught_up: bool = False) -> None:
    """Split the temperature topic into typed readings and a quarantine of unreadable records, each record once.

    ``<base>/readings`` and ``<base>/quarantine`` are partitioned by batch and offset range.  A record is new if neither
    has its partition and offset from an earlier batch, so replays are dropped however late they come.  A batch
    that is repeated after a failure replaces its own files, and a stopped job goes on from its checkpoint.

    By default the available input is processed and the job ends.  With a ``trigger`` such as ``"1 second"`` it runs until it
    is stopped, after ``stop_after_batches`` batches or ``until_caught_up``.
    """
    tables = {f"{base}/readings": INGESTED_SCHEMA, f"{base}/quarantine": SCHEMAS["sensor_messages"]}
    for path, schema in tables.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id=-1/offset_range=0")

    def write(batch: DataFrame, batch_id: int) -> None:
        records = readings.topic_records(batch).dropDuplicates(["partition", "offset"]).withColumn(
            "offset_range", F.expr(f"`offset` div {OFFSET_RANGE}")).persist()
        touched = records.agg(F.min("offset_range").alias("first"), F.max("offset_range").alias("last")).first()
        if touched["first"] is not None:
            stored = [spark.read.schema(schema + ", batch_id bigint, offset_range bigint").parquet(path).where(
                (F.col("batch_id") < batch_id) & F.col("offset_range").between(touched["first"], touched["last"]))
                .select("partition", "offset") for path, schema in tables.items()]
            new = readings.typed_readings(records.join(stored[0].unionByName(stored[1]), ["partition", "offset"], "left_anti"))
            for (path, _), rows in zip(tables.items(), (
                    new.where("produced_at IS NOT NULL").drop("topic", "key", "value"),
                    new.where("produced_at IS NULL").drop("produced_at", "event_no", "temperature")), strict=True):
                rows.write.mode("overwrite").partitionBy("offset_range").parquet(f"{path}/batch_id={batch_id}")
        records.unpersist()

    query = with_trigger(stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(write), trigger)
    run(query.start(), stop_after_batches, until_caught_up=until_caught_up)


def sensor_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of the temperature topic with full production times; unreadable records go to a quarantine."""
    base = job_dir(spark, "sensor-ingest")
    ingest_readings(spark, _records(spark, root), base)
    return spark.read.schema(INGESTED_SCHEMA).parquet(f"{base}/readings").drop("batch_id", "offset_range")


def sensor_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of offsets missing from a topic partition, with the broker times just before and after."""
    records = read_table(spark, root, "sensor_messages").groupBy("topic", "partition", "offset").agg(
        F.min("timestamp").alias("ts_before"))
    follow = with_next(records, ["topic", "partition"], ["offset"], ["offset", "ts_before"],
                       F.expr("`offset` div 1000000"))
    missing = F.col("next.offset") - F.col("offset") - 1
    return follow.where(missing > 0).select(
        "topic", "partition", (F.col("offset") + 1).alias("first_missing"), (F.col("next.offset") - 1).alias("last_missing"),
        missing.alias("missing"), "ts_before", F.col("next.ts_before").alias("ts_after"))


def reading_conform(spark: SparkSession, root: str) -> DataFrame:
    """Parsed reading fields cast by name to the template's types; bad text becomes null."""
    parsed = readings.parse_readings(read_table(spark, root, "sensor_messages"))
    return conform_schema(parsed, READING_TEMPLATE)


def reading_messages_publish(spark: SparkSession, root: str) -> DataFrame:
    """Reading messages built from events, ready to publish to the temperature topic."""
    return readings.reading_messages(read_table(spark, root, "events"))


_PIECES = "string_split(decode(value), ',')"

SENSOR_PARSE_READINGS_SQL = f"""
SELECT {_PIECES}[1] AS date_formatted, {_PIECES}[2] AS event_no, {_PIECES}[3] AS temperature
FROM sensor_messages WHERE topic = 'temperature'
"""

SENSOR_DEDUPE_REPLAYS_SQL = "SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\", key, value FROM sensor_messages"

SENSOR_RECEIVER_SQL = f"""
SELECT "partition", "offset", {_PIECES}[1] AS date_formatted, {_PIECES}[2] AS event_no, {_PIECES}[3] AS temperature
FROM (SELECT DISTINCT "partition", "offset", value FROM sensor_messages WHERE topic = 'temperature')
"""

SENSOR_FOREACH_SINK_SQL = SENSOR_PARSE_READINGS_SQL

SENSOR_MINUTE_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM sensor_messages WHERE topic = 'temperature'),
t AS (SELECT date_trunc('minute', "timestamp") AS window_start,
             CASE WHEN regexp_full_match({_PIECES}[3], '-?[0-9]+') THEN TRY_CAST({_PIECES}[3] AS INTEGER) END AS temp
      FROM r)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS records, count(temp) AS readings,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp
FROM t GROUP BY window_start
"""

_WS = r"E' \t\n\r\x0B\x0C'"


def _integral_sql(col: str, sql_type: str) -> str:
    t = f"trim({col}, {_WS})"
    return (rf"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.0*)?') "
            rf"THEN TRY_CAST(regexp_replace({t}, '\.0*$', '') AS {sql_type}) END")


READING_CONFORM_SQL = f"""
WITH p AS ({SENSOR_PARSE_READINGS_SQL})
SELECT date_formatted, {_integral_sql('event_no', 'BIGINT')} AS event_no,
       {_integral_sql('temperature', 'INTEGER')} AS temperature
FROM p
"""

READING_MESSAGES_PUBLISH_SQL = """
WITH m AS (SELECT concat_ws(',', coalesce(strftime(ts, '%H:%M:%S.%g'), ''), coalesce(CAST(event_id AS VARCHAR), ''),
                          coalesce(CAST(TRY_CAST(trunc(value) AS BIGINT) AS VARCHAR), '')) AS msg FROM events)
SELECT 'temperature' AS topic, msg AS key, msg AS value FROM m
"""

SENSOR_OFFSET_GAPS_SQL = """
WITH r AS (SELECT topic, "partition", "offset", min("timestamp") AS ts FROM sensor_messages GROUP BY ALL),
n AS (SELECT *, lead("offset") OVER w AS later, lead(ts) OVER w AS ts_after FROM r
      WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", "offset" + 1 AS first_missing, later - 1 AS last_missing, later - "offset" - 1 AS missing,
       ts AS ts_before, ts_after
FROM n WHERE later > "offset" + 1
"""

_PIECE = r"trim({}, E' \t\r\n')"

SENSOR_INGEST_JOB_SQL = rf"""
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", {_PIECES} AS p FROM sensor_messages WHERE topic = 'temperature'),
t AS (SELECT *, CASE WHEN regexp_full_match({_PIECE.format('p[1]')}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{{3}}')
                     THEN epoch_us(CAST('1970-01-01 ' || {_PIECE.format('p[1]')} AS TIMESTAMP)) END AS of_day,
             epoch_us("timestamp") AS us, {_integral_sql('p[2]', 'BIGINT')} AS event_no,
             {_integral_sql('p[3]', 'INTEGER')} AS temperature FROM r),
c AS (SELECT *, list_transform([-1, 0, 1], lambda k: (us // {DAY_US} + k) * {DAY_US} + of_day) AS days FROM t
      WHERE of_day IS NOT NULL AND event_no IS NOT NULL AND temperature IS NOT NULL)
SELECT "partition", "offset", "timestamp",
       make_timestamptz(list_sort(list_transform(days, lambda d: {{'far': abs(d - us), 'at': d}}))[1].at) AS produced_at,
       event_no, temperature
FROM c
"""
