"""Web access logs: parsing raw lines into fields and hourly status reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.text import access_log_parts, parse_access_log
from tessera.session import job_dir
from tessera.sources.tables import read_table

FIELDS = ["matched", "ip", "client", "user", "time_text", "request", "status", "bytes", "referer", "agent", "ts"]


def parse_lines(lines: DataFrame, column: str = "value", *kept: str) -> DataFrame:
    """The access-log fields of every line; unmatched lines keep only ``matched = false``.

    ``kept`` names columns of ``lines`` that stay beside the fields.
    """
    f = parse_access_log(F.col("_parts_"))
    return (lines.select(*kept, access_log_parts(F.col(column)).alias("_parts_"))
            .select(*kept, *[f[k].alias(k) for k in FIELDS]))


def weblog_parse(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Parse every log line once; lines that do not fit the format also go to a quarantine folder."""
    parsed = job_dir(spark, "weblog-parsed")
    parse_lines(read_table(spark, root, "weblog_lines"), "value", "value").write.parquet(parsed)
    stored = spark.read.parquet(parsed)
    (stored.where("NOT matched").select("value").write.mode("overwrite")
     .text(quarantine or job_dir(spark, "weblog-quarantine")))
    return stored.select(*FIELDS)


def status_hourly(parsed: DataFrame) -> DataFrame:
    """Hits, bytes and byte-less hits per UTC hour and status, from parsed lines.

    Hours are cut on the epoch, so they are UTC hours whatever the session time zone.
    """
    good = parsed.where(F.col("matched") & F.col("ts").isNotNull())
    micros = F.unix_micros(F.col("ts"))
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    return good.groupBy(hour.alias("hour_start"), "status").agg(
        F.count(F.lit(1)).alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count_if(F.col("bytes").isNull()).alias("no_bytes"))


def weblog_status_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes served per hour and status code."""
    return status_hourly(parse_lines(read_table(spark, root, "weblog_lines")))


def weblog_visits(spark: SparkSession, root: str) -> DataFrame:
    """Requests grouped into visits: runs of one address with at most 30 minutes between requests."""
    good = parse_lines(read_table(spark, root, "weblog_lines")).where("matched AND ip IS NOT NULL AND ts IS NOT NULL")
    return visits(good.select("ip", "ts", "status", "bytes"))


def visits(requests: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits per address from ``ip, ts, status, bytes``.

    Requests are grouped inside each hour first, and what is left of an hour across hours, so one busy address
    spreads over many tasks.
    """
    # A session window ends before its gap has passed, so a request after exactly the pause needs a little more.
    pause = f"{pause_minutes} minutes 1 microsecond"
    inside = requests.groupBy("ip", F.floor(F.unix_micros("ts") / 3_600_000_000).alias("hour"), F.session_window("ts", pause)).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 400).alias("errors"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"))
    lasted = (F.unix_micros("visit_end") - F.unix_micros("visit_start") + F.lit(1)).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    parts = inside.drop("session_window").withColumn(
        "gap", F.make_interval(mins=F.lit(pause_minutes), secs=lasted.cast("decimal(18,6)")))
    whole = parts.groupBy("ip", F.session_window("visit_start", F.col("gap"))).agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
        *[F.sum(c).alias(c) for c in ("requests", "errors", "total_bytes")])
    return whole.drop("session_window")


_LOG = r'^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"$'

WEBLOG_PARSE_SQL = f"""
WITH m AS (SELECT value, regexp_matches(value, '{_LOG}') AS matched FROM weblog_lines),
f AS (SELECT matched,
        CASE WHEN matched THEN nullif(regexp_extract(value, '{_LOG}', 1), '') END AS ip,
        CASE WHEN matched THEN regexp_extract(value, '{_LOG}', 2) END AS client,
        CASE WHEN matched THEN regexp_extract(value, '{_LOG}', 3) END AS "user",
        CASE WHEN matched THEN regexp_extract(value, '{_LOG}', 4) END AS time_text,
        CASE WHEN matched THEN regexp_extract(value, '{_LOG}', 5) END AS request,
        CASE WHEN matched THEN TRY_CAST(regexp_extract(value, '{_LOG}', 6) AS INTEGER) END AS status,
        CASE WHEN matched THEN regexp_extract(value, '{_LOG}', 7) END AS b,
        CASE WHEN matched THEN regexp_extract(value, '{_LOG}', 8) END AS referer,
        CASE WHEN matched THEN regexp_extract(value, '{_LOG}', 9) END AS agent
      FROM m)
SELECT matched, ip, client, "user", time_text, request, status,
       CASE WHEN regexp_full_match(b, '[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS bytes, referer, agent,
       try_strptime(substr(time_text, 2, length(time_text) - 2), '%d/%b/%Y:%H:%M:%S %z') AS ts
FROM f
"""

WEBLOG_STATUS_HOURLY_SQL = f"""
WITH p AS ({WEBLOG_PARSE_SQL})
SELECT date_trunc('hour', ts) AS hour_start, status, count(*) AS hits,
       coalesce(sum(bytes), 0) AS total_bytes, count(*) FILTER (WHERE bytes IS NULL) AS no_bytes
FROM p WHERE matched AND ts IS NOT NULL GROUP BY 1, 2
"""

WEBLOG_VISITS_SQL = f"""
WITH p AS (SELECT * FROM ({WEBLOG_PARSE_SQL}) WHERE matched AND ip IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY ip ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens FROM p),
v AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY ip ORDER BY ts) AS visit FROM g)
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM v GROUP BY ip, visit
"""
