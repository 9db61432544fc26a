"""Jobs that follow a stream: right for any order of arrival, up to date meanwhile, and exact after a restart.

All rows are made up for the tests.
"""

import contextlib
import datetime as dt
import random
import threading
import time

import pytest
from pyspark.sql import functions as F

from tessera.plans import orders, sensors
from tessera.session import job_dir
from tessera.sources.tables import SCHEMAS, read_table, stream_table
from tessera.streaming import readings

from .conftest import assert_matches_sql, rows_of
from .test_stream_recovery import T0, in_files


def shuffled(spark, root, name, files=5, seed=7):
    """A copy of a table in random order and several files."""
    rows = [tuple(r) for r in read_table(spark, root, name).select(*[f.split()[0] for f in SCHEMAS[name].replace("`", "").split(", ")]).collect()]
    random.Random(seed).shuffle(rows)
    return in_files(spark, name, [rows[i::files] for i in range(files)])


def one_by_one(spark, root, name):
    return stream_table(spark, root, name, max_files_per_trigger=1)


def test_ingest_of_shuffled_records_with_a_restart(spark, odd):
    root, base = shuffled(spark, odd, "sensor_messages"), job_dir(spark, "t-ingest")
    sensors.ingest_readings(spark, one_by_one(spark, root, "sensor_messages"), base, stop_after_batches=2)
    sensors.ingest_readings(spark, one_by_one(spark, root, "sensor_messages"), base)
    got = spark.read.parquet(f"{base}/readings").drop("batch_id", "offset_range")
    assert_matches_sql(got, odd, sensors.SENSOR_INGEST_JOB_SQL)
    records = read_table(spark, odd, "sensor_messages").where("topic = 'temperature'")
    held = spark.read.parquet(f"{base}/quarantine").drop("batch_id", "offset_range")
    assert got.count() + held.count() == records.select("partition", "offset").distinct().count()
    # Unreadable records are kept as they came.
    assert held.count() and held.select(*records.columns).exceptAll(records).count() == 0


def test_order_intake_with_a_restart(spark, odd):
    root, base = shuffled(spark, odd, "order_commands"), job_dir(spark, "t-intake")
    orders.take_in_commands(spark, one_by_one(spark, root, "order_commands"), base, stop_after_batches=2)
    early = {r["metric"]: r["value"] for r in orders.intake_totals(spark, base).collect()}
    orders.take_in_commands(spark, one_by_one(spark, root, "order_commands"), base, trigger="1 second", until_caught_up=True)
    assert_matches_sql(orders.intake_totals(spark, base), odd, orders.ORDER_INTAKE_JOB_SQL)
    commands = read_table(spark, odd, "order_commands")
    assert 0 < early["commands"] < commands.count()
    assert rows_of(spark.read.parquet(f"{base}/commands").drop("batch_id")) == rows_of(commands)
    assert rows_of(spark.read.parquet(f"{base}/rejected").drop("batch_id")) == rows_of(commands.where("command_type = 'Rejected'"))


def test_order_intake_without_commands(spark):
    root = in_files(spark, "order_commands", [[]])
    assert {r["value"] for r in orders.order_intake_job(spark, root).collect()} == {0}


@pytest.mark.parametrize("text,near,want", [
    ("23:59:59.500", (2, 0, 0, 1), (1, 23, 59, 59.5)), ("00:00:00.000", (1, 23, 59, 59), (2, 0, 0, 0)),
    ("12:00:00.000", (2, 0, 0, 0), (1, 12, 0, 0)), ("12:00:00.001", (2, 0, 0, 0), (1, 12, 0, 0.001)),
    ("11:59:59.999", (2, 0, 0, 0), (2, 11, 59, 59.999)), ("05:06:07.089", (2, 5, 6, 7.089), (2, 5, 6, 7.089)),
    ("24:00:00.000", (2, 0, 0, 0), None), ("1:00:00.000", (2, 0, 0, 0), None), ("01:00:00.000\n", (2, 0, 0, 0), None), (None, (2, 0, 0, 0), None)])
def test_time_of_day_on_the_nearest_day(spark, text, near, want):
    at = lambda day, hour, minute, second: dt.datetime(2026, 3, day, hour, minute) + dt.timedelta(seconds=second)
    df = spark.createDataFrame([(text, at(*near))], "t string, near timestamp")
    assert df.select(readings.nearest_instant(F.col("t"), F.col("near"))).first()[0] == (want and at(*want))


def test_readings_are_read_leniently_and_whole(spark):
    good = [b"12:00:00.000,7,21", b" 12:00:00.000 ,+7.0,\t21.00\r\n", b"12:00:00.000,7,21,more,"]
    bad = [b"", None, b"12:00:00.000,7", b"12:00:00,7,21", b"12:00:00.000,7,21.5", b"12:00:00.000,7,3000000000", b"12:00:00.000,x,2", b"\xff\xfe,7,21"]
    rows = [("temperature", 0, i, T0, None, value) for i, value in enumerate(good + bad)]
    read = readings.typed_readings(spark.createDataFrame(rows, SCHEMAS["sensor_messages"])).orderBy("offset").collect()
    assert [(r["produced_at"], r["event_no"], r["temperature"]) for r in read] == [(T0, 7, 21)] * 3 + [(None,) * 3] * 8
