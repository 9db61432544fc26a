"""Stream jobs on tables of many files, after restarts, and on late, untimed and malformed rows.

All rows are made up for the tests.
"""

import datetime as dt

import pytest

from tessera.plans import sensors
from tessera.session import job_dir
from tessera.sources.tables import SCHEMAS, stream_table
from tessera.streaming import posts as feed, readings
from tessera.streaming.runner import LateRowsDropped, PartitionFileWriter, run, start_append

from .conftest import rows_of

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def in_files(spark, name, parts):
    """A root folder whose table ``name`` is a folder with one file per list of rows, in that order."""
    root = job_dir(spark, "t-root")
    for rows in parts:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    return root


def post(i, seconds, text="#a word", ts=True):
    return (i, T0 + dt.timedelta(seconds=seconds) if ts else None, "u", "Japan", "ja", text)


@pytest.mark.parametrize("query,table", [
                                         (sensors.sensor_dedupe_replays, "sensor_messages")])
def test_one_file_and_a_folder_of_files_give_the_same(spark, tiny, query, table):
    root = job_dir(spark, "t-root")
    spark.read.parquet(f"{tiny}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    got = rows_of(query(spark, root))
    assert got and got == rows_of(query(spark, tiny))


def test_rows_later_than_the_allowance_are_reported(spark):
    record = lambda i, seconds: ("temperature", 0, i, T0 + dt.timedelta(seconds=seconds), b"", b"1,2,3")
    root = in_files(spark, "sensor_messages", [[record(1, 0)], [record(2, 7200)], [record(3, 7300)], [record(4, 60)]])
    stream = lambda: stream_table(spark, root, "sensor_messages", max_files_per_trigger=1)

    def dedupe(lateness):
        base = job_dir(spark, "t-late")
        run(start_append(readings.dedupe_records(stream(), lateness=lateness), f"{base}/out", f"{base}/checkpoint"))
        return spark.read.parquet(f"{base}/out").count()

    assert dedupe("3 hours") == 4
    with pytest.raises(LateRowsDropped, match="1 rows"):
        dedupe("10 minutes")


def test_replays_of_untimed_posts_are_dropped(spark):
    rows = [[post(1, 0), post(2, 0, ts=False)], [post(1, 0), post(2, 0, ts=False), post(3, 9, ts=False)]]
    root = in_files(spark, "posts", rows)
    base = job_dir(spark, "t-dedupe")
    stream = feed.dedupe_posts(stream_table(spark, root, "posts", max_files_per_trigger=1))
    run(start_append(stream, f"{base}/out", f"{base}/checkpoint"))
    assert sorted(r.post_id for r in spark.read.parquet(f"{base}/out").collect()) == [1, 2, 3]


def test_malformed_bytes_do_not_stop_the_topic(spark):
    root = in_files(spark, "sensor_messages", [[("temperature", 0, 1, T0, None, b"\xff\xfe,7,21"),
                                                ("temperature", 0, 2, T0, None, b"12:00:00.000,8,22")]])
    got = sensors.sensor_parse_readings(spark, root).select("event_no", "temperature")
    assert sorted(map(tuple, got.collect())) == [("7", "21"), ("8", "22")]


def test_partition_writer_holds_few_rows(tmp_path, spark):
    writer = PartitionFileWriter(str(tmp_path), ["a"], held_rows=10)
    writer.open(0, 7)
    most = 0
    for i in range(95):
        writer.process({"a": i or None})
        most = max(most, len(writer.rows))
    writer.close(None)
    assert most < 10
    assert spark.read.parquet(str(tmp_path)).where("epoch = 7 AND a IS NOT NULL").count() == 94
