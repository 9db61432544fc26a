"""Stream jobs give the batch result, also across a restart, with late and replayed rows."""

import datetime as dt
from collections import Counter
from tessera.plans.sensors import minute_stats_job
from tessera.session import job_dir
from tessera.sources.tables import SCHEMAS
from tessera.streaming import posts as feed, readings
from tessera.streaming.runner import latest_per_key, run, start_changelog

from .conftest import rows_of

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def made_up_posts():
    # Invented posts for the test: bursts, a bare '#', a replayed copy, a late row, null time and text.
    rows = []
    for i in range(60):
        ts = T0 + dt.timedelta(seconds=7 * i, microseconds=1000 * i)
        rows.append((i, ts, f"u{i % 4}", None, "en", f"#a hello #b{i % 3} #"))
    rows.append((5, rows[5][1], "u1", None, "en", rows[5][5]))
    rows.append((100, T0 + dt.timedelta(seconds=3), "u9", "JP", "ja", "late #a #A"))
    rows.append((101, None, "u9", None, "en", "#a"))
    rows.append((102, T0, "u9", None, "en", None))
    return rows


def write_files(spark, rows, files=3):
    folder = job_dir(spark, "t-posts")
    step = (len(rows) + files - 1) // files
    for i in range(files):
        spark.createDataFrame(rows[i * step:(i + 1) * step], SCHEMAS["posts"]).coalesce(1) \
            .write.mode("append").parquet(folder)
    return folder


def stream_of(spark, folder):
    return spark.readStream.schema(SCHEMAS["posts"]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_windows_come_from_one_shuffle_of_the_panes(spark):
    """Made-up panes on both sides of bucket bounds, before 1970 too; each window is the sum of its panes."""
    seconds = {"a": [-601, -600, -299, -1, 0, 1, 299, 300, 599, 600, 601, 899, 5000], "b": [600], None: [0]}
    rows = [(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s), country, "#t", i + 1)
            for country, at in seconds.items() for i, s in enumerate(at)]
    panes = spark.createDataFrame(rows, "pane_start timestamp, country string, hashtag string, count bigint").coalesce(1)
    windows = feed.windows_from_panes(panes, by=("country",))
    want = Counter()
    for country, at in seconds.items():
        for i, s in enumerate(at):
            for start in range(s - 299, s + 1):
                want[country, start] += i + 1
    got = windows.selectExpr("country", "unix_seconds(window_start)", "count", "unix_seconds(window_end)").collect()
    assert sorted(map(str, ((r[0], r[1], r[2], r[3]) for r in got))) == sorted(str((c, s, n, s + 300)) for (c, s), n in want.items())
    assert windows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_top_windows_are_ranked_where_their_rows_are_made(spark):
    """Made-up tags: steady ones, ties, one that leads for a few windows only, and moments with fewer than the asked for."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(epoch + dt.timedelta(seconds=s), f"#{i:02}", 1 + i // 4) for i in range(12) for s in range(-400 + i, 900, 40 + i)]
    rows += [(epoch + dt.timedelta(seconds=200), "#peak", 500), (epoch + dt.timedelta(seconds=5000), "#alone", 1)]
    panes = spark.createDataFrame(rows, "pane_start timestamp, hashtag string, count bigint").coalesce(1)
    for k in (1, 3, 20):
        top = feed.top_windows_from_panes(panes, k)
        # The panes and the runs of windows are shuffled, but not the rows of every window.
        assert top._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
        assert rows_of(top) == rows_of(feed.top_per_window(feed.windows_from_panes(panes), k))
    assert feed.windows_from_panes(panes, top=3).count() < feed.windows_from_panes(panes).count()


def test_word_counts_and_length_stats_stream_equal_batch(spark):
    rows = made_up_posts()
    folder = write_files(spark, rows)
    base = job_dir(spark, "t-words")
    run(start_changelog(feed.word_counts(stream_of(spark, folder)), f"{base}/log", f"{base}/ck"))
    streamed = latest_per_key(spark, f"{base}/log", "word string, count bigint", ["word"])
    assert rows_of(streamed) == rows_of(feed.word_counts(spark.createDataFrame(rows, SCHEMAS["posts"])))
    base = job_dir(spark, "t-stats")
    run(start_changelog(feed.length_stats(stream_of(spark, folder)), f"{base}/log", f"{base}/ck"))
    schema = ("total_posts bigint, total_chars bigint, average_length bigint, shortest_length int, "
              "shortest_text string, longest_length int, longest_text string")
    streamed = latest_per_key(spark, f"{base}/log", schema, [])
    assert rows_of(streamed) == rows_of(feed.length_stats(spark.createDataFrame(rows, SCHEMAS["posts"])))


def made_up_records():
    # Invented topic records for the test: replays, an empty payload, bad and padded fields.
    out = []
    for i in range(300):
        ts = T0 + dt.timedelta(seconds=2 * i)
        temp = {7: "x", 8: " 5", 9: ""}.get(i % 50, str(i % 50))
        value = f"12:00:{i % 60:02d}.000,{i},{temp}".encode() if i % 77 else b""
        out.append(("temperature", i % 3, i, ts, value, value))
        if i % 40 == 0:
            out.append(("temperature", i % 3, i, ts, value, value))
    out.append(("temperature-dlq", 0, 1, T0, b"a,b,c", b"a,b,c"))
    return out


def test_minute_stats_stream_with_flush_equals_batch(spark):
    recs = made_up_records()
    folder = job_dir(spark, "t-records")
    for i in range(3):
        spark.createDataFrame(recs[i * 110:(i + 1) * 110], SCHEMAS["sensor_messages"]).coalesce(1) \
            .write.mode("append").parquet(folder)
    stream = spark.readStream.schema(SCHEMAS["sensor_messages"]).option("maxFilesPerTrigger", 1).parquet(folder)
    batch = spark.createDataFrame(recs, SCHEMAS["sensor_messages"])
    got = minute_stats_job(spark, stream, batch, job_dir(spark, "t-minutes"))
    assert rows_of(got) == rows_of(readings.minute_stats(batch))
    assert got.count() == got.select("window_start").distinct().count()


def test_post_feed_restart_neither_loses_nor_repeats(spark):
    from tessera.streaming.runner import start_append

    rows = made_up_posts()
    rows.append((200, T0, "u1", "Japan", "ja", "konnichiwa"))
    rows.append((200, T0, "u1", "Japan", "ja", "konnichiwa"))
    rows.append((201, T0, "u2", "japan", "ja", "lower-case country"))
    folder = write_files(spark, rows)
    base = job_dir(spark, "t-feed")
    run(start_append(feed.post_texts(stream_of(spark, folder), "Japan"), f"{base}/out", f"{base}/ck"),
        stop_after_batches=1)
    run(start_append(feed.post_texts(stream_of(spark, folder), "Japan"), f"{base}/out", f"{base}/ck"))
    got = spark.read.schema("post_id bigint, ts timestamp, text string").parquet(f"{base}/out")
    want = [(r[0], r[1], r[5]) for r in rows if r[3] == "Japan"]
    assert rows_of(got) == rows_of(spark.createDataFrame(want, "post_id bigint, ts timestamp, text string"))
