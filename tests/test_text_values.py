"""Text splitting, lengths, pattern cascades, log parsing, casts and conforming."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import Pattern, access_log_parts, hashtags, parse_access_log, regex_cascade, utf16_length, words


def one(spark, values, schema="t string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_words_follow_single_space_splitting(spark):
    df = one(spark, ["a  b ", "   ", "", "x", None, "#Tag #tag, # b"])
    got = [r.w for r in df.select(words(F.col("t")).alias("w")).collect()]
    assert got == [["a", "", "b"], [], [""], ["x"], None, ["#Tag", "#tag,", "#", "b"]]
    tags = [r.h for r in df.select(hashtags(F.col("t")).alias("h")).collect()]
    assert tags[-1] == ["#Tag", "#tag,", "#"]


def test_utf16_length_counts_astral_characters_twice(spark):
    df = one(spark, ["abc", "é", "x\U0001F600", ""])
    assert [r.n for r in df.select(utf16_length(F.col("t")).alias("n")).collect()] == [3, 1, 3, 0]


def test_regex_cascade_is_whole_text_and_ordered(spark):
    pats = [Pattern("pair", r"(\d+)-(\d+)", ("a", "b")), Pattern("one", r"(\d+)", ("a",))]
    df = one(spark, ["12-34", "7", "7\n", "x"])
    name, f = regex_cascade(F.col("t"), pats)
    got = [(r.p, r.a, r.b) for r in df.select(name.alias("p"), f["a"].alias("a"), f["b"].alias("b")).collect()]
    assert got == [("pair", "12", "34"), ("one", "7", None), (None, None, None), (None, None, None)]


def test_access_log_fields(spark):
    # Invented log lines for the test.
    lines = ['10.0.0.1 - bob [10/Oct/2024:13:55:36 -0700] "GET /a HTTP/1.0" 200 2326 "-" "curl"',
             ' - - [10/Oct/2024:13:55:36 +0000] "GET / HTTP/1.1" 304 - "http://x" "Mozilla"',
             'junk line']
    f = parse_access_log(access_log_parts(F.col("t")))
    rows = one(spark, lines).select(*[f[k].alias(k) for k in f]).collect()
    assert rows[0].ip == "10.0.0.1" and rows[0].status == 200 and rows[0].bytes == 2326
    assert rows[0].ts == dt.datetime(2024, 10, 10, 20, 55, 36)
    assert rows[1].ip is None and rows[1].bytes is None and rows[1].referer == "http://x"
    assert rows[2].matched is False and rows[2].client is None


def test_complete_windows_end_by_the_watermark(spark):
    import datetime as dt

    from tessera.streaming.posts import complete_windows

    counts = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 5), 1), (dt.datetime(2026, 3, 1, 0, 15), 2)],
                                   "window_end timestamp, count int")
    assert complete_windows(counts, "2026-03-01 00:10:00").count() == 1
