"""Transformations of a post feed ``(post_id, ts, user_name, country, lang, text)``.

Each function works on a batch or a streaming DataFrame alike; the jobs in
:mod:`tessera.plans.posts` decide how the result is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.functions.text import hashtags, utf16_length, words

LATENESS = "12 hours"


def post_texts(posts: DataFrame, country: str | None = None) -> DataFrame:
    """Posts from ``country`` (exact, case-sensitive; null never passes), or all posts."""
    if country is not None:
        posts = posts.where(F.col("country") == country)
    return posts.select("post_id", "ts", "text")


def word_counts(posts: DataFrame) -> DataFrame:
    """Running count of every word (split at single spaces) over all texts."""
    return (posts.select(F.explode(words(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def hashtag_occurrences(posts: DataFrame, *extra: str) -> DataFrame:
    """One row per hashtag occurrence of posts with a time and a text."""
    return (posts.where(F.col("ts").isNotNull() & F.col("text").isNotNull())
            .select("ts", *extra, F.explode(hashtags(F.col("text"))).alias("hashtag")))


def _pane_start_us(ts: Column, slide_us: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(slide_us))


def pane_counts(posts: DataFrame, slide_seconds: int = 1, lateness: str | None = None,
                by: tuple[str, ...] = ()) -> DataFrame:
    """Hashtag counts per event-time pane of one slide (a tumbling window).

    This is all a sliding-window job needs to keep: every sliding
    window is a run of whole panes, so there is one row per (pane, tag)
    instead of one per (window, tag).  On a stream, a ``lateness`` allowance bounds the
    state by a watermark on the pane start.
    """
    occ = hashtag_occurrences(posts, *by)
    panes = occ.select(F.timestamp_micros(_pane_start_us(F.col("ts"), slide_seconds * 1_000_000))
                       .alias("pane_start"), *by, "hashtag")
    if lateness:
        panes = panes.withWatermark("pane_start", lateness)
    return panes.groupBy("pane_start", *by, "hashtag").agg(F.count(F.lit(1)).alias("count"))


def windows_from_panes(panes: DataFrame, length_seconds: int = 300, slide_seconds: int = 1,
                       by: tuple[str, ...] = (), bucket_seconds: int = 600, top: int | None = None) -> DataFrame:
    """Sliding-window counts from pane counts, without summing overlapping windows.

    Windows of ``length_seconds`` start at every multiple of ``slide_seconds``.
    Per tag, a window's count only changes where a pane enters the window (at the
    pane's index minus the window length in slides, plus one) or leaves it (one
    slide after the pane).  A running sum over those change points gives runs of
    windows with one count each, and every run is exploded straight into its
    output rows, so the output is never aggregated or shuffled.

    The running sums are taken per tag and time bucket of window starts (``bucket_seconds``, at
    least twice the window length), so one heavily used tag still spreads over many tasks.  A pane goes
    to each bucket that has windows with it, and its change points are held to the bucket's bounds;
    buckets need nothing from each other, and the panes are shuffled once.

    With ``top`` only counts that can be among the ``top`` largest of their window come out.  All rows of the windows that
    start in one minute are then in one partition, and a column ``slot`` numbers these; what is shuffled for it are the
    runs, which are far fewer than the rows made of them.
    """
    if length_seconds % slide_seconds:
        raise ValueError("window length must be a whole number of slides")
    n = length_seconds // slide_seconds
    slide_us = slide_seconds * 1_000_000
    width = max(bucket_seconds // slide_seconds, 2 * n)
    keys = [*by, "hashtag"]

    def bucket_of(window: Column) -> Column:
        return F.floor(window / F.lit(width))

    pane = F.expr(f"unix_micros(pane_start) div {slide_us}")
    # The panes are few and the window rows many, so the partition count is fixed here rather than
    # left to adaptive coalescing, which would put all generated rows in one task.
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (panes.select(*keys, pane.alias("pane"), "count", F.explode(F.sequence(bucket_of(pane - n + 1), bucket_of(pane))).alias("bucket"))
              .repartition(parts, *keys, "bucket"))
    first, end = F.col("bucket") * width, (F.col("bucket") + 1) * width
    changes = placed.select(*keys, "bucket", F.inline(F.array(
        F.struct(F.greatest(F.col("pane") - n + 1, first).alias("e"), F.col("count").alias("d")),
        F.struct(F.least(F.col("pane") + 1, end).alias("e"), (-F.col("count")).alias("d")))))
    # Of several changes at one place the last has their whole sum; the others start runs without windows.
    inside = Window.partitionBy(*keys, "bucket").orderBy("e")
    runs = changes.select(*keys, F.col("e").alias("start"), F.coalesce(F.lead("e").over(inside), end).alias("stop"),
                          F.sum("d").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("level"))
    runs = runs.where((F.col("level") > 0) & (F.col("stop") > F.col("start")))
    slot = ["slot"] if top else []
    if top:
        runs = leading_runs(runs, top, max(60 // slide_seconds, 1), parts)
    rows = runs.select(*slot, *keys, F.explode(F.sequence("start", F.col("stop") - 1)).alias("_w_"), "level")
    start_us = F.col("_w_") * F.lit(slide_us)
    return rows.select(*slot, F.timestamp_micros(start_us).alias("window_start"),
                       F.timestamp_micros(start_us + F.lit(length_seconds * 1_000_000)).alias("window_end"),
                       *by, "hashtag", F.col("level").cast("bigint").alias("count"))


def leading_runs(runs: DataFrame, k: int, slides: int, parts: int) -> DataFrame:
    """Runs of windows cut at slots of ``slides`` windows, without the hashtags that are never among a slot's ``k`` first.

    A hashtag is never among them if ``k`` others have a higher count in all windows of the slot than it has in any.
    """
    slots = F.sequence(F.floor(F.col("start") / slides), F.floor((F.col("stop") - 1) / slides))
    cut = runs.select("*", F.explode(slots).alias("slot")).repartition(parts, "slot").withColumns({
        "start": F.greatest("start", F.col("slot") * slides), "stop": F.least("stop", (F.col("slot") + 1) * slides)})
    tag = Window.partitionBy("slot", "hashtag")
    everywhere = F.sum(F.col("stop") - F.col("start")).over(tag) == slides
    levels = cut.withColumns({"least": F.when(everywhere, F.min("level").over(tag)).otherwise(0), "most": F.max("level").over(tag),
                              "nth": F.row_number().over(tag.orderBy("start"))})
    by_least = Window.partitionBy("slot").orderBy(F.desc("least")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kth = F.nth_value(F.when(F.col("nth") == 1, F.col("least")), k, ignoreNulls=True).over(by_least)
    return levels.withColumn("kth", F.coalesce(kth, F.lit(0))).where("most >= kth").select(*runs.columns, "slot")


def top_windows_from_panes(panes: DataFrame, k: int = 10, length_seconds: int = 300,
                           slide_seconds: int = 1) -> DataFrame:
    """The ``k`` most frequent hashtags of every sliding window, straight from pane counts.

    Windows are brought together by the minute before their rows are made, so these are ranked where they arise.
    """
    return top_per_window(windows_from_panes(panes, length_seconds, slide_seconds, top=k), k, within=("slot",))


def sliding_hashtag_counts(posts: DataFrame, length_seconds: int = 300, slide_seconds: int = 1,
                           by: tuple[str, ...] = ()) -> DataFrame:
    """Hashtag counts per window of ``length_seconds`` sliding by ``slide_seconds`` (batch input)."""
    return windows_from_panes(pane_counts(posts, slide_seconds, by=by), length_seconds, slide_seconds, by)


def top_per_window(counts: DataFrame, k: int = 10, within: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` most frequent hashtags per window, ties broken by hashtag (binary order).

    Spark applies the rank limit in every task before it brings the windows together.  It leaves them where they are
    if they are partitioned by the columns ``within``, of which every window has one value.
    """
    w = Window.partitionBy("window_start", *within).orderBy(F.col("count").desc(), F.col("hashtag").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start", "window_end", "rank", "hashtag", "count"))


def recent_tags(posts: DataFrame, length_seconds: int = 300) -> DataFrame:
    """Hashtag counts per exact post time over the last ``length_seconds``: ``ts, hashtag, count``.

    A row without hashtag marks the time of the latest post that has a text, from which the seconds count.
    """
    latest = posts.where("text IS NOT NULL").agg(F.max("ts").alias("ts")).where("ts IS NOT NULL").select(
        "ts", F.lit(None).cast("string").alias("hashtag"), F.lit(0).cast("bigint").alias("count"))
    counted = hashtag_occurrences(posts).groupBy("ts", "hashtag").agg(F.count(F.lit(1)).alias("count"))
    return last_seconds(counted.unionByName(latest), length_seconds)


def last_seconds(tags: DataFrame, length_seconds: int = 300) -> DataFrame:
    """Tag counts later than ``length_seconds`` before the latest one, added up per time and tag."""
    latest = tags.agg((F.max("ts") - F.make_interval(secs=F.lit(length_seconds))).alias("_from_"))
    return (tags.join(F.broadcast(latest), F.col("ts") > F.col("_from_"))
            .groupBy("ts", "hashtag").agg(F.sum("count").alias("count")))


def slide_tops(tags: DataFrame, after, upto, k: int = 10) -> DataFrame:
    """The top hashtags of the windows that end later than ``after`` (None: of all) and not later than ``upto``.

    ``tags`` has tag counts by time, at least from one window's length before ``after`` on.
    """
    panes = tags.where("hashtag IS NOT NULL").groupBy(F.date_trunc("second", "ts").alias("pane_start"), "hashtag").agg(
        F.sum("count").alias("count"))
    tops = complete_windows(top_windows_from_panes(panes, k), upto)
    return tops if after is None else tops.where(F.col("window_end") > F.lit(after).cast("timestamp"))


def complete_windows(counts: DataFrame, watermark) -> DataFrame:
    """Windows that can no longer change: those ending at or before the watermark."""
    return counts.where(F.col("window_end") <= F.lit(watermark).cast("timestamp"))


def length_stats(posts: DataFrame) -> DataFrame:
    """Count, total UTF-16 length, integer mean, and the shortest and longest text."""
    texts = posts.where(F.col("text").isNotNull()).select(
        "text", utf16_length(F.col("text")).alias("len"))
    agg = texts.agg(F.count(F.lit(1)).alias("total_posts"), F.sum("len").alias("total_chars"),
                    F.min(F.struct("len", "text")).alias("_lo_"), F.max(F.struct("len", "text")).alias("_hi_"))
    return agg.select("total_posts", F.col("total_chars").cast("bigint").alias("total_chars"),
                      F.expr("total_chars div total_posts").alias("average_length"),
                      F.col("_lo_.len").alias("shortest_length"), F.col("_lo_.text").alias("shortest_text"),
                      F.col("_hi_.len").alias("longest_length"), F.col("_hi_.text").alias("longest_text"))


def dedupe_posts(posts: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """One row per post id on a stream, with state bounded by the lateness allowance.

    Posts without a time never grow old, so the ids of those few are remembered for good.
    """
    timed = posts.where("ts IS NOT NULL").withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["post_id"])
    return timed.unionByName(posts.where("ts IS NULL").dropDuplicates(["post_id"]))
