"""Transformations of message-topic records ``(topic, partition, offset, timestamp, key, value)``.

The value is UTF-8 text ``HH:mm:ss.SSS,event_no,temperature``.  Functions work
on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.text import reading_message, split_fields
from tessera.functions.values import to_type

TOPIC = "temperature"
RECORD_KEYS = ["topic", "partition", "offset"]
# Records are replayed with their original broker time, so a short allowance bounds dedupe state.
LATENESS = "10 minutes"


def payload_fields(value) -> list:
    """``date_formatted``, ``event_no`` and ``temperature``: pieces 0-2 of the payload split at ','."""
    names = ("date_formatted", "event_no", "temperature")
    return [c.alias(n) for c, n in zip(split_fields(value.cast("string"), ",", 3), names)]


def topic_records(messages: DataFrame, topic: str | None = TOPIC) -> DataFrame:
    """Records of one topic, or of all topics when ``topic`` is None."""
    return messages if topic is None else messages.where(F.col("topic") == topic)


def parse_readings(messages: DataFrame, topic: str | None = TOPIC) -> DataFrame:
    """Each record's payload as three text fields, unchanged (replays kept)."""
    return topic_records(messages, topic).select(*payload_fields(F.col("value")))


def dedupe_records(messages: DataFrame, keys: list[str] = RECORD_KEYS, lateness: str = LATENESS) -> DataFrame:
    """One row per record key; on a stream, state is bounded by broker time through the watermark."""
    if not messages.isStreaming:
        return messages.dropDuplicates(keys)
    return messages.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(keys)


def receiver_rows(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Distinct records of the temperature topic with their parsed payload fields."""
    recs = dedupe_records(topic_records(messages), ["partition", "offset"], lateness)
    return recs.select("partition", "offset", *payload_fields(F.col("value")))


def temperature(value) -> F.Column:
    """Piece 2 of the payload as an int when it is an optional minus and digits only."""
    piece = split_fields(value.cast("string"), ",", 3)[2]
    return F.when(piece.rlike(r"\A-?\d+\z"), piece.try_cast("int"))


def minute_stats(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per one-minute broker-time window: distinct records, parsed readings, min, max and mean."""
    recs = dedupe_records(topic_records(messages), ["partition", "offset"], lateness)
    stats = recs.groupBy(F.window("timestamp", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(temperature(F.col("value"))).alias("readings"),
        F.min(temperature(F.col("value"))).alias("min_temp"),
        F.max(temperature(F.col("value"))).alias("max_temp"),
        F.avg(temperature(F.col("value"))).alias("avg_temp"))
    return stats.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "records", "readings", "min_temp", "max_temp", "avg_temp")


def reading_messages(events: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Messages ``HH:mm:ss.SSS,event_id,value`` from event rows, key equal to value."""
    msg = reading_message(F.col("ts"), F.col("event_id"), F.col("value"))
    return events.select(F.lit(topic).alias("topic"), msg.alias("key"), msg.alias("value"))


TIME_OF_DAY = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}\z"
DAY_US = 86_400_000_000


def nearest_instant(time_of_day: Column, near: Column) -> Column:
    """The UTC instant with this ``HH:mm:ss.SSS`` time of day that is nearest to ``near``, on whichever day.

    Of two equally near ones it is the earlier.  Null for any other text.
    """
    of_day = F.when(time_of_day.rlike(TIME_OF_DAY), F.unix_micros(
        F.try_to_timestamp(F.concat(F.lit("1970-01-01 "), time_of_day), F.lit("yyyy-MM-dd HH:mm:ss.SSS"))))
    later_by = F.pmod(of_day - F.unix_micros(near), F.lit(DAY_US))
    return F.timestamp_micros(F.unix_micros(near) + later_by - F.when(later_by * 2 >= DAY_US, DAY_US).otherwise(0))


def typed_readings(messages: DataFrame) -> DataFrame:
    """Records with ``produced_at``, ``event_no`` and ``temperature``, all three null where the payload cannot be read.

    Pieces may be padded with white space, further pieces are ignored, and numbers may end in a point and zeros.
    """
    time_of_day, event_no, degrees = (F.btrim(piece, F.lit(" \t\r\n")) for piece in split_fields(
        F.col("value").cast("string"), ",", 3))
    read = F.struct(nearest_instant(time_of_day, F.col("timestamp")).alias("produced_at"),
                    to_type(event_no, "bigint").alias("event_no"), to_type(degrees, "int").alias("temperature"))
    parsed = messages.withColumn("_read_", read)
    readable = F.expr("_read_.produced_at IS NOT NULL AND _read_.event_no IS NOT NULL AND _read_.temperature IS NOT NULL")
    return parsed.select(*messages.columns, *[F.when(readable, F.col(f"_read_.{c}")).alias(c)
                                              for c in ("produced_at", "event_no", "temperature")])
