"""Message-topic and socket connectors.

These need a broker or a server to talk to; the payload logic they carry is in
:mod:`tessera.streaming.readings` and runs on any stream of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def topic_source(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to one topic from ``starting`` offsets; rows are (key, value, topic, partition, offset, timestamp)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load())


def topic_sink(messages: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish string ``key``/``value`` rows of a stream to a topic."""
    return (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish string ``key``/``value`` rows of a batch frame to a topic."""
    (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines received over a socket, one row per line in column ``value``."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
