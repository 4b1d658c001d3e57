"""Log-topic input: subscribing to a topic and decoding message values.

Broker access goes through Spark's Kafka connector (``format("kafka")``),
which must be on the classpath.  Decoding works on any DataFrame with the
connector's record layout (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``), so recorded topic dumps and
live subscriptions share the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import HUMIDITY, RecordLayout, parse_record

HUMIDITY_TOPIC = "humidity-reading"


def _kafka_reader(reader, bootstrap_servers: str, topic: str, group_id: str | None):
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = HUMIDITY_TOPIC, group_id: str | None = None) -> DataFrame:
    """All messages of ``topic`` from the earliest offsets, as a table."""
    return _kafka_reader(spark.read, bootstrap_servers, topic, group_id).option("endingOffsets", "latest").load()


def subscribe_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = HUMIDITY_TOPIC,
    group_id: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming subscription to ``topic`` from the earliest offsets."""
    reader = _kafka_reader(spark.readStream, bootstrap_servers, topic, group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def message_text(messages: DataFrame) -> DataFrame:
    """``(partition, offset, value)`` with the value decoded as UTF-8 text.

    Byte sequences that are not valid UTF-8 become U+FFFD; a null value stays
    null; keys and broker metadata are dropped.
    """
    return messages.select(
        "partition", "offset", F.make_valid_utf8(F.col("value").cast("string")).alias("value")
    )


def decode_messages(messages: DataFrame, layout: RecordLayout = HUMIDITY) -> DataFrame:
    """Decode each message value into a typed record; undecodable ones become sentinels.

    Returns ``partition``, ``offset``, the layout's fields and ``valid``.
    """
    text = message_text(messages)
    parsed = parse_record(text, layout, line="value")
    return parsed.select("partition", "offset", *layout.field_names, "valid")
