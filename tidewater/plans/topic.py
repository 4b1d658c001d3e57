"""Jobs over the humidity topic: reading, decoding, exporting and merging feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import HUMIDITY, is_sentinel, parse_record
from tidewater.functions.records import topic_message_text
from tidewater.plans.common import humidity_readings
from tidewater.session import run_folder
from tidewater.sinks import write_table
from tidewater.sources.tables import TOPIC_COLUMNS, read_table
from tidewater.sources.topic import HUMIDITY_TOPIC, decode_messages, message_text


def humidity_messages(spark: SparkSession, base: str) -> DataFrame:
    """The recorded humidity topic, in the log reader's record layout."""
    return read_table(spark, base, "humidity_messages", TOPIC_COLUMNS)


def topic_string_read(spark: SparkSession, base: str) -> DataFrame:
    """Every message value of the topic as UTF-8 text, keys ignored."""
    return message_text(humidity_messages(spark, base))


def humidity_topic_consume(spark: SparkSession, base: str) -> DataFrame:
    """Every message decoded into a typed reading; undecodable ones become sentinels."""
    return decode_messages(humidity_messages(spark, base)).drop("valid")


def consume_until_error(decoded: DataFrame) -> DataFrame:
    """Per partition, the readings before the partition's first end marker.

    An end marker is a message whose reading equals the sentinel.  The
    table of first markers is broadcast: it has at most one row for each
    partition of the topic, however many messages there are.
    """
    marked = decoded.withColumn("__end", is_sentinel(HUMIDITY))
    first_end = marked.where("__end").groupBy("partition").agg(F.min("offset").alias("__first_end"))
    joined = marked.join(F.broadcast(first_end), "partition", "left")
    kept = joined.where(F.col("__first_end").isNull() | (F.col("offset") < F.col("__first_end")))
    return kept.select("partition", "offset", *HUMIDITY.field_names)


def topic_consume_until_error(spark: SparkSession, base: str) -> DataFrame:
    return consume_until_error(decode_messages(humidity_messages(spark, base)))


def topic_messages_of(readings: DataFrame, topic: str = HUMIDITY_TOPIC) -> DataFrame:
    """Keyless topic records for readings; the source line id travels as a header."""
    return readings.select(
        F.lit(None).cast("binary").alias("key"),
        topic_message_text().cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.array(F.struct(F.lit("line_id").alias("key"), F.col("line_id").cast("string").cast("binary").alias("value"))).alias("headers"),
    )


def humidity_topic_export(spark: SparkSession, base: str) -> DataFrame:
    """Publish every parsed reading as a keyless text message; returns ``(line_id, value)``.

    Messages are written in the topic record layout to a folder under the
    work root; ``sinks.write_topic`` publishes the same records to a broker.
    """
    records = topic_messages_of(humidity_readings(spark, base))
    out = run_folder(spark, "humidity_topic_export")
    write_table(records, out)
    back = spark.read.parquet(out)
    return back.select(
        F.element_at("headers", 1)["value"].cast("string").cast("bigint").alias("line_id"),
        F.col("value").cast("string").alias("value"),
    )


def humidity_topic_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode readings as messages, read them back, decode, and check nothing was lost."""
    readings = humidity_readings(spark, base).select("line_id", *HUMIDITY.field_names)
    out = run_folder(spark, "humidity_topic_round_trip")
    write_table(topic_messages_of(readings), out)
    back = spark.read.parquet(out).select(
        F.element_at("headers", 1)["value"].cast("string").cast("bigint").alias("line_id"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )
    decoded = parse_record(back, HUMIDITY, line="value").select(
        "line_id", *[F.col(c).alias(f"d_{c}") for c in HUMIDITY.field_names]
    )
    both = readings.join(decoded, "line_id", "left")
    same = F.lit(True)
    for c in HUMIDITY.field_names:
        same = same & F.col(c).eqNullSafe(F.col(f"d_{c}"))
    # -0.0 must survive as -0.0: compare the printed forms of the doubles too.
    same = same & (F.col("humidity").cast("string") == F.col("d_humidity").cast("string"))
    return both.select(
        "line_id",
        F.col("d_location").alias("location"),
        F.col("d_timestamp").alias("timestamp"),
        F.col("d_humidity").alias("humidity"),
        F.coalesce(same, F.lit(False)).alias("round_trip_ok"),
    )


def humidity_feed_union(spark: SparkSession, base: str) -> DataFrame:
    """File feed and topic feed as one bag of typed readings (n + m rows)."""
    from_file = humidity_readings(spark, base).select(*HUMIDITY.field_names)
    from_topic = decode_messages(humidity_messages(spark, base)).select(*HUMIDITY.field_names)
    return from_file.unionByName(from_topic)


def humidity_topic_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """How often each distinct reading is in the file feed and in the topic; lost or repeated ones differ.

    Undecodable lines and messages count as the sentinel reading.
    """
    fields = [F.col("location"), F.col("timestamp"), F.when(F.col("humidity") == 0, 0.0).otherwise(F.col("humidity")).alias("humidity")]
    from_file = humidity_readings(spark, base).select(*fields, F.lit(1).alias("file"), F.lit(0).alias("topic"))
    from_topic = decode_messages(humidity_messages(spark, base)).select(*fields, F.lit(0).alias("file"), F.lit(1).alias("topic"))
    return from_file.unionByName(from_topic).groupBy(*HUMIDITY.field_names).agg(
        F.sum("file").alias("file_readings"), F.sum("topic").alias("topic_readings")
    )


def labelled_text_export(spark: SparkSession, base: str, label: str = "") -> DataFrame:
    """Rendered humidity records written as labelled UTF-8 text lines into a folder.

    The lines are first fixed in a table (so the written text and the
    returned rows are the same rows, even if a task is retried), then written
    as text files; returns ``(line_id, text)``.
    """
    from tidewater.functions.records import humidity_record
    from tidewater.sinks import labelled_lines, write_text_lines

    lines = humidity_readings(spark, base).select(
        "line_id", labelled_lines(humidity_record(), label).alias("text")
    )
    root = run_folder(spark, "labelled_text_export")
    write_table(lines, f"{root}/lines")
    fixed = spark.read.parquet(f"{root}/lines")
    write_text_lines(fixed, "text", f"{root}/text")
    return fixed
