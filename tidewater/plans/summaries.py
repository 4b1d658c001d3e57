"""Local summaries: humidity and temperature feeds mapped to one summary stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.records import (
    humidity_description,
    local_summary_record,
    temperature_description,
    temperature_record,
)
from tidewater.functions.formatting import epoch_days
from tidewater.operators.keyed_lists import resetting_history
from tidewater.operators.ordinal import even_width
from tidewater.plans.common import humidity_readings, temperature_readings
from tidewater.plans.topic import humidity_messages
from tidewater.sources.tables import read_table
from tidewater.sources.topic import decode_messages

HISTORY_RESET = 11


def temperature_summary(spark: SparkSession, base: str) -> DataFrame:
    """Each temperature reading as a sentence with the day's highest and lowest value."""
    return temperature_readings(spark, base).select(
        "line_id", "location", temperature_description().alias("description")
    )


def render_temperature_records(spark: SparkSession, base: str) -> DataFrame:
    return temperature_readings(spark, base).select("line_id", temperature_record().alias("record"))


def location_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Humidity and temperature readings mapped to local summaries and merged (n + m rows)."""
    hum = humidity_readings(spark, base).select(
        F.lit("humidity").alias("source"), "line_id", "location", humidity_description().alias("description")
    )
    tmp = temperature_readings(spark, base).select(
        F.lit("temperature").alias("source"), "line_id", "location", temperature_description().alias("description")
    )
    return hum.unionByName(tmp)


def render_location_summaries(spark: SparkSession, base: str) -> DataFrame:
    return location_summaries(spark, base).select("source", "line_id", local_summary_record().alias("record"))


def temperature_history(spark: SparkSession, base: str) -> DataFrame:
    """Per location, every reading with the readings since the list was last cleared (after 11)."""
    hist = resetting_history(
        temperature_readings(spark, base),
        "location",
        ["line_id"],
        {"history": F.struct("max", "min"), "__records": temperature_record()},
        HISTORY_RESET,
        even_width(read_table(spark, base, "temperature_lines", ("line_id",)), "line_id"),
    )
    message = F.concat(F.col("location"), F.lit(" - "), F.array_join("__records", ","))
    return hist.select("line_id", "location", "history", message.alias("message"))


def location_daily_climate(spark: SparkSession, base: str) -> DataFrame:
    """Humidity of both feeds and temperature of each location and UTC day, in one row.

    Bad lines and readings with a NaN or infinite number take no part.
    """
    finite = lambda *names: F.greatest(*[F.abs(n) for n in names], F.lit(0.0)) < float("inf")
    humidity = humidity_readings(spark, base).unionByName(decode_messages(humidity_messages(spark, base)), allowMissingColumns=True)
    humidity = humidity.where(F.col("valid") & finite("humidity")).select("location", "timestamp", "humidity")
    temperature = temperature_readings(spark, base).where(F.col("valid") & finite("max", "min"))
    both = humidity.unionByName(temperature.select("location", "timestamp", "max", "min"), allowMissingColumns=True)
    return both.groupBy("location", epoch_days(F.col("timestamp")).alias("day")).agg(
        F.count("humidity").alias("humidity_readings"),
        F.avg("humidity").alias("humidity_mean"),
        F.min("humidity").alias("humidity_min"),
        F.max("humidity").alias("humidity_max"),
        F.count("max").alias("temperature_readings"),
        F.max("max").alias("temperature_max"),
        F.min("min").alias("temperature_min"),
    )


def location_directory(spark: SparkSession, base: str) -> DataFrame:
    """Every spelling of a location in the sensor feeds with the most used spelling of the same place.

    Spellings that differ only in letter case are one place.  Readings are
    counted by spelling first, so only spellings are compared.
    """
    feeds = (humidity_readings(spark, base), decode_messages(humidity_messages(spark, base)), temperature_readings(spark, base))
    names = [feed.where("valid").select(F.col("location").alias("spelling")) for feed in feeds]
    counted = names[0].unionByName(names[1]).unionByName(names[2]).groupBy("spelling").agg(F.count(F.lit(1)).alias("readings"))
    place = Window.partitionBy(F.lower("spelling")).orderBy(F.desc("readings"), "spelling")
    return counted.select("spelling", F.first("spelling").over(place).alias("location"), "readings")
