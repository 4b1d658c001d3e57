"""Routing readings by a threshold: a main output and a side output of alerts.

A reading goes to the alert side when ``humidity < threshold`` is true;
everything else - exactly the threshold, NaN, higher values - stays on the
main side.  Sentinel readings (humidity 0.0) raise alerts like any other
low reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordinal import DEFAULT_BUCKET_WIDTH, running_sum

DEFAULT_THRESHOLD = 50.0


def below(value: str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """``value < threshold`` with NaN and null reading as false."""
    v = F.col(value)
    return F.coalesce((v < F.lit(threshold)) & ~F.isnan(v), F.lit(False))


def hazard_message(location: str = "location") -> Column:
    return F.concat(F.lit("Fire Hazard at "), F.coalesce(F.col(location), F.lit("null")))


def route_readings(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD, value: str = "humidity") -> DataFrame:
    """Tag each reading with ``route``: ``alert`` or ``main``."""
    return readings.withColumn(
        "route", F.when(below(value, threshold), F.lit("alert")).otherwise(F.lit("main"))
    )


def main_readings(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD, value: str = "humidity") -> DataFrame:
    return readings.where(~below(value, threshold))


def alert_messages(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD, value: str = "humidity") -> DataFrame:
    return readings.where(below(value, threshold)).withColumn("message", hazard_message())


def alert_counts(readings: DataFrame, key: str = "location", threshold: float = DEFAULT_THRESHOLD, value: str = "humidity") -> DataFrame:
    """Per key with at least one alert: ``alerts`` and all ``readings``."""
    counted = readings.groupBy(key).agg(
        F.count_if(below(value, threshold)).alias("alerts"), F.count(F.lit(1)).alias("readings")
    )
    return counted.where(F.col("alerts") > 0)


def alert_episodes(
    readings: DataFrame,
    key: str = "location",
    time: str = "timestamp",
    order: str = "line_id",
    threshold: float = DEFAULT_THRESHOLD,
    value: str = "humidity",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Unbroken runs of low readings of each key, in order of ``time`` and then ``order``.

    The low readings of a run and the reading that ends it have the same
    number of calm readings before them, so that number groups them and a
    long run is combined before it is shuffled.  ``recovered`` is the time of
    the reading that ends the run, null if none does.
    """
    low = below(value, threshold)
    calm = F.when(low, 0).otherwise(1)
    counted = running_sum(readings, [key], [time, order], calm, "__calm", bucket_width)
    first = F.struct(F.col(time).alias("time"), F.col(order).alias("id"))
    runs = counted.groupBy(key, (F.col("__calm") - calm).alias("__run")).agg(
        F.min(F.when(low, first)).alias("__first"),
        F.max(F.when(low, F.col(time))).alias("ended"),
        F.max(F.when(~low, F.col(time))).alias("recovered"),
        F.count_if(low).alias("readings"),
        F.min(F.when(low, F.col(value))).alias("lowest"),
    )
    return runs.where("readings > 0").select(
        F.col("__first.id").alias(f"first_{order}"), key, F.col("__first.time").alias("started"), "ended", "recovered", "readings", "lowest"
    )
