"""Ingest jobs for the text feeds: typed tables, quarantine and validation report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import HUMIDITY, PURCHASE, TEMPERATURE, USER_ACTION, parse_record
from tidewater.plans.common import parsed_lines_sql, raw_lines, written
from tidewater.sources.tables import read_text_folder

FEEDS = {"humidity": HUMIDITY, "temperature": TEMPERATURE, "action": USER_ACTION, "purchase": PURCHASE}


def _ingest(spark: SparkSession, base: str, table: str, layout, job: str) -> DataFrame:
    lines = raw_lines(spark, base, table).select("line_id", "line")
    typed = parse_record(lines, layout).select("line_id", *layout.field_names)
    return written(spark, typed, job)


def humidity_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw humidity lines to the typed readings table; bad lines become sentinel readings."""
    return _ingest(spark, base, "humidity_lines", HUMIDITY, "humidity_file_ingest")


def temperature_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw temperature lines to typed readings (max is the third field, min the fourth)."""
    return _ingest(spark, base, "temperature_lines", TEMPERATURE, "temperature_file_ingest")


def user_action_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw user activity lines to typed user actions."""
    return _ingest(spark, base, "action_lines", USER_ACTION, "user_action_file_ingest")


def purchase_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw purchase lines to typed purchases with a 32-bit amount."""
    return _ingest(spark, base, "purchase_lines", PURCHASE, "purchase_file_ingest")


def humidity_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The raw humidity lines that fail parsing, written aside for inspection."""
    lines = raw_lines(spark, base, "humidity_lines")
    bad = parse_record(lines, HUMIDITY).where(~F.col("valid")).select("line_id", "file", "line")
    return written(spark, bad, "humidity_line_quarantine")


def ingest_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per source file of the humidity feed: lines read, lines failing the parse, their share."""
    lines = raw_lines(spark, base, "humidity_lines").select("file", "line")
    parsed = parse_record(lines, HUMIDITY)
    counts = parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("bad_lines")
    )
    return counts.withColumn("bad_share", F.col("bad_lines").cast("double") / F.col("lines").cast("double"))


def ingest_text_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Text files of each feed to a typed table; returns lines and bad lines per feed and source file.

    ``folders`` maps names of ``FEEDS`` to folders as ``read_text_folder`` takes them.
    """
    reports = []
    for feed, folder in folders.items():
        typed = written(spark, parse_record(read_text_folder(spark, folder), FEEDS[feed]).drop("line"), f"text_ingest_{feed}")
        counts = typed.groupBy("file").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("bad_lines"))
        reports.append(counts.select(F.lit(feed).alias("feed"), "file", "lines", "bad_lines"))
    return reduce(DataFrame.unionByName, reports)


def user_action_projection(spark: SparkSession, base: str) -> DataFrame:
    """Action, user id and name of every parsed user action (sentinels included)."""
    lines = raw_lines(spark, base, "action_lines").select("line_id", "line")
    return parse_record(lines, USER_ACTION).select("line_id", "action", "userid", "name")


# The same jobs in SQL over views named after the tables, for cross-checks.
_HUMIDITY_SQL = parsed_lines_sql("humidity_lines", HUMIDITY)
HUMIDITY_FILE_INGEST_SQL = f"SELECT line_id, location, timestamp, humidity FROM ({_HUMIDITY_SQL}) p"
TEMPERATURE_FILE_INGEST_SQL = (
    f"SELECT line_id, location, timestamp, max, min FROM ({parsed_lines_sql('temperature_lines', TEMPERATURE)}) p"
)
USER_ACTION_FILE_INGEST_SQL = (
    f"SELECT line_id, timestamp, action, userid, name FROM ({parsed_lines_sql('action_lines', USER_ACTION)}) p"
)
PURCHASE_FILE_INGEST_SQL = (
    f"SELECT line_id, timestamp, userid, amount FROM ({parsed_lines_sql('purchase_lines', PURCHASE)}) p"
)
HUMIDITY_LINE_QUARANTINE_SQL = f"SELECT line_id, file, line FROM ({_HUMIDITY_SQL}) p WHERE NOT valid"
INGEST_ERROR_SUMMARY_SQL = (
    "SELECT file, count(*) AS lines, count(*) FILTER (WHERE NOT valid) AS bad_lines, "
    "(count(*) FILTER (WHERE NOT valid))::DOUBLE / count(*) AS bad_share "
    f"FROM ({_HUMIDITY_SQL}) p GROUP BY file"
)
