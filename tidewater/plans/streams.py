"""The streaming jobs over the standard tables, each run as a bounded replay.

Every table is read as a file stream (``{base}/{table}.parquet``), processed
by the job's streaming query with a checkpoint in a fresh run folder, and the
committed output is returned.  The same ``streaming.jobs`` functions run
unbounded against landing folders or topics in production.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.deposits import WATERMARK_DELAY, tumbling_report
from tidewater.plans.subscriptions import EVENT_TIME_DELAY, window_texts
from tidewater.session import run_folder
from tidewater.sources.tables import TABLE_SCHEMAS, is_folder, read_table_stream, table_path
from tidewater.streaming import jobs
from tidewater.streaming.runner import finish, read_output

#: Window size plus twice the watermark delay of the two windowed reports.
DEPOSIT_REACH = timedelta(seconds=5, milliseconds=6)
SUBSCRIPTION_REACH = timedelta(seconds=25)


def table_stream(spark: SparkSession, base: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``table`` of folder ``base`` as a file stream with its fixed schema.

    A table stored as a folder of part files is read from that folder; one
    stored as a single file is picked from the folder it lies in.
    """
    path, schema = table_path(base, table), TABLE_SCHEMAS[table]
    if is_folder(spark, path):
        return read_table_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return read_table_stream(spark, base, schema, glob=f"{table}.parquet", max_files_per_trigger=max_files_per_trigger)


def humidity_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "humidity_ingest_stream")
    finish(jobs.start_humidity_ingest(table_stream(spark, base, "humidity_lines"), out))
    return read_output(spark, out)


def topic_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "topic_ingest_stream")
    finish(jobs.start_topic_ingest(table_stream(spark, base, "humidity_messages"), out))
    return read_output(spark, out)


def humidity_feed_union_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "humidity_feed_union_stream")
    lines = table_stream(spark, base, "humidity_lines")
    messages = table_stream(spark, base, "humidity_messages")
    finish(jobs.start_feed_union(lines, messages, out))
    return read_output(spark, out)


def fire_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "fire_alert_stream")
    finish(jobs.start_fire_alerts(table_stream(spark, base, "humidity_lines"), out))
    return jobs.fire_alert_result(spark, out)


def word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "word_count_stream")
    finish(jobs.start_word_count(table_stream(spark, base, "text_lines"), out))
    return jobs.word_count_result(spark, out)


def running_word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "running_word_count_stream")
    finish(jobs.start_running_word_count(table_stream(spark, base, "text_lines"), out))
    return read_output(spark, out)


def checkpointed_deposit_count(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "checkpointed_deposit_count")
    finish(jobs.start_deposit_count(table_stream(spark, base, "deposits"), out))
    return read_output(spark, out)


def account_balances(spark: SparkSession, base: str) -> DataFrame:
    """Balance of every user and currency, kept current from the deposit stream."""
    out = run_folder(spark, "account_balances")
    finish(jobs.start_account_balances(table_stream(spark, base, "deposits"), out))
    return jobs.account_balances_result(spark, out)


def humidity_history_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "humidity_history_stream")
    finish(jobs.start_humidity_history(table_stream(spark, base, "humidity_lines"), out))
    return read_output(spark, out)


def count_window_level_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "count_window_level_stream")
    finish(jobs.start_count_window_level(table_stream(spark, base, "humidity_lines"), out))
    return read_output(spark, out)


def window_join_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "window_join_stream")
    actions = table_stream(spark, base, "action_lines")
    purchases = table_stream(spark, base, "purchase_lines")
    finish(jobs.start_window_join(actions, purchases, out))
    return read_output(spark, out)


def _bounded_window_report(spark: SparkSession, rows: DataFrame, job: str, build, reach: timedelta) -> DataFrame:
    out = run_folder(spark, job)
    query = jobs.start_windowed_report(spark, rows, out, build)
    finish(query)
    jobs.flush_open_windows(spark, query, rows, out, "time", build, reach)
    return read_output(spark, out)


def _deposit_report(rows: DataFrame) -> DataFrame:
    return tumbling_report(rows, watermark=WATERMARK_DELAY)


def _subscription_report(rows: DataFrame) -> DataFrame:
    return window_texts(rows, "time", "Event Time", watermark=EVENT_TIME_DELAY)


def deposit_tumbling_windows_stream(spark: SparkSession, base: str) -> DataFrame:
    rows = table_stream(spark, base, "deposits")
    return _bounded_window_report(spark, rows, "deposit_tumbling_windows_stream", _deposit_report, DEPOSIT_REACH)


def subscription_windows_stream(spark: SparkSession, base: str) -> DataFrame:
    rows = table_stream(spark, base, "subscription_events")
    return _bounded_window_report(spark, rows, "subscription_windows_stream", _subscription_report, SUBSCRIPTION_REACH)


def subscription_processing_time_live(spark: SparkSession, base: str) -> DataFrame:
    """Per user, windows of the wall-clock time at which the job saw each event (latest state)."""
    out = run_folder(spark, "subscription_processing_time_live")
    finish(jobs.start_processing_time_windows(table_stream(spark, base, "subscription_events"), out))
    return jobs.processing_time_result(spark, out)


# The same job in SQL over a view named after the table, for cross-checks.
ACCOUNT_BALANCES_SQL = (
    "SELECT user_id, currency, count(*) AS deposits, sum(amount)::BIGINT AS balance, max(time) AS last_time "
    "FROM (SELECT DISTINCT user_id, time, amount, currency FROM deposits) d GROUP BY user_id, currency"
)
