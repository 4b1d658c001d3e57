"""The workload's jobs as restartable Structured Streaming queries.

Each ``start_*`` function takes streaming inputs and an output folder ``out``
and starts the query; run it again on the same ``out`` to resume from its
checkpoint.  ``available_now=True`` processes the input present now and
stops (bounded replay); ``False`` keeps running on a one-second trigger.
The ``*_result`` readers return what a job has committed so far.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.parsing import HUMIDITY, PURCHASE, USER_ACTION, parse_record
from tidewater.functions.records import humidity_record
from tidewater.operators.alerts import DEFAULT_THRESHOLD, hazard_message, route_readings
from tidewater.operators.words import tokenize, word_counts
from tidewater.sources.topic import decode_messages
from tidewater.streaming.carried import latest_rows, start_blocks, start_latest, start_running_count
from tidewater.streaming.runner import (
    DEFAULT_TRIGGER,
    start_batches,
    start_file_sink,
    write_batch,
)

_WINDOW_KEYS = ("user_id", "window_start")


def _readings(lines: DataFrame) -> DataFrame:
    return parse_record(lines.select("line_id", "line"), HUMIDITY).select("line_id", *HUMIDITY.field_names)


def start_humidity_ingest(lines: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """New humidity lines to the typed readings table, each line exactly once."""
    return start_file_sink(_readings(lines), out, available_now)


def start_topic_ingest(messages: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Topic messages to typed readings; the checkpoint tracks consumed offsets."""
    decoded = decode_messages(messages).drop("valid")
    return start_file_sink(decoded, out, available_now)


def start_feed_union(lines: DataFrame, messages: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """File feed and topic feed merged into one stream of typed readings tagged by source."""
    a = _readings(lines).select(F.lit("file").alias("source"), *HUMIDITY.field_names)
    b = decode_messages(messages).select(F.lit("topic").alias("source"), *HUMIDITY.field_names)
    return start_file_sink(a.unionByName(b), out, available_now)


def start_fire_alerts(
    lines: DataFrame, out: str, threshold: float = DEFAULT_THRESHOLD, available_now: bool = True
) -> StreamingQuery:
    """Route every micro-batch once into two sinks: ``{out}/main`` readings and ``{out}/alert`` messages.

    Each micro-batch is parsed once and cached while both sinks are written;
    a replayed batch overwrites its own earlier attempt, so each line lands
    in exactly one sink once.
    """
    routed = route_readings(_readings(lines), threshold)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            main = batch.where(F.col("route") == "main").select(
                "line_id", "location", "timestamp", "humidity", humidity_record().alias("record")
            )
            alerts = batch.where(F.col("route") == "alert").select("line_id", hazard_message().alias("message"))
            write_batch(main, f"{out}/main", batch_id)
            write_batch(alerts, f"{out}/alert", batch_id)
        finally:
            batch.unpersist()

    return start_batches(routed, out, handle, available_now)


def fire_alert_result(spark: SparkSession, out: str) -> DataFrame:
    """``(line_id, route, text)`` over both sinks of ``start_fire_alerts``."""
    main = spark.read.parquet(f"{out}/main").select("line_id", F.lit("main").alias("route"), F.col("record").alias("text"))
    alert = spark.read.parquet(f"{out}/alert").select("line_id", F.lit("alert").alias("route"), F.col("message").alias("text"))
    return main.unionByName(alert)


def start_word_count(lines: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Live word counts: Spark's aggregation state keeps totals; changed totals go to a table of the latest ones."""
    return start_latest(word_counts(tokenize(lines.select("line_id", "line"))), out, ["word"], available_now)


def word_count_result(spark: SparkSession, out: str) -> DataFrame:
    """Latest total per word."""
    return latest_rows(spark, out, ["word"])


def start_running_word_count(lines: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """One output per token with its word's count so far."""
    tokens = tokenize(lines.select("line_id", "line"))
    return start_running_count(tokens, out, "word", ["line_id", "position"], available_now=available_now)


def start_deposit_count(
    deposits: DataFrame, out: str, available_now: bool = True, interval: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Per-currency running deposit count; totals are stored with every (one-second) micro-batch."""
    from tidewater.plans.deposits import count_message

    rows, message = deposits.select("arrival_seq", "currency"), {"message": count_message()}
    return start_running_count(rows, out, "currency", ["arrival_seq"], message, available_now, interval)


_DEPOSIT, _ACCOUNT = ("user_id", "time", "amount", "currency"), ("user_id", "currency")


def start_account_balances(deposits: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Balance of every user and currency; a deposit delivered again, however late, counts once.

    Spark's state remembers every distinct deposit, spread by the whole
    deposit, so a busy account isn't kept in one place.  For long-running
    jobs use the RocksDB state store, which keeps that state on disk.
    """
    once = deposits.select(*_DEPOSIT).dropDuplicates(list(_DEPOSIT))
    balances = once.groupBy(*_ACCOUNT).agg(
        F.count(F.lit(1)).alias("deposits"), F.sum(F.col("amount").cast("bigint")).alias("balance"), F.max("time").alias("last_time")
    )
    return start_latest(balances, out, _ACCOUNT, available_now)


def account_balances_result(spark: SparkSession, out: str) -> DataFrame:
    """Latest balance per user and currency."""
    return latest_rows(spark, out, _ACCOUNT)


def start_humidity_history(lines: DataFrame, out: str, reset_after: int = 11, available_now: bool = True) -> StreamingQuery:
    """Per-location history lists; one output line per reading, unfinished lists carried over."""
    from tidewater.plans.humidity import history_lines

    def build(readings: DataFrame, width: int) -> DataFrame:
        return history_lines(readings, reset_after, width, keep="fresh")

    return start_blocks(_readings(lines), out, "location", "line_id", reset_after, build, available_now=available_now)


def start_count_window_level(lines: DataFrame, out: str, size: int = 5, available_now: bool = True) -> StreamingQuery:
    """Runs of five readings per location; up to four pending readings are carried over."""
    from tidewater.plans.humidity import level_runs

    def build(readings: DataFrame, width: int) -> DataFrame:
        return level_runs(readings, width, size)

    return start_blocks(_readings(lines), out, "location", "line_id", size, build, "run", available_now)


def start_window_join(
    actions: DataFrame, purchases: DataFrame, out: str, size_seconds: int = 10_000, available_now: bool = True
) -> StreamingQuery:
    """Stream-stream join of the two logs inside tumbling windows, state evicted by watermark."""
    from tidewater.plans.activity import action_purchase_pairs

    a = parse_record(actions.select("line_id", "line"), USER_ACTION)
    p = parse_record(purchases.select("line_id", "line"), PURCHASE)
    return start_file_sink(action_purchase_pairs(a, p, size_seconds), out, available_now)


def start_processing_time_windows(
    events: DataFrame, out: str, size: str = "5 seconds", available_now: bool = True, clock: Column | None = None
) -> StreamingQuery:
    """Per user, events grouped by windows of the wall-clock time the job sees them.

    ``clock`` gives that time; by default it is ``current_timestamp()``, one
    value per micro-batch.  Windows are written as they change.
    """
    from tidewater.plans.subscriptions import window_texts

    stamped = events.withColumn("seen_at", F.current_timestamp() if clock is None else clock)
    texts = window_texts(stamped, "seen_at", "Processing Time", size, watermark="0 seconds")
    return start_latest(texts, out, _WINDOW_KEYS, available_now)


def processing_time_result(spark: SparkSession, out: str) -> DataFrame:
    """Latest text of every user and window."""
    return latest_rows(spark, out, _WINDOW_KEYS)


def start_windowed_report(
    spark: SparkSession,
    rows: DataFrame,
    out: str,
    build,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a watermarked window report whose open windows can be flushed at end of input.

    ``build`` maps the input stream (with end-of-input markers merged in) to
    the report; it must put its watermark through ``runner.watermarked``.
    After a bounded input is consumed, ``flush_open_windows`` emits the
    windows that were still open.
    """
    from tidewater.streaming.runner import prepare_end_markers, with_end_markers

    prepare_end_markers(spark, rows.schema, out)
    combined = with_end_markers(spark, rows, out)
    return start_file_sink(build(combined), out, available_now)


def flush_open_windows(
    spark: SparkSession, query: StreamingQuery, rows: DataFrame, out: str, time: str, build, reach: timedelta
) -> None:
    """Signal end of input after the finished run ``query`` and emit every window that was still open.

    ``reach`` is the window size plus twice the watermark delay.  The marker
    stands so far beyond the latest event, which closes that event's windows
    and no later ones: input that arrives afterwards still gets its windows.
    Markers never reach the output.
    """
    from tidewater.streaming.runner import finish, latest_event_millis, mark_end_of_input

    latest = latest_event_millis(query)
    if latest is None:
        return
    mark_end_of_input(spark, rows.schema, out, time, latest + reach // timedelta(milliseconds=1))
    finish(start_windowed_report(spark, rows, out, build))
