"""Jobs over deposit events: records, running counts, windows and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formatting import epoch_millis, text_or_null
from tidewater.functions.records import deposit_record
from tidewater.operators.lateness import late_rows
from tidewater.operators.ordinal import DEFAULT_BUCKET_WIDTH, arrival_ordinal, even_width
from tidewater.operators.windows import millisecond_time, window_lists, window_summary
from tidewater.sources.tables import read_table
from tidewater.streaming.runner import watermarked

TUMBLING_SIZE = "5 seconds"
SLIDING_SIZE = "2 seconds"
SLIDING_STEP = "1 second"
WATERMARK_DELAY_MS = 3
WATERMARK_DELAY = "3 milliseconds"
DEPOSIT_COLUMNS = ("arrival_seq", "user_id", "time", "amount", "currency")


def deposits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "deposits", DEPOSIT_COLUMNS)


def render_deposit_records(spark: SparkSession, base: str) -> DataFrame:
    return deposits(spark, base).select("arrival_seq", deposit_record().alias("record"))


def count_message(currency: str = "currency", count: str = "count"):
    """``Total count of deposits in {currency}: {count}``."""
    return F.concat(
        F.lit("Total count of deposits in "), text_or_null(F.col(currency)), F.lit(": "), F.col(count).cast("string")
    )


def running_counts(df: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per currency, the running number of deposits in arrival order, one row per deposit."""
    counted = arrival_ordinal(df, ["currency"], ["arrival_seq"], name="count", bucket_width=bucket_width)
    return counted.select("arrival_seq", "currency", "count", count_message().alias("message"))


def running_deposit_count(spark: SparkSession, base: str) -> DataFrame:
    df = deposits(spark, base).select("arrival_seq", "currency")
    return running_counts(df, even_width(df, "arrival_seq"))


def deposit_count_totals(spark: SparkSession, base: str) -> DataFrame:
    """Deposits and amount total per exact currency value (nulls form one row)."""
    return deposits(spark, base).groupBy("currency").agg(
        F.count(F.lit(1)).alias("deposits"), F.sum(F.col("amount").cast("bigint")).alias("amount_total")
    )


def _with_event_time(df: DataFrame, watermark: str | None = None) -> DataFrame:
    timed = df.withColumn("event_time", millisecond_time(F.col("time")))
    return watermarked(timed, "event_time", watermark) if watermark else timed


def tumbling_report(df: DataFrame, size: str = TUMBLING_SIZE, watermark: str | None = None) -> DataFrame:
    """One line per currency and window listing its deposits in arrival order.

    On a stream pass ``watermark`` (the allowed out-of-orderness); each
    window is then emitted once, when the watermark passes its end.
    """
    timed = _with_event_time(df, watermark)
    lists = window_lists(timed, ["currency"], "event_time", size, deposit_record(), "arrival_seq")
    message = F.concat(
        text_or_null(F.col("currency")), F.lit(" "), F.col("window_start").cast("string"), F.lit(" to "),
        F.col("window_end").cast("string"), F.lit(": "), F.array_join("items", ", "),
    )
    return lists.select(
        "currency", "window_start", "window_end", F.col("row_count").alias("deposit_count"), message.alias("message")
    )


def deposit_tumbling_windows(spark: SparkSession, base: str) -> DataFrame:
    return tumbling_report(deposits(spark, base))


def deposit_window_totals(spark: SparkSession, base: str, size: str = TUMBLING_SIZE) -> DataFrame:
    """Count, total and largest amount per currency and window, for windows too large to list."""
    totals = [
        F.count(F.lit(1)).alias("deposit_count"),
        F.sum(F.col("amount").cast("bigint")).alias("amount_total"),
        F.max("amount").alias("amount_max"),
    ]
    return window_summary(_with_event_time(deposits(spark, base)), ["currency"], "event_time", size, totals)


def sliding_report(df: DataFrame, size: str = SLIDING_SIZE, slide: str = SLIDING_STEP) -> DataFrame:
    """One line per sliding window (all currencies) listing its deposits in arrival order."""
    lists = window_lists(_with_event_time(df), [], "event_time", size, deposit_record(), "arrival_seq", slide=slide)
    message = F.concat(
        F.col("window_start").cast("string"), F.lit(" to "), F.col("window_end").cast("string"), F.lit(": "),
        F.array_join("items", ", "),
    )
    return lists.select("window_start", "window_end", F.col("row_count").alias("deposit_count"), message.alias("message"))


def deposit_sliding_windows(spark: SparkSession, base: str) -> DataFrame:
    return sliding_report(deposits(spark, base))


def late_deposit_rows(spark: SparkSession, base: str, window_ms: int = 5000, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Deposits a 3 ms out-of-orderness stream would drop from their closed 5 s window."""
    df = deposits(spark, base).select("arrival_seq", "currency", epoch_millis(F.col("time")).alias("event_ms"))
    late = late_rows(df, "event_ms", "arrival_seq", window_ms, delay_ms, even_width(df, "arrival_seq"))
    return late.select("arrival_seq", "currency", "event_ms", "window_end", "watermark")


# The same jobs in SQL over views named after the tables, for cross-checks.
DEPOSIT_COUNT_TOTALS_SQL = (
    "SELECT currency, count(*) AS deposits, sum(amount)::BIGINT AS amount_total FROM deposits GROUP BY currency"
)
DEPOSIT_WINDOW_TOTALS_SQL = (
    "SELECT currency, s AS window_start, s + 5000 AS window_end, count(*) AS deposit_count, "
    "sum(amount)::BIGINT AS amount_total, max(amount) AS amount_max "
    "FROM (SELECT *, epoch_ms(time) // 5000 * 5000 AS s FROM deposits) d GROUP BY currency, s"
)
RUNNING_DEPOSIT_COUNT_SQL = (
    "SELECT arrival_seq, currency, count, "
    "'Total count of deposits in ' || coalesce(currency, 'null') || ': ' || count::VARCHAR AS message FROM ("
    "SELECT arrival_seq, currency, row_number() OVER (PARTITION BY currency ORDER BY arrival_seq) AS count "
    "FROM deposits) c"
)
