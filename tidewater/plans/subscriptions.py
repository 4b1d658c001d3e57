"""Jobs over subscription events: records and per-user time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formatting import instant_text, text_or_null
from tidewater.functions.records import subscription_record
from tidewater.operators.asof import latest_before
from tidewater.operators.ordinal import even_width
from tidewater.operators.windows import millisecond_time, window_lists
from tidewater.plans.deposits import deposits
from tidewater.sources.tables import read_table
from tidewater.streaming.runner import watermarked

WINDOW_SIZE = "5 seconds"
EVENT_TIME_DELAY = "10 seconds"
SUBSCRIPTION_COLUMNS = ("arrival_seq", "event_id", "kind", "user_id", "time", "arrival_time")


def subscription_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscription_events", SUBSCRIPTION_COLUMNS)


def render_subscription_records(spark: SparkSession, base: str) -> DataFrame:
    return subscription_events(spark, base).select("arrival_seq", subscription_record().alias("record"))


def window_texts(
    df: DataFrame, window_time: str, label: str, size: str = WINDOW_SIZE, watermark: str | None = None
) -> DataFrame:
    """Per user and window of ``window_time``: the events' pieces concatenated in arrival order.

    Each piece is ``{label} Window {start} - {end}: {kind} at {instant}``
    with the event's own time as the instant.  On a stream pass ``watermark``
    (the allowed out-of-orderness of ``window_time``).
    """
    timed = df.withColumn("__wt", millisecond_time(F.col(window_time)))
    if watermark:
        timed = watermarked(timed, "__wt", watermark)
    lists = window_lists(
        timed,
        ["user_id"],
        "__wt",
        size,
        F.struct(text_or_null(F.col("kind")).alias("kind"), instant_text(F.col("time")).alias("instant")),
        "arrival_seq",
    )
    prefix = F.concat(
        F.lit(f"{label} Window "), F.col("window_start").cast("string"), F.lit(" - "),
        F.col("window_end").cast("string"), F.lit(": "),
    )
    text = F.array_join(
        F.transform("items", lambda e: F.concat(prefix, e["kind"], F.lit(" at "), e["instant"])), ""
    )
    return lists.select(
        "user_id", "window_start", "window_end", F.col("row_count").alias("event_count"), text.alias("text")
    )


def subscription_event_time_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per user, events of each five-second event-time window as one concatenated text."""
    return window_texts(subscription_events(spark, base), "time", "Event Time")


def subscription_processing_time_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per user, events by five-second windows of their recorded arrival time."""
    return window_texts(subscription_events(spark, base), "arrival_time", "Processing Time")


def counted_events(spark: SparkSession, base: str) -> DataFrame:
    """Every event once, as its first delivery tells it."""
    delivery = F.struct("arrival_seq", "user_id", "kind", "time")
    return subscription_events(spark, base).groupBy("event_id").agg(F.min(delivery).alias("e")).select("event_id", "e.*")


def subscription_status(spark: SparkSession, base: str) -> DataFrame:
    """Each user's last event and whether the subscription is active.

    Of several deliveries of one event only the first to arrive counts, and
    a late event never replaces one with a later time.
    """
    users = counted_events(spark, base).groupBy("user_id").agg(
        F.max(F.struct("time", "arrival_seq", "event_id", "kind")).alias("last"),
        F.count_if(F.col("kind") == "PaymentEvent").alias("payments"),
        F.count_if(F.col("kind") == "CancelEvent").alias("cancellations"),
    )
    return users.select(
        "user_id",
        F.col("last.kind").eqNullSafe("PaymentEvent").alias("active"),
        F.col("last.event_id").alias("last_event_id"),
        F.col("last.kind").alias("last_kind"),
        F.col("last.time").alias("last_time"),
        "payments",
        "cancellations",
    )


def deposit_subscription_status(spark: SparkSession, base: str) -> DataFrame:
    """Every deposit with its user's last subscription event up to that moment, and whether it was a payment."""
    rows = deposits(spark, base)
    width = even_width(rows.select(F.unix_micros("time").alias("at")), "at")
    values = ["event_id", "kind", "time"]
    joined = latest_before(rows, counted_events(spark, base), "user_id", "time", "arrival_seq", values, bucket_width=width)
    return joined.select(
        *rows.columns,
        F.col("event.kind").eqNullSafe("PaymentEvent").alias("subscribed"),
        F.col("event.event_id").alias("event_id"),
        F.col("event.time").alias("since"),
    )


# The same jobs in SQL over views named after the tables, for cross-checks.
SUBSCRIPTION_STATUS_SQL = (
    "WITH e AS (SELECT * FROM subscription_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1), "
    "n AS (SELECT *, count(*) FILTER (WHERE kind = 'PaymentEvent') OVER (PARTITION BY user_id) AS payments, "
    "count(*) FILTER (WHERE kind = 'CancelEvent') OVER (PARTITION BY user_id) AS cancellations FROM e) "
    "SELECT user_id, kind = 'PaymentEvent' AS active, event_id AS last_event_id, kind AS last_kind, time AS last_time, "
    "payments, cancellations FROM n QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time DESC, arrival_seq DESC) = 1"
)
DEPOSIT_SUBSCRIPTION_STATUS_SQL = (
    "WITH e AS (SELECT * FROM subscription_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1) "
    "SELECT d.arrival_seq, d.user_id, d.time, d.amount, d.currency, coalesce(e.kind = 'PaymentEvent', false) AS subscribed, "
    "e.event_id, e.time AS since FROM deposits d LEFT JOIN e ON d.user_id = e.user_id AND e.time <= d.time "
    "QUALIFY row_number() OVER (PARTITION BY d.arrival_seq ORDER BY e.time DESC NULLS LAST, e.arrival_seq DESC) = 1"
)
