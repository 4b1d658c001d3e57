"""Tumbling-window equi-join of two event feeds.

Two rows match when their keys are equal and their event times fall in the
same epoch-aligned window; rows one second apart across a window boundary do
not match.  On tables the window start is plain integer arithmetic and the
join is an ordinary equi-join on ``(key, window_start)``; Spark shuffles both
sides on that pair and adaptive execution splits oversized (hot-key)
partitions.  On streams both sides carry a watermark and join on the window
struct, so Spark can evict the state of closed windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.formatting import floor_to


def with_window_start(df: DataFrame, seconds: str, size_seconds: int, name: str = "window_start") -> DataFrame:
    """Add the epoch-second start of the tumbling window holding ``seconds``."""
    return df.withColumn(name, floor_to(F.col(seconds), size_seconds))


def event_time_seconds(seconds: str) -> F.Column:
    """Epoch seconds as a timestamp; times beyond the range of timestamps become its ends."""
    c, end = F.col(seconds), 9_000_000_000_000
    return F.when(c.isNotNull(), F.timestamp_seconds(F.least(F.greatest(c, F.lit(-end)), F.lit(end))))


def tumbling_window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_seconds: str,
    right_seconds: str,
    size_seconds: int,
    watermark_delay: str | None = None,
) -> DataFrame:
    """Pair every left row with every right row of equal ``key`` and window.

    Both inputs are batch or both are streams.  Left columns are prefixed
    ``l_`` and right columns ``r_``; ``key`` and ``window_start`` (epoch
    seconds) are added once.
    """
    lp = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    rp = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    if left.isStreaming:
        size = f"{size_seconds} seconds"
        delay = watermark_delay or "0 seconds"
        lp = (
            lp.withColumn("l_event_time", event_time_seconds(f"l_{left_seconds}"))
            .withWatermark("l_event_time", delay)
            .withColumn("l_w", F.window("l_event_time", size))
        )
        rp = (
            rp.withColumn("r_event_time", event_time_seconds(f"r_{right_seconds}"))
            .withWatermark("r_event_time", delay)
            .withColumn("r_w", F.window("r_event_time", size))
        )
        # The timestamps let Spark evict closed windows; the whole seconds decide, also where timestamps end.
        start = floor_to(F.col(f"l_{left_seconds}"), size_seconds)
        same = start == floor_to(F.col(f"r_{right_seconds}"), size_seconds)
        cond = (F.col(f"l_{key}") == F.col(f"r_{key}")) & (F.col("l_w") == F.col("r_w")) & same
        joined = lp.join(rp, cond, "inner")
        return joined.select(
            F.col(f"l_{key}").alias(key),
            start.alias("window_start"),
            *[c for c in lp.columns if c not in ("l_event_time", "l_w")],
            *[c for c in rp.columns if c not in ("r_event_time", "r_w")],
        )
    lp = with_window_start(lp, f"l_{left_seconds}", size_seconds, "l_window_start")
    rp = with_window_start(rp, f"r_{right_seconds}", size_seconds, "r_window_start")
    joined = lp.join(
        rp,
        (F.col(f"l_{key}") == F.col(f"r_{key}")) & (F.col("l_window_start") == F.col("r_window_start")),
        "inner",
    )
    return joined.select(
        F.col(f"l_{key}").alias(key),
        F.col("l_window_start").alias("window_start"),
        *[c for c in lp.columns if c != "l_window_start"],
        *[c for c in rp.columns if c != "r_window_start"],
    )


def window_totals(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_seconds: str,
    right_seconds: str,
    size_seconds: int,
    right_amount: str,
) -> DataFrame:
    """Per ``(key, window)`` with rows on both sides: left rows, right rows, right amount total.

    Both sides are aggregated before the join, so the join sees one row per
    key and window however many rows a hot key has.
    """
    lagg = (
        with_window_start(left, left_seconds, size_seconds)
        .groupBy(key, "window_start")
        .agg(F.count(F.lit(1)).alias("left_rows"))
    )
    ragg = (
        with_window_start(right, right_seconds, size_seconds)
        .groupBy(key, "window_start")
        .agg(F.count(F.lit(1)).alias("right_rows"), F.sum(F.col(right_amount).cast("bigint")).alias("right_total"))
    )
    return lagg.join(ragg, [key, "window_start"], "inner")
