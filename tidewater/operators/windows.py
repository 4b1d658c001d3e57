"""Event-time window reports: the rows of each (key, window) listed in arrival order.

Windows are epoch-aligned and half-open ``[start, start + size)``; a sliding
window moves by ``slide``, so a row belongs to ``size / slide`` windows.
Windows without rows produce nothing.  The same function serves tables and
streams: on a stream, give the time column a watermark first and each window
is emitted once, after the watermark passes its end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.formatting import floor_to


def millisecond_time(ts: Column) -> Column:
    """A timestamp truncated to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(ts))


def window_lists(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    size: str,
    item: Column,
    order: str,
    slide: str | None = None,
) -> DataFrame:
    """Group rows by ``keys`` and event-time window of column ``time``.

    Returns ``keys``, ``window_start`` and ``window_end`` (epoch milliseconds),
    ``row_count`` and ``items``: the ``item`` values of the group in ``order``.
    ``size`` and ``slide`` are interval strings such as ``"5 seconds"``.
    """
    win = F.window(time, size, slide) if slide else F.window(time, size)
    grouped = df.groupBy(*keys, win.alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), item.alias("v")))).alias("__items"),
    )
    return grouped.select(
        *keys,
        F.unix_millis(F.col("w.start")).alias("window_start"),
        F.unix_millis(F.col("w.end")).alias("window_end"),
        "row_count",
        F.transform("__items", lambda s: s["v"]).alias("items"),
    )


def window_summary(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    size: str,
    aggregates: Sequence[Column],
    slide: str | None = None,
) -> DataFrame:
    """Ordinary aggregates per key and window, for windows too large to list."""
    win = F.window(time, size, slide) if slide else F.window(time, size)
    grouped = df.groupBy(*keys, win.alias("w")).agg(*aggregates)
    return grouped.select(
        *keys,
        F.unix_millis(F.col("w.start")).alias("window_start"),
        F.unix_millis(F.col("w.end")).alias("window_end"),
        *[c for c in grouped.columns if c not in (*keys, "w")],
    )


def session_totals(df: DataFrame, key: str, time: str, gap: int, totals: dict[str, Column]) -> DataFrame:
    """Sums per session of each key; a session ends where more than ``gap`` passes before the next row.

    ``time`` is a 64-bit integer in the unit of ``gap``.  Rows that share a
    stretch of ``gap + 1`` always share a session, so they are summed first.
    The window below then sees one row per key and stretch, a number that the
    span of time bounds, however many rows a key has.
    """
    sums = {name: F.sum(amount.cast("bigint")).alias(name) for name, amount in totals.items()}
    stretches = df.groupBy(key, floor_to(F.col(time), gap + 1).alias("__stretch")).agg(
        F.min(time).alias("__first"), F.max(time).alias("__last"), *sums.values()
    )
    in_order = Window.partitionBy(key).orderBy("__first")
    pause = F.col("__first").cast("decimal(20,0)") - F.lag("__last").over(in_order).cast("decimal(20,0)")
    marked = stretches.withColumn("__starts", F.when(pause > gap, 1).otherwise(0))
    numbered = marked.withColumn("__session", F.sum("__starts").over(in_order))
    return numbered.groupBy(key, "__session").agg(
        F.min("__first").alias("session_start"), F.max("__last").alias("session_end"), *[F.sum(c).alias(c) for c in sums]
    ).drop("__session")
