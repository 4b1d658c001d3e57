"""Which rows a bounded-out-of-orderness event-time stream would drop as late.

Before each arriving row the watermark is the largest event time among all
rows that arrived earlier, minus the allowed delay.  A row is late when the
tumbling window it falls into already ends at or before that watermark.
The running maximum is global (unkeyed) and is computed in parallel
(see ``ordinal.running_max_before``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.formatting import floor_to
from tidewater.operators.ordinal import DEFAULT_BUCKET_WIDTH, running_max_before


def late_rows(
    df: DataFrame,
    event_ms: str,
    arrival: str,
    window_ms: int,
    delay_ms: int,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Rows whose window had closed under the watermark when they arrived.

    Adds ``window_end`` and ``watermark`` (epoch milliseconds) and keeps only
    the late rows.
    """
    with_max = running_max_before(df, event_ms, arrival, name="__seen", bucket_width=bucket_width)
    marked = with_max.withColumn("window_end", floor_to(F.col(event_ms), window_ms) + F.lit(window_ms)).withColumn(
        "watermark", F.col("__seen") - F.lit(delay_ms)
    )
    return marked.where(F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark"))).drop("__seen")
